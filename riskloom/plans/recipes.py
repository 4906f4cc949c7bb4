"""The shipped feature definitions: ratios, flags, score statistics, peer recipes.

Names and formulas define the output schema of the application table.
"""

from __future__ import annotations

from dataclasses import dataclass

# Ratio and difference features in output order: (name, numerator, denominator, denominator offset).
# ``cnt_non_child`` is a difference (CNT_FAM_MEMBERS - CNT_CHILDREN) and feeds three later ratios.
RATIO_FEATURES: list[tuple[str, str, str, float | None]] = [
    ("annuity_income_percentage", "AMT_ANNUITY", "AMT_INCOME_TOTAL", None),
    ("car_to_birth_ratio", "OWN_CAR_AGE", "DAYS_BIRTH", None),
    ("car_to_employ_ratio", "OWN_CAR_AGE", "DAYS_EMPLOYED", None),
    ("children_ratio", "CNT_CHILDREN", "CNT_FAM_MEMBERS", None),
    ("credit_to_annuity_ratio", "AMT_CREDIT", "AMT_ANNUITY", None),
    ("credit_to_goods_ratio", "AMT_CREDIT", "AMT_GOODS_PRICE", None),
    ("credit_to_income_ratio", "AMT_CREDIT", "AMT_INCOME_TOTAL", None),
    ("days_employed_percentage", "DAYS_EMPLOYED", "DAYS_BIRTH", None),
    ("income_credit_percentage", "AMT_INCOME_TOTAL", "AMT_CREDIT", None),
    ("income_per_child", "AMT_INCOME_TOTAL", "CNT_CHILDREN", 1.0),
    ("income_per_person", "AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS", None),
    ("payment_rate", "AMT_ANNUITY", "AMT_CREDIT", None),
    ("phone_to_birth_ratio", "DAYS_LAST_PHONE_CHANGE", "DAYS_BIRTH", None),
    ("phone_to_employ_ratio", "DAYS_LAST_PHONE_CHANGE", "DAYS_EMPLOYED", None),
    ("cnt_non_child", "CNT_FAM_MEMBERS", "CNT_CHILDREN", None),
    ("child_to_non_child_ratio", "CNT_CHILDREN", "cnt_non_child", None),
    ("income_per_non_child", "AMT_INCOME_TOTAL", "cnt_non_child", None),
    ("credit_per_person", "AMT_CREDIT", "CNT_FAM_MEMBERS", None),
    ("credit_per_child", "AMT_CREDIT", "CNT_CHILDREN", 1.0),
    ("credit_per_non_child", "AMT_CREDIT", "cnt_non_child", None),
]
DIFFERENCE_FEATURES = {"cnt_non_child"}

# External score weights of ``external_sources_weighted`` (not normalised).
EXTERNAL_SOURCE_WEIGHTS = {"EXT_SOURCE_1": 2.0, "EXT_SOURCE_2": 3.0, "EXT_SOURCE_3": 4.0}
EXTERNAL_SOURCES = list(EXTERNAL_SOURCE_WEIGHTS)

# Threshold flags: (name, column, threshold); 1 when column < threshold.
THRESHOLD_FLAGS = [("short_employment", "DAYS_EMPLOYED", -2000), ("young_age", "DAYS_BIRTH", -14000)]

# Row statistics over the external scores, in output order.
ROW_STATISTICS = ["min", "max", "sum", "mean", "nanmedian"]

# Optional score features, off in the standard table.
PRODUCT_FEATURES = {"ext_product": EXTERNAL_SOURCES, "ext_product_2_3": ["EXT_SOURCE_2", "EXT_SOURCE_3"]}
MISSING_FLAGS = {"ext_1_na": "EXT_SOURCE_1", "ext_2_na": "EXT_SOURCE_2", "ext_3_na": "EXT_SOURCE_3"}


# Short codes of the peer grouping columns, used in peer feature names.
KEY_CODES = {
    "CODE_GENDER": "GEN",
    "NAME_EDUCATION_TYPE": "EDU",
    "ORGANIZATION_TYPE": "ORG",
    "OCCUPATION_TYPE": "OCC",
    "REG_CITY_NOT_WORK_CITY": "RCNWC",
}
PEER_KEY_COLUMNS = list(KEY_CODES)


@dataclass(frozen=True)
class PeerRecipe:
    """Group rows by ``keys`` and aggregate each (column, aggregate) spec over the group."""

    keys: tuple[str, ...]
    specs: tuple[tuple[str, str], ...]

    @property
    def key_set(self) -> str:
        return ",".join(self.keys)

    def feature_name(self, column: str, aggregate: str) -> str:
        return "_".join(KEY_CODES[k] for k in self.keys) + f"_{aggregate}_{column}"

    def features(self) -> list[tuple[str, str, str]]:
        """(feature name, column, aggregate) for every spec."""
        return [(self.feature_name(c, a), c, a) for c, a in self.specs]

    def value_columns(self) -> list[str]:
        return list(dict.fromkeys(c for c, _ in self.specs))


# The seven peer recipes of the application table: grouping keys and (column, aggregate) specs.
PEER_RECIPES: tuple[PeerRecipe, ...] = (
    PeerRecipe(
        ("CODE_GENDER", "NAME_EDUCATION_TYPE"),
        (("AMT_ANNUITY", "max"), ("AMT_CREDIT", "max"), ("EXT_SOURCE_1", "mean"),
         ("EXT_SOURCE_2", "mean"), ("OWN_CAR_AGE", "max"), ("OWN_CAR_AGE", "sum")),
    ),
    PeerRecipe(
        ("CODE_GENDER", "ORGANIZATION_TYPE"),
        (("AMT_ANNUITY", "mean"), ("AMT_INCOME_TOTAL", "mean"), ("DAYS_REGISTRATION", "mean"),
         ("EXT_SOURCE_1", "mean"), ("EXT_SOURCE_3", "mean")),
    ),
    PeerRecipe(
        ("CODE_GENDER", "REG_CITY_NOT_WORK_CITY"),
        (("AMT_ANNUITY", "mean"), ("CNT_CHILDREN", "mean"), ("DAYS_ID_PUBLISH", "mean"),
         ("EXT_SOURCE_3", "mean")),
    ),
    PeerRecipe(
        ("CODE_GENDER", "NAME_EDUCATION_TYPE", "OCCUPATION_TYPE", "REG_CITY_NOT_WORK_CITY"),
        (("EXT_SOURCE_1", "mean"), ("EXT_SOURCE_2", "mean"), ("EXT_SOURCE_3", "mean")),
    ),
    PeerRecipe(
        ("NAME_EDUCATION_TYPE", "OCCUPATION_TYPE"),
        (("AMT_CREDIT", "mean"), ("AMT_REQ_CREDIT_BUREAU_YEAR", "mean"), ("APARTMENTS_AVG", "mean"),
         ("BASEMENTAREA_AVG", "mean"), ("EXT_SOURCE_1", "mean"), ("EXT_SOURCE_2", "mean"),
         ("EXT_SOURCE_3", "mean"), ("NONLIVINGAREA_AVG", "mean"), ("OWN_CAR_AGE", "mean"),
         ("YEARS_BUILD_AVG", "mean")),
    ),
    PeerRecipe(
        ("NAME_EDUCATION_TYPE", "OCCUPATION_TYPE", "REG_CITY_NOT_WORK_CITY"),
        (("ELEVATORS_AVG", "mean"), ("EXT_SOURCE_1", "mean"), ("EXT_SOURCE_3", "mean")),
    ),
    PeerRecipe(
        ("OCCUPATION_TYPE",),
        (("AMT_ANNUITY", "mean"), ("CNT_CHILDREN", "mean"), ("CNT_FAM_MEMBERS", "mean"),
         ("DAYS_BIRTH", "mean"), ("DAYS_EMPLOYED", "mean"), ("DAYS_ID_PUBLISH", "mean"),
         ("DAYS_REGISTRATION", "mean"), ("EXT_SOURCE_1", "mean"), ("EXT_SOURCE_2", "mean"),
         ("EXT_SOURCE_3", "mean")),
    ),
)

# Aggregates whose features also get ``_diff`` and ``_abs_diff`` deviations.
DEVIATION_AGGREGATES = ("mean", "median", "max", "min")


def peer_feature_names(recipes: tuple[PeerRecipe, ...] = PEER_RECIPES) -> list[str]:
    return [name for r in recipes for name, _, _ in r.features()]
