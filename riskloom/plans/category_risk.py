"""Text categories as numbers: the default rate of each category, seen from other applicants.

A training row must not see its own outcome, so applicants are dealt to folds
by id and a row's rates leave its own fold out.  Each category is summed up
once, in total and by fold; a row's rate is the total less its fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.applications import APPLICANT, LABEL, ORIGIN, null_sentinels, tag
from riskloom.sources.tables import CreditTables

CATEGORIES = [
    "NAME_CONTRACT_TYPE",
    "CODE_GENDER",
    "FLAG_OWN_CAR",
    "FLAG_OWN_REALTY",
    "NAME_INCOME_TYPE",
    "NAME_EDUCATION_TYPE",
    "NAME_FAMILY_STATUS",
    "ORGANIZATION_TYPE",
    "OCCUPATION_TYPE",
]
FOLDS = 5


def _fold() -> Column:
    return F.pmod(F.col(APPLICANT), F.lit(FOLDS)).cast("int")


def _sums() -> list[Column]:
    """Outcomes and rows by fold."""
    def by_fold(value: Column) -> Column:
        return F.array(*[F.coalesce(F.sum(F.when(_fold() == i, value)), F.lit(0)).cast("long") for i in range(FOLDS)])

    return [by_fold(F.col(LABEL)).alias("_bad"), by_fold(F.col(LABEL).isNotNull().cast("int")).alias("_rows")]


def _seen(sums: Column) -> Column:
    """What a row sees of the sums by fold: training rows all but their own fold, new rows all."""
    total = F.aggregate(sums, F.lit(0).cast("long"), lambda a, b: a + b)
    return total - F.when(F.col(ORIGIN) == 1, F.get(sums, _fold())).otherwise(0)


def _rate(bad: Column, rows: Column) -> Column:
    return F.when(_seen(rows) > 0, _seen(bad) / _seen(rows))


def category_risk_encoding(train: DataFrame, test: DataFrame, categories: list[str] = CATEGORIES) -> DataFrame:
    """Per application, the default rate of each of its categories among other applicants.

    A missing value is a category of its own.  A category that no other
    applicant has takes the rate over all of them; without any, it is missing.
    Free text has as many categories as the data brings, so the joins are left
    to adaptive execution, which broadcasts a side only below its size limit.
    """
    known = null_sentinels(train)
    columns = [APPLICANT, *categories]
    rows = tag(known.select(columns), ORIGIN, 1).unionByName(tag(null_sentinels(test).select(columns), ORIGIN, 0))
    overall = known.agg(*_sums()).first()
    anyone = _rate(*[F.array(*[F.lit(n).cast("long") for n in sums]) for sums in overall])
    for column in categories:
        rates = known.groupBy(F.col(column).alias("_category")).agg(*_sums())
        rows = (
            rows.join(rates, F.col(column).eqNullSafe(F.col("_category")), "left")
            .withColumn(f"{column}_risk", F.coalesce(_rate(F.col("_bad"), F.col("_rows")), anyone))
            .drop("_category", "_bad", "_rows", column)
        )
    return rows


def run_category_risk_encoding(spark: SparkSession, folder: str) -> DataFrame:
    tables = CreditTables(spark, folder)
    return category_risk_encoding(tables.application_train(), tables.application_test())
