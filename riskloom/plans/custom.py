"""Example jobs built on the user-function operators.

``delinquency_profile`` is a per-applicant summary written as plain pandas
code; ``status_label`` maps monthly status codes to readable labels.  Both
show how a team plugs its own Python logic into the Spark jobs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.balance import (
    APPLICANT,
    CREDIT,
    LEVEL,
    MONTH,
    STATUS,
    UNKNOWN,
    balance_groups,
    credit_owners,
    dealt,
    decode_statuses,
    fill_missing,
    link_groups,
    link_rows,
)
from riskloom.operators.custom import grouped_features, map_values, merged_features, row_features
from riskloom.sources.tables import CreditTables

PROFILE_SCHEMA = (
    "SK_ID_CURR bigint, n_month_rows bigint, n_credits_with_months bigint, worst_level int, "
    "latest_delinquent_month int, delinquent_share double"
)

MONTHLY_ROW_SCHEMA = "n_rows bigint, median_level double, top_status string, longest_late_run bigint"

STATUS_MIX_SCHEMA = "n_rows bigint, status_entropy double, busiest_month int"

# Readable labels of the monthly status codes.
STATUS_LABELS = {
    "0": "no days past due",
    "1": "1-30 days past due",
    "2": "31-60 days past due",
    "3": "61-90 days past due",
    "4": "91-120 days past due",
    "5": "over 120 days past due or written off",
    "C": "closed",
    "X": "status unknown",
}
MISSING_LABEL = "status missing"
OTHER_LABEL = "unrecognised status"


def _present(values: pd.Series) -> list:
    """The values that are not missing; for few values this is much faster than ``value_counts``."""
    found = values.array
    return found[~found.isna()].tolist()


def delinquency_profile(rows: pd.DataFrame) -> dict:
    """Summarise one applicant's monthly rows (weighted by ``n_rows``)."""
    credits, months, levels, counts = (rows[c].to_numpy() for c in (CREDIT, MONTH, LEVEL, "n_rows"))
    known = ~np.isnan(months)
    late = known & (levels > 0)
    total = int(counts[known].sum())
    return {
        APPLICANT: int(rows[APPLICANT].iloc[0]),
        "n_month_rows": total,
        "n_credits_with_months": len(set(credits[known].tolist())),
        "worst_level": int(levels[known].max()) if known.any() else None,
        "latest_delinquent_month": int(months[late].max()) if late.any() else None,
        "delinquent_share": None if total == 0 else float(counts[late].sum()) / total,
    }


def monthly_row_profile(frames: Iterator[pd.DataFrame]) -> dict:
    """Summarise one applicant's actual monthly rows, which come newest first."""
    n_rows = longest = run = 0
    levels, statuses = Counter(), Counter()
    for rows in frames:
        n_rows += len(rows)
        found = rows[LEVEL].to_numpy(dtype=float, na_value=np.nan)
        levels.update(found[~np.isnan(found)].tolist())
        statuses.update(_present(rows[STATUS]))
        breaks = np.flatnonzero(~(found > 0))
        if len(breaks):
            longest = max(longest, run + int(breaks[0]), int(np.diff(breaks).max(initial=1)) - 1)
            run = len(rows) - 1 - int(breaks[-1])
        else:
            run += len(rows)
        longest = max(longest, run)
    ordered = sorted(levels)
    ends = np.cumsum([levels[level] for level in ordered])
    middle = [ordered[np.searchsorted(ends, at, side="right")] for at in ((ends[-1] - 1) // 2, ends[-1] // 2)] if ordered else []
    return {
        "n_rows": n_rows,
        "median_level": sum(middle) / 2 if middle else None,
        "top_status": min(statuses, key=lambda status: (-statuses[status], status), default=None),
        "longest_late_run": longest,
    }


class StatusMix:
    """How mixed an applicant's monthly statuses are, and the month with most rows (the newest of several).

    The state counts rows by status and by month, so it stays small for any number of rows.
    ``status_entropy`` is in bits: 0 if all statuses are alike.
    """

    def start(self) -> tuple[Counter, Counter]:
        return Counter(), Counter()

    def update(self, state: tuple[Counter, Counter], rows: pd.DataFrame) -> tuple[Counter, Counter]:
        for counts, column in zip(state, (STATUS, MONTH)):
            counts.update(_present(rows[column]))
        return state

    def merge(self, state: tuple[Counter, Counter], other: tuple[Counter, Counter]) -> tuple[Counter, Counter]:
        return state[0] + other[0], state[1] + other[1]

    def finish(self, state: tuple[Counter, Counter]) -> dict:
        statuses, months = state
        shares = np.array(sorted(statuses.values())) / max(statuses.total(), 1)
        return {
            "n_rows": statuses.total(),
            "status_entropy": float(-(shares * np.log2(shares)).sum()) + 0.0 if len(shares) else None,
            "busiest_month": max(months, key=lambda month: (months[month], month), default=None),
        }


def status_label(status: str | None) -> str:
    if status is None:
        return MISSING_LABEL
    return STATUS_LABELS.get(status, OTHER_LABEL)


def applicant_profiles(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """Run :func:`delinquency_profile` on each bureau applicant's linked monthly groups."""
    linked = link_groups(credit_owners(bureau), balance_groups(balance))
    return grouped_features(linked, [APPLICANT], [CREDIT, MONTH, LEVEL], delinquency_profile,
                            PROFILE_SCHEMA, weight="n_rows")


def monthly_row_features(
    bureau: DataFrame, balance: DataFrame, func: Callable[[Iterator[pd.DataFrame]], dict], schema: str
) -> DataFrame:
    """Run ``func`` on all linked monthly rows of each applicant in ``bureau``.

    The rows are those of :func:`riskloom.operators.balance.link_rows`, padded
    rows of credits without months included; they are counted by credit before they
    are dealt by applicant.  An undecodable status fails the job.
    """
    months = dealt(decode_statuses(fill_missing(balance.select(CREDIT, MONTH, STATUS))), CREDIT)
    counted = months.groupBy(CREDIT, MONTH, STATUS, LEVEL, UNKNOWN).agg(F.count(F.lit(1)).alias("_months"))
    owners = credit_owners(bureau).groupBy(APPLICANT, CREDIT).agg(F.count(F.lit(1)).alias("_listed"))
    linked = owners.join(counted, CREDIT, "left").select(
        APPLICANT, CREDIT, MONTH, STATUS, LEVEL,
        F.coalesce(UNKNOWN, F.lit(0)).alias(UNKNOWN),
        (F.col("_listed") * F.coalesce("_months", F.lit(1))).alias("n_rows"),
    )
    newest_first = [(MONTH, "descending"), (CREDIT, "ascending"), (LEVEL, "ascending")]
    return row_features(linked, APPLICANT, newest_first, func, schema)


def run_custom_monthly_row_features(spark: SparkSession, folder: str) -> DataFrame:
    tables = CreditTables(spark, folder)
    return monthly_row_features(
        tables.bureau([APPLICANT, CREDIT]), tables.bureau_balance(), monthly_row_profile, MONTHLY_ROW_SCHEMA
    )


def run_custom_merged_features(spark: SparkSession, folder: str) -> DataFrame:
    """:class:`StatusMix` of every applicant in ``bureau``."""
    tables = CreditTables(spark, folder)
    linked = link_rows(tables.bureau([APPLICANT, CREDIT]), tables.bureau_balance())
    return merged_features(linked.select(APPLICANT, MONTH, STATUS), APPLICANT, StatusMix(), STATUS_MIX_SCHEMA)


def run_custom_per_applicant_features(spark: SparkSession, folder: str) -> DataFrame:
    tables = CreditTables(spark, folder)
    return applicant_profiles(tables.bureau([APPLICANT, CREDIT]), tables.bureau_balance())


def run_custom_value_mapping(spark: SparkSession, folder: str) -> DataFrame:
    balance = CreditTables(spark, folder).bureau_balance()
    return balance.select(CREDIT, MONTH, STATUS, map_values(F.col(STATUS), status_label, "string").alias("status_label"))
