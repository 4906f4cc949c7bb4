"""Monthly credit statuses: filling, decoding and linking to applicants.

Row-level operators produce the linked monthly table exactly as a feature
author would inspect it.  Aggregating jobs use the compact form instead:
:func:`balance_groups` counts rows per (credit, month, level), so one credit
holding a large share of all monthly rows is collapsed to at most one row per
month and level before it is joined or sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.status import (
    STANDARD_CODES,
    delinquency_level,
    unknown_flag,
)

CREDIT = "SK_ID_BUREAU"
APPLICANT = "SK_ID_CURR"
MONTH = "MONTHS_BALANCE"
STATUS = "STATUS"
LEVEL = "bureau_balance_dpd_level"
UNKNOWN = "bureau_balance_status_unknown"

# Value a missing month and a missing status take before linking.
FILL_MONTH = 0
FILL_STATUS = "0"


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows brought together by key, in as many partitions as ``spark.sql.shuffle.partitions`` says.

    Counts and sums are small when written and large in memory.  Adaptive execution, which
    merges partitions by their written size, would put too many of them into one task.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def fill_missing(balance: DataFrame) -> DataFrame:
    """Missing months become 0 and missing statuses the text ``'0'``.

    ``DataFrame.fillna`` would skip the string column, so both are explicit.
    Other columns pass through unchanged.
    """
    return balance.withColumns(
        {
            MONTH: F.coalesce(F.col(MONTH), F.lit(FILL_MONTH)),
            STATUS: F.coalesce(F.col(STATUS), F.lit(FILL_STATUS)),
        }
    )


def decode_statuses(balance: DataFrame) -> DataFrame:
    """Add the delinquency level and the unknown-status flag."""
    return balance.withColumns({LEVEL: delinquency_level(STATUS), UNKNOWN: unknown_flag(STATUS)})


def in_lookback(period: int | None, month: str = MONTH):
    """Look-back predicate: ``month >= -period``; inclusive, no upper bound.

    ``None`` means the whole history.  A missing month is in no finite look-back.
    """
    if period is None:
        return F.lit(True)
    return F.coalesce(F.col(month) >= F.lit(-period), F.lit(False))


def raw_month_filter(min_month: int):
    """Scan-level filter that keeps every row a look-back of ``-min_month`` can see.

    Rows with a missing month are kept because filling turns them into month 0.
    Written on the raw column so Parquet can push it down.
    """
    return (F.col(MONTH) >= F.lit(min_month)) | F.col(MONTH).isNull()


def validated_month_filter(min_month: int):
    """Like :func:`raw_month_filter`, but rows it drops still have their status decoded.

    The extra branch is never true: it decodes the status of every row older
    than the look-back, which raises on an undecodable code.  So pruning old
    months never hides bad input, and no separate validation scan is needed.
    """
    dropped_but_checked = delinquency_level(STATUS).isNull() & F.col(STATUS).isNotNull()
    return raw_month_filter(min_month) | dropped_but_checked


def monthly_levels(balance: DataFrame, min_month: int | None = None) -> DataFrame:
    """Filled, decoded monthly rows with the columns of :func:`balance_groups`, not counted yet.

    ``min_month`` drops months older than it (their status codes are still validated).
    """
    rows = balance.select(CREDIT, MONTH, STATUS)
    if min_month is not None:
        rows = rows.where(validated_month_filter(min_month))
    return decode_statuses(fill_missing(rows)).select(
        CREDIT, MONTH, LEVEL, F.lit(1).cast("long").alias("n_rows"), F.col(UNKNOWN).cast("long").alias("n_unknown")
    )


def balance_groups(balance: DataFrame, min_month: int | None = None) -> DataFrame:
    """Filled, decoded monthly rows counted per (credit, month, level).

    Columns: SK_ID_BUREAU, MONTHS_BALANCE, level, ``n_rows`` and ``n_unknown``.
    ``min_month`` drops months older than it before aggregation (their status
    codes are still validated).  Few months repeat, so counting before the shuffle
    would hold nearly every row of a file in memory; rows are dealt by credit
    first, which also serves the join with the credits' owners.
    """
    return dealt(monthly_levels(balance, min_month), CREDIT).groupBy(CREDIT, MONTH, LEVEL).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_unknown").alias("n_unknown")
    )


def credit_owners(bureau: DataFrame) -> DataFrame:
    """(SK_ID_CURR, SK_ID_BUREAU) of every bureau row; a credit listed k times appears k times."""
    return bureau.select(APPLICANT, CREDIT)


def link_groups(owners: DataFrame, groups: DataFrame, keep_unmatched: bool = True) -> DataFrame:
    """Attach monthly groups to every bureau row of their credit.

    A credit listed ``k`` times yields each of its months ``k`` times.  A
    bureau row whose credit has no monthly rows keeps one padded row with
    missing month and level, unless ``keep_unmatched`` is false.  Monthly groups of
    unlisted credits are dropped.
    """
    joined = owners.join(groups, CREDIT, "left" if keep_unmatched else "inner")
    return joined.select(
        APPLICANT,
        CREDIT,
        MONTH,
        LEVEL,
        F.coalesce(F.col("n_rows"), F.lit(1).cast("long")).alias("n_rows"),
        F.coalesce(F.col("n_unknown"), F.lit(0).cast("long")).alias("n_unknown"),
    )


def link_rows(bureau: DataFrame, balance: DataFrame, min_month: int | None = None,
              keep_unmatched: bool = True) -> DataFrame:
    """Row-level linked table: each filled monthly row joined to each bureau row of its credit.

    The inner join lets adaptive execution split a hot credit's partition; the
    padded rows of credits without months are added by an anti join against
    the distinct credits of the monthly table.
    Columns: SK_ID_CURR, SK_ID_BUREAU, MONTHS_BALANCE, STATUS, level, unknown.
    """
    owners = bureau.select(APPLICANT, CREDIT)
    rows = balance.select(CREDIT, MONTH, STATUS)
    if min_month is not None:
        rows = rows.where(raw_month_filter(min_month))
    filled = decode_statuses(fill_missing(rows))
    if min_month is not None:
        filled = filled.where(F.col(MONTH) >= F.lit(min_month))
    # Always true; as a filter it decodes every status before the join, whichever way the join runs.
    filled = filled.where(F.col(LEVEL).isNull() | (F.col(LEVEL) >= 0))
    matched = filled.join(owners, CREDIT, "inner").select(APPLICANT, CREDIT, MONTH, STATUS, LEVEL, UNKNOWN)
    if not keep_unmatched:
        return matched
    credits_with_months = balance.select(CREDIT).distinct()
    padded = owners.join(credits_with_months, CREDIT, "left_anti").select(
        APPLICANT,
        CREDIT,
        F.lit(None).cast("int").alias(MONTH),
        F.lit(None).cast("string").alias(STATUS),
        F.lit(None).cast("int").alias(LEVEL),
        F.lit(0).alias(UNKNOWN),
    )
    return matched.unionByName(padded)


def quarantine_statuses(balance: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (kept, quarantined) by whether STATUS is a standard code.

    Quarantined rows hold a non-missing status outside the standard alphabet,
    compared exactly (case and spaces matter).
    """
    known = F.col(STATUS).isNull() | F.col(STATUS).isin(*STANDARD_CODES)
    return balance.where(known), balance.where(~known)
