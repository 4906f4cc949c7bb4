"""Credit-history feature jobs: monthly statuses rolled up to one row per applicant.

The shipped history table has, per application row, look-back statistics of
the delinquency level and the unknown-status flag over the last 6 and 12
months, the 6-month recency trend, and the eight 6-by-12 fractions.

Plan shape (see :mod:`riskloom.operators.lookback`): the monthly table is
pruned to the longest finite look-back at the scan and summed per credit with
map-side combining; the sums are joined to the credits' owners and added per
applicant.  Trends depend on the order of the rows, so the months that they
cover are also counted, joined and numbered by applicant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.applications import application_keys
from riskloom.operators.balance import (
    APPLICANT,
    CREDIT,
    LEVEL,
    MONTH,
    UNKNOWN,
    balance_groups,
    credit_owners,
    dealt,
    link_groups,
    monthly_levels,
)
from riskloom.operators.lookback import (
    LEVEL_AGGREGATES,
    UNKNOWN_AGGREGATES,
    added_sums,
    every_period,
    fraction_columns,
    lookback_summary,
    lookback_sums,
    month_summary,
    period_prefix,
    trend_name,
    trend_products,
    with_period_fractions,
)
from riskloom.sources.tables import CreditTables
from riskloom.sources.workspace import fresh_folder

# Look-backs, trend look-backs and fraction pairs of the standard history table.
STANDARD_PERIODS = (6, 12)
STANDARD_TREND_PERIODS = (6,)
STANDARD_FRACTIONS = ((6, 12),)


def stat_columns(periods: Sequence[int | None], aggregates: dict[str, Sequence[str]] | None = None) -> list[str]:
    """Names of the look-back statistic columns, in output order."""
    if aggregates is None:
        aggregates = {LEVEL: LEVEL_AGGREGATES, UNKNOWN: UNKNOWN_AGGREGATES}
    names = []
    for p in periods:
        for column, aggs in aggregates.items():
            names += [f"{period_prefix(p)}{column}_{a}" for a in aggs]
    return names


def _finite(periods: Sequence[int | None]) -> bool:
    return all(p is not None for p in periods)


def applicant_history_stats(
    bureau: DataFrame,
    balance: DataFrame,
    periods: Sequence[int | None] = STANDARD_PERIODS,
    trend_periods: Sequence[int] = (),
    degenerate: str = "zero",
    aggregates: dict[str, Sequence[str]] | None = None,
) -> DataFrame:
    """One row per distinct applicant of ``bureau`` with look-back statistics and trends.

    When every look-back is finite, months older than the longest one are
    dropped before aggregation; their status codes are still decoded, so an
    undecodable code anywhere fails the job.
    """
    wanted = every_period(periods, trend_periods)
    rows = monthly_levels(balance, -max(wanted) if _finite(wanted) else None)
    recent = balance_groups(balance, -max(trend_periods)) if trend_periods else None
    return _owner_stats(credit_owners(bureau), rows, recent, periods, trend_periods, degenerate, aggregates)


def stats_from_groups(
    owners: DataFrame,
    groups: DataFrame,
    periods: Sequence[int | None] = STANDARD_PERIODS,
    trend_periods: Sequence[int] = (),
    degenerate: str = "zero",
    aggregates: dict[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Look-back statistics from owner rows and counted monthly groups (see ``balance_groups``).

    When every look-back is finite, months older than the longest one are not read.
    """
    wanted = every_period(periods, trend_periods)
    if _finite(wanted):
        groups = groups.where(F.col(MONTH) >= -max(wanted))
    recent = groups.where(F.col(MONTH) >= -max(trend_periods)) if trend_periods else None
    return _owner_stats(owners, groups, recent, periods, trend_periods, degenerate, aggregates)


def _owner_stats(
    owners: DataFrame,
    rows: DataFrame,
    recent: DataFrame | None,
    periods: Sequence[int | None],
    trend_periods: Sequence[int],
    degenerate: str,
    aggregates: dict[str, Sequence[str]] | None,
) -> DataFrame:
    """Statistics from the sums of each credit's ``rows``, trends from ``recent``, the counted months that they cover."""
    wanted = every_period(periods, trend_periods)
    sums = dealt(owners, CREDIT).join(lookback_sums(rows, CREDIT, wanted), CREDIT, "left").drop(CREDIT)
    # A credit without months counts as one row without level in the whole history.
    padded = {f"p{i}_rows": F.coalesce(f"p{i}_rows", F.lit(1).cast("long")) for i, p in enumerate(wanted) if p is None}
    sums = sums.withColumns(padded) if padded else sums
    if recent is not None:
        months = month_summary(link_groups(owners, recent, keep_unmatched=False), APPLICANT)
        sums = sums.unionByName(trend_products(months, APPLICANT, trend_periods), allowMissingColumns=True)
    summary = added_sums(sums, APPLICANT, wanted, trend_periods)
    return lookback_summary(summary, APPLICANT, periods, trend_periods, degenerate, aggregates)


def credit_history_stats(
    balance: DataFrame,
    periods: Sequence[int | None] = STANDARD_PERIODS,
    degenerate: str = "zero",
) -> DataFrame:
    """The same look-back statistics per credit, over the credit's own monthly rows.

    One row per distinct SK_ID_BUREAU of ``balance``, whether or not a bureau
    row lists it.
    """
    sums = lookback_sums(monthly_levels(balance), CREDIT, periods)
    return lookback_summary(sums, CREDIT, periods, (), degenerate)


def history_feature_table(
    bureau: DataFrame,
    balance: DataFrame,
    periods: Sequence[int] = STANDARD_PERIODS,
    trend_periods: Sequence[int] = STANDARD_TREND_PERIODS,
    fraction_pairs: Sequence[tuple[int, int]] = STANDARD_FRACTIONS,
    degenerate: str = "zero",
) -> DataFrame:
    """Per bureau applicant: statistics, trends and fractions in output order."""
    stats = applicant_history_stats(bureau, balance, periods, trend_periods, degenerate)
    return arrange_features(stats, periods, trend_periods, fraction_pairs)


def arrange_features(
    stats: DataFrame,
    periods: Sequence[int] = STANDARD_PERIODS,
    trend_periods: Sequence[int] = STANDARD_TREND_PERIODS,
    fraction_pairs: Sequence[tuple[int, int]] = STANDARD_FRACTIONS,
) -> DataFrame:
    """Add period fractions and order columns: key, statistics, trends, fractions."""
    with_fractions = with_period_fractions(stats, fraction_pairs)
    fraction_names = [
        name for s, lg in fraction_pairs for name, _, _ in fraction_columns(stats.columns, s, lg)
    ]
    ordered = [APPLICANT] + stat_columns(periods) + [trend_name(p) for p in trend_periods] + fraction_names
    return with_fractions.select(*ordered)


def standard_features_from_groups(owners: DataFrame, groups: DataFrame) -> DataFrame:
    """The standard per-applicant history table from owner rows and counted monthly groups."""
    stats = stats_from_groups(owners, groups, STANDARD_PERIODS, STANDARD_TREND_PERIODS)
    return arrange_features(stats)


def lookback_features_from_groups(owners: DataFrame, groups: DataFrame) -> DataFrame:
    """Look-back statistics and the 6-month trend (no fractions) from counted groups."""
    stats = stats_from_groups(owners, groups, STANDARD_PERIODS, STANDARD_TREND_PERIODS)
    return stats.select(APPLICANT, *stat_columns(STANDARD_PERIODS), trend_name(6))


def history_features(spine: DataFrame, bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """The standard history table aligned to ``spine`` (one output row per spine row).

    A spine applicant without any bureau row gets NULL in every feature.
    """
    features = history_feature_table(bureau, balance)
    keys = spine.select(APPLICANT)
    return keys.join(features, APPLICANT, "left").select(*features.columns)


def delinquency_summary(applicants: DataFrame, bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """Per distinct applicant: sum and mean of the delinquency level over 6 and 12 months."""
    stats = applicant_history_stats(
        bureau, balance, (6, 12), (), aggregates={LEVEL: ("sum", "mean")}
    )
    keys = applicants.select(APPLICANT).distinct()
    return keys.join(stats, APPLICANT, "left").select(APPLICANT, *stat_columns((6, 12), {LEVEL: ("sum", "mean")}))


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables.


def _bureau_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    tables = CreditTables(spark, folder)
    return tables.bureau([APPLICANT, CREDIT]), tables.bureau_balance()


def run_delinquency_entry_summary(spark: SparkSession, folder: str) -> DataFrame:
    tables = CreditTables(spark, folder)
    bureau, balance = _bureau_inputs(spark, folder)
    return delinquency_summary(application_keys(tables), bureau, balance)


def run_lookback_level_stats(spark: SparkSession, folder: str) -> DataFrame:
    bureau, balance = _bureau_inputs(spark, folder)
    stats = applicant_history_stats(bureau, balance, STANDARD_PERIODS)
    return stats.select(APPLICANT, *stat_columns(STANDARD_PERIODS))


def run_lookback_stats_null_degenerate(spark: SparkSession, folder: str) -> DataFrame:
    bureau, balance = _bureau_inputs(spark, folder)
    stats = applicant_history_stats(bureau, balance, STANDARD_PERIODS, degenerate="null")
    return stats.select(APPLICANT, *stat_columns(STANDARD_PERIODS))


def run_lookback_trend(spark: SparkSession, folder: str) -> DataFrame:
    bureau, balance = _bureau_inputs(spark, folder)
    stats = applicant_history_stats(bureau, balance, (), STANDARD_TREND_PERIODS, aggregates={})
    return stats.select(APPLICANT, trend_name(6))


def run_period_fractions(spark: SparkSession, folder: str) -> DataFrame:
    bureau, balance = _bureau_inputs(spark, folder)
    table = history_feature_table(bureau, balance, trend_periods=())
    names = [name for name, _, _ in fraction_columns(table.columns, 6, 12)]
    return table.select(APPLICANT, *names)


def run_all_history_stats(spark: SparkSession, folder: str) -> DataFrame:
    bureau, balance = _bureau_inputs(spark, folder)
    stats = applicant_history_stats(bureau, balance, (None,))
    return stats.select(APPLICANT, *stat_columns((None,)))


def run_multi_period_history_features(spark: SparkSession, folder: str) -> DataFrame:
    bureau, balance = _bureau_inputs(spark, folder)
    return history_feature_table(bureau, balance, (3, 6, 12, 24), (3, 6, 12, 24), ((3, 12), (6, 24)))


def run_credit_lookback_stats(spark: SparkSession, folder: str) -> DataFrame:
    balance = CreditTables(spark, folder).bureau_balance()
    stats = credit_history_stats(balance, STANDARD_PERIODS)
    return stats.select(CREDIT, *stat_columns(STANDARD_PERIODS))


def run_history_features(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the standard history table to ``output``, replacing what is there, and return it as written.

    Without ``output`` a new shared working folder is used.
    """
    tables = CreditTables(spark, folder)
    bureau, balance = _bureau_inputs(spark, folder)
    output = output or fresh_folder(spark, "history-features")
    features = history_features(application_keys(tables, distinct=False), bureau, balance)
    features.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def run_history_feature_table(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the features of every applicant in ``bureau``, for later runs to reuse, and return them as written.

    ``output`` is replaced; without it a new shared working folder is used.
    """
    output = output or fresh_folder(spark, "history-feature-table")
    history_feature_table(*_bureau_inputs(spark, folder)).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)
