"""Jobs that expose intermediate tables and data-quality reports of the history features.

Row-level views (filled, decoded, linked, look-back rows and recency
positions) let a feature author inspect exactly what the aggregates see;
the reports show what the feature jobs drop or merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import audits
from riskloom.operators.applications import application_keys
from riskloom.operators.balance import (
    APPLICANT,
    CREDIT,
    LEVEL,
    MONTH,
    STATUS,
    UNKNOWN,
    balance_groups,
    credit_owners,
    decode_statuses,
    fill_missing,
    link_groups,
    link_rows,
    quarantine_statuses,
    validated_month_filter,
)
from riskloom.operators.distribution import (
    level_distribution,
    lookback_distribution,
    rank_quantiles,
    recency_positions,
)
from riskloom.plans.history import run_history_features
from riskloom.sources.tables import CreditTables
from riskloom.sources.workspace import fresh_folder

LINKED_COLUMNS = [APPLICANT, CREDIT, MONTH, STATUS, LEVEL, UNKNOWN]


def lookback_rows(bureau: DataFrame, balance: DataFrame, period: int) -> DataFrame:
    """Linked monthly rows in the ``period``-month look-back (padded rows excluded).

    Older rows are dropped before the join but their statuses are still decoded.
    """
    rows = balance.select(CREDIT, MONTH, STATUS).where(validated_month_filter(-period))
    return link_rows(bureau, rows, min_month=-period, keep_unmatched=False).select(*LINKED_COLUMNS)


def split_statuses(balance: DataFrame, quarantine_path: str, clean_path: str) -> tuple[DataFrame, DataFrame]:
    """Write rows with a non-standard status to ``quarantine_path`` and the rest to ``clean_path``.

    Both folders are replaced.  Returns the two written tables read back.
    """
    kept, quarantined = quarantine_statuses(balance)
    quarantined.write.mode("overwrite").parquet(quarantine_path)
    kept.write.mode("overwrite").parquet(clean_path)
    spark = balance.sparkSession
    return spark.read.parquet(clean_path), spark.read.parquet(quarantine_path)


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables.


def run_balance_fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    return fill_missing(CreditTables(spark, folder).bureau_balance())


def run_status_level_decode(spark: SparkSession, folder: str) -> DataFrame:
    return decode_statuses(fill_missing(CreditTables(spark, folder).bureau_balance()))


def run_credit_months_linked(spark: SparkSession, folder: str) -> DataFrame:
    tables = CreditTables(spark, folder)
    return link_rows(tables.bureau([APPLICANT, CREDIT]), tables.bureau_balance()).select(*LINKED_COLUMNS)


def run_lookback_window_rows(spark: SparkSession, folder: str) -> DataFrame:
    tables = CreditTables(spark, folder)
    return lookback_rows(tables.bureau([APPLICANT, CREDIT]), tables.bureau_balance(), 6)


def _linked_groups(tables: CreditTables) -> DataFrame:
    return link_groups(credit_owners(tables.bureau([APPLICANT, CREDIT])), balance_groups(tables.bureau_balance()))


def run_recency_position(spark: SparkSession, folder: str) -> DataFrame:
    return recency_positions(_linked_groups(CreditTables(spark, folder)))


def run_history_level_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return level_distribution(_linked_groups(CreditTables(spark, folder)))


def run_lookback_level_distribution(spark: SparkSession, folder: str) -> DataFrame:
    tables = CreditTables(spark, folder)
    groups = balance_groups(tables.bureau_balance(), min_month=-12)
    return lookback_distribution(link_groups(credit_owners(tables.bureau([APPLICANT, CREDIT])), groups), (6, 12))


def run_approx_history_iqr(spark: SparkSession, folder: str) -> DataFrame:
    return rank_quantiles(_linked_groups(CreditTables(spark, folder)))


def run_status_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_folder(spark, "status-split")
    _, quarantined = split_statuses(
        CreditTables(spark, folder).bureau_balance(), f"{out}/quarantine", f"{out}/clean"
    )
    return quarantined.select(CREDIT, MONTH, STATUS)


def run_application_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    tables = CreditTables(spark, folder)
    return audits.application_key_audit(tables.application_train(), tables.application_test())


def run_bureau_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    tables = CreditTables(spark, folder)
    return audits.bureau_key_audit(tables.bureau(), application_keys(tables))


def run_orphan_balance_rows(spark: SparkSession, folder: str) -> DataFrame:
    tables = CreditTables(spark, folder)
    return audits.orphan_balance_rows(tables.bureau_balance(), tables.bureau([CREDIT]))


def run_balance_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    return audits.balance_duplicate_report(CreditTables(spark, folder).bureau_balance())


def run_credit_history_coverage(spark: SparkSession, folder: str) -> DataFrame:
    tables = CreditTables(spark, folder)
    return audits.credit_history_coverage(tables.bureau([APPLICANT, CREDIT]), tables.bureau_balance())


def run_applicant_spine(spark: SparkSession, folder: str) -> DataFrame:
    tables = CreditTables(spark, folder)
    return audits.applicant_spine(tables.bureau([APPLICANT]), application_keys(tables))


def run_approx_spine_count(spark: SparkSession, folder: str) -> DataFrame:
    tables = CreditTables(spark, folder)
    return audits.approximate_spine_counts(
        application_keys(tables, distinct=False), tables.bureau([APPLICANT, CREDIT]),
        tables.bureau_balance([CREDIT]),
    )


def run_feature_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audits.missing_profile(run_history_features(spark, folder))
