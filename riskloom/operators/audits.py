"""Data-quality reports on the input tables and the feature tables.

The history features silently drop or merge some input: credits without an
owner, repeated rows, months reported twice.  These reports make that
visible.  Each one aggregates map-side before joining, so a single credit or
applicant holding a large share of the rows is collapsed before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators.balance import APPLICANT, CREDIT, MONTH, STATUS


def application_key_audit(train: DataFrame, test: DataFrame) -> DataFrame:
    """Application ids with more than one row across both tables.

    Columns: SK_ID_CURR, n_train_rows, n_test_rows, n_distinct_rows (distinct
    full rows over the scoring table's columns, NULLs equal), in_both.  A column
    that the training table lacks is missing in its rows.
    Only rows of repeated ids reach the wide distinct aggregation.
    """
    columns = list(test.columns)
    rows = test.withColumn("_train", F.lit(0)).unionByName(
        train.select(*[c for c in columns if c in train.columns], F.lit(1).alias("_train")), allowMissingColumns=True
    )
    repeated = rows.groupBy(APPLICANT).count().where(F.col("count") > 1).select(APPLICANT)
    candidates = rows.join(repeated, APPLICANT, "left_semi")
    per_row = candidates.groupBy(*columns).agg(
        F.sum("_train").alias("n_train"), F.sum(1 - F.col("_train")).alias("n_test")
    )
    out = per_row.groupBy(APPLICANT).agg(
        F.sum("n_train").cast("long").alias("n_train_rows"),
        F.sum("n_test").cast("long").alias("n_test_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
    )
    return out.withColumn("in_both", (F.col("n_train_rows") > 0) & (F.col("n_test_rows") > 0))


def bureau_key_audit(bureau: DataFrame, applicants: DataFrame) -> DataFrame:
    """Credits listed more than once or owned by someone outside the applications.

    ``applicants`` holds SK_ID_CURR of the application tables.  Columns:
    SK_ID_BUREAU, n_rows, n_distinct_rows, n_owners, owner_is_applicant.
    """
    known = applicants.select(APPLICANT).distinct().withColumn("_known", F.lit(True))
    owners = bureau.groupBy(CREDIT, APPLICANT).agg(F.count(F.lit(1)).alias("_n"))
    owners = owners.join(known, APPLICANT, "left")
    per_credit = owners.groupBy(CREDIT).agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_owners"),
        F.min(F.coalesce(F.col("_known"), F.lit(False))).alias("owner_is_applicant"),
    )
    flagged = per_credit.where((F.col("n_rows") > 1) | ~F.col("owner_is_applicant"))
    distinct_rows = (
        bureau.join(flagged.select(CREDIT), CREDIT, "left_semi")
        .distinct()
        .groupBy(CREDIT)
        .agg(F.count(F.lit(1)).alias("n_distinct_rows"))
    )
    return flagged.join(distinct_rows, CREDIT, "left").select(
        CREDIT, "n_rows", "n_distinct_rows", "n_owners", "owner_is_applicant"
    )


def balance_by_credit(balance: DataFrame) -> DataFrame:
    """Per credit of the monthly table: rows, rows without month, month range."""
    return balance.groupBy(CREDIT).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(MONTH).isNull()).alias("n_null_month"),
        F.min(MONTH).alias("min_month"),
        F.max(MONTH).alias("max_month"),
    )


def orphan_balance_rows(balance: DataFrame, bureau: DataFrame) -> DataFrame:
    """Credits of the monthly table that the credit table does not list."""
    listed = bureau.select(CREDIT).distinct()
    return balance_by_credit(balance).join(listed, CREDIT, "left_anti")


def balance_duplicate_report(balance: DataFrame) -> DataFrame:
    """(credit, month) pairs reported more than once and whether their statuses disagree.

    A missing month is a value of its own; a missing status counts as one status.
    """
    per_status = balance.groupBy(CREDIT, MONTH, STATUS).agg(F.count(F.lit(1)).alias("_n"))
    out = per_status.groupBy(CREDIT, MONTH).agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_statuses")
    )
    return out.where(F.col("n_rows") > 1).withColumn("conflicting", F.col("n_statuses") > 1)


def credit_history_coverage(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """Per applicant of the credit table: credits, credits with months, monthly rows, month range."""
    owned = bureau.select(APPLICANT, CREDIT).distinct()
    per_credit = balance_by_credit(balance)
    joined = owned.join(per_credit, CREDIT, "left")
    return joined.groupBy(APPLICANT).agg(
        F.count(F.lit(1)).alias("n_credits"),
        F.count("n_rows").alias("n_credits_with_months"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("n_month_rows"),
        F.min("min_month").alias("first_month"),
        F.max("max_month").alias("last_month"),
    )


def applicant_spine(bureau: DataFrame, applicants: DataFrame) -> DataFrame:
    """Distinct owners of the credit table and whether each is a known application."""
    known = applicants.select(APPLICANT).distinct().withColumn("_known", F.lit(True))
    owners = bureau.select(APPLICANT).distinct()
    return owners.join(known, APPLICANT, "left").select(
        APPLICANT, F.coalesce(F.col("_known"), F.lit(False)).alias("in_applications")
    )


def approximate_spine_counts(applicants: DataFrame, bureau: DataFrame, balance: DataFrame,
                             relative_sd: float = 0.005) -> DataFrame:
    """HyperLogLog estimates of distinct applicants, credits and applicants with months.

    One aggregation over a tagged union, so no cross join of single-row results.
    """
    with_months = bureau.select(APPLICANT, CREDIT).join(
        balance.select(CREDIT).distinct(), CREDIT, "left_semi"
    )
    tagged = (
        applicants.select(F.lit("a").alias("_t"), F.col(APPLICANT).alias("_v"))
        .unionByName(bureau.select(F.lit("c").alias("_t"), F.col(CREDIT).alias("_v")))
        .unionByName(with_months.select(F.lit("m").alias("_t"), F.col(APPLICANT).alias("_v")))
    )

    def est(tag: str) -> F.Column:
        return F.approx_count_distinct(F.when(F.col("_t") == tag, F.col("_v")), relative_sd)

    return tagged.agg(
        est("a").alias("approx_applicants"),
        est("c").alias("approx_credits"),
        est("m").alias("approx_applicants_with_months"),
    )


def missing_profile(table: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, infinities (0 for non-floating columns) and zeros (-0.0 included)."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    items = []
    for i, field in enumerate(table.schema.fields):
        c = F.col(f"`{field.name}`")
        floating = isinstance(field.dataType, (T.DoubleType, T.FloatType))
        numeric = isinstance(field.dataType, T.NumericType)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        inf = F.count_if(c.isin(float("inf"), float("-inf"))) if floating else F.lit(0).cast("long")
        aggs.append(inf.alias(f"i{i}"))
        zero = F.count_if(c == F.lit(0)) if numeric else F.lit(0).cast("long")
        aggs.append(zero.alias(f"z{i}"))
        items.append(
            F.struct(F.lit(field.name).alias("column_name"), F.col(f"n{i}").alias("n_null"),
                     F.col(f"i{i}").alias("n_infinite"), F.col(f"z{i}").alias("n_zero"))
        )
    totals = table.agg(*aggs)
    exploded = totals.select("n_rows", F.explode(F.array(*items)).alias("p"))
    return exploded.select("p.column_name", "n_rows", "p.n_null", "p.n_infinite", "p.n_zero")
