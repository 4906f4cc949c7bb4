"""Order statistics of monthly delinquency levels without sorting raw rows.

Levels take few distinct values, so an applicant's level distribution is a
short histogram (level -> row count) built with map-side partial
aggregation.  Medians, quartiles and recency positions are then read off
cumulative counts: the heaviest applicant costs as much as the number of
distinct levels it has, not the number of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.balance import APPLICANT, CREDIT, LEVEL, MONTH, in_lookback
from riskloom.operators.lookback import period_prefix
from riskloom.sources.workspace import fresh_folder

# Rows generated per task slice when expanding a counted group back into rows.
EXPANSION_CHUNK = 1_000_000


def level_histogram(linked: DataFrame, key: str = APPLICANT) -> DataFrame:
    """(key, level, n_rows) over linked groups; a NULL level (padded rows) is kept as its own bin."""
    return linked.groupBy(key, LEVEL).agg(F.sum("n_rows").alias("n_rows"))


def level_distribution(linked: DataFrame, key: str = APPLICANT, prefix: str = "all_installment_") -> DataFrame:
    """Count, minimum, exact median and interquartile range of the non-missing levels.

    Quartiles interpolate linearly at positions ``(n-1)q`` of the sorted
    levels (weighted ``percentile`` over the histogram).  The IQR is NULL if
    any row has a missing level or there is no level.
    """
    hist = level_histogram(linked, key)
    freq = F.col("n_rows")
    name = f"{prefix}{LEVEL}"
    out = hist.groupBy(key).agg(
        F.coalesce(F.sum(F.when(F.col(LEVEL).isNotNull(), freq)), F.lit(0)).cast("long").alias(f"{name}_count"),
        F.min(LEVEL).alias(f"{name}_min"),
        F.percentile(F.col(LEVEL), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), freq).alias("_q"),
        F.max(F.col(LEVEL).isNull()).alias("_has_missing"),
    )
    return out.select(
        key,
        f"{name}_count",
        f"{name}_min",
        F.col("_q")[1].cast("double").alias(f"{name}_median"),
        F.when(~F.col("_has_missing"), (F.col("_q")[2] - F.col("_q")[0]).cast("double")).alias(f"{name}_iqr"),
    )


def lookback_distribution(linked: DataFrame, periods: Sequence[int], key: str = APPLICANT) -> DataFrame:
    """Count, minimum, exact median and interquartile range of the levels in each look-back.

    All look-backs are read off one histogram per key, which counts each level
    once per period.  An empty look-back has count 0 and other values missing.
    """
    def rows_in(period: int):
        return F.sum(F.when(in_lookback(period), F.col("n_rows")).otherwise(0)).alias(f"_n{period}")

    hist = linked.groupBy(key, LEVEL).agg(*[rows_in(p) for p in periods])
    aggregates, columns = [], []
    for p in periods:
        name, n = f"{period_prefix(p)}{LEVEL}", F.col(f"_n{p}")
        aggregates += [
            F.sum(n).cast("long").alias(f"{name}_count"),
            F.min(F.when(n > 0, F.col(LEVEL))).alias(f"{name}_min"),
            F.percentile(F.col(LEVEL), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), n).alias(f"_q{p}"),
        ]
        columns += [
            f"{name}_count",
            f"{name}_min",
            F.col(f"_q{p}")[1].alias(f"{name}_median"),
            (F.col(f"_q{p}")[2] - F.col(f"_q{p}")[0]).alias(f"{name}_iqr"),
        ]
    return hist.groupBy(key).agg(*aggregates).select(key, *columns)


def rank_quantiles(linked: DataFrame, key: str = APPLICANT, quantiles=(0.25, 0.5, 0.75),
                   names=("approx_q1", "approx_median", "approx_q3")) -> DataFrame:
    """Level at rank ``ceil(q*n)`` (1-based, ascending) of the non-missing levels, per key.

    Read from cumulative histogram counts; exact, hence within any rank
    tolerance.  ``n_levels`` counts the non-missing levels; all quantiles are
    NULL when it is 0.
    """
    hist = level_histogram(linked, key)
    present = F.when(F.col(LEVEL).isNotNull(), F.col("n_rows")).otherwise(F.lit(0))
    running = Window.partitionBy(key).orderBy(F.col(LEVEL).asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(key)
    ranked = hist.select(
        key, LEVEL, F.sum(present).over(running).alias("_cum"), F.sum(present).over(whole).alias("_n")
    )
    aggs = [F.max("_n").cast("long").alias("n_levels")]
    for q, name in zip(quantiles, names):
        target = F.ceil(F.lit(q) * F.col("_n"))
        aggs.append(F.min(F.when(F.col(LEVEL).isNotNull() & (F.col("_cum") >= target), F.col(LEVEL))).alias(name))
    return ranked.groupBy(key).agg(*aggs)


def expand_counts(df: DataFrame, count: str, index: str = "_i", chunk: int = EXPANSION_CHUNK) -> DataFrame:
    """Turn each row with ``count = c`` into ``c`` rows numbered ``index = 0..c-1``.

    Counts above ``chunk`` are split and dealt over tasks, so one heavy group is
    expanded by many tasks; all others are expanded where they lie.  ``df`` is read
    twice, so it should be a stored table.
    """
    def numbered(rows: DataFrame, start, stop) -> DataFrame:
        return rows.withColumn(index, F.explode(F.sequence(start, stop - 1))).select(*df.columns, index)

    zero, total = F.lit(0).cast("long"), F.col(count).cast("long")
    chunked = df.where(total > chunk).withColumn("_chunk", F.explode(F.sequence(zero, F.floor((total - 1) / chunk).cast("long"))))
    start = F.col("_chunk") * chunk
    spread = chunked.repartition(*[F.col(c) for c in df.columns], F.col("_chunk"))
    return numbered(df.where(total.between(1, chunk)), zero, total).unionByName(numbered(spread, start, F.least(start + chunk, total)))


def recency_positions(linked: DataFrame, key: str = APPLICANT) -> DataFrame:
    """Row-level positions 0..n-1 per key, newest month first, then credit, then level.

    Rows with a missing month (padded credits) get no position.  Tied rows
    (same month, credit and level) are interchangeable.  The counted rows are
    numbered in one pass and stored before they are repeated.
    """
    newest_first = Window.partitionBy(key).orderBy(F.col(MONTH).desc(), CREDIT, LEVEL).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    before = (F.sum("n_rows").over(newest_first) - F.col("n_rows")).alias("_before")
    folder = fresh_folder(linked.sparkSession, "recency-positions")
    rows = linked.where(F.col(MONTH).isNotNull())
    rows.select(key, CREDIT, MONTH, LEVEL, "n_rows", before).write.parquet(folder)
    expanded = expand_counts(linked.sparkSession.read.parquet(folder), "n_rows")
    return expanded.select(key, CREDIT, MONTH, LEVEL, (F.col("_before") + F.col("_i")).cast("int").alias("position"))
