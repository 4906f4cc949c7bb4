"""Look-back statistics, recency trends and period fractions of monthly levels.

Statistics come from sums that add up: monthly rows are summed per credit for all
look-backs at once, and the sums of an entity's credits are added.  Nothing is
kept by month, so little is shuffled.

Only trends need the order of the rows.  They start from a compact linked table,
one row per (entity, credit, month, level) with a row count (see
:mod:`riskloom.operators.balance`), in two steps:

1. per (entity, month): the part of the trend's ``sum(x*y)`` that falls inside the
   month (a window ordered by credit and level within the month);
2. per entity: a window over at most one row per month adds the rows of all
   newer months to each month's positions.

Positions number an entity's rows 0, 1, 2, ... in order of month descending,
credit ascending, level ascending.  Every look-back ``month >= -P`` is a
prefix of that order, so a single numbering serves all periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.arithmetic import fraction
from riskloom.functions.moments import (
    DECIMAL,
    moment_statistics,
    moment_terms,
    recency_slope,
    slope_terms,
)
from riskloom.operators.balance import CREDIT, LEVEL, MONTH, UNKNOWN, dealt

LEVEL_AGGREGATES = ("sum", "mean", "max", "std", "skew", "kurt")
UNKNOWN_AGGREGATES = ("sum", "mean")
KNOWN_AGGREGATES = ("sum", "mean", "max", "min", "std", "count", "skew", "kurt")


def period_prefix(period: int | None) -> str:
    """Name prefix of a look-back: ``last_6_``, or ``all_installment_`` for the whole history."""
    return "all_installment_" if period is None else f"last_{period}_"


def trend_name(period: int) -> str:
    return f"{period}_period_trend_{LEVEL}"


def month_summary(linked: DataFrame, key: str) -> DataFrame:
    """Aggregate linked groups to one row per (key, month).

    ``linked`` needs columns key, SK_ID_BUREAU, MONTHS_BALANCE, level,
    ``n_rows`` and ``n_unknown``.  Padded groups (missing month) form their
    own month row with ``n_levels = 0``.  ``xy_within`` is the sum of
    ``position_in_month * level`` over the month's rows, where rows are
    ordered by credit then level.  Rows are dealt by key once, for this and
    for what follows by key.
    """
    within = Window.partitionBy(key, MONTH).orderBy(CREDIT, LEVEL).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    before = (F.sum("n_rows").over(within) - F.col("n_rows")).alias("before")
    c, lv = "CAST(n_rows AS DECIMAL(38,0))", f"CAST({LEVEL} AS DECIMAL(38,0))"
    n, lvl = "n_rows", f"CAST({LEVEL} AS BIGINT)"
    return (
        dealt(linked, key)
        .select("*", before)
        .withColumn(
            "xy_within",
            F.expr(
                f"CASE WHEN {LEVEL} = 0 THEN CAST(0 AS {DECIMAL}) ELSE "
                f"CAST({lv} * ({c} * CAST(before AS {DECIMAL}) + CAST({c} * ({c} - 1) / 2 AS {DECIMAL})) AS {DECIMAL}) END"
            ),
        )
        .groupBy(key, MONTH)
        .agg(
            F.expr(f"sum({n})").alias("n_rows"),
            F.expr(f"sum(CASE WHEN {LEVEL} IS NOT NULL THEN {n} ELSE 0L END)").alias("n_levels"),
            F.expr(f"sum({n} * {lvl})").alias("s1"),
            F.expr(f"sum({n} * {lvl} * {lvl})").alias("s2"),
            F.expr(f"sum({n} * {lvl} * {lvl} * {lvl})").alias("s3"),
            F.expr(f"sum({n} * {lvl} * {lvl} * {lvl} * {lvl})").alias("s4"),
            F.expr("sum(n_unknown)").alias("n_unknown"),
            F.expr(f"min({LEVEL})").alias("min_level"),
            F.expr(f"max({LEVEL})").alias("max_level"),
            F.expr("sum(xy_within)").alias("xy_within"),
        )
    )


def every_period(periods: Sequence[int | None], trend_periods: Sequence[int] = ()) -> list[int | None]:
    """The look-backs of statistics and trends, each once, in the order that numbers their sums."""
    if None in trend_periods:
        raise ValueError("a trend needs a finite look-back")
    return list(dict.fromkeys([*periods, *trend_periods]))


#: Sums of a look-back by name, as aggregates of counted monthly rows.
_SUMS = {
    "rows": ("sum", "n_rows"),
    "n": ("sum", f"CASE WHEN {LEVEL} IS NOT NULL THEN n_rows ELSE 0L END"),
    **{f"s{k}": ("sum", " * ".join(["n_rows"] + [f"CAST({LEVEL} AS BIGINT)"] * k)) for k in (1, 2, 3, 4)},
    "u": ("sum", "n_unknown"),
    "min": ("min", LEVEL),
    "max": ("max", LEVEL),
}


def _in_period(period: int | None, expr: str) -> str:
    return expr if period is None else f"CASE WHEN {MONTH} >= {-period} THEN {expr} END"


def lookback_sums(rows: DataFrame, key: str, periods: Sequence[int | None]) -> DataFrame:
    """Per key, the sums that the statistics of each look-back are made of, named ``p{i}_{sum}``.

    ``rows`` needs columns key, MONTHS_BALANCE, level, ``n_rows`` and ``n_unknown``.  The sums
    add up, so no row needs to meet the others of its month.  A sum without rows is missing.
    """
    aggs = [
        F.expr(f"{agg}({_in_period(p, expr)})").alias(f"p{i}_{name}")
        for i, p in enumerate(periods) for name, (agg, expr) in _SUMS.items()
    ]
    return rows.groupBy(key).agg(*aggs) if aggs else rows.select(key).distinct()


def added_sums(sums: DataFrame, key: str, periods: Sequence[int | None], trend_periods: Sequence[int] = ()) -> DataFrame:
    """The sums of :func:`lookback_sums`, and of :func:`trend_products`, of all rows of a key added up."""
    names = [(agg, f"p{i}_{name}") for i in range(len(periods)) for name, (agg, _) in _SUMS.items()]
    names += [("sum", f"xy_{p}") for p in trend_periods]
    # An entity has few sums, so adding some up before they are dealt would hold nearly all of them in memory.
    return dealt(sums, key).groupBy(key).agg(*[F.expr(f"{agg}({name})").alias(name) for agg, name in names])


def trend_products(months: DataFrame, key: str, periods: Sequence[int]) -> DataFrame:
    """Per key, ``xy_{period}``: the sum of position times level, from a :func:`month_summary` table."""
    newest_first = Window.partitionBy(key).orderBy(F.col(MONTH).desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    before_month = (F.sum("n_levels").over(newest_first) - F.col("n_levels")).alias("before_month")
    products = months.select("*", before_month).withColumn(
        "xy", F.expr(f"CAST(xy_within + CAST(s1 AS {DECIMAL}) * CAST(before_month AS {DECIMAL}) AS {DECIMAL})")
    )
    return products.groupBy(key).agg(*[F.expr(f"sum({_in_period(p, 'xy')})").alias(f"xy_{p}") for p in periods])


def lookback_summary(
    summary: DataFrame,
    key: str,
    periods: Sequence[int | None],
    trend_periods: Sequence[int] = (),
    degenerate: str = "zero",
    aggregates: dict[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Per-key look-back statistics from the sums of :func:`every_period`, one row per key.

    For each period P (``None`` = whole history) and each requested aggregate
    the output has ``{prefix}{column}_{aggregate}``; for each trend period
    ``{P}_period_trend_bureau_balance_dpd_level``.  ``aggregates`` maps the
    level and unknown-flag column names to the aggregates to produce.
    """
    if aggregates is None:
        aggregates = {LEVEL: LEVEL_AGGREGATES, UNKNOWN: UNKNOWN_AGGREGATES}
    for column, aggs in aggregates.items():
        unknown = [a for a in aggs if a not in KNOWN_AGGREGATES]
        if unknown:
            raise ValueError(f"unknown aggregates for {column}: {unknown}")
    all_periods = every_period(periods, trend_periods)
    added = [f"p{i}_{name}" for i in range(len(all_periods)) for name, (agg, _) in _SUMS.items() if agg == "sum"]
    summary = summary.withColumns({name: F.coalesce(name, F.lit(0).cast("long")) for name in added})

    # Stage the expensive exact terms as columns so each is computed once.
    terms: dict[str, str] = {}
    for i, p in enumerate(all_periods):
        q = f"p{i}_"
        if p in periods:
            terms.update(moment_terms(f"{q}n", f"{q}s1", f"{q}s2", f"{q}s3", f"{q}s4", q))
        if p in trend_periods:
            terms.update(slope_terms(f"{q}n", f"{q}s1", f"xy_{p}", q))
    staged = summary.select("*", *[F.expr(sql).alias(name) for name, sql in terms.items()])

    out: list[Column] = [F.col(key)]
    for i, p in enumerate(all_periods):
        if p not in periods:
            continue
        out += statistic_columns(f"p{i}_", period_prefix(p), aggregates, degenerate)
    for p in trend_periods:
        q = f"p{all_periods.index(p)}_"
        out.append(F.expr(recency_slope(f"{q}n", f"{q}s1", f"xy_{p}", q)).alias(trend_name(p)))
    return staged.select(*out)


def statistic_columns(q: str, prefix: str, aggregates: dict[str, Sequence[str]], degenerate: str = "zero") -> list[Column]:
    """The wanted statistics of one window, named ``{prefix}{column}_{aggregate}``.

    Reads the window's sums and their :func:`moment_terms`, all of which have names that start with ``q``.
    """
    moments = moment_statistics(f"{q}n", f"{q}min", f"{q}max", q, degenerate)
    # Skewness and kurtosis of a window holding a missing level are missing.
    level_sql = {
        "sum": f"CAST({q}s1 AS BIGINT)",
        "mean": f"CASE WHEN {q}n > 0 THEN CAST({q}s1 AS DOUBLE) / CAST({q}n AS DOUBLE) END",
        "max": f"CAST({q}max AS DOUBLE)",
        "min": f"CAST({q}min AS DOUBLE)",
        "count": f"CAST({q}n AS BIGINT)",
        "std": moments["std"],
        "skew": f"CASE WHEN {q}rows <= {q}n THEN {moments['skew']} END",
        "kurt": f"CASE WHEN {q}rows <= {q}n THEN {moments['kurt']} END",
    }
    unknown_sql = {
        "sum": f"CAST({q}u AS BIGINT)",
        "mean": f"CASE WHEN {q}rows > 0 THEN CAST({q}u AS DOUBLE) / CAST({q}rows AS DOUBLE) END",
        "count": f"CAST({q}rows AS BIGINT)",
    }
    out = []
    for column, wanted in aggregates.items():
        source = level_sql if column == LEVEL else unknown_sql
        for agg in wanted:
            if agg not in source:
                raise ValueError(f"aggregate {agg} is not available for {column}")
            out.append(F.expr(source[agg]).alias(f"{prefix}{column}_{agg}"))
    return out


def moving_summary(
    months: DataFrame, key: str, period: int, ahead: int, aggregates: dict[str, Sequence[str]] | None = None
) -> DataFrame:
    """The look-back statistics as they stood in every month of a :func:`month_summary` table.

    One row per key and month that has rows.  Month M looks back on M-``period`` to M, both
    included; ``next_{ahead}_{level}_max`` is the highest level of the ``ahead`` months after M.
    The windows run over at most one row per month.
    """
    if aggregates is None:
        aggregates = {LEVEL: LEVEL_AGGREGATES, UNKNOWN: UNKNOWN_AGGREGATES}
    by_month = Window.partitionBy(key).orderBy(MONTH)
    past, future = by_month.rangeBetween(-period, 0), by_month.rangeBetween(1, ahead)
    sums = {"rows": "n_rows", "n": "n_levels", "s1": "s1", "s2": "s2", "s3": "s3", "s4": "s4", "u": "n_unknown"}
    known = months.where(F.col(MONTH).isNotNull())
    moved = known.select(
        key,
        MONTH,
        *[F.sum(column).over(past).alias(f"w_{name}") for name, column in sums.items()],
        F.min("min_level").over(past).alias("w_min"),
        F.max("max_level").over(past).alias("w_max"),
        F.max("max_level").over(future).cast("double").alias(f"next_{ahead}_{LEVEL}_max"),
    )
    terms = moment_terms("w_n", "w_s1", "w_s2", "w_s3", "w_s4", "w_")
    staged = moved.select("*", *[F.expr(sql).alias(name) for name, sql in terms.items()])
    return staged.select(key, MONTH, *statistic_columns("w_", period_prefix(period), aggregates), f"next_{ahead}_{LEVEL}_max")


def fraction_columns(columns: Sequence[str], short: int, long: int) -> list[tuple[str, str, str]]:
    """Pair ``last_{short}_X`` with ``last_{long}_X`` by suffix, sorted by name.

    Returns (fraction name, short column, long column).  Trend columns start
    with a digit and are not paired.
    """
    short_prefix, long_prefix = period_prefix(short), period_prefix(long)
    suffixes = sorted(c[len(short_prefix):] for c in columns if c.startswith(short_prefix))
    pairs = []
    for suffix in suffixes:
        if long_prefix + suffix in columns:
            pairs.append((f"last_{short}by{long}_fraction_{suffix}", short_prefix + suffix, long_prefix + suffix))
    return pairs


def period_fractions(features: DataFrame, key: str, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Short-period statistic over long-period statistic for every matching column.

    Non-zero over zero is a signed infinity; ``0/0`` and missing operands are 0.0.
    """
    cols = [F.col(key)]
    for short, long in pairs:
        for name, s, lg in fraction_columns(features.columns, short, long):
            cols.append(fraction(s, lg).alias(name))
    return features.select(*cols)


def with_period_fractions(features: DataFrame, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Append the fraction columns of :func:`period_fractions` to ``features``."""
    extra = {}
    for short, long in pairs:
        for name, s, lg in fraction_columns(features.columns, short, long):
            extra[name] = fraction(s, lg)
    return features.withColumns(extra)
