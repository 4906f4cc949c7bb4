"""Application feature jobs: one feature row per application.

The standard application table stacks training and scoring applications,
clears the two placeholder values, and adds 150 columns: the origin tag, 20
ratios and differences, the weighted score sum, two threshold flags, five
statistics over the external scores, 41 peer-group statistics and 80
deviations from them.  Row features are single projections; the peer
statistics take one grouping-sets aggregate and seven joins against small,
size-checked tables (see :mod:`riskloom.operators.peers`).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.arithmetic import (
    difference,
    flag_below,
    is_missing,
    product,
    ratio,
    weighted_sum,
)
from riskloom.functions.rowstats import row_max, row_mean, row_median, row_min, row_sum
from riskloom.operators.applications import (
    APPLICANT,
    ORIGIN,
    null_sentinels,
    stack_applications,
)
from riskloom.operators.peers import (
    _stat_column,
    attach_peer_statistics,
    deviation_names,
    peer_aggregates,
    peer_deviations,
    peer_statistics,
)
from riskloom.operators.ranks import medians
from riskloom.plans.recipes import (
    DIFFERENCE_FEATURES,
    EXTERNAL_SOURCE_WEIGHTS,
    EXTERNAL_SOURCES,
    MISSING_FLAGS,
    PEER_KEY_COLUMNS,
    PEER_RECIPES,
    PRODUCT_FEATURES,
    RATIO_FEATURES,
    ROW_STATISTICS,
    THRESHOLD_FLAGS,
    PeerRecipe,
    peer_feature_names,
)
from riskloom.sources.tables import CreditTables

RATIO_NAMES = [name for name, *_ in RATIO_FEATURES]
FLAG_NAMES = [name for name, *_ in THRESHOLD_FLAGS]
ROW_STAT_NAMES = [f"external_sources_{s}" for s in ROW_STATISTICS]
WEIGHTED_NAME = "external_sources_weighted"


def ratio_columns() -> dict[str, Column]:
    """The ratio and difference features; ``cnt_non_child`` feeds later ratios."""
    cols: dict[str, Column] = {}
    for name, num, den, offset in RATIO_FEATURES:
        if name in DIFFERENCE_FEATURES:
            cols[name] = difference(num, den)
        else:
            source = cols.get(den, F.col(den))
            cols[name] = ratio(num, source, offset)
    return cols


def score_columns() -> dict[str, Column]:
    """Weighted sum and row statistics of the external scores."""
    stats = {
        "min": row_min(EXTERNAL_SOURCES),
        "max": row_max(EXTERNAL_SOURCES),
        "sum": row_sum(EXTERNAL_SOURCES),
        "mean": row_mean(EXTERNAL_SOURCES),
        "nanmedian": row_median(EXTERNAL_SOURCES),
    }
    cols = {WEIGHTED_NAME: weighted_sum(EXTERNAL_SOURCE_WEIGHTS)}
    cols.update({f"external_sources_{s}": stats[s] for s in ROW_STATISTICS})
    return cols


def flag_columns() -> dict[str, Column]:
    return {name: flag_below(column, threshold) for name, column, threshold in THRESHOLD_FLAGS}


def optional_score_columns() -> dict[str, Column]:
    """Products of the scores and missing-score flags (off in the standard table)."""
    cols = {name: product(columns) for name, columns in PRODUCT_FEATURES.items()}
    cols.update({name: is_missing(column) for name, column in MISSING_FLAGS.items()})
    return cols


def with_row_features(df: DataFrame) -> DataFrame:
    """Add the 28 row features in the standard order: ratios, weighted sum, flags, statistics."""
    scores = score_columns()
    ordered: dict[str, Column] = dict(ratio_columns())
    ordered[WEIGHTED_NAME] = scores.pop(WEIGHTED_NAME)
    ordered.update(flag_columns())
    ordered.update(scores)
    return df.select("*", *[c.alias(n) for n, c in ordered.items()])


def clean_applications(train: DataFrame, test: DataFrame) -> DataFrame:
    """Stacked applications with the placeholder values read as missing."""
    return null_sentinels(stack_applications(train, test))


def application_features(train: DataFrame, test: DataFrame,
                         recipes: Sequence[PeerRecipe] = PEER_RECIPES) -> DataFrame:
    """The standard application feature table: input columns, type and 150 features."""
    base = with_row_features(clean_applications(train, test))
    input_columns = base.columns
    with_peers = peer_aggregates(base, recipes)
    with_dev = peer_deviations(with_peers, recipes)
    return with_dev.select(*input_columns, *peer_feature_names(tuple(recipes)), *deviation_names(recipes))


def peer_features_for_new(reference: DataFrame, new_rows: DataFrame,
                          recipes: Sequence[PeerRecipe] = PEER_RECIPES) -> DataFrame:
    """Peer features of ``new_rows`` computed from ``reference`` rows only."""
    stats = peer_statistics(reference, recipes)
    return attach_peer_statistics(new_rows, stats, recipes)


def peer_stats_long(population: DataFrame, recipes: Sequence[PeerRecipe] = PEER_RECIPES) -> DataFrame:
    """One row per (peer feature, group): the statistics themselves, for reuse at scoring time."""
    stats = peer_statistics(population, recipes)
    entries = []
    for r in recipes:
        for name, column, agg in r.features():
            entries.append(
                F.when(F.col("key_set") == r.key_set,
                       F.array(F.struct(F.lit(name).alias("feature"),
                                        F.col(_stat_column(column, agg)).alias("value"))))
            )
    per_row = F.flatten(F.array(*[F.coalesce(e, F.array().cast("array<struct<feature:string,value:double>>"))
                                  for e in entries]))
    exploded = stats.select(*PEER_KEY_COLUMNS, "n_rows", F.explode(per_row).alias("f"))
    return exploded.select(F.col("f.feature").alias("feature"), *PEER_KEY_COLUMNS, "n_rows",
                           F.col("f.value").alias("value"))


def _peer_values(population: DataFrame, recipes: Sequence[PeerRecipe]) -> DataFrame:
    """Every value that a recipe summarises, with the row's peer group: ``key_set``, the key columns, ``value_column``, ``value``."""
    wanted = [
        F.when(
            reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in r.keys]),
            F.struct(
                F.lit(r.key_set).alias("key_set"),
                *[(F.col(k) if k in r.keys else F.lit(None).cast(population.schema[k].dataType)).alias(k) for k in PEER_KEY_COLUMNS],
                F.lit(c).alias("value_column"),
                F.col(c).cast("double").alias("value"),
            ),
        )
        for r in recipes
        for c in r.value_columns()
    ]
    return population.select(F.explode(F.array_compact(F.array(*wanted))).alias("x")).select("x.*")


def peer_value_distribution(population: DataFrame, recipes: Sequence[PeerRecipe] = PEER_RECIPES) -> DataFrame:
    """Per (key set, value column, group): count, minimum and exact median of the non-null values.

    Equal values are counted before anything is shuffled, and the middle ones are
    found by rank, so a large group is spread over many tasks.
    """
    group = F.struct("key_set", *PEER_KEY_COLUMNS, "value_column").alias("peers")
    counted = _peer_values(population, recipes).groupBy(group, "value").agg(F.count("value").alias("n"))
    return medians(counted, ["peers"], "value", "n").select(
        "peers.key_set", *[f"peers.{k}" for k in PEER_KEY_COLUMNS], "peers.value_column", "n_values", "min_value", "median_value"
    )


def approximate_peer_medians(population: DataFrame, recipes: Sequence[PeerRecipe] = PEER_RECIPES, accuracy: int = 10_000) -> DataFrame:
    """Per (key set, value column, group): count and approximate median, from a sketch that merges before the shuffle."""
    return _peer_values(population, recipes).groupBy("key_set", *PEER_KEY_COLUMNS, "value_column").agg(
        F.count("value").alias("n_values"), F.percentile_approx("value", 0.5, accuracy).alias("approx_median")
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables.


def _splits(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    tables = CreditTables(spark, folder)
    return tables.application_train(), tables.application_test()


def run_applicant_union(spark: SparkSession, folder: str) -> DataFrame:
    return stack_applications(*_splits(spark, folder))


def run_sentinel_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = clean_applications(*_splits(spark, folder))
    return cleaned.select(APPLICANT, ORIGIN, "CODE_GENDER", "DAYS_LAST_PHONE_CHANGE")


def run_application_ratio_features(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = clean_applications(*_splits(spark, folder))
    cols = ratio_columns()
    return cleaned.select(APPLICANT, ORIGIN, *[cols[n].alias(n) for n in RATIO_NAMES])


def run_application_threshold_flags(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = clean_applications(*_splits(spark, folder))
    return cleaned.select(APPLICANT, ORIGIN, *[c.alias(n) for n, c in flag_columns().items()])


def run_external_source_row_stats(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = clean_applications(*_splits(spark, folder))
    return cleaned.select(APPLICANT, ORIGIN, *[c.alias(n) for n, c in score_columns().items()])


def run_external_source_products_flags(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = clean_applications(*_splits(spark, folder))
    return cleaned.select(APPLICANT, ORIGIN, *[c.alias(n) for n, c in optional_score_columns().items()])


def run_application_features(spark: SparkSession, folder: str) -> DataFrame:
    return application_features(*_splits(spark, folder))


def run_peer_recipe_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    population = clean_applications(*_splits(spark, folder))
    with_peers = peer_aggregates(population, PEER_RECIPES)
    return with_peers.select(APPLICANT, ORIGIN, *peer_feature_names())


def run_peer_stats_long(spark: SparkSession, folder: str) -> DataFrame:
    return peer_stats_long(clean_applications(*_splits(spark, folder)))


def run_peer_group_min_median(spark: SparkSession, folder: str) -> DataFrame:
    return peer_value_distribution(clean_applications(*_splits(spark, folder)))


def run_approx_peer_median(spark: SparkSession, folder: str) -> DataFrame:
    return approximate_peer_medians(clean_applications(*_splits(spark, folder)))


def run_attach_peer_stats_to_new(spark: SparkSession, folder: str) -> DataFrame:
    train, test = _splits(spark, folder)
    reference = null_sentinels(train)
    new_rows = null_sentinels(test)
    scored = peer_features_for_new(reference, new_rows)
    return scored.select(APPLICANT, *peer_feature_names())
