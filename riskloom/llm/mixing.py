"""Mixing sources to target weights by Pareto order sampling.

Every source gets a share of the words of the mix by its weight, up to a number
of copies of itself.  The whole copies that all documents of a source are
certain of are taken at once.  The rest is a sample in which every document has
an inclusion chance of its own, in proportion to its merit: by default the root
of its size, as long texts are rare and teach long contexts.  Each document draws
a number, its odds divided by the odds of its inclusion rank it, and documents
are taken in this order until the words that are missing are reached.

Merits are rounded to sixteen steps for each doubling, so the proportion that gives a
source the words it misses follows from the words of at most about a thousand steps.

Ranks are first counted in narrow intervals.  Only the interval in which a
source's sample ends is put in order, so no task sorts a whole source.

Defined results: sources are told apart by name, and a missing name is a source
of its own, ordered last; a missing or empty text has size 0 and is never taken;
equal ids draw equal numbers, rows without id draw by their whole content, and
reruns agree; a merit that is missing or not positive counts as 1; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.sources.workspace import fresh_folder

INTERVALS = 1 << 14
MERIT_STEPS, MOST_DOUBLINGS = 16, 32


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_copies: float) -> DataFrame:
    """Words to take from each source.  ``sizes`` has one row per ``source``, with its ``source_size``.

    Sources stop at their cap in the order of cap by weight, so a running sum
    finds those that do; the others share what is left by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    )
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(after)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * float(most_copies))
        .withColumn("level", level)
        .withColumn("open_level", F.max(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level"))).over(everything))
        .withColumn("target", F.coalesce(F.least(F.col("cap"), F.col("open_level") * F.col("weight")), F.col("cap")))
        .select("source", "source_size", "target")
    )


def _rank_interval(draw: Column, chance: Column) -> Column:
    """Odds of the draw by odds of inclusion, q, as q / (1 + q): the sample ends near one half."""
    odds = draw * (1 - chance)
    return odds / (odds + (1 - draw) * chance)


def _merit_step(merit: Column) -> Column:
    doublings = F.greatest(F.least(F.log2(merit), F.lit(float(MOST_DOUBLINGS))), F.lit(-float(MOST_DOUBLINGS)))
    return F.pow(F.lit(2.0), F.coalesce(F.round(doublings * MERIT_STEPS) / MERIT_STEPS, F.lit(0.0)))


def _inclusion_scales(words: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``scale`` to the plan of each source: a document is included with chance ``scale * merit``, at most 1.

    ``words`` has the words of each source and merit.  Chances stop at 1 from the highest
    merit down; the scale is that of the first merit below, and the expected words are those missing.
    """
    by_merit = Window.partitionBy("words.source").orderBy(F.col("merit").desc())
    higher = F.coalesce(F.sum("words").over(by_merit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(F.col("words") * F.col("merit")).over(by_merit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    scale = F.max(F.when(F.col("scale") * F.col("merit") < 1, F.col("scale")))
    return (
        words.alias("words")
        .join(plan.alias("plan"), F.col("words.source").eqNullSafe(F.col("plan.source")))
        .select("plan.*", "merit", F.try_divide(F.col("missing") - higher, rest).alias("scale"))
        .groupBy(*plan.columns)
        .agg(F.coalesce(scale, F.lit(0.0)).alias("scale"))
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: Sequence[float],
    share: float = 1.0,
    most_copies: int = 2,
    id_column: str = "doc_id",
    source_column: str = "source",
    seed: int = 0,
    merit: Column | None = None,
) -> DataFrame:
    """One row per document: ``size``, ``source_size``, its source's ``target``, ``copies`` and ``taken`` words."""
    spark = docs.sparkSession
    folder = fresh_folder(spark, "mixing-sizes")
    content = [F.col(f"`{f.name}`") for f in docs.schema.fields if "map<" not in f.dataType.simpleString()]
    drawn = F.when(F.col(id_column).isNull(), F.xxhash64(F.lit(seed), *content)).otherwise(F.xxhash64(F.lit(seed), id_column))
    docs.select(
        F.col(id_column).alias("id"),
        F.col(source_column).alias("source"),
        size.cast("long").alias("size"),
        ((F.pmod(drawn, F.lit(1 << 52)) + 0.5) / float(1 << 52)).alias("draw"),
        (F.lit(None).cast("double") if merit is None else merit.cast("double")).alias("merit"),
    ).withColumn("merit", _merit_step(F.sqrt("size") if merit is None else F.col("merit"))).write.parquet(folder)
    sized = spark.read.parquet(folder)

    words = sized.groupBy("source", "merit").agg(F.sum("size").alias("words"))
    sizes = words.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, share, most_copies)
    copies = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    plan = (
        targets.withColumn("certain", F.floor(copies))
        .withColumn("missing", F.col("target") - F.col("certain") * F.col("source_size"))
    )
    plan = _inclusion_scales(words, plan)
    same_source = F.col("docs.source").eqNullSafe(F.col("plan.source"))
    ranked = (
        sized.alias("docs")
        .join(plan.alias("plan"), same_source)
        .select("docs.*", "source_size", "target", "certain", "missing", "scale")
        .withColumn("chance", F.least(F.col("scale") * F.col("merit"), F.lit(1.0)))
        .withColumn("rank", _rank_interval(F.col("draw"), F.col("chance")))
        .withColumn("interval", F.floor(F.col("rank") * INTERVALS))
    )

    running = Window.partitionBy("source").orderBy("interval")
    last = (
        ranked.where("chance > 0")
        .groupBy("source", "interval")
        .agg(F.sum("size").alias("words"), F.first("missing").alias("missing"))
        .withColumn("before", F.sum("words").over(running) - F.col("words"))
        .where("before < missing and before + words >= missing")
        .select("source", F.col("interval").alias("last_interval"), "before")
    )
    ends = ranked.alias("docs").join(
        last.alias("last"), F.col("docs.source").eqNullSafe(F.col("last.source")), "left"
    ).select("docs.*", "last_interval", "before")

    # In the last interval a document is taken if that brings the sum closer to the target.
    in_order = Window.partitionBy("source").orderBy("rank", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    at_end = F.col("interval") == F.col("last_interval")
    reached = F.col("before") + F.coalesce(F.sum("size").over(in_order), F.lit(0))
    cut = (
        ends.where(at_end)
        .withColumn("drawn", (reached + F.col("size") / 2 <= F.col("missing")).cast("int"))
        .drop("last_interval", "before")
    )
    early = (F.col("chance") > 0) & (F.col("last_interval").isNull() | (F.col("interval") < F.col("last_interval")))
    others = (
        ends.where(~F.coalesce(at_end, F.lit(False)))
        .withColumn("drawn", early.cast("int"))
        .drop("last_interval", "before")
    )
    taken = F.when(F.col("size") > 0, F.col("certain") + F.col("drawn")).otherwise(F.lit(0)).cast("int")
    return (
        others.unionByName(cut)
        .withColumn("copies", taken)
        .select(
            F.col("id").alias(id_column),
            "size",
            "source_size",
            "target",
            "copies",
            (F.col("size") * F.col("copies")).cast("long").alias("taken"),
        )
    )
