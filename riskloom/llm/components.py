"""Connected components of a graph given as pairs of linked numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.sources.workspace import fresh_folder


#: Neighbours from which on a node's edges are not brought together in one task.
HEAVY = 1_000_000


def _with_least(edges: DataFrame, least: DataFrame, heavy: int | None) -> DataFrame:
    """Edges with the ``least`` neighbour of their node ``a``.

    Nodes of more than ``heavy`` edges are few, so theirs are sent to all tasks.
    """
    if heavy is None:
        return edges.join(least, "a")
    few = F.broadcast(least.where(F.col("degree") > heavy))
    rest = edges.join(few.select("a"), "a", "left_anti").join(least.where(F.col("degree") <= heavy), "a")
    return edges.join(few, "a").unionByName(rest)


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("degree"))


def _attach_larger(edges: DataFrame, heavy: int | None) -> DataFrame:
    """Link every larger neighbour of a node to the node's least neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = _least_neighbour(both).withColumn("least", F.least("a", "least"))
    return _with_least(both.where("b > a"), least, heavy).select(F.col("b").alias("a"), F.col("least").alias("b"))


def _attach_smaller(edges: DataFrame, heavy: int | None) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = _least_neighbour(edges)
    moved = _with_least(edges, least, heavy).where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame, heavy: int = HEAVY) -> DataFrame:
    """``node`` and ``root``, the least number of its component, for every node that is not a root itself.

    ``links`` has two columns of numbers.  Links are turned towards ever smaller
    neighbours until all point at their root; the number of turns grows with the
    logarithm of the longest path.  Each turn is written to shared storage.
    """
    spark = links.sparkSession
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")
    ).distinct()
    seen = None
    while True:
        folder = fresh_folder(spark, "components")
        edges.write.parquet(folder)
        edges = spark.read.parquet(folder)
        state = edges.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.count_distinct("a")
        ).first()
        if state[0] == 0 or state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        most = heavy if state[0] > heavy else None
        edges = _attach_smaller(_attach_larger(edges, most), most)
