"""A Merkle manifest of a dataset: one digest for all rows, and a proof for every row.

Every row becomes a leaf, the digest of its columns.  The leaves of one group of
rows, in the order of their ids, form a tree: two neighbours become the digest of
both, until one digest is left.  The digests of all groups, in order of the groups,
form a tree in the same way, whose top is the root of the dataset.

The manifest is stored by content: each digest with the digests it was made from.
Ten levels are kept in one record, a segment, so that a tree of a billion rows has
three layers of segments.  Proofs are had by going down from the root: a row's
number, digit by digit, tells which child to follow, and the children not followed
are its proof.  All rows below a segment share the way to it, so that the way is
followed once for a segment and not once for a row.

Digests are SHA-256.  Their input is text: digests in lower-case hexadecimal, and
for a leaf each column as the number of its bytes, a colon and its value, or a
minus sign if it is missing.

Defined results: a run of neighbours may be a single digest, which is hashed alone;
a group of one row is its leaf.  The group of rows without group comes first, and so
do rows without id.  Repeated rows are leaves of their own.  A received row is held
against the first row of its id; if that id is not in the manifest, or missing, the
row is not verified.  A table without rows has no root.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.sources.workspace import fresh_folder

RUN = 2
SEGMENT_LEVELS = 10
SEGMENTRUN = 2
#: Levels of a tree in one record: a thousand rows and some 100 kB.
SEGMENT_LEVELS = 10

DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_SEGMENT = pa.schema(
    {
        "tree": pa.string(),
        "number": pa.int64(),
        "n": pa.int64(),
        "digest": pa.binary(),
        "first": pa.int64(),
        "levels": pa.int32(),
        "names": pa.list_(pa.string()),
        "records": pa.list_(pa.struct({"digest": pa.binary(), "children": pa.list_(pa.binary())})),
    }
)
_SEGMENTS = (
    "tree string, number long, n long, digest binary, first long, levels int, names array<string>,"
    " records array<struct<digest: binary, children: array<binary>>>"
)
_STEPS = "array<struct<before: binary, after: binary>>"


def leaf_digest(columns: Sequence[str]) -> Column:
    """Digest of a row's columns, in hexadecimal."""
    texts = [F.col(name).cast("string") for name in columns]
    parts = [F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def _hex(digest: Column | str) -> Column:
    return F.lower(F.hex(digest))


def _in_order(nodes: DataFrame) -> DataFrame:
    """Nodes with their ``number`` in their tree, from 0, and the size ``n`` of the tree.

    Rows are sorted by ranges, and only the number of rows of each range and tree is
    summed up in one place.
    """
    spark, order = nodes.sparkSession, ["tree", "key", "digest"]
    folder = fresh_folder(spark, "manifest-order")
    (
        nodes.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("tree", "name", "digest", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"))
        .write.parquet(folder)
    )
    placed = spark.read.parquet(folder)
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")
    ranges = (
        placed.groupBy("tree", "part")
        .agg(F.count("*").alias("rows"), F.min("place").alias("first"))
        .select("tree", "part", F.sum("rows").over(tree).alias("n"), shift.alias("shift"))
    )
    return placed.join(ranges, ["tree", "part"]).select(
        "tree", (F.col("place") + F.col("shift")).alias("number"), "n", "name", "digest"
    )


def _segment(table: pa.Table, most: int) -> pa.Table:
    """The tree over up to ``most`` neighbours, as one record."""
    table = table.sort_by("number")
    nodes, n = table["digest"].to_pylist(), table["n"][0].as_py()
    records, levels = {}, 0
    while RUN**levels < min(n, most):
        runs = [nodes[i : i + RUN] for i in range(0, len(nodes), RUN)]
        nodes = [hashlib.sha256(b"".join(run).hex().encode()).digest() for run in runs]
        records |= zip(nodes, runs)
        levels += 1
    row = {
        "tree": table["tree"][0].as_py(),
        "number": table["number"][0].as_py() // most,
        "n": -(-n // most),
        "digest": nodes[0],
        "first": table["number"][0].as_py(),
        "levels": levels,
        "names": table["name"].to_pylist(),
        "records": [{"digest": digest, "children": run} for digest, run in records.items()],
    }
    return pa.Table.from_pylist([row], schema=_SEGMENT)


def _write_trees(nodes: DataFrame, folder: str, levels: int) -> DataFrame:
    """Write the segments of all trees, layer by layer from the leaves; returns the top ``digest`` of each ``tree``."""
    spark, nodes, most = nodes.sparkSession, _in_order(nodes), RUN**levels
    for layer in itertools.count():
        segments = nodes.groupBy("tree", F.floor(F.col("number") / most))
        segments.applyInArrow(lambda table: _segment(table, most), _SEGMENTS).write.parquet(f"{folder}/layer={layer}")
        nodes = spark.read.schema(_SEGMENTS).parquet(f"{folder}/layer={layer}").select(
            "tree", "number", "n", F.lit(None).cast("string").alias("name"), "digest"
        )
        if nodes.where("n > 1").isEmpty():
            return nodes.select("tree", "digest")


def _followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes below each segment, each with the children not followed on the way from the root."""
    for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
        records = {record["digest"]: record["children"] for record in row["records"]}
        reached = [(row["digest"], [(step["before"], step["after"]) for step in row["way"]])]
        for _ in range(row["levels"]):
            reached = [
                (child, [*way, (b"".join(run[:digit]), b"".join(run[digit + 1 :]))])
                for digest, way in reached
                for run in [records[digest]]
                for digit, child in enumerate(run)
            ]
        n, first = len(reached), row["first"]
        steps = list(itertools.chain.from_iterable(way for _, way in reached))
        sides = [pa.array([step[side] for step in steps], pa.binary()) for side in (0, 1)]
        ends = pa.array([0, *itertools.accumulate(len(way) for _, way in reached)], pa.int32())
        columns = {
            "tree": pa.array([row["tree"]] * n, pa.string()),
            "number": pa.array(range(first, first + n), pa.int64()),
            "name": pa.array(row["names"], pa.string()),
            "digest": pa.array([digest for digest, _ in reached], pa.binary()),
            "top": pa.array([row["top"]] * n, pa.binary()),
            "way": pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(sides, ["before", "after"])),
        }
        yield pa.RecordBatch.from_pydict(columns)


def _ways_down(spark: SparkSession, folder: str, tops: DataFrame) -> DataFrame:
    """The ``way`` from the root to every leaf, given the ways to the ``top`` of every ``tree``."""
    layers = [row[0] for row in spark.read.parquet(folder).select("layer").distinct().collect()]
    ways = tops.withColumn("number", F.lit(0).cast("long"))
    for layer in sorted(layers or [0], reverse=True):
        segments = spark.read.schema(_SEGMENTS).parquet(f"{folder}/layer={layer}")
        ways = segments.join(ways.select("tree", "number", "top", "way"), ["tree", "number"]).mapInArrow(
            _followed, f"tree string, number long, name string, digest binary, top binary, way {_STEPS}"
        )
    return ways


def write_manifest(
    rows: DataFrame,
    folder: str,
    columns: Sequence[str] = DOCUMENT_COLUMNS,
    id_column: str = "doc_id",
    group_column: str = "lang",
    segment_levels: int = SEGMENT_LEVELS,
) -> None:
    """Write the manifest of all rows to a new folder."""
    spark = rows.sparkSession
    leaves = fresh_folder(spark, "manifest-leaves")
    # Text that sorts like the group, a missing one first.
    tree = F.coalesce(F.concat(F.lit(":"), F.col(group_column).cast("string")), F.lit(""))
    key = F.col(id_column)
    rows.select(
        tree.alias("tree"), key.alias("key"), key.cast("string").alias("name"), F.unhex(leaf_digest(columns)).alias("digest")
    ).write.parquet(leaves)
    tops = _write_trees(spark.read.parquet(leaves), f"{folder}/rows", segment_levels)
    groups = tops.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("tree").alias("name"), "digest")
    _write_trees(groups, f"{folder}/groups", segment_levels)


def read_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per row of the manifest: its id as text, and all digests that lead from its ``leaf`` to the ``root``.

    ``proof`` goes from the leaf to the root; each step has the digests before and
    after the own one, which are hashed together.
    """
    top = spark.read.parquet(f"{folder}/groups").where("n = 1").select("digest").first()
    root = F.lit(top["digest"].hex() if top else None).cast("string")
    start = spark.createDataFrame([("", None, [])], f"tree string, top binary, way {_STEPS}")
    groups = _ways_down(spark, f"{folder}/groups", start)
    ways = _ways_down(spark, f"{folder}/rows", groups.select(F.col("name").alias("tree"), F.col("digest").alias("top"), "way"))
    return ways.select(
        "name", "tree", "number", _hex("digest").alias("leaf"), _hex("top").alias("subroot"), root.alias("root"), F.reverse("way").alias("proof")
    )


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(_hex(step["before"]), own, _hex(step["after"])), 256))


def verify_rows(
    received: DataFrame, folder: str, columns: Sequence[str] = DOCUMENT_COLUMNS, id_column: str = "doc_id"
) -> DataFrame:
    """Hold received rows against a manifest: one row each, with the manifest's digests and whether the row leads to its root."""
    first = Window.partitionBy("name").orderBy("tree", "number")
    proofs = (
        read_proofs(received.sparkSession, folder)
        .where("name is not null")
        .withColumn("repeat", F.row_number().over(first))
        .where("repeat = 1")
        .drop("repeat", "tree", "number")
    )
    own = received.select(F.col(id_column).alias("id"), F.col(id_column).cast("string").alias("name"), leaf_digest(columns).alias("own"))
    return (
        own.join(proofs, "name", "left")
        .withColumn("folded_root", folded(F.col("own"), F.col("proof")))
        .select(
            F.col("id").alias(id_column),
            "leaf",
            "subroot",
            "root",
            "proof",
            "folded_root",
            F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"),
        )
    )
