"""Similarity join of documents on their word shingles, by parity sketches.

Two documents are linked when the Jaccard similarity of their sets of distinct
word shingles reaches a threshold.  The work is done in four steps:

1. Documents with the same set form one class; its smallest id stands for it,
   and a number made from the set names it wherever texts are read.
2. A set is dealt into parts by a hash of its shingles, and each part is
   summed up by XOR.  Linked sets differ in at most d shingles, so with more
   than d parts some part is equal in both, and equal parts are brought together
   by one shuffle.  The number of parts is fixed by the size band of a set.  A
   task sends on only one set for each part, so a part that very many sets share
   stays small.  Parts of a passage that many texts have are left out, as the others
   suffice; some texts are read first to find such passages.
3. Sets that share a part, directly or through others, form a candidate group.
   In a group a bit sketch, in which every shingle flips one bit, gives a lower
   bound of the difference of two sets.  Only sets within the bound stay together;
   this parts documents that have no more than a passage in common, and needs no
   texts.
4. The texts of the groups that are left are compared, and the links found give
   the components.

A large group is split into blocks, and each pair of blocks is a task.

No pair of similar documents is missed, and pairs are never written out: a task
returns only as many links as connect its documents.

Defined results: a missing or empty text has an empty set and is linked with
nothing; a text with fewer words than a shingle has one shingle, all its words;
repeated rows are linked; a row without id has no component; an empty table
gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.words import WHITE_SPACE, find_words, mix
from riskloom.sources.workspace import fresh_folder

#: Sizes of a band lie within this factor.
BAND_RATIO = 1.4
#: Parts that are left out, for each shingle in which linked sets may differ.  With fewer, some sets send empty parts.
SPARE_PARTS = 0.6
#: Texts in which frequent shingles are looked for, and how many of these must have a shingle.
SAMPLED_TEXTS, FREQUENT = 10_000, 3
#: Shingles that one verifying task holds of each of its two blocks.
BLOCK_SHINGLES = 4_000_000
#: Shingles that the sketches of one block stand for.
SKETCHED_SHINGLES = 8_000_000
#: Parts among which a task looks for equal ones before it sends them on.
SENT_PARTS = 1_000_000


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles, A-Z in lower case."""
    words = find_words(texts, WHITE_SPACE)
    grams = words.grams(width)
    for a, b in zip(words.offsets[:-1], words.offsets[1:]):
        if b - a >= width:
            yield np.unique(grams[a : b - width + 1])
        elif b > a:
            whole = words.hashes[a:b] * mix(np.arange(2, b - a + 2, dtype=np.uint64))
            yield mix(whole.sum(dtype=np.uint64, keepdims=True))
        else:
            yield np.zeros(0, dtype=np.uint64)


class Parts:
    """How sets are dealt into parts, for one similarity threshold."""

    def __init__(self, threshold: Fraction, frequent: np.ndarray | None = None, often: np.ndarray | None = None):
        self.threshold = threshold
        #: Frequent shingles in order, and how often each was found.  They tell which parts to leave out, not what is linked.
        self.frequent = np.zeros(0, dtype=np.uint64) if frequent is None else frequent
        self.often = np.zeros(0, dtype=np.int64) if often is None else often

    def most_different(self, total: int) -> int:
        """Largest symmetric difference of two linked sets whose sizes add up to ``total``."""
        return math.floor(total * (1 - self.threshold) / (1 + self.threshold))

    def bands(self, size: int) -> list[int]:
        """The band of a size, and those above it in which a linked set can lie."""
        step = math.log(BAND_RATIO)
        return list(range(int(math.log(size) / step), int(math.log(size / self.threshold) / step + 1e-9) + 1))

    def _levels(self, shingles: np.ndarray) -> np.ndarray:
        """How frequent each shingle is, in powers of two; 0 if it is not."""
        if not len(self.frequent):
            return np.zeros(len(shingles), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.frequent, shingles), len(self.frequent) - 1)
        return np.where(self.frequent[at] == shingles, np.log2(self.often[at]).astype(np.int64), 0)

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """One key for each part of the set, in each of its bands.

        More parts than needed are made, and as many left out: those that unlike sets share,
        as they have only frequent shingles or few.  Linked sets order their equal parts
        alike and have more of them than are left out, so the last of these stays in both.
        """
        out = []
        level = self._levels(shingles)
        for band in self.bands(len(shingles)) if len(shingles) else []:
            differ = self.most_different(2 * math.ceil(BAND_RATIO ** (band + 1)))
            spare = math.ceil(SPARE_PARTS * differ)
            n = differ + 1 + spare
            part = (mix(shingles + np.uint64(band + 1)) % np.uint64(n)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            counts = np.bincount(part, minlength=n)
            filled = np.flatnonzero(counts)
            values = np.zeros(n, dtype=np.uint64)
            values[filled] = np.bitwise_xor.reduceat(shingles[order], (np.cumsum(counts) - counts)[filled])
            rarest = np.full(n, np.iinfo(np.int64).max)
            rarest[filled] = np.minimum.reduceat(level[order], (np.cumsum(counts) - counts)[filled])
            kept = np.lexsort((values, counts, -rarest))[spare:]
            out.append(mix(values[kept] + mix(np.uint64(band << 32) + kept.astype(np.uint64))))
        return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


def _sketches(sets: list[np.ndarray]) -> np.ndarray:
    """A row of bits for each set; every shingle flips one bit."""
    longest = max(map(len, sets))
    bits = 1 << max(8, min(14, (4 * longest).bit_length()))
    rows = [np.packbits(np.bincount((s % np.uint64(bits)).astype(np.int64), minlength=bits) & 1 == 1) for s in sets]
    return np.stack(rows).view(np.uint64)


def _sketch(shingles: np.ndarray) -> bytes:
    """At least one bit for each shingle.  Half the length is had by laying one half on the other."""
    bits = 1 << max(8, len(shingles).bit_length())
    flips = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits(flips & 1 == 1).tobytes()


def _folded(sketch: bytes, length: int) -> np.ndarray:
    return np.bitwise_xor.reduce(np.frombuffer(sketch, dtype=np.uint64).reshape(-1, length // 8), axis=0)


def near_pairs(
    sizes: np.ndarray, sketches: list[bytes], first_block: np.ndarray | None, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Links that connect all sets whose sketches do not rule out a link.

    With ``first_block`` only links between the sets in it and the others are looked for.
    """
    order = np.argsort(sizes, kind="stable")
    sizes, lengths = sizes[order], np.array([len(sketches[i]) for i in order])
    side = None if first_block is None else first_block[order]
    last = np.searchsorted(sizes, np.floor(sizes / float(threshold) + 1e-9), side="right")
    share = Parts(threshold).most_different(1 << 40) / (1 << 40)
    root = np.arange(len(order))
    for length in np.unique(lengths):
        a, b = np.searchsorted(lengths, [length, length + 1])
        rows = np.stack([_folded(sketches[i], length) for i in order[a : last[b - 1]]])
        for i in range(a, b):
            near = np.arange(i + 1, last[i])
            near = near[root[near] != root[i]]
            if side is not None:
                near = near[side[near] != side[i]]
            differ = np.bitwise_count(rows[near - a] ^ rows[i - a]).sum(axis=1)
            near = near[differ <= (sizes[near] + sizes[i]) * share + 1e-6]
            if len(near):
                roots, at = np.unique(root[near], return_index=True)
                yield from ((int(order[i]), int(order[j])) for j in near[at])
                root[np.isin(root, roots)] = root[i]


def linked_pairs(sets: list[np.ndarray], split: int, threshold: Fraction) -> Iterator[tuple[int, int]]:
    """Links that connect the sets as all their links would.

    With ``split`` above 0 only links between the sets before and after it are
    looked for.  Sets already connected are not compared again.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    first_block = np.array([i < split for i in order])
    sketches = _sketches([sets[i] for i in order])
    root = np.arange(len(sets))
    parts = Parts(threshold)
    for i in range(1, len(order)):
        low = int(np.searchsorted(sizes, math.ceil(sizes[i] * threshold)))
        near = np.arange(low, i)
        if split:
            near = near[first_block[near] != first_block[i]]
        if not len(near):
            continue
        differ = np.bitwise_count(sketches[near] ^ sketches[i]).sum(axis=1)
        most = (sizes[near] + sizes[i]) * parts.most_different(1 << 40) / (1 << 40)
        near = near[differ <= most + 1e-6]
        while len(near):
            j = int(near[0])
            a, b = sets[order[i]], sets[order[j]]
            at = np.searchsorted(a, b)
            common = int((a[np.minimum(at, len(a) - 1)] == b).sum())
            if common >= threshold * (len(a) + len(b) - common):
                yield order[i], order[j]
                root[root == root[j]] = root[i]
                near = near[root[near] != root[i]]
            else:
                near = near[1:]


def _set_key(shingles: np.ndarray) -> np.ndarray:
    """Three numbers that only equal sets have in common."""
    return np.array([len(shingles), shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)], np.uint64)


def _set_number(key: np.ndarray) -> np.uint64:
    """One number for a set.  Should two sets get the same, they are only compared once more."""
    return mix(key[1:] + mix(key[2:]))[0]


def _runs(part: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of parts in order: which begin a run of equal ones, and links from each run's first node to its others."""
    begins = np.append(True, part[1:] != part[:-1])
    first = node[np.maximum.accumulate(np.where(begins, np.arange(len(part)), 0))]
    differ = first != node
    return begins, np.unique(np.stack([first[differ], node[differ]], axis=1), axis=0)


def _sent_parts(part: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
    """One row for each different part.  A link found here goes on as a part that only its two nodes have."""
    order = np.argsort(part, kind="stable")
    part, node = part[order], node[order]
    begins, links = _runs(part, node)
    own = mix(links[:, 0] + mix(links[:, 1]))
    columns = np.concatenate([part[begins], own, own]), np.concatenate([node[begins], links[:, 0], links[:, 1]])
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], names=["part", "node"])


def _frequent_shingles(texts: DataFrame, n_texts: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many texts have, such as those of a common passage, and in how many of some texts they were found."""

    def shingles_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                found = np.concatenate(list(shingle_sets(batch["text"].slice(at, 1000), width)))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["shingle"])

    some = texts.sample(min(1.0, SAMPLED_TEXTS / max(n_texts, 1)), seed=0)
    counted = some.mapInArrow(shingles_of, "shingle long").groupBy("shingle").agg(F.count("*").alias("often"))
    found = counted.where(F.col("often") >= FREQUENT).toArrow()
    shingles = found["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], found["often"].to_numpy()[order]


def _sharing_sets(texts: DataFrame, width: int, parts: Parts) -> DataFrame:
    """Links ``a``, ``b`` that connect all sets with an equal part."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, nodes, n = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                for shingles in shingle_sets(batch["text"].slice(at, 1000), width):
                    keys = parts.keys(shingles)
                    if len(keys):
                        found.append(keys)
                        nodes.append(np.full(len(keys), _set_number(_set_key(shingles))))
                        n += len(keys)
                    if n >= SENT_PARTS:
                        yield _sent_parts(np.concatenate(found), np.concatenate(nodes))
                        found, nodes, n = [], [], 0
        if n:
            yield _sent_parts(np.concatenate(found), np.concatenate(nodes))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = node = np.zeros(0, dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            # The last node seen stands for its run, which may go on in this batch.
            part = np.append(part[-1:], batch["part"].to_numpy())
            node = np.append(node[-1:], batch["node"].to_numpy())
            _, links = _runs(part, node)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    return (
        texts.mapInArrow(cut, "part long, node long")
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(link, "a long, b long")
    )


_SIGNATURE = "id long, n_shingles long, set_key binary, set_number long, sketch binary"


def link_similar(
    docs: DataFrame,
    width: int = 5,
    threshold: Fraction = Fraction(4, 5),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: ``n_shingles`` and ``component_id``, the smallest id reachable by links."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = [(_set_key(shingles), _sketch(shingles)) for shingles in shingle_sets(part["text"], width)]
                keys = [key for key, _ in found]
                columns = [
                    part["id"],
                    pa.array([int(key[0]) for key in keys], pa.int64()),
                    pa.array([key.tobytes() for key in keys], pa.binary()),
                    pa.array(np.array([_set_number(key) for key in keys], dtype=np.uint64).view(np.int64)),
                    pa.array([sketch for _, sketch in found], pa.binary()),
                ]
                names = ["id", "n_shingles", "set_key", "set_number", "sketch"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    folder = fresh_folder(spark, "shingle-signatures")
    texts.mapInArrow(signatures, _SIGNATURE).write.parquet(folder)
    signed = spark.read.parquet(folder)

    classes = (
        signed.where("n_shingles > 0 and id is not null")
        .groupBy("set_key", "set_number")
        .agg(F.min("id").alias("head"), F.max("n_shingles").alias("n"), F.max("sketch").alias("sketch"))
    )
    parts = Parts(threshold, *_frequent_shingles(texts, signed.count(), width))
    candidates = connected_components(_sharing_sets(texts.where("id is not null"), width, parts))

    def in_blocks(groups: DataFrame, named: str, block_shingles: int, column: str) -> DataFrame:
        """The sets of each group, once for every pair of blocks to compare; groups name them by ``named``."""
        whole = groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct())
        members = whole.join(classes, F.col("node") == F.col(named)).select(F.col("head").alias("node"), "root", "n", column)
        blocks = members.groupBy("root").agg(F.ceil(F.sum("n") / block_shingles).cast("int").alias("n_blocks"))
        block = F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
        return (
            members.join(blocks, "root")
            .select("node", "root", "n", column, block.alias("block"), other.alias("other"))
            # One column, so that the pairs of a group are dealt to all tasks and not by group.
            .withColumn("pair", F.struct("root", F.least("block", "other"), F.greatest("block", "other")))
            .drop("root", "other")
        )

    def sketched(table: pa.Table) -> pa.Table:
        block, node = table["block"].to_numpy(), table["node"].to_numpy()
        first_block = block == block.min() if block.min() != block.max() else None
        found = near_pairs(table["n"].to_numpy(), table["sketch"].to_pylist(), first_block, threshold)
        pairs = np.array(list(found), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": node[pairs[:, 0]], "b": node[pairs[:, 1]]})

    near = connected_components(
        in_blocks(candidates, "set_number", SKETCHED_SHINGLES, "sketch")
        .groupBy("pair")
        .applyInArrow(sketched, "a long, b long")
    )
    tasks = in_blocks(near, "head", BLOCK_SHINGLES, "set_key").drop("n")

    def verified(table: pa.Table) -> pa.Table:
        one = table.combine_chunks().sort_by([("block", "ascending"), ("node", "ascending")])
        block, expected = one["block"].to_pylist(), one["set_key"].to_pylist()
        nodes, sets, seen = [], [], set()
        split = 0
        for at in range(0, one.num_rows, 1000):
            column = one["text"].slice(at, 1000).combine_chunks()
            for i, shingles in enumerate(shingle_sets(column, width), at):
                node = one["node"][i].as_py()
                if node not in seen and _set_key(shingles).tobytes() == expected[i]:
                    seen.add(node)
                    nodes.append(node)
                    sets.append(shingles)
                    split += block[i] != block[-1]
        found = [(nodes[i], nodes[j]) for i, j in linked_pairs(sets, split, threshold)] if sets else []
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})

    links = (
        tasks.join(texts.withColumnRenamed("id", "node"), "node")
        .groupBy("pair")
        .applyInArrow(verified, "a long, b long")
    )
    linked = connected_components(links)
    named = classes.join(linked, F.col("head") == F.col("node"), "left").select(
        F.col("set_key"), F.coalesce("root", "head").alias("component")
    )
    return signed.join(named, "set_key", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
    )
