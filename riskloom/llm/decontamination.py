"""Find benchmark passages in documents by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words; an item with fewer
words is one window.  A document is contaminated where all words of a window
stand in it, one after the other.

Comparing every window with every place of every document is avoided like this:

1. The word shingles of all windows are counted over all documents.
2. A document that contains a window contains all its shingles, so it is enough
   to look for one.  Each window is looked for by its rarest shingle, its prefix.
   A window with a shingle that no document has is dropped at once.
3. Places of prefixes in documents are joined with the windows.  The place of the
   prefix in its window tells where the window would begin and end; it must lie
   within the text.
4. What is left is compared word by word.

Documents are read twice.  Tasks know the shingles to look for as a bit table of
fixed size, which lets few others through; the joins are exact.  Words are compared
by 64 bit hashes.

Defined results: A-Z are read in lower case, and everything in ASCII that is
neither letter nor digit parts words.  A missing or empty text has no words, and
such an item no windows.  Equal items count by their different ids; an item without
id marks words but is not listed.  Repeated documents get equal results.  Without
items no document is contaminated, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.words import NOT_ALPHANUMERIC, Words, find_words, list_array
from riskloom.sources.workspace import fresh_folder

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Bits of the table of wanted shingles that travels with the tasks (2 MB).
TABLE_BITS = 1 << 24
#: Up to so many windows, of some 200 bytes each, are sent to all tasks; more are joined by a shuffle.
SENT_WINDOWS = 100_000
#: Different shingles that a task counts before it sends them on, and rows of texts it reads at a time.
COUNTED_SHINGLES, READ_ROWS = 1_000_000, 1000

_BITMAP = 1 << 15


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for at in range(0, batch.num_rows, READ_ROWS):
            part = batch.slice(at, READ_ROWS)
            yield part, find_words(part["text"], NOT_ALPHANUMERIC)


def _benchmark_windows(items: DataFrame, window_words: int) -> DataFrame:
    """``item``, the ``words`` of each window, and its ``shingles`` in order."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in _texts(batches):
            owner, own_words, own_shingles = [], [], []
            for i, (a, b) in enumerate(zip(words.offsets[:-1], words.offsets[1:])):
                length = min(window_words, b - a)
                width = min(SHINGLE_WORDS, length)
                if not length:
                    continue
                text = words.hashes[a:b]
                shingles = Words(text, np.array([0, len(text)])).grams(width)
                for at in range(b - a - length + 1):
                    owner.append(i)
                    own_words.append(text[at : at + length].view(np.int64))
                    own_shingles.append(shingles[at : at + length - width + 1].view(np.int64))
            columns = [part["item"].take(pa.array(owner, pa.int32())), list_array(own_words, pa.int64()), list_array(own_shingles, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["item", "words", "shingles"])

    kind = items.schema["item"].dataType.simpleString()
    return items.mapInArrow(cut, f"item {kind}, words array<long>, shingles array<long>")


def _bit_table(shingles: DataFrame) -> np.ndarray:
    """Bits that are set for every number of the column ``shingle``, and for few others."""
    bit = F.pmod("shingle", F.lit(TABLE_BITS))
    maps = (
        shingles.select(F.floor(bit / _BITMAP).cast("int").alias("at"), (bit % _BITMAP).alias("bit"))
        .groupBy("at")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    table = np.zeros((TABLE_BITS // _BITMAP, _BITMAP // 8), dtype=np.uint8)
    for at, bits in maps.collect():
        table[at] = np.frombuffer(bits, dtype=np.uint8)
    return table.reshape(-1)


def _is_wanted(shingles: np.ndarray, table: np.ndarray) -> np.ndarray:
    bit = (shingles % np.uint64(TABLE_BITS)).astype(np.int64)
    return (table[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def _wanted_places(words: Words, width: int, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Wanted shingles of the texts: the shingle, the word it begins with, and its text."""
    shingles = words.grams(width)
    at = np.flatnonzero(_is_wanted(shingles, table))
    text = np.searchsorted(words.offsets, at, side="right") - 1
    whole = at + width <= words.offsets[text + 1]
    return shingles[at[whole]], at[whole], text[whole]


def _shingle_counts(texts: DataFrame, widths: list[int], table: np.ndarray) -> DataFrame:
    """How often each ``shingle`` of the table occurs in all texts; others may be among them."""

    def counted(found: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        shingles, place = np.unique(np.concatenate(found), return_inverse=True)
        return shingles, np.bincount(place, np.concatenate(counts), len(shingles)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, words in _texts(batches):
            for width in widths:
                shingles, times = np.unique(_wanted_places(words, width, table)[0], return_counts=True)
                found.append(shingles)
                counts.append(times)
            if sum(map(len, found)) > 2 * COUNTED_SHINGLES:
                found, counts = ([x] for x in counted(found, counts))
                if len(found[0]) > COUNTED_SHINGLES:
                    yield pa.RecordBatch.from_arrays([found[0].view(np.int64), counts[0]], names=["shingle", "times"])
                    found, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        shingles, times = counted(found, counts)
        yield pa.RecordBatch.from_arrays([shingles.view(np.int64), times], names=["shingle", "times"])

    return texts.select("text").mapInArrow(count, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))


def _places(texts: DataFrame, widths: list[int], table: np.ndarray, window_words: int) -> DataFrame:
    """One row with ``n_words`` for each text, and one for each place of a wanted ``shingle``.

    ``context`` holds the words around the place, with ``lead`` words before it:
    as many as a window can have there, but none of other texts.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in _texts(batches):
            n = part.num_rows
            heads = {"row": part["row"], "id": part["id"], "n_words": pa.array(np.diff(words.offsets).astype(np.int64))}
            names = ["shingle", "place", "lead", "context"]
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_pydict(heads | {name: pa.nulls(n, kind) for name, kind in zip(names, kinds)})
            for width in widths:
                shingles, at, text = _wanted_places(words, width, table)
                for i in range(0, len(at), 50_000):
                    own, owner = at[i : i + 50_000], text[i : i + 50_000]
                    first = np.maximum(own - (window_words - width), words.offsets[owner])
                    last = np.minimum(own + window_words, words.offsets[owner + 1])
                    ends = np.append(0, np.cumsum(last - first))
                    context = words.hashes[np.arange(ends[-1]) + np.repeat(first - ends[:-1], last - first)]
                    columns = [
                        part["row"].take(pa.array(owner)),
                        pa.nulls(len(own), part["id"].type),
                        pa.nulls(len(own), pa.int64()),
                        pa.array(shingles[i : i + 50_000].view(np.int64)),
                        pa.array(own - words.offsets[owner]),
                        pa.array((own - first).astype(np.int32)),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(context.view(np.int64))),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=[*heads, *names])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        find, f"row long, id {kind}, n_words long, shingle long, place long, lead int, context array<long>"
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """One row per document: ``n_words``, ``n_hit`` (words inside benchmark windows) and the sorted ids of ``items``."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text"))

    folder = fresh_folder(spark, "benchmark-windows")
    _benchmark_windows(items, window_words).withColumn("window", F.xxhash64("words")).write.parquet(folder)
    of_items = spark.read.parquet(folder)
    widths = [row[0] for row in of_items.select(F.least(F.size("words"), F.lit(SHINGLE_WORDS))).distinct().collect()]

    # The prefix of a window: its rarest shingle, and the number of words before it.
    windows = of_items.dropDuplicates(["window"]).select("window", "words", F.posexplode("shingles").alias("lead", "shingle"))
    counts = _shingle_counts(texts, widths, _bit_table(of_items.select(F.explode("shingles").alias("shingle"))))
    rarest = F.min_by(F.struct("shingle", F.col("lead").alias("before")), F.struct(F.coalesce("times", F.lit(0)), "shingle", "lead"))
    folder = fresh_folder(spark, "benchmark-prefixes")
    (
        windows.join(counts, "shingle", "left")
        .groupBy("window")
        .agg(F.first("words").alias("words"), rarest.alias("prefix"), F.count_if(F.col("times").isNull()).alias("absent"))
        .where("absent = 0")
        .select("window", "words", "prefix.*")
        .write.parquet(folder)
    )
    prefixes = spark.read.parquet(folder)
    table = _bit_table(prefixes)
    if prefixes.count() <= SENT_WINDOWS:
        prefixes = F.broadcast(prefixes)

    folder = fresh_folder(spark, "benchmark-places")
    _places(texts.withColumn("row", F.monotonically_increasing_id()), widths, table, window_words).write.parquet(folder)
    scanned = spark.read.parquet(folder)

    length = F.size("words")
    within = (F.col("before") <= F.col("lead")) & (length - F.col("before") <= F.size("context") - F.col("lead"))
    same_words = F.slice("context", F.col("lead") - F.col("before") + 1, length) == F.col("words")
    begin = F.col("place") - F.col("before")
    found = (
        scanned.where("shingle is not null")
        .join(prefixes, "shingle")
        .where(F.when(within, same_words))
        .select("row", "window", begin.alias("begin"), (begin + length).alias("end"))
    )

    earlier = Window.partitionBy("row").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    new_words = F.col("end") - F.greatest("begin", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    hit = found.withColumn("new", F.greatest(new_words, F.lit(0))).groupBy("row").agg(F.sum("new").alias("n_hit"))
    listed = (
        found.select("row", "window")
        .distinct()
        .join(of_items.select("window", "item").distinct(), "window")
        .groupBy("row")
        .agg(F.collect_set("item").alias("items"))
    )
    item_ids = F.array_sort(F.coalesce(F.transform("items", lambda i: i.cast("string")), F.array().cast("array<string>")))
    return (
        scanned.where("n_words is not null")
        .select("row", "id", "n_words")
        .join(hit.join(listed, "row", "left"), "row", "left")
        .select(F.col("id").alias(id_column), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), item_ids.alias("items"))
    )
