"""Byte-level BPE: encoding by a shuffle of distinct words, and decoding by the token table.

Documents are read in slices.  A slice becomes the list of its distinct words
and, for every document, the places of its words in that list.  The words are
dealt to buckets, where each word is encoded once for all slices; the answers
go back to the slice, and its documents are put together by place.

What is shuffled is packed and compressed, and a task holds one slice or one
bucket of words, whose sizes do not grow with the corpus.  The documents are
read twice and have to come in the same order, as they do from files.

Defined results: a missing or empty text has no ids and decodes to no bytes;
repeated rows are encoded alike; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import math
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.pieces import PIECE
from riskloom.llm.words import find_words, text_bytes

# The split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SLICE_BYTES = 8 << 20
#: A slice has some hundred thousand distinct words, so more buckets would leave too few for each.
MOST_BUCKETS = 1024
#: Text that one bucket, and one task that encodes or puts together, stands for.
TASK_BYTES = 16 << 20


@dataclass(frozen=True)
class ByteVocabulary:
    """Ranks of byte sequences, as lines of base64 text and rank.  A process builds its tables once."""

    lines: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str) -> ByteVocabulary:
        with open(path, "rb") as file:
            return cls(file.read())

    @property
    def ranks(self) -> dict[bytes, int]:
        return {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, self.lines.splitlines())}

    @property
    def encoding(self) -> tiktoken.Encoding:
        return _encoding(self)

    @property
    def table(self) -> pa.Array:
        """The bytes of each id."""
        return _token_table(self)


@lru_cache(maxsize=2)
def _encoding(vocabulary: ByteVocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "byte_bpe", pat_str=vocabulary.pattern, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )


@lru_cache(maxsize=2)
def _token_table(vocabulary: ByteVocabulary) -> pa.Array:
    words = {rank: word for word, rank in vocabulary.ranks.items()}
    return pa.array([words.get(i) for i in range(max(words, default=-1) + 1)], pa.large_binary())


def _pack(columns: dict[str, pa.Array]) -> bytes:
    sink = pa.BufferOutputStream()
    batch = pa.RecordBatch.from_pydict(columns)
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def _pack_ids(lists: list[array]) -> bytes:
    """Lists of ids as their lengths and one run of numbers, in the fewest bytes each."""
    columns = {}
    for name, values in (("length", np.array(list(map(len, lists)))), ("id", np.concatenate(lists))):
        small = values.astype(np.min_scalar_type(int(values.max())))
        columns[name] = pa.ListArray.from_arrays(pa.array([0, len(small)], pa.int32()), small)
    return _pack(columns)


def _unpack_ids(data: bytes) -> pa.ListArray:
    lengths, ids = (column.combine_chunks().flatten() for column in _unpack(data).columns)
    bounds = np.append(0, np.cumsum(lengths.to_numpy(), dtype=np.int64))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), ids.cast(pa.int32()))


@dataclass
class Slice:
    """Documents as places in the list of their distinct words, which is ordered by bucket and then word."""

    key: int
    ids: pa.Array
    words: pa.Array
    buckets: np.ndarray
    places: np.ndarray
    lengths: np.ndarray


def _read_slices(batches: Iterator[pa.RecordBatch], n_buckets: int, slice_bytes: int) -> Iterator[Slice]:
    for batch in batches:
        _, bounds = text_bytes(batch["text"])
        first = 0
        while first < batch.num_rows:
            last = max(int(np.searchsorted(bounds, bounds[first] + slice_bytes, side="right")) - 1, first + 1)
            yield _cut(batch.slice(first, last - first), n_buckets)
            first = last


def _cut(part: pa.RecordBatch, n_buckets: int) -> Slice:
    found, lengths, digest = [], [], hashlib.blake2b(digest_size=8)
    for at in range(0, part.num_rows, 200):
        pieces = [PIECE.findall(text) for text in part["text"].slice(at, 200).to_pylist()]
        lengths += map(len, pieces)
        found.append(pa.array(itertools.chain.from_iterable(pieces), pa.string()))
    coded = pa.chunked_array(found).combine_chunks().dictionary_encode()
    for column in (part["id"].cast(pa.string()).fill_null(""), coded.dictionary):
        digest.update(text_bytes(column)[0])
    digest.update(coded.indices.to_numpy())
    bucket = (find_words(coded.dictionary, b"", lower=False).hashes % np.uint64(n_buckets)).astype(np.int32)
    table = pa.table({"bucket": bucket, "word": coded.dictionary})
    order = pc.sort_indices(table, [("bucket", "ascending"), ("word", "ascending")]).to_numpy()
    place = np.empty(len(order), dtype=np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    return Slice(
        int.from_bytes(digest.digest(), signed=True),
        part["id"],
        coded.dictionary.take(pa.array(order)),
        bucket[order],
        place[coded.indices.to_numpy()],
        np.array(lengths, dtype=np.int32),
    )


_PARCEL = "slice long, bucket int, parcel binary"


def _parcels(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    columns = zip(zip(*rows), (pa.int64(), pa.int32(), pa.binary()))
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in columns], names=["slice", "bucket", "parcel"])


def encode_documents(
    docs: DataFrame,
    vocabulary: ByteVocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """One row per document: its id and the token ids of its whole text, in ``ids``."""
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    n_tasks = math.ceil((size + 1) / TASK_BYTES)
    n_buckets = min(n_tasks, MOST_BUCKETS)
    # Beyond the most buckets, a bucket is shared by several tasks, each for a part of the slices.
    sharer = F.pmod("slice", F.lit(math.ceil(n_tasks / n_buckets)))

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _read_slices(batches, n_buckets, slice_bytes):
            numbers, first = np.unique(part.buckets, return_index=True)
            for bucket, a, b in zip(numbers.tolist(), first, [*first[1:], len(part.words)]):
                yield _parcels([(part.key, bucket, _pack({"word": part.words.slice(a, b - a)}))])

    def encode_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, bucket, known = vocabulary.encoding.encode_ordinary, None, {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["bucket"] != bucket:
                bucket, known = row["bucket"], {}
            words = _unpack(row["parcel"])["word"].to_pylist()
            for word in words:
                if word not in known:
                    known[word] = array("i", encode(word))
            ids = [known[word] for word in words]
            yield _parcels([(row["slice"], bucket, _pack_ids(ids))])

    def word_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _read_slices(batches, n_buckets, slice_bytes):
            places = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(part.lengths)), pa.int32()), part.places)
            yield _parcels([(part.key, n_buckets, _pack({"id": part.ids, "places": places}))])

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, answers = (None, None), []
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["slice"] != at[0]:
                answers = []
            if row["bucket"] < n_buckets:
                # Equal slices have equal answers; one is enough.
                if (row["slice"], row["bucket"]) != at:
                    answers.append(_unpack_ids(row["parcel"]))
                at = row["slice"], row["bucket"]
                continue
            at = row["slice"], row["bucket"]
            ids_of = pa.concat_arrays(answers) if answers else pa.array([], pa.list_(pa.int32()))
            for part in _unpack(row["parcel"]).to_batches(max_chunksize=1000):
                own = ids_of.take(part["places"].flatten())
                ends = np.append(0, np.cumsum(own.value_lengths().to_numpy()))
                words = np.append(0, np.cumsum(part["places"].value_lengths().to_numpy()))
                ids = pa.ListArray.from_arrays(pa.array(ends[words], pa.int32()), own.flatten())
                yield pa.RecordBatch.from_arrays([part["id"], ids], ["id", "ids"])

    answers = (
        texts.mapInArrow(distinct_words, _PARCEL)
        .repartition(n_tasks, "bucket", sharer)
        .sortWithinPartitions("bucket")
        .mapInArrow(encode_once, _PARCEL)
    )
    encoded = (
        texts.mapInArrow(word_places, _PARCEL)
        .unionByName(answers)
        .repartition(n_tasks, "slice")
        .sortWithinPartitions("slice", "bucket")
        .mapInArrow(put_together, f"id {texts.schema['id'].dataType.simpleString()}, ids array<int>")
    )
    return encoded.withColumnRenamed("id", id_column)


def decoded_bytes(ids: Column, vocabulary: ByteVocabulary) -> Column:
    """The bytes that a list of ids stands for: each id is looked up in the token table, in order."""

    def decode(lists: pa.Array) -> pa.Array:
        lists = lists.fill_null([])
        found = vocabulary.table.take(lists.flatten())
        if found.null_count:
            raise ValueError("an id is not in the vocabulary")
        # The bytes of a document stand together, so only the bounds of its ids are needed.
        _, bounds, data = found.buffers()
        ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy(), dtype=np.int64))
        at = np.frombuffer(bounds, dtype=np.int64)[found.offset :][ends]
        whole = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(at), data])
        return whole.cast(pa.binary())

    @F.arrow_udf("binary")
    def decoded(lists: pa.Array) -> pa.Array:
        return pa.concat_arrays([decode(lists.slice(at, 500)) for at in range(0, max(len(lists), 1), 500)])

    return decoded(ids)
