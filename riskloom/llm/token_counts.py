"""Token counts of whole texts under a byte-level vocabulary file of the ``tokenizers`` library.

Ordinary texts are cut into pieces that the library encodes independently, and
each task encodes a piece it meets again only once.  Huge texts are encoded as
overlapping chunks with offsets; two neighbours are spliced at a boundary that
both have and that no token can cross, and an overlap without one is widened.

Defined results: a missing or empty text has 0 bytes and 0 tokens; repeated
rows are counted alike; an empty table gives an empty result.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.pieces import PIECE, STABLE

CHUNK = 1 << 16
OVERLAP = 1 << 10
MOST_REMEMBERED = 1 << 20


class TokenCounter:
    """Counts tokens of texts as the library would, without begin or end tokens."""

    def __init__(self, vocabulary: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        splitter = json.loads(vocabulary)["pre_tokenizer"] or {}
        if splitter.get("type") != "ByteLevel" or not splitter.get("use_regex", True):
            raise ValueError("the vocabulary must split text by the byte-level pattern")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._chunk, self._overlap = chunk, overlap
        self._known: dict[str, int] = {}

    def count_all(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text."""
        cut = [self._pieces(t) for t in texts]
        new = list({p for pieces in cut if pieces for p in pieces if p not in self._known})
        for at in range(0, len(new), 10_000):
            part = new[at : at + 10_000]
            self._known.update(zip(part, map(len, self._tokenizer.encode_batch_fast(part, add_special_tokens=False))))
        counts = [
            self.count_spliced(text) if pieces is None else sum(map(self._known.__getitem__, pieces))
            for text, pieces in zip(texts, cut)
        ]
        if len(self._known) > MOST_REMEMBERED:
            self._known.clear()
        return counts

    def _pieces(self, text: str | None) -> list[str] | None:
        """Independent pieces, or None for a text that has to be encoded as it is."""
        if not text:
            return []
        if len(text) > self._chunk or any(s in text for s in self._special):
            return None
        return PIECE.findall(text)

    def _starts(self, text: str, begin: int, end: int) -> np.ndarray:
        """Where the tokens of text[begin:end] start."""
        found = self._tokenizer.encode(text[begin:end], add_special_tokens=False).offsets
        return np.array([start for start, _ in found], dtype=np.int64) + begin

    def count_spliced(self, text: str) -> int:
        """Encode overlapping chunks and join them at common boundaries."""
        total, counted, begin, overlap = 0, 0, 0, self._overlap
        end = self._chunk + overlap
        left = self._starts(text, begin, end)
        while end < len(text):
            after = end - overlap
            next_end = after + self._chunk + overlap
            right = self._starts(text, after, next_end)
            stable = [m.start() + after for m in STABLE.finditer(text[after : end])]
            common = np.intersect1d(np.intersect1d(left, right), stable)
            if len(common):
                joint = int(common[0])
                total += int(((left >= counted) & (left < joint)).sum())
                counted, begin, end, left, overlap = joint, after, next_end, right, self._overlap
            else:
                end, overlap = end + overlap, 2 * overlap
                left = self._starts(text, begin, end)
        return total + int((left >= counted).sum())


@lru_cache(maxsize=4)
def _counter(vocabulary: str) -> TokenCounter:
    return TokenCounter(vocabulary)


def token_count(text: Column, vocabulary_path: str) -> Column:
    """Number of tokens of a text.  The file is read here and sent to the tasks."""
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        count = _counter(vocabulary).count_all
        return pa.array(
            [n for at in range(0, len(texts), 500) for n in count(texts.slice(at, 500).to_pylist())], pa.int64()
        )

    return counted(text)


def count_tokens(
    docs: DataFrame, vocabulary_path: str, limit: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: ``n_bytes`` in UTF-8, ``n_tokens``, and ``over_limit`` if there are more than ``limit``."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    counted = docs.select(
        F.col(id_column),
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_count(text, vocabulary_path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
