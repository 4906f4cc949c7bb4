"""Exact top-k search with BM25 scores over a sharded inverted index.

Each shard holds the postings of its documents by term, and for every term the
largest weight within each block of neighbouring documents.  The sum of these
block maxima bounds the score of all documents of a block: a query scores blocks from
the highest bound down, and the k-th best score so far rises with every step, until no
block is left whose bound reaches it.  Scores use the statistics of the whole collection, so
the best of all shards together are the exact answer.

Queries are whole texts.  They are dealt to the shards in blocks of fixed size.

Defined results: words are split at white space, A-Z in lower case; a missing or
empty text finds nothing and is never found; equal scores are ordered by id, a missing
one last, and repeated rows are found as often as they occur; an empty table gives an empty
result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.words import WHITE_SPACE, find_words, list_array
from riskloom.sources.workspace import fresh_folder

K1, B = 1.2, 0.75
BLOCK_DOCS = 64
FIRST_BLOCKS = 8
SHARD_TERMS = 1_500_000
QUERY_TERMS = 1_000_000


_TERMS = T.StructType(
    [
        T.StructField("length", T.LongType()),
        T.StructField("terms", T.ArrayType(T.LongType())),
        T.StructField("counts", T.ArrayType(T.IntegerType())),
    ]
)


def _terms_of(texts: pa.Array) -> pa.Array:
    words = find_words(texts, WHITE_SPACE)
    found = [np.unique(words.hashes[a:b].view(np.int64), return_counts=True) for a, b in zip(words.offsets, words.offsets[1:])]
    columns = [
        pa.array(np.diff(words.offsets).astype(np.int64)),
        list_array([t for t, _ in found], pa.int64()),
        list_array([c for _, c in found], pa.int32()),
    ]
    return pa.StructArray.from_arrays(columns, names=["length", "terms", "counts"])


@F.arrow_udf(_TERMS)
def _terms(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays([_terms_of(texts.slice(at, 500)) for at in range(0, max(len(texts), 1), 500)])


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class ShardIndex:
    """Postings of one shard with block maxima.  Documents are numbered by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, terms: list[np.ndarray], counts: list[np.ndarray], mean: float):
        order = np.argsort(ids, kind="stable")
        #: Row of each document in the arguments.
        self.rows = order
        sizes = np.array([len(terms[i]) for i in order])
        term, count = np.concatenate([terms[i] for i in order]), np.concatenate([counts[i] for i in order])
        doc = np.repeat(np.arange(len(ids)), sizes)
        by_term = np.argsort(term, kind="stable")
        term, self.doc, count = term[by_term], doc[by_term], count[by_term]
        self.weight = count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[order][self.doc] / mean))
        self.terms, first = np.unique(term, return_index=True)
        block = self.doc // BLOCK_DOCS
        begins = np.append(True, (term[1:] != term[:-1]) | (block[1:] != block[:-1]))
        self.run_start = np.flatnonzero(begins)
        self.run_length = np.diff(np.append(self.run_start, len(term)))
        self.run_block = block[self.run_start]
        self.run_most = np.maximum.reduceat(self.weight, self.run_start)
        self.term_runs = np.append(np.searchsorted(self.run_start, first), len(self.run_start))
        self.n_blocks = (len(ids) - 1) // BLOCK_DOCS + 1

    def _score(self, runs: np.ndarray, factors: np.ndarray) -> np.ndarray:
        at = _spread(self.run_start[runs], self.run_length[runs])
        return np.bincount(self.doc[at], self.weight[at] * np.repeat(factors, self.run_length[runs]), len(self.rows))

    def search(self, terms: np.ndarray, factors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and scores of the k best documents, best first, then by id."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        at, factors = at[known], factors[known]
        lengths = self.term_runs[at + 1] - self.term_runs[at]
        runs, factors = _spread(self.term_runs[at], lengths), np.repeat(factors, lengths)
        block = self.run_block[runs]
        bound = np.bincount(block, self.run_most[runs] * factors, self.n_blocks)
        best_first = np.argsort(-bound, kind="stable")
        place = np.empty_like(best_first)
        place[best_first] = np.arange(self.n_blocks)
        place = place[block]
        order = np.argsort(place, kind="stable")
        runs, factors, place = runs[order], factors[order], place[order]
        scores, least, done, step = np.zeros(len(self.rows)), 0.0, 0, FIRST_BLOCKS
        while done < (still_open := np.count_nonzero((bound > 0) & (bound >= least * (1 - 1e-9)))):
            end = min(done + step, still_open)
            first, last = np.searchsorted(place, [done, end])
            scores += self._score(runs[first:last], factors[first:last])
            least = np.partition(scores, -k)[-k] if len(scores) > k else 0.0
            done, step = end, 2 * step
        best = np.flatnonzero((scores >= least) & (scores > 0))
        best = best[np.lexsort((best, -np.round(scores[best], 9)))][:k]
        return best, scores[best]


def search(
    queries: DataFrame, docs: DataFrame, k: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The k best documents of each query: ``query_id``, the document's id, ``rank`` from 1, and ``score``."""
    spark = docs.sparkSession

    def with_terms(table: DataFrame, name: str) -> DataFrame:
        # Texts without words are dropped from the written table: a filter before would run the function twice.
        folder = fresh_folder(spark, name)
        found = table.select(F.col(id_column).cast("long").alias("id"), _terms(F.col(text_column)).alias("found"))
        found.select(F.monotonically_increasing_id().alias("row"), "id", "found.*").write.parquet(folder)
        return spark.read.parquet(folder).where("length > 0")

    indexed = with_terms(docs, "search-terms")
    n, words, n_terms = indexed.agg(F.count("*"), F.sum("length"), F.sum(F.size("terms"))).first()
    if not n:
        return spark.createDataFrame([], f"query_id long, {id_column} long, rank int, score double")
    n_shards = math.ceil(n_terms / SHARD_TERMS)

    # Inverse document frequency of every query term, over the whole collection.
    asked = with_terms(queries, "search-queries").withColumnRenamed("row", "query")
    pairs = asked.select("query", "id", F.explode(F.arrays_zip("terms", "counts")).alias("x")).select("query", "id", "x.*")
    wanted = pairs.select("terms").distinct()
    spread = indexed.select(F.explode("terms").alias("terms")).groupBy("terms").agg(F.count("*").alias("df"))
    rarity = F.log(1 + (n - F.col("df") + 0.5) / (F.col("df") + 0.5))
    rated = wanted.join(spread, "terms").select("terms", rarity.alias("idf"))
    weighed = (
        pairs.join(rated, "terms")
        .groupBy("query", "id")
        .agg(F.sort_array(F.collect_list(F.struct("terms", (F.col("idf") * F.col("counts")).alias("factor")))).alias("x"))
        .select("query", "id", F.col("x.terms").alias("terms"), F.col("x.factor").alias("factors"))
    )

    # Every cell holds one shard of the documents and one block of the queries.
    n_blocks = math.ceil((pairs.count() + 1) / QUERY_TERMS)
    shard = F.pmod(F.xxhash64("row"), F.lit(n_shards)).cast("int")
    block = F.pmod(F.xxhash64("query"), F.lit(n_blocks)).cast("int")
    shards = indexed.select(
        "id", "length", "terms", "counts", shard.alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")
    )
    blocks = weighed.select(
        "query", "id", "terms", "factors", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("shard"), block.alias("block")
    )

    def lists(column: pa.ChunkedArray) -> Iterator[np.ndarray]:
        for chunk in column.chunks:
            values, bounds = chunk.flatten().to_numpy(), np.append(0, np.cumsum(chunk.value_lengths().to_numpy()))
            yield from (values[a:b] for a, b in zip(bounds, bounds[1:]))

    def answered(own: pa.Table, questions: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query": [], "query_id": [], "found": [], "score": []}
        if own.num_rows and questions.num_rows:
            ids = own["id"].fill_null(np.iinfo(np.int64).max).to_numpy()
            index = ShardIndex(
                ids, own["length"].to_numpy(), list(lists(own["terms"])), list(lists(own["counts"])), words / n
            )
            for query, id, terms, factors in zip(
                questions["query"].to_pylist(), questions["id"].to_pylist(), lists(questions["terms"]), lists(questions["factors"])
            ):
                best, scores = index.search(terms, factors, k)
                out["query"] += [query] * len(best)
                out["query_id"] += [id] * len(best)
                out["found"] += index.rows[best].tolist()
                out["score"] += scores.tolist()
        kinds = {"query": pa.int64(), "query_id": pa.int64(), "found": pa.int64(), "score": pa.float64()}
        answers = pa.table({name: pa.array(out[name], kind) for name, kind in kinds.items()})
        return answers.set_column(2, "found", own["id"].take(answers["found"])) if answers.num_rows else answers

    found = (
        shards.groupBy("shard", "block")
        .cogroup(blocks.groupBy("shard", "block"))
        .applyInArrow(answered, "query long, query_id long, found long, score double")
    )
    best_first = Window.partitionBy("query").orderBy(F.round("score", 9).desc(), F.col("found").asc_nulls_last())
    return (
        found.withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("query_id", F.col("found").alias(id_column), "rank", "score")
    )
