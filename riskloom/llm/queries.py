"""The operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.byte_bpe import ByteVocabulary, decoded_bytes, encode_documents
from riskloom.llm.decontamination import find_contamination
from riskloom.llm.language_id import identify_languages, learn_languages
from riskloom.llm.license_scan import scan_licenses
from riskloom.llm.manifest import verify_rows, write_manifest
from riskloom.llm.mixing import mix_sources
from riskloom.llm.personal_data import STRICT_KINDS, find_personal_data, learn_span_model
from riskloom.llm.quality_rules import judge_quality
from riskloom.llm.ranked_search import search
from riskloom.llm.shingle_join import link_similar
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.url_filter import UrlRule, filter_urls
from riskloom.llm.whitening import whiten
from riskloom.sources.workspace import fresh_folder

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

MIX_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
SEARCH_DEPTH = 10


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def word_count(text: str = "text"):
    """Number of runs without white space in a text column; 0 for a missing text."""
    return F.size(F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[ \t-\r]+"), ""))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the quality rules."""
    return judge_quality(_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a fifth of the documents, chosen by id, is held out from learning."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again, with digests of ids and bytes."""
    vocabulary = ByteVocabulary.read(tokenizer_file("byte_bpe_50k.tiktoken"))
    return encode_documents(_documents(spark, folder), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(decoded_bytes(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's tokens and mark those over a context of 1,024."""
    return count_tokens(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), limit=1024)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Find license wording in every document and sum it up by document."""
    spans = F.coalesce("spans", F.array().cast("array<struct<first:int,last:int,label:string,coverage:double,exact:boolean>>"))
    found = scan_licenses(_documents(spark, folder)).withColumn("spans", spans)
    exact = F.filter("spans", lambda s: s["exact"])

    def labels(of):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda s: s["first"])).cast("long").alias("first_word"),
        F.array_max(F.transform(exact, lambda s: s["first"])).cast("long").alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0)).alias("score"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return filter_urls(spark.read.parquet(f"{folder}/pages.parquet"), URL_RULES)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each query: every hundredth document by id, with its whole text."""
    docs = _documents(spark, folder)
    return search(docs.where(F.col("doc_id") % 100 == 0), docs, SEARCH_DEPTH)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all sources to one and a half times their words."""
    return mix_sources(_documents(spark, folder), word_count(), MIX_WEIGHTS, MIX_SHARE).drop("copies")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in every document and sum it up by kind."""
    docs = _documents(spark, folder)
    found = find_personal_data(docs, learn_span_model(docs))
    strict = F.filter("spans", lambda s: s["strict"])

    def written(of):
        return F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, STRICT_KINDS),
        F.sha2(written(strict), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_private"),
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose three-word shingles agree to nine tenths."""
    return link_similar(_documents(spark, folder), width=3, threshold=Fraction(9, 10))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find passages of the benchmark in every document, with a digest of the items found."""
    found = find_contamination(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def verified_delivery(sent: DataFrame, received: DataFrame) -> DataFrame:
    """Hold received documents against a manifest of those sent, with a digest of each proof."""
    folder = fresh_folder(sent.sparkSession, "manifest")
    write_manifest(sent, folder)
    siblings = F.transform("proof", lambda step: F.lower(F.hex(F.concat(step["before"], step["after"]))))
    return verify_rows(received, folder).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The coordinates of every embedding along the 32 main components, scaled to a variance of 1."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
