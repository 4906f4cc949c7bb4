"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before it kept, and all but the last
return the columns of ``documents``.  Stages are written to shared storage and
read again, so a lost executor costs only work of the current stage.

Rows whose ``doc_id`` is missing or used twice are documents like all others.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.byte_bpe import ByteVocabulary, encode_documents
from riskloom.llm.language_id import UNKNOWN, language_of, learn_languages
from riskloom.llm.mixing import mix_sources
from riskloom.llm.personal_data import learn_span_model, redacted
from riskloom.llm.queries import MIX_SHARE, MIX_WEIGHTS, tokenizer_file, word_count
from riskloom.llm.shingle_join import link_similar
from riskloom.sources.workspace import fresh_folder

#: Score from which a predicted language counts more than the given one.
CLEAR_SCORE = 0.95


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter; correct languages where the text is clear, and fill in missing ones."""
    model = learn_languages(docs.withColumn("row_key", F.xxhash64("doc_id", "text")), "row_key")
    found = docs.select(F.struct("*").alias("row"), language_of(F.col("text"), model).alias("found")).where("found.has_letter")
    language = F.nullif("found.lang_pred", F.lit(UNKNOWN))
    clear = F.when(F.col("found.score") >= CLEAR_SCORE, language)
    kept = [F.coalesce(clear, "row.lang", language).alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns]
    return found.select(*kept)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; a missing id counts as the largest."""
    folder = fresh_folder(spark, "corpus-rows")
    docs.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = link_similar(rows, width=5, threshold=Fraction(4, 5), id_column="row_key").select("row_key", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    kept = rows.select("row_key", "doc_id").join(groups, "row_key").groupBy("component_id").agg(first.alias("row_key"))
    return rows.join(kept, "row_key", "left_semi").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    clean = docs.withColumn("text", redacted(F.col("text"), learn_span_model(docs)))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every document as often as the mix of sources asks for.

    Rows alike in id, source and text are taken as one, as often as all of them together.
    """
    rows = docs.withColumn("row_key", F.struct("doc_id", "source", F.sha2("text", 256)))
    mixed = mix_sources(rows, word_count(), MIX_WEIGHTS, MIX_SHARE, id_column="row_key").where("copies > 0")
    times = mixed.groupBy("row_key").agg(F.sum("copies").cast("int").alias("copies"))
    copies = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")
    return rows.dropDuplicates(["row_key"]).join(times, "row_key").select(*docs.columns, copies).drop("copy")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn every text into token ids."""
    return encode_documents(docs, ByteVocabulary.read(tokenizer_file("byte_bpe_50k.tiktoken")))


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("personal data", hide_personal_data),
    ("source mix", mix_by_source),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = fresh_folder(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
