"""Row-level application features for scoring applications that arrive as a stream.

Each output row depends only on its input row, so the streaming query is a
stateless projection: a file source, the same column expressions as the
batch job, and an append-only Parquet sink whose commit log together with
the checkpoint makes every row land exactly once, across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.applications import APPLICANT, null_sentinels
from riskloom.plans.application import (
    FLAG_NAMES,
    RATIO_NAMES,
    ROW_STAT_NAMES,
    WEIGHTED_NAME,
    flag_columns,
    ratio_columns,
    score_columns,
)
from riskloom.sources.tables import SCHEMAS, clean_nans

# Output columns after the key, in order.
STREAM_FEATURES = [*RATIO_NAMES, *FLAG_NAMES, WEIGHTED_NAME, *ROW_STAT_NAMES]


def row_features(applications: DataFrame) -> DataFrame:
    """SK_ID_CURR and the row features of each application (no cross-row state)."""
    cleaned = null_sentinels(clean_nans(applications))
    cols = {**ratio_columns(), **flag_columns(), **score_columns()}
    return cleaned.select(APPLICANT, *[cols[n].alias(n) for n in STREAM_FEATURES])


def start_row_feature_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                             available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Stream scoring applications from Parquet files at ``source`` into ``output``.

    With ``available_now`` the query processes what is there and stops;
    otherwise it keeps polling.  Restarting with the same ``checkpoint``
    resumes where it stopped without emitting a row twice.
    """
    reader = spark.readStream.schema(SCHEMAS["application_test"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    features = row_features(reader.parquet(source))
    writer = features.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(output)
