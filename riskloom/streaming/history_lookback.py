"""Per-applicant look-back statistics and trend maintained from a stream of monthly statuses.

Monthly rows arrive in any order, late ones included.  Every feature is a
function of per-(credit, month, level) row counts, which add up, so nothing
needs a watermark and no row is dropped for being late: each micro-batch is
counted and merged into a :class:`~riskloom.plans.incremental.HistoryFeatureStore`
keyed by the stream's checkpoint and the micro-batch id.  The store recomputes only
the applicants the batch touches; replaying a micro-batch after a restart is a no-op.
The credit table is static and stored once when the query starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.balance import APPLICANT
from riskloom.plans.history import lookback_features_from_groups
from riskloom.plans.incremental import HistoryFeatureStore
from riskloom.sources.tables import SCHEMAS, clean_nans


def lookback_store(spark: SparkSession, root: str) -> HistoryFeatureStore:
    return HistoryFeatureStore(spark, root, lookback_features_from_groups)


def start_history_lookback_stream(spark: SparkSession, source: str, bureau: DataFrame, store_root: str,
                                  checkpoint: str, available_now: bool = True,
                                  files_per_batch: int | None = 1) -> StreamingQuery:
    """Stream monthly statuses from Parquet files at ``source`` into the feature store at ``store_root``."""
    store = lookback_store(spark, store_root)
    store.initialize(bureau.select(APPLICANT), bureau)
    reader = spark.readStream.schema(SCHEMAS["bureau_balance"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = clean_nans(reader.parquet(source))

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.apply(int(batch_id), balance=batch, source=checkpoint)

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
