"""Shared working folders for jobs that write intermediate or output tables.

On a cluster every executor must see the same storage, so working folders
live under the checkpoint directory the session names in
``spark.checkpoint.dir``.  Only when that setting is absent and the session
runs in local mode (tests, a laptop) does the library create a temporary
folder and register it.  Each call returns a fresh, unique sub-folder, so a
run never touches another run's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions if absent."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage before running this job"
            )
        root = tempfile.mkdtemp(prefix="riskloom-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root (not yet created)."""
    return f"{checkpoint_root(spark)}/riskloom/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint on shared storage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
