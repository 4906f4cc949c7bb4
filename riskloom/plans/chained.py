"""Running both feature jobs end to end and writing their tables.

The application job writes its table; the history job then reads only the
applicant key column back from it as its spine and writes the history
table.  Every write replaces its folder through Spark's output committer, so
a rerun or a restart after a failure replaces the output instead of adding
duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators.applications import APPLICANT
from riskloom.plans.application import application_features
from riskloom.plans.history import history_features
from riskloom.sources.csv import read_csv_columns, read_csv_declared, write_csv
from riskloom.sources.tables import CreditTables
from riskloom.sources.workspace import fresh_folder

APPLICATION_TABLE = "application_features"
HISTORY_TABLE = "history_features"


def _write(df: DataFrame, path: str, fmt: str) -> None:
    if fmt == "csv":
        write_csv(df, path)
    elif fmt == "parquet":
        df.write.mode("overwrite").parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def _read(spark: SparkSession, path: str, fmt: str, like: DataFrame, columns: list[str] | None = None) -> DataFrame:
    wanted = T.StructType([f for f in like.schema.fields if columns is None or f.name in columns])
    return read_csv_columns(spark, path, wanted) if fmt == "csv" else spark.read.schema(wanted).parquet(path)


def run_feature_jobs(spark: SparkSession, input_folder: str, output_folder: str, fmt: str = "parquet") -> dict[str, str]:
    """Build and write the application table, then the history table keyed by it.

    Returns the paths of the two written tables.
    """
    tables = CreditTables(spark, input_folder)
    app_path = f"{output_folder.rstrip('/')}/{APPLICATION_TABLE}"
    hist_path = f"{output_folder.rstrip('/')}/{HISTORY_TABLE}"
    app = application_features(tables.application_train(), tables.application_test())
    _write(app, app_path, fmt)
    spine = _read(spark, app_path, fmt, app, [APPLICANT])
    hist = history_features(spine, tables.bureau([APPLICANT, "SK_ID_BUREAU"]), tables.bureau_balance())
    _write(hist, hist_path, fmt)
    return {APPLICATION_TABLE: app_path, HISTORY_TABLE: hist_path}


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: name, row count and column count (one aggregation each)."""
    rows = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns")
        )
        rows = one if rows is None else rows.unionByName(one)
    return rows


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables.


def run_chained_feature_run(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_folder(spark, "feature-run")
    paths = run_feature_jobs(spark, folder, out)
    return spark.read.parquet(paths[HISTORY_TABLE])


def run_output_shape_report(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_folder(spark, "feature-run")
    paths = run_feature_jobs(spark, folder, out)
    return table_shapes({name: spark.read.parquet(path) for name, path in paths.items()})


def run_csv_feature_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    tables = CreditTables(spark, folder)
    spine = tables.application_train([APPLICANT]).unionByName(tables.application_test([APPLICANT]))
    hist = history_features(spine, tables.bureau([APPLICANT, "SK_ID_BUREAU"]), tables.bureau_balance())
    path = fresh_folder(spark, "history-csv")
    write_csv(hist, path)
    rows, _ = read_csv_declared(spark, path, hist.schema)
    return rows

