"""Application-table operators: stacking the splits, label removal, sentinels.

Training applications carry the label ``TARGET``; scoring applications do
not.  Feature jobs stack both (tagged by origin in ``type``) so that peer
statistics see the whole population, and drop the label so it cannot leak
into features.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.sources.tables import CreditTables

LABEL = "TARGET"
ORIGIN = "type"
APPLICANT = "SK_ID_CURR"

# Placeholder values that stand for "missing" in the application tables.
SENTINELS = {"CODE_GENDER": ["XNA"], "DAYS_LAST_PHONE_CHANGE": [0]}


def tag(df: DataFrame, name: str, value: int) -> DataFrame:
    """Add a constant integer column."""
    return df.withColumn(name, F.lit(value).cast("int"))


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop columns, failing if one is absent (Spark's ``drop`` would ignore it)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns to drop are absent: {missing}")
    return df.drop(*columns)


def project(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep the columns of ``mapping`` (source -> output name), in its order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def union_splits(frames: list[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping duplicates and padding absent columns."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def null_sentinels(df: DataFrame, sentinels: dict[str, list] | None = None) -> DataFrame:
    """Replace exact placeholder values by NULL (text compares byte for byte)."""
    sentinels = SENTINELS if sentinels is None else sentinels
    exprs = {}
    for column, values in sentinels.items():
        c = F.col(column)
        for v in values:
            c = F.nullif(c, F.lit(v))
        exprs[column] = c
    return df.withColumns(exprs)


def stack_applications(train: DataFrame, test: DataFrame) -> DataFrame:
    """Training and scoring applications in one table, tagged ``type`` 1 / 0, without the label.

    Fails if the training table has no label column.
    """
    if LABEL not in train.columns:
        raise ValueError(f"training applications have no {LABEL} column")
    stacked = union_splits([tag(drop_columns(train, [LABEL]), ORIGIN, 1), tag(test, ORIGIN, 0)])
    return stacked


def application_keys(tables: CreditTables, distinct: bool = True) -> DataFrame:
    """SK_ID_CURR of every application row (both splits), optionally distinct."""
    keys = tables.application_train([APPLICANT]).unionByName(tables.application_test([APPLICANT]))
    return keys.distinct() if distinct else keys
