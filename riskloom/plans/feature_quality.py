"""A report on every numeric model feature: does it separate outcomes, and does it drift?

``separation`` is the chance that a random application with repayment difficulties has
a larger value than a random one without, equal values counting half: 0.5 for a
feature that tells nothing, 0 or 1 for one that tells all.  ``shift`` is the largest
difference between the shares of training and of new applications up to any value: 0
if both are distributed alike.

Both follow from counts of equal values in order, so all features are judged in one
pass over the table, however long it is.  Values are compared in single precision,
which leaves no room for rounding errors of equal features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.applications import APPLICANT, LABEL, ORIGIN
from riskloom.operators.ranks import counts_before
from riskloom.plans.model import model_ready_features, numeric_feature_columns
from riskloom.sources.tables import CreditTables

_COUNTS = ["bad", "good", "train", "test"]


def feature_quality(features: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per numeric feature: ``feature``, ``n_train``, ``n_test``, ``separation`` and ``shift``.

    ``labels`` has one outcome for each training applicant; rows without outcome count
    for the shift only.  Repeated rows count each time.  A measure is missing if one
    of its two sides has no value.
    """
    columns = numeric_feature_columns(features, wanted=None)
    labelled = features.join(labels.select(APPLICANT, F.col(LABEL).alias("outcome")), APPLICANT, "left")
    # Adding 0 turns -0.0 into 0.0.
    values = [F.struct(F.lit(c).alias("feature"), (F.col(f"`{c}`").cast("float") + F.lit(0).cast("float")).alias("value")) for c in columns]
    train = F.col(ORIGIN) == 1
    counted = (
        labelled.select(ORIGIN, "outcome", F.explode(F.array(*values)).alias("x"))
        .groupBy("x.feature", "x.value")
        .agg(
            F.count_if(train & (F.col("outcome") == 1)).alias("bad"),
            F.count_if(train & (F.col("outcome") == 0)).alias("good"),
            F.count_if(train).alias("train"),
            F.count_if(F.col(ORIGIN) == 0).alias("test"),
        )
        # Missing values count for nothing, but keep their feature in the report.
        .select("feature", "value", *[F.when(F.col("value").isNotNull(), F.col(c)).otherwise(0).alias(c) for c in _COUNTS])
    )
    placed = counts_before(counted, ["feature"], "value", _COUNTS)
    wins = F.col("bad") * (F.col("before_good") + F.col("good") / 2)
    pairs = F.max(F.col("all_bad").cast("double") * F.col("all_good"))

    def share(side: str):
        return (F.col(f"before_{side}") + F.col(side)) / F.nullif(f"all_{side}", F.lit(0))

    return placed.groupBy("feature").agg(
        F.max("all_train").alias("n_train"),
        F.max("all_test").alias("n_test"),
        (F.sum(wins) / F.nullif(pairs, F.lit(0.0))).alias("separation"),
        F.max(F.abs(share("train") - share("test"))).alias("shift"),
    )


def run_feature_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    tables = CreditTables(spark, folder)
    train = tables.application_train()
    features = model_ready_features(
        train, tables.application_test(), tables.bureau(["SK_ID_CURR", "SK_ID_BUREAU"]), tables.bureau_balance()
    )
    return feature_quality(features, train.select(APPLICANT, LABEL).dropDuplicates([APPLICANT]))
