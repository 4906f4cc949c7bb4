"""Corrections to monthly statuses, and history features that follow them.

A credit bureau delivers corrections in numbered deliveries.  All of them are kept
beside the monthly table, which itself is never changed: the corrected table is made
from it and from the latest correction of each credit and month.  So a delivery that
is applied again after a stop changes nothing, and neither does a second run.

Defined results: a missing month or status is filled as in the monthly table; a
correction with a status that is no standard code is set aside and has no effect; of
several corrections for one month in one delivery, a withdrawal counts before any
status, and else the status that is last in byte order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.status import require_decodable
from riskloom.operators.balance import APPLICANT, CREDIT, MONTH, STATUS, fill_missing, quarantine_statuses
from riskloom.plans.history import history_feature_table

WITHDRAWN = "withdrawn"
CORRECTED_MONTHS = "corrected_months"


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """The correction that counts for each credit and month.  ``corrections`` also tells its ``delivery`` number."""
    return corrections.groupBy(CREDIT, MONTH).agg(F.max(F.struct("delivery", WITHDRAWN, STATUS)).alias("last")).select(
        CREDIT, MONTH, f"last.{WITHDRAWN}", f"last.{STATUS}"
    )


def correct_months(balance: DataFrame, latest: DataFrame) -> DataFrame:
    """Monthly rows with all rows of a corrected month replaced by one, or by none if it is withdrawn."""
    untouched = fill_missing(balance.select(CREDIT, MONTH, STATUS)).join(latest, [CREDIT, MONTH], "left_anti")
    return untouched.unionByName(latest.where(~F.col(WITHDRAWN)).select(CREDIT, MONTH, STATUS))


def corrected_month_counts(bureau: DataFrame, latest: DataFrame) -> DataFrame:
    """Per applicant of ``bureau``, the number of corrected months over all credits."""
    by_credit = latest.groupBy(CREDIT).agg(F.count("*").alias("months"))
    credits = bureau.select(APPLICANT, CREDIT).distinct()
    months = F.coalesce(F.sum("months"), F.lit(0)).alias(CORRECTED_MONTHS)
    return credits.join(by_credit, CREDIT, "left").groupBy(APPLICANT).agg(months)


class CorrectedHistory:
    """History features of a monthly table under correction, in one folder.

    ``deliveries`` and ``set_aside`` hold the usable and the unusable corrections by
    delivery, ``months`` the corrected monthly table and ``features`` the feature table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def deliver(self, number: int, corrections: DataFrame) -> None:
        """Keep the corrections of one delivery, in place of those that it held before.

        Columns: credit, month, status and ``withdrawn``.
        """
        rows = fill_missing(corrections.select(CREDIT, MONTH, STATUS, F.coalesce(WITHDRAWN, F.lit(False)).alias(WITHDRAWN)))
        usable, unusable = quarantine_statuses(rows)
        unusable.write.mode("overwrite").parquet(f"{self.folder}/set_aside/delivery={number}")
        usable.write.mode("overwrite").parquet(f"{self.folder}/deliveries/delivery={number}")

    def set_aside(self) -> DataFrame:
        """All corrections that have no effect, with the number of their delivery."""
        return self.spark.read.parquet(f"{self.folder}/set_aside")

    def publish(self, bureau: DataFrame, balance: DataFrame) -> DataFrame:
        """Write the corrected months and the features of every applicant, replacing both, and return the features.

        Fails before it replaces anything if a status that cannot be decoded is left.
        """
        latest = latest_corrections(self.spark.read.parquet(f"{self.folder}/deliveries"))
        corrected = correct_months(balance, latest)
        require_decodable(corrected)
        corrected.write.mode("overwrite").parquet(f"{self.folder}/months")
        months = self.spark.read.parquet(f"{self.folder}/months")
        features = history_feature_table(bureau, months).join(corrected_month_counts(bureau, latest), APPLICANT)
        features.write.mode("overwrite").parquet(f"{self.folder}/features")
        return self.spark.read.parquet(f"{self.folder}/features")
