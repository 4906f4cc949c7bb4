"""Labelled training data from the monthly history itself.

Every past month of an applicant becomes one row: what was known at its end, and
how the following months went.  A model for the coming months can learn from it
without waiting for new outcomes.  Rows later than the month never enter its
features, and rows up to it never enter its outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.balance import APPLICANT, CREDIT, MONTH, balance_groups, credit_owners, link_groups
from riskloom.operators.lookback import month_summary, moving_summary
from riskloom.sources.tables import CreditTables


def behaviour_training_set(bureau: DataFrame, balance: DataFrame, period: int = 6, ahead: int = 6) -> DataFrame:
    """One row per applicant and month with rows, up to the last month whose following ``ahead`` months are over.

    The outcome is missing if none of the following months has a row.
    """
    linked = link_groups(credit_owners(bureau), balance_groups(balance))
    return moving_summary(month_summary(linked, APPLICANT), APPLICANT, period, ahead).where(F.col(MONTH) <= -ahead)


def run_behaviour_training_set(spark: SparkSession, folder: str) -> DataFrame:
    tables = CreditTables(spark, folder)
    return behaviour_training_set(tables.bureau([APPLICANT, CREDIT]), tables.bureau_balance())
