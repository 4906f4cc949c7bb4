"""Views of the loan book itself: each applicant's other credits, and moves between delinquency levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.arithmetic import ratio
from riskloom.operators.balance import APPLICANT, CREDIT, LEVEL, MONTH, balance_groups
from riskloom.sources.tables import CreditTables


def credit_portfolio_features(bureau: DataFrame) -> DataFrame:
    """Number, kinds, amounts, arrears and spacing of each applicant's credits.

    A credit that is listed more than once counts once.  Amounts are added as
    stored, whatever their currency.  The mean gap between successive openings
    is the span from first to last over the number of gaps, so no order is needed.
    """
    credits = bureau.dropDuplicates([APPLICANT, CREDIT])
    span = F.max("DAYS_CREDIT") - F.min("DAYS_CREDIT")
    per_applicant = credits.groupBy(APPLICANT).agg(
        F.count(F.lit(1)).alias("n_credits"),
        F.count_if(F.col("CREDIT_ACTIVE") == "Active").alias("n_active"),
        F.count_distinct("CREDIT_TYPE").alias("n_credit_types"),
        F.coalesce(F.sum("AMT_CREDIT_SUM"), F.lit(0.0)).alias("credit_sum"),
        F.coalesce(F.sum("AMT_CREDIT_SUM_DEBT"), F.lit(0.0)).alias("debt_sum"),
        F.max("CREDIT_DAY_OVERDUE").alias("max_day_overdue"),
        F.max("DAYS_CREDIT").alias("newest_credit_day"),
        F.when(F.count(F.lit(1)) > 1, span / (F.count(F.lit(1)) - 1)).alias("mean_days_between"),
    )
    return per_applicant.select(
        APPLICANT,
        "n_credits",
        "n_active",
        "n_credit_types",
        "credit_sum",
        "debt_sum",
        ratio("debt_sum", "credit_sum").alias("debt_ratio"),
        "max_day_overdue",
        "newest_credit_day",
        "mean_days_between",
    )


def delinquency_roll_rates(balance: DataFrame) -> DataFrame:
    """How often credits move from one delinquency level to another in the following month.

    A credit's level in a month is the highest reported for it.  Only moves
    between neighbouring months count; gaps are not bridged.
    """
    monthly = balance_groups(balance).groupBy(CREDIT, MONTH).agg(F.max(LEVEL).alias("from_level"))
    following = Window.partitionBy(CREDIT).orderBy(MONTH)
    moves = monthly.select(
        "from_level",
        F.lead("from_level").over(following).alias("to_level"),
        (F.lead(MONTH).over(following) - F.col(MONTH).cast("long")).alias("months"),
    ).where("months = 1")
    counted = moves.groupBy("from_level", "to_level").agg(F.count(F.lit(1)).alias("n_moves"))
    same_start = F.sum("n_moves").over(Window.partitionBy("from_level"))
    return counted.withColumn("share", F.col("n_moves") / same_start)


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables.


def run_credit_portfolio_features(spark: SparkSession, folder: str) -> DataFrame:
    return credit_portfolio_features(CreditTables(spark, folder).bureau())


def run_delinquency_roll_rates(spark: SparkSession, folder: str) -> DataFrame:
    return delinquency_roll_rates(CreditTables(spark, folder).bureau_balance())
