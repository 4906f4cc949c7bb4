"""Files as they are delivered: bad statuses, replaced inputs, odd CSV text and unexpected columns."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators.balance import link_rows
from riskloom.sources.tables import SCHEMAS, read_table


@pytest.mark.parametrize("hinted", ["bureau", "balance", "neither"])
@pytest.mark.parametrize("status", ["5\n", "bad"])
def test_bad_status_of_unlisted_credit_fails(spark, hinted, status):
    bureau = spark.createDataFrame([(1, 10)], "SK_ID_CURR long, SK_ID_BUREAU long")
    balance = spark.createDataFrame(
        [(10, 0, "1"), (99, 0, status)], "SK_ID_BUREAU long, MONTHS_BALANCE int, STATUS string"
    )
    bureau = F.broadcast(bureau) if hinted == "bureau" else bureau.hint("merge") if hinted == "neither" else bureau
    balance = F.broadcast(balance) if hinted == "balance" else balance
    with pytest.raises(Exception, match="undecodable"):
        link_rows(bureau, balance).collect()


def test_undeclared_columns_stay_and_missing_ones_fail(spark, sf001, tmp_path):
    train = spark.read.parquet(f"{sf001}/application_train.parquet").limit(5)
    train.withColumn("EXTRA", F.lit("x")).write.parquet(f"{tmp_path}/a/application_train.parquet")
    train.drop("TARGET").write.parquet(f"{tmp_path}/b/application_train.parquet")
    assert read_table(spark, f"{tmp_path}/a", "application_train").columns == [*SCHEMAS["application_train"].names, "EXTRA"]
    with pytest.raises(ValueError, match="TARGET"):
        read_table(spark, f"{tmp_path}/b", "application_train")
