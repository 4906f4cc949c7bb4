"""Corrected monthly statuses, with deliveries that repeat and statuses that are no code."""

import pytest

from riskloom.plans.corrections import CorrectedHistory

MONTHS = "SK_ID_BUREAU bigint, MONTHS_BALANCE int, STATUS string"
CORRECTIONS = MONTHS + ", withdrawn boolean"


@pytest.fixture()
def tables(spark):
    bureau = spark.createDataFrame([(1, 10), (1, 11), (2, 20), (3, 30), (3, 30)], "SK_ID_CURR bigint, SK_ID_BUREAU bigint")
    balance = [(10, 0, "1"), (10, 0, "1"), (10, -1, "odd"), (11, -2, "3"), (11, None, None), (20, -3, "2"), (20, -3, "2"), (99, 0, "1")]
    return bureau, spark.createDataFrame(balance, MONTHS)


def test_latest_correction_counts(spark, tables, tmp_path):
    history = CorrectedHistory(spark, str(tmp_path))
    first = spark.createDataFrame([(10, 0, "2", False), (10, -1, "5", None), (11, -2, "4", False), (20, -3, None, True)], CORRECTIONS)
    second = spark.createDataFrame([(10, 0, "late", False), (11, -2, "C", False), (30, None, "1", False), (77, 0, "5", False)], CORRECTIONS)
    history.deliver(1, first)
    history.deliver(2, second)
    features = history.publish(*tables).collect()
    months = sorted(map(tuple, spark.read.parquet(f"{tmp_path}/months").collect()))
    assert months == [(10, -1, "5"), (10, 0, "2"), (11, -2, "C"), (11, 0, "0"), (30, 0, "1"), (77, 0, "5"), (99, 0, "1")]
    found = {r.SK_ID_CURR: (r.last_6_bureau_balance_dpd_level_sum, r.corrected_months) for r in features}
    assert found == {1: (7, 3), 2: (0, 1), 3: (2, 1)}
    assert [(r.SK_ID_BUREAU, r.STATUS, r.delivery) for r in history.set_aside().collect()] == [(10, "late", 2)]

    # An earlier delivery that arrives again after a stop changes nothing.
    history.deliver(1, first)
    assert sorted(history.publish(*tables).collect()) == sorted(features)


def test_status_left_undecodable_keeps_earlier_output(spark, tables, tmp_path):
    history = CorrectedHistory(spark, str(tmp_path))
    history.deliver(1, spark.createDataFrame([(10, -1, "0", False)], CORRECTIONS))
    before = sorted(history.publish(*tables).collect())
    history.deliver(1, spark.createDataFrame([], CORRECTIONS))
    with pytest.raises(ValueError, match="undecodable"):
        history.publish(*tables)
    assert sorted(spark.read.parquet(f"{tmp_path}/features").collect()) == before
