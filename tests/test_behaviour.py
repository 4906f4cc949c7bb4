"""Labelled months: rules on a small example; equality with SQL is tested beside the other jobs."""

from riskloom.plans.behaviour import behaviour_training_set

PAST, NEXT = "last_6_bureau_balance_dpd_level_", "next_6_bureau_balance_dpd_level_max"


def _months(spark, rows):
    bureau = spark.createDataFrame([(1, 10), (1, 11), (2, 20)], "SK_ID_CURR bigint, SK_ID_BUREAU bigint")
    balance = spark.createDataFrame(rows, "SK_ID_BUREAU bigint, MONTHS_BALANCE int, STATUS string")
    return {(r.SK_ID_CURR, r.MONTHS_BALANCE): r for r in behaviour_training_set(bureau, balance).collect()}


def test_past_and_future_do_not_mix(spark):
    found = _months(spark, [(10, -6, "1"), (11, -12, "3"), (11, -13, "5"), (10, -1, "2"), (10, 0, "4"), (10, 1, "5"), (10, None, "X")])
    assert set(found) == {(1, -6), (1, -12), (1, -13)}
    assert (found[1, -6][PAST + "sum"], found[1, -6][NEXT]) == (4, 4.0)
    assert (found[1, -12][PAST + "sum"], found[1, -12][NEXT]) == (8, 1.0)
    assert (found[1, -13][PAST + "sum"], found[1, -13][NEXT]) == (5, 3.0)


def test_months_without_a_following_row(spark):
    found = _months(spark, [(20, -20, "1"), (20, -20, "1"), (20, -9, None)])
    assert found[2, -20][PAST + "sum"] == 2 and found[2, -20][PAST + "kurt"] == -3.0
    assert found[2, -20][NEXT] is None and found[2, -9][NEXT] is None
    assert _months(spark, []) == {}
