"""History features on a small hand-built example with odd rows."""

import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from riskloom.operators.balance import balance_groups
from riskloom.plans.history import (
    applicant_history_stats,
    credit_history_stats,
    history_feature_table,
    history_features,
    standard_features_from_groups,
    stat_columns,
)

BUREAU = "SK_ID_CURR bigint, SK_ID_BUREAU bigint"
BALANCE = "SK_ID_BUREAU bigint, MONTHS_BALANCE int, STATUS string"

# Applicants 1-6; credit 99 has no owner; credit 10 is listed twice for applicant 7.
OWNERS = [(1, 10), (1, 11), (2, 20), (3, 30), (4, 40), (5, 50), (7, 70), (7, 70)]
MONTHS = [
    (10, 0, "0"), (10, -1, "1"), (10, -6, "3"), (10, -7, "5"), (10, -13, "2"),
    (11, -1, "X"), (11, -12, "C"),
    (20, -2, "2"),
    (40, -20, "1"),
    (50, 0, "C"), (50, -1, None), (50, -9, "4"),
    (70, 2, "1"), (70, None, "2"),
    (99, 0, "5"),
]


@pytest.fixture(scope="module")
def tables(spark):
    return spark.createDataFrame(OWNERS, BUREAU), spark.createDataFrame(MONTHS, BALANCE)


@pytest.fixture(scope="module")
def features(spark, tables):
    bureau, balance = tables
    spine = spark.createDataFrame([Row(SK_ID_CURR=i) for i in range(1, 8)], "SK_ID_CURR bigint")
    rows = history_features(spine, bureau, balance).collect()
    return {r["SK_ID_CURR"]: r.asDict() for r in rows}


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)


def test_inclusive_bound_and_tie_order(features):
    f = features[1]
    assert f["last_6_bureau_balance_dpd_level_sum"] == 4
    assert close(f["last_6_bureau_balance_dpd_level_mean"], 1.0)
    assert close(f["last_6_bureau_balance_dpd_level_max"], 3.0)
    assert close(f["last_6_bureau_balance_dpd_level_std"], 1.414214)
    assert close(f["last_6_bureau_balance_dpd_level_skew"], 0.816497)
    assert close(f["last_6_bureau_balance_dpd_level_kurt"], -1.0)
    assert close(f["6_period_trend_bureau_balance_dpd_level"], 0.8)
    assert f["last_12_bureau_balance_dpd_level_sum"] == 9
    assert close(f["last_6by12_fraction_bureau_balance_dpd_level_sum"], 4 / 9)
    assert f["last_6_bureau_balance_status_unknown_sum"] == 1


def test_single_row_window(features):
    f = features[2]
    assert f["last_6_bureau_balance_dpd_level_sum"] == 2
    assert f["last_6_bureau_balance_dpd_level_std"] is None
    assert f["last_6_bureau_balance_dpd_level_skew"] == 0.0
    assert f["last_6_bureau_balance_dpd_level_kurt"] == -3.0
    assert f["6_period_trend_bureau_balance_dpd_level"] == 0.0
    assert f["last_6by12_fraction_bureau_balance_dpd_level_sum"] == 1.0


@pytest.mark.parametrize("applicant", [3, 4])
def test_empty_lookback_gives_zero_sums(features, applicant):
    f = features[applicant]
    assert f["last_6_bureau_balance_dpd_level_sum"] == 0
    assert f["last_6_bureau_balance_status_unknown_sum"] == 0
    for name in ("mean", "max", "std", "skew", "kurt"):
        assert f[f"last_6_bureau_balance_dpd_level_{name}"] is None
    assert f["6_period_trend_bureau_balance_dpd_level"] is None
    assert f["last_6by12_fraction_bureau_balance_dpd_level_sum"] == 0.0


def test_constant_window_and_filled_status(features):
    f = features[5]
    assert f["last_6_bureau_balance_dpd_level_sum"] == 0
    assert f["last_6_bureau_balance_dpd_level_std"] == 0.0
    assert f["last_6_bureau_balance_dpd_level_skew"] == 0.0
    assert f["last_6_bureau_balance_dpd_level_kurt"] == -3.0
    assert f["last_12_bureau_balance_dpd_level_sum"] == 4
    assert f["last_6by12_fraction_bureau_balance_dpd_level_sum"] == 0.0


def test_no_credit_gives_nulls(features):
    f = features[6]
    assert all(v is None for k, v in f.items() if k != "SK_ID_CURR")


def test_repeated_credit_and_future_and_missing_month(features):
    # Credit 70 is listed twice: months +2 (level 1) and missing -> 0 (level 2) count twice each.
    f = features[7]
    assert f["last_6_bureau_balance_dpd_level_sum"] == 2 * (1 + 2)
    assert close(f["last_6_bureau_balance_dpd_level_mean"], 1.5)


def test_six_month_sums_never_exceed_twelve(features):
    for f in features.values():
        a, b = f["last_6_bureau_balance_dpd_level_sum"], f["last_12_bureau_balance_dpd_level_sum"]
        assert (a is None and b is None) or a <= b


def test_undecodable_status_fails_even_outside_lookback(spark):
    bureau = spark.createDataFrame([(1, 10)], BUREAU)
    balance = spark.createDataFrame([(10, 0, "0"), (10, -50, "x")], BALANCE)
    with pytest.raises(Exception, match="undecodable"):
        applicant_history_stats(bureau, balance).collect()


def test_null_degenerate_variant(spark, tables):
    bureau, balance = tables
    rows = {r["SK_ID_CURR"]: r for r in applicant_history_stats(bureau, balance, degenerate="null").collect()}
    assert rows[2]["last_6_bureau_balance_dpd_level_skew"] is None
    assert rows[5]["last_6_bureau_balance_dpd_level_kurt"] is None
    assert rows[1]["last_6_bureau_balance_dpd_level_kurt"] == pytest.approx(-1.0)


def test_all_history_marks_padded_credit(spark, tables):
    bureau, balance = tables
    rows = {r["SK_ID_CURR"]: r for r in applicant_history_stats(bureau, balance, (None,)).collect()}
    # Applicant 3's only credit has no months: no level, so skew is missing and sums are 0.
    assert rows[3]["all_installment_bureau_balance_dpd_level_sum"] == 0
    assert rows[3]["all_installment_bureau_balance_dpd_level_skew"] is None
    assert rows[3]["all_installment_bureau_balance_status_unknown_mean"] == 0.0
    assert rows[1]["all_installment_bureau_balance_dpd_level_sum"] == 11


def test_per_credit_stats_include_unlisted_credits(spark, tables):
    _, balance = tables
    rows = {r["SK_ID_BUREAU"]: r for r in credit_history_stats(balance).collect()}
    assert set(rows) == {10, 11, 20, 40, 50, 70, 99}
    assert rows[99]["last_6_bureau_balance_dpd_level_sum"] == 5
    assert rows[40]["last_12_bureau_balance_dpd_level_sum"] == 0
    assert stat_columns((6,))[0] == "last_6_bureau_balance_dpd_level_sum"


def test_statistics_shuffle_no_months(spark, capfd):
    bureau = spark.createDataFrame([(1, 10)], "SK_ID_CURR long, SK_ID_BUREAU long")
    balance = spark.createDataFrame([(10, -1, "1")], "SK_ID_BUREAU long, MONTHS_BALANCE int, STATUS string")
    for stats in (credit_history_stats(balance), applicant_history_stats(bureau, balance, (None,)), applicant_history_stats(bureau, balance)):
        stats.explain()
        shuffles = [line for line in capfd.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
        assert shuffles and not any("MONTHS_BALANCE" in line for line in shuffles)


def test_sums_of_many_applicants_stay_in_separate_tasks(spark):
    rows = spark.range(400)
    bureau = rows.selectExpr("id AS SK_ID_CURR", "id AS SK_ID_BUREAU")
    balance = rows.selectExpr("id AS SK_ID_BUREAU", "-1 AS MONTHS_BALANCE", "'1' AS STATUS")
    table = history_feature_table(bureau, balance).select("SK_ID_CURR", F.spark_partition_id().alias("task")).collect()
    assert len(table) == 400
    assert len({row.task for row in table}) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_stored_months_before_the_lookback_are_not_read(spark, tables, tmp_path, capfd):
    bureau, balance = tables
    balance_groups(balance).write.parquet(str(tmp_path / "months"))
    features = standard_features_from_groups(bureau, spark.read.parquet(str(tmp_path / "months")))
    capfd.readouterr()
    features.explain()
    scans = [line for line in capfd.readouterr().out.splitlines() if "FileScan" in line]
    assert scans and all("GreaterThanOrEqual(MONTHS_BALANCE,-" in line for line in scans)
    expected = history_feature_table(bureau, balance)
    assert sorted(map(repr, features.collect())) == sorted(map(repr, expected.collect()))
