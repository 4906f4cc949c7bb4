"""Audits with approximate results or inputs that the tables lack."""

import math

from pyspark.sql import functions as F

from riskloom.operators.audits import application_key_audit, missing_profile
from riskloom.operators.distribution import expand_counts
from riskloom.plans.quality import run_approx_history_iqr, run_approx_spine_count, split_statuses
from tests.compare import duckdb_frame

LEVELS = """
SELECT SK_ID_CURR, list_sort(list(CASE WHEN STATUS IN ('C', 'X') THEN 0 ELSE coalesce(STATUS, '0')::INT END)) AS levels
FROM bureau JOIN bureau_balance USING (SK_ID_BUREAU) GROUP BY SK_ID_CURR
"""
COUNTS = """
SELECT (SELECT count(*) FROM (SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test)),
       (SELECT count(DISTINCT SK_ID_BUREAU) FROM bureau),
       (SELECT count(DISTINCT SK_ID_CURR) FROM bureau SEMI JOIN bureau_balance USING (SK_ID_BUREAU))
"""


def test_unknown_statuses_are_set_aside_unchanged(spark, tmp_path):
    # Made-up statuses: only exact codes are known.
    statuses = ["0", "5", "C", "X", None, "6", "c", " 1", "1 ", "", "6"]
    rows = [(i, -i, status) for i, status in enumerate(statuses)]
    balance = spark.createDataFrame(rows, "SK_ID_BUREAU long, MONTHS_BALANCE int, STATUS string")
    kept, aside = split_statuses(balance, str(tmp_path / "aside"), str(tmp_path / "kept"))
    assert sorted(tuple(r) for r in kept.collect()) == rows[:5]
    assert sorted(tuple(r) for r in aside.collect()) == rows[5:]


def test_quartiles_stand_at_their_ranks(spark, sf001):
    levels = dict(duckdb_frame(sf001, LEVELS).itertuples(index=False, name=None))
    found = run_approx_history_iqr(spark, sf001).collect()
    assert set(levels) <= {r.SK_ID_CURR for r in found}
    for row in found:
        own = list(levels.get(row.SK_ID_CURR, []))
        expected = [own[math.ceil(q * len(own)) - 1] if own else None for q in (0.25, 0.5, 0.75)]
        assert [row.n_levels, row.approx_q1, row.approx_median, row.approx_q3] == [len(own), *expected]


def test_approximate_counts_are_close(spark, sf001):
    exact = duckdb_frame(sf001, COUNTS).iloc[0]
    assert all(abs(a - b) <= 0.02 * b for a, b in zip(run_approx_spine_count(spark, sf001).first(), exact))


def test_missing_profile(spark):
    inf = float("inf")
    table = spark.createDataFrame([(1, inf), (0, -inf), (None, -0.0), (3, None), (0, 2.0)], "n long, x double")
    assert {tuple(r) for r in missing_profile(table).collect()} == {("n", 5, 1, 0, 2), ("x", 5, 1, 2, 1)}


def test_key_audit_with_a_column_that_only_new_applications_have(spark):
    train = spark.createDataFrame([(1, 0, "a"), (1, 1, "a"), (2, 0, "b"), (3, 0, "c")], "SK_ID_CURR long, TARGET int, kind string")
    test = spark.createDataFrame([(2, "b", 5), (4, "d", 5)], "SK_ID_CURR long, kind string, extra int")
    assert {tuple(r) for r in application_key_audit(train, test).collect()} == {(1, 2, 0, 1, False), (2, 1, 1, 2, True)}


def test_small_counts_are_expanded_where_they_lie(spark):
    table = spark.range(0, 40, 1, 4).select("id", F.spark_partition_id().alias("place"), F.when(F.col("id") == 7, 9).otherwise(2).alias("n"))
    got = expand_counts(table, "n", chunk=4).withColumn("now", F.spark_partition_id()).collect()
    assert sorted((r["id"], r["_i"]) for r in got) == [(i, j) for i in range(40) for j in range(9 if i == 7 else 2)]
    assert all(r["now"] == r["place"] for r in got if r["id"] != 7)
