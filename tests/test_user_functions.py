"""What a user's own functions receive and what becomes of their results."""

import pandas as pd
from pyspark.sql import functions as F

from riskloom.operators import custom
from riskloom.operators.custom import grouped_features, map_values, merged_features, row_features
from riskloom.plans.custom import MONTHLY_ROW_SCHEMA, monthly_row_features, monthly_row_profile

BUREAU = "SK_ID_CURR long, SK_ID_BUREAU long"
BALANCE = "SK_ID_BUREAU long, MONTHS_BALANCE int, STATUS string"


def test_function_gets_all_monthly_rows(spark):
    bureau = spark.createDataFrame([(1, 10), (1, 11), (2, 20), (2, 20), (3, 30)], BUREAU)
    months = [(10, -1, "2"), (10, -1, "2"), (10, -2, "1"), (10, -3, "C"), (11, None, None), (20, 0, "X"), (20, -1, "1")]
    balance = spark.createDataFrame(months, BALANCE)
    got = monthly_row_features(bureau, balance, monthly_row_profile, MONTHLY_ROW_SCHEMA)
    assert {tuple(r) for r in got.collect()} == {(1, 5, 1.0, "2", 3), (2, 4, 0.5, "1", 2), (3, 1, None, None, 0)}


def test_function_gets_whole_numbers_and_padded_rows(spark):
    def kinds(frames):
        rows = pd.concat(frames)
        return {"kind": str(rows["MONTHS_BALANCE"].dtype), "columns": len(rows.columns), "missing": int(rows["STATUS"].isna().sum())}

    bureau = spark.createDataFrame([(1, 10), (1, 11)], BUREAU)
    balance = spark.createDataFrame([(10, -1, "2")], BALANCE)
    got = monthly_row_features(bureau, balance, kinds, "kind string, columns int, missing int")
    assert [tuple(r) for r in got.collect()] == [(1, "Int32", 6, 1)]


class Spread:
    """Number, sum and largest distance of values; counts the parts that were merged."""

    def start(self):
        return []

    def update(self, state, rows):
        return [*state, *rows["n"].dropna().tolist()]

    def merge(self, state, other):
        return [*state, *other]

    def finish(self, state):
        return {"n": len(state), "total": sum(state), "spread": max(state) - min(state) if state else None}


def test_merged_aggregate_takes_up_rows_where_they_lie(spark, monkeypatch):
    monkeypatch.setattr(custom, "HELD_STATES", 2)
    # One key holds most rows, which lie in all partitions; one has only missing values, and some rows have no key.
    rows = [("hot", 2**60 + i) for i in range(900)] + [("a", 1), ("a", 5), ("b", None), (None, 3)]
    table = spark.createDataFrame(rows, "who string, n long").repartition(6)
    got = merged_features(table, "who", Spread(), "n long, total decimal(38,0), spread long").collect()
    assert {r["who"]: (r["n"], int(r["total"]), r["spread"]) for r in got} == {
        "hot": (900, sum(2**60 + i for i in range(900)), 899), "a": (2, 6, 4), "b": (0, 0, None)
    }
    assert merged_features(table.limit(0), "who", Spread(), "n long, total decimal(38,0), spread long").count() == 0


def test_mapped_values_stay_whole_beside_missing_ones(spark):
    rows = spark.createDataFrame([(2**60 + 1,), (None,)], "n long")
    got = [r[0] for r in rows.select(map_values("n", repr, "string")).collect()]
    assert sorted(got) == ["1152921504606846977", "None"]


def test_small_groups_come_whole_and_many_at_a_time(spark):
    def seen(rows):
        return {"k": rows["k"].iloc[0], "n": int(rows["n_rows"].sum()), "kind": str(rows["v"].dtype), "first": int(rows.index[0])}

    # Groups of 1 to 50 rows lie across the batches of 7 rows; every third one lacks a value.
    rows = [(f"k{i}", None if i % 3 == 0 and j == 0 else 2**60 + j) for i in range(50) for j in range(i + 1)] + [(None, 1)]
    table = spark.createDataFrame(rows, "k string, v long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = grouped_features(table, ["k"], ["v"], seen, "k string, n long, kind string, first long").collect()
        listed = row_features(
            table.groupBy("k", "v").count().withColumnRenamed("count", "n_rows"), "k", [("v", "descending")],
            lambda frames: {"n": sum(len(frame) for frame in frames)}, "n long", chunk=20,
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r["k"]: (r["n"], r["kind"], r["first"]) for r in got} == {
        f"k{i}": (i + 1, "float64" if i % 3 == 0 else "int64", 0) for i in range(50)
    }
    assert {r["k"]: r["n"] for r in listed} == {None: 1, **{f"k{i}": i + 1 for i in range(50)}}


def test_functions_do_not_get_groups_one_at_a_time(spark, capfd):
    table = spark.range(10).selectExpr("id as k", "id as v")
    grouped_features(table, ["k"], ["v"], lambda rows: {"k": int(rows["k"].iloc[0])}, "k long").explain()
    assert "FlatMapGroups" not in capfd.readouterr().out


def test_groups_of_user_functions_stay_in_separate_tasks(spark):
    rows = spark.range(400).selectExpr("id AS key", "id AS value")
    found = grouped_features(rows, ["key"], ["value"], lambda group: {"key": int(group["key"].iloc[0])}, "key bigint")
    tasks = found.select("key", F.spark_partition_id().alias("task")).collect()
    assert len(tasks) == 400
    assert len({row.task for row in tasks}) == int(spark.conf.get("spark.sql.shuffle.partitions"))
