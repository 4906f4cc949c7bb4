"""Application row features and peer statistics against hand-computed and brute-force values."""

import math

import duckdb
import pytest

from riskloom.plans.application import run_peer_recipe_aggregates, score_columns
from riskloom.plans.recipes import PEER_RECIPES


def test_row_statistics_worked_example(spark):
    rows = [(0.25, 0.5, 0.75), (None, 0.5, 0.25), (None, None, None), (0.125, None, None)]
    df = spark.createDataFrame(rows, "EXT_SOURCE_1 double, EXT_SOURCE_2 double, EXT_SOURCE_3 double")
    got = [r.asDict() for r in df.select(*[c.alias(n) for n, c in score_columns().items()]).collect()]
    assert got[0] == {"external_sources_weighted": 5.0, "external_sources_min": 0.25, "external_sources_max": 0.75,
                      "external_sources_sum": 1.5, "external_sources_mean": 0.5, "external_sources_nanmedian": 0.5}
    assert got[1]["external_sources_weighted"] is None
    assert (got[1]["external_sources_min"], got[1]["external_sources_max"], got[1]["external_sources_sum"],
            got[1]["external_sources_mean"], got[1]["external_sources_nanmedian"]) == (0.25, 0.5, 0.75, 0.375, 0.375)
    assert got[2]["external_sources_sum"] == 0.0
    assert got[2]["external_sources_mean"] is None and got[2]["external_sources_nanmedian"] is None
    assert got[3]["external_sources_nanmedian"] == 0.125


def test_peer_recipes_match_brute_force(spark, sf001):
    con = duckdb.connect()
    apps = con.execute(
        f"""SELECT * EXCLUDE (TARGET), 1 AS type FROM read_parquet('{sf001}/application_train.parquet')
            UNION ALL BY NAME SELECT *, 0 AS type FROM read_parquet('{sf001}/application_test.parquet')"""
    ).df()
    apps["CODE_GENDER"] = apps["CODE_GENDER"].where(apps["CODE_GENDER"] != "XNA")
    got = run_peer_recipe_aggregates(spark, sf001).toPandas()
    expected = apps[["SK_ID_CURR", "type"]].copy()
    for recipe in PEER_RECIPES:
        keys = list(recipe.keys)
        groups = apps.groupby(keys, dropna=True)
        for name, column, agg in recipe.features():
            stat = groups[column].agg(agg).rename(name).reset_index()
            expected = expected.join(apps[keys].merge(stat, on=keys, how="left")[name])
    for col in got.columns[2:]:
        got[col] = got[col].astype("float64")
        expected[col] = expected[col].astype("Float64").astype("float64")
    got = got.sort_values(["SK_ID_CURR", "type"] + got.columns[2:].tolist(), kind="mergesort").reset_index(drop=True)
    expected = expected.sort_values(["SK_ID_CURR", "type"] + got.columns[2:].tolist(), kind="mergesort")
    expected = expected.reset_index(drop=True)
    assert list(got.columns) == list(expected.columns)
    for col in got.columns[2:]:
        for a, b in zip(got[col], expected[col]):
            if math.isnan(b):
                assert math.isnan(a), col
            else:
                assert math.isclose(a, b, rel_tol=1e-9), (col, a, b)
