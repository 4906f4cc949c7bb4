"""Ranked values against sorting them in memory: peer medians and feature quality."""

import numpy as np
import pandas as pd
from riskloom.plans.application import approximate_peer_medians, clean_applications, peer_value_distribution
from riskloom.plans.feature_quality import feature_quality
from riskloom.plans.recipes import PEER_KEY_COLUMNS, PEER_RECIPES
from riskloom.sources.tables import CreditTables


def test_peer_medians_equal_sorting_each_group(spark, sf001):
    tables = CreditTables(spark, sf001)
    people = clean_applications(tables.application_train(), tables.application_test()).cache()
    data = people.toPandas()
    found = peer_value_distribution(people).toPandas()
    close = approximate_peer_medians(people).toPandas()
    assert len(found) == len(close) and found.groupby(["key_set", "value_column"]).ngroups == 40
    for recipe in PEER_RECIPES:
        keys = list(recipe.keys)
        for column in recipe.value_columns():
            expected = data.dropna(subset=keys).groupby(keys)[column].agg(["count", "min", "median"]).reset_index()
            own = found[(found.key_set == recipe.key_set) & (found.value_column == column)]
            assert own[[k for k in PEER_KEY_COLUMNS if k not in keys]].isna().all().all()
            both = expected.merge(own, on=keys)
            assert len(both) == len(expected) == len(own) and (both["count"] == both.n_values).all()
            assert np.allclose(both["min"].astype(float), both.min_value.astype(float), equal_nan=True)
            assert np.allclose(both["median"].astype(float), both.median_value.astype(float), rtol=1e-12, equal_nan=True)
    people.unpersist()


def test_feature_quality_equals_comparing_all_pairs(spark):
    random = np.random.default_rng(3)
    n = 400
    table = pd.DataFrame({
        "SK_ID_CURR": np.arange(n) // 2,
        "type": (np.arange(n) // 2 % 3 > 0).astype("int32"),
        "some": np.where(random.random(n) < 0.3, None, random.integers(0, 6, n).astype(float)),
        "ends": random.choice([np.inf, -np.inf, 0.0, -0.0, 1e300], n),
        "never": pd.Series([None] * n, dtype=float),
    })
    table["new_only"] = np.where(table.type == 0, 1.0, None)
    labels = pd.DataFrame({"SK_ID_CURR": range(0, 190), "TARGET": random.integers(0, 2, 190)})
    schema = "SK_ID_CURR long, type int, some double, ends double, never double, new_only double"
    rows = [tuple(None if v is None or v != v else v for v in r) for r in table.astype(object).itertuples(index=False)]
    features = spark.createDataFrame(rows, schema)
    found = {r["feature"]: r for r in feature_quality(features, spark.createDataFrame(labels)).collect()}
    outcome = table.SK_ID_CURR.map(labels.set_index("SK_ID_CURR").TARGET)
    assert set(found) == {"some", "ends", "never", "new_only"}
    for name, row in found.items():
        with np.errstate(over="ignore"):
            value = table[name].astype(float).astype("float32")
        is_there = value.notna()
        train, test = value[is_there & (table.type == 1)], value[is_there & (table.type == 0)]
        bad, good = train[outcome[train.index] == 1].to_numpy(), train[outcome[train.index] == 0].to_numpy()
        assert (row["n_train"], row["n_test"]) == (len(train), len(test))
        if len(bad) and len(good):
            wins = (bad[:, None] > good).mean() + (bad[:, None] == good).mean() / 2
            assert abs(row["separation"] - wins) < 1e-12
        else:
            assert row["separation"] is None
        if len(train) and len(test):
            assert abs(row["shift"] - max(abs((train <= v).mean() - (test <= v).mean()) for v in value[is_there])) < 1e-12
        else:
            assert row["shift"] is None
