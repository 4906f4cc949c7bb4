"""Published peer statistics, and new applications scored by them, against grouping in memory."""

import numpy as np

from riskloom.plans.application import peer_features_for_new, peer_stats_long
from riskloom.operators.applications import null_sentinels
from riskloom.plans.recipes import PEER_RECIPES
from riskloom.sources.tables import CreditTables


def test_statistics_and_scores_equal_grouping_in_memory(spark, data_root):
    tables = CreditTables(spark, f"{data_root}/sf0.001")
    train, new = null_sentinels(tables.application_train()).cache(), null_sentinels(tables.application_test()).cache()
    known, rows = train.toPandas(), new.toPandas().drop_duplicates("SK_ID_CURR")
    published = peer_stats_long(train).toPandas()
    scored = peer_features_for_new(train, new).toPandas().drop_duplicates("SK_ID_CURR").set_index("SK_ID_CURR")
    assert len(scored) == len(rows)
    for recipe in PEER_RECIPES:
        keys = list(recipe.keys)
        groups = known.dropna(subset=keys).groupby(keys)
        for name, column, aggregate in recipe.features():
            expected = groups[column].agg(aggregate).rename("expected").reset_index()
            own = published[published.feature == name].merge(expected, on=keys)
            assert len(own) == len(expected) == (published.feature == name).sum()
            assert np.allclose(own["value"].astype(float), own["expected"].astype(float), rtol=1e-9, equal_nan=True), name
            # The groups have no missing keys, so a row with a missing key finds none.
            wanted = rows.merge(expected, on=keys, how="left").set_index("SK_ID_CURR")["expected"]
            found = scored.loc[wanted.index, name]
            assert np.allclose(found.astype(float), wanted.astype(float), rtol=1e-9, equal_nan=True), name
    train.unpersist()
    new.unpersist()
