"""The stored history table: batches without rows, stops at every step, replays and several sources."""

import pytest

from riskloom.plans import incremental
from riskloom.plans.history import run_history_features, standard_features_from_groups
from riskloom.plans.incremental import AppliedBatches, HistoryFeatureStore

SUM = "last_6_bureau_balance_dpd_level_sum"
MONTHS = "SK_ID_BUREAU long, MONTHS_BALANCE int, STATUS string"


@pytest.fixture
def store(spark, tmp_path):
    store = HistoryFeatureStore(spark, str(tmp_path), standard_features_from_groups, buckets=2)
    (tmp_path / "features").mkdir()
    store.initialize(spark.createDataFrame([(1,), (2,), (3,)], "SK_ID_CURR long"))
    return store


def _sums(store):
    return {r.SK_ID_CURR: r[SUM] for r in store.table().collect()}


def test_batches_without_rows(spark, store):
    bureau = spark.createDataFrame([(1, 10), (2, 20)], "SK_ID_CURR long, SK_ID_BUREAU long")
    months = spark.createDataFrame([(10, -1, "2"), (10, -2, "1"), (20, -1, "0")], MONTHS)
    assert store.apply(0, bureau, months.limit(0))
    assert store.apply(1, balance=months)
    assert not store.apply(1, balance=months)
    assert _sums(store) == {1: 3, 2: 0, 3: None}
    store.initialize(bureau.limit(0))
    assert _sums(store) == {1: 3, 2: 0, 3: None}


@pytest.mark.parametrize(("step", "after"), [("_add_state", True), ("_refreshed", True), ("_publish", False)])
def test_a_stopped_batch_changes_nothing_until_it_is_applied_again(spark, store, monkeypatch, step, after):
    bureau = spark.createDataFrame([(1, 10), (2, 20)], "SK_ID_CURR long, SK_ID_BUREAU long")
    assert store.apply(0, bureau, spark.createDataFrame([(10, -1, "2"), (20, -1, "3")], MONTHS))
    whole = getattr(HistoryFeatureStore, step)

    def stopped(*args):
        if after:
            whole(*args)
        raise InterruptedError

    late = spark.createDataFrame([(10, -2, "1"), (10, -3, "1")], MONTHS)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HistoryFeatureStore, step, stopped)
        store.apply(1, balance=late)
    assert _sums(store) == {1: 2, 2: 3, 3: None}
    # Another batch may come first; the stopped one does not count in it.
    assert store.apply(1, balance=spark.createDataFrame([(10, -4, "5")], MONTHS), source="other")
    assert _sums(store) == {1: 7, 2: 3, 3: None}
    assert store.apply(1, balance=late) and not store.apply(1, balance=late)
    assert _sums(store) == {1: 9, 2: 3, 3: None}


def test_a_small_batch_reads_and_writes_only_its_own_buckets(spark, tmp_path, monkeypatch):
    store = HistoryFeatureStore(spark, str(tmp_path), standard_features_from_groups, buckets=64)
    people = [(person, 10 * person + credit) for person in range(60) for credit in range(2)]
    bureau = spark.createDataFrame(people, "SK_ID_CURR long, SK_ID_BUREAU long")
    store.initialize(bureau, bureau)
    assert store.apply(0, balance=spark.createDataFrame([(credit, -1, "1") for _, credit in people], MONTHS))
    read, whole = [], HistoryFeatureStore._read
    with monkeypatch.context() as patch:
        patch.setattr(HistoryFeatureStore, "_read", lambda self, schema, folders: read.extend(folders) or whole(self, schema, folders))
        assert store.apply(1, balance=spark.createDataFrame([(70, -2, "5")], MONTHS))
    # The credit's owner, the owner's two credits with their months, and one bucket of features.
    assert len([f for f in read if f.startswith("state/owners")]) == 1
    assert len([f for f in read if f.startswith("state/credits")]) == 1
    assert len([f for f in read if f.startswith("features")]) == 1
    assert len([f for f in read if f.startswith("state/months/1")]) <= 2
    assert _sums(store) == {person: 7 if person == 7 else 2 for person in range(60)}


def test_merged_parts_hold_the_same_rows(spark, store, monkeypatch):
    monkeypatch.setattr(incremental, "MERGED_PARTS", 2)
    for number in range(5):
        bureau = spark.createDataFrame([(number % 2 + 1, number)], "SK_ID_CURR long, SK_ID_BUREAU long")
        # Every batch adds months to the first credit, and to one that is listed only by the next batch.
        assert store.apply(number, bureau, spark.createDataFrame([(0, -1, "1"), (number + 1, -2, "2")], MONTHS))
    assert _sums(store) == {1: 5 + 2 + 2, 2: 2 + 2, 3: None}
    state = store._current()["state"]
    assert all([part["size"] for part in parts] == [1, 1, 0] for parts in state.values())
    assert store._state("months", state["months"]).groupBy().sum("n_rows").first()[0] == 10


def test_applied_batches_stay_short():
    applied = AppliedBatches({}, {})
    for number in (3, 0, 1, 5, 2):
        assert ("a", number) not in applied
        applied = applied.plus("a", number)
        assert ("a", number) in applied
    assert (applied.below, applied.others) == ({"a": 4}, {"a": [5]}) and ("b", 0) not in applied and ("a", 4) not in applied


def test_history_job_replaces_earlier_output(spark, data_root, tmp_path):
    folder, output = f"{data_root}/sf0.001", str(tmp_path / "history")
    first = run_history_features(spark, folder, output).count()
    assert first == run_history_features(spark, folder, output).count() == spark.read.parquet(output).count() > 0
