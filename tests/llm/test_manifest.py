"""The dataset manifest, against a tree built in memory."""

import hashlib

import pytest
from pyspark.sql import functions as F

from riskloom.llm import manifest

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, root string, name int"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]]
    return _hash(*values)


def _tree(nodes, run=2):
    """The top of a tree, and for each node the siblings of every level."""
    under, siblings = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        above, below = [], []
        for at in range(0, len(nodes), run):
            own = nodes[at : at + run]
            for i, members in enumerate(under[at : at + run]):
                for leaf in members:
                    siblings[leaf].append(("".join(own[:i]), "".join(own[i + 1 :])))
            above.append(_hash(*own))
            below.append(sum(under[at : at + run], []))
        nodes, under = above, below
    return nodes[0], siblings


def _expected(rows):
    trees = {}
    for lang in sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode())):
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        trees[lang] = own, *_tree([_leaf(r) for r in own])
    root, above = _tree([top for _, top, _ in trees.values()])
    for (own, top, siblings), higher in zip(trees.values(), above):
        for row, steps in zip(own, siblings):
            yield row[0], _leaf(row), top, root, steps + higher


def _rows(n):
    langs = ["en", None, "de", "en", "én", "en", ""]
    rows = [(3 * i, "ab"[i % 2] if i % 5 else None, langs[i % 7], i if i % 3 else None, f"täxt {i}", "x", i) for i in range(n)]
    return [*rows, (3 * n, None, "single", None, None, "x", 1)]


def _written(df):
    steps = lambda proof: [(s["before"].hex(), s["after"].hex()) for s in proof]
    return [(r["name"] and int(r["name"]), r["leaf"], r["subroot"], r["root"], steps(r["proof"])) for r in df.collect()]


@pytest.mark.parametrize(("n", "levels"), [(1, 10), (60, 2), (90, 3), (1500, 10)])
def test_proofs_equal_a_tree_in_memory(spark, tmp_path, n, levels):
    rows = _rows(n)
    manifest.write_manifest(spark.createDataFrame(rows, COLUMNS), str(tmp_path / "m"), segment_levels=levels)
    assert sorted(_written(manifest.read_proofs(spark, str(tmp_path / "m")))) == sorted(_expected(rows))


def test_repeated_rows_and_missing_ids_are_leaves(spark, tmp_path):
    rows = [*_rows(20), *_rows(5), (None, "a", "en", 1, "x", None, None), (None, "a", None, 1, "x", None, None)]
    manifest.write_manifest(spark.createDataFrame(rows, COLUMNS).repartition(3), str(tmp_path / "m"))
    order = lambda r: (str(r[0]), *r[1:])
    assert sorted(_written(manifest.read_proofs(spark, str(tmp_path / "m"))), key=order) == sorted(_expected(rows), key=order)


def test_changed_rows_are_found(spark, tmp_path):
    rows = [*_rows(50), (None, "a", "en", 1, "no id", None, None)]
    sent = spark.createDataFrame(rows, COLUMNS)
    manifest.write_manifest(sent, str(tmp_path / "m"))
    received = sent.withColumn("text", F.when(F.col("doc_id") % 4 == 0, "changed").otherwise(F.col("text")))
    received = received.unionByName(sent.limit(1).withColumn("doc_id", F.lit(-1).cast("long")))
    found = manifest.verify_rows(received, str(tmp_path / "m")).collect()
    assert len(found) == len(rows) + 1
    for row in found:
        known = row["doc_id"] is not None and row["doc_id"] >= 0
        assert row["verified"] == (known and row["doc_id"] % 4 > 0)
        assert (row["leaf"] is not None) == known


def test_an_empty_table_has_no_root(spark, tmp_path):
    empty = spark.createDataFrame([], COLUMNS)
    manifest.write_manifest(empty, str(tmp_path / "m"))
    assert manifest.read_proofs(spark, str(tmp_path / "m")).count() == 0
    found = manifest.verify_rows(spark.createDataFrame(_rows(1), COLUMNS), str(tmp_path / "m"))
    assert {(r["root"], r["verified"]) for r in found.collect()} == {(None, False)}
