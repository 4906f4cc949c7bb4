"""Whitened embeddings against a decomposition of the covariance matrix in memory."""

import math

import numpy as np
import pytest

from riskloom.llm.whitening import GRID, ORIGIN, whiten

SCHEMA = "vec_id long, embedding array<float>, component string, n int"


def _written(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def _check(rows, vectors, components=32):
    """Compare with eigenvectors of the covariance matrix; those of equal variance may be turned."""
    x = np.array([[math.floor(float(c) * GRID) + ORIGIN for c in v] for v in vectors], dtype=np.int64)
    n, total = len(x), x.sum(axis=0)
    centred = (n * x - total) / n
    variance, direction = np.linalg.eigh(centred.T @ centred / n)
    variance, direction = variance[::-1], direction[:, ::-1]
    used = min(components, x.shape[1])
    assert len(rows) == n * used
    by_component = {c: sorted((r for r in rows if r["component"] == c), key=lambda r: r["vec_id"]) for c in range(1, used + 1)}
    deviation = [sum(int(d) ** 2 for d in row) for row in n * x - total]
    for c, own in by_component.items():
        assert {r["n"] for r in own} == {n} and [r["deviation"] for r in own] == deviation
        assert own[0]["explained"] == pytest.approx(variance[c - 1] / variance.sum(), rel=1e-6, abs=1e-12)
        if variance[c - 1] < 1e-9 * variance[0]:
            assert {r["whitened"] for r in own} == {None}
            continue
        got = np.array([r["whitened"] for r in own])
        assert got @ got / n == pytest.approx(1, abs=1e-8)
        alone = np.abs(variance - variance[c - 1]) < 1e-6 * variance[0]
        if alone.sum() == 1:
            expected = centred @ direction[:, c - 1] / np.sqrt(variance[c - 1])
            assert np.allclose(got * np.sign(got @ expected), expected, atol=1e-7)
    assert all(r["identity_error"] < 1e-8 for r in rows)


def test_components_equal_the_eigenvectors(spark):
    random = np.random.default_rng(5)
    vectors = (random.standard_normal((300, 40)) * np.linspace(0.2, 3, 40) + 7).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 39, [None] * 40, [float("nan")] * 40, [float("inf")] + [0.0] * 39, [1e30] * 40]
    _check(whiten(_written(spark, vectors + odd)).collect(), vectors)


def test_equal_variances_and_directions_without_variance(spark):
    corners = [[float(s if j == i else 0) for j in range(6)] + [1.0] for i in range(6) for s in (1, -1)] * 2
    _check(whiten(_written(spark, corners)).collect(), corners)


def test_single_and_missing_vectors(spark):
    only = whiten(_written(spark, [[1.0, 2.0, 3.0]]), components=2).collect()
    assert [(r["component"], r["n"], r["deviation"], r["whitened"]) for r in only] == [(1, 1, 0, None), (2, 1, 0, None)]
    assert whiten(_written(spark, [None, []])).count() == 0
