"""Moments of windows far too long for exact decimals, against Python's whole numbers."""

import math

from riskloom.functions.moments import PRIMES, moment_statistics, moment_terms


def _moments(spark, windows: list[list[int]]) -> list:
    """Statistics of windows given by how many rows have level 0, 1, 2, ..."""
    sums = [(i, *[sum(n * level**k for level, n in enumerate(counts)) for k in range(5)], 0, len(counts) - 1) for i, counts in enumerate(windows)]
    rows = spark.createDataFrame(sums, "i int, w_n long, w_s1 long, w_s2 long, w_s3 long, w_s4 long, low int, high int")
    terms = moment_terms("w_n", "w_s1", "w_s2", "w_s3", "w_s4", "w_")
    staged = rows.selectExpr("*", *[f"{sql} AS {name}" for name, sql in terms.items()])
    return staged.selectExpr("i", *[f"{sql} AS {name}" for name, sql in moment_statistics("w_n", "low", "high", "w_").items()]).orderBy("i").collect()


def test_zero_moments_are_zero_at_any_length(spark):
    windows = []
    for n in (1, 7_000_000_011, 3_000_000_000_017, 70_000_000_000_000_003):
        # Even around level 1, with the kurtosis of a normal distribution; then one row away from both.
        windows += [[n, 4 * n, n], [n, 4 * n, n + 1]]
    found = _moments(spark, windows)
    assert [(row["skew"], row["kurt"]) for row in found[::2]] == [(0.0, 0.0)] * 4
    assert found[1]["skew"] != 0 and found[1]["kurt"] != 0


def test_long_skewed_windows(spark):
    windows = [[5 * 10**k, 3 * 10**k, 0, 10**k] for k in (0, 9, 12, 15)]
    first, *longer = _moments(spark, windows)
    for row in longer:
        assert math.isclose(row["skew"], first["skew"], rel_tol=1e-12) and math.isclose(row["kurt"], first["kurt"], rel_tol=1e-12)


def test_primes_cover_every_numerator():
    assert all(p < 2**31 and all(pow(a, p - 1, p) == 1 for a in (2, 3, 5, 7)) for p in PRIMES)
    assert len(set(PRIMES)) == 9 and math.prod(PRIMES) > 2 * (1 + 4 + 6 + 3 + 3) * 2**252
