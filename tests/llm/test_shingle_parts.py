"""Which sets the similarity join brings together."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from riskloom.llm.shingle_join import Parts


def _shingles(rng: np.random.Generator, size: int) -> np.ndarray:
    return np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))


def _shared(parts: Parts, sets: list[np.ndarray]) -> int:
    """How many parts are found in more than one set."""
    found = Counter(key for shingles in sets for key in set(parts.keys(shingles).tolist()))
    return sum(n > 1 for n in found.values())


def test_sets_without_a_common_shingle_share_no_part():
    rng = np.random.default_rng(1)
    assert _shared(Parts(Fraction(4, 5)), [_shingles(rng, size) for size in range(100, 400)]) == 0


def test_sets_with_a_frequent_passage_share_no_part():
    rng = np.random.default_rng(2)
    passage = _shingles(rng, 40)
    sets = [np.union1d(passage, _shingles(rng, size)) for size in range(200, 400)]
    assert _shared(Parts(Fraction(4, 5), passage, np.full(40, 200)), sets) == 0


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(9, 10)])
def test_linked_sets_share_a_part(threshold):
    rng = np.random.default_rng(3)
    for size in [*range(1, 60), *range(60, 900, 7)]:
        common = _shingles(rng, size)
        # As many shingles apart as linked sets can be, on one side or on both.
        apart = int(size * (1 - threshold) / threshold)
        for own in (0, apart // 2):
            one, other = (np.union1d(common, _shingles(rng, n)) for n in (own, apart - own))
            frequent = np.sort(rng.choice(common, size // 2, replace=False))
            for parts in (Parts(threshold), Parts(threshold, frequent, rng.integers(3, 500, len(frequent)))):
                assert np.isin(parts.keys(one), parts.keys(other)).any()
