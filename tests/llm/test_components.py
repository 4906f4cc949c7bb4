"""Connected components against a walk over the graph, with nodes of many neighbours."""

import pytest

from riskloom.llm.components import connected_components


def _roots(pairs):
    near = {}
    for a, b in pairs:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    roots = {}
    for node in sorted(near):
        waiting = [] if node in roots else [node]
        while waiting:
            own = waiting.pop()
            if own not in roots:
                roots[own] = node
                waiting += near[own]
    return {a: b for a, b in roots.items() if a != b}


@pytest.mark.parametrize("heavy", [3, 1000])
def test_components_equal_a_walk(spark, heavy):
    star = [(50, 100 + i) for i in range(40)] + [(200 + i, 99) for i in range(30)]
    chain = [(i, i + 1) for i in range(300, 340)]
    pairs = [*star, *chain, (-5, 7), (7, 7), (8, 8), (120, 210)]
    found = connected_components(spark.createDataFrame(pairs, "x long, y long"), heavy)
    assert {r["node"]: r["root"] for r in found.collect()} == _roots(pairs)
