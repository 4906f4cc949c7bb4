"""Benchmark passages in documents, against a comparison of every window with every place."""

import re

import pytest

from riskloom.llm.decontamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LONG = " ".join(f"w{i * i % 37} v{i}" for i in range(20))

# Made up for the test: odd items, one that repeats a word, and two with the same passage.
ITEMS = [
    (1, LONG),
    (2, "Yes"),
    (3, "no no no no no no no no no no no no"),
    (4, None),
    (5, " ... "),
    (6, LONG + " and more"),
    (None, "an item without id has eleven words in this one line"),
    (7, "nie-ma ich Żółw"),
    (8, "these words stand in no document at all, not even one of them"),
]
DOCS = [
    (0, None),
    (1, ""),
    (2, "yes, YES; yesterday"),
    (3, "no " * 9),
    (4, "no " * 15 + "maybe " + "no " * 10),
    (5, LONG.upper().replace(" ", " - ")),
    (5, LONG.upper().replace(" ", " - ")),
    (6, "start " + " ".join(LONG.split()[5:14]) + " end"),
    (7, "start " + " ".join(LONG.split()[5:15]) + " end"),
    (8, ("x " * 3000 + LONG + " yes ") * 3),
    (9, "An item without id has eleven words in this one line."),
    (10, "nie ma ich żółw nie ma ich Żółw"),
    (None, "yes"),
]


def _expected(text, items, window):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, found = set(), set()
    for item, item_text in items:
        own = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), item_text or ""))
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if size and tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found |= {str(item)} if item is not None else set()
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("window", [10, 4])
def test_contamination_equals_comparing_all_places(spark, window):
    docs = spark.createDataFrame([(*d, 1, "x") for d in DOCS], "doc_id long, text string, window int, item_id string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = find_contamination(docs, items, window).collect()
    key = lambda r: (str(r[0]), *r[1:])
    assert sorted(map(tuple, found), key=key) == sorted(((i, *_expected(t, ITEMS, window)) for i, t in DOCS), key=key)


def test_contamination_of_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert find_contamination(docs.limit(0), items).count() == 0
    assert {(r.n_hit, len(r["items"])) for r in find_contamination(docs, items.limit(0)).collect()} == {(0, 0)}
