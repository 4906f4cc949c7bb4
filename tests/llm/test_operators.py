"""Every operator against a plain computation over the same rows, odd rows included."""

import base64
import hashlib
import itertools
import json
import math
import os
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm import queries
from riskloom.llm.byte_bpe import SPLIT_PATTERN, ByteVocabulary, encode_documents
from riskloom.llm.license_scan import scan_licenses
from riskloom.llm.mixing import mix_sources
from riskloom.llm.personal_data import find_personal_data, learn_span_model, redacted
from riskloom.llm.quality_rules import judge_quality
from riskloom.llm.ranked_search import search
from riskloom.llm.shingle_join import link_similar
from riskloom.llm.token_counts import TokenCounter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, words int, text_length int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _prose(words: int, seed: int) -> str:
    """Invented sentences; different seeds share few word triples."""
    stems = "ba de ki lo mu ra se ti vo zu".split()
    out = [stems[(i * i * seed + i // 3) % 10] + stems[(i * seed + i * i // 7) % 10] for i in range(words)]
    return " ".join(out)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made up for the tests: odd texts, near and exact copies, personal data and license lines."""
    long = _prose(400, 7)
    near = long.split()
    near[200] = "changed"
    return [
        None,
        "",
        " \n\t ",
        "...",
        "one",
        "one two",
        "One two",
        long,
        long,
        " ".join(near),
        " ".join(long.split()[:300]),
        "the " * 400,
        _prose(9000, 3) + "\n" + _prose(9000, 3),
        "ünï cödé 漢字 😀 don't  stop\n\n\n  now<|endoftext|> \x1c x\x85y",
        "a\nb\na\n\n\nb a\nb a\n" * 3,
        "write to jo.e@mail.example.com, a@b, x@@y.z or 10.0.0.1 and 300.1.1.1.2",
        "card 4111 1111 1111 1111 or 4111111111111112, call +1 (017) 555-7713 or +12",
        'token = "0123456789abcdef0123456789abcdef01234567" 12345678901234567890123',
        "All rights reserved. Licensed under CC BY-NC 4.0. GNU General Public License, version 3. all rights all rights reserved",
        "Licensed under the Apache License, Version 2.0.",
        "x" * 100_000,
        "#*$ & |<> %",
    ]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("documents"))
    rows = [(i, t, ["en", None][i % 2], ["b", "a", None, "é", "a"][i % 5], None, "x", 1, None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def _by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_counts(spark, folder, texts):
    found = _by_id(queries.document_quality(spark, folder))
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        want = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated))
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want, text
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert row.base_failed == failed and not (failed and row.kept)


def test_stop_words_judge_known_languages_only(spark):
    # Invented words of no language: clean text where the language has no list, rejected where it has one.
    rows = [(i, _prose(80, 7), lang) for i, lang in enumerate(["pl", None, "", "en", "EN-gb", "fr"])]
    found = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r.doc_id: r.failed for r in found} == {i: ["stop_word_share"] if i > 2 else [] for i in range(6)}


def test_languages_of_held_out_texts(spark, tmp_path):
    stems = {"en": "the thing and ing er on", "de": "der und heit sch ung ein", "fr": "le eau ment que oi ière", "es": "el ción mente ado ñ los"}
    rows = []
    for i, lang in enumerate(list(stems) * 60):
        words = stems[lang].split()
        rows.append((i, " ".join(words[(i * k + k * k) % 6] + words[(i + k) % 6] for k in range(30)), lang))
    rows += [(1000, None, None), (1001, "123 ...", "en"), (1002, "", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    found = _by_id(queries.document_languages(spark, str(tmp_path)))
    assert len(found) == len(rows)
    held = [(found[i].lang_pred, lang) for i, _, lang in rows[:-3] if found[i].held_out]
    assert len(held) > 20 and sum(a == b for a, b in held) >= 0.95 * len(held)
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (1000, 1001, 1002))
    assert all(0 <= r.score <= 1 for r in found.values())


def test_encoding_equals_library(spark, folder, texts):
    with open(queries.tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = _by_id(queries.document_tokens(spark, folder))
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        row = found[i]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_encoding_in_many_slices(spark, folder, texts):
    vocabulary = ByteVocabulary.read(queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = encode_documents(docs.unionByName(docs), vocabulary, slice_bytes=20_000).collect()
    assert len(found) == 2 * len(texts)
    assert all(r.ids == vocabulary.encoding.encode_ordinary(texts[r.doc_id] or "") for r in found)


def test_token_counts_equal_library(spark, folder, texts):
    library = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    found = _by_id(queries.document_token_counts(spark, folder))
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False))
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len((text or "").encode()), n, n > 1024)


def test_overlapping_chunks_are_spliced(texts):
    with open(queries.tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    counter, library = TokenCounter(vocabulary, chunk=50, overlap=3), Tokenizer.from_str(vocabulary)
    for text in [*(t[:3000] for t in texts if t), "a" * 500, " " * 500, "a  b\n\n" * 90]:
        assert counter.count_spliced(text) == len(library.encode(text, add_special_tokens=False))


def test_license_places(spark, folder, texts):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    found = _by_id(queries.document_licenses(spark, folder))
    for i, text in enumerate(texts):
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [
            (k, label) for p, label in phrases.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()
        ]
        row = found[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert row.first_word == min((k for k, _ in places), default=None)
        assert row.last_word == max((k for k, _ in places), default=None)
        assert row.base_labels == ",".join(sorted({x for _, x in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
    assert "apache-2.0" in found[19].labels and "cc-by-nc" in found[18].labels


def test_license_notices_with_changed_words(spark):
    notices = {
        "mit": [
            "Permission is hereby given, free of charge, to any individual obtaining a copy of this software",
            "Permission is herewith granted, free of charge, to any individual obtaining a copy of this software",
        ],
        "bsd": ["Redistribution and usage in source and binary forms, with or without changes are permitted"],
        "": ["Permission is now given at no cost to any individual obtaining a copy of this program", "a copy of this software"],
    }
    rows = [(label, f"{lead}{text}{lead}") for label, texts in notices.items() for text in texts for lead in ("", " some words ")]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: {s.label for s in r.spans or []} for r in scan_licenses(docs).collect()}
    assert found == {i: {label} - {""} for i, (label, _) in enumerate(rows)}


def test_license_names_and_kinds(spark):
    gnu = "This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published"
    wanted = {
        "License: MIT": {"mit"},
        "// SPDX-License-Identifier: Apache-2.0": {"apache-2.0"},
        "license: GPL-3.0-or-later": {"gpl-3.0"},
        gnu.format("General"): {"gpl", "gpl-notice"},
        gnu.format("Lesser General"): {"gpl", "lgpl-notice"},
        gnu.format("Affero General"): {"gpl", "agpl-notice"},
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.": {"cc0-1.0"},
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted": {"isc"},
        "a license to drive, and the identifier of a car": set(),
    }
    docs = spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")
    found = {r.doc_id: {s.label for s in r.spans or []} for r in scan_licenses(docs).collect()}
    assert found == dict(enumerate(wanted.values()))


def test_url_rules(spark, tmp_path):
    urls = {
        "http://A.Net/x": ("a.net", "/x", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "https://b.example.net/en/1?q=/de/": ("b.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "x://y.org/fr/a#b": ("y.org", "/fr/a", "org/fr/", "allow"),
        "x://y.org/fr": ("y.org", "/fr", None, "allow"),
        "http://free-bets.example.com/en/": ("free-bets.example.com", "/en/", None, "block"),
        "no scheme/net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = list(enumerate(urls))
    spark.createDataFrame(rows, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: tuple(r)[1:] for r in queries.page_verdicts(spark, str(tmp_path)).collect()}
    assert found == {i: urls[u] for i, u in rows}


def _best_matches(texts: dict[int, str | None], queries: list[int], k: int) -> dict[int, list[tuple[int, float]]]:
    """BM25 over all pairs of the queries and the texts."""
    docs = {i: Counter(WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))) for i, t in texts.items()}
    docs = {i: d for i, d in docs.items() if d}
    mean = sum(sum(d.values()) for d in docs.values()) / len(docs)
    df = Counter(t for d in docs.values() for t in d)
    out = {}
    for q in filter(docs.__contains__, queries):
        scores = {}
        for i, d in docs.items():
            norm = 1.2 * (0.25 + 0.75 * sum(d.values()) / mean)
            scores[i] = sum(
                n * math.log(1 + (len(docs) - df[t] + 0.5) / (df[t] + 0.5)) * d[t] * 2.2 / (d[t] + norm) for t, n in docs[q].items() if t in d
            )
        out[q] = [(i, round(-s, 5)) for s, i in sorted((-round(s, 9), i) for i, s in scores.items() if s > 0)[:k]]
    return out


def _searched(table, wanted: list[int], k: int) -> dict[int, list[tuple[int, float]]]:
    found = defaultdict(list)
    for r in search(table.where(F.col("doc_id").isin(wanted)), table, k).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.doc_id, round(r.score, 5)))
    return found


def test_search_equals_brute_force(spark, folder, texts):
    table = spark.read.parquet(f"{folder}/documents.parquet")
    assert _searched(table, [0, 5, 9, 18], 4) == _best_matches(dict(enumerate(texts)), [0, 5, 9, 18], 4)


def test_search_over_shards_and_blocks(spark, monkeypatch):
    # Three shards with more blocks than are scored at first; every text occurs twice, so ties are common.
    monkeypatch.setattr("riskloom.llm.ranked_search.SHARD_TERMS", 15_000)
    texts = {i: " ".join(f"w{(i // 2 * 7 + j * j * (i // 2 % 13 + 1)) % 997}" for j in range(5 + i % 40 // 2)) for i in range(3000)}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    wanted = list(range(0, 3000, 100))
    assert _searched(table, wanted, 5) == _best_matches(texts, wanted, 5)


def test_search_finds_documents_without_id(spark):
    docs = spark.createDataFrame([(None, "red fox"), (1, "red fox"), (2, "blue"), (3, None)], "doc_id long, text string")
    found = search(docs, docs, 2).collect()
    assert sorted((str(r.query_id), r["rank"], str(r.doc_id)) for r in found) == [
        ("1", 1, "1"), ("1", 2, "None"), ("2", 1, "2"), ("None", 1, "1"), ("None", 2, "None")
    ]


def test_mix_reaches_targets(spark, tmp_path):
    rows = [(i, "w " * (i % 90), ["a", "b", "c", "d", None][min(i % 12, 4)]) for i in range(3000)] + [(5000, None, "z")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.source_mix(spark, str(tmp_path)).collect()
    assert sorted(found) == sorted(queries.source_mix(spark, str(tmp_path)).collect()) and len(found) == len(rows)
    source = {i: s for i, _, s in rows}
    size, taken, target = Counter(), Counter(), {}
    for r in found:
        assert r["size"] == len((rows[r.doc_id][1] if r.doc_id < 5000 else "").split()) and 0 <= r.taken <= 2 * r["size"]
        size[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    names = sorted((s for s in size if s), key=str.encode) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, free, want = 1.5 * sum(size.values()), set(names), {}
    while over := {s for s in free if left * weight[s] / sum(weight[x] for x in free) > 2 * size[s]}:
        want |= {s: 2 * size[s] for s in over}
        left, free = left - sum(2 * size[s] for s in over), free - over
    want |= {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
    assert all(math.isclose(target[s], want[s], abs_tol=1e-6) and abs(taken[s] - want[s]) <= 90 for s in names)


def test_documents_of_more_merit_are_taken_more_often(spark):
    # One source of short and long texts, one of rows without id; chances grow with the merit and stop at 1.
    rows = [(i, "a", [10, 40][i % 2], 1.0) for i in range(4000)] + [(None, "b", 1 + i, [1.0, 4.0, 4000.0][i % 3]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int, merit double")
    by_size = mix_sources(docs.where("source = 'a'"), F.col("size"), [1], 0.5).groupBy("size").agg(F.avg("copies")).collect()
    share = dict(map(tuple, by_size))
    assert math.isclose(share[40] / share[10], 2, rel_tol=0.15) and math.isclose(share[10] + 4 * share[40], 2.5, rel_tol=0.01)
    found = mix_sources(docs.where("source = 'b'"), F.col("size"), [1], 0.5, merit=F.col("merit")).collect()
    taken = {k: sum(r.taken for r in found if (r["size"] - 1) % 3 == k) / sum(r["size"] for r in found if (r["size"] - 1) % 3 == k) for k in range(3)}
    assert taken[2] == 1 and math.isclose(taken[1] / taken[0], 4, rel_tol=0.5)
    assert abs(sum(r.taken for r in found) - 0.5 * 450 * 901) <= 900


def _strict_spans(text: str) -> list[tuple[int, int, str]]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    out = []
    for order, (kind, pattern) in enumerate(patterns.items()):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            luhn = sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
            holds = {
                "email": True,
                "ip": kind == "ip" and max(map(int, m[0].split("."))) < 256,
                "card": 12 <= len(digits) <= 19 and luhn,
                "phone": 9 <= len(digits) <= 15,
            }
            if holds[kind]:
                out.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return sorted(out)


def test_personal_data(spark, folder, texts):
    found = _by_id(queries.document_personal_data(spark, folder))
    for i, text in enumerate(texts):
        want = [s for *_, s in _strict_spans(text or "")] if len(text or "") < 50_000 else []
        row = found[i]
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), text
        assert set(want) <= set(row.spans.split(",")) | {""}
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            sum(s.startswith(k) for s in want) for k in ("email", "ip", "card", "phone")
        ]
    assert "secret" in found[17].spans


@pytest.mark.parametrize("length", [200, 201, 5000])
def test_secrets_of_any_length(spark, length):
    # An access token made up for the test.
    secret = ("0123456789abcdefGHIJ_-" * length)[:length]
    docs = spark.createDataFrame([(0, f'token = "{secret}" and more')], "doc_id long, text string")
    model = learn_span_model(docs)
    spans = find_personal_data(docs, model).first().spans
    assert [(s.kind, s.start, s.end) for s in spans] == [("secret", 9, 9 + length)]
    assert docs.select(redacted(F.col("text"), model)).first()[0] == 'token = "<SECRET>" and more'


def _components(texts: dict[int, str | None], width: int, threshold: Fraction) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + width]) for k in range(max(len(w) - width + 1, 1))} if w else set()
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_copies(spark, folder, texts):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.document_copies(spark, folder).collect()}
    assert found == _components(dict(enumerate(texts)), 3, Fraction(9, 10))


@pytest.mark.parametrize("width, threshold", [(3, Fraction(9, 10)), (5, Fraction(4, 5))])
def test_near_copies_of_many_sizes(spark, monkeypatch, width, threshold):
    monkeypatch.setattr("riskloom.llm.shingle_join.BLOCK_SHINGLES", 2000)
    monkeypatch.setattr("riskloom.llm.shingle_join.SKETCHED_SHINGLES", 3000)
    texts, i = {}, 100
    for size in (8, 15, 30, 60, 150, 400):
        base = [f"w{size}x{k}" for k in range(size)]
        for copy in range(24):
            words = list(base)
            for edit in range(copy % 8 * size // 60 + copy % 3):
                words[(copy * 31 + edit * 17) % size] = f"e{copy}x{edit}"
            texts[i := i - 1 if i > 50 else i + 200] = " ".join(words[copy % 5 :])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(docs, width, threshold).collect()}
    assert found == _components(texts, width, threshold)


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    for query in (
        queries.document_quality,
        queries.document_languages,
        queries.document_tokens,
        queries.document_token_counts,
        queries.document_licenses,
        queries.page_verdicts,
        queries.similar_documents,
        queries.source_mix,
        queries.document_personal_data,
        queries.document_copies,
    ):
        assert query(spark, str(tmp_path)).count() == 0, query.__name__


def test_vocabulary_must_split_by_bytes():
    with pytest.raises(ValueError):
        TokenCounter(json.dumps({"pre_tokenizer": None}))


def test_pipeline_stages(spark, folder):
    import corpus_pipeline

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        ids = {r.doc_id for r in docs.collect()}
        assert ids <= kept, name
        kept = ids
        docs = docs.checkpoint()
    assert 0 not in kept and not {8, 9} & kept and docs.where(F.col("text").contains("@mail")).count() == 0
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == kept


def test_unlabelled_documents_stay(spark):
    import corpus_pipeline

    rows = [(0, "plain words", None), (1, "漢字", None), (2, None, None), (3, "12 ...", None), (4, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == rows[:2]


def test_clear_texts_correct_their_language(spark):
    import corpus_pipeline

    # Invented texts; every twentieth French one is labelled English.
    stems = {"en": "the thing and ing er on", "fr": "le eau ment que oi ière"}
    rows = []
    for i in range(400):
        lang = ["en", "fr"][i % 2]
        words = stems[lang].split()
        text = " ".join(words[(i * k + k * k) % 6] + words[(i + k) % 6] for k in range(30))
        rows.append((i, text, "en" if i % 40 == 1 else lang))
    rows.append((400, "zzz", "pl"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert found == {i: ["en", "fr"][i % 2] for i in range(400)} | {400: "pl"}


def test_documents_without_an_id_of_their_own(spark):
    import corpus_pipeline

    # Invented documents: two without id, two with the same id, a copy without id, and two alike once their mail is hidden.
    texts = [(None, _prose(40, 3)), (None, _prose(40, 7)), (5, _prose(40, 9)), (5, _prose(40, 11)), (6, _prose(40, 2))]
    mails = [(None, "write a@b.example.com"), (None, "write c@d.example.com")]
    rows = [(i, t, "en", "s", None, "x", 1, None) for i, t in [(None, texts[4][1]), *texts, *mails]]
    docs = spark.createDataFrame(rows, SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, "")
    assert Counter((r.doc_id, r.text) for r in docs.collect()) == Counter(texts + mails)
    hidden = corpus_pipeline.hide_personal_data(spark, docs, "").checkpoint()
    mixed = Counter((r.doc_id, r.text) for r in corpus_pipeline.mix_by_source(spark, hidden, "").collect())
    words = sum(n * len(text.split()) for (_, text), n in mixed.items())
    assert set(mixed) <= {(r.doc_id, r.text) for r in hidden.collect()}
    assert abs(words - 1.5 * 204) <= 20 and all(n <= 2 for (_, text), n in mixed.items() if len(text) > 30)
