"""License scan by diagonal voting.

Word k-grams of a document are joined to the positions of the same k-grams in
license templates.  A copy of a template lies on one diagonal: the distance
between the two positions is the same all along.  Votes are counted by diagonal,
neighbouring diagonals are merged, as an inserted or lost word moves the rest of
a copy to the next one.  Votes only propose near copies: the words that stand
where the template would lie decide.

Templates are a fixed table and are broadcast.  K-grams found in no template are
dropped before the join.

Defined results: a missing or empty text has no words, labels or places, and
score 0; repeated rows are scanned alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.words import NOT_ALPHANUMERIC, find_words, list_array

LONGEST_GRAM = 3
SLICE_ROWS = 1000
MOST_SHIFT = 4
#: Share of its words that a copy of a long template has; wording under ten words must be whole.
LEAST_COVERAGE = 0.8
LONG_WORDING = 10


@dataclass(frozen=True)
class LicenseTemplate:
    """Wording that marks a license.  ``exact`` wording counts only where all its words stand together.

    ``telling`` words set similar licenses apart: a copy holds those that are in the wording, and no others.
    """

    label: str
    wording: str
    exact: bool = False
    telling: str = ""


BASE_TEMPLATES = (
    LicenseTemplate("cc-by", "cc by", exact=True),
    LicenseTemplate("gpl", "general public license", exact=True),
    LicenseTemplate("reserved", "all rights reserved", exact=True),
)

_GNU_NOTICE = "you can redistribute it and or modify it under the terms of the gnu {} public license"
_GNU_KINDS = "lesser library affero"

# Telling sentences of common license notices.
NOTICE_TEMPLATES = (
    LicenseTemplate("agpl-notice", _GNU_NOTICE.format("affero general"), telling=_GNU_KINDS),
    LicenseTemplate("apache-2.0", "licensed under the apache license version 2.0"),
    LicenseTemplate("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    LicenseTemplate("cc-by-nc", "licensed under cc by nc"),
    LicenseTemplate("cc-by-sa", "licensed under cc by sa"),
    LicenseTemplate("cc0-1.0", "waived all copyright and related or neighboring rights"),
    LicenseTemplate("cc0-1.0", "cc0 1.0 universal"),
    LicenseTemplate("gpl-notice", _GNU_NOTICE.format("general"), telling=_GNU_KINDS),
    LicenseTemplate("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    LicenseTemplate("lgpl-notice", _GNU_NOTICE.format("lesser general"), telling=_GNU_KINDS),
    LicenseTemplate("lgpl-notice", _GNU_NOTICE.format("library general"), telling=_GNU_KINDS),
    LicenseTemplate("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    LicenseTemplate("mit", "released under the mit license"),
    LicenseTemplate("mpl-2.0", "subject to the terms of the mozilla public license"),
    LicenseTemplate("unlicense", "this is free and unencumbered software released into the public domain"),
)

# Short names of licenses, as package descriptions and source files give them after "License:" or "SPDX-License-Identifier:".
SHORT_NAMES = (
    "AGPL-3.0 Apache-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC-BY-4.0 CC-BY-SA-4.0 CC0-1.0 EPL-2.0 "
    "GPL-2.0 GPL-3.0 ISC LGPL-2.1 LGPL-3.0 MIT MPL-2.0 Unlicense Zlib"
)
IDENTIFIER_TEMPLATES = tuple(
    LicenseTemplate(name.lower(), f"{lead} {name.lower()}") for name in SHORT_NAMES.split() for lead in ("license", "license identifier")
)


def _template_grams(templates: Sequence[LicenseTemplate]) -> list[tuple[int, int, int, int, int]]:
    """Rows of gram hash, gram length, template number, position and words of the template."""
    words = find_words(pa.array([t.wording for t in templates], pa.string()), NOT_ALPHANUMERIC)
    rows = []
    for i, (first, last) in enumerate(zip(words.offsets[:-1], words.offsets[1:])):
        k = int(min(LONGEST_GRAM, last - first))
        grams = words.grams(k).view(np.int64)
        rows += [(int(grams[first + at]), k, i, int(at), int(last - first)) for at in range(last - first - k + 1)]
    return rows


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = BASE_TEMPLATES + NOTICE_TEMPLATES + IDENTIFIER_TEMPLATES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: its id, ``n_words`` and the license ``spans`` with label, words, coverage and exactness."""
    spark = docs.sparkSession
    rows = _template_grams(templates)
    wanted = {k: np.sort(np.array([r[0] for r in rows if r[1] == k])) for k in {r[1] for r in rows}}

    def scan(texts: pa.Array) -> pa.Array:
        words = find_words(texts, NOT_ALPHANUMERIC)
        ends = words.offsets[1:]
        grams, places, owners = [], [], []
        for k, hashes in wanted.items():
            own = words.grams(k).view(np.int64)
            at = np.flatnonzero(np.isin(own, hashes))
            owner = np.searchsorted(ends, at, side="right")
            whole = at + k <= ends[owner] if len(at) else np.zeros(0, dtype=bool)
            grams.append(own[at[whole]])
            places.append(at[whole])
            owners.append(owner[whole])
        gram, at, owner = map(np.concatenate, (grams, places, owners))
        order = np.argsort(owner, kind="stable")
        gram, at, owner = gram[order], at[order], owner[order]
        bounds = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
        hit = pa.StructArray.from_arrays(
            [pa.array(gram), pa.array((at - words.offsets[owner]).astype(np.int32))], names=["gram", "at"]
        )
        has = np.diff(bounds) > 0
        kept = [
            words.hashes[a:b].view(np.int64) if h else np.zeros(0, dtype=np.int64)
            for a, b, h in zip(words.offsets[:-1], ends, has)
        ]
        return pa.StructArray.from_arrays(
            [
                pa.array(np.diff(words.offsets).astype(np.int64)),
                pa.ListArray.from_arrays(pa.array(bounds), hit),
                list_array(kept, pa.int64()),
            ],
            names=["n_words", "hits", "words"],
        )

    @F.arrow_udf("struct<n_words: long, hits: array<struct<gram: long, at: int>>, words: array<long>>")
    def scanned(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([scan(texts.slice(at, SLICE_ROWS)) for at in range(0, max(len(texts), 1), SLICE_ROWS)])

    key = F.xxhash64(F.col(id_column), F.col(text_column))
    scans = docs.select(F.col(id_column), key.alias("key"), scanned(F.col(text_column)).alias("scan")).select(
        id_column, "key", "scan.*"
    )
    marked = scans.where(F.size("hits") > 0)

    exact = F.array(*[F.lit(t.exact) for t in templates])
    label = F.array(*[F.lit(t.label) for t in templates])
    positions = spark.createDataFrame(rows, "gram long, k int, template int, place int, length int")
    votes = (
        marked.select("key", F.explode("hits").alias("hit"))
        .select("key", "hit.*")
        .join(F.broadcast(positions), "gram")
        .select("key", "template", "length", "k", (F.col("at") - F.col("place")).alias("diagonal"), "at")
        .distinct()
        .groupBy("key", "template", "length", "k", "diagonal")
        .agg(F.count("*").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"))
        .where(~F.get(exact, F.col("template")) | (F.col("votes") == F.col("length") - F.col("k") + 1))
    )

    # A diagonal starts a new span unless the one before it is near; exact wording never merges.
    in_text = Window.partitionBy("key", "template").orderBy("diagonal")
    step = F.col("diagonal") - F.lag("diagonal").over(in_text)
    begins = F.coalesce((step > MOST_SHIFT) | F.get(exact, F.col("template")), F.lit(True))
    spans = (
        votes.withColumn("begins", begins.cast("int"))
        .withColumn("span", F.sum("begins").over(in_text))
        .groupBy("key", "template", "length", "k", "span")
        .agg(
            F.min("first").alias("first"),
            (F.max("last") + F.col("k") - 1).alias("last"),
            F.greatest(F.min("diagonal"), F.lit(0)).alias("begin"),
            (F.max("diagonal") + F.col("length")).alias("end"),
        )
    )

    # Check the words themselves: those of the template that stand where it would lie, by all that should.
    def word_sets(texts: list[str]) -> Column:
        words = find_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)
        sets = [np.unique(words.hashes[a:b].view(np.int64)) for a, b in zip(words.offsets[:-1], words.offsets[1:])]
        return F.array(*[F.array(*[F.lit(int(h)) for h in s]).cast("array<long>") for s in sets])

    own = F.get(word_sets([t.wording for t in templates]), F.col("template"))
    telling = F.get(word_sets([t.telling for t in templates]), F.col("template"))
    inside = F.slice(F.col("words"), F.col("begin") + 1, F.col("end") - F.col("begin"))
    coverage = F.size(F.array_intersect(inside, own)) / F.size(own)
    told = F.sort_array(F.array_intersect(inside, telling)) == F.sort_array(F.array_intersect(own, telling))
    checked = (
        spans.join(marked.select("key", "words").dropDuplicates(["key"]), "key")
        .withColumn("coverage", coverage)
        .where(told)
        .where(F.col("coverage") >= F.when(F.col("length") < LONG_WORDING, F.lit(1.0)).otherwise(LEAST_COVERAGE))
        .groupBy("key")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        "first",
                        "last",
                        F.get(label, F.col("template")).alias("label"),
                        "coverage",
                        F.get(exact, F.col("template")).alias("exact"),
                    )
                )
            ).alias("spans")
        )
    )
    return scans.select(id_column, "key", "n_words").join(checked, "key", "left").drop("key")
