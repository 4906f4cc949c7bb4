"""Language identification in two steps: the language family, then the language within it.

A text becomes a unit vector of hashed three-byte sequences of its letters.
Linear support vector machines choose the family, one against the rest; within
a family, one machine for each pair of languages votes.  Everything is learned
from labelled documents; only weights travel to the tasks.

Defined results: a missing text, or one without a letter, is ``und`` with
score 0; so is every text if nothing could be learned.  Repeated rows get equal
results, and an empty table gives an empty result.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "und"
DIMENSIONS = 4096
SAMPLE_PER_LANGUAGE = 400

# Family of each language code; a code not listed is a family of its own.
FAMILIES = {
    "germanic": "da de en is nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
}

_LETTER = regex.compile(r"\p{L}")
_PLAIN = np.arange(256, dtype=np.uint32)
_PLAIN[:128] = [ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(128)]


def features(text: str | None) -> np.ndarray | None:
    """Unit vector of the text's hashed three-byte sequences; None without a letter."""
    if not text or not _LETTER.search(text):
        return None
    b = _PLAIN[np.frombuffer(f" {text} ".encode(errors="replace"), dtype=np.uint8)]
    code = (b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA6B) + b[2:] * np.uint32(0xC2B2AE35)) >> 20
    counts = np.sqrt(np.bincount(code, minlength=DIMENSIONS).astype(np.float32))
    return counts / np.linalg.norm(counts)


def _machine(x: np.ndarray, positive: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss), both classes weighing the same."""
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    weight = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w = np.zeros(x.shape[1], dtype=np.float32)
    velocity = np.zeros_like(w)
    for _ in range(steps):
        slack = np.maximum(0, 1 - y * (x @ w))
        velocity = 0.9 * velocity + (weight * y * slack) @ x - penalty * w
        w = w + velocity
    return w


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-4 * np.clip(margin, -10, 10)))


@dataclass
class LanguageModel:
    """Weights by family, and by pair of languages within a family."""

    members: dict[str, list[str]] = field(default_factory=dict)
    families: dict[str, np.ndarray] = field(default_factory=dict)
    pairs: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, text: str | None) -> tuple[str, float]:
        x = features(text) if self.members else None
        if x is None:
            return UNKNOWN, 0.0
        names = list(self.members)
        score, family = 1.0, names[0]
        if len(names) > 1:
            chances = _chance(np.array([self.families[f] @ x for f in names]))
            family, score = names[int(chances.argmax())], float(chances.max())
        languages = self.members[family]
        if len(languages) > 1:
            votes = dict.fromkeys(languages, 0.0)
            for a, b in itertools.combinations(languages, 2):
                chance = float(_chance(self.pairs[a, b] @ x))
                votes[a] += chance / (len(languages) - 1)
                votes[b] += (1 - chance) / (len(languages) - 1)
            best = max(languages, key=lambda name: votes[name])
            return best, score * votes[best]
        return languages[0], score


def _family(language: str) -> str:
    return next((f for f, codes in FAMILIES.items() if language in codes.split()), language)


@F.arrow_udf(T.ArrayType(T.FloatType()))
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([features(t) for t in texts.to_pylist()], type=pa.list_(pa.float32()))


def learn_languages(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageModel:
    """Learn from about ``sample_per_language`` documents of each language, chosen by a hash of the id.

    The sample bounds what the driver holds: a vector of 4,096 numbers for each
    sampled document.  Rows without text or language teach nothing.
    """
    known = labelled.select(
        F.xxhash64(id_column).alias("draw"), F.col(text_column).alias("text"), F.col(language_column).alias("lang")
    ).dropna()
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel()
    share = F.element_at(
        F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, min(1.0, sample_per_language / n))]),
        F.col("lang"),
    )
    drawn = F.pmod("draw", F.lit(1 << 20)) < share * (1 << 20)
    rows = known.where(drawn).select("lang", _features("text").alias("x")).toArrow()
    rows = rows.filter(rows["x"].is_valid())
    if not rows.num_rows:
        return LanguageModel()
    x = np.asarray(rows["x"].combine_chunks().flatten(), dtype=np.float32).reshape(-1, DIMENSIONS)
    lang = np.array(rows["lang"].to_pylist(), dtype=object)
    order = np.lexsort((x @ np.arange(DIMENSIONS, dtype=np.float32), lang.astype(str)))
    x, lang = x[order], lang[order]
    model = LanguageModel()
    for name in sorted(set(lang)):
        model.members.setdefault(_family(name), []).append(name)
    family = np.array([_family(v) for v in lang], dtype=object)
    model.families = {f: _machine(x, family == f) for f in model.members} if len(model.members) > 1 else {}
    for languages in model.members.values():
        for a, b in itertools.combinations(languages, 2):
            own = (lang == a) | (lang == b)
            model.pairs[a, b] = _machine(x[own], lang[own] == a)
    return model


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of the predicted ``lang_pred``, its ``score`` from 0 to 1, and ``has_letter``."""

    @F.arrow_udf("struct<lang_pred: string, score: double, has_letter: boolean>")
    def predicted(texts: pa.Array) -> pa.Array:
        found = [(*model.predict(t), bool(t and _LETTER.search(t))) for t in texts.to_pylist()]
        kinds = {"lang_pred": pa.string(), "score": pa.float64(), "has_letter": pa.bool_()}
        columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds.values())]
        return pa.StructArray.from_arrays(columns, names=list(kinds))

    # Said to be random so that a filter on the result does not make Spark run it twice.
    return predicted.asNondeterministic()(text)


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score``."""
    found = docs.select(F.col(id_column), language_of(F.col(text_column), model).alias("found"))
    return found.select(id_column, "found.lang_pred", "found.score")

