"""Quality rules: a threshold table compiled into one projection over the text.

All measures come from built-in Spark functions, so a document is judged in
one pass, without a shuffle and without Python.  Words are runs of characters
other than space, tab and line ends.

Every language has its own function words, so the stop-word rule judges only documents
whose language is given and listed below; all others pass it.

Defined results: a missing or empty text has no words and fails the length
rule; repeated rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[ \t-\r]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 3

# Frequent function words by language.
STOP_WORDS = {
    "en": "the of and to in a is that for it with as was on be by",
    "de": "der die das und in den von zu mit ist ein eine für nicht im",
    "fr": "le la les de des et un une est que pour dans du en par",
    "es": "el la los las de y en que un una es por con para del",
}


@dataclass(frozen=True)
class Rule:
    """Keep a document while ``measure`` lies between ``least`` and ``most``, both included."""

    measure: str
    least: float = float("-inf")
    most: float = float("inf")


RULES = (
    Rule("n_words", least=50),
    Rule("repeat_share", most=0.5),
    Rule("mean_word_length", least=2, most=20),
    Rule("symbol_share", most=0.02),
    Rule("stop_word_share", least=0.02),
    Rule("duplicate_line_share", most=0.4),
)

#: The rules that reject a document whatever else the table says.
BASE_MEASURES = ("n_words", "repeat_share")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is worked out once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a window of three words found twice or more in the text.

    Windows are sorted by hash, so equal ones are neighbours; the starts of the
    repeated ones, in text order, then tell how many words they cover together.
    """

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - x, F.lit(WINDOW)))
        )
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    def repeated(ordered: Column) -> Column:
        def twin(x: Column, i: Column) -> Column:
            before = (i > 0) & F.coalesce(F.get(ordered, i - 1)["gram"] == x["gram"], F.lit(False))
            return before | F.coalesce(F.get(ordered, i + 1)["gram"] == x["gram"], F.lit(False))

        return F.sort_array(F.transform(F.filter(ordered, twin), lambda x: x["at"]))

    def of_grams(grams: Column) -> Column:
        placed = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("at"))))
        found = _let(_let(placed, repeated), covered)
        return F.when(F.size(F.array_distinct(grams)) < F.size(grams), found).otherwise(F.lit(0))

    def of_hashes(hashes: Column) -> Column:
        starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))
        return _let(
            F.transform(starts, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2))), of_grams
        )

    return _let(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)


def _counts(text: Column) -> Column:
    stop = sorted({w for line in STOP_WORDS.values() for w in line.split()})

    def of_words(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.size(lines).cast("long").alias("n_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(stop))).cast("long").alias("n_stop_words"),
        )

    return _let(F.array_remove(F.split(text, WORD_GAP), ""), of_words)


def judge_quality(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    rules: Sequence[Rule] = RULES,
    lang_column: str = "lang",
) -> DataFrame:
    """One row per document: its counts, ``base_failed``, the ``failed`` measures and ``kept``.

    Languages are codes such as ``en`` or ``en-GB``.
    """
    language = F.lower(F.regexp_extract(F.col(lang_column), "^[A-Za-z]+", 0))
    counted = docs.select(
        F.col(id_column),
        F.coalesce(language.isin(*STOP_WORDS), F.lit(False)).alias("stop_words_known"),
        _counts(F.coalesce(F.col(text_column), F.lit(""))).alias("counts"),
    ).select(id_column, "stop_words_known", "counts.*")

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    measures = {
        "n_words": F.col("n_words"),
        "mean_word_length": share("word_chars", "n_words"),
        "symbol_share": share("n_symbols", "word_chars"),
        "duplicate_line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "stop_word_share": F.when(F.col("stop_words_known"), share("n_stop_words", "n_words")),
    }
    broken = [
        F.when(~measures[r.measure].between(r.least, r.most), F.lit(r.measure)) for r in rules
    ]
    failed = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    return (
        counted.withColumn("failed", failed)
        .withColumn("base_failed", F.arrays_overlap("failed", F.array(*map(F.lit, BASE_MEASURES))))
        .withColumn("kept", F.size("failed") == 0)
        .drop("stop_words_known")
    )
