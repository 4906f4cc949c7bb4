"""Personal data found by weak supervision.

Patterns propose spans.  Three labelers vote on each one, or abstain: the form
of the match, lists of known endings and number ranges, and the words before
it.  Expectation maximisation estimates from the votes of the whole corpus how
reliable each labeler is, and a classifier of spans learns from its estimates.

Spans of the strict patterns (e-mail address, IP address, payment card and
international phone number) always stay; the classifier decides on the others:
secrets such as access tokens, long account numbers and local phone numbers.

Only counts of vote patterns reach the driver: at most 27 votes by 8 features by
7 kinds.  Defined results: a missing or empty text has no spans; repeated rows
have equal spans; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "secret", "account", "local_phone")

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT = re.compile("[0-9]")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SECRET = re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+(?![A-Za-z0-9_-])")
_ACCOUNT = re.compile(r"(?<![A-Za-z0-9.+-])[0-9]{9,20}+(?![A-Za-z0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+] )(?<![0-9.+-])\(?[0-9]{3,4}\)?[ -][0-9]{3}[ -]?[0-9]{4}(?![0-9-])")
_LOOSE = (("secret", _SECRET), ("account", _ACCOUNT), ("local_phone", _LOCAL_PHONE))

# Words that announce personal data of a kind, in the 24 characters before it.
CONTEXT = {
    "email": "mail contact write",
    "ip": "ip host address server",
    "card": "card visa credit pay",
    "phone": "phone call tel mobile fax",
    "secret": "token key secret password api auth",
    "account": "account iban card number konto cuenta compte",
    "local_phone": "phone call tel mobile fax",
}
_CONTEXT = {kind: re.compile("|".join(words.split()), re.I) for kind, words in CONTEXT.items()}

# Common endings of mail domains, first digits of payment cards, and frequent calling codes.
_MAIL_ENDINGS = frozenset("com org net edu gov io info de fr es uk it eu".split())
_CARD_STARTS = ("4", "34", "36", "37", "51", "52", "53", "54", "55", "60", "62", "65")
_CALLING_CODES = ("+1", "+33", "+34", "+39", "+44", "+49", "+81", "+86", "+91")


@dataclass(frozen=True)
class Span:
    """A span in code points with the votes of the labelers (1, -1, or 0 for none) and three features."""

    kind: str
    start: int
    end: int
    votes: tuple[int, int, int]
    features: tuple[bool, bool, bool]


def passes_luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, @ and domain, each @ looked at once."""
    begin = 0
    while (at := text.find("@", begin)) >= 0:
        start = begin + len(text[begin:at].rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        begin = domain.end() if domain else at + 1


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the strict patterns that hold their kind's check."""
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    if not _DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m.groups())]
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0]) if m.end() - m.start() >= 12 else ""
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _gazetteer(kind: str, match: str) -> int:
    if kind == "email":
        return 1 if match.rpartition(".")[2].lower() in _MAIL_ENDINGS else -1
    if kind == "ip":
        return -1 if match.startswith(("0.", "127.", "255.")) else 0
    if kind in ("card", "account"):
        return 1 if match.startswith(_CARD_STARTS) else -1
    if kind == "phone":
        return 1 if match.startswith(_CALLING_CODES) else -1
    return 0


def _form(kind: str, match: str) -> int:
    if kind in STRICT_KINDS:
        return 1
    if kind == "secret":
        return 1 if len(match) >= 32 and sum(map(str.isdigit, match)) >= 6 else -1
    if kind == "account":
        return 1 if 12 <= len(match) <= 19 else -1
    return 1 if match.startswith("(") else 0


def labelled_spans(text: str | None) -> list[Span]:
    """All candidates of a text with the labelers' votes, by start and then kind."""
    if not text:
        return []
    found = strict_spans(text)
    taken = sorted((start, end) for _, start, end in found)
    for kind, pattern in _LOOSE if _DIGIT.search(text) else ():
        loose = [(kind, *m.span()) for m in pattern.finditer(text)]
        if loose and taken:
            starts = np.array([s for s, _ in taken])
            ends = np.maximum.accumulate([e for _, e in taken])
            before = np.searchsorted(starts, [e for *_, e in loose]) - 1
            loose = [x for x, i in zip(loose, before) if i < 0 or ends[i] <= x[1]]
        found += loose
        taken = sorted(taken + [(start, end) for _, start, end in loose])
    spans = []
    for kind, start, end in sorted(found, key=lambda x: (x[1], KINDS.index(x[0]))):
        match, lead = text[start:end], text[max(0, start - 24) : start]
        known = bool(_CONTEXT[kind].search(lead))
        votes = (_form(kind, match), _gazetteer(kind, match), 1 if known else 0)
        spans.append(Span(kind, start, end, votes, (known, lead.endswith(('"', "'", "=", ":", ": ")), end - start > 24)))
    return spans


@dataclass
class SpanModel:
    """Weights of the span classifier: a constant, the votes, the features and the kinds."""

    weights: np.ndarray = field(default_factory=lambda: np.array([0.0, 2, 1, 1] + [0.0] * (3 + len(KINDS))))

    @staticmethod
    def inputs(kind: str, votes: tuple[int, ...], features: tuple[bool, ...]) -> list[float]:
        return [1.0, *votes, *map(float, features), *(float(kind == k) for k in KINDS)]

    def keeps(self, span: Span) -> bool:
        if span.kind in STRICT_KINDS:
            return True
        return float(np.dot(self.weights, self.inputs(span.kind, span.votes, span.features))) >= 0


def estimate_truth(votes: np.ndarray, kinds: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Chance that each vote pattern marks personal data, by expectation maximisation.

    Each labeler has one reliability for true and one for false spans; each
    kind has its own share of true spans.  Ten imagined spans on which a
    labeler is right eight times keep the estimates steady on few data.
    """
    right = np.full((2, votes.shape[1]), 0.8)
    share = np.full(kinds.max() + 1, 0.5)
    truth = np.full(len(votes), 0.5)
    for _ in range(rounds):
        chances = []
        for true, sign in ((1, 1), (0, -1)):
            each = np.where(votes == sign, right[true], np.where(votes == -sign, 1 - right[true], 1.0))
            chances.append(each.prod(axis=1) * (share[kinds] if true else 1 - share[kinds]))
        truth = chances[0] / (chances[0] + chances[1])
        for true, sign, mass in ((1, 1, truth * counts), (0, -1, (1 - truth) * counts)):
            agree = (mass[:, None] * (votes == sign)).sum(axis=0)
            against = (mass[:, None] * (votes == -sign)).sum(axis=0)
            right[true] = (agree + 8) / (agree + against + 10)
        total = np.bincount(kinds, counts, minlength=len(share))
        share = (np.bincount(kinds, truth * counts, minlength=len(share)) + 1) / (total + 2)
    return truth


def learn_span_model(docs: DataFrame, text_column: str = "text") -> SpanModel:
    """Estimate reliabilities over all spans of the corpus and train the classifier on the estimates."""

    @F.arrow_udf("array<string>")
    def patterns(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                [" ".join([s.kind, *map(str, s.votes), *(str(int(f)) for f in s.features)]) for s in labelled_spans(t)]
                for t in texts.to_pylist()
            ],
            pa.list_(pa.string()),
        )

    rows = docs.select(F.explode(patterns(F.col(text_column))).alias("pattern")).groupBy("pattern").count().collect()
    if not rows:
        return SpanModel()
    rows = sorted((r["pattern"].split(), r["count"]) for r in rows)
    kinds = [r[0][0] for r in rows]
    numbers = np.array([list(map(int, r[0][1:])) for r in rows])
    counts = np.array([r[1] for r in rows], dtype=float)
    truth = estimate_truth(numbers[:, :3], np.array([KINDS.index(k) for k in kinds]), counts)
    x = np.array([SpanModel.inputs(k, tuple(n[:3]), tuple(n[3:])) for k, n in zip(kinds, numbers)])
    share = counts / counts.sum()
    weights = np.zeros(x.shape[1])
    for _ in range(2000):
        predicted = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights += 0.5 * ((share * (truth - predicted)) @ x - 1e-4 * weights)
    return SpanModel(weights)


SPANS = "array<struct<kind: string, start: int, end: int, strict: boolean>>"


def personal_spans(text: Column, model: SpanModel) -> Column:
    """The personal data of a text, by start and then kind; positions in code points, end exclusive."""

    @F.arrow_udf(SPANS)
    def found(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())]))
        return pa.array(
            [
                [
                    {"kind": s.kind, "start": s.start, "end": s.end, "strict": s.kind in STRICT_KINDS}
                    for s in labelled_spans(t)
                    if model.keeps(s)
                ]
                for t in texts.to_pylist()
            ],
            kind,
        )

    return found(text)


def redacted(text: Column, model: SpanModel) -> Column:
    """The text with every span of personal data replaced by its kind in angle brackets."""

    @F.arrow_udf("string")
    def replaced(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            parts, at = [], 0
            for span in filter(model.keeps, labelled_spans(text)):
                if span.end > at:
                    parts += [text[at : max(at, span.start)], f"<{span.kind.upper()}>"]
                    at = span.end
            out.append("".join(parts) + text[at:] if parts else text)
        return pa.array(out, pa.string())

    return replaced(text)


def find_personal_data(
    docs: DataFrame, model: SpanModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its id and the ``spans`` of personal data."""
    return docs.select(F.col(id_column), personal_spans(F.col(text_column), model).alias("spans"))
