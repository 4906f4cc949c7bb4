"""URL filter: the longest matching allow or block entry decides.

Entries lie in a trie over host labels, read from the right, and then over path
segments, so a URL is judged in as many steps as it has labels and segments,
however long the list is.  The list is a setting of fixed size and travels to
the tasks with the function.

Defined results: a missing URL, or one without ``://``, has an empty host and
path and fits no entry.  A URL that fits none is blocked if a label of its host
contains a blocked word, and allowed otherwise.  Repeated rows are judged alike;
an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = re.compile(r"://([^/?#]*)([^?#]*)")
_UPPER = {c: c + 32 for c in range(65, 91)}

# Words that mark a host as advertising, gambling, adult or spam.
BLOCKED_WORDS = frozenset("ads adult bets casino pills porn spam xxx".split())


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for a host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass
class _Node:
    below: dict[str, _Node] = field(default_factory=dict)
    paths: _Node | None = None
    #: Entries that end within the next segment: the start of that segment, and the entry.
    entries: list[tuple[str, UrlRule]] = field(default_factory=list)


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z in lower case, and path."""
    found = _PARTS.search(url or "")
    return (found[1].translate(_UPPER), found[2]) if found else ("", "")


class UrlTrie:
    """Allow and block entries by reversed host labels and path segments."""

    def __init__(self, rules: Iterable[UrlRule]):
        self._root = _Node()
        for rule in rules:
            node = self._root
            for label in reversed(rule.host.split(".")):
                node = node.below.setdefault(label, _Node())
            node.paths = node = node.paths or _Node()
            *segments, rest = rule.path.split("/")
            for segment in segments:
                node = node.below.setdefault(segment, _Node())
            node.entries.append((rest, rule))

    def longest(self, host: str, path: str) -> UrlRule | None:
        """The entry with the most characters that fits; of equal ones, the one that blocks."""
        best, node = None, self._root
        for label in reversed(host.split(".")):
            node = node.below.get(label)
            if node is None:
                break
            below = node.paths
            for segment in path.split("/"):
                if below is None:
                    break
                for start, rule in below.entries:
                    if segment.startswith(start):
                        best = rule if best is None else max(best, rule, key=_rank)
                below = below.below.get(segment)
        return best


def _rank(rule: UrlRule) -> tuple[int, bool, str]:
    return len(rule.host) + len(rule.path), rule.verdict == "block", rule.host


def judged_url(url: Column, rules: Iterable[UrlRule], blocked_words: frozenset[str] = BLOCKED_WORDS) -> Column:
    """Struct of ``host``, ``path``, the deciding ``rule`` and the ``verdict``."""
    trie = UrlTrie(rules)

    def judge(url: str | None) -> tuple[str, str, str | None, str]:
        host, path = split_url(url)
        rule = trie.longest(host, path)
        if rule:
            return host, path, rule.host + rule.path, rule.verdict
        return host, path, None, "allow" if blocked_words.isdisjoint(re.split("[.-]", host)) else "block"

    names = ["host", "path", "rule", "verdict"]

    @F.arrow_udf("struct<host: string, path: string, rule: string, verdict: string>")
    def judged(urls: pa.Array) -> pa.Array:
        columns = list(zip(*map(judge, urls.to_pylist()))) or [[]] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in columns], names=names)

    return judged(url)


def filter_urls(
    pages: DataFrame, rules: Iterable[UrlRule], id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """One row per page: its id, ``host``, ``path``, ``rule`` and ``verdict``."""
    return pages.select(F.col(id_column), judged_url(F.col(url_column), rules).alias("judged")).select(
        id_column, "judged.*"
    )
