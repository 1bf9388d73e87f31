"""Allow and block lists for URLs, held as a trie and sent to every task.

The trie is keyed by the host's labels from the right and then by the path's segments,
so one walk finds every rule that fits a URL, the longest last.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nocturne.sources.tables import read_table

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


class Rule(NamedTuple):
    """``verdict`` for ``host`` and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


class Node:
    """A place in the trie: ``next`` by label or segment, ``rules`` by the start of the next segment."""

    __slots__ = ("next", "paths", "rules")

    def __init__(self) -> None:
        self.next: dict[str, Node] = {}
        self.paths: Node | None = None
        self.rules: dict[str, Rule] = {}


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
DEFAULT = "allow"


def build_trie(rules: Sequence[Rule]) -> Node:
    """The trie of ``rules``. Of two rules with the same host and path, a block wins."""
    top = Node()
    for rule in sorted(rules, key=lambda r: r.verdict == "block"):
        node = top
        for label in reversed(rule.host.translate(_LOWER).split(".")):
            node = node.next.setdefault(label, Node())
        node.paths = node.paths or Node()
        node = node.paths
        *segments, start = rule.path.split("/")
        for segment in segments:
            node = node.next.setdefault(segment, Node())
        node.rules[start] = rule
    return top


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty for a null URL or one without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


def longest_rule(trie: Node, host: str, path: str) -> Rule | None:
    """The rule with the longest host, then the longest path, that fits; None if none does."""
    found = None
    segments = path.split("/")
    node = trie
    for label in reversed(host.split(".")):
        node = node.next.get(label)
        if node is None:
            break
        below, best = node.paths, None
        for segment in segments:
            if below is None:
                break
            fitting = [start for start in below.rules if segment.startswith(start)]
            if fitting:
                best = below.rules[max(fitting, key=len)]
            below = below.next.get(segment)
        found = best or found
    return found


def filter_urls(pages: DataFrame, rules: Sequence[Rule], key: str = "page_id", url: str = "url",
                default: str = DEFAULT) -> DataFrame:
    """One row per input row: ``key``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is written as host and path, or null where no rule fits and ``default``
    holds. The rules are an argument on Spark's driver, which bounds what is broadcast.
    Null URLs and those without ``://`` have an empty host and path. Repeated rows are
    judged alike; other columns are ignored; an empty table gives an empty result.
    """
    rows = pages.select(F.col(key), F.col(url).alias("_url"))
    shared = pages.sparkSession.sparkContext.broadcast(tuple(map(tuple, rules)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = build_trie([Rule(*r) for r in shared.value])
        for batch in batches:
            parts = [split_url(u.as_py()) for u in batch.column(1)]
            found = [longest_rule(trie, *p) for p in parts]
            columns = [[p[0] for p in parts], [p[1] for p in parts], [r and r.host + r.path for r in found],
                       [r.verdict if r else default for r in found]]
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, pa.string()) for c in columns]],
                                             [key, "host", "path", "rule", "verdict"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, host string, path string, rule string, verdict string")


def url_filter_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL with the rule that decides it."""
    return filter_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), RULES)
