"""Secrets in texts, found by regular expressions behind a trigram index.

From each expression follows a Boolean query: trigrams that every match must
contain. Each stretch of texts gets an inverted index of the trigrams in these
queries. Intersecting the posting lists leaves the texts that can match at all,
and only these are searched. An expression without such a trigram searches all.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from re import _constants as kinds
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelink.llm import words

#: Name, expression, and what a match has to satisfy besides. Letter case is ASCII.
RULES: tuple[tuple[str, str, Callable[[re.Match], bool]], ...] = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", lambda m: len(m[2]) >= 8),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    ("hex", r"[0-9a-f]{32,}", lambda m: True),
    ("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", lambda m: True),
    ("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}", lambda m: True),
)
MOST_STRINGS = 64

Query = list[list[set[str]]]  # all of: any of: these trigrams together


def trigram_query(expression: str) -> Query:
    """Trigrams that a match must contain, in small letters; empty if none is certain."""
    clauses: Query = []

    def close(strings: set[str]) -> set[str]:
        if min(map(len, strings)) >= 3:
            clauses.append([{s[i:i + 3] for i in range(len(s) - 2)} for s in sorted(strings)])
        return {""}

    def letters(items: list) -> set[str] | None:
        found = {chr(value).lower() for kind, value in items if kind is kinds.LITERAL}
        return found if len(items) <= 5 and all(kind is kinds.LITERAL for kind, _ in items) else None

    def exact(sequence) -> set[str] | None:
        """All strings that a part can match, if they are few."""
        strings = {""}
        for kind, value in sequence:
            if kind is kinds.LITERAL:
                more = {chr(value).lower()}
            elif kind is kinds.IN:
                more = letters(value)
            elif kind is kinds.SUBPATTERN:
                more = exact(value[-1])
            elif kind is kinds.BRANCH:
                parts = [exact(x) for x in value[1]]
                more = None if None in parts else set().union(*parts)
            elif kind is kinds.MAX_REPEAT and value[1] == 1:
                more = exact(value[2])
                more = more and more | ({""} if value[0] == 0 else set())
            else:
                more = None
            if more is None or len(strings) * len(more) > MOST_STRINGS:
                return None
            strings = {a + b for a in strings for b in more}
        return strings

    def walk(sequence) -> None:
        run = {""}
        for part in sequence:
            more = exact([part])
            if more is None or len(run) * len(more) > MOST_STRINGS:
                run = close(run)
                if more is None and part[0] is kinds.SUBPATTERN:
                    walk(part[1][-1])
                    continue
            run = {a + b for a in run for b in more} if more else {""}
        close(run)

    walk(parser.parse(expression))
    return clauses


class _Index:
    """Posting lists of chosen trigrams for a stretch of texts."""

    def __init__(self, column: pa.Array, codes: np.ndarray):
        self.size = len(column)
        data, rows = words.text_bytes(column)
        low = words.LOWER[data].astype(np.uint32)
        found = (low[:-2] << 16) | (low[1:-1] << 8) | low[2:] if len(low) > 2 else np.zeros(0, np.uint32)
        wanted = np.zeros(1 << 24, bool) if len(codes) else None
        self.postings = {}
        if wanted is not None:
            wanted[codes] = True
            at = np.flatnonzero(wanted[found])
            row = np.searchsorted(rows, at, side="right") - 1
            inside = at + 3 <= rows[row + 1]
            pairs = words.distinct((found[at[inside]].astype(np.int64) << 32) + row[inside])
            for own in np.split(pairs, np.flatnonzero(np.diff(pairs >> 32)) + 1):
                if len(own):
                    self.postings[int(own[0] >> 32)] = own & 0xFFFFFFFF

    def candidates(self, query: Query) -> np.ndarray:
        """Texts with all clauses of a query."""
        found = np.ones(self.size, bool)
        for clause in query:
            some = np.zeros(self.size, bool)
            for together in clause:
                rows = None
                for code in map(_code, together):
                    own = self.postings.get(code, np.zeros(0, np.int64))
                    rows = own if rows is None else np.intersect1d(rows, own, assume_unique=True)
                some[rows] = True
            found &= some
        return np.flatnonzero(found)


def _code(trigram: str) -> int:
    return int.from_bytes(trigram.encode(), "big")


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple = RULES) -> DataFrame:
    """Find all secrets: the key and ``spans``, an array of (kind, start, end) by start, then rule.

    Matches of one rule do not overlap; one that fails the rule's condition is
    dropped. Positions count characters, the end is exclusive. Returns one row per
    input row; null and empty texts have no spans. Columns other than key and text
    are not read.
    """
    queries = [trigram_query(expression) for _, expression, _ in rules]
    codes = np.array(sorted({_code(t) for query in queries for clause in query for together in clause for t in together if len(t.encode()) == 3}), np.int64)
    sources = [(name, expression, test) for name, expression, test in rules]

    def scan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [(name, re.compile(expression, re.ASCII), test) for name, expression, test in sources]
        for part in parts:
            spans: list[list] = [[] for _ in range(len(part))]
            before = 0
            for texts in words.slices(part.column(1)):
                index = _Index(texts, codes)
                for order, (query, (name, expression, test)) in enumerate(zip(queries, compiled)):
                    for row in index.candidates(query).tolist():
                        for match in expression.finditer(texts[row].as_py() or ""):
                            if test(match):
                                spans[before + row].append((match.start(), order, match.end(), name))
                before += len(texts)
            found = pa.array([[{"kind": name, "start": start, "end": end} for start, _, end, name in sorted(x)] for x in spans], _SPANS)
            yield pa.RecordBatch.from_arrays([part.column(0), found], ["key", "spans"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(scan, f"key {kind}, spans array<struct<kind: string, start: int, end: int>>").withColumnRenamed("key", key))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
