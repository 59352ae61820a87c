"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words in which words a period apart are equal. Its first
position and the one a period later share a long common beginning, and no other
position between them shares as much. So the suffixes of a text are united in
order of falling common beginnings (Kruskal's order): each class keeps its
positions sorted, and whenever two classes unite, positions that become
neighbours and are no further apart than their common beginning reveal a run.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelink.llm import words

FOUND = "key long, n_words long, runs array<struct<start long, length long, period long>>, collapsed string"


def _word_numbers(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Equal numbers for equal words."""
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    joined = data[~words.WHITE_SPACE[data]]
    column = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(joined)])
    return column.dictionary_encode().indices.to_numpy().astype(np.int64)


def _bounds(sorted_values: np.ndarray) -> np.ndarray:
    """For each of the sorted values, the index of the first one equal to it."""
    first = np.append(True, sorted_values[1:] != sorted_values[:-1])[:len(sorted_values)]
    return np.flatnonzero(first)[np.cumsum(first) - 1]


def suffix_order(numbers: np.ndarray, rows: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of the words from there to the end of their text, and how many words each shares with the one before.

    Leaves out positions that share far fewer than ``least`` words with any other position of their text.
    Ranks by 1, 2, 4, ... words come from each other; only positions still tied are ranked anew.
    """
    count = len(numbers)
    text = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    end = rows[1:][text]
    active = np.argsort(text * (int(numbers.max(initial=0)) + 1) + numbers, kind="stable")
    rank = np.full(count + 1, -1, np.int64)
    rank[active] = _bounds((text * (int(numbers.max(initial=0)) + 1) + numbers)[active])
    levels, kept, size = [], active, 1
    while True:
        own = rank[active]
        tied = np.zeros(len(own) + 1, bool)
        tied[1:-1] = own[1:] == own[:-1]
        active = active[tied[1:] | tied[:-1]]
        if size <= least:
            kept = active
        if not len(active):
            break
        levels.append(rank.astype(np.int32))
        then = active + size
        second = np.where(then < end[active], rank[np.minimum(then, count)], -1)
        both = rank[active] * (count + 1) + second + 1
        order = np.argsort(both, kind="stable")
        before, active = rank[active][order], active[order]
        rank[active] = before + _bounds(both[order]) - _bounds(before)
        size *= 2
    kept = kept[np.argsort(rank[kept])]
    shared = np.zeros(len(kept), np.int64)
    for step, level in reversed(list(enumerate(levels))):
        equal = level[kept[1:] + shared[1:]] == level[kept[:-1] + shared[1:]]
        shared[1:] += equal << step
    return kept, shared


def _new_neighbours(order: np.ndarray, shared: np.ndarray, least: int, repeats: int) -> np.ndarray:
    """(position, later position, words shared) for positions that become neighbours in a class and repeat ``repeats`` times."""
    at = np.flatnonzero(shared >= least)
    at = at[np.argsort(-shared[at], kind="stable")]
    parent, members, found = list(range(len(order))), [None] * len(order), []
    positions = order.tolist()

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for right, common in zip(at.tolist(), shared[at].tolist()):
        a, b = root(right - 1), root(right)
        some, more = members[a] or [positions[a]], members[b] or [positions[b]]
        if len(some) > len(more):
            a, b, some, more = b, a, more, some
        reach, last = common // (repeats - 1), -1
        for i, x in enumerate(some):
            place = bisect(more, x)
            if place and more[place - 1] != last and x - more[place - 1] <= reach:
                found.append((more[place - 1], x, common))
            if place < len(more) and more[place] - x <= reach and (i + 1 == len(some) or some[i + 1] > more[place]):
                found.append((x, more[place], common))
            more.insert(place, x)
            last = x
        parent[a], members[a], members[b] = b, None, more
    return np.array(found, np.int64).reshape(-1, 3)


def runs_of(numbers: np.ndarray, rows: np.ndarray, least_words: int, least_repeats: int) -> np.ndarray:
    """(position, length, period) of every run in texts given as word numbers, by position and period."""
    period = np.arange(1, least_words + 1)
    least = int(np.maximum(least_words - period, (least_repeats - 1) * period).min())
    order, shared = suffix_order(numbers, rows, least)
    start, later, common = _new_neighbours(order, shared, max(least, 1), least_repeats).T
    # a run begins where the word before breaks the period
    first = np.isin(start, rows) | (numbers[start - 1] != numbers[later - 1])
    runs = np.stack([start, common + later - start, later - start], axis=1)[first & (common + later - start >= least_words)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = 6, least_repeats: int = 4) -> DataFrame:
    """Find all runs in every text, and the text without their repetitions.

    A run has at least ``least_words`` words and ``least_repeats`` (two or more)
    periods, and cannot be made longer. Words stand between ASCII white space.
    Returns one row per input row: the key as ``key``, ``n_words``, ``runs`` (first
    word from 0, length and smallest period in words; by start, then period) and
    ``collapsed``, the words outside of all runs or in some run's first period
    only, joined by one space. A null or empty text has no words and no runs.
    Repeated rows and null keys stay; columns other than key and text are not read.
    """
    if least_repeats < 2:
        raise ValueError("a run repeats its period at least twice")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            at = 0
            for texts in words.slices(part.column(1)):
                yield _runs_in(part.column(0).slice(at, len(texts)), texts, least_words, least_repeats)
                at += len(texts)

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(batches, FOUND)


def _runs_in(keys: pa.Array, texts: pa.Array, least_words: int, least_repeats: int) -> pa.RecordBatch:
    data, text_rows = words.text_bytes(texts)
    starts, ends, rows = words.word_spans(data, text_rows)
    runs = runs_of(_word_numbers(data, ends - starts), rows, least_words, least_repeats)
    edges = np.zeros(len(starts) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    collapsed = words.keep_words(data, text_rows, starts, ends, rows, np.cumsum(edges[:-1]) == 0)
    bounds = np.searchsorted(runs[:, 0], rows)
    runs[:, 0] -= rows[np.searchsorted(rows, runs[:, 0], side="right") - 1]
    spans = pa.StructArray.from_arrays([pa.array(x) for x in runs.T], ["start", "length", "period"])
    return pa.RecordBatch.from_arrays([keys, pa.array(np.diff(rows)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans), collapsed.cast(pa.string())],
                                      ["key", "n_words", "runs", "collapsed"])
