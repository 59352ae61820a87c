"""Word positions and hashes over whole Arrow text columns, in numpy.

A batch of texts is one byte array with row offsets. Words are the runs between
ASCII white space (space, tab, line feed, vertical tab, form feed, carriage
return). All functions work on every row of a batch at once, so the cost per
word is a few array operations instead of a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: ASCII capitals to small letters, all other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

SLICE = 1 << 16


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows and the n + 1 row offsets; a null is an empty row."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or rows[-1] == rows[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[rows[0]:rows[-1]], rows - rows[0]


def slices(column: pa.Array, size: int = 4 << 20) -> Iterator[pa.Array]:
    """The column in stretches of about ``size`` bytes, so that work arrays stay small whatever the batch holds."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, side="right")))
        yield column.slice(at, to - at)
        at = to


def text_column(data: np.ndarray, rows: np.ndarray) -> pa.Array:
    """The reverse of ``text_bytes``."""
    return pa.Array.from_buffers(pa.large_string(), len(rows) - 1,
                                 [None, pa.py_buffer(rows.astype(np.int64)), pa.py_buffer(data)])


def word_spans(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the n + 1 offsets of each row's words."""
    inside = ~WHITE_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = rows[(rows > 0) & (rows < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, rows)


@lru_cache(maxsize=8)
def _keys(seed: int) -> tuple[np.ndarray, int, int]:
    rng = np.random.default_rng(seed)
    base = int(rng.integers(1 << 62, dtype=np.uint64)) * 4 + 3
    return rng.integers(1 << 64, size=256, dtype=np.uint64), base, pow(base, -1, 1 << 64)


@lru_cache(maxsize=8)
def _powers(seed: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    _, base, inverse = _keys(seed)
    out = []
    for factor in (base, inverse):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def _room(size: int) -> int:
    return max(2 * SLICE, 1 << int(size).bit_length())


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 1) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are ascending and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    table = _keys(seed)[0]
    at = 0
    while at < len(starts):
        low = int(starts[at])
        to = max(at + 1, int(np.searchsorted(ends, low + SLICE, side="right")))
        high = int(ends[to - 1])
        powers, inverses = _powers(seed, _room(high - low))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(table[data[low:high]] * powers[:high - low], out=sums[1:])
        begin = starts[at:to] - low
        out[at:to] = (sums[ends[at:to] - low] - sums[begin]) * inverses[begin]
        at = to
    return mix(out)


def window_hashes(words: np.ndarray, size: int, seed: int = 2) -> np.ndarray:
    """A hash of every ``size`` consecutive values; the last ``size`` - 1 positions have none."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.empty(count, np.uint64)
    for at in range(0, count, SLICE):
        part = words[at:min(at + SLICE, count) + size - 1]
        powers, inverses = _powers(seed, _room(len(part)))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * powers[:len(part)], out=sums[1:])
        here = len(part) - size + 1
        out[at:at + here] = (sums[size:] - sums[:here]) * inverses[:here]
    return mix(out)


def window_starts(word_rows: np.ndarray, size: int) -> np.ndarray:
    """Index of the first word of every window of ``size`` words that lies within one row."""
    return ranges(word_rows[:-1], np.maximum(np.diff(word_rows) - size + 1, 0))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; by sorting, which is many times faster than ``numpy.unique`` with its hash table."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each pair of start and count, one after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


def keep_words(data: np.ndarray, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               word_rows: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Each row's kept words, in order, joined by one space."""
    row_of = np.repeat(np.arange(len(rows) - 1), np.diff(word_rows))[kept]
    starts, ends = starts[kept], ends[kept]
    joined = np.append(row_of[1:] == row_of[:-1], False) if len(row_of) else np.zeros(0, bool)
    edge = np.zeros(len(data) + 1, np.int8)
    edge[starts] = 1
    # a word that has a successor in its row is followed by white space: that byte becomes the space
    after = ends + joined
    edge[after] -= 1
    take = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    spaced = data.copy()
    spaced[ends[joined]] = 32
    sizes = np.bincount(row_of, weights=after - starts, minlength=len(rows) - 1).astype(np.int64)
    return text_column(spaced[take], np.concatenate([[0], np.cumsum(sizes)]))
