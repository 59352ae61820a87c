"""Removal of passages that already occur earlier in the corpus.

Every window of consecutive words is judged. A count-min sketch, merged from one
sketch per chunk of documents, never underestimates how often a window occurs.
Only windows that it takes for repeated are then grouped exactly, by a 96-bit
fingerprint, so no repeated window is lost and unique ones cost two sketch cells.

The sketch has as many cells as the corpus has bytes. It is never held in one
place: blocks of cells are merged by separate tasks, which answer each chunk with
one bit per cell that it sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelink.llm import chunks, words
from citelink.session import stored

BLOCK_BITS = 23
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD)
NO_KEY = np.iinfo(np.int64).min


class _Windows:
    """The words and windows of one chunk, its documents in order of key, then text."""

    def __init__(self, table: pa.Table, size: int):
        table = table.append_column("place", pc.fill_null(table["key"], NO_KEY)).sort_by([("place", "ascending"), ("text", "ascending")])
        self.keys = table["key"]
        self.places = table["place"].to_numpy()
        self.data, self.rows = words.text_bytes(table["text"])
        self.starts, self.ends, self.word_rows = words.word_spans(self.data, self.rows)
        self.at = words.window_starts(self.word_rows, size)
        self.words = words.span_hashes(self.data, self.starts, self.ends)
        self.prints = words.window_hashes(self.words, size)[self.at]

    def cells(self, row: int, width: int) -> np.ndarray:
        return (self.prints * np.uint64(MULTIPLIERS[row])) >> np.uint64(64 - width)

    def estimated_repeated(self, hits: dict[int, np.ndarray], width: int) -> np.ndarray:
        """Indexes of the windows of which every sketch cell counts two or more."""
        repeated = np.ones(len(self.at), bool)
        for row, seen in hits.items():
            _, inverse, counts = np.unique(self.cells(row, width), return_inverse=True, return_counts=True)
            repeated &= (seen | (counts > 1))[inverse]
        return np.flatnonzero(repeated)


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def _merge_cells(key: tuple, group: pa.Table) -> pa.Table:
    """Add up a block of the sketch; counters stop at two. Answers which cells of each chunk reach it."""
    once, twice = np.zeros(1 << BLOCK_BITS, bool), np.zeros(1 << BLOCK_BITS, bool)
    sent = [chunks.expand_sorted(x, np.uint32) for x in group["cells"].to_pylist()]
    for cells in sent:
        twice[cells] |= once[cells]
        once[cells] = True
    return pa.table({"chunk": group["chunk"], "row": group["row"], "block": group["block"],
                     "count": pa.array([len(x) for x in sent], pa.int32()),
                     "hits": pa.array([chunks.bits(twice[x]) for x in sent], pa.binary())})


def _merge_windows(key: tuple, group: pa.Table) -> pa.Table:
    """Group the windows of a block exactly; answers which ones of each chunk are the first of their kind."""
    columns = [[chunks.expand(x, kind) for x in group[name].to_pylist()]
               for name, kind in (("prints", np.uint64), ("checks", np.uint32), ("keys", np.int64), ("places", np.uint32))]
    sizes = [len(x) for x in columns[0]]
    prints, checks, keys, places = (np.concatenate(x) for x in columns)
    chunk = np.repeat(group["chunk"].to_numpy(), sizes)
    order = np.lexsort((chunk, places, keys, checks, prints))
    new = np.ones(len(order), bool)
    new[1:] = (prints[order][1:] != prints[order][:-1]) | (checks[order][1:] != checks[order][:-1])
    first = np.zeros(len(order), bool)
    first[order[new]] = True
    return pa.table({"chunk": group["chunk"], "row": pa.array([-1] * len(sizes), pa.int32()), "block": group["block"],
                     "count": pa.array(sizes, pa.int32()),
                     "hits": pa.array([chunks.bits(x) for x in np.split(first, np.cumsum(sizes)[:-1])], pa.binary())})


def _answers(table: pa.Table) -> dict[int, np.ndarray]:
    """By sketch row (-1: the exact pass), the flags of all values that a chunk sent, in their order."""
    parts: dict[int, list] = {}
    for x in sorted(table.select(["row", "block", "count", "hits"]).to_pylist(), key=lambda x: (x["row"], x["block"])):
        parts.setdefault(x["row"], []).append(chunks.flags(x["hits"], x["count"]))
    return {row: np.concatenate(x) for row, x in parts.items()}


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 20,
                             depth: int = 2) -> DataFrame:
    """Remove every word covered by a window of words that also starts earlier.

    Returns one row per input row: the key, ``n_words``, ``n_removed`` and
    ``kept``, the other words joined by one space. Earlier means a smaller key,
    or the same document and an earlier start; windows are judged on the input
    texts. A null text has no words. Rows without a key come first. Rows that
    share a key count as separate documents, in order of text. Columns other
    than key and text are not read.
    """
    width = min(56, max(BLOCK_BITS, chunks.text_size(docs, text).bit_length()))
    packed = stored(chunks.pack(docs, key, text, size=4 << 20), "passages")

    def cells(chunk: int, table: pa.Table) -> Iterator[pa.RecordBatch]:
        windows = _Windows(table, window)
        for row in range(depth):
            values = words.distinct(windows.cells(row, width))
            blocks, bounds = chunks.block_bounds(values, BLOCK_BITS)
            local = (values & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.uint32)
            yield _batch(row=pa.array([row] * len(blocks), pa.int32()), block=pa.array(blocks.astype(np.int64)),
                         chunk=pa.array([chunk] * len(blocks), pa.int64()),
                         cells=pa.array([chunks.squeeze_sorted(local[a:b]) for a, b in zip(bounds, bounds[1:])], pa.binary()))

    reply = "chunk long, row int, block long, count int, hits binary"
    hits = stored(packed.mapInArrow(chunks.each_chunk(cells), "row int, block long, chunk long, cells binary")
                         .groupBy("row", "block").applyInArrow(_merge_cells, reply), "sketch")

    def candidates(packed_rows: pa.Table, answers: pa.Table) -> pa.Table:
        out = []
        for chunk, blob in zip(packed_rows["chunk"].to_pylist(), packed_rows["blob"]):
            windows = _Windows(chunks.unpack(blob), window)
            found = windows.estimated_repeated(_answers(answers), width)
            prints, first = np.unique(windows.prints[found], return_index=True)
            at = windows.at[found[first]]
            row = np.searchsorted(windows.word_rows, at, side="right") - 1
            keys = windows.places[row]
            places = (at - windows.word_rows[row]).astype(np.uint32)
            checks = (words.window_hashes(windows.words, window, seed=3)[at] >> np.uint64(32)).astype(np.uint32)
            blocks, bounds = chunks.block_bounds(prints, 64 - max(1, width - BLOCK_BITS))
            cut = lambda values: pa.array([chunks.squeeze(values[a:b]) for a, b in zip(bounds, bounds[1:])], pa.binary())
            out.append(_batch(block=pa.array(blocks.astype(np.int64)), chunk=pa.array([chunk] * len(blocks), pa.int64()),
                              prints=cut(prints), checks=cut(checks), keys=cut(keys), places=cut(places)))
        return pa.Table.from_batches(out, _SENT)

    firsts = (packed.groupBy("chunk").cogroup(hits.groupBy("chunk"))
              .applyInArrow(candidates, "block long, chunk long, prints binary, checks binary, keys binary, places binary")
              .groupBy("block").applyInArrow(_merge_windows, reply))

    def kept(packed_rows: pa.Table, answers: pa.Table) -> pa.Table:
        out = []
        for blob in packed_rows["blob"]:
            windows = _Windows(chunks.unpack(blob), window)
            answer = _answers(answers)
            is_first = answer.pop(-1, np.zeros(0, bool))
            found = windows.estimated_repeated(answer, width)
            _, first, inverse = np.unique(windows.prints[found], return_index=True, return_inverse=True)
            earlier = found[~is_first[inverse] | (first[inverse] != np.arange(len(found)))]
            edge = np.zeros(len(windows.starts) + 1, np.int32)
            at = windows.at[earlier]
            edge[at] += 1
            edge[at + window] -= 1
            keep = np.cumsum(edge[:-1]) == 0
            before = np.concatenate([[0], np.cumsum(~keep)])
            out.append(pa.record_batch([windows.keys.combine_chunks(), pa.array(np.diff(windows.word_rows)), pa.array(np.diff(before[windows.word_rows])),
                                        words.keep_words(windows.data, windows.rows, windows.starts, windows.ends, windows.word_rows, keep).cast(pa.string())],
                                       _KEPT))
        return pa.Table.from_batches(out, _KEPT)

    return (packed.groupBy("chunk").cogroup(hits.unionByName(firsts).groupBy("chunk"))
            .applyInArrow(kept, "key long, n_words long, n_removed long, kept string")
            .withColumnRenamed("key", key))


_SENT = pa.schema([("block", pa.int64()), ("chunk", pa.int64()), ("prints", pa.binary()), ("checks", pa.binary()),
                   ("keys", pa.binary()), ("places", pa.binary())])
_KEPT = pa.schema([("key", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])
