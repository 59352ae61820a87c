"""Token ids in files of independently decodable Huffman blocks.

Ids get canonical Huffman codes of limited length from their counts in the whole
corpus. Documents lie in ascending order of key, cut into parts; a part is a row
group of blocks. A block holds whole documents: their keys and sizes, the coded
ids, and the bit offset of every 64th id. All stretches between offsets decode at
once, each step with one look into a table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citelink.llm import bpe, chunks, words
from citelink.session import stored

LONGEST_CODE = 20
STRIDE = 64
BLOCK_IDS = 1 << 19
BLOCK = "part long, block int, n_ids long, keys array<bigint>, sizes array<int>, offsets binary, codes binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Lengths of an optimal prefix code with none over ``longest`` bits (package-merge); 0 for unused symbols."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(longest):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(leaves))
        weights = weights[order]
        packages = weights[:len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        n = int(is_leaf[:take].sum())
        lengths[used[:n]] += 1
        take = 2 * (take - n)
    return lengths


class Code:
    """Canonical codes: shorter first, then by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(lengths[ids], kind="stable")]
        spans = 1 << (LONGEST_CODE - self.lengths[ids])
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.uint32)
        self.codes[ids] = starts >> (LONGEST_CODE - self.lengths[ids])
        self.table = np.zeros(1 << LONGEST_CODE, np.uint32)
        self.table[:int(spans.sum())] = np.repeat(ids, spans)

    def pack(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Coded bytes and the bit offset of every ``STRIDE``-th id."""
        sizes = self.lengths[ids]
        at = np.cumsum(sizes) - sizes
        out = np.zeros((int(sizes.sum()) + 7) // 8 + 4, np.uint8)
        if len(ids):
            shifted = self.codes[ids] << (32 - sizes - (at & 7)).astype(np.uint32)
            place = at >> 3
            first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
            joined, place = np.bitwise_or.reduceat(shifted, first), place[first]
            for k in range(4):
                out[place + k] |= (joined >> np.uint32(24 - 8 * k)).astype(np.uint8)
        return out, at[::STRIDE]

    def unpack(self, data: np.ndarray, offsets: np.ndarray, count: int) -> np.ndarray:
        """The ids again, all stretches side by side."""
        out = np.zeros((STRIDE, len(offsets)), np.uint32)
        wide = data.astype(np.uint32)
        wide = (wide[:-3] << 24) | (wide[1:-2] << 16) | (wide[2:-1] << 8) | wide[3:]
        at = offsets.astype(np.int64)
        for step in range(min(STRIDE, count)):
            if step == (count - 1) % STRIDE + 1 and len(at) > 1:  # the last stretch is shorter
                at = at[:-1]
            found = self.table[(wide[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - LONGEST_CODE)]
            out[step, :len(at)] = found
            at = at + self.lengths[found]
        return out.T.ravel()[:count]


@lru_cache(maxsize=2)
def _code(lengths: bytes) -> Code:
    return Code(np.frombuffer(lengths, np.uint8))


def _part_bounds(docs: DataFrame, key: str, parts: int) -> np.ndarray:
    """Keys that cut the documents into parts of about equal size."""
    at = [i / parts for i in range(1, parts)]
    found = docs.agg(F.percentile_approx(F.col(key).cast("long"), at or [0.5], max(10_000, 20 * parts)).alias("at")).first()["at"]
    return words.distinct(np.array(found if at and found else [], np.int64))


def _pieces(docs: DataFrame, key: str, text: str, bounds: np.ndarray, write: Callable[[int, int, list], pa.RecordBatch], schema: str) -> DataFrame:
    """Cut the documents into chunks with those of one part each, and write a batch for every (part, chunk, documents).

    Both uses of a chunk take the documents straight from here, so a task needs one Python worker only.
    """
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held = TaskContext.get().partitionId() << 32, {}
        for batch in parts:
            part = np.searchsorted(bounds, pa.compute.fill_null(batch.column(0), np.iinfo(np.int64).min).to_numpy(zero_copy_only=False), side="right")
            order = np.argsort(part, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                if len(own):
                    held.setdefault(int(part[own[0]]), []).append(batch.take(pa.array(own)))
            if sum(x.nbytes for y in held.values() for x in y) > 4 * chunks.CHUNK_BYTES:
                yield from out(chunk, held)
                chunk, held = chunk + len(held), {}
        yield from out(chunk, held)

    def out(chunk: int, held: dict) -> Iterator[pa.RecordBatch]:
        for i, part in enumerate(list(held)):
            yield write(part, chunk + i, held[part])
            held[part] = []

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(batches, schema)


def write_tokens(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text", tokenizer: str | None = None,
                 end_id: int = 0, part_bytes: int = chunks.CHUNK_BYTES) -> None:
    """Encode every text, end it with ``end_id``, and write all ids to a new folder in ascending order of key.

    Rows without a key come first; rows that share one lie in order of text. A
    null or empty text has the end id only. An empty table gives an empty folder
    of blocks. Columns other than key and text are not read. The input is read
    more than once and has to be a stored table.
    """
    spark, size = docs.sparkSession, chunks.text_size(docs, text)
    shift = bpe.block_shift(size)
    definition = bpe.shared_vocabulary(docs, tokenizer)
    bounds = _part_bounds(docs, key, 1 + size // part_bytes)

    def with_part(part: int, batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([part] * len(batch), pa.int64()), *batch.columns], ["part", *batch.schema.names])

    def send(part: int, chunk: int, own: list) -> pa.RecordBatch:
        return with_part(part, bpe.ChunkWords(pa.Table.from_batches(own).combine_chunks()).messages(chunk, shift))

    packed = _pieces(docs, key, text, bounds, lambda part, chunk, own: with_part(part, chunks._packed(chunk, own)), "part long, chunk long, blob binary")
    messages = _pieces(docs, key, text, bounds, send, "part long, " + bpe.MESSAGE)

    def encode_words(_: tuple, group: pa.Table) -> pa.Table:
        found, sent = bpe.table_words(group)
        sizes, flat = bpe.vocabulary(definition.value).encode(found)
        times = np.zeros(len(found), np.int64)
        for which, counts in zip(sent, group["counts"].to_pylist()):
            times[which] += chunks.expand(counts, np.uint32)
        totals = np.bincount(flat, weights=np.repeat(times, sizes)).astype(np.int64)
        out = bpe.answers(group, sizes, flat, sent)
        first = pa.array([chunks.squeeze(totals), *[None] * (len(out) - 1)], pa.binary())
        return out.add_column(0, "part", group["part"]).append_column("totals", first)

    found = stored(messages.groupBy("block")
                   .applyInArrow(encode_words, f"part long, {bpe.ANSWER}, totals binary"), "word-ids")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for blob in batch.column(0).to_pylist():
                more = chunks.expand(blob, np.int64)
                total, more = (np.pad(x, (0, max(len(total), len(more)) - len(x))) for x in (total, more))
                total = total + more
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": pa.array(ids), "count": pa.array(total[ids])})

    counts = (found.select("totals").where("totals is not null").mapInArrow(add_up, "id long, count long")
              .groupBy("id").agg(F.sum("count")).collect())  # one row for each id of the vocabulary
    total = np.zeros(max([end_id, *(r[0] for r in counts)]) + 1, np.int64)
    for i, n in counts:
        total[i] = n
    total[end_id] += docs.count()
    lengths = code_lengths(total).tobytes()

    def blocks(own: pa.Table, answers: pa.Table) -> pa.Table:
        tables, flats, at = [], [], [np.zeros(1, np.int64)]
        for chunk, blob in zip(own["chunk"].to_pylist(), own["blob"]):
            table = chunks.unpack(blob)
            ids, rows = bpe.ChunkWords(table).ids(answers.filter(pa.compute.equal(answers["chunk"], chunk)))
            tables.append(table)
            flats.append(np.insert(ids, rows[1:], end_id))
            at.append(rows[1:] + np.arange(1, len(rows)) + at[-1][-1])
        table, flat, at = pa.concat_tables(tables), np.concatenate(flats), np.concatenate(at)
        order = pa.compute.sort_indices(table, [("key", "ascending"), ("text", "ascending")], null_placement="at_start").to_numpy()
        starts, sizes = at[:-1][order], np.diff(at)[order]
        groups = np.split(np.arange(len(order)), np.flatnonzero(np.diff(np.cumsum(sizes) // BLOCK_IDS)) + 1)
        rows = []
        for i, docs_in in enumerate(groups):
            coded, offsets = _code(lengths).pack(flat[words.ranges(starts[docs_in], sizes[docs_in])])
            rows.append({"part": own["part"][0].as_py(), "block": i, "n_ids": int(sizes[docs_in].sum()), "keys": table["key"].take(pa.array(order[docs_in])).to_pylist(),
                         "sizes": sizes[docs_in].tolist(), "offsets": chunks.squeeze_sorted(offsets), "codes": coded.tobytes()})
        return pa.Table.from_pylist(rows, _BLOCK)

    (packed.groupBy("part").cogroup(found.drop("totals").groupBy("part")).applyInArrow(blocks, BLOCK)
     .write.option("compression", "none").parquet(f"{path}/blocks"))
    spark.createDataFrame([(bytearray(lengths),)], "lengths binary").coalesce(1).write.parquet(f"{path}/code")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of token blocks: ``key``, ``start`` (ids of all documents before), ``n_tokens``, ``ids`` (little-endian unsigned 32-bit)."""
    lengths = bytes(spark.read.parquet(f"{path}/code").first()["lengths"])
    blocks = spark.read.parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")
    starts = (blocks.select("part", "block", within.alias("within")).join(before, "part")
              .select("part", "block", (F.col("part_start") + F.col("within")).alias("start")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                start, n, keys, sizes, offsets, codes = (batch.column(name)[row] for name in ("start", "n_ids", "keys", "sizes", "offsets", "codes"))
                ids = _code(lengths).unpack(np.frombuffer(codes.as_buffer(), np.uint8), chunks.expand_sorted(offsets.as_buffer(), np.int64), n.as_py())
                sizes = sizes.values.to_numpy().astype(np.int64)
                ends = np.concatenate([[0], np.cumsum(sizes)])
                flat = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends * 4), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([keys.values, pa.array(ends[:-1] + start.as_py()), pa.array(sizes), flat.cast(pa.binary())],
                                                 ["key", "start", "n_tokens", "ids"])

    return blocks.join(starts, ["part", "block"]).mapInArrow(documents, "key long, start long, n_tokens long, ids binary")


_BLOCK = pa.schema([("part", pa.int64()), ("block", pa.int32()), ("n_ids", pa.int64()), ("keys", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())),
                    ("offsets", pa.binary()), ("codes", pa.binary())])
