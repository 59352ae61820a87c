"""Texts packed into chunks, and messages between chunks and hash blocks.

Some operators need to know, for every word or window of a text, whether the
same one occurs elsewhere. Sending each as a row costs many times the size of
the input. Instead, documents are packed into chunks of a few MB. A chunk sends
each block of the hash space one message with its sorted distinct values, and
the block answers the chunk with one value or bit for each of them, in order.
Each message carries a value once, however often a chunk repeats it, so that a
value on every row of the corpus weighs no more in a block than there are chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 8 << 20


def text_size(docs: DataFrame, text: str = "text") -> int:
    """Bytes of text in the whole table; sizes of hash tables follow from it."""
    return docs.agg(F.sum(F.octet_length(text)).alias("size")).first()["size"] or 0


def pack(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = CHUNK_BYTES) -> DataFrame:
    """(chunk, blob): keys and texts in compressed groups of about ``size`` bytes of text."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held, weight = TaskContext.get().partitionId() << 32, [], 0
        for part in parts:
            bytes_to = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(part.column(1)), 0).to_numpy(zero_copy_only=False))
            at = 0
            while at < part.num_rows:
                done = bytes_to[at - 1] if at else 0
                to = max(at + 1, int(np.searchsorted(bytes_to, done + size - weight, side="right")))
                held.append(part.slice(at, to - at))
                weight += int(bytes_to[to - 1] - done)
                at = to
                if weight >= size or at < part.num_rows:
                    yield _packed(chunk, held)
                    chunk, held, weight = chunk + 1, [], 0
        if held:
            yield _packed(chunk, held)

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(batches, "chunk long, blob binary")


def _packed(chunk: int, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(parts).combine_chunks()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as out:
        out.write_table(table)
    return pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["chunk", "blob"])


def unpack(blob: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(blob.as_buffer()).read_all()


def each_chunk(function: Callable[[int, pa.Table], Iterator[pa.RecordBatch]]) -> Callable:
    """For ``mapInArrow`` over packed rows: the function gets one chunk at a time."""
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for chunk, blob in zip(part.column("chunk").to_pylist(), part.column("blob")):
                yield from function(chunk, unpack(blob))
    return run


def squeeze(values: np.ndarray) -> bytes:
    """Compress numbers byte plane by byte plane; high planes of small or sorted numbers all but vanish."""
    planes = np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def expand(blob: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def squeeze_sorted(values: np.ndarray) -> bytes:
    return squeeze(np.diff(values, prepend=values.dtype.type(0)))


def expand_sorted(blob: bytes, kind: type) -> np.ndarray:
    return np.cumsum(expand(blob, kind), dtype=kind)


def bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def flags(blob: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(blob, np.uint8), count=count).astype(bool)


def block_bounds(values: np.ndarray, shift: int) -> tuple[np.ndarray, np.ndarray]:
    """The blocks (value >> shift) that sorted values fall in, and the n + 1 bounds of each one's values."""
    blocks = values >> values.dtype.type(shift)
    at = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1])) if len(values) else np.zeros(0, np.int64)
    return blocks[at], np.append(at, len(values))
