"""Comma-separated files whose quoted fields hold line breaks, read in parallel.

A line break inside quotes does not end a record, so a file cannot be cut at any
line. Spark's reader therefore gives each such file to one task. Here the file is
read as plain lines, in as many splits as its size allows. The number of quotes
in the splits before tells whether a split begins inside a quoted field. Each
split then joins its own lines to records in one pass; only the pieces at its two
edges are put together with those of its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citelink.session import stored

PIECES = "file string, split long, piece long, record string"

#: Pieces of a split: the end of a record that began before it, whole records, and the beginning of one that goes on after it.
END, WHOLE, BEGINNING = 0, 1, 2


def _joined(lines: pa.Array, starts: np.ndarray) -> pa.Array:
    """Lines from each start to the next, with the line breaks between them."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(starts, len(lines)), pa.int32()), lines), "\n")


def _pieces_of(inside: set[tuple[str, int]], header: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, quoted, began, held = None, False, False, []

        def piece(kind: int, records: pa.Array) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([split[0]] * len(records)), pa.array([split[1]] * len(records), pa.int64()),
                                               pa.array([kind] * len(records), pa.int64()), records], ["file", "split", "piece", "record"])

        def rest() -> Iterator[pa.RecordBatch]:
            """What is left of a split: a record that goes on, or the last whole one."""
            if held:
                yield piece(END if not began else BEGINNING if quoted else WHOLE, _joined(pa.concat_arrays(held), np.zeros(1, np.int64)))

        for batch in batches:
            names, blocks = batch.column("file").to_pylist(), batch.column("split").to_numpy()
            edges = [i for i in range(len(names)) if not i or names[i] != names[i - 1] or blocks[i] != blocks[i - 1]]
            for at, to in zip(edges, [*edges[1:], len(names)]):
                lines = batch.column("value").slice(at, to - at)
                if (names[at], int(blocks[at])) != split:
                    yield from rest()
                    split = names[at], int(blocks[at])
                    quoted, held = split in inside, []
                    began = not quoted
                    if header and split[1] == 0:  # the first record holds the names of the columns
                        lines = lines.slice(1)
                odd = np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)) % 2 == 1
                open_before = np.append(quoted, odd ^ quoted)  # before each line, and after the last
                starts = np.flatnonzero(~open_before[:-1])
                if len(starts):
                    held.append(lines.slice(0, starts[0]))
                    if sum(map(len, held)):
                        yield piece(WHOLE if began else END, _joined(pa.concat_arrays(held), np.zeros(1, np.int64)))
                    began = True
                    if len(starts) > 1:
                        yield piece(WHOLE, _joined(lines.slice(starts[0], starts[-1] - starts[0]), starts[:-1] - starts[0]))
                    held = [lines.slice(starts[-1])]
                elif len(lines):
                    held.append(lines)
                quoted = bool(open_before[-1])
        yield from rest()
    return run


def read_records(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """(record): every record of comma-separated files as text, its own line breaks included.

    Records end at a line feed outside of quotes; a carriage return belongs to the text.
    ``header`` leaves out the first line of each file.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), "value")
    # one row for each split of a file
    quotes = lines.groupBy("file", "split").agg(F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    inside = {(r.file, r.split) for r in quotes.withColumn("before", F.sum("quotes").over(before)).where(F.col("before") % 2 == 1).collect()}
    pieces = lines.mapInArrow(_pieces_of(inside, header), PIECES)
    # at most two pieces of each split; each beginning opens a new record
    edges = pieces.where(F.col("piece") != WHOLE)
    order = Window.partitionBy("file").orderBy("split", "piece")
    stitched = (edges.withColumn("place", F.struct("split", "piece")).withColumn("number", F.sum((F.col("piece") == BEGINNING).cast("int")).over(order))
                .groupBy("file", "number").agg(F.array_sort(F.collect_list(F.struct("place", "record"))).alias("parts"))
                .select(F.array_join(F.transform("parts", lambda x: x["record"]), "\n").alias("record")))
    return pieces.where(F.col("piece") == WHOLE).select("record").unionByName(stitched)


def _fields(records: pa.Array, width: int) -> pa.Array:
    """Each record's fields, or a null if it has more or fewer than ``width`` or a quote where none belongs."""
    column = records.cast(pa.large_string())
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data, rows = np.frombuffer(data, np.uint8)[rows[0]:rows[-1]], rows - rows[0]
    quotes = np.append(False, np.cumsum(data == ord('"')) % 2 == 1)  # odd number of quotes before each byte, from the first record on
    commas = np.flatnonzero((data == ord(",")) & (quotes[:-1] == np.repeat(quotes[rows[:-1]], np.diff(rows))))
    counts = np.bincount(np.searchsorted(rows, commas, side="right") - 1, minlength=len(records)) + 1
    last = np.cumsum(counts) - 1
    ends = np.empty(len(commas) + len(records), np.int64)
    ends[np.delete(np.arange(len(ends)), last)] = commas
    ends[last] = rows[1:]
    starts = np.append(0, ends[:-1] + 1)[:len(ends)]
    starts[last - counts + 1] = rows[:-1]
    quoted = ends - starts >= 2
    quoted[quoted] = (data[starts[quoted]] == ord('"')) & (data[ends[quoted] - 1] == ord('"'))
    kept = np.ones(len(data), bool)
    kept[np.concatenate([commas, starts[quoted], ends[quoted] - 1])] = False
    texts = pa.Array.from_buffers(pa.large_string(), len(ends), [None, pa.py_buffer(np.append(0, np.cumsum(ends - starts - 2 * quoted))), pa.py_buffer(data[kept])])
    lone = pc.match_substring(pc.if_else(pa.array(quoted), pc.replace_substring(texts, '""', ""), texts), '"').to_numpy(zero_copy_only=False)
    texts = pc.if_else(pa.array(quoted), pc.replace_substring(texts, '""', '"'), pc.if_else(pc.equal(texts, ""), pa.scalar(None, pa.large_string()), texts))
    fits = (counts == width) & (np.add.reduceat(lone.astype(np.int64), last - counts + 1) == 0)
    chosen = texts.filter(pa.array(np.repeat(fits, counts))).cast(pa.string())
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(fits * width)), pa.int32()), chosen, mask=pa.array(~fits))


def parse_records(records: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Split records into rows of the schema, and a quarantine (record) of those that do not fit it.

    Fields may stand in double quotes, in which a quote is written twice. Nothing
    between two commas is a null, two quotes are an empty string. Empty records are skipped.
    The text is split once, into a stored table that both results read.
    """
    width = len(schema)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("fields", _fields(batch.column("record"), width))

    parsed = (records.where("record != ''").mapInArrow(split, "record string, fields array<string>")
              .withColumns({f.name: F.col("fields")[i].try_cast(f.dataType) for i, f in enumerate(schema)}))
    fits = F.col("fields").isNotNull()
    for i, field in enumerate(schema):
        fits &= F.col(field.name).isNotNull() | F.col("fields")[i].isNull()
    kept = stored(parsed.select(F.when(~fits, F.col("record")).alias("_unfit"), *schema.names), "records")
    return kept.where(F.col("_unfit").isNull()).select(*schema.names), kept.where(F.col("_unfit").isNotNull()).select(F.col("_unfit").alias("record"))
