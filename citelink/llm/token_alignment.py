"""Alignment of the tokens that two vocabularies make of the same texts.

A byte-level BPE vocabulary (A) and a sentence-piece vocabulary (B) cut each text
into tokens that cover all of its bytes. An as-of merge of the token starts finds,
for each token, the token of the other side that covers its first byte; both
directions together give all overlaps. Ends that both sides share close a group.
Texts are encoded in stretches of bounded size. Each stretch lists its distinct
linked id pairs once, and gets the counts of the whole corpus back for them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from citelink.llm import bpe, chunks, words

STRETCH_BYTES = 2 << 20

#: Bits that a pair leaves for the id of B.
B_BITS = 32

ALIGNED = ("key long, stretch long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "links binary, pairs array<long>, counts array<long>")


class Pieces:
    """The bytes and the decimal numbers of a vocabulary's ids."""

    def __init__(self, pieces: list[bytes]):
        self.sizes = np.array([len(x) for x in pieces], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.names = {end: np.array([f"{i}{end}" for i in range(len(pieces))], object) for end in ",|;"}

    def spell(self, counts: np.ndarray, ids: np.ndarray, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """For each word, whether its ids spell exactly its bytes."""
        ends = np.concatenate([[0], np.cumsum(self.sizes[ids])])[np.concatenate([[0], np.cumsum(counts)])]
        right = np.diff(ends) == np.diff(rows)
        lengths = np.diff(rows)[right]
        spelled = self.bytes[words.ranges(self.starts[ids], self.sizes[ids])]
        wrong = spelled[words.ranges(ends[:-1][right], lengths)] != data[words.ranges(rows[:-1][right], lengths)]
        totals, at = np.concatenate([[0], np.cumsum(wrong)]), np.concatenate([[0], np.cumsum(lengths)])
        right[right] = totals[at[1:]] == totals[at[:-1]]
        return right


class ByteLevel:
    """Vocabulary A. The strings of special tokens count as plain text."""

    def __init__(self, definition: str):
        self.vocabulary = bpe.Vocabulary(definition)
        self.vocabulary.tokenizer.encode_special_tokens = True
        at = np.append(self.vocabulary.starts, len(self.vocabulary.bytes))
        self.pieces = Pieces([self.vocabulary.bytes[a:b].tobytes() for a, b in zip(at, at[1:])])

    def encode(self, found: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sizes, ids = self.vocabulary.encode(found)
        return sizes, ids.astype(np.int64)


class SentencePieces:
    """Vocabulary B, which puts a space before each text by itself."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(len(self.model))]
        self.pieces = Pieces([bytes([int(x[3:5], 16)]) if self.model.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)])
        if any("▁" in x.lstrip("▁") for x in names):
            raise ValueError("tokens of the sentence-piece vocabulary must not go on after a later space")

    def encode(self, found: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts = self.model.encode(pc.utf8_slice_codeunits(found, 1).to_pylist(), num_threads=1)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        return sizes, np.fromiter((i for part in parts for i in part), np.int64, int(sizes.sum()))


@lru_cache(maxsize=2)
def _vocabularies(definition: str, model: bytes) -> tuple[ByteLevel, SentencePieces]:
    return ByteLevel(definition), SentencePieces(model)


def _cut_words(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start bytes of all words, and the n + 1 offsets of each text's words.

    A word begins at a single space before a letter or sign that no token of
    either side has in its middle; texts begin with a space, too.
    """
    cut = np.zeros(len(data), bool)
    cut[1:-1] = (data[1:-1] == 32) & (data[:-2] != 32) & bpe.STARTS_WORD[data[2:]]
    cut[rows[rows < len(data)]] = True
    starts = np.flatnonzero(cut)
    return starts, np.searchsorted(starts, rows)


def _covering(tokens: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
    """For each token, the index of the other side's token that covers its first byte."""
    return pd.merge_asof(tokens[["start"]], others[["start", "token"]], on="start")["token"].to_numpy()


def _align(stretch: int, keys: pa.Array, texts: pa.Array, a: ByteLevel, b: SentencePieces) -> pa.RecordBatch:
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
    data, rows = words.text_bytes(texts)
    starts, word_rows = _cut_words(data, rows)
    distinct = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()
    found, which = distinct.dictionary, distinct.indices.to_numpy()
    sides, right = [], np.ones(len(found), bool)
    for side in (a, b):
        counts, ids = side.encode(found)
        right &= side.pieces.spell(counts, ids, *words.text_bytes(found))
        sides.append((counts, ids))
    # a text with a word that either side spells otherwise has no tokens
    wrong = np.concatenate([[0], np.cumsum(~right[which])])[word_rows]
    whole = np.diff(wrong) == 0
    which = which[np.repeat(whole, np.diff(word_rows))]
    lengths = np.where(whole, np.diff(rows), 0)
    # Texts follow one another without gaps, so a start byte also tells the document,
    # and each text's first token starts where the text does, on both sides.
    ends_of_texts = np.cumsum(lengths)
    tokens = []
    for (counts, ids), side in zip(sides, (a, b)):
        own = ids[words.ranges((np.cumsum(counts) - counts)[which], counts[which])]
        size = side.pieces.sizes[own]
        tokens.append(pd.DataFrame({"start": np.cumsum(size) - size, "token": np.arange(len(own)), "id": own}))
    at, bt = tokens
    b_of_a, a_of_b = _covering(at, bt), _covering(bt, at)
    shared = at["start"].to_numpy()[a_of_b] == bt["start"].to_numpy()
    a_ids, b_ids = at["id"].to_numpy(), bt["id"].to_numpy()
    links = np.concatenate([a_ids << B_BITS | b_ids[b_of_a], (a_ids[a_of_b] << B_BITS | b_ids)[~shared]])
    link_at = np.concatenate([at["start"].to_numpy(), bt["start"].to_numpy()[~shared]])
    row_of_link = np.searchsorted(ends_of_texts, link_at, side="right")
    pairs, index, counts = np.unique(links, return_inverse=True, return_counts=True)
    index = (np.sort(row_of_link << 32 | index) & 0xFFFFFFFF).astype(np.uint32)
    n_links = np.bincount(row_of_link, minlength=len(rows) - 1)
    text_bounds = np.concatenate([[0], ends_of_texts])
    a_rows, b_rows = (np.searchsorted(x["start"].to_numpy(), text_bounds) for x in tokens)
    group_starts = bt["start"].to_numpy()[shared]
    groups = np.diff(np.searchsorted(group_starts, text_bounds))
    link_rows = np.concatenate([[0], np.cumsum(n_links)])
    first = np.arange(len(rows) - 1) == 0
    lists = [pa.array([x if y else None for y in first], pa.list_(pa.int64())) for x in (pairs, counts)]
    return pa.RecordBatch.from_arrays(
        [keys.cast(pa.int64()), pa.array(np.full(len(keys), stretch)), pa.array(np.diff(a_rows)), pa.array(np.diff(b_rows)), pa.array(groups), pa.array(n_links),
         pa.array(_write_groups(at, bt, group_starts, a, b, a_rows + b_rows), pa.string()),
         pa.array([chunks.squeeze_sorted(index[x:y]) for x, y in zip(link_rows, link_rows[1:])], pa.binary()), *lists],
        ["key", "stretch", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "pairs", "counts"])


def _write_groups(at: pd.DataFrame, bt: pd.DataFrame, group_starts: np.ndarray, a: ByteLevel, b: SentencePieces, rows: np.ndarray) -> list[str]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
    parts, places = [], []
    for tokens, others, side, end in ((at, bt, a, "|"), (bt, at, b, ";")):
        ids, start = tokens["id"].to_numpy(), tokens["start"].to_numpy()
        group = np.searchsorted(group_starts, start, side="right")
        last = np.append(group[1:] != group[:-1], True)[:len(group)]
        parts.append(np.where(last, side.pieces.names[end][ids], side.pieces.names[","][ids]))
        # all A tokens up to the end of the group go before its B tokens, all B tokens of earlier groups before its A tokens
        other = others["start"].to_numpy()
        edges = np.append(group_starts, np.iinfo(np.int64).max)
        places.append(np.arange(len(ids)) + np.searchsorted(other, edges[group if end == ";" else group - 1]))
    mixed = np.empty(len(at) + len(bt), object)
    for part, place in zip(parts, places):
        mixed[place] = part
    return ["".join(mixed[x:y])[:-1] for x, y in zip(rows, rows[1:])]


def align(docs: DataFrame, key: str = "doc_id", text: str = "text", byte_level: str | None = None, sentence_pieces: str | None = None) -> DataFrame:
    """Cut every text into tokens of both vocabularies and align them.

    Returns one row per input row: the key as ``key``, the numbers of tokens
    (``n_a``, ``n_b``), of groups and of links, that is overlapping tokens, and
    ``groups``, the ids of both sides as ``a1,a2|b1;a3|b2,b3``. The other columns
    are for ``count_links``. A null or empty text, and one that a vocabulary cannot
    spell byte for byte, has no tokens: its numbers are 0 and ``groups`` is empty.
    Repeated rows and null keys stay; columns other than key and text are not
    read. The two paths name a tokenizers file and a sentence-piece model.
    """
    definition = bpe.shared_vocabulary(docs, byte_level)
    with open(sentence_pieces or bpe.tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides, stretch = _vocabularies(definition.value, model.value), TaskContext.get().partitionId() << 32
        for part in parts:
            at = 0
            for texts in words.slices(part.column(1), STRETCH_BYTES):
                yield _align(stretch, part.column(0).slice(at, len(texts)), texts, *sides)
                at, stretch = at + len(texts), stretch + 1

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(batches, ALIGNED)


def count_links(aligned: DataFrame) -> DataFrame:
    """Compare each document's links with those of all documents.

    An id pair's count says how many links of the corpus join the two ids. Adds
    ``count_sum``, the sum of the counts over the document's links, and ``n_best``,
    the number of links whose count is the highest that their B id has (ties
    count). Reads ``aligned`` more than once, so store it first. Columns other than
    those for this function are kept.
    """
    kept = [x for x in aligned.columns if x not in ("stretch", "links", "pairs", "counts")]
    pairs = (aligned.where(F.col("pairs").isNotNull()).select("stretch", F.explode(F.arrays_zip("pairs", "counts")).alias("x"))
             .select("stretch", F.col("x.pairs").alias("pair"), F.col("x.counts").alias("n")))
    totals = pairs.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.col("pair").bitwiseAND((1 << B_BITS) - 1))
    # one row for each id of a vocabulary
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    known = totals.join(F.broadcast(highest), "b").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    answers = pairs.select(F.col("stretch").alias("asked_by"), "pair").join(known, "pair")

    def look_up(rows: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("pair")
        total, best = found["total"].to_numpy(), found["best"].to_numpy()
        links = [chunks.expand_sorted(x, np.uint32) for x in rows["links"].to_pylist()]
        return (rows.select(kept).append_column("n_best", pa.array([int(best[x].sum()) for x in links], pa.int64()))
                .append_column("count_sum", pa.array([int(total[x].sum()) for x in links], pa.int64())))

    schema = aligned.select(*kept, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")).schema
    return aligned.drop("pairs", "counts").groupBy("stretch").cogroup(answers.groupBy("asked_by")).applyInArrow(look_up, schema)
