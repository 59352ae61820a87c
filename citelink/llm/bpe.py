"""Byte-pair encoding and decoding through a table of distinct words.

Texts fall into words at spaces that no token crosses. Each chunk of documents
sends its distinct words to the blocks of one global word table, in which each
distinct word of the corpus is encoded once. The ids return to the chunk and are
joined back to the positions of the words. Decoding joins ids with their pieces.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from citelink.llm import chunks, words

#: A token starts anew at a space before one of these bytes: printable ASCII, or the
#: first byte of the letters U+00C0 to U+00FF. None of them is white space.
STARTS_WORD = np.zeros(256, bool)
STARTS_WORD[0x21:0x7F] = True
STARTS_WORD[0xC3] = True

#: How byte-level vocabularies split a text into pre-tokens.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

WORDS_PER_BLOCK = 1 << 20


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as they are and the others as letters from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """A byte-level BPE vocabulary: encodes words, and has the bytes of each id."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        letters = _byte_letters()
        special = {x["id"]: x["content"].encode() for x in model["added_tokens"]}
        pieces = {i: bytes(letters[c] for c in piece) for piece, i in model["model"]["vocab"].items() if i not in special}
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        merged = [x if isinstance(x, str) else "".join(x) for x in model["model"]["merges"]]
        ranks = [model["model"]["vocab"][x.replace(" ", "")] for x in merged]
        #: Ids that ascend with the merges are ranks as well, which allows a faster encoder for common letters.
        self.fast = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks={b: i for i, b in pieces.items()},
                                      special_tokens={}) if ranks == sorted(ranks) else None
        pieces |= special
        self.sizes = np.array([len(pieces.get(i, b"")) for i in range(max(pieces) + 1)])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(pieces.get(i, b"") for i in range(len(self.sizes))), np.uint8)

    def encode(self, found: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each word has, and the ids of all words.

        Most words start with a space and have letters up to U+00FF. They can follow
        one another in one text without changing each other's ids. All others,
        such as the first words of texts, go to the general tokenizer one by one.
        """
        data, rows = words.text_bytes(found.cast(pa.large_string()))
        odd = data > 0xC3
        odd[:-1] |= (data[:-1] == ord("<")) & (data[1:] == ord("|"))
        odds = np.concatenate([[0], np.cumsum(odd)])
        plain = (np.diff(odds[rows]) == 0) & (data[rows[:-1]] == 32) & (self.fast is not None)
        lengths, sizes = np.diff(rows), np.zeros(len(found), np.int64)
        parts = []
        for at in range(0, len(found), 1 << 15):
            here = at + np.flatnonzero(plain[at:at + (1 << 15)])
            if len(here):
                joined = data[words.ranges(rows[here], lengths[here])]
                ids = np.array(self.fast.encode_ordinary(str(joined.data, "utf-8")), np.uint32)
                ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(lengths[here]), side="left") + 1
                sizes[here] = np.diff(ends, prepend=0)
                parts.append(ids)
        rare = np.flatnonzero(~plain)
        general = [x.ids for x in self.tokenizer.encode_batch(found.take(pa.array(rare)).cast(pa.string()).to_pylist(), add_special_tokens=False)]
        sizes[rare] = [len(x) for x in general]
        starts, flat = np.cumsum(sizes) - sizes, np.zeros(int(sizes.sum()), np.uint32)
        for which, ids in ((plain, parts), (~plain, general)):
            if len(ids):
                flat[words.ranges(starts[which], sizes[which])] = np.concatenate(ids)
        return sizes, flat

    def decode(self, ids: np.ndarray, rows: np.ndarray) -> pa.Array:
        """The text of each row of ids; bytes that are no UTF-8 become replacement characters."""
        sizes = self.sizes[ids]
        data = self.bytes[words.ranges(self.starts[ids], sizes)]
        ends = np.concatenate([[0], np.cumsum(sizes)])[rows]
        try:
            for a, b in zip(ends, ends[1:]):
                str(data[a:b].data, "utf-8")
        except UnicodeDecodeError:
            return pa.array([str(data[a:b].data, "utf-8", "replace") for a, b in zip(ends, ends[1:])], pa.string())
        return words.text_column(data, ends).cast(pa.string())


def release_memory() -> None:
    """Give back what Arrow keeps of earlier tables: a worker stays for later tasks, also while others need the memory."""
    pa.default_memory_pool().release_unused()


@lru_cache(maxsize=2)
def vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def shared_vocabulary(docs: DataFrame, path: str | None):
    """Read the vocabulary file here and send it to the tasks, which need not see the file. It is a few MB."""
    with open(path or tokenizer_file(), encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


class ChunkWords:
    """One chunk's words and its distinct ones, in order of hash."""

    def __init__(self, table: pa.Table):
        self.keys = table["key"]
        self.data, self.rows = words.text_bytes(table["text"])
        cut = np.zeros(len(self.data), bool)
        cut[:-1] = (self.data[:-1] == 32) & STARTS_WORD[self.data[1:]]
        cut[self.rows[self.rows < len(self.data)]] = True
        self.starts = np.flatnonzero(cut)
        self.ends = np.append(self.starts[1:], len(self.data))[:len(self.starts)]
        self.word_rows = np.searchsorted(self.starts, self.rows)
        self.hashes, self.first, self.inverse, self.counts = np.unique(
            words.span_hashes(self.data, self.starts, self.ends), return_index=True, return_inverse=True, return_counts=True)

    def messages(self, chunk: int, shift: int) -> pa.RecordBatch:
        """To each block of the word table: the chunk's distinct words of that block and their counts."""
        blocks, bounds = chunks.block_bounds(self.hashes, shift)
        starts, sizes = self.starts[self.first], (self.ends - self.starts)[self.first]
        data = self.data[words.ranges(starts, sizes)]
        at = np.concatenate([[0], np.cumsum(sizes)])
        spans = list(zip(bounds, bounds[1:]))
        return pa.RecordBatch.from_pydict({
            "block": pa.array(blocks.astype(np.int64)), "chunk": pa.array([chunk] * len(blocks), pa.int64()),
            "words": pa.array([chunks.squeeze(data[at[a]:at[b]]) for a, b in spans], pa.binary()),
            "sizes": pa.array([chunks.squeeze(sizes[a:b].astype(np.uint32)) for a, b in spans], pa.binary()),
            "counts": pa.array([chunks.squeeze(self.counts[a:b].astype(np.uint32)) for a, b in spans], pa.binary())})

    def ids(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the chunk and the n + 1 offsets of each document's ids."""
        answers = answers.sort_by("hash_block")
        sizes = np.concatenate([np.zeros(0, np.uint32), *(chunks.expand(x, np.uint32) for x in answers["sizes"].to_pylist())]).astype(np.int64)
        ids = np.concatenate([np.zeros(0, np.uint32), *(chunks.expand(x, np.uint32) for x in answers["ids"].to_pylist())])
        if len(sizes) != len(self.hashes):
            raise RuntimeError("the documents changed between two reads; store them first")
        counts = sizes[self.inverse]
        flat = ids[words.ranges((np.cumsum(sizes) - sizes)[self.inverse], counts)]
        return flat, np.concatenate([[0], np.cumsum(counts)])[self.word_rows]


MESSAGE = "block long, chunk long, words binary, sizes binary, counts binary"
ANSWER = "chunk long, hash_block long, sizes binary, ids binary"


def block_shift(size: int) -> int:
    """How far to shift a hash for its block, given the bytes of all texts."""
    return 64 - max(1, (size // (8 * WORDS_PER_BLOCK)).bit_length())


def table_words(group: pa.Table) -> tuple[pa.Array, list[np.ndarray]]:
    """The distinct words that a block of the word table received, and for each message the indexes of its words."""
    sent = []
    for blob, sizes in zip(group["words"].to_pylist(), group["sizes"].to_pylist()):
        ends = np.concatenate([[0], np.cumsum(chunks.expand(sizes, np.uint32), dtype=np.int64)])
        sent.append(pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(chunks.expand(blob, np.uint8))]))
    table = pa.chunked_array(sent).combine_chunks().dictionary_encode()
    return table.dictionary, np.split(table.indices.to_numpy(), np.cumsum([len(x) for x in sent])[:-1])


def answers(group: pa.Table, sizes: np.ndarray, flat: np.ndarray, sent: list[np.ndarray]) -> pa.Table:
    """Return to each chunk the ids of its words, in the order in which it sent them."""
    starts = np.cumsum(sizes) - sizes
    return pa.table({"chunk": group["chunk"], "hash_block": group["block"],
                     "sizes": pa.array([chunks.squeeze(sizes[x].astype(np.uint32)) for x in sent], pa.binary()),
                     "ids": pa.array([chunks.squeeze(flat[words.ranges(starts[x], sizes[x])]) for x in sent], pa.binary())})


def encode(docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Encode every text with a byte-level BPE vocabulary; special tokens are recognised, none is added.

    Returns one row per input row: the key and ``ids``, little-endian unsigned
    32-bit integers. A null or empty text has no ids. Columns other than key and
    text are not read. ``tokenizer`` is the path of a tokenizers file. The input
    is read twice and has to be a stored table, whose rows keep their places.
    """
    shift = block_shift(chunks.text_size(docs, text))
    definition = shared_vocabulary(docs, tokenizer)
    packed = chunks.pack(docs, key, text)

    def send(chunk: int, table: pa.Table) -> Iterator[pa.RecordBatch]:
        yield ChunkWords(table).messages(chunk, shift)

    def encode_words(_: tuple, group: pa.Table) -> pa.Table:
        release_memory()
        found, sent = table_words(group)
        return answers(group, *vocabulary(definition.value).encode(found), sent)

    def place(packed_rows: pa.Table, found: pa.Table) -> pa.Table:
        out = [pa.table([pa.array([], pa.int64()), pa.array([], pa.binary())], ["key", "ids"])]
        for blob in packed_rows["blob"]:
            chunk = ChunkWords(chunks.unpack(blob))
            ids, rows = chunk.ids(found)
            column = pa.Array.from_buffers(pa.large_binary(), len(rows) - 1, [None, pa.py_buffer(rows * 4), pa.py_buffer(ids.astype("<u4"))])
            out.append(pa.table([chunk.keys, column.cast(pa.binary())], ["key", "ids"]))
        release_memory()
        return pa.concat_tables(out)

    encoded = packed.mapInArrow(chunks.each_chunk(send), MESSAGE).groupBy("block").applyInArrow(encode_words, ANSWER)
    return (packed.groupBy("chunk").cogroup(encoded.groupBy("chunk")).applyInArrow(place, "key long, ids binary")
            .withColumnRenamed("key", key))


def decode(encoded: DataFrame, ids: str = "ids", tokenizer: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of the ids, to all columns of the table; null ids give an empty text."""
    definition = shared_vocabulary(encoded, tokenizer)

    def pieces(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            column = pa.compute.fill_null(part.column(ids), b"").cast(pa.large_binary())
            _, offsets, data = column.buffers()
            rows = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] // 4
            flat = np.frombuffer(data, "<u4") if data is not None else np.zeros(0, np.uint32)
            for a in range(0, len(column), 500):
                own = rows[a:a + 501]
                texts = vocabulary(definition.value).decode(flat[own[0]:own[-1]], own - own[0])
                yield pa.RecordBatch.from_arrays([*(x.slice(a, 500) for x in part.columns), texts], [*part.schema.names, "decoded"])
                del texts
            del part, column, data, flat
            release_memory()

    kept = encoded.drop("decoded")
    return kept.mapInArrow(pieces, StructType([*kept.schema.fields, StructField("decoded", StringType())]))
