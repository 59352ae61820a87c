"""Test items inside training documents.

The test items form an inverted index with BM25 weights, scaled so that an item
scores 1 against itself. Every passage of every document is a query. As in
block-max WAND, upper bounds come first. An entry is posted under its heaviest words
only: the others weigh too little together to reach the threshold, so no match is
missed and common words have hardly any postings. The largest weights in each block
of entries then drop most blocks, and only what is left is scored in full. Whatever
reaches the threshold is verified by the word sequences that the document shares
with the question and the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelink.llm import words

PASSAGE, STEP = 64, 32
ENTRY_WORDS = 48
#: Every stretch of so many words lies within one passage.
WITHIN_PASSAGE = PASSAGE - STEP + 1
BLOCK = 16
#: Postings that are worked on at once.
POSTINGS = 1 << 18
K1, B = 1.2, 0.75
SHINGLE = 5
#: Letters small, ASCII punctuation as spaces.
PLAIN = np.where(np.isin(np.arange(256), [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]), 32, words.LOWER).astype(np.uint8)


def _hashed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, rows = words.text_bytes(column)
    data = PLAIN[data]
    starts, ends, word_rows = words.word_spans(data, rows)
    return words.span_hashes(data, starts, ends), word_rows


def _shingles(text: str) -> tuple[int, np.ndarray]:
    """Length and hashes of the distinct word sequences of a text; a short text is one sequence."""
    hashed = _hashed(pa.array([text]))[0]
    size = max(1, min(SHINGLE, len(hashed)))
    return size, words.distinct(words.window_hashes(hashed, size))


def _sums(row: np.ndarray, column: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add up values by (row, column)."""
    keys = (row << 32) + column
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)) if len(order) else order
    return keys[order][first] >> 32, keys[order][first] & 0xFFFFFFFF, np.add.reduceat(values[order], first) if len(first) else values


def _starts(sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, np.diff(sorted_values) != 0)) if len(sorted_values) else np.zeros(0, np.int64)


class ItemIndex:
    """Postings of benchmark texts.

    A long item has an entry for each stretch of words; an entry has to score
    ``threshold``. A question has one more entry of its own, all of whose words
    must be in the passage, since it counts only in full.
    """

    def __init__(self, ids: list[int], texts: list[str], threshold: float):
        self.ids, self.parts = ids, []
        entries, item, questions = [], [], []
        for i, text in enumerate(texts):
            body = text.rstrip(" .?!\n\t")
            cut = max(body.rfind(x) for x in (".", "?", "!", "\n")) + 1  # the answer is the last sentence
            hashed = _hashed(pa.array([text]))[0]
            self.parts.append([_shingles(x) for x in (text[:cut] or text, text[cut:], text)])
            pieces = np.array_split(hashed, -(-len(hashed) // ENTRY_WORDS)) if len(hashed) else []
            entries += pieces
            item += [i] * len(pieces)
            question = _hashed(pa.array([text[:cut]]))[0]
            if SHINGLE <= len(question) < len(hashed):
                questions.append((i, question[:WITHIN_PASSAGE]))
        whole = len(entries)  # only these count for the weights, since questions repeat their words
        self.item = np.array(item + [i for i, _ in questions], np.int64)
        entries += [x for _, x in questions]
        self.need = np.where(np.arange(len(entries)) < whole, threshold, 1.0) - 1e-6
        counts = [np.unique(x, return_counts=True) for x in entries]
        flat = np.concatenate([np.zeros(0, np.uint64), *(x[0] for x in counts)])
        times = np.concatenate([np.zeros(0), *(x[1] for x in counts)])
        entry = np.repeat(np.arange(len(entries)), [len(x[0]) for x in counts])
        self.terms, term = np.unique(flat, return_inverse=True)
        documents = np.bincount(term[entry < whole], minlength=len(self.terms))
        lengths = np.array([len(x) for x in entries], float)
        rarity = np.log(1 + (whole - documents + 0.5) / (documents + 0.5))
        weights = rarity[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[entry] / max(lengths[:whole].mean(), 1) if len(entries) else 1))
        weights = weights / np.bincount(entry, weights=weights, minlength=len(entries))[entry]
        # by entry: all words with their weights, heaviest first
        order = np.lexsort((-weights, entry))
        self.entry_term, self.entry_weight = term[order], weights[order]
        self.entry_starts = np.searchsorted(entry[order], np.arange(len(entries) + 1))
        before = np.cumsum(self.entry_weight) - self.entry_weight
        before -= before[self.entry_starts[:-1]][entry] if len(entry) else 0
        heavy = 1 - before >= self.need[entry]  # this word and the lighter ones could reach the threshold
        self.rest = 1 - np.bincount(entry[heavy], weights=self.entry_weight[heavy], minlength=len(entries))
        # by word: the entries in which it is one of the heavy ones
        term, entry, weights = self.entry_term[heavy], entry[heavy], self.entry_weight[heavy]
        order = np.lexsort((entry, term))
        term, self.entry, self.weight = term[order], entry[order], weights[order]
        self.starts = np.searchsorted(term, np.arange(len(self.terms) + 2))
        block = _starts(term * (len(entries) + 1) + self.entry // BLOCK)
        self.block, self.block_max = self.entry[block] // BLOCK, np.maximum.reduceat(self.weight, block) if len(block) else np.zeros(0)
        self.block_starts = np.searchsorted(term[block], np.arange(len(self.terms) + 2))
        edges = np.arange(0, len(entries), BLOCK)
        self.block_lack = np.minimum.reduceat(self.need - self.rest, edges) if len(edges) else np.zeros(0)

    def _candidates(self, passage: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages and entries whose heavy words in common leave the threshold in reach; first by block, then by entry."""
        counts = np.diff(self.block_starts)[found]
        at = words.ranges(self.block_starts[found], counts)
        row, block, most = _sums(np.repeat(passage, counts), self.block[at], self.block_max[at])
        reached = most >= self.block_lack[block]
        open_blocks = (row[reached] << 32) + block[reached]
        counts = np.diff(self.starts)[found]
        at = words.ranges(self.starts[found], counts)
        row, entry = np.repeat(passage, counts), self.entry[at]
        kept = np.isin((row << 32) + entry // BLOCK, open_blocks)
        row, entry, score = _sums(row[kept], entry[kept], self.weight[at][kept])
        reached = score >= (self.need - self.rest)[entry]
        return row[reached], entry[reached]

    def search(self, hashed: np.ndarray, word_rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Document, item and score of every passage and entry that reach the threshold."""
        if not len(self.terms) or not len(hashed):
            return
        term = np.searchsorted(self.terms, hashed)
        term[term == len(self.terms)] = 0
        term[self.terms[term] != hashed] = len(self.terms)
        sizes = np.diff(word_rows)
        passages = np.where(sizes > 0, np.maximum(0, -(-(sizes - PASSAGE) // STEP)) + 1, 0)
        document = np.repeat(np.arange(len(sizes)), passages)
        starts = words.ranges(np.zeros(len(sizes), np.int64), passages) * STEP + word_rows[document]
        ends = np.minimum(starts + PASSAGE, word_rows[document + 1])
        postings = np.concatenate([[0], np.cumsum(np.diff(self.starts)[term])])
        likely = np.flatnonzero(postings[ends] > postings[starts])
        load = np.cumsum((postings[ends] - postings[starts])[likely] + PASSAGE)
        for group in np.split(likely, np.searchsorted(load, np.arange(POSTINGS, load[-1], POSTINGS))) if len(likely) else []:
            passage = np.repeat(group, (ends - starts)[group])
            found = term[words.ranges(starts[group], (ends - starts)[group])]
            known = words.distinct((passage[found < len(self.terms)] << 32) + found[found < len(self.terms)])
            row, entry = self._candidates(known >> 32, known & 0xFFFFFFFF)
            for at in range(0, len(row), POSTINGS // ENTRY_WORDS):
                some, own = row[at:at + POSTINGS // ENTRY_WORDS], entry[at:at + POSTINGS // ENTRY_WORDS]
                counts = np.diff(self.entry_starts)[own]
                places = words.ranges(self.entry_starts[own], counts)
                asked = (np.repeat(some, counts) << 32) + self.entry_term[places]
                there = known[np.minimum(np.searchsorted(known, asked), len(known) - 1)] == asked
                score = np.bincount(np.repeat(np.arange(len(own)), counts), weights=self.entry_weight[places] * there, minlength=len(own))
                kept = score >= self.need[own]
                yield document[some[kept]], self.item[own[kept]], score[kept]


def find_test_items(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text",
                    threshold: float = 0.5, overlap: float = 0.5, index_bytes: int = 32 << 20) -> DataFrame:
    """Pairs of documents and the test items that they contain.

    Returns the document's key, the item's id, ``score`` (best passage, 1: all
    words of the item or its question), and the shares of word sequences of the question, the
    answer (the last sentence) and the whole item that occur in the document. A
    pair needs a score of ``threshold``, and a whole share of ``overlap`` or the full
    question, if that has as many words as a sequence. Null and
    empty texts and items match nothing. Repeated rows give repeated pairs.

    The index goes to every task, so it holds ``index_bytes`` of item text at most;
    a larger benchmark is split, and the documents are read once for each part.
    """
    items = benchmark.select(F.col(item).cast("long").alias("item"), F.col(item_text).alias("text")).where("item is not null and text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text")).alias("size")).first()["size"] or 0
    parts = 1 + size // index_bytes
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    found = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).orderBy("item", "text").collect()  # at most about index_bytes
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([r["item"] for r in own], [r["text"] for r in own], threshold))
        more = rows.mapInArrow(_search(index, overlap), "key long, item long, score double, question_overlap double, answer_overlap double, item_overlap double")
        found = more if found is None else found.unionByName(more)
    return found.withColumnsRenamed({"key": key, "item": item})


def _search(index, overlap: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, rows = 0, []
            for texts in words.slices(batch.column(1), 1 << 20):
                hashed, word_rows = _hashed(texts)
                best: dict[tuple[int, int], float] = {}
                for found in index.value.search(hashed, word_rows):
                    for document, item, score in zip(*(x.tolist() for x in found)):
                        best[document, item] = max(score, best.get((document, item), 0))
                for (document, item), score in best.items():
                    own = hashed[word_rows[document]:word_rows[document + 1]]
                    shares = [float(np.isin(part, words.window_hashes(own, size)).mean()) if len(part) else 0.0
                              for size, part in index.value.parts[item]]
                    if shares[2] >= overlap or (shares[0] == 1 and index.value.parts[item][0][0] == SHINGLE):
                        rows.append((before + document, index.value.ids[item], score, *shares))
                before += len(texts)
            at, *columns = zip(*rows) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at, pa.int64())), pa.array(columns[0], pa.int64()), *(pa.array(x, pa.float64()) for x in columns[1:])],
                                             ["key", "item", "score", "question_overlap", "answer_overlap", "item_overlap"])
    return search
