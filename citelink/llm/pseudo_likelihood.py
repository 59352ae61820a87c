"""Scores of documents by a masked language model.

A small network predicts each word from the two words on either side. Tasks train
it on masked words of their own documents, and their weights are averaged. A
document's pseudo-log-likelihood is the sum of the log-probabilities of all its
words, each masked in turn.

Words are numbered by their count in the whole corpus. The most frequent ones are
symbols of their own, all others share one. A symbol is predicted in two steps,
its group and its place in the group, which costs 64 outputs instead of 1024.

A word of the shared symbol has a second factor: its share of all such words in the
corpus. So every word has a probability of its own, and those of all words add up to 1.
The words around it bear on whether a rare word follows, not on which one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelink.llm import words
from citelink.session import stored

GROUP = 32
SYMBOLS = GROUP * GROUP
AROUND = (-2, -1, 1, 2)
WIDTH, HIDDEN = 8, 32
SHAPES = {"symbols": (SYMBOLS + 1, WIDTH), "into": (len(AROUND) * WIDTH, HIDDEN), "into_bias": (HIDDEN,), "group": (HIDDEN, GROUP), "group_bias": (GROUP,),
          "groups": (GROUP, HIDDEN), "place": (HIDDEN, GROUP), "place_bias": (GROUP,)}
BATCH = 4096
LEARNED_AT_ONCE = 256
MASKED = 10  # one word in so many is masked in a round of training, and after so many rounds each was masked once


class Network:
    def __init__(self, flat: np.ndarray | None = None):
        if flat is None:
            rng = np.random.default_rng(7)
            flat = np.concatenate([(rng.normal(size=np.prod(s)) * (0.0 if len(s) == 1 else s[0] ** -0.5 if name != "symbols" else 0.3)) for name, s in SHAPES.items()])
        self.flat = flat.astype(np.float32)
        self.steps = np.full(len(flat), 1e-2, np.float32)

    def parts(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        ends = np.cumsum([np.prod(s) for s in SHAPES.values()])
        return {name: part.reshape(shape) for (name, shape), part in zip(SHAPES.items(), np.split(flat, ends[:-1]))}

    @staticmethod
    def _normal(scores: np.ndarray) -> np.ndarray:
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def forward(self, context: np.ndarray, wanted: np.ndarray):
        w = self.parts(self.flat)
        seen = w["symbols"][context].reshape(len(context), -1)
        hidden = np.tanh(seen @ w["into"] + w["into_bias"])
        inner = hidden + w["groups"][wanted // GROUP]
        return seen, hidden, inner, self._normal(hidden @ w["group"] + w["group_bias"]), self._normal(inner @ w["place"] + w["place_bias"])

    def log_probability(self, context: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        *_, group, place = self.forward(context, wanted)
        row = np.arange(len(wanted))
        return group[row, wanted // GROUP] + place[row, wanted % GROUP]

    def learn(self, context: np.ndarray, wanted: np.ndarray, rate: float = 0.05) -> None:
        """One step of stochastic gradient descent with a rate for each weight."""
        w, slope = self.parts(self.flat), np.zeros_like(self.flat)
        d = self.parts(slope)
        seen, hidden, inner, group, place = self.forward(context, wanted)
        row = np.arange(len(wanted))
        group, place = np.exp(group), np.exp(place)
        group[row, wanted // GROUP] -= 1
        place[row, wanted % GROUP] -= 1
        d["group"][:], d["group_bias"][:] = hidden.T @ group, group.sum(axis=0)
        d["place"][:], d["place_bias"][:] = inner.T @ place, place.sum(axis=0)
        to_inner = place @ w["place"].T
        d["groups"][:] = np.eye(GROUP, dtype=np.float32)[wanted // GROUP].T @ to_inner
        before = (to_inner + group @ w["group"].T) * (1 - hidden ** 2)
        d["into"][:], d["into_bias"][:] = seen.T @ before, before.sum(axis=0)
        to_symbols = (before @ w["into"].T).reshape(-1, WIDTH)
        for k in range(WIDTH):
            d["symbols"][:, k] = np.bincount(context.ravel(), weights=to_symbols[:, k], minlength=SYMBOLS + 1)
        slope /= len(wanted)
        self.steps += slope ** 2
        self.flat -= rate * slope / np.sqrt(self.steps)


class _Sequence:
    """Symbols of a stretch of texts, with room around each text."""

    def __init__(self, column: pa.Array, vocabulary: tuple[np.ndarray, np.ndarray]):
        hashes, symbols = vocabulary
        data, rows = words.text_bytes(column)
        starts, ends, self.word_rows = words.word_spans(data, rows)
        found = words.span_hashes(data, starts, ends)
        self.hashes, self.symbols = found, np.zeros(len(found), np.int64)
        if len(hashes) and len(found):
            at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
            self.symbols = np.where(hashes[at] == found, symbols[at], 0)
        self.place = np.arange(len(found)) + 2 * (np.repeat(np.arange(len(rows) - 1), np.diff(self.word_rows)) + 1)
        self.padded = np.full(len(found) + 2 * len(rows) + 2, SYMBOLS)
        self.padded[self.place] = self.symbols


def _batches(padded: np.ndarray, places: np.ndarray, size: int = BATCH) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The symbols around the given places, and those at them."""
    for at in range(0, len(places), size):
        own = places[at:at + size]
        yield padded[own[:, None] + np.array(AROUND)], padded[own]


def _masked(count: int, turn: int) -> np.ndarray:
    """One of every ``MASKED`` words, at changing distances, so that texts with a rhythm are learned evenly."""
    block = np.arange(-(-count // MASKED))
    found = block * MASKED + (words.mix(block.astype(np.uint64)) % np.uint64(MASKED)).astype(np.int64)
    found += (found % MASKED + turn) % MASKED - found % MASKED
    return found[found < count]


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, count) over all texts; a word stands as its 64-bit hash. Each task adds up its own counts first."""
    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def total() -> tuple[np.ndarray, np.ndarray]:
            hashes, counts = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(hashes)
            first = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0)) if len(order) else order
            return hashes[order][first], np.add.reduceat(counts[order], first) if len(first) else counts

        def rows() -> pa.RecordBatch:
            hashes, counts = total()
            return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], ["word", "count"])

        for part in parts:
            for texts in words.slices(part.column(0)):
                data, at = words.text_bytes(texts)
                found = words.span_hashes(data, *words.word_spans(data, at)[:2])
                held.append((found, np.ones(len(found), np.int64)))
                held[:] = [total()]
                size = len(held[0][0])
                if size > 2_000_000:
                    yield rows()
                    held.clear()
        if held:
            yield rows()

    return docs.select(F.col(text).alias("text")).mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def train(docs: DataFrame, text: str = "text", rounds: int = MASKED) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray, DataFrame, int]:
    """Learn from all documents; returns the vocabulary, the weights of the network, the counts of all words and the sum of those of rare words.

    In each round every task masks another tenth of the words of all its texts,
    starts from the last average and returns its weights. The average counts each
    task by its masked words.
    """
    context = docs.sparkSession.sparkContext
    counts = stored(count_words(docs, text), "word-counts")
    frequent = counts.orderBy(F.desc("count"), "word").limit(SYMBOLS - 1).collect()
    rare = (counts.agg(F.sum("count").alias("count")).first()["count"] or 0) - sum(r["count"] for r in frequent)
    hashes = np.array([r["word"] for r in frequent], np.int64).view(np.uint64)
    order = np.argsort(hashes)
    vocabulary = (hashes[order], order + 1)

    def number(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for texts in words.slices(part.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array([_Sequence(texts, vocabulary).padded.astype(np.int16).tobytes()], pa.binary())], ["symbols"])

    numbered = stored(docs.select(F.col(text).alias("text")).mapInArrow(number, "symbols binary"), "symbols")
    flat = Network().flat
    for turn in range(rounds):
        sent = context.broadcast(flat)

        def learn(parts: Iterator[pa.RecordBatch], sent=sent, turn=turn) -> Iterator[pa.RecordBatch]:
            network, seen = Network(sent.value), 0
            for part in parts:
                for symbols in part.column(0):
                    padded = np.frombuffer(symbols.as_buffer(), np.int16)
                    places = np.flatnonzero(padded != SYMBOLS)
                    for around, wanted in _batches(padded, places[_masked(len(places), turn)], LEARNED_AT_ONCE):
                        network.learn(around, wanted)
                        seen += len(wanted)
            if seen:
                yield pa.RecordBatch.from_pydict({"at": np.arange(len(network.flat)), "weight": network.flat.astype(float) * seen, "seen": np.full(len(network.flat), seen)})

        found = (numbered.mapInArrow(learn, "at long, weight double, seen long")
                 .groupBy("at").agg((F.sum("weight") / F.sum("seen")).alias("weight")).orderBy("at").toPandas())  # one row for each weight
        if len(found):
            flat = found["weight"].to_numpy(np.float32)
    return vocabulary, flat, counts, rare


def score(docs: DataFrame, model: tuple, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text: the key, ``n_words``, ``log_likelihood`` (sum over all words) and ``per_word``.

    Null and empty texts have no words, a sum of 0 and no value per word. One row per input row.
    A word that the model has not seen counts like one seen once.
    """
    *network_parts, counts, rare = model
    sent = docs.sparkSession.sparkContext.broadcast(network_parts)

    def scores(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, flat = sent.value
        network = Network(flat)
        for part in parts:
            at = 0
            for texts in words.slices(part.column(1)):
                sequence = _Sequence(texts, vocabulary)
                found = np.concatenate([[0.0], *(network.log_probability(*x) for x in _batches(sequence.padded, sequence.place))])
                shared = sequence.symbols == 0
                ends = np.append(0, np.cumsum(shared))[sequence.word_rows].astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column(0).slice(at, len(texts)), pa.array(np.diff(sequence.word_rows)), pa.array(np.diff(np.cumsum(found)[sequence.word_rows])),
                                                  pa.ListArray.from_arrays(pa.array(ends), pa.array(sequence.hashes[shared].view(np.int64)))], ["key", "n_words", "symbols", "rare"])
                at += len(texts)

    kind = docs.schema[key].dataType.simpleString()
    rows = stored(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(scores, f"key {kind}, n_words long, symbols double, rare array<bigint>")
                  .withColumn("row", F.monotonically_increasing_id()), "scores")
    share = F.log(F.coalesce("count", F.lit(1)) / F.lit(rare + 1))
    shares = rows.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(F.sum(share).alias("shares"))
    return (rows.drop("rare").join(shares, "row", "left").select("key", "n_words", (F.col("symbols") + F.coalesce("shares", F.lit(0.0))).alias("log_likelihood"))
            .withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))).withColumnRenamed("key", key))
