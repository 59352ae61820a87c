"""Toxicity scores from a sparse linear model over hashed word n-grams.

Logistic regression is learned by FTRL-proximal: every coordinate has its own
learning rate, and an L1 penalty leaves most weights at exactly zero. What is left
is a short list of coordinates and weights, which every scoring task receives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelink.llm import words
from citelink.llm.samples import smallest_hashes

BITS = 20
#: Letters small, ASCII punctuation as spaces.
PLAIN = np.where(np.isin(np.arange(256), [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]), 32, words.LOWER).astype(np.uint8)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and coordinate of every word, word pair, and pair with one word between."""
    data, rows = words.text_bytes(column)
    data = PLAIN[data]
    starts, ends, word_rows = words.word_spans(data, rows)
    single = words.span_hashes(data, starts, ends)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(word_rows))
    found, of = [single], [row]
    for gap, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
        same = row[gap:] == row[:-gap]
        found.append(words.mix(single[:-gap] * np.uint64(factor) + single[gap:])[same])
        of.append(row[gap:][same])
    return np.concatenate(of), (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)


def fit(texts: pa.Array, labels: np.ndarray, alpha: float = 3.0, beta: float = 1.0, l1: float = 3.0, l2: float = 0.0,
        passes: int = 3) -> np.ndarray:
    """FTRL-proximal over the rows in their order. The last weight is the bias, which has no penalty."""
    size = 1 << BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    penalty = np.append(np.full(size, l1), 0.0)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        over = np.abs(z[at]) - penalty[at]
        return np.where(over > 0, -np.sign(z[at]) * over / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    row, found = features(texts)
    found = words.distinct((row << BITS) + found)
    own = np.split(found & (size - 1), np.searchsorted(found, np.arange(1, len(labels)) << BITS))
    for _ in range(passes):
        for coordinates, label in zip(own, labels):
            at = np.append(coordinates, size)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            grown = np.sqrt(n[at] + gradient ** 2)
            z[at] += gradient - (grown - np.sqrt(n[at])) / alpha * w
            n[at] = grown ** 2
    return weights(slice(None))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          most_rows: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """Fit on labelled documents; returns the coordinates with a weight, and the weights.

    At most ``most_rows`` labelled documents are used, picked and ordered by a hash
    of the key, so that one task can learn from them one after the other. Rows
    with a null key or label are left out; a key with several labels counts as
    positive if one of them is. Without any label there are no weights.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(key).cast("long").alias("key")).agg(F.max(label).cast("double").alias("label"))
    picked = smallest_hashes(known, "key", most_rows).withColumn("place", F.xxhash64("key"))
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))

    def learn(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [x for x in parts if x.num_rows]
        if held:
            table = pa.Table.from_batches(held).sort_by([("place", "ascending"), ("key", "ascending"), ("text", "ascending")])
            weights = fit(table["text"].combine_chunks(), table["label"].to_numpy())
            at = np.flatnonzero(weights)
            yield pa.RecordBatch.from_pydict({"at": pa.array(at), "weight": pa.array(weights[at])})

    found = (rows.join(F.broadcast(picked), "key").select("place", "key", "text", "label").repartition(1)
             .mapInArrow(learn, "at long, weight double").toPandas())
    return found["at"].to_numpy(np.int64), found["weight"].to_numpy(np.float64)


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text from 0 to 1; returns the key and ``score``, one row per input row.

    A null text scores as an empty one, by the bias alone. Without weights all scores are 0.
    """
    at, weights = model
    sent = docs.sparkSession.sparkContext.broadcast((at.astype(np.int32), weights.astype(np.float64)))

    def scores(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coordinates, weights = sent.value
        dense = np.zeros((1 << BITS) + 1)
        dense[coordinates] = weights
        for part in parts:
            sums = []
            for texts in words.slices(part.column(1)):
                row, found = features(texts)
                kept = dense[found] != 0
                pairs = words.distinct((row[kept] << BITS) + found[kept])
                sums.append(np.bincount(pairs >> BITS, weights=dense[pairs & ((1 << BITS) - 1)], minlength=len(texts)))
            total = np.concatenate([np.zeros(0), *sums]) + dense[-1]
            found = 1 / (1 + np.exp(-np.clip(total, -35, 35))) if len(coordinates) else np.zeros(len(part))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found)], ["key", "score"])

    kind = docs.select(F.col(key).alias("key")).schema["key"].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(scores, f"key {kind}, score double")
            .withColumnRenamed("key", key))

