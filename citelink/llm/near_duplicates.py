"""Groups of near-duplicate documents from bottom-k sketches.

One hash function orders all word shingles; the k smallest hashes of a document
are its sketch. Documents that share sketch values are found through inverted
lists. The sketch of the union of two documents estimates their similarity, and
whatever may reach the threshold is confirmed on the full shingle sets.

Three things keep the work in proportion to the input. Copies with equal shingle
sets count once. A pair above the threshold shares nearly half of its sketch
values at least, so each document can leave out its most frequent ones, such as
those of a passage that many documents share. And a list first compares its
members with one of them, the most typical one: only members that this leaves in different groups are
compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citelink.llm import words
from citelink.llm.components import connected_components
from citelink.session import stored

SKETCH = 128
#: Values of each sketch that estimate a similarity, and how far the estimate may fall short: six deviations, which
#: one in ten million pairs at a similarity of 0.8 exceeds. Few values keep the rows of candidate pairs short.
COMPARED, SHORT = 24, 0.49


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct shingles; capitals A-Z count as small letters."""
    for part in words.slices(column):
        data, rows = words.text_bytes(part)
        data = words.LOWER[data]
        starts, ends, word_rows = words.word_spans(data, rows)
        hashed = words.span_hashes(data, starts, ends)
        shingles = words.window_hashes(hashed, size)
        for a, b in zip(word_rows, word_rows[1:]):
            if b - a >= size:
                yield words.distinct(shingles[a:b - size + 1])
            else:  # a short text is one shingle, told from parts of longer ones by its length
                yield words.window_hashes(hashed[a:b], int(b - a), seed=10 + int(b - a)) if b > a else hashed[:0]


def sketches(docs: DataFrame, key: str, text: str, shingle_words: int) -> DataFrame:
    """(key, n, print_a, print_b, sketch): size and fingerprint of each shingle set, and its smallest hashes."""
    def measure(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sets = [(len(x), int(x.sum()), int(words.mix(x ^ np.uint64(0x5DEECE66D)).sum()), x[:SKETCH]) for x in shingle_sets(part.column(1), shingle_words)]
            signed = lambda values: pa.array(np.array(values, np.uint64).view(np.int64))
            ends = np.concatenate([[0], np.cumsum([len(x[3]) for x in sets])]).astype(np.int32)
            flat = (np.concatenate([np.zeros(0, np.uint64), *(x[3] for x in sets)]) ^ np.uint64(1 << 63)).view(np.int64)  # as signed numbers in the same order
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array([x[0] for x in sets], pa.int64()), signed([x[1] for x in sets]), signed([x[2] for x in sets]),
                                              pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], ["key", "n", "print_a", "print_b", "sketch"])

    return (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
            .mapInArrow(measure, "key long, n long, print_a long, print_b long, sketch array<bigint>"))


def _least_common(n: Column, other: Column, percent: int) -> Column:
    """Values that the sketches of similar documents with ``n`` and ``other`` shingles have in common at least.

    Sketches that hold whole sets share what the similarity demands. Others are
    samples of the sets, which may fall short of it by four standard deviations.
    """
    larger = F.greatest(n, other)
    share = percent / (100 + percent) * (n + other) / larger
    left_out = F.greatest(F.lit(0.0), 1 - SKETCH / larger)
    return F.least(larger, F.lit(SKETCH)) * (share - 4 * F.sqrt(share * (1 - share) / SKETCH * left_out)) - 1e-6


def _inverted_lists(classes: DataFrame, percent: int) -> DataFrame:
    """(value, key, n, rest): the documents by sketch value, for the rarest values that a similar document must share.

    ``rest`` counts the values of the sketch that are no rarer than this one.
    """
    entries = classes.select("key", "n", F.size("sketch").alias("k"), F.explode("sketch").alias("value"))
    shared = entries.groupBy("value").agg(F.count("*").alias("documents")).where("documents > 1")
    found = entries.join(shared, "value").groupBy("key", "n", "k").agg(F.sort_array(F.collect_list(F.struct("documents", "value"))).alias("values"))
    n = F.col("n")
    common = F.least(_least_common(n, n * percent / 100, percent), _least_common(n, n * 100 / percent, percent))  # with the smallest or the largest similar set
    wanted = F.col("k") - F.ceil(common).cast("int") + 1  # values that only this document has come first and need no list
    rarest = F.slice("values", 1, F.greatest(F.lit(0), wanted - (F.col("k") - F.size("values"))))
    return found.select("key", "n", F.size("values").alias("shared"), F.posexplode(rarest).alias("at", "v")).select("v.value", "key", "n", (F.col("shared") - F.col("at")).alias("rest"))


def _estimate(a: Column, b: Column) -> Column:
    """Similarity as seen in the sketch of the union, which is the smallest part of both sketches together."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, COMPARED)
    return F.size(F.array_intersect(union, F.array_intersect(a, b))) / F.size(union)


def _confirm(pairs: DataFrame, classes: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""
    own = classes.select("key", "n", F.slice("sketch", 1, COMPARED).alias("sketch"))
    side = lambda name: own.select(F.col("key").alias(name), F.col("n").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"))
    likely = stored(pairs.join(side("a"), "a").join(side("b"), "b")
                    .where((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) & (_estimate(F.col("sketch_a"), F.col("sketch_b")) >= percent / 100 - SHORT))
                    .select("a", "b").distinct(), "likely-pairs")
    wanted = likely.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    texts = docs.join(wanted, "key", "left_semi")
    full = (likely.join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b"))

    def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            similar = []
            for a, b in zip(shingle_sets(part.column("text_a"), shingle_words), shingle_sets(part.column("text_b"), shingle_words)):
                union = len(words.distinct(np.concatenate([a, b])))
                similar.append(union > 0 and 100 * (len(a) + len(b) - union) >= percent * union)
            yield part.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return stored(full.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long"), "links")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more, and label the groups.

    Returns one row per input row: the key, ``n_shingles``, ``component_id`` (the
    smallest key reachable over links) and ``kept``, true for the document of that
    key. A text with fewer words than a shingle is one shingle. Null and empty
    texts have none and are linked with nothing. Rows that share a key are one
    document of several texts. A row without a key has no component and is kept.
    Columns other than key and text are not read.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    rows = stored(sketches(docs, "key", "text", shingle_words), "sketches")
    keyed = rows.where("key is not null and n > 0")
    same = keyed.groupBy("n", "print_a", "print_b").agg(F.min("key").alias("first"))
    classes = stored(keyed.join(same, ["n", "print_a", "print_b"]).where("key = first").dropDuplicates(["key", "print_a", "print_b"]).drop("first"), "classes")
    copies = keyed.join(same, ["n", "print_a", "print_b"]).select(F.col("key").alias("a"), F.col("first").alias("b")).where("a <> b")

    lists = stored(_inverted_lists(classes, percent), "lists")
    # the member with the fewest values of its own is nearest to all others, such as the text that they are variants of
    heads = lists.groupBy("value").agg(F.max_by("key", F.struct("rest", -F.col("key"))).alias("head"))
    first_links = _confirm(lists.join(heads, "value").where("key <> head").select(F.col("head").alias("a"), F.col("key").alias("b")).distinct(),
                           classes, docs, shingle_words, percent)
    labels = connected_components(copies.unionByName(first_links))

    # members that are not in the group that most of their list belongs to, against all others of the list
    grouped = lists.join(labels.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    sizes = grouped.groupBy("value", "component").agg(F.count("*").alias("members"))
    by_size = Window.partitionBy("value").orderBy(F.desc("members"), "component")
    others = sizes.withColumn("place", F.row_number().over(by_size)).where("place > 1").select("value", "component")
    apart = grouped.join(others, ["value", "component"]).join(heads, "value").where("key <> head")
    again = (apart.select("value", F.col("key").alias("x"), F.col("component").alias("of_x"), F.col("n").alias("n_x"), F.col("rest").alias("rest_x"), "head")
             .join(grouped.select("value", F.col("key").alias("y"), F.col("component").alias("of_y"), F.col("n").alias("n_y")), "value")
             .where(f"of_x <> of_y and y <> head and 100 * least(n_x, n_y) >= {percent} * greatest(n_x, n_y)"))
    more_links = _confirm(again.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), classes, docs, shingle_words, percent)
    final = connected_components(labels.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more_links))

    component = F.coalesce("component", "key")
    return (rows.select("key", F.col("n").alias("n_shingles")).join(final.withColumnRenamed("node", "key"), "key", "left")
            .select(F.col("key").alias(key), "n_shingles", component.alias("component_id"), F.coalesce(F.col("key") == component, F.lit(True)).alias("kept")))
