"""Vector column expressions: dot product, magnitude and cosine of numeric arrays,
and the join form of the term-frequency cosine of two texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Sum of elementwise products of two equally long numeric arrays.

    Arrays of different lengths raise an error instead of being truncated.
    """
    prod = F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda acc, v: acc + v)
    return F.when(F.size(a) == F.size(b), prod).otherwise(
        F.raise_error(F.lit("vectors of different lengths")).cast("double"))


def magnitude(a: Column) -> Column:
    """Euclidean norm of a numeric array."""
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v.cast("double") * v.cast("double")))


def dense_cosine(a: Column, b: Column) -> Column:
    """dot(a, b) / (|a| |b|); NaN when either array is all zeros or empty."""
    denom = magnitude(a) * magnitude(b)
    return F.when(denom == 0, F.lit(float("nan"))).otherwise(dot(a, b) / denom)


def term_frequency_cosine(pairs: DataFrame, counts: DataFrame, known: DataFrame,
                          name: str = "tf_cosine") -> DataFrame:
    """Cosine of two papers' term-count vectors, for every pair row with known papers.

    ``counts`` holds (paper_id, term, n); ``known`` the paper ids that exist.
    The dot product is an equi-join of the two sides' counts on (pair, term)
    followed by a grouped sum, so no per-pair map lookups are needed. NaN when
    either text has no terms.
    """
    norms = counts.groupBy("paper_id").agg(F.sqrt(F.sum(F.col("n") * F.col("n")).cast("double")).alias("norm"))
    keys = pairs.select("source_id", "target_id").distinct()
    s = counts.select(F.col("paper_id").alias("source_id"), "term", F.col("n").alias("ns"))
    t = counts.select(F.col("paper_id").alias("target_id"), "term", F.col("n").alias("nt"))
    dots = (keys.join(s, "source_id").join(t, ["target_id", "term"])
            .groupBy("source_id", "target_id")
            .agg(F.sum(F.col("ns") * F.col("nt")).cast("double").alias("dot")))
    ks = known.select(F.col("paper_id").alias("source_id"))
    kt = known.select(F.col("paper_id").alias("target_id"))
    ns = norms.select(F.col("paper_id").alias("source_id"), F.col("norm").alias("_ns"))
    nt = norms.select(F.col("paper_id").alias("target_id"), F.col("norm").alias("_nt"))
    joined = (pairs.join(ks, "source_id", "left_semi").join(kt, "target_id", "left_semi")
              .join(ns, "source_id", "left").join(nt, "target_id", "left")
              .join(dots, ["source_id", "target_id"], "left"))
    a = F.coalesce("_ns", F.lit(0.0))
    b = F.coalesce("_nt", F.lit(0.0))
    value = F.when((a == 0) | (b == 0), F.lit(float("nan"))).otherwise(
        F.coalesce("dot", F.lit(0.0)) / (a * b))
    rest = [c for c in pairs.columns if c not in ("source_id", "target_id")]
    return joined.select("source_id", "target_id", *rest, value.alias(name))
