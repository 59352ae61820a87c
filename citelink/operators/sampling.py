"""Node population, seeded uniform sampling and all unordered pairs of a sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SAMPLE = 500


def edge_nodes(citations: DataFrame) -> DataFrame:
    """Distinct non-null ids on either side of the citation table."""
    ends = citations.select(F.explode(F.array("citing_id", "cited_id")).alias("paper_id"))
    return ends.filter(F.col("paper_id").isNotNull()).distinct()


def sample_nodes(nodes: DataFrame, n: int = DEFAULT_SAMPLE, seed: int = 42, col: str = "paper_id") -> DataFrame:
    """min(n, population) distinct ids drawn uniformly without replacement.

    Each id gets a pseudo-random key from a seeded 64-bit hash; the n smallest
    keys form the sample. Every subset of size n is equally likely (up to hash
    quality), the same seed and input give the same ids, and the selection is
    a bounded top-n (a heap per partition), never a full sort. The output
    carries ``pos`` (0-based order in the sample).
    """
    key = F.xxhash64(F.col(col), F.lit(seed))
    ranked = nodes.select(col, key.alias("_k")).orderBy("_k", col).limit(n)
    return ranked.select(col, (F.row_number().over(Window.orderBy("_k", col)) - 1).alias("pos"))


def all_pairs(sample: DataFrame, col: str = "paper_id") -> DataFrame:
    """Every 2-subset of a sample with positions: earlier id as source_id.

    Each sampled id expands to the positions after it (a generator, not a
    cross join); an equi-join on position then fetches the later id. The
    output has n (n - 1) / 2 rows for a sample of n.
    """
    # The sample is bounded by its n, so counting it in one window is cheap.
    sized = sample.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy()))
    later = (sized.filter(F.col("pos") < F.col("_n") - 1)
             .select(F.col(col).alias("source_id"),
                     F.explode(F.sequence(F.col("pos") + 1, F.col("_n") - 1)).alias("_pos")))
    targets = sample.select(F.col(col).alias("target_id"), F.col("pos").alias("_pos"))
    return later.join(targets, "_pos").select("source_id", "target_id")
