"""Approximate summaries for very large inputs: degree quantiles and frequent terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def degree_quantiles(degrees: DataFrame, col: str = "in_degree", quantiles=QUANTILES,
                     accuracy: int = 10000) -> DataFrame:
    """(q, value) rows: approximate quantiles of ``col`` and, for q = 1.0, the exact maximum.

    ``percentile_approx`` keeps a bounded quantile summary per partition and
    merges them, with rank error at most 1 / ``accuracy`` of the row count.
    """
    stats = degrees.agg(F.percentile_approx(col, list(quantiles), accuracy).alias("v"), F.max(col).alias("m"))
    rows = [F.struct(F.lit(float(q)).alias("q"), F.col("v")[i].alias("value")) for i, q in enumerate(quantiles)]
    rows.append(F.struct(F.lit(1.0).alias("q"), F.col("m").alias("value")))
    return (stats.select(F.explode(F.array(*rows)).alias("r"))
            .select(F.col("r.q").alias("q"), F.col("r.value").cast("bigint").alias("value")))


def frequent_terms(terms: DataFrame, top: int = 1000, counters: int = 1 << 16, col: str = "term") -> DataFrame:
    """Estimated ``top`` most frequent values of ``col`` with estimated counts.

    One pass with a frequent-items sketch of at most ``counters`` entries per
    task; estimates are off by a few parts in ``counters`` of all rows at most.
    """
    found = terms.agg(F.expr(f"approx_top_k({col}, {top}, {counters})").alias("found"))
    return (found.select(F.explode("found").alias("f"))
            .select(F.col("f.item").alias(col), F.col("f.count").cast("bigint").alias("estimated_occurrences")))
