"""Citation labels of pairs and the positive-edge list of the training graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def valid_citations(citations: DataFrame) -> DataFrame:
    """Citation rows with both ids present (the edge table)."""
    return citations.filter(F.col("citing_id").isNotNull() & F.col("cited_id").isNotNull())


def linked_pairs(citations: DataFrame) -> DataFrame:
    """Distinct directed (citing_id, cited_id) pairs.

    The partial aggregation drops repeats before the shuffle; the result is
    hash partitioned on the pair, which the label join reuses.
    """
    return valid_citations(citations).select("citing_id", "cited_id").distinct()


def edge_label(pairs: DataFrame, citations: DataFrame, label: str = "label") -> DataFrame:
    """Add ``label`` = 1 when some citation has citing_id = target_id and
    cited_id = source_id, else 0. One output row per pair row.

    The reverse citation alone gives 0. Repeated citations never repeat pair
    rows because the citation side is made distinct first.
    """
    linked = linked_pairs(citations).select(
        F.col("citing_id").alias("_t"), F.col("cited_id").alias("_s"), F.lit(1).alias("_hit"))
    cond = (F.col("target_id") == F.col("_t")) & (F.col("source_id") == F.col("_s"))
    return (pairs.join(linked, cond, "left")
            .select(*pairs.columns, F.coalesce("_hit", F.lit(0)).cast("int").alias(label)))


def edge_label_undirected(pairs: DataFrame, citations: DataFrame, label: str = "label") -> DataFrame:
    """Add ``label`` = 1 when either paper of the pair cites the other.

    Each citation is put in a canonical (low, high) orientation and made
    distinct, so one equi-join answers both directions.
    """
    lo = F.least("citing_id", "cited_id")
    hi = F.greatest("citing_id", "cited_id")
    linked = (valid_citations(citations).select(lo.alias("_lo"), hi.alias("_hi")).distinct()
              .withColumn("_hit", F.lit(1)))
    # least/greatest skip nulls, so a pair with one null id must not reach the keys
    known = F.col("source_id").isNotNull() & F.col("target_id").isNotNull()
    cond = (known & (F.least("source_id", "target_id") == F.col("_lo"))
            & (F.greatest("source_id", "target_id") == F.col("_hi")))
    return (pairs.join(linked, cond, "left")
            .select(*pairs.columns, F.coalesce("_hit", F.lit(0)).cast("int").alias(label)))


def positive_edges(labelled_pairs: DataFrame) -> DataFrame:
    """Directed edges src = source_id, dst = target_id of pairs labelled 1.

    Repeats stay: the training graph is a multigraph.
    """
    return (labelled_pairs
            .filter((F.col("edge") == 1) & F.col("source_id").isNotNull() & F.col("target_id").isNotNull())
            .select(F.col("source_id").alias("src"), F.col("target_id").alias("dst")))
