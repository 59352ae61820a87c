"""Data-quality profiles and reports over the input tables and feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citelink.operators import graph, papers


def most_cited(edges: DataFrame, papers_raw: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` most cited ids (ties by id) with title, year and share of all edges.

    The top-n is a bounded selection; only those n ids are looked up in the
    paper table (a semi-join before settling repeated ids), and the total edge
    count is a scalar subquery, not a join.
    """
    deg = graph.in_degrees(edges)
    order = [F.col("in_degree").desc(), F.col("paper_id").asc()]
    best = deg.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    wanted = papers_raw.join(F.broadcast(best.select("paper_id")), "paper_id", "left_semi")
    info = papers.first_version(wanted).select("paper_id", "title", "year")
    total = edges.select(F.count(F.lit(1))).scalar()
    return (ranked.join(info, "paper_id", "left")
            .select("rank", "paper_id", "in_degree", "title", "year",
                    (F.col("in_degree") / total).cast("double").alias("share")))


def citation_graph_profile(citations: DataFrame, papers_raw: DataFrame) -> DataFrame:
    """One row of edge, vertex, repeat, self-loop, source/sink and undescribed counts."""
    edges = graph.edges_from_citations(citations)
    deg = graph.degrees(edges)
    known = papers_raw.filter(F.col("paper_id").isNotNull()).select("paper_id").distinct() \
        .withColumn("_known", F.lit(True))
    verts = deg.join(known, "paper_id", "left")
    vstats = verts.agg(
        F.count(F.lit(1)).alias("vertices"),
        F.sum(F.when(F.col("in_degree") == 0, 1).otherwise(0)).cast("bigint").alias("only_citing"),
        F.sum(F.when(F.col("out_degree") == 0, 1).otherwise(0)).cast("bigint").alias("only_cited"),
        F.sum(F.when(F.col("_known").isNull(), 1).otherwise(0)).cast("bigint").alias("undescribed"),
        F.max("in_degree").alias("max_in_degree"),
        F.max("out_degree").alias("max_out_degree"),
    )
    estats = edges.agg(F.count(F.lit(1)).alias("edges"),
                       F.sum(F.when(F.col("src") == F.col("dst"), 1).otherwise(0)).cast("bigint")
                       .alias("self_loops"))
    distinct_edges = edges.distinct().select(F.count(F.lit(1))).scalar()
    # One scalar subquery carries all vertex statistics as a struct.
    v = vstats.select(F.struct(*vstats.columns)).scalar()
    names = ["edges", "distinct_edges", "self_loops", "vertices", "only_citing", "only_cited",
             "undescribed", "max_in_degree", "max_out_degree"]
    return estats.select(
        "edges", distinct_edges.alias("distinct_edges"), "self_loops",
        *[v.getField(c).alias(c) for c in names[3:]],
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in names])


def _known_flags(pairs: DataFrame, known: DataFrame) -> DataFrame:
    ks = known.select(F.col("paper_id").alias("source_id"), F.lit(True).alias("_ks"))
    kt = known.select(F.col("paper_id").alias("target_id"), F.lit(True).alias("_kt"))
    return pairs.join(ks, "source_id", "left").join(kt, "target_id", "left")


def pair_table_profile(labelled: DataFrame, candidates: DataFrame, papers_raw: DataFrame) -> DataFrame:
    """One row per pair table: sizes, repeats, unknown ids, self pairs, label balance, conflicts."""
    known = papers_raw.filter(F.col("paper_id").isNotNull()).select("paper_id").distinct()

    def profile(df: DataFrame, name: str, labelled_table: bool) -> DataFrame:
        flagged = _known_flags(df, known)
        unknown = F.col("_ks").isNull() | F.col("_kt").isNull()
        base = flagged.agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(unknown, 1).otherwise(0)).cast("bigint").alias("unknown_id_rows"),
            F.sum(F.when(F.col("source_id") == F.col("target_id"), 1).otherwise(0)).cast("bigint").alias("self_pairs"),
            (F.sum(F.when(F.col("edge") == 1, 1).otherwise(0)).cast("bigint") if labelled_table
             else F.lit(None).cast("bigint")).alias("positive_rows"),
        )
        distinct_pairs = df.select("source_id", "target_id").distinct().select(F.count(F.lit(1))).scalar()
        distinct_rows = df.distinct().select(F.count(F.lit(1))).scalar()
        if labelled_table:
            conflicting = (df.filter(F.col("edge").isin(0, 1)).groupBy("source_id", "target_id")
                           .agg(F.countDistinct("edge").alias("_labels"))
                           .filter(F.col("_labels") == 2).select(F.count(F.lit(1))).scalar())
        else:
            conflicting = F.lit(None).cast("bigint")
        return base.select(F.lit(name).alias("table_name"), "rows",
                           distinct_pairs.alias("distinct_pairs"),
                           (F.col("rows") - distinct_rows).alias("repeated_rows"),
                           F.coalesce("unknown_id_rows", F.lit(0)).cast("bigint").alias("unknown_id_rows"),
                           F.coalesce("self_pairs", F.lit(0)).cast("bigint").alias("self_pairs"),
                           F.col("positive_rows").cast("bigint").alias("positive_rows"),
                           conflicting.cast("bigint").alias("conflicting_pairs"))

    return profile(labelled, "labelled_pairs", True).unionByName(profile(candidates, "candidate_pairs", False))


def dangling_citations(citations: DataFrame, papers_raw: DataFrame) -> DataFrame:
    """Citation rows whose citing or cited paper has no papers row (null ids count as missing)."""
    known = papers_raw.filter(F.col("paper_id").isNotNull()).select("paper_id").distinct()
    kc = known.select(F.col("paper_id").alias("citing_id"), F.lit(True).alias("_kc"))
    kd = known.select(F.col("paper_id").alias("cited_id"), F.lit(True).alias("_kd"))
    flagged = citations.join(kc, "citing_id", "left").join(kd, "cited_id", "left")
    miss_c = F.col("_kc").isNull()
    miss_d = F.col("_kd").isNull()
    missing = (F.when(miss_c & miss_d, "both").when(miss_c, "citing").when(miss_d, "cited"))
    dangling = ((F.col("citing_id").isNotNull() & miss_c) | (F.col("cited_id").isNotNull() & miss_d))
    return (flagged.filter(dangling)
            .select("citing_id", "cited_id", "logged_at", missing.alias("missing")))


def feature_summary_by_label(features: DataFrame) -> DataFrame:
    """Per label: rows, NaN cosines, and feature means (cosine mean over non-NaN rows)."""
    nan = F.isnan("cosine_similarity")
    return (features.groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(nan, 1).otherwise(0)).cast("bigint").alias("nan_cosine"),
        F.avg(F.when(~nan, F.col("cosine_similarity"))).alias("mean_cosine"),
        F.avg(F.col("num_of_same_words_in_title").cast("double")).alias("mean_title_overlap"),
        F.avg(F.col("num_of_same_words_in_abstract").cast("double")).alias("mean_abstract_overlap"),
        F.avg(F.col("have_same_authors").cast("double")).alias("same_authors_share"),
        F.avg(F.col("year_gap").cast("double")).alias("mean_year_gap"),
    ))
