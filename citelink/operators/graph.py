"""Graph operators on a directed citation multigraph given as an edge DataFrame.

Edges are ``(src, dst)`` rows; repeated rows are parallel edges and self loops
count. Degrees are grouped counts (partial aggregation absorbs hot vertices);
PageRank is the convergent delta iteration written as a join plus a grouped
sum per round. A round writes only what vertices gained in it, which cuts the
lineage; a rank is the sum of all gains. The number of rounds is data dependent
(vertices fall silent once their gain drops to the tolerance), and a round costs
no more than its messages.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelink.session import checkpoint_dir

DEFAULT_TOL = 1e-4
DEFAULT_RESET = 0.15

#: Edges that one task of a PageRank round takes on average.
EDGES_PER_PARTITION = 250_000


def edges_from_citations(citations: DataFrame) -> DataFrame:
    """Citation rows with both ids as edges src = citing_id, dst = cited_id."""
    return (citations.filter(F.col("citing_id").isNotNull() & F.col("cited_id").isNotNull())
            .select(F.col("citing_id").alias("src"), F.col("cited_id").alias("dst")))


def in_degrees(edges: DataFrame) -> DataFrame:
    """paper_id, in_degree: edges per dst (only vertices with at least one)."""
    return edges.groupBy(F.col("dst").alias("paper_id")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """paper_id, out_degree: edges per src (only vertices with at least one)."""
    return edges.groupBy(F.col("src").alias("paper_id")).agg(F.count(F.lit(1)).alias("out_degree"))


def degrees(edges: DataFrame) -> DataFrame:
    """paper_id, in_degree, out_degree, degree for every endpoint, in one shuffle.

    Each edge emits its two endpoints tagged in / out; a self loop adds one
    to each, so two to the total.
    """
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("dst").alias("paper_id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
        F.struct(F.col("src").alias("paper_id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
    )).alias("e")).select("e.*")
    return (ends.groupBy("paper_id")
            .agg(F.sum("i").cast("bigint").alias("in_degree"), F.sum("o").cast("bigint").alias("out_degree"))
            .withColumn("degree", F.col("in_degree") + F.col("out_degree")))


def vertices(edges: DataFrame) -> DataFrame:
    """Distinct endpoints of the edge list as paper_id."""
    return (edges.select(F.explode(F.array("src", "dst")).alias("paper_id")).distinct())


def _weighted_edges(edges: DataFrame) -> DataFrame:
    """(src, dst, w): parallel edges merged, w = multiplicity / out-degree of src."""
    mult = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))
    od = edges.groupBy("src").agg(F.count(F.lit(1)).alias("od"))
    return mult.join(od, "src").select("src", "dst", (F.col("m") / F.col("od")).alias("w"))


def round_partitions(edges: DataFrame) -> int:
    """Tasks that share a PageRank round: by the number of edges, since dozens of rounds each pay for every task."""
    most = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(most, 2 + edges.count() // EDGES_PER_PARTITION)


@contextmanager
def bucketed_edges(edges: DataFrame, buckets: int):
    """The weighted edges written once as a table bucketed (and sorted) by src.

    Every round joins the senders with this table on src; the bucketed scan is
    already hash partitioned by src, so the edges are never shuffled again,
    only the (much smaller) senders are. The table is written to the
    session's warehouse, read back on executor loss instead of being
    recomputed, and dropped when the run ends.
    """
    spark = edges.sparkSession
    name = f"citelink_pagerank_edges_{uuid.uuid4().hex[:12]}"
    (_weighted_edges(edges).write.bucketBy(buckets, "src").sortBy("src")
     .mode("overwrite").saveAsTable(name))
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _initial_state(edges: DataFrame, reset: float, partitions: int) -> DataFrame:
    """(id, delta): every endpoint begins with a gain of ``reset``."""
    return vertices(edges).select(F.col("paper_id").alias("id"), F.lit(reset).alias("delta")).repartition(partitions, "id")


def _round(state: DataFrame, weighted: DataFrame, tol: float, reset: float) -> DataFrame:
    """One delta round: vertices that gained more than ``tol`` push delta * w along their
    edges; receivers gain (1 - reset) * sum. All others gain nothing and get no row."""
    senders = state.filter(F.col("delta") > tol).select(F.col("id").alias("src"), "delta")
    return (senders.join(weighted, "src")
            .groupBy(F.col("dst").alias("id"))
            .agg((F.sum(F.col("delta") * F.col("w")) * (1.0 - reset)).alias("delta")))


def run_rounds(edges: DataFrame, save: Callable[[DataFrame, int], DataFrame | None], tol: float = DEFAULT_TOL, reset: float = DEFAULT_RESET,
               max_rounds: int | None = None, start: DataFrame | None = None, start_round: int = 0) -> int:
    """Run delta rounds until nothing is sent; return how many are complete.

    ``save(gains, round)`` stores a round's (id, delta) rows durably and returns them read
    back, or None if there are none; so the plan stays one round deep and survives lost
    executors. Round 0 holds the first gains. ``start`` are the saved gains of
    ``start_round``, to go on from there.
    """
    partitions = round_partitions(edges)
    state = start if start is not None else save(_initial_state(edges, reset, partitions), 0)
    rounds = start_round
    with bucketed_edges(edges, partitions) as weighted:
        while state is not None and (max_rounds is None or rounds < max_rounds):
            state = save(_round(state, weighted, tol, reset), rounds + 1)
            rounds += state is not None
    return rounds


def summed_gains(gains: DataFrame) -> DataFrame:
    """(id, rank): what each vertex gained in all rounds."""
    return gains.groupBy("id").agg(F.sum("delta").alias("rank"))


def pagerank_state(edges: DataFrame, tol: float = DEFAULT_TOL, reset: float = DEFAULT_RESET,
                   max_rounds: int | None = None) -> tuple[DataFrame, int]:
    """Run delta rounds until nothing is sent; return ((id, rank) before rescaling, rounds run).

    The gains of all rounds are written to one table in the session's warehouse, with a
    partition for each round. It is dropped when the ranks are checkpointed to the
    session's checkpoint folder.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    name = f"citelink_pagerank_gains_{uuid.uuid4().hex[:12]}"

    def save(gains: DataFrame, round_no: int) -> DataFrame | None:
        gains.withColumn("round", F.lit(round_no)).write.partitionBy("round").mode("append").saveAsTable(name)
        saved = spark.table(name).where(F.col("round") == round_no).select("id", "delta")
        return None if saved.isEmpty() else saved

    try:
        rounds = run_rounds(edges, save, tol, reset, max_rounds)
        return summed_gains(spark.table(name)).checkpoint(eager=True), rounds
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def rescale(state: DataFrame) -> DataFrame:
    """paper_id, pagerank: ranks multiplied by vertex count / rank sum."""
    total = state.agg(F.count(F.lit(1)).alias("n"), F.sum("rank").alias("s")).first()
    if total is None or not total["n"]:
        return state.select(F.col("id").alias("paper_id"), F.col("rank").alias("pagerank"))
    factor = float(total["n"]) / float(total["s"])
    return state.select(F.col("id").alias("paper_id"), (F.col("rank") * F.lit(factor)).alias("pagerank"))


def pagerank(edges: DataFrame, tol: float = DEFAULT_TOL, reset: float = DEFAULT_RESET,
             max_rounds: int | None = None) -> DataFrame:
    """Convergent (delta) PageRank of every endpoint, rescaled to sum to the vertex count.

    Start rank = delta = ``reset``. Each round every edge (u, v) whose source
    has delta(u) > ``tol`` sends delta(u) / outdeg(u) to v; the run stops when
    nothing is sent. Parallel edges weigh more; dangling vertices keep their
    rank and the final rescaling restores the total.
    """
    state, _ = pagerank_state(edges, tol, reset, max_rounds)
    return rescale(state)


def vertex_features(edges: DataFrame, ranks: DataFrame | None = None) -> DataFrame:
    """paper_id, pagerank, in_degree, out_degree, degree for every endpoint."""
    ranks = ranks if ranks is not None else pagerank(edges)
    return degrees(edges).join(ranks, "paper_id", "full")


#: What ``vertex_features`` tells about a paper.
VERTEX_COLUMNS = ("pagerank", "in_degree", "out_degree", "degree")


def graph_features(pairs: DataFrame, vertex_table: DataFrame) -> DataFrame:
    """Seven graph features of every pair row (repeats kept, no row dropped).

    Ids without a vertex get rank 0.0 and degrees 0; neighbour_similarity is
    the product of the two total degrees in 64-bit, 0 when either is absent.
    """
    def side(name: str) -> DataFrame:
        return vertex_table.select(F.col("paper_id").alias(f"{name}_id"), *[F.col(c).alias(f"{name}_{c}") for c in VERTEX_COLUMNS])

    return compared_vertices(pairs.join(side("source"), "source_id", "left").join(side("target"), "target_id", "left"))


def compared_vertices(pairs: DataFrame) -> DataFrame:
    """The features of ``graph_features`` in place of both papers' ``VERTEX_COLUMNS``, which the rows have as source_* and target_*."""
    ends = {f"{side}_{c}" for side in ("source", "target") for c in VERTEX_COLUMNS}
    return pairs.select(
        "source_id", "target_id", *[c for c in pairs.columns if c not in ends | {"source_id", "target_id"}],
        F.coalesce("source_pagerank", F.lit(0.0)).alias("source_pagerank"),
        F.coalesce("target_pagerank", F.lit(0.0)).alias("target_pagerank"),
        F.coalesce("source_in_degree", F.lit(0)).cast("int").alias("source_indegree"),
        F.coalesce("target_in_degree", F.lit(0)).cast("int").alias("target_indegree"),
        F.coalesce("source_out_degree", F.lit(0)).cast("int").alias("source_outdegree"),
        F.coalesce("target_out_degree", F.lit(0)).cast("int").alias("target_outdegree"),
        F.coalesce(F.col("target_degree") * F.col("source_degree"), F.lit(0)).cast("bigint")
        .alias("neighbour_similarity"),
    )


def preferential_attachment(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """score = total degree of target x total degree of source (0 when either is absent)."""
    deg = degrees(edges).select("paper_id", "degree")
    s = deg.select(F.col("paper_id").alias("source_id"), F.col("degree").alias("_sd"))
    t = deg.select(F.col("paper_id").alias("target_id"), F.col("degree").alias("_td"))
    rest = [c for c in pairs.columns if c not in ("source_id", "target_id")]
    return (pairs.join(s, "source_id", "left").join(t, "target_id", "left")
            .select("source_id", "target_id", *rest,
                    F.coalesce(F.col("_td") * F.col("_sd"), F.lit(0)).cast("bigint").alias("score")))
