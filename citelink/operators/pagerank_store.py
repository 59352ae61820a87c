"""Resumable PageRank: what vertices gained is written after every round.

Layout under ``state_dir``: ``gains/round-NNNNNN`` holds the (id, delta) rows of
that round and ``completed`` is an append-only table of completed round numbers. A
round is recorded only after its gains are fully written, so a stopped job resumes
from the last complete round and runs the same rounds an uninterrupted job would.
Reading the gains back also cuts the lineage, so no other checkpoint is needed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelink.operators import graph

GAINS = "id bigint, delta double"


def _gains_path(state_dir: str, round_no: int) -> str:
    return f"{state_dir.rstrip('/')}/gains/round-{round_no:06d}"


def _completed_path(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/completed"


def last_round(spark, state_dir: str) -> int | None:
    """The last completed round saved under ``state_dir``, or None."""
    try:
        row = spark.read.parquet(_completed_path(state_dir)).agg(F.max("round").alias("r")).first()
    except AnalysisException:
        return None
    return None if row is None or row["r"] is None else int(row["r"])


def run(edges: DataFrame, state_dir: str, tol: float = graph.DEFAULT_TOL, reset: float = graph.DEFAULT_RESET,
        stop_after: int | None = None) -> tuple[DataFrame, int]:
    """Run or resume PageRank with state in ``state_dir``; return (ranks, rounds so far).

    ``stop_after`` stops once that many rounds in total are complete (a
    planned stop); calling ``run`` again with the same folder continues.
    """
    spark = edges.sparkSession

    def saved(*rounds: int) -> DataFrame:
        return spark.read.schema(GAINS).parquet(*[_gains_path(state_dir, r) for r in rounds])

    def save(gains: DataFrame, round_no: int) -> DataFrame | None:
        gains.write.mode("overwrite").parquet(_gains_path(state_dir, round_no))
        if saved(round_no).isEmpty():
            return None
        spark.range(round_no, round_no + 1, 1, 1).select(F.col("id").cast("int").alias("round")).write.mode("append").parquet(_completed_path(state_dir))
        return saved(round_no)

    done = last_round(spark, state_dir)
    rounds = graph.run_rounds(edges, save, tol, reset, stop_after, None if done is None else saved(done), done or 0)
    return graph.rescale(graph.summed_gains(saved(*range(rounds + 1)))), rounds
