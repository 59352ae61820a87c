"""Validating ingest of the four input tables.

Each loader reads with a declared schema, splits rows into valid and
quarantined (with a reason), writes both, and returns the valid table read
back from storage, so downstream jobs start from a written table rather than
from the raw scan's lineage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelink.operators import papers as paper_ops
from citelink.sources import readers, writers


@dataclass
class IngestResult:
    valid: DataFrame
    quarantine: DataFrame
    report: DataFrame | None = None


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _reason(*checks) -> F.Column:
    """First failing check's reason, or null when the row is valid."""
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def load_papers(raw: DataFrame, out_dir: str) -> IngestResult:
    """Settle repeated ids and fill missing texts (year kept as is).

    Writes ``papers`` (one row per paper_id), ``papers_quarantine`` (rows
    with a null paper_id) and ``papers_repeated_ids`` (ids on several rows).
    """
    out = out_dir.rstrip("/")
    quarantine = raw.filter(F.col("paper_id").isNull()).withColumn("reason", F.lit("null paper_id"))
    clean = paper_ops.clean_papers(raw, year_default=None)
    report = paper_ops.repeated_ids(raw)
    return IngestResult(valid=_write(clean, f"{out}/papers"),
                        quarantine=_write(quarantine, f"{out}/papers_quarantine"),
                        report=_write(report, f"{out}/papers_repeated_ids"))


def load_papers_file(spark: SparkSession, path: str, out_dir: str) -> IngestResult:
    """``load_papers`` of comma-separated text. Records that do not fit the schema are written to ``papers_file_quarantine``."""
    raw, broken = readers.read_papers(spark, path)
    loaded = load_papers(raw, out_dir)
    return IngestResult(loaded.valid, _write(broken, f"{out_dir.rstrip('/')}/papers_file_quarantine"), loaded.report)


#: The first line of a training pair file.
PAIR_HEADER = "Source Target Edge"


def load_edge_files(spark: SparkSession, training: str, citations: str, out_dir: str) -> IngestResult:
    """Load links from the training pair file and the citation edge list into one edge table.

    (origin, src, dst): 'training' for pairs whose third field is 1, 'citations' for
    every edge. Repeats, self links and orientation are kept. The training links are
    also written as a headerless edge list (``training_edges``), and lines without two
    integer ids as ``edges_quarantine``.
    """
    out = out_dir.rstrip("/")
    pairs, odd_pairs = readers.read_links(spark, training)
    edges, odd_edges = readers.read_links(spark, citations)
    links = pairs.where(F.col("rest") == "1").select("src", "dst")
    writers.write_edges(links, f"{out}/training_edges")
    table = (readers.read_edge_list(spark, f"{out}/training_edges").select(F.lit("training").alias("origin"), "src", "dst")
             .unionByName(edges.select(F.lit("citations").alias("origin"), "src", "dst")))
    odd = odd_pairs.where(F.col("value") != PAIR_HEADER).withColumn("origin", F.lit("training")).unionByName(odd_edges.withColumn("origin", F.lit("citations")))
    return IngestResult(_write(table, f"{out}/edges"), _write(odd, f"{out}/edges_quarantine"))


def load_citations(raw: DataFrame, out_dir: str) -> IngestResult:
    """Keep every row with both ids (repeats, self citations, unknown ids stay)."""
    out = out_dir.rstrip("/")
    ok = F.col("citing_id").isNotNull() & F.col("cited_id").isNotNull()
    quarantine = raw.filter(~ok).withColumn("reason", F.lit("null id"))
    return IngestResult(valid=_write(raw.filter(ok), f"{out}/citations"),
                        quarantine=_write(quarantine, f"{out}/citations_quarantine"))


def _flag_known(pairs: DataFrame, papers: DataFrame) -> DataFrame:
    known = papers.filter(F.col("paper_id").isNotNull()).select("paper_id").distinct()
    ks = known.select(F.col("paper_id").alias("source_id"), F.lit(True).alias("_ks"))
    kt = known.select(F.col("paper_id").alias("target_id"), F.lit(True).alias("_kt"))
    return pairs.join(ks, "source_id", "left").join(kt, "target_id", "left")


def load_pairs(raw: DataFrame, papers: DataFrame, out_dir: str, name: str, labelled: bool) -> IngestResult:
    """Keep pair rows whose ids are present in ``papers`` (and, when labelled, whose edge is 0 or 1).

    Repeated rows stay and orientation is kept; invalid rows go to
    ``<name>_quarantine`` with the first failing reason.
    """
    out = out_dir.rstrip("/")
    flagged = _flag_known(raw, papers)
    checks = [(F.col("source_id").isNull() | F.col("target_id").isNull(), "null id"),
              (F.col("_ks").isNull(), "unknown source_id"),
              (F.col("_kt").isNull(), "unknown target_id")]
    if labelled:
        checks.append((F.col("edge").isNull() | ~F.col("edge").isin(0, 1), "edge not 0 or 1"))
    tagged = flagged.withColumn("reason", _reason(*checks))
    cols = raw.columns
    valid = tagged.filter(F.col("reason").isNull()).select(*cols)
    quarantine = tagged.filter(F.col("reason").isNotNull()).select(*cols, "reason")
    return IngestResult(valid=_write(valid, f"{out}/{name}"), quarantine=_write(quarantine, f"{out}/{name}_quarantine"))
