"""Named queries: validating loads of the input tables and file exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citelink.operators import sampling
from citelink.plans import sql, tables
from citelink.session import scratch_path
from citelink.sources import ingest, readers, schemas, writers


def load_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean paper table (repeated ids settled, texts filled, year kept) as written."""
    return ingest.load_papers(tables.papers_raw(spark, tables_dir), scratch_path(spark, "ingest")).valid


LOAD_PAPERS_SQL = "with " + sql.CLEAN_PAPERS + """
select c.paper_id, c.title, c.abstract, c.authors, f.year
from clean_papers c join first_papers f using (paper_id)"""


def load_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge table: every citation row with both ids, as written."""
    return ingest.load_citations(tables.citations(spark, tables_dir), scratch_path(spark, "ingest")).valid


LOAD_CITATIONS_SQL = "select * from citations where citing_id is not null and cited_id is not null"


def load_labelled_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training pairs with known ids and a 0/1 label, as written."""
    return ingest.load_pairs(tables.labelled_pairs(spark, tables_dir), tables.papers_raw(spark, tables_dir),
                             scratch_path(spark, "ingest"), "labelled_pairs", labelled=True).valid


LOAD_LABELLED_PAIRS_SQL = """
with known as (select distinct paper_id from papers where paper_id is not null)
select source_id, target_id, edge from labelled_pairs
where source_id in (select paper_id from known) and target_id in (select paper_id from known)
  and edge in (0, 1)"""


def load_candidate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate pairs with known ids, as written."""
    return ingest.load_pairs(tables.candidate_pairs(spark, tables_dir), tables.papers_raw(spark, tables_dir),
                             scratch_path(spark, "ingest"), "candidate_pairs", labelled=False).valid


LOAD_CANDIDATE_PAIRS_SQL = """
with known as (select distinct paper_id from papers where paper_id is not null)
select source_id, target_id from candidate_pairs
where source_id in (select paper_id from known) and target_id in (select paper_id from known)"""


def feature_table_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate feature table written as gzip CSV with a header and read back."""
    path = scratch_path(spark, "features-csv")
    feats = tables.candidate_text_features(spark, tables_dir)
    writers.write_features(feats, path)
    return readers.read_features(spark, path, schemas.CANDIDATE_FEATURES)


FEATURE_TABLE_EXPORT_SQL = "with " + sql.CANDIDATE_FEATURES + "\nselect * from candidate_features"


def pair_list_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampled ids written one per line and all pairs written space separated, both read back."""
    base = scratch_path(spark, "pair-lists")
    sample = sampling.sample_nodes(sampling.edge_nodes(tables.citations(spark, tables_dir)))
    writers.write_ids(sample, f"{base}/ids")
    ids = readers.read_ids(spark, f"{base}/ids").join(sample, "paper_id")  # the file has no order: the sample's own decides which id comes first
    writers.write_pairs(sampling.all_pairs(ids), f"{base}/pairs")
    back = readers.read_pairs(spark, f"{base}/pairs", sep=" ", schema=schemas.CANDIDATE_PAIRS)
    return back
