"""Inputs shared by the named queries: the four tables of a folder and the
standard derived tables (clean papers, node table, edge table, features)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelink.operators import graph, labels, pair_features, papers
from citelink.sources import readers


def papers_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.read_table(spark, tables_dir, "papers")


def citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.read_table(spark, tables_dir, "citations")


def labelled_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.read_table(spark, tables_dir, "labelled_pairs")


def candidate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.read_table(spark, tables_dir, "candidate_pairs")


def clean_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return papers.clean_papers(papers_raw(spark, tables_dir))


def text_index(spark: SparkSession, tables_dir: str) -> pair_features.TextIndex:
    return pair_features.text_index(clean_papers(spark, tables_dir))


def citation_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.edges_from_citations(citations(spark, tables_dir))


def valid_labelled_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled pairs whose label is 0 or 1 (unknown ids drop out in the feature joins)."""
    return labelled_pairs(spark, tables_dir).filter(F.col("edge").isin(0, 1))


def candidate_text_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate pairs with the five text features and the citation label."""
    feats = pair_features.text_features(candidate_pairs(spark, tables_dir), text_index(spark, tables_dir).checkpointed())
    return labels.edge_label(feats, citations(spark, tables_dir))


def labelled_text_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled pairs (label 0/1) with the five text features, edge kept."""
    return pair_features.text_features(valid_labelled_pairs(spark, tables_dir), text_index(spark, tables_dir).checkpointed())
