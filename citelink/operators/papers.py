"""Paper table cleaning: settle repeated ids and fill missing texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelink.functions import text as tx


#: Repeated ids are sent to every task up to this number (8 bytes each); beyond it they are joined by a shuffle.
MOST_SENT_IDS = 2_000_000


def first_version(papers: DataFrame) -> DataFrame:
    """One row per paper_id: the first of its rows by title, abstract, authors, year.

    Ordering is ascending with nulls first, texts compared byte for byte. Only
    rows of repeated ids are compared, by a partial (map-side) aggregation; all
    others pass through as they are, with no more columns than the caller reads.
    Rows with a null paper_id are dropped.
    """
    papers = papers.filter(F.col("paper_id").isNotNull())
    repeated = papers.groupBy("paper_id").count().filter("count > 1").select("paper_id")
    if repeated.limit(MOST_SENT_IDS + 1).count() <= MOST_SENT_IDS:
        repeated = F.broadcast(repeated)
    first = F.min(F.struct("title", "abstract", "authors", "year")).alias("v")
    settled = papers.join(repeated, "paper_id", "left_semi").groupBy("paper_id").agg(first)
    return (papers.join(repeated, "paper_id", "left_anti").select("paper_id", "title", "abstract", "authors", "year")
            .unionByName(settled.select("paper_id", "v.title", "v.abstract", "v.authors", "v.year")))


def fill_texts(papers: DataFrame, year_default: int | None = 0) -> DataFrame:
    """Replace missing texts with the fixed placeholders; a missing year with
    ``year_default`` (None keeps it missing)."""
    year = F.col("year") if year_default is None else F.coalesce(F.col("year"), F.lit(year_default))
    return papers.select(
        "paper_id",
        F.coalesce(F.col("title"), F.lit(tx.UNKNOWN_TITLE)).alias("title"),
        F.coalesce(F.col("abstract"), F.lit(tx.UNKNOWN_ABSTRACT)).alias("abstract"),
        F.coalesce(F.col("authors"), F.lit(tx.UNKNOWN_AUTHORS)).alias("authors"),
        year.cast("int").alias("year"),
    )


def clean_papers(papers: DataFrame, year_default: int | None = 0) -> DataFrame:
    """The paper table every text feature reads: one filled row per paper_id."""
    return fill_texts(first_version(papers), year_default)


def repeated_ids(papers: DataFrame) -> DataFrame:
    """Paper ids on two or more rows, with their row count and distinct versions.

    A version is a distinct (title, abstract, authors, year) tuple, two nulls
    counting as equal.
    """
    # Count rows per id first (only ids move), then shuffle the full texts of
    # the few repeated ids alone to count their versions.
    rows = (papers.filter(F.col("paper_id").isNotNull())
            .groupBy("paper_id").agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") >= 2))
    versions = (papers.join(rows.select("paper_id"), "paper_id", "left_semi")
                .groupBy("paper_id", "title", "abstract", "authors", "year").count()
                .groupBy("paper_id").agg(F.count(F.lit(1)).alias("versions")))
    return rows.join(versions, "paper_id").select("paper_id", "rows", "versions")
