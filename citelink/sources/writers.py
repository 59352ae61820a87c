"""Writers (sinks) for feature tables, point files, id and pair lists, models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_features(df: DataFrame, path: str) -> None:
    """Write a feature table as gzip CSV with a header, replacing ``path``.

    NaN doubles are written as ``NaN`` and read back by ``read_features``.
    Doubles are written with Java's shortest round-trip form, so they read
    back exactly.
    """
    (df.write.mode("overwrite").option("header", True).option("compression", "gzip")
     .option("nanValue", "NaN").csv(path))


def write_papers(df: DataFrame, path: str) -> None:
    """Write papers as comma-separated text with a header; ``records`` reads any text back unchanged.

    Fields with commas, quotes or line breaks stand in quotes. A null is nothing
    between two commas, an empty string two quotes.
    """
    (df.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"').option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_edges(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a two-column edge list without a header, space separated.

    ``single_file`` coalesces to one output file; use it only for small lists.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", False).option("sep", " ").csv(path)


def write_points(df: DataFrame, path: str, cols: list[str]) -> None:
    """Write headerless comma separated numeric points, columns in ``cols`` order."""
    (df.select(*[F.col(c).cast("double") for c in cols]).write.mode("overwrite")
     .option("header", False).option("nanValue", "NaN").csv(path))


def write_labelled_points(df: DataFrame, path: str, label: str, cols: list[str]) -> None:
    """Write headerless labelled points: integer label first, then ``cols``."""
    (df.select(F.col(label).cast("int"), *[F.col(c).cast("double") for c in cols])
     .write.mode("overwrite").option("header", False).option("nanValue", "NaN").csv(path))


def write_ids(df: DataFrame, path: str, col: str = "paper_id") -> None:
    """Write ids one per line."""
    df.select(F.col(col).cast("string")).write.mode("overwrite").text(path)


def write_pairs(df: DataFrame, path: str, source: str = "source_id", target: str = "target_id", edge: str | None = None) -> None:
    """Write a pair list space separated with the header ``Source Target``, and ``Edge`` if that column is named."""
    names = {source: "Source", target: "Target"} | ({edge: "Edge"} if edge else {})
    (df.select(*(F.col(c).alias(name) for c, name in names.items()))
     .write.mode("overwrite").option("header", True).option("sep", " ").csv(path))


def save_model(model, path: str) -> None:
    """Save a fitted model or pipeline, replacing anything at ``path``."""
    model.write().overwrite().save(path)
