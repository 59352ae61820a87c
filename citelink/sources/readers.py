"""Readers for the formats the link-prediction jobs exchange.

All readers take a declared schema; none infers types. Parquet is the default
storage; the delimited formats cover the text files the original programs
read and write (space separated pair lists, comma separated node and feature
tables, headerless point files, white-space separated edge lists, id lists).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citelink.sources import records, schemas


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the four input tables as Parquet with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_pairs(spark: SparkSession, path: str, sep: str = " ", labelled: bool = False,
               schema: T.StructType | None = None, as_text: bool = False) -> DataFrame:
    """Read a delimited pair list with a header (Source Target [Edge]).

    ``as_text`` reads every column as a string (no conversion at all), for
    files whose ids or labels are not clean integers.
    """
    if schema is None:
        schema = schemas.LABELLED_PAIRS if labelled else schemas.CANDIDATE_PAIRS
    if as_text:
        schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    return (spark.read.schema(schema).option("header", True).option("sep", sep)
            .option("mode", "PERMISSIVE").csv(path))


def read_papers(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read comma-separated papers with a header; returns them and the records that do not fit the schema.

    Quoted texts may hold line breaks; large files are read in parallel all the same.
    """
    return records.parse_records(records.read_records(spark, path), schemas.PAPERS)


def read_links(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read lines of ``src dst`` and further fields, separated by spaces or tabs.

    Returns (src, dst, rest) with the third field or null, and the lines (value) that do
    not begin with two 64-bit integers. Lines that start with ``#`` are comments.
    """
    lines = spark.read.text(path).where(~F.col("value").startswith("#"))
    fields = F.split(F.regexp_replace("value", r"^[ \t]+", ""), r"[ \t]+")
    read = lines.select("value", *(F.when(F.get(fields, F.lit(i)).rlike(r"^[+-]?\d+$"), F.get(fields, F.lit(i)).try_cast("bigint")).alias(name) for i, name in enumerate(("src", "dst"))),
                        F.get(fields, F.lit(2)).alias("rest"))
    fits = F.col("src").isNotNull() & F.col("dst").isNotNull()
    return read.where(fits).select("src", "dst", "rest"), read.where(~fits).select("value")


def read_features(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a (possibly gzip compressed) feature CSV with a header.

    ``NaN`` cells read back as double NaN, so a written feature table reads
    back to the same rows.
    """
    return (spark.read.schema(schema).option("header", True)
            .option("nanValue", "NaN").csv(path))


def read_points(spark: SparkSession, path: str, n_features: int = 5) -> DataFrame:
    """Read a headerless comma separated file of numeric points (x1..xn)."""
    schema = T.StructType([T.StructField(f"x{i}", T.DoubleType()) for i in range(1, n_features + 1)])
    return spark.read.schema(schema).option("header", False).option("nanValue", "NaN").csv(path)


def read_labelled_points(spark: SparkSession, path: str, n_features: int = 5) -> DataFrame:
    """Read a headerless comma separated file of labelled points: label, x1..xn."""
    fields = [T.StructField("label", T.IntegerType())]
    fields += [T.StructField(f"x{i}", T.DoubleType()) for i in range(1, n_features + 1)]
    return (spark.read.schema(T.StructType(fields)).option("header", False)
            .option("nanValue", "NaN").csv(path))


def read_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """The links of ``read_links`` as (src, dst); repeated edges, self loops and orientation are kept."""
    return read_links(spark, path)[0].select("src", "dst")


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read a file of ids, one per line."""
    return spark.read.schema(schemas.IDS).option("header", False).csv(path)


def load_model(path: str, kind: str):
    """Load a saved model or pipeline; ``kind`` names the model class."""
    from citelink.operators import learning
    return learning.model_class(kind).load(path)
