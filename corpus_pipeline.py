"""From raw documents to a cleaned, encoded training corpus, one stored stage after another.

Each stage takes the documents that the one before it left. All but the last
return the columns of the documents table and ``corpus_row``, which the first one adds:
it tells rows apart that share a ``doc_id`` or have none. A column that already has
this name is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelink.llm import bpe, decontamination, near_duplicates, personal_data, quality
from citelink.session import scratch_path, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the current quality policy accepts, each with a number of its own."""
    ledger = quality.rule_ledger(docs.withColumn("row", F.struct(*docs.columns)), key="row")
    return ledger.where(quality.passes("2")).select("row.*").withColumn("corpus_row", F.monotonically_increasing_id())


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, by five-word shingles and a similarity of 0.8."""
    groups = near_duplicates.near_duplicate_groups(docs, key="corpus_row").select("corpus_row", "component_id").join(docs.select("corpus_row", "doc_id"), "corpus_row")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "corpus_row")).alias("first"))
    return docs.join(first.select("first.corpus_row"), "corpus_row", "left_semi").select(docs.columns)


def drop_leaked_tests(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark item in them."""
    found = decontamination.find_test_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), key="corpus_row")
    # stored first, so that the join knows how few rows these are and the texts stay where they are
    leaked = stored(found.select("corpus_row").distinct(), "leaked-rows")
    return docs.join(leaked, "corpus_row", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind; ``n_chars`` follows the text."""
    model, columns = personal_data.train(docs, key="corpus_row"), docs.columns
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = personal_data.find_personal_data(rows, model, key="row")
    out = found.select(*(personal_data.mask(F.col("row.text"), F.col("spans")).alias(c) if c == "text" else F.col("row")[c].alias(c) for c in columns))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    # stored between, so that no task needs two Python workers with a vocabulary each
    decoded = bpe.decode(stored(bpe.encode(docs), "token-ids"))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_leaked_tests),
    ("personal_data", mask_personal_data),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
