"""Each operator applied to stored tables: functions of a session and the folder that holds them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citelink.llm import bpe, decontamination, multiset_hash, near_duplicates, periodic_runs, personal_data, pseudo_likelihood, quality, repeated_passages, secret_scan, token_alignment, token_files, toxicity
from citelink.session import scratch_path, stored


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats of earlier passages, digest of the words kept."""
    kept = repeated_passages.remove_repeated_passages(_documents(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: number of BPE ids, digest of the ids and of the text that they decode to."""
    decoded = bpe.decode(bpe.encode(_documents(spark, tables_dir)))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' ids to Huffman-coded files and read back place, length and checksum of each document."""
    path = scratch_path(spark, "token-files")
    token_files.write_tokens(_documents(spark, tables_dir), path)
    return token_files.read_tokens(spark, path).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: measurements, failed rules as bits, and the verdicts of the first and the current policy."""
    ledger = quality.rule_ledger(_documents(spark, tables_dir))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality.passes("1")).alias("base_failed"), quality.passes("2").alias("kept"), "n_lines", "failed")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model learned from four fifths of the labels; the rest is held out by checksum of the id."""
    docs, labels = _documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = toxicity.score(docs, toxicity.train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of 4-word shingles, its group of near duplicates, and whether it stands for the group."""
    return near_duplicates.near_duplicate_groups(_documents(spark, tables_dir), shingle_words=4)


def leaked_test_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of documents and benchmark items that they contain, with the evidence."""
    return decontamination.find_test_items(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def _spans_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_report(found: DataFrame, kinds: list[str], base: Column) -> DataFrame:
    """Count the spans of each base kind, digest the base spans, and list all spans."""
    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, kinds), F.sha2(_spans_text(base), 256).alias("base_sha256"), _spans_text(F.col("spans")).alias("spans"))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: number of assigned, access and hex secrets, their digest, and all spans found."""
    kinds = ["assign", "access", "hex"]
    return _span_report(secret_scan.find_secrets(_documents(spark, tables_dir)), kinds, F.filter("spans", lambda s: s["kind"].isin(kinds)))


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: number of addresses, cards and phone numbers with a valid form, their digest, and all spans found."""
    docs = _documents(spark, tables_dir)
    found = personal_data.find_personal_data(docs, personal_data.train(docs))
    return _span_report(found, list(personal_data.KINDS), F.filter("spans", lambda s: s["exact"]))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: pseudo-log-likelihood under a model trained on all documents."""
    docs = _documents(spark, tables_dir)
    return pseudo_likelihood.score(docs, pseudo_likelihood.train(docs))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: tokens of two vocabularies, the groups that they form, and how common its overlapping id pairs are."""
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = token_alignment.align(_documents(spark, tables_dir)).withColumn("groups", digest)
    counted = token_alignment.count_links(stored(aligned, "token-alignment"))
    return counted.select(F.col("key").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its number of periodic runs, the longest one, and digests of all runs and of the text without repetitions."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    found = periodic_runs.find_runs(docs).withColumn("longest", longest).withColumn("length", -F.col("longest.shorter"))
    return found.select(F.col("key").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), "longest.start", "length", "longest.period",
                        F.floor(1000 * F.col("length") / F.col("longest.period")).alias("exponent_milli"),
                        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document's ``text`` and ``edited`` text, and how alike ``text`` is to ``edited`` and to ``next_text``."""
    text = {"a": "text", "b": "edited", "c": "next_text"}
    found = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                        *(multiset_hash.fingerprint(F.col(column)).alias(name) for name, column in text.items()))
    found = multiset_hash.likeness(multiset_hash.likeness(found, "a", "b", "near_edited"), "a", "c", "near_next")
    return found.select("doc_id", "n_chars", "edited_sha256", multiset_hash.written(F.col("a")).alias("fingerprint"),
                        multiset_hash.written(F.col("b")).alias("edited_fingerprint"), "near_edited", "near_next")
