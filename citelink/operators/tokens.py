"""Token tables: tokenized texts, the abstract vocabulary and per-paper term sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citelink.functions import text as tx

# Vocabulary cap of the bag-of-words feature (Spark's CountVectorizer default).
VOCABULARY_CAP = 1 << 18


def tokenized(papers: DataFrame, column: str) -> DataFrame:
    """paper_id, raw_count (tokens before stop-word removal) and tokens of ``column``."""
    raw = tx.tokenize(F.col(column))
    return (papers.select("paper_id", raw.alias("_raw"))
            .select("paper_id", F.size("_raw").cast("int").alias("raw_count"),
                    tx.remove_stop_words(F.col("_raw")).alias("tokens")))


def _spread(papers: DataFrame) -> DataFrame:
    """Deal out the rows of a small file that would keep only a few cores busy."""
    cores = papers.sparkSession.sparkContext.defaultParallelism
    return papers.repartition(cores) if papers.rdd.getNumPartitions() < cores else papers


def term_counts(papers: DataFrame, column: str = "abstract") -> DataFrame:
    """(paper_id, term, n): how often each distinct term occurs in a paper's text.

    A paper is one row, so its terms are sorted and counted in place; only the
    distinct ones become rows, and nothing is shuffled.
    """
    rows = _spread(papers.select("paper_id", column)).select("paper_id", F.sort_array(tx.terms(F.col(column))).alias("terms"))
    # where a term differs from the one before it, a new one begins
    begins = F.filter(F.sequence(F.lit(0), F.size("terms") - 1), lambda i: ~F.get("terms", i).eqNullSafe(F.get("terms", i - 1)))
    # a text without terms gets no list, so no rows; a filter on the terms would split every text twice
    rows = rows.select("paper_id", "terms", F.when(F.size("terms") > 0, begins).alias("begins"))
    ends = F.concat(F.slice("begins", F.lit(2), F.size("begins")), F.array(F.size("terms")))
    counted = F.zip_with("begins", ends, lambda i, end: F.struct(F.get("terms", i).alias("term"), (end - i).cast("bigint").alias("n")))
    return rows.select("paper_id", F.explode(counted).alias("x")).select("paper_id", "x.*")


def vocabulary(counts: DataFrame, cap: int = VOCABULARY_CAP) -> DataFrame:
    """Terms ranked by total occurrences (ties by term), at most ``cap`` rows.

    ``counts`` is a ``term_counts`` table. The number of terms for each count of
    occurrences tells below which count no term can make it. Only terms at or
    above that count are ranked, so the task that ranks them gets ``cap`` rows and
    the ties at the cut, not the best ``cap`` rows of every partition.
    """
    totals = (counts.groupBy("term")
              .agg(F.sum("n").cast("bigint").alias("occurrences"),
                   F.count(F.lit(1)).cast("bigint").alias("papers")))
    # one row for each number of occurrences, of which there are far fewer than terms
    above = F.sum("terms").over(Window.orderBy(F.desc("occurrences")))
    cut = (totals.groupBy("occurrences").agg(F.count(F.lit(1)).alias("terms"))
           .withColumn("above", above).filter(F.col("above") >= cap)
           .agg(F.coalesce(F.max("occurrences"), F.lit(0)).alias("cut")))
    order = [F.col("occurrences").desc(), F.col("term").asc()]
    top = totals.filter(F.col("occurrences") >= cut.scalar()).orderBy(*order).limit(cap)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def vocabulary_terms(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """(paper_id, term, n, in_vocab, rank): term counts flagged by vocabulary membership, with the rank there.

    The vocabulary goes to every task: its cap bounds it to a few MB, and the
    term counts stay where they are instead of meeting on frequent terms.
    """
    flagged = F.broadcast(vocab.select("term", "rank", F.lit(1).alias("in_vocab")))
    return (counts.join(flagged, "term", "left")
            .select("paper_id", "term", "n", F.coalesce("in_vocab", F.lit(0)).alias("in_vocab"), "rank"))


def term_sets(terms: DataFrame) -> DataFrame:
    """Per paper the sorted distinct abstract terms inside the vocabulary.

    ``terms`` is a ``vocabulary_terms`` table. Papers whose terms all fall outside
    the vocabulary get no row here; callers that need every paper left-join and
    read a missing set as empty.
    """
    return (terms.filter("in_vocab = 1").groupBy("paper_id")
            .agg(F.array_sort(F.collect_list("term")).alias("terms"))
            .withColumn("term_count", F.size("terms").cast("int")))
