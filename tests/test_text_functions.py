import math

import pytest
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from citelink.functions import text as tx
from citelink.functions import vectors


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("v")).collect()]


@pytest.mark.parametrize("text,raw,kept", [
    (" A  b\tThe c  ", ["", "a", "", "b", "the", "c"], ["", "", "b", "c"]),
    ("", [""], [""]),
    ("the of", ["the", "of"], []),
    ("   ", [], []),
    ("Line\nbreak\r\nX", ["line", "break", "", "x"], ["line", "break", "", "x"]),
    ("ÉCOLE d'été", ["école", "d'été"], ["école", "d'été"]),
])
def test_tokenize_and_stop_words(spark, text, raw, kept):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(tx.tokenize(F.col("t")).alias("raw"), tx.terms(F.col("t")).alias("kept")).first()
    assert row["raw"] == raw
    assert row["kept"] == kept


def test_null_text_stays_null(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(tx.terms(F.col("t"))).first()[0] is None


def test_tokenizer_matches_spark_ml_on_abstracts(spark, sf01):
    papers = spark.read.parquet(f"{sf01}/papers.parquet").filter(F.col("abstract").isNotNull())
    ml = Tokenizer(inputCol="abstract", outputCol="raw").transform(papers)
    ml = StopWordsRemover(inputCol="raw", outputCol="ml").transform(ml)
    mismatches = ml.filter(F.col("ml") != tx.terms(F.col("abstract"))).count()
    assert mismatches == 0


def test_stop_word_list_is_spark_default(spark):
    assert tx.STOP_WORDS == StopWordsRemover.loadDefaultStopWords("english")


def test_overlap_counts_target_repeats(spark):
    rows = [(["x", "x", "y"], ["x"]), (["x"], ["x", "x", "y"]), (["", "a"], [""]), ([], ["a"])]
    got = _one(spark, tx.overlap_count(F.col("t"), F.col("s")), rows, "t array<string>, s array<string>")
    assert got == [2, 1, 1, 0]


def test_either_contains(spark):
    rows = [("src1", "src11"), ("src11", "src1"), ("K. Lam", "k. lam"), ("", "abc"),
            ("Unknown Authors", "Unknown Authors")]
    got = _one(spark, tx.either_contains(F.col("a"), F.col("b")), rows, "a string, b string")
    assert got == [1, 1, 0, 1, 1]


def test_set_cosine_guards_empty_sets(spark):
    rows = [(2, 4, 4), (0, 0, 3), (1, 1, 1)]
    got = _one(spark, tx.set_cosine(F.col("i"), F.col("a"), F.col("b")), rows, "i int, a int, b int")
    assert got[0] == pytest.approx(0.5)
    assert math.isnan(got[1])
    assert got[2] == 1.0


def test_dense_cosine_and_length_check(spark):
    rows = [([1, 2, 3], [1, 2, 3]), ([1, 0], [0, 1]), ([0, 0], [1, 1])]
    got = _one(spark, vectors.dense_cosine(F.col("a"), F.col("b")), rows, "a array<int>, b array<int>")
    assert got[0] == pytest.approx(1.0)
    assert got[1] == 0.0
    assert math.isnan(got[2])
    bad = spark.createDataFrame([([1, 2], [1])], "a array<int>, b array<int>")
    with pytest.raises(Exception):
        bad.select(vectors.dot(F.col("a"), F.col("b"))).collect()
