import pytest
from pyspark.sql import functions as F

from citelink.llm import multiset_hash, queries


def texts(spark, *rows):
    return spark.createDataFrame(list(rows), "x string, y string").select(
        multiset_hash.fingerprint(F.col("x")).alias("x"), multiset_hash.fingerprint(F.col("y")).alias("y"))


def test_order_of_paragraphs_does_not_matter_but_all_else_does(spark):
    rows = [("a b\nc d e f g\nh", "h\na b\nc d e f g", True), ("", None, True), ("a b", "a  b", False), ("a b", "b a", False),
            ("a\na\nb", "a\nb\nb", False), ("a\n", "a", False), (" ", "", False), ("é\nx", "x\né", True)]
    found = texts(spark, *(r[:2] for r in rows)).select(multiset_hash.written(F.col("x")) == multiset_hash.written(F.col("y"))).collect()
    assert [r[0] for r in found] == [r[2] for r in rows]


def test_paragraphs_are_added_and_removed_without_the_text(spark):
    one, other = "first one here\n\nsecond " * 900, "third\nsecond one, and a good many more words"
    found = texts(spark, (one, other)).withColumn("both", multiset_hash.fingerprint(F.lit(f"{other}\n{one}")))
    x, y, both = F.col("x"), F.col("y"), F.col("both")
    assert found.select(multiset_hash.add(x, y) == both, multiset_hash.remove(both, y) == x, multiset_hash.remove(both, x) == y).first() == (True, True, True)


@pytest.mark.parametrize("words", [400, 40_000])
def test_likeness_is_the_common_share(spark, words):
    text = lambda start, size: " ".join(f"w{i}" for i in range(start, start + size))
    found = texts(spark, *((text(0, words), text(0, int(words * share)) + " " + text(10**6, words - int(words * share))) for share in (0, 0.25, 0.5, 0.9, 1)))
    near = [r.near for r in multiset_hash.likeness(found, "x", "y", "near").collect()]
    assert near == pytest.approx([0, 0.25, 0.5, 0.9, 1], abs=0.25) and near[-1] > 0.98


def test_short_texts(spark):
    found = multiset_hash.likeness(texts(spark, ("", None), ("", " "), ("", "a"), ("a", "a"), ("\n", "\n")), "x", "y", "near")
    assert [r.near for r in found.collect()] == [1, 0, 0, 1, 1]


def test_report_runs_without_python_workers(spark):
    docs = spark.createDataFrame([(1, "a b", "a c", "d")], "doc_id long, text string, edited string, next_text string")
    report = queries.fingerprint_report(docs)
    assert "Python" not in report._jdf.queryExecution().toString() and report.first().n_chars == 3
    assert queries.fingerprint_report(docs.limit(0)).collect() == []
