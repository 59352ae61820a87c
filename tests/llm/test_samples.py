from pyspark.sql import functions as F

from citelink.llm.samples import smallest_hashes


def test_same_rows_as_a_full_ranking(spark):
    rows = spark.range(5000).withColumnRenamed("id", "key")
    ranked = [r["key"] for r in rows.orderBy(F.xxhash64("key"), "key").limit(100).collect()]
    assert [r["key"] for r in smallest_hashes(rows, "key", 100).collect()] == ranked


def test_small_and_empty_tables_are_taken_whole(spark):
    rows = spark.range(7).withColumnRenamed("id", "key")
    assert {r["key"] for r in smallest_hashes(rows, "key", 100).collect()} == set(range(7))
    assert smallest_hashes(rows.where("false"), "key", 100).count() == 0
