import random

import corpus_pipeline


def test_stages_take_effect(spark, scratch):
    pick = random.Random(1)
    prose = lambda n: " ".join(f"w{pick.randrange(9000)}" for _ in range(n))
    item, first = prose(30), prose(80)
    # the address is made up for the test
    texts = [first, first + " more", "junk " * 90, "short", prose(50) + " " + item, prose(60) + " someone@mail.example.com", None, "", prose(3000)]
    unnamed, other = prose(70), prose(90)
    rows = [(i, x, "en", "s", len(x or "")) for i, x in enumerate(texts)] + [(8, texts[8], "en", "s", 1), (8, other, "en", "s", 1), (None, unnamed, "en", "s", 1), (None, texts[8], "en", "s", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = sorted(((r.doc_id, r.decoded) for r in corpus_pipeline.run(spark, scratch).collect()), key=repr)
    assert found == sorted([(0, first), (5, texts[5].replace("someone@mail.example.com", "[email]")), (8, texts[8]), (8, other), (None, unnamed)], key=repr)


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []


def test_a_column_with_the_name_of_the_row_number_is_replaced(spark):
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(1, text, "mine", "own")], "doc_id long, text string, corpus_row string, row string")
    kept = corpus_pipeline.keep_good_texts(spark, docs, "")
    assert sorted(kept.columns) == ["corpus_row", "doc_id", "row", "text"] and dict(kept.dtypes)["corpus_row"] == "bigint" and kept.first()["row"] == "own"
