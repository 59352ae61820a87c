import random

from citelink.llm import toxicity

# invented words stand for insults
BAD = ["grobnak", "zilvert", "plumtok"]


def texts(count, seed):
    pick = random.Random(seed)
    for i in range(count):
        words = [f"w{pick.randrange(300)}" for _ in range(pick.randrange(5, 80))]
        toxic = i % 4 == 0
        if toxic:
            words.insert(pick.randrange(len(words)), pick.choice(BAD).capitalize() + ",")
        yield " ".join(words), int(toxic)


def test_held_out_accuracy_and_odd_rows(spark, documents):
    rows = [(i, text, toxic) for i, (text, toxic) in enumerate(texts(1500, 1))]
    docs = documents(*[(i, x) for i, x, _ in rows], (None, "grobnak"), (1, None), (9000, ""), (9001, "w1 " * 100_000))
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 1000] + [(None, 1), (5, None), (7, 0)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    assert 0 < len(model[0]) < 3000
    found = [(r.doc_id, r.score) for r in toxicity.score(docs, model).collect()]
    assert len(found) == len(rows) + 4 and all(0 <= s <= 1 for _, s in found)
    truth = {i: y for i, _, y in rows if i >= 1000}
    assert sum((s >= 0.5) == truth[i] for i, s in found if i in truth) >= 0.97 * len(truth)
    assert all(s < 0.5 for i, s in found if i in (9000, 9001))


def test_no_labels_and_empty_table(spark, documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train(documents((1, "a")), none)
    assert [r.score for r in toxicity.score(documents((1, "a")), model).collect()] == [0.0]
    assert toxicity.score(documents(columns="doc_id long, text string"), model).collect() == []
