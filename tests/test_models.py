import math

import pytest
from pyspark.sql import functions as F

from citelink.operators import evaluation, learning
from citelink.plans import models
from citelink.sources import readers
from citelink.sources.schemas import SUPERVISED_SLOTS


def test_assemble_skips_null_and_nan(spark):
    df = spark.createDataFrame([(1, 2, 1, 0.5, 3), (1, 3, 0, float("nan"), 1), (2, 3, 1, 0.1, None)],
                               "source_id bigint, target_id bigint, label int, a double, b int")
    rows = learning.assemble(df, ["a", "b"]).collect()
    assert [(r["source_id"], r["target_id"], r["features"]) for r in rows] == [(1, 2, [0.5, 3.0])]
    kept, removed = learning.skip_invalid(df, ["a", "b"])
    assert kept.count() == 1 and removed.count() == 2


def test_categorical_slots(spark):
    df = spark.createDataFrame([([1.0, 5.0], ), ([2.0, 5.0], ), ([3.0, 6.0], ), ([4.0, 5.0], ), ([9.0, 5.0], )],
                               "features array<double>")
    got = {r["slot"]: (r["distinct_values"], r["categorical"]) for r in learning.categorical_slots(df, 2).collect()}
    assert got == {0: (5, False), 1: (2, True)}


def test_trees_get_few_partitions_however_many_rows():
    found = [learning.training_partitions(n) for n in (0, 249_999, 250_000, 15_000_000, 90_000_000)]
    assert found == [8, 8, 12, 12, 48]


@pytest.fixture(scope="module")
def supervised(spark, sf001):
    data = models.supervised_data(spark, sf001)
    return models.SupervisedData(train=data.train.checkpoint(), test=data.test.checkpoint())


def _majority_f1(df):
    counts = {r[0]: r[1] for r in df.groupBy("label").count().collect()}
    major = max(counts, key=counts.get)
    base = df.withColumn("prediction", F.lit(float(major)))
    return evaluation.metrics(base, "standard").first()["weighted_f1"]


def test_logistic_regression_beats_majority(supervised):
    run = models.run_classifier("logistic_regression", supervised, evaluate=False)
    pred = run.test_predictions
    assert pred.columns == ["source_id", "target_id", "label", "prediction"]
    f1 = evaluation.metrics(pred, "standard").first()["weighted_f1"]
    assert f1 > _majority_f1(pred)


def test_boosted_trees_save_and_reload(supervised, scratch):
    path = f"{scratch}/gbt"
    run = models.run_classifier("boosted_trees", supervised, path, evaluate=False)
    loaded = readers.load_model(path, "boosted_trees")
    test = learning.with_vector(learning.assemble(supervised.test, SUPERVISED_SLOTS))
    a = {(r[0], r[1], i): r[2] for i, r in enumerate(run.model.transform(test)
                                                     .select("source_id", "target_id", "prediction").collect())}
    b = {(r[0], r[1], i): r[2] for i, r in enumerate(loaded.transform(test)
                                                     .select("source_id", "target_id", "prediction").collect())}
    assert a == b
    f1 = evaluation.metrics(run.test_predictions, "standard").first()["weighted_f1"]
    assert f1 > _majority_f1(run.test_predictions)
    assert not math.isnan(f1)


def test_kmeans_cluster_ids(spark, sf001):
    rows = models.assemble_text(spark, sf001)
    run = models.run_clusterer("kmeans", rows)
    ids = {r[0] for r in run.test_predictions.select("cluster").distinct().collect()}
    assert ids <= {0, 1}
    again = models.run_clusterer("kmeans", rows)
    assert sorted(map(tuple, again.test_predictions.collect())) == sorted(map(tuple, run.test_predictions.collect()))


@pytest.mark.parametrize("kind,settings", [("linear_svm", {"maxIter": 200}), ("neural_network", {"maxIter": 200}), ("random_forest", {"maxDepth": 6})])
def test_other_classifiers_are_no_worse_than_the_majority(supervised, kind, settings):
    run = models.run_classifier(kind, supervised, evaluate=True, **settings)
    f1 = evaluation.metrics(run.train_predictions, "standard").first()["weighted_f1"]
    assert f1 >= _majority_f1(run.train_predictions) and run.test_predictions.where("prediction not in (0.0, 1.0)").count() == 0


@pytest.mark.parametrize("kind", ["kmeans", "bisecting_kmeans"])
def test_clusterers_tell_two_distant_groups_apart(spark, kind):
    rows = [(i, i % 2, i % 2, [5.0 * (i % 2) + (i * 7 % 10) / 10, (i * 3 % 10) / 10]) for i in range(80)]
    table = spark.createDataFrame(rows, "source_id bigint, target_id bigint, label int, features array<double>")
    found = models.run_clusterer(kind, table).test_predictions.groupBy("label").agg(F.collect_set("cluster").alias("c")).collect()
    assert sorted(r.c for r in found) == [[0], [1]]


def test_training_rows_are_written_without_their_vectors(spark):
    rows = spark.createDataFrame([(1, 2, 0, [0.5, 1.0])], "source_id long, target_id long, label int, features array<double>")
    train = learning.training_input(rows)
    written = [x for x in train._jdf.queryExecution().optimizedPlan().toString().splitlines() if "LogicalRDD" in x]
    assert written and "vec" not in written[0] and list(train.first().vec) == [0.5, 1.0]
