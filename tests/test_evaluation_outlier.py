import math

import pytest

from citelink.operators import evaluation

# (label, prediction) counts: (1,1) x3, (1,0) x2, (0,1) x1, (0,0) x4.
EXAMPLE = [(1, 1)] * 3 + [(1, 0)] * 2 + [(0, 1)] + [(0, 0)] * 4


@pytest.fixture()
def example(spark):
    return spark.createDataFrame(EXAMPLE, "label int, prediction int")


def test_reference_orientation(example):
    m = evaluation.metrics_with_percent(example, "reference").first()
    assert m["weighted_precision"] == pytest.approx(0.72)
    assert m["weighted_recall"] == pytest.approx(0.70)
    assert m["weighted_f1"] == pytest.approx(0.703030303)
    assert m["citation_value"] == pytest.approx(0.75)
    assert m["accuracy"] == pytest.approx(0.70)
    assert m["f1_percent"] == 70.30


def test_standard_orientation(example):
    m = evaluation.metrics(example, "standard").first()
    assert m["weighted_precision"] == pytest.approx(0.708333333)
    assert m["weighted_recall"] == pytest.approx(0.70)
    assert m["weighted_f1"] == pytest.approx(0.696969697)
    assert m["class1_recall"] == pytest.approx(0.60)


def test_class_never_predicted(spark):
    df = spark.createDataFrame([(1, 0), (0, 0)], "label int, prediction int")
    ref = evaluation.metrics(df, "reference").first()
    assert ref["citation_value"] is None
    assert ref["weighted_recall"] == pytest.approx(0.5)
    assert evaluation.confusion_lines(df) == ["1 1", "0 0"]


def test_matches_multiclass_metrics(spark):
    from pyspark.mllib.evaluation import MulticlassMetrics
    rows = [(float(i % 2), float((i * 7 // 3) % 2)) for i in range(200)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    standard = MulticlassMetrics(df.select("prediction", "label").rdd.map(tuple))
    swapped = MulticlassMetrics(df.select("label", "prediction").rdd.map(tuple))
    s = evaluation.metrics(df, "standard").first()
    r = evaluation.metrics(df, "reference").first()
    assert s["weighted_f1"] == pytest.approx(standard.weightedFMeasure())
    assert s["weighted_precision"] == pytest.approx(standard.weightedPrecision)
    assert r["weighted_f1"] == pytest.approx(swapped.weightedFMeasure())
    assert r["weighted_precision"] == pytest.approx(swapped.weightedPrecision)
    assert r["citation_value"] == pytest.approx(swapped.recall(1.0))
