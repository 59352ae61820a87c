import datetime
import os

import pytest

from citelink.operators import evaluation

FEW_TREES = {"maxIter": 3, "maxDepth": 4}


def test_confusion_report_equals_the_metrics_of_the_rows(spark):
    rows = [(0, 0)] * 5 + [(0, 1)] * 3 + [(1, 0)] * 2 + [(1, 1)] * 7
    table = spark.createDataFrame([("m", 5, 3, 2, 7), ("none", 4, 0, 0, 0)], "model string, n_00 bigint, n_01 bigint, n_10 bigint, n_11 bigint")
    found = {(r.model, r.orientation): r for r in evaluation.confusion_report(table).collect()}
    assert len(found) == 4 and found["none", "reference"].class1_percent is None and found["none", "standard"].f1_percent == 100
    for orientation, one in (("reference", "citation_value"), ("standard", "class1_recall")):
        true = evaluation.metrics_with_percent(spark.createDataFrame(rows, "label int, prediction int"), orientation).first()
        got = found["m", orientation]
        assert (got.precision_percent, got.recall_percent, got.f1_percent) == (true.precision_percent, true.recall_percent, true.f1_percent)
        assert got.class1_percent == pytest.approx(100 * true[one], abs=0.006)
