"""Evaluation of binary link predictions: confusion counts and weighted metrics.

Two orientations are offered. ``standard`` weights classes by their true
counts (what a multiclass metrics object reports when given (prediction,
label)). ``reference`` reproduces the swapped argument order of the original
programs, which hand (label, prediction) to an API expecting (prediction,
label): classes are weighted by their *predicted* counts and the printed
"class-1 value" is the precision of class 1.

All metrics are aggregations over the small confusion table, so the only pass
over the data is the grouped count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(label, prediction, rows) for every combination that occurs."""
    return (df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction"))
            .agg(F.count(F.lit(1)).alias("rows")))


def class_counts(conf: DataFrame) -> DataFrame:
    """Per class c: P (rows predicted c), L (rows labelled c), D (rows labelled and predicted c)."""
    lab = F.col("label").cast("double")
    pred = F.col("prediction").cast("double")
    tagged = conf.select(F.explode(F.array(
        F.struct(pred.alias("c"), F.col("rows").alias("p"), F.lit(0).cast("bigint").alias("l"),
                 F.when(lab == pred, F.col("rows")).otherwise(F.lit(0)).cast("bigint").alias("d")),
        F.struct(lab.alias("c"), F.lit(0).cast("bigint").alias("p"), F.col("rows").alias("l"),
                 F.lit(0).cast("bigint").alias("d")),
    )).alias("t")).select("t.*")
    return tagged.groupBy("c").agg(F.sum("p").alias("P"), F.sum("l").alias("L"), F.sum("d").alias("D"))


def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def percent(value) -> "F.Column":
    """value x 100 rounded half up to two decimals."""
    return F.floor(value * 100.0 * 100.0 + 0.5) / 100.0


def metrics(df: DataFrame, orientation: str = "reference", label: str = "label",
            prediction: str = "prediction") -> DataFrame:
    """One row of weighted precision, recall, F1, the class-1 value and accuracy.

    reference: weights P_c / N over predicted classes; precision term
    n(c,c) / L_c; class-1 value n(1,1) / P_1 (null when class 1 is never
    predicted). standard: weights L_c / N over true classes; precision term
    n(c,c) / P_c; class-1 value n(1,1) / L_1 (null when no row is labelled 1).
    Zero denominators inside a term give 0.
    """
    cc = class_counts(confusion(df, label, prediction))
    n = F.sum("P")
    if orientation == "reference":
        weight, other = F.col("P"), F.col("L")
        one_value = F.max(F.when((F.col("c") == 1.0) & (F.col("P") > 0), F.col("D") / F.col("P")))
        value_name = "citation_value"
    elif orientation == "standard":
        weight, other = F.col("L"), F.col("P")
        one_value = F.max(F.when((F.col("c") == 1.0) & (F.col("L") > 0), F.col("D") / F.col("L")))
        value_name = "class1_recall"
    else:
        raise ValueError(f"unknown orientation {orientation!r}")
    on = weight > 0
    f1_c = _ratio(2 * F.col("D"), F.col("P") + F.col("L"))
    row = cc.agg(
        (F.sum(F.when(on, weight * _ratio(F.col("D"), other))) / n).alias("weighted_precision"),
        (F.sum(F.when(on, F.col("D"))) / n).alias("weighted_recall"),
        (F.sum(F.when(on, weight * f1_c)) / n).alias("weighted_f1"),
        one_value.cast("double").alias(value_name),
        (F.sum("D") / n).alias("accuracy"),
    )
    return row.select(*[F.col(c).cast("double") for c in row.columns])


def confusion_report(counts: DataFrame) -> DataFrame:
    """Both orientations' metrics in percent, for rows of confusion counts.

    ``counts`` has n_00, n_01, n_10 and n_11 (label, then prediction) beside any other
    columns. Adds ``orientation`` and precision, recall, F1, class-1 value and accuracy,
    rounded half up; the class-1 value is null if its class is empty.
    """
    total = F.col("n_00") + F.col("n_01") + F.col("n_10") + F.col("n_11")
    labelled = [F.col("n_00") + F.col("n_01"), F.col("n_10") + F.col("n_11")]
    predicted = [F.col("n_00") + F.col("n_10"), F.col("n_01") + F.col("n_11")]
    right = [F.col("n_00"), F.col("n_11")]
    accuracy = (right[0] + right[1]) / total
    out = []
    for orientation, weight, other in (("reference", predicted, labelled), ("standard", labelled, predicted)):
        precision = sum((weight[c] / total * _ratio(right[c], other[c]) for c in (0, 1)), F.lit(0.0))
        f1 = sum((weight[c] / total * _ratio(2 * right[c], labelled[c] + predicted[c]) for c in (0, 1)), F.lit(0.0))
        values = {"precision": precision, "recall": accuracy, "f1": f1, "class1": F.try_divide(right[1], weight[1]), "accuracy": accuracy}
        out.append(F.struct(F.lit(orientation).alias("orientation"), *(percent(v).alias(f"{name}_percent") for name, v in values.items())))
    others = [c for c in counts.columns if not c.startswith("n_")]
    return counts.withColumn("x", F.explode(F.array(*out))).select(*others, "x.orientation", "n_00", "n_01", "n_10", "n_11", *(f"x.{n}_percent" for n in values))


def metrics_with_percent(df: DataFrame, orientation: str = "reference", label: str = "label",
                         prediction: str = "prediction") -> DataFrame:
    """``metrics`` plus precision, recall and F1 as rounded percentages."""
    m = metrics(df, orientation, label, prediction)
    return m.select("*", percent(F.col("weighted_precision")).alias("precision_percent"),
                    percent(F.col("weighted_recall")).alias("recall_percent"),
                    percent(F.col("weighted_f1")).alias("f1_percent"))


def report(df: DataFrame, label: str = "label", prediction: str = "prediction") -> dict:
    """Both orientations as plain numbers (small: one row each), for job logs."""
    out = {}
    for orientation in ("reference", "standard"):
        row = metrics(df, orientation, label, prediction).first()
        out[orientation] = row.asDict() if row else {}
    return out


def confusion_lines(df: DataFrame, label: str = "label", prediction: str = "prediction",
                    rows_predicted: bool = True) -> list[str]:
    """The confusion matrix as printable lines (rows = predicted, columns = true by default)."""
    cells = {(float(r["label"]), float(r["prediction"])): r["rows"]
             for r in confusion(df, label, prediction).collect()}
    classes = sorted({k[0] for k in cells} | {k[1] for k in cells})
    lines = []
    for a in classes:
        vals = [cells.get((b, a) if rows_predicted else (a, b), 0) for b in classes]
        lines.append(" ".join(str(v) for v in vals))
    return lines
