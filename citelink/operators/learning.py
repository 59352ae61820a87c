"""Feature vectors and link models (Spark ML estimators).

Models are Spark ML's own distributed estimators with the hyper-parameters of
the original study as defaults; this module assembles their inputs, fits,
scores, saves and reloads them. Training inputs are checkpointed to the
shared checkpoint folder first: the iterative solvers scan them many times,
and a lost executor then re-reads the checkpoint instead of recomputing the
feature joins.
"""

from __future__ import annotations

import time

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (GBTClassificationModel, GBTClassifier, LinearSVC, LinearSVCModel,
                                       LogisticRegression, LogisticRegressionModel,
                                       MultilayerPerceptronClassificationModel,
                                       MultilayerPerceptronClassifier, RandomForestClassificationModel,
                                       RandomForestClassifier)
from pyspark.ml.clustering import (BisectingKMeans, BisectingKMeansModel, GaussianMixture, GaussianMixtureModel,
                                   KMeans, KMeansModel)
from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelink.operators import evaluation
from citelink.session import checkpoint_dir, stored

SEED = 1

CLASSIFIERS = ("linear_svm", "logistic_regression", "neural_network", "random_forest", "boosted_trees")
CLUSTERERS = ("kmeans", "bisecting_kmeans", "gaussian_mixture")


def valid_condition(cols: list[str], df: DataFrame) -> Column:
    """True when none of ``cols`` is null or NaN."""
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in cols:
        ok = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            ok = ok & ~F.isnan(F.col(c))
        cond = cond & ok
    return cond


def skip_invalid(df: DataFrame, cols: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows into (kept, removed): removed rows have a null or NaN in ``cols``.

    Default ``cols``: the five text features.
    """
    from citelink.sources.schemas import TEXT_FEATURES
    cols = cols or TEXT_FEATURES
    ok = valid_condition(cols, df)
    return df.filter(ok), df.filter(~ok)


def feature_array(cols: list[str]) -> Column:
    """The columns as one array<double> in the given order."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def assemble(df: DataFrame, cols: list[str], label: str = "label", keep: list[str] | None = None) -> DataFrame:
    """Rows without a null or NaN in ``cols``, as (keep..., label, features array<double>)."""
    keep = keep if keep is not None else ["source_id", "target_id"]
    return (df.filter(valid_condition(cols, df))
            .select(*keep, F.col(label).cast("int").alias("label"), feature_array(cols).alias("features")))


def with_vector(df: DataFrame, features: str = "features", out: str = "vec") -> DataFrame:
    """Add an ML vector column from an array<double> column."""
    return df.withColumn(out, array_to_vector(F.col(features)))


def assembler(cols: list[str], out: str = "vec") -> VectorAssembler:
    """A VectorAssembler that skips rows with null or NaN inputs."""
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="skip")


def slot_distinct_counts(assembled: DataFrame, n_slots: int, features: str = "features") -> DataFrame:
    """(slot, distinct_values) over an assembled array column.

    (slot, value) pairs are de-duplicated with partial aggregation before the
    shuffle, then counted per slot.
    """
    slots = assembled.select(F.posexplode(F.col(features)).alias("slot", "value"))
    return (slots.groupBy("slot", "value").agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("slot").agg(F.count(F.lit(1)).alias("distinct_values"))
            .select(F.col("slot").cast("int"), F.col("distinct_values").cast("bigint")))


def categorical_slots(assembled: DataFrame, n_slots: int, max_categories: int = 4,
                      features: str = "features") -> DataFrame:
    """(slot, distinct_values, categorical): slots with at most ``max_categories`` values."""
    counts = slot_distinct_counts(assembled, n_slots, features)
    return counts.withColumn("categorical", F.col("distinct_values") <= max_categories).orderBy("slot")


def estimator(kind: str, features: str = "vec", label: str = "label", n_features: int = 14, **overrides):
    """The estimator (or two-stage pipeline for tree models) of a model kind.

    Defaults are the original study's hyper-parameters; ``overrides`` change them.
    """
    if kind == "linear_svm":
        params = dict(maxIter=2000, regParam=0.001, tol=1e-8, standardization=False, aggregationDepth=10)
        params.update(overrides)
        return LinearSVC(featuresCol=features, labelCol=label, **params)
    if kind == "logistic_regression":
        params = dict(maxIter=2000, tol=1e-8, regParam=0.0, threshold=0.5)
        params.update(overrides)
        return LogisticRegression(featuresCol=features, labelCol=label, **params)
    if kind == "neural_network":
        params = dict(layers=[n_features, 32, 18, 2], seed=SEED)
        params.update(overrides)
        return MultilayerPerceptronClassifier(featuresCol=features, labelCol=label, **params)
    if kind in ("random_forest", "boosted_trees"):
        max_categories = overrides.pop("maxCategories", 4)
        indexer = VectorIndexer(inputCol=features, outputCol="indexed", maxCategories=max_categories,
                                handleInvalid="error")
        if kind == "random_forest":
            params = dict(numTrees=20, maxDepth=15, impurity="gini", maxBins=32, seed=SEED)
            params.update(overrides)
            model = RandomForestClassifier(featuresCol="indexed", labelCol=label, **params)
        else:
            params = dict(maxIter=20, maxDepth=15, stepSize=0.1, lossType="logistic", cacheNodeIds=True,
                          maxMemoryInMB=1024, seed=SEED)
            params.update(overrides)
            model = GBTClassifier(featuresCol="indexed", labelCol=label, **params)
        return Pipeline(stages=[indexer, model])
    if kind == "kmeans":
        params = dict(k=2, seed=SEED, tol=1e-9, maxIter=1000, distanceMeasure="euclidean",
                      initMode="k-means||", initSteps=2)
        params.update(overrides)
        return KMeans(featuresCol=features, predictionCol="cluster", **params)
    if kind == "bisecting_kmeans":
        params = dict(k=2, seed=SEED, maxIter=50)
        params.update(overrides)
        return BisectingKMeans(featuresCol=features, predictionCol="cluster", **params)
    if kind == "gaussian_mixture":
        params = dict(k=2, seed=SEED, tol=1e-9, maxIter=1000)
        params.update(overrides)
        return GaussianMixture(featuresCol=features, predictionCol="cluster", **params)
    raise ValueError(f"unknown model kind {kind!r}")


_MODEL_CLASSES = {
    "linear_svm": LinearSVCModel,
    "logistic_regression": LogisticRegressionModel,
    "neural_network": MultilayerPerceptronClassificationModel,
    "random_forest": PipelineModel,
    "boosted_trees": PipelineModel,
    "kmeans": KMeansModel,
    "bisecting_kmeans": BisectingKMeansModel,
    "gaussian_mixture": GaussianMixtureModel,
    "random_forest_model": RandomForestClassificationModel,
    "boosted_trees_model": GBTClassificationModel,
}


#: Feature rows that one training task takes at most, on average.
ROWS_PER_PARTITION = 2_000_000

#: Feature rows for which a further task pays in a pass of a linear model, which takes milliseconds.
ROWS_PER_LINEAR_TASK = 500_000


def model_class(kind: str):
    return _MODEL_CLASSES[kind]


def training_partitions(rows: int, rows_per_partition: int = ROWS_PER_PARTITION) -> int:
    """Partitions of a training table, by its number of rows alone.

    Few, since in each level of a tree every partition sends the statistics of all
    nodes, however few rows it has. A multiple of twelve, which 2, 3, 4, 6 or 12 cores
    share evenly; eight are enough for small tables.
    """
    return 8 if rows < 250_000 else 12 * (1 + rows // (12 * rows_per_partition))


def training_input(assembled: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Vectorised rows, spread over partitions and checkpointed to the shared folder.

    Tree models and k-means draw samples within each partition, so the split
    decides about the model. It follows from the rows alone: their number sets
    the partition count, their values the partition and the order. Any cluster
    then learns the same model.
    """
    checkpoint_dir(assembled.sparkSession)
    rows = stored(assembled, "training-rows")
    partitions = training_partitions(rows.count(), rows_per_partition)
    # the vectors repeat the features, so they are neither shuffled nor written
    dealt = rows.repartition(partitions, F.xxhash64(*rows.columns)).sortWithinPartitions(*rows.columns)
    return with_vector(dealt.checkpoint(eager=True))


def fit(kind: str, train: DataFrame, **overrides):
    """Fit a model kind on a frame with ``vec`` and ``label``; returns (model, seconds)."""
    start = time.perf_counter()
    if kind == "linear_svm":
        # thousands of short passes: up to four partitions are summed up without a shuffle
        train = train.coalesce(max(4, train.count() // ROWS_PER_LINEAR_TASK))
    model = estimator(kind, **overrides).fit(train)
    return model, time.perf_counter() - start


def select_depth(train: DataFrame, depths: tuple[int, ...] = (5, 10, 15), folds: int = 3, seed: int = SEED, **overrides) -> tuple[list[tuple], PipelineModel]:
    """Choose the random forest's depth by cross-validation on ``training_input`` rows.

    All rows that join the same two papers, in either orientation and with either
    label, fall into one fold, so no pair is both learned and judged. Slots are
    categorical by all rows. Returns (max_depth, weighted F1 of each fold, mean, chosen)
    for each depth, and the chosen forest fitted on all rows. The smaller depth wins ties.
    """
    indexer = estimator("random_forest").getStages()[0].fit(train)
    pair = F.xxhash64(F.least("source_id", "target_id"), F.greatest("source_id", "target_id"), F.lit(seed))
    rows = indexer.transform(train).withColumn("fold", F.pmod(pair, F.lit(folds))).checkpoint(eager=True)

    def forest(depth: int) -> RandomForestClassifier:
        return estimator("random_forest", maxDepth=depth, **overrides).getStages()[1]

    found = []
    for depth in depths:
        scores = []
        for fold in range(folds):
            judged = forest(depth).fit(rows.where(F.col("fold") != fold)).transform(rows.where(F.col("fold") == fold))
            scores.append(evaluation.metrics(judged, "standard").first()["weighted_f1"])
        found.append((depth, scores, sum(scores) / folds))
    best = max(found, key=lambda x: (x[2], -x[0]))[0]
    return [(*x, x[0] == best) for x in found], PipelineModel(stages=[indexer, forest(best).fit(rows)])


def score(model, rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Apply a classifier: keep columns, label, prediction (0.0 / 1.0)."""
    keep = keep if keep is not None else ["source_id", "target_id"]
    out = model.transform(rows if "vec" in rows.columns else with_vector(rows))
    return out.select(*keep, "label", F.col("prediction").cast("double").alias("prediction"))


def probabilities(model, rows: DataFrame, slots: list[str], keep: list[str] | None = None) -> DataFrame:
    """Apply a classifier to feature rows without a label: keep columns, probability of a link, prediction (0.0 / 1.0).

    No feature in ``slots`` may be null or NaN (see ``skip_invalid``). A value that a
    tree model's categorical slot did not have in training takes part as one more category.
    """
    keep = keep if keep is not None else ["source_id", "target_id"]
    unseen = {x.getParam("handleInvalid"): "keep" for x in getattr(model, "stages", []) if x.hasParam("handleInvalid")}
    out = model.transform(with_vector(rows.select(*keep, feature_array(slots).alias("features"))), unseen)
    return out.select(*keep, vector_to_array("probability")[1].alias("probability"), F.col("prediction").cast("double").alias("prediction"))


def cluster(model, rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Apply a clusterer: keep columns, label, cluster id (0 / 1) read as the predicted link."""
    keep = keep if keep is not None else ["source_id", "target_id"]
    out = model.transform(rows if "vec" in rows.columns else with_vector(rows))
    return out.select(*keep, "label", F.col("cluster").cast("int").alias("cluster"))


def features_from_vector(df: DataFrame, col: str = "vec") -> DataFrame:
    """Replace an ML vector column by an array<double> column named features."""
    return df.withColumn("features", vector_to_array(F.col(col))).drop(col)
