"""Named queries: supervised feature vectors, the five classifiers, three clusterers."""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelink.operators import evaluation, graph, labels, learning, pair_features
from citelink.plans import tables
from citelink.session import checkpoint_dir, scratch_path, stored
from citelink.sources import writers
from citelink.sources.schemas import SUPERVISED_SLOTS, TEXT_SLOTS

log = logging.getLogger("citelink.models")


@dataclass
class SupervisedData:
    """Training rows (labelled pairs, label = edge) and test rows (candidate pairs,
    label from the citation table), each with the twelve features."""
    train: DataFrame
    test: DataFrame


@dataclass
class FeatureSources:
    """What the twelve features of any pair are looked up in: one row for each paper, with its texts and its vertex of the training graph."""
    index: pair_features.TextIndex

    @classmethod
    def of(cls, index: pair_features.TextIndex, vertices: DataFrame) -> FeatureSources:
        """Pairs then meet each of their papers once, not its texts and its vertex one after the other."""
        return cls(replace(index, nodes=index.nodes.join(vertices, "paper_id", "left")).checkpointed())

    def features(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` with five text and seven graph features; pairs naming an unknown paper drop out."""
        return graph.compared_vertices(pair_features.text_features(pairs, self.index, also=graph.VERTEX_COLUMNS))


def feature_sources(spark: SparkSession, tables_dir: str) -> FeatureSources:
    """The clean papers' text index and the graph of positive training pairs."""
    checkpoint_dir(spark)
    vertices = graph.vertex_features(labels.positive_edges(tables.labelled_pairs(spark, tables_dir)))
    return FeatureSources.of(tables.text_index(spark, tables_dir), vertices)


def training_rows(spark: SparkSession, tables_dir: str, sources: FeatureSources) -> DataFrame:
    """Labelled pairs with their twelve features, label = edge."""
    return sources.features(tables.valid_labelled_pairs(spark, tables_dir)).withColumnRenamed("edge", "label")


def supervised_data(spark: SparkSession, tables_dir: str) -> SupervisedData:
    """Twelve features (five text, seven graph) for labelled and candidate pairs.

    Graph features come from the graph of positive training pairs, the same
    graph for both sides, so scoring sees the features training saw.
    """
    sources = feature_sources(spark, tables_dir)
    test = labels.edge_label(sources.features(tables.candidate_pairs(spark, tables_dir)), tables.citations(spark, tables_dir))
    return SupervisedData(train=training_rows(spark, tables_dir, sources), test=test)


def assemble_supervised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """14-slot feature vector (ids included) of every labelled pair without a null or NaN feature."""
    return learning.assemble(supervised_data(spark, tables_dir).train, SUPERVISED_SLOTS)


def assemble_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-slot text feature vector of every candidate pair without a null or NaN feature."""
    return learning.assemble(tables.candidate_text_features(spark, tables_dir), TEXT_SLOTS)


def categorical_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which supervised slots the tree models treat as categorical (at most four values)."""
    return learning.categorical_slots(assemble_supervised(spark, tables_dir), len(SUPERVISED_SLOTS))


def prepared(data: SupervisedData) -> SupervisedData:
    """The rows of ``data`` without a null or NaN feature, stored as vectors for any number of classifiers."""
    if "vec" in data.train.columns:
        return data
    test = stored(learning.assemble(data.test, SUPERVISED_SLOTS), "test-rows")
    return SupervisedData(train=learning.training_input(learning.assemble(data.train, SUPERVISED_SLOTS)), test=learning.with_vector(test))


@dataclass
class ModelRun:
    """Outcome of fitting and scoring one model."""
    kind: str
    model: object
    model_path: str | None
    test_predictions: DataFrame
    train_predictions: DataFrame | None
    fit_seconds: float
    score_seconds: float
    metrics: dict = field(default_factory=dict)


def run_classifier(kind: str, data: SupervisedData, model_path: str | None = None,
                   evaluate: bool = True, **overrides) -> ModelRun:
    """Fit a classifier on the training rows, save it, score test and training rows.

    Rows with a null or NaN feature are dropped before fitting and scoring, unless
    ``data`` is already ``prepared``, as it should be for several classifiers. Scored rows are checkpointed so the metrics and the returned predictions
    read the same materialised result.
    """
    data = prepared(data)
    train, test = data.train, data.test
    model, fit_seconds = learning.fit(kind, train, n_features=len(SUPERVISED_SLOTS), **overrides)
    if model_path:
        writers.save_model(model, model_path)
    start = time.perf_counter()
    test_pred = learning.score(model, test).checkpoint(eager=True)
    train_pred = learning.score(model, train).checkpoint(eager=True) if evaluate else None
    score_seconds = time.perf_counter() - start
    metrics = {}
    if evaluate:
        metrics = {"test": evaluation.report(test_pred), "train": evaluation.report(train_pred)}
        log.info("%s fit %.1f s, score %.1f s, metrics %s", kind, fit_seconds, score_seconds, metrics)
    return ModelRun(kind, model, model_path, test_pred, train_pred, fit_seconds, score_seconds, metrics)


def _classifier_query(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    run = run_classifier(kind, supervised_data(spark, tables_dir), scratch_path(spark, f"model-{kind}"))
    return run.test_predictions


def train_linear_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear SVM on the 14 supervised features; predictions for the candidate pairs."""
    return _classifier_query(spark, tables_dir, "linear_svm")


def train_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unregularised logistic regression; predictions for the candidate pairs."""
    return _classifier_query(spark, tables_dir, "logistic_regression")


def train_neural_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multilayer perceptron 14-32-18-2; predictions for the candidate pairs."""
    return _classifier_query(spark, tables_dir, "neural_network")


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest (20 trees, depth 15, categorical slots indexed); predictions for the candidate pairs."""
    return _classifier_query(spark, tables_dir, "random_forest")


def train_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosted trees (20 rounds, depth 15); predictions for the candidate pairs."""
    return _classifier_query(spark, tables_dir, "boosted_trees")


def forest_depth_selection(spark: SparkSession, tables_dir: str, model_path: str | None = None, **settings) -> DataFrame:
    """Weighted F1 of random forests of depth 5, 10 and 15 in three folds of the labelled pairs; saves the chosen one, fitted on all."""
    rows = learning.assemble(training_rows(spark, tables_dir, feature_sources(spark, tables_dir)), SUPERVISED_SLOTS)
    found, model = learning.select_depth(learning.training_input(rows), **settings)
    writers.save_model(model, model_path or scratch_path(spark, "model-random_forest"))
    return spark.createDataFrame(found, "max_depth int, fold_f1 array<double>, mean_f1 double, chosen boolean")


def run_clusterer(kind: str, rows: DataFrame, model_path: str | None = None, **overrides) -> ModelRun:
    """Fit a 2-cluster model on assembled text rows and apply it to the same rows.

    The cluster id is read as the predicted link as it is (no alignment).
    """
    train = learning.training_input(rows)
    model, fit_seconds = learning.fit(kind, train, **overrides)
    if model_path:
        writers.save_model(model, model_path)
    start = time.perf_counter()
    clustered = learning.cluster(model, train).checkpoint(eager=True)
    score_seconds = time.perf_counter() - start
    as_pred = clustered.withColumn("prediction", F.col("cluster").cast("double"))
    metrics = {"reference": evaluation.metrics(as_pred, "reference").first().asDict()}
    log.info("%s fit %.1f s, score %.1f s, metrics %s", kind, fit_seconds, score_seconds, metrics)
    return ModelRun(kind, model, model_path, clustered, None, fit_seconds, score_seconds, metrics)


def _cluster_query(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    rows = assemble_text(spark, tables_dir)
    return run_clusterer(kind, rows, scratch_path(spark, f"model-{kind}")).test_predictions


def cluster_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means (k 2) on the five text features; cluster id per candidate pair."""
    return _cluster_query(spark, tables_dir, "kmeans")


def cluster_bisecting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bisecting k-means (k 2) on the five text features; cluster id per candidate pair."""
    return _cluster_query(spark, tables_dir, "bisecting_kmeans")


def cluster_gaussian_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian mixture (k 2) on the five text features; most probable component per pair."""
    return _cluster_query(spark, tables_dir, "gaussian_mixture")


def model_save_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted-tree predictions of the fitted model next to those of its saved-and-reloaded copy."""
    from citelink.sources import readers
    data = prepared(supervised_data(spark, tables_dir))
    path = scratch_path(spark, "model-boosted_trees")
    run = run_classifier("boosted_trees", data, path, evaluate=False)
    loaded = readers.load_model(path, "boosted_trees")
    first = run.model.transform(data.test).select("source_id", "target_id", "features", "vec",
                                             F.col("prediction").alias("_p1"))
    both = loaded.transform(first.withColumnRenamed("_p1", "_first"))
    return both.select("source_id", "target_id", F.col("_first").cast("double").alias("prediction"),
                       F.col("prediction").cast("double").alias("reloaded_prediction"))


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality and wall time of all nine models on the same features, one row per model."""
    from citelink.plans import jobs
    return jobs.compare_models(spark, tables_dir)
