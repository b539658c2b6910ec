"""Beat classifiers on MLlib: fitting, persistence, scoring and warm starts.

Beats stay ``array<double>`` until this boundary, where ``array_to_vector``
turns them into dense vectors.  Fitting is MLlib's distributed optimisation
(per-iteration gradient aggregation); scoring is a ``transform``.
"""

from __future__ import annotations

from pyspark.ml.classification import (DecisionTreeClassificationModel, DecisionTreeClassifier,
                                       LogisticRegression, LogisticRegressionModel,
                                       MultilayerPerceptronClassificationModel,
                                       MultilayerPerceptronClassifier, RandomForestClassificationModel,
                                       RandomForestClassifier)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.functions.classes import N_CLASSES
from beatline.session import path_exists
from beatline.sources.wide import N_SAMPLES, to_vector

# Settings of the beat network: one sigmoid hidden layer of 140 units between
# 280 inputs and 5 classes, at most 100 iterations, block size 64, seed 123.
MLP_LAYERS = [N_SAMPLES, 140, N_CLASSES]
MLP_MAX_ITER, MLP_BLOCK_SIZE, MLP_SEED = 100, 64, 123
# Logistic regression: at most 50 iterations, L2 penalty 0.01, no L1 part.
LOGISTIC_MAX_ITER, LOGISTIC_REG, LOGISTIC_ELASTIC_NET = 50, 0.01, 0.0
TREE_MAX_DEPTH = 5
FOREST_SEED = 42
# The forest that reviews labels: deep enough for rare classes, and steady where some labels are wrong.
REVIEW_TREES, REVIEW_MAX_DEPTH = 40, 10

MODEL_CLASSES = {
    "mlp": MultilayerPerceptronClassificationModel,
    "logistic": LogisticRegressionModel,
    "tree": DecisionTreeClassificationModel,
    "forest": RandomForestClassificationModel,
}


def mlp_estimator(layers: list[int] | None = None, initial_weights=None) -> MultilayerPerceptronClassifier:
    params = dict(maxIter=MLP_MAX_ITER, blockSize=MLP_BLOCK_SIZE, layers=layers or MLP_LAYERS, seed=MLP_SEED)
    if initial_weights is not None:
        params["initialWeights"] = initial_weights
    return MultilayerPerceptronClassifier(**params)


def estimator(kind: str, layers: list[int] | None = None):
    """The estimator of one model kind: 'mlp', 'logistic', 'tree', 'forest' or 'review'."""
    if kind == "mlp":
        return mlp_estimator(layers)
    if kind == "logistic":
        return LogisticRegression(maxIter=LOGISTIC_MAX_ITER, regParam=LOGISTIC_REG,
                                  elasticNetParam=LOGISTIC_ELASTIC_NET, family="multinomial")
    if kind == "tree":
        return DecisionTreeClassifier(maxDepth=TREE_MAX_DEPTH, impurity="gini")
    if kind == "forest":
        return RandomForestClassifier(seed=FOREST_SEED)
    if kind == "review":
        return RandomForestClassifier(seed=FOREST_SEED, numTrees=REVIEW_TREES, maxDepth=REVIEW_MAX_DEPTH)
    raise ValueError(f"unknown model kind {kind!r}")


def dealt_evenly(beats: DataFrame) -> DataFrame:
    """An equal share of ``beats`` for every core: the network's hundreds of short passes each wait for the largest partition."""
    return beats.repartition(beats.sparkSession.sparkContext.defaultParallelism)


def fit(kind: str, beats: DataFrame, layers: list[int] | None = None):
    """Fit a model on ``(label, features array<double>)`` beats."""
    return estimator(kind, layers).fit(to_vector(beats.select("label", "features")))


def continue_training(model: MultilayerPerceptronClassificationModel, beats: DataFrame):
    """Fit the network further on ``beats``, starting from ``model``'s weights."""
    est = mlp_estimator(list(model.getLayers()), initial_weights=model.weights)
    return est.fit(to_vector(beats.select("label", "features")))


def save(model, path: str) -> None:
    model.write().overwrite().save(path)


def is_saved(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a complete model: its data are written last and marked when done."""
    return path_exists(spark, f"{path}/data/_SUCCESS")


def load(kind: str, path: str, session=None):
    """Load a saved model of ``kind``, optionally through a given session."""
    reader = MODEL_CLASSES[kind].read()
    if session is not None:
        reader = reader.session(session)
    return reader.load(path)


def input_width(model) -> int:
    return int(model.numFeatures)


def score(model, beats: DataFrame, keep: list[str] | None = None, probabilities: bool = False) -> DataFrame:
    """Predicted class (int) per beat, with ``keep`` columns, the label when present,
    and optionally the class probabilities as an array."""
    keep = list(keep or [])
    has_label = "label" in beats.columns
    scored = model.transform(to_vector(beats.select(*keep, *(["label"] if has_label else []), "features")))
    cols = [F.col(c) for c in keep]
    if has_label:
        cols.append(F.col("label").cast("int").alias("label"))
    if probabilities:
        cols.append(vector_to_array(F.col("probability")).alias("probability"))
    cols.append(F.col("prediction").cast("int").alias("prediction"))
    return scored.select(*cols)
