"""Multilayer perceptron classification with MLlib.

Sparse rows are cut to their first ``n_inputs`` features and densified inside the JVM
(``array_to_vector``); the input and output sizes come from the data. Training is MLlib's
distributed L-BFGS (weights broadcast, gradients aggregated per iteration).
"""

from __future__ import annotations

from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svmframe.functions.sparse import densify


def with_feature_vector(df: DataFrame, n_inputs: int | None = None) -> DataFrame:
    """Adds an MLlib ``features_vec`` column from ``features`` (dense) or the first
    ``n_inputs`` sparse entries."""
    if n_inputs is not None:
        arr = densify(n_inputs)
    else:
        arr = F.col("features").cast("array<double>")
    return df.withColumn("features_vec", array_to_vector(arr))


def output_size(train: DataFrame) -> int:
    """Number of output units: largest label + 1 (labels are class numbers 0..c-1)."""
    top = train.agg(F.max("label")).first()[0]
    return int(top) + 1 if top is not None else 1


def mlp_fit(
    train: DataFrame,
    n_inputs: int,
    hidden: tuple[int, ...] = (5, 4),
    max_iter: int = 1000,
    block_size: int = 1000,
    seed: int = 1234,
) -> MultilayerPerceptronClassificationModel:
    """Train on ``features_vec`` and ``label``; layers are ``n_inputs, *hidden, outputs``."""
    layers = [int(n_inputs), *[int(h) for h in hidden], output_size(train)]
    est = MultilayerPerceptronClassifier(
        featuresCol="features_vec",
        labelCol="label",
        layers=layers,
        maxIter=max_iter,
        blockSize=block_size,
        seed=seed,
    )
    return est.fit(train)


def mlp_predict(model: MultilayerPerceptronClassificationModel, rows: DataFrame, id_col: str) -> DataFrame:
    """``id, label, prediction`` for every row."""
    return model.transform(rows).select(id_col, F.col("label").cast("double"), F.col("prediction").cast("double"))
