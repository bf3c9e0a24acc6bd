"""Multilayer perceptron (MLP) classifier with one hidden ReLU layer, for dense input arrays."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, arrow_udf, when
from pyspark.sql.types import ArrayType, DoubleType

from loomstat.functions.arrays import argmax
from loomstat.functions.hashing import DEFAULT_SEED
from loomstat.operators.batches import (
    passes_over,
    softmax_rows,
    matrix_to_lists,
    to_matrix,
)
from loomstat.operators.features import index_to_class, class_index, count_rows_by_class
from loomstat.operators.models.optimize import Descent
from loomstat.parallel import spread

# Round outputs to this many decimals to mask batch-dependent floating-point error in matrix multiplication.
_OUTPUT_DECIMALS = 10

Weights = list[np.ndarray]


@dataclass(frozen=True)
class Perceptron:
    """A trained MLP and its mean training loss after each iteration. Inputs are divided by ``scale``."""

    classes: Sequence
    scale: float
    weights: Weights
    losses: list[float]

    def predict(self, df: DataFrame, features_col: str) -> DataFrame:
        """Add ``probabilities``, the ``predicted`` class and its probability as ``confidence``."""
        weights, scale = self.weights, self.scale

        @arrow_udf(ArrayType(DoubleType()))
        def predict_proba(batch: pa.Array) -> pa.Array:
            return matrix_to_lists(
                _forward(weights, to_matrix(batch) / scale)[1].round(_OUTPUT_DECIMALS)
            )

        predicted = index_to_class(argmax("probabilities", 0), self.classes)
        output_cols = {
            "predicted": predicted,
            "confidence": when(predicted.isNotNull(), array_max("probabilities")),
        }
        return df.withColumn("probabilities", predict_proba(features_col)).withColumns(
            output_cols
        )


def fit_mlp_classifier(
    df: DataFrame,
    features_col: str,
    label: str,
    n_inputs: int,
    n_hidden: int = 128,
    scale: float = 1.0,
    rounds: int = 30,
    seed: int = DEFAULT_SEED,
) -> Perceptron:
    """Train an MLP on the labelled rows using cross-entropy loss.

    Each round is one L-BFGS step on the full-batch gradient, so the model does not depend on partitioning.
    Stopping after ``rounds`` iterations is what prevents overfitting.
    """
    class_counts = count_rows_by_class(df, label)
    rng = np.random.default_rng(seed)
    initial_weights = _init_dense_layer(rng, n_inputs, n_hidden) + _init_dense_layer(
        rng, n_hidden, max(len(class_counts), 1)
    )
    shapes = [values.shape for values in initial_weights]
    n_rows = sum(class_counts.values())
    losses = []
    optimizer = Descent(_flatten_weights(initial_weights))

    def compute_loss_and_gradient(
        flat_weights: np.ndarray, batch: pa.RecordBatch
    ) -> list[np.ndarray]:
        loss, gradients = perceptron_gradients(
            _unflatten_weights(flat_weights, shapes),
            to_matrix(batch["x"]) / scale,
            batch["y"].to_numpy(),
        )
        return [loss, _flatten_weights(gradients)]

    train_df = (
        spread(df.dropna(subset=label))
        .select(features_col, class_index(label, class_counts))
        .toDF("x", "y")
    )
    with passes_over(train_df) as passes:
        for _ in range(rounds if len(class_counts) > 1 else 0):
            loss, gradient = passes.sum_batches(
                partial(compute_loss_and_gradient, optimizer.trial)
            )
            optimizer.observe(loss / n_rows, gradient / n_rows, np.ones_like(gradient))
            losses.append(float(optimizer.loss))
    return Perceptron(
        list(class_counts), scale, _unflatten_weights(optimizer.best, shapes), losses
    )


def perceptron_gradients(
    weights: Weights, x: np.ndarray, y: np.ndarray
) -> tuple[float, Weights]:
    """Return the total cross-entropy loss of a batch and its gradient with respect to each weight array."""
    hidden, output_grad = _forward(weights, x)
    loss = -np.log(
        np.maximum(output_grad[np.arange(len(y)), y], np.finfo(float).tiny)
    ).sum()
    output_grad[np.arange(len(y)), y] -= 1
    hidden_grad = output_grad @ weights[2].T * (hidden > 0)
    return loss, [
        x.T @ hidden_grad,
        hidden_grad.sum(axis=0),
        hidden.T @ output_grad,
        output_grad.sum(axis=0),
    ]


def _forward(weights: Weights, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(x @ hidden_weights + hidden_bias, 0)
    return hidden, softmax_rows(hidden @ output_weights + output_bias)


def _init_dense_layer(
    rng: np.random.Generator, n_inputs: int, n_outputs: int
) -> Weights:
    """Return Glorot-uniform weights and zero biases."""
    bound = math.sqrt(6 / (n_inputs + n_outputs))
    return [rng.uniform(-bound, bound, (n_inputs, n_outputs)), np.zeros(n_outputs)]


def _flatten_weights(weights: Weights) -> np.ndarray:
    return np.concatenate([values.ravel() for values in weights])


def _unflatten_weights(flat_weights: np.ndarray, shapes: Sequence[tuple]) -> Weights:
    parts = np.split(flat_weights, np.cumsum([math.prod(shape) for shape in shapes]))
    return [part.reshape(shape) for part, shape in zip(parts, shapes)]
