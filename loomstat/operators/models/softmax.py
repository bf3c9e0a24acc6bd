"""Linear softmax classifiers on dense ``features`` arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    avg,
    col,
    get,
    lit,
    transform,
)

from loomstat.functions.arrays import argmax, array_literal, dot, softmax
from loomstat.functions.columns import column, prevent_inlining
from loomstat.functions.numbers import zero_if_null
from loomstat.operators.batches import Passes, passes_over, softmax_rows, to_matrix
from loomstat.operators.features import (
    MAX_CLASSES,
    index_to_class,
    class_index,
    count_rows_by_class,
)
from loomstat.operators.models.optimize import minimize_together
from loomstat.parallel import spread
from loomstat.sizing import collect_bounded, create_literal_df

TEST_FOLD = -1

_TOLERANCE = 1e-4
# Compute the full Hessian for up to this many parameters, as it converges in a tenth of the passes.
_MAX_NEWTON_PARAMETERS = 512
_MAX_PASSES = 1000


@dataclass(frozen=True)
class SoftmaxModel:
    """A linear classifier with one row of ``weights`` per class and the bias in the last column."""

    classes: Sequence
    weights: np.ndarray

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities``, one per class; null if the model has no classes."""
        if not self.classes:
            return df.withColumn("probabilities", lit(None).cast("array<double>"))
        logits = transform(
            array_literal(self.weights),
            lambda row: dot(row, array_append("features", 1.0)),
        )
        logits_df = df.withColumn("probabilities", prevent_inlining(logits))
        return logits_df.withColumn(
            "probabilities", prevent_inlining(softmax("probabilities"))
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` class and its probability as ``confidence``. Ties resolve to the lowest class index."""
        output_cols = {
            "predicted": index_to_class(argmax("probabilities", 0), self.classes),
            "confidence": array_max("probabilities"),
        }
        return self.with_probabilities(df).withColumns(output_cols)

    def probability_of(self, label: str) -> Column:
        """Return the predicted probability of each row's label, or 0 for an unseen class."""
        return zero_if_null(get("probabilities", class_index(label, self.classes)))

    def penalties(self, l1: float, l2: float) -> tuple[float, float]:
        """Return the L1 and L2 penalties, ``l1 * sum(abs(w))`` and ``l2 * sum(w**2)``, excluding biases."""
        coefficients = self.weights[:, :-1]
        return l1 * float(np.abs(coefficients).sum()), l2 * float(
            (coefficients**2).sum()
        )


def fit_nearest_centroid(df: DataFrame, label: str, n_features: int) -> SoftmaxModel:
    """Fit a nearest-centroid classifier, computing each class's mean feature vector in a single aggregation."""
    means = array(*(avg(col("features")[index]) for index in range(n_features)))
    rows = sorted(
        collect_bounded(
            df.dropna(subset=label).groupBy(label).agg(means), MAX_CLASSES, "classes"
        )
    )
    centroids = np.array([centroid for _, centroid in rows]).reshape(-1, n_features)
    return SoftmaxModel(
        [name for name, _ in rows],
        np.column_stack([centroids, -0.5 * (centroids**2).sum(axis=1)]),
    )


def fit_softmax_regression(
    df: DataFrame, label: str, n_features: int, c: float = 1.0
) -> SoftmaxModel:
    """Fit an L2-regularised multinomial logistic regression, minimising ``c * sum(cross_entropy) + sum(w**2) / 2``."""
    classes = list(count_rows_by_class(df, label))
    with passes_over(
        _prepare_examples(df.withColumn("fold", lit(0)), label, classes)
    ) as passes:
        return SoftmaxModel(
            classes, _fit(passes, [(c, TEST_FOLD)], len(classes), n_features)[0]
        )


def search_softmax_grid(
    df: DataFrame, label: str, n_features: int, grid: Sequence[float], n_folds: int
) -> DataFrame:
    """Cross-validate ``fit_softmax_regression`` for each c in ``grid``, returning one row per ``trial`` and ``fold``.

    The input's ``fold`` column must hold a zero-based index or ``TEST_FOLD``. The trial with the highest mean accuracy
    is flagged ``is_best`` and reports the ``test_accuracy`` of a model refitted on all training folds. All models are
    trained in the same passes over the data.
    """
    classes = list(count_rows_by_class(df, label))
    configs = [(c, fold) for c in grid for fold in (*range(n_folds), TEST_FOLD)]
    with passes_over(_prepare_examples(df, label, classes)) as passes:
        metrics = _compute_fold_accuracies(
            passes, configs, _fit(passes, configs, len(classes), n_features)
        )
    accuracy_sums = [
        sum(metrics[c, fold][1] or 0 for fold in range(n_folds)) for c in grid
    ]
    best_trial = int(np.argmax(np.round(accuracy_sums, 12))) + 1
    rows = []
    for trial, c in enumerate(grid, start=1):
        test_accuracy = metrics[c, TEST_FOLD][1] if trial == best_trial else None
        rows += [
            (trial, fold, c, *metrics[c, fold], trial == best_trial, test_accuracy)
            for fold in range(n_folds)
        ]
    schema = "trial int, fold int, c double, n_rows bigint, accuracy double, is_best boolean, test_accuracy double"
    return create_literal_df(df.sparkSession, rows, schema)


def _compute_fold_accuracies(
    passes: Passes, configs: Sequence[tuple[float, int]], weights: np.ndarray
) -> dict[tuple, tuple]:
    """Return the holdout row count and accuracy for each (c, holdout fold) configuration."""

    def count_correct(batch: pa.RecordBatch) -> list[np.ndarray]:
        x, y, fold = _unpack_batch(batch)
        matches = [
            (x[fold == holdout] @ w.T).argmax(axis=1) == y[fold == holdout]
            for (_, holdout), w in zip(configs, weights)
        ]
        return [
            np.array([[len(is_correct), is_correct.sum()] for is_correct in matches])
        ]

    (counts,) = passes.sum_batches(count_correct) or [np.zeros((len(configs), 2), int)]
    return {
        config: (n, n_correct / n if n else None)
        for config, (n, n_correct) in zip(configs, counts.tolist())
    }


def _prepare_examples(df: DataFrame, label: str, classes: Sequence) -> DataFrame:
    labelled_df = spread(df.filter(column(label).isNotNull()))
    return labelled_df.select(
        array_append("features", 1.0).alias("x"),
        class_index(label, classes).alias("y"),
        "fold",
    )


def _unpack_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return to_matrix(batch["x"]), batch["y"].to_numpy(), batch["fold"].to_numpy()


def _fit(
    passes: Passes,
    configs: Sequence[tuple[float, int]],
    n_classes: int,
    n_features: int,
) -> np.ndarray:
    """Fit one model per (c, holdout fold) configuration and return the stacked weights."""
    shape = (len(configs), n_classes, n_features + 1)
    if n_classes < 2:
        return np.zeros(shape)
    is_penalised = np.tile(np.append(np.ones(n_features), 0), n_classes)
    use_hessian = len(is_penalised) <= _MAX_NEWTON_PARAMETERS
    # Softmax is invariant to shifting all biases equally, so add curvature in that direction to allow convergence.
    reg_hessian = (
        np.diag(is_penalised + 1e-6) + np.outer(1 - is_penalised, 1 - is_penalised)
        if use_hessian
        else 1
    )

    def objective(params: np.ndarray) -> list[np.ndarray]:
        def compute_batch_terms(batch: pa.RecordBatch) -> list[np.ndarray]:
            x, y, fold = _unpack_batch(batch)
            terms = []
            for (c, holdout), weights in zip(configs, params.reshape(shape)):
                is_train = (fold != holdout) & (fold != TEST_FOLD)
                terms.append(
                    [
                        c * term
                        for term in _cross_entropy_terms(
                            x[is_train], y[is_train], weights, use_hessian
                        )
                    ]
                )
            return [np.stack(term) for term in zip(*terms)]

        loss, gradient, curvature = passes.sum_batches(compute_batch_terms)
        return [
            loss + 0.5 * params**2 @ is_penalised,
            gradient + params * is_penalised,
            curvature + reg_hessian,
        ]

    optimizers = minimize_together(
        objective, np.zeros((len(configs), len(is_penalised))), _TOLERANCE, _MAX_PASSES
    )
    return np.stack([optimizer.best for optimizer in optimizers]).reshape(shape)


def _cross_entropy_terms(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, use_hessian: bool
) -> list[np.ndarray]:
    n_classes, n_inputs = weights.shape
    probabilities = softmax_rows(x @ weights.T)
    loss = -np.log(
        np.maximum(probabilities[np.arange(len(y)), y], np.finfo(float).tiny)
    ).sum()
    gradient = ((probabilities - np.eye(n_classes)[y]).T @ x).ravel()
    if not use_hessian:
        return [
            loss,
            gradient,
            ((probabilities * (1 - probabilities)).T @ x**2).ravel(),
        ]
    weighted_x = (probabilities[:, :, None] * x[:, None, :]).reshape(
        len(x), weights.size
    )
    block_diag_mask = np.kron(np.eye(n_classes), np.ones((n_inputs, n_inputs)))
    return [
        loss,
        gradient,
        block_diag_mask * np.tile(weighted_x.T @ x, n_classes)
        - weighted_x.T @ weighted_x,
    ]
