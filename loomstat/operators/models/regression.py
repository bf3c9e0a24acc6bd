"""Logistic regression and covariate-adjusted treatment effect estimation, with standard errors."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, exp, lit, try_divide

from loomstat.functions.columns import column
from loomstat.functions.tails import normal_two_sided
from loomstat.operators.batches import Passes, passes_over, sigmoid, to_matrix
from loomstat.operators.cleaning import drop_missing
from loomstat.operators.features import Scaling, fit_scalings
from loomstat.operators.models.optimize import Descent
from loomstat.sizing import create_literal_df

_TOLERANCE = 1e-8
_MAX_PASSES = 60
_MAX_CONDITION_NUMBER = 1e12
_Z_CRITICAL_95 = 1.96


@dataclass(frozen=True)
class LogisticFit:
    """Coefficients and standard errors, intercept first. Both are None if there is no unique finite solution."""

    features: Sequence[str]
    estimates: list[float] | None = None
    std_errors: list[float] | None = None

    def probability(self) -> Column:
        """Return an expression for the predicted probability of class 1, computed from the feature columns."""
        if self.estimates is None:
            return lit(None).cast("double")
        intercept, *slopes = self.estimates
        return 1 / (
            1
            + exp(
                -sum(
                    (
                        slope * column(name)
                        for slope, name in zip(slopes, self.features)
                    ),
                    intercept,
                )
            )
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``term`` with its ``estimate``, ``std_error``, ``z_value`` and ``p_value``."""
        terms = ["intercept", *self.features]
        rows = zip(
            terms,
            self.estimates or [None] * len(terms),
            self.std_errors or [None] * len(terms),
        )
        z_value = try_divide("estimate", "std_error")
        coefficients_df = create_literal_df(
            spark, rows, "term string, estimate double, std_error double"
        )
        return coefficients_df.withColumns(
            {"z_value": z_value, "p_value": normal_two_sided(z_value)}
        )


def fit_logistic_glm(df: DataFrame, label: str, features: Sequence[str]) -> LogisticFit:
    """Fit an unregularised maximum-likelihood logistic regression to a 0/1 label, dropping rows with missing values."""
    return fit_logistic_glms(df, label, {label: features})[label]


def fit_logistic_glms(
    df: DataFrame, label: str, feature_sets: Mapping[str, Sequence[str]]
) -> dict[str, LogisticFit]:
    """Fit one model per named feature set, as in ``fit_logistic_glm``, dropping rows with missing values in any set.

    The models share one persisted design matrix and every pass over it. Newton's method runs on standardised features
    and the results are converted back to the original scale. Collinear features cause a singular information matrix
    and perfect separation prevents convergence; in either case, only the affected model has no estimates.
    """
    feature_cols = list(
        dict.fromkeys(name for features in feature_sets.values() for name in features)
    )
    valid_df = drop_missing(df, feature_cols).filter(column(label).isin(0, 1))
    scalings = fit_scalings(valid_df, feature_cols)
    col_indices = {
        model: [0, *(feature_cols.index(name) + 1 for name in features)]
        for model, features in feature_sets.items()
        if all(scalings[name].spread is not None for name in features)
    }
    design = array(lit(1.0), *(scalings[name].apply(name) for name in feature_cols))
    with passes_over(
        valid_df.select(design.alias("x"), (2.0 * column(label) - 1).alias("sign"))
    ) as passes:
        optimizers = _maximize_likelihood(passes, col_indices)
    return {
        model: _unscale_fit(optimizers.get(model), features, scalings)
        for model, features in feature_sets.items()
    }


def _unscale_fit(
    optimizer: Descent | None, features: Sequence[str], scalings: Mapping[str, Scaling]
) -> LogisticFit:
    if optimizer is None or _is_singular(optimizer.curvature):
        return LogisticFit(features)
    unscale_matrix = np.diag([1.0, *(1 / scalings[name].spread for name in features)])
    unscale_matrix[0, 1:] = [
        -scalings[name].centre / scalings[name].spread for name in features
    ]
    covariance = unscale_matrix @ np.linalg.inv(optimizer.curvature) @ unscale_matrix.T
    return LogisticFit(
        features,
        (unscale_matrix @ optimizer.trial).tolist(),
        np.sqrt(np.diag(covariance)).tolist(),
    )


def _maximize_likelihood(
    passes: Passes, col_indices: Mapping[str, list[int]]
) -> dict[str, Descent]:
    """Fit each model on its design matrix columns and return the optimizers that converged, keyed by model name."""
    active = {
        model: Descent(np.zeros(len(indices))) for model, indices in col_indices.items()
    }
    converged = {}
    for _ in range(_MAX_PASSES):
        if not active:
            break
        sums = _aggregate_logistic_terms(
            passes,
            [
                (col_indices[model], optimizer.trial)
                for model, optimizer in active.items()
            ],
        )
        for (model, optimizer), *evaluation in zip(
            list(active.items()), sums[0::3], sums[1::3], sums[2::3]
        ):
            optimizer.observe(*evaluation)
            # A misclassified row contributes at least ln 2, so a lower total loss implies perfect separation.
            if optimizer.loss < np.log(2):
                del active[model]
            elif optimizer.has_converged(_TOLERANCE):
                converged[model] = active.pop(model)
    return converged


def _aggregate_logistic_terms(
    passes: Passes, candidates: Sequence[tuple[list[int], np.ndarray]]
) -> list[np.ndarray]:
    """Return a flat list of the loss, gradient and Hessian for each (column indices, weights) candidate."""

    def compute_batch_terms(batch: pa.RecordBatch) -> list[np.ndarray]:
        design = to_matrix(batch["x"])
        sign = batch["sign"].to_numpy()
        sums = []
        for col_indices, weights in candidates:
            x = design[:, col_indices]
            margin = sign * (x @ weights)
            error_prob = sigmoid(-margin)
            sums += [
                np.logaddexp(0, -margin).sum(),
                -(sign * error_prob) @ x,
                (x.T * error_prob * sigmoid(margin)) @ x,
            ]
        return sums

    return passes.sum_batches(compute_batch_terms)


def _is_singular(gram: np.ndarray) -> bool:
    eigenvalues = np.linalg.eigvalsh(gram)
    return eigenvalues[0] * _MAX_CONDITION_NUMBER <= eigenvalues[-1]


def estimate_treatment_effect(
    df: DataFrame, treatment: str, outcome: str, covariates: Sequence[str]
) -> DataFrame:
    """Estimate the average effect of a 0/1 treatment by OLS with centred covariates and treatment interactions.

    Returns one row, including the heteroskedasticity-robust (HC0) ``std_error`` and a 95% confidence interval.
    The estimates are null if there is no unique solution.
    """
    valid_df = drop_missing(df, [outcome, *covariates]).filter(
        column(treatment).isin(0, 1)
    )
    centred_cols = [
        scaling.apply(name)
        for name, scaling in fit_scalings(valid_df, covariates).items()
    ]
    treated = column(treatment).cast("double")
    design = array(
        lit(1.0),
        treated,
        *centred_cols,
        *(treated * covariate for covariate in centred_cols)
    )
    passes = Passes.over(
        valid_df.select(design.alias("x"), column(outcome).cast("double").alias("y"))
    )

    def build_normal_equations(batch: pa.RecordBatch) -> list[np.ndarray]:
        x = to_matrix(batch["x"])
        return [x.T @ x, x.T @ batch["y"].to_numpy()]

    gram, moments = passes.sum_batches(build_normal_equations) or (
        np.zeros((2, 2)),
        None,
    )
    result = [None] * 4
    if not _is_singular(gram):
        weights = np.linalg.solve(gram, moments)
        influence = np.linalg.inv(gram)[1]

        def compute_robust_variance(batch: pa.RecordBatch) -> list[np.ndarray]:
            x = to_matrix(batch["x"])
            return [
                (((batch["y"].to_numpy() - x @ weights) * (x @ influence)) ** 2).sum()
            ]

        effect = weights[1]
        std_error = np.sqrt(passes.sum_batches(compute_robust_variance)[0])
        result = [
            effect,
            std_error,
            effect - _Z_CRITICAL_95 * std_error,
            effect + _Z_CRITICAL_95 * std_error,
        ]
    return create_literal_df(
        df.sparkSession,
        [(int(gram[0, 1]), int(gram[0, 0] - gram[0, 1]), *result)],
        "n_treated bigint, n_control bigint, effect double, std_error double, ci_low double, ci_high double",
    )
