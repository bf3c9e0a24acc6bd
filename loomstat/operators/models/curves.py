"""Univariate curve fitting: closed-form polynomial fits per group, and gradient descent with training history."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.polynomial import chebyshev
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    first,
    inline,
    least,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
)

from loomstat.functions.columns import column
from loomstat.operators.batches import Passes
from loomstat.operators.cleaning import drop_missing
from loomstat.operators.joins import with_group_aggregates
from loomstat.sizing import create_literal_df
from loomstat.workspace import materialize

CURVES = ("linear", "quadratic", "tanh")

_EXPANSION_DEGREES = (64, 256, 1024)
_EXPANSION_ERROR = 1e-13


def fit_polynomials(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Fit y = c0 + c1*x + c2*x*x by least squares, returning coefficients and ``mse`` per group and ``degree`` (1, 2).

    Uses polynomials that are orthogonal over each group's x values to avoid solving a linear system. Results are
    null unless the group has at least degree + 2 distinct x values.
    """
    points = drop_missing(df, [x, y, *by]).groupBy(
        *by, column(x).cast("double").alias("x")
    )
    points = materialize(
        points.agg(
            count("*").alias("n"), avg(y).alias("y"), var_pop(y).alias("scatter")
        )
    )

    def mean(value: Column) -> Column:
        return F.sum(value * col("n")) / F.sum("n")

    x0, y0, m2, skew, slope, quad_coef = map(
        col, ("x0", "y0", "m2", "lean", "slope", "bend")
    )
    dx, dy = col("x") - x0, col("y") - y0
    residual = dy - slope * dx
    quad_basis = dx * dx - skew * dx - m2

    def ols_slope(response: Column, predictor: Column) -> Column:
        return try_divide(mean(response * predictor), mean(predictor * predictor))

    means_df = with_group_aggregates(points, by, x0=mean(col("x")), y0=mean(col("y")))
    linear_df = with_group_aggregates(
        means_df,
        by,
        m2=mean(dx * dx),
        lean=ols_slope(dx * dx, dx),
        slope=ols_slope(dy, dx),
    )
    moments_df = with_group_aggregates(
        linear_df, by, bend=ols_slope(residual, quad_basis)
    )
    linear_mse, quad_mse = (
        mean(col("scatter") + error**2)
        for error in (residual, residual - quad_coef * quad_basis)
    )

    def build_fit_struct(degree: int, c2: Column, mse: Column) -> Column:
        centred_slope = slope - c2 * skew
        coefficients = {
            "c0": y0 - centred_slope * x0 + c2 * (x0 * x0 - m2),
            "c1": centred_slope - 2 * c2 * x0,
            "c2": c2,
        }
        results = {name: first(value) for name, value in coefficients.items()} | {
            "mse": mse
        }
        has_enough_points = count("*") >= degree + 2
        fields = (
            when(has_enough_points, value).alias(name)
            for name, value in results.items()
        )
        return struct(lit(degree).alias("degree"), F.sum("n").alias("n"), *fields)

    fits = array(
        build_fit_struct(1, lit(0.0), linear_mse),
        build_fit_struct(2, quad_coef, least(linear_mse, quad_mse)),
    )
    return moments_df.groupBy(*by).agg(fits.alias("fits")).select(*by, inline("fits"))


def fit_curves(
    df: DataFrame,
    x: str,
    y: str,
    curves: Sequence[str] = CURVES,
    steps: int = 100,
    learning_rate: float = 0.01,
) -> DataFrame:
    """Fit m1*x + c, m1*x + m2*x*x + c and tanh(m1*x + c) by full-batch gradient descent, initialised at zero.

    x and y are first scaled by their maximum absolute values. Returns one row per ``model`` and ``step`` with the
    ``mse`` before the update and the parameters after it.

    Every step needs means of smooth functions of x over all rows. On [-1, 1] a Chebyshev series approximates such
    a function to double precision, so the Chebyshev moments are computed in one pass and reused for all steps. If
    a curve becomes too steep to approximate, the pass is repeated with a higher degree.
    """
    if unknown := set(curves) - set(CURVES):
        raise ValueError(f"unknown curves: {', '.join(sorted(unknown))}")
    schema = "model string, step int, mse double, m1 double, m2 double, c double"
    points = drop_missing(df, [x, y]).select(
        column(x).cast("double").alias("x"), column(y).cast("double").alias("y")
    )
    x_scale, y_scale = points.agg(F.max(F.abs("x")), F.max(F.abs("y"))).first()
    if x_scale is None:
        return create_literal_df(df.sparkSession, [], schema)
    passes = Passes.over(
        points.withColumns(
            {"x": col("x") / (x_scale or 1), "y": col("y") / (y_scale or 1)}
        )
    )
    for degree in _EXPANSION_DEGREES:
        quadrature = _ChebyshevQuadrature(passes, degree)
        history = [
            row
            for curve in curves
            for row in quadrature.descend(curve, steps, learning_rate)
        ]
        if quadrature.worst_error < _EXPANSION_ERROR:
            return create_literal_df(df.sparkSession, history, schema)
    raise ValueError("the descent diverges; lower the learning rate")


class _ChebyshevQuadrature:
    """Quadrature weights at Chebyshev nodes for computing the dataset means of f(x) and y * f(x) for any smooth f."""

    def __init__(self, passes: Passes, degree: int):
        def compute_moments(batch: pa.RecordBatch) -> list[np.ndarray]:
            basis = chebyshev.chebvander(batch["x"].to_numpy(), degree)
            y = batch["y"].to_numpy()
            return [basis.sum(axis=0), y @ basis, y @ y]

        moments, y_moments, sum_squares = passes.sum_batches(compute_moments)
        self._nodes = chebyshev.chebpts1(degree + 1)
        self._to_series = np.linalg.inv(chebyshev.chebvander(self._nodes, degree))
        self._weights, self._y_weights = (
            moments @ self._to_series / moments[0],
            y_moments @ self._to_series / moments[0],
        )
        self._mean_square = sum_squares / moments[0]
        self.worst_error = 0.0

    def descend(self, curve: str, steps: int, learning_rate: float) -> list[tuple]:
        """Run gradient descent for one curve and return the MSE and parameters at each step."""
        design = np.stack(
            [
                self._nodes,
                self._nodes**2 * (curve == "quadratic"),
                np.ones_like(self._nodes),
            ]
        )
        parameters, history = np.zeros(3), []
        for step in range(1, steps + 1):
            fitted = (
                np.tanh(parameters @ design) if curve == "tanh" else parameters @ design
            )
            jacobian = design * (1 - fitted**2) if curve == "tanh" else design
            truncation_error = np.abs(self._to_series[-4:] @ fitted).max() / max(
                np.abs(fitted).max(), 1
            )
            self.worst_error = max(self.worst_error, truncation_error)
            mse = (
                self._weights @ fitted**2
                - 2 * self._y_weights @ fitted
                + self._mean_square
            )
            parameters = parameters - learning_rate * 2 * jacobian @ (
                self._weights * fitted - self._y_weights
            )
            m1, m2, c = parameters
            history.append(
                (curve, step, mse, m1, m2 if curve == "quadratic" else None, c)
            )
        return history
