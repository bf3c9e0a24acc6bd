"""Numeric array expressions: cleaning, vector operations and softmax."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    array_repeat,
    array_size,
    exp,
    expr,
    forall,
    isnotnull,
    lit,
    sqrt,
    transform,
    zip_with,
)

from loomstat.functions.columns import ColumnLike, column
from loomstat.functions.numbers import (
    TIE_TOLERANCE,
    finite_or_null,
    is_finite,
    zero_if_null,
    ratio_or_zero,
)


def array_literal(values: np.ndarray) -> Column:
    """Build an array literal from a vector or matrix of finite model weights in a single JVM call."""

    def to_sql(item: np.ndarray) -> str:
        return (
            f"array({', '.join(map(to_sql, item))})"
            if np.ndim(item)
            else f"{float(item)!r}D"
        )

    return expr(to_sql(values))


def has_length(values: ColumnLike, length: int) -> Column:
    """Check whether the array has exactly ``length`` elements; false for a null array."""
    return array_size(column(values)).eqNullSafe(length)


def is_finite_vector(values: ColumnLike, length: int) -> Column:
    """Check whether the array consists of exactly ``length`` finite numbers."""
    values = column(values)
    has_finite_bounds = is_finite(array_min(values)) & is_finite(array_max(values))
    return has_length(values, length) & has_finite_bounds & forall(values, isnotnull)


def zero_non_finite(values: ColumnLike) -> Column:
    """Cast the elements to double and replace null, NaN and infinite values with 0."""
    return transform(
        column(values).cast("array<double>"),
        lambda value: zero_if_null(finite_or_null(value)),
    )


def normalize_array(
    values: ColumnLike, scale: float = 1.0, mean: float = 0.0, std: float = 1.0
) -> Column:
    """Apply ``(x / scale - mean) / std`` to every element, replacing null and non-finite results with 0."""
    return transform(
        column(values),
        lambda value: zero_if_null(finite_or_null((value / scale - mean) / std)),
    )


def array_sum(values: ColumnLike) -> Column:
    """Return the sum of the elements as a double."""
    return aggregate(column(values), lit(0.0), lambda acc, value: acc + value)


def dot(left: ColumnLike, right: ColumnLike) -> Column:
    """Compute the dot product of two arrays of equal length."""
    return array_sum(zip_with(column(left), column(right), lambda a, b: a * b))


def squared_distance(left: ColumnLike, right: ColumnLike) -> Column:
    """Compute the squared Euclidean distance between two vectors."""
    return array_sum(
        zip_with(column(left), column(right), lambda a, b: (a - b) * (a - b))
    )


def cosine(left: ColumnLike, right: ColumnLike) -> Column:
    """Compute the cosine similarity of two vectors; 0 if either is null or all zeros."""
    return ratio_or_zero(dot(left, right), sqrt(dot(left, left) * dot(right, right)))


def softmax(logits: ColumnLike) -> Column:
    """Convert logits to probabilities, subtracting the maximum logit to avoid overflow."""
    logits = column(logits)
    size = array_size(logits)
    exp_logits = zip_with(
        logits, array_repeat(array_max(logits), size), lambda x, x_max: exp(x - x_max)
    )
    return zip_with(
        exp_logits,
        array_repeat(array_sum(exp_logits), size),
        lambda x, total: x / total,
    )


def argmax(values: ColumnLike, tolerance: float = TIE_TOLERANCE) -> Column:
    """Return the zero-based index of the first element within ``tolerance`` of the maximum."""
    values = column(values)
    cutoffs = array_repeat(array_max(values) - tolerance, array_size(values))
    return (
        array_position(
            zip_with(values, cutoffs, lambda value, cutoff: value >= cutoff), True
        )
        - 1
    ).cast("int")
