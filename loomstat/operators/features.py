"""Scaling, encoding and deriving model features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    get,
    lit,
    stddev_pop,
    stddev_samp,
    transform,
    when,
)
from pyspark.sql.types import IntegralType

from loomstat.functions.columns import column
from loomstat.functions.numbers import finite_or_null
from loomstat.operators.cleaning import drop_missing
from loomstat.operators.frequencies import numeric_value_counts, quantiles
from loomstat.operators.joins import join_lookup
from loomstat.operators.ordering import with_row_number
from loomstat.sizing import collect_bounded

MAX_CLASSES = 1000
MAX_INDICATORS = 100_000


@dataclass(frozen=True)
class Scaling:
    """Fitted parameters for ``(x - centre) / spread``. ``spread`` is None for a constant column."""

    centre: float | None
    spread: float | None

    def apply(self, value: Column | str, if_constant: float | None = 0.0) -> Column:
        """Scale the value, returning null for null, NaN and infinite inputs."""
        if self.spread is None:
            return when(
                finite_or_null(value).isNotNull(), lit(if_constant).cast("double")
            )
        return (finite_or_null(value) - self.centre) / self.spread


def fit_scalings(
    df: DataFrame, names: Sequence[str], method: str = "standard"
) -> dict[str, Scaling]:
    """Fit scaling parameters for all given columns in one pass.

    'standard' and 'sample' give z-scores using the population and sample standard deviation, respectively.
    'minmax' scales to [0, 1].
    """
    methods = {
        "standard": (avg, stddev_pop),
        "sample": (avg, stddev_samp),
        "minmax": (F.min, lambda value: F.max(value) - F.min(value)),
    }
    if method not in methods:
        raise ValueError(
            f"unknown scaling '{method}'; choose from {', '.join(methods)}"
        )
    centre_fn, spread_fn = methods[method]
    values = [finite_or_null(name).cast("double") for name in names]
    params_df = df.select(
        array(
            *(
                array(centre_fn(v), when(F.min(v) < F.max(v), spread_fn(v)))
                for v in values
            )
        )
    )
    return (
        {name: Scaling(*params) for name, params in zip(names, params_df.first()[0])}
        if names
        else {}
    )


def apply_scalings(df: DataFrame, scalings: Mapping[str, Scaling]) -> DataFrame:
    """Replace columns with their scaled values. A constant column becomes 0."""
    return df.withColumns(
        {name: scaling.apply(name) for name, scaling in scalings.items()}
    )


def standardize(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace columns with their z-scores, using the population standard deviation."""
    return apply_scalings(df, fit_scalings(df, names))


def minmax_scale(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rescale columns to the range [0, 1]."""
    return apply_scalings(df, fit_scalings(df, names, "minmax"))


def to_points(df: DataFrame, id_column: str, names: Sequence[str]) -> DataFrame:
    """Return the ``id`` and feature ``vector`` of each row where all given columns are finite."""
    vector = array(*(column(name).cast("double") for name in names))
    return drop_missing(df, names).select(
        column(id_column).alias("id"), vector.alias("vector")
    )


def to_standardized_points(
    df: DataFrame, id_column: str, names: Sequence[str], keep: Sequence[Column] = ()
) -> DataFrame:
    """Like ``to_points``, but standardize each feature over the retained rows and pass through the ``keep`` columns."""
    complete_df = drop_missing(df, names)
    vector = array(
        *(
            scaling.apply(name)
            for name, scaling in fit_scalings(complete_df, names).items()
        )
    )
    return complete_df.select(
        column(id_column).alias("id"), vector.alias("vector"), *keep
    )


def flag_above_quantile(
    df: DataFrame, name: str, probability: float, output: str
) -> DataFrame:
    """Add a 0/1 flag for values strictly above the column's exact quantile."""
    threshold = quantiles(
        numeric_value_counts(df, [name]), [], {"cut": probability}
    ).scalar()
    return df.withColumn(output, (finite_or_null(name) > threshold).cast("int"))


def interaction_features(
    df: DataFrame, names: Sequence[str], degree: int = 2
) -> DataFrame:
    """Add all polynomial terms of degree 2 to ``degree``, named like ``age_amount``. Integers multiply as bigint."""
    factors = {
        name: column(name).cast(
            "bigint" if isinstance(df.schema[name].dataType, IntegralType) else "double"
        )
        for name in names
    }
    terms = (
        term
        for term_degree in range(2, degree + 1)
        for term in combinations_with_replacement(names, term_degree)
    )
    return df.withColumns(
        {"_".join(term): reduce(mul, map(factors.get, term)) for term in terms}
    )


def label_encode(df: DataFrame, name: str, output: str) -> DataFrame:
    """Add each value's zero-based index among the column's sorted distinct values, with no cardinality limit."""
    levels = with_row_number(_distinct_values(df, name), [column(name)], name="_code")
    codes = levels.select(column(name), (col("_code") - 1).alias(output))
    return join_lookup(df, codes, [name], "left").select(
        *map(column, df.columns), column(output)
    )


def get_category_levels(df: DataFrame, name: str) -> list:
    """Return a column's sorted distinct non-null values. Raise if there are more than ``MAX_INDICATORS``."""
    return sorted(
        row[0]
        for row in collect_bounded(
            _distinct_values(df, name), MAX_INDICATORS, f"levels of {name}"
        )
    )


def one_hot(
    df: DataFrame, name: str, output: str, levels: Sequence | None = None
) -> DataFrame:
    """Add a one-hot array over ``levels`` (default: the sorted distinct values). Unseen values encode as all zeros."""
    levels = get_category_levels(df, name) if levels is None else levels
    indicators = transform(
        lit(list(levels)), lambda level: column(name).eqNullSafe(level).cast("int")
    )
    return df.withColumn(output, indicators)


def count_rows_by_class(df: DataFrame, label: str) -> dict:
    """Return the row count of each non-null class, in ascending class order."""
    counts = df.filter(column(label).isNotNull()).groupBy(column(label)).count()
    return dict(
        sorted(map(tuple, collect_bounded(counts, MAX_CLASSES, f"classes in {label}")))
    )


def class_index(label: str, classes: Sequence) -> Column:
    """Return the zero-based index of a row's class in ``classes``."""
    return (array_position(lit(list(classes)), column(label)) - 1).cast("int")


def index_to_class(index: Column | str, classes: Sequence) -> Column:
    """Return the class at a zero-based index; the inverse of ``class_index``."""
    return get(lit(list(classes)), column(index).cast("int"))


def _distinct_values(df: DataFrame, name: str) -> DataFrame:
    return df.select(column(name)).filter(column(name).isNotNull()).distinct()
