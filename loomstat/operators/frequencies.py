"""Exact order statistics from frequency tables.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. Here values are counted first,
which pre-aggregates hot values before the shuffle, and the counts are then ranked across the cluster. Whole-column
quantiles need no ranking: they are found by a few passes of histogram refinement.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    exists,
    expr,
    floor,
    lit,
    sqrt,
    try_divide,
    when,
)

from loomstat.functions.columns import column
from loomstat.functions.numbers import is_finite
from loomstat.operators.joins import join_lookup
from loomstat.operators.ordering import SLICE_KEYS, assign_range_slices
from loomstat.sizing import create_literal_df
from loomstat.workspace import materialize_unless_scan

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Values more than this many interquartile ranges below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 1.5

_BRACKET_BINS = 4096


class _Bracket(NamedTuple):
    """A column's value range from ``low`` to ``high``, with ``size`` values in it and ``before`` values below it."""

    column_name: str
    low: float
    high: float
    before: int
    size: int

    def value_at(self, index: int) -> float | None:
        """Return the value at ``index`` of the sorted column, or None if the bounds do not determine it."""
        if self.low == self.high or index == self.before:
            return self.low
        return self.high if index == self.before + self.size - 1 else None


def melt(
    df: DataFrame,
    ids: Sequence[str],
    names: Sequence[str],
    dtype: str,
    key: str = "column_name",
) -> DataFrame:
    """Unpivot to one row per input row and named column, with the column name in ``key`` and its ``value``."""
    id_cols = [column(name) for name in ids]
    if not names:
        return df.select(
            *id_cols, lit("").alias(key), lit(None).cast(dtype).alias("value")
        ).limit(0)
    return df.unpivot(
        id_cols, [column(name).cast(dtype).alias(name) for name in names], key, "value"
    )


def numeric_value_counts(
    df: DataFrame,
    names: Sequence[str],
    by: Sequence[str] = (),
    key: str = "column_name",
) -> DataFrame:
    """Return the count ``n`` of each finite ``value`` in each of the named columns, per group."""
    values = melt(df, by, names, "double", key).filter(is_finite("value"))
    return values.groupBy(*map(column, by), key, "value").agg(F.count("*").alias("n"))


def melt_numeric_values(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Unpivot the named columns to one row per finite ``value``, with its ``column_name`` and ``n`` = 1."""
    source_df = materialize_unless_scan(df.select(*map(column, names)))
    return (
        melt(source_df, [], names, "double")
        .filter(is_finite("value"))
        .withColumn("n", lit(1))
    )


def outlier_fences(
    q1: Column | float, q3: Column | float
) -> tuple[Column | float, Column | float]:
    """Return Tukey's fences, the inclusive lower and upper bounds for non-outliers."""
    margin = IQR_MULTIPLIER * (q3 - q1)
    return q1 - margin, q3 + margin


def quantiles(
    frequencies: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles per group from a table of distinct ``value`` and count ``n``."""
    quantiles_df = _compute_group_quantiles(
        assign_range_slices(frequencies, ["value"], by), probabilities
    )
    return quantiles_df.select(
        *(col("_group")[name].alias(name) for name in by), *probabilities
    )


def select_quantiles(
    values: DataFrame, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute the ``mean`` and exact interpolated quantiles per ``column_name``.

    The input is a materialized table of ``value`` and ``n``. Each pass splits the range containing a target rank into
    equal-width bins and keeps the bin with that rank. Only bin counts are shuffled, and each pass narrows the ranges
    by a factor of several thousand.
    """
    value, count = col("value"), col("n")
    mean = F.sum(value * count) / F.sum(count)
    column_stats = (
        values.groupBy("column_name")
        .agg(F.min(value), F.max(value), F.sum(count), mean)
        .collect()
    )
    brackets = {
        (name, round_fn((size - 1) * probability)): _Bracket(name, low, high, 0, size)
        for name, low, high, size, _ in column_stats
        for probability in probabilities.values()
        for round_fn in (math.floor, math.ceil)
    }
    while pending := [
        (index, bracket)
        for (_, index), bracket in brackets.items()
        if bracket.value_at(index) is None
    ]:
        brackets |= _narrow_brackets(values, pending)

    def interpolate(name: str, index: float) -> float:
        lower, upper = (
            brackets[name, rank].value_at(rank)
            for rank in (math.floor(index), math.ceil(index))
        )
        return lower if lower == upper else lower + (upper - lower) * (index % 1)

    rows = [
        (
            name,
            mean,
            *(
                interpolate(name, (size - 1) * probability)
                for probability in probabilities.values()
            ),
        )
        for name, _, _, size, mean in column_stats
    ]
    schema = ", ".join(
        ["column_name string", *(f"{name} double" for name in ("mean", *probabilities))]
    )
    return create_literal_df(values.sparkSession, rows, schema)


def _narrow_brackets(
    values: DataFrame, pending: Iterable[tuple[int, _Bracket]]
) -> dict[tuple[str, int], _Bracket]:
    """Narrow the bracket of each target index to the histogram bin that contains it."""
    targets: dict[_Bracket, list[int]] = {}
    for index, bracket in pending:
        targets.setdefault(bracket, []).append(index)
    # Scale by 0.5 when the range width would otherwise overflow to infinity.
    ranges = [
        (*b[:4], 0.5 if math.isinf(b.high - b.low) else 1.0, indexes)
        for b, indexes in targets.items()
    ]
    schema = "column_name string, low double, high double, before bigint, scale double, indexes array<bigint>"
    ranges_df = broadcast(create_literal_df(values.sparkSession, ranges, schema))
    bin_index = expr(
        f"floor((value * scale - low * scale) / (high * scale - low * scale) * {_BRACKET_BINS})"
    )
    bins = (
        values.join(ranges_df, "column_name")
        .filter("value BETWEEN low AND high")
        .groupBy("column_name", "low", bin_index.alias("bin"))
        .agg(
            F.min("value").alias("first"),
            F.max("value").alias("last"),
            F.sum("n").alias("size"),
        )
        .withColumn(
            "seen",
            F.sum("size").over(Window.partitionBy("column_name", "low").orderBy("bin")),
        )
        .join(ranges_df, ["column_name", "low"])
        .selectExpr(
            "explode(indexes) AS index",
            "column_name",
            "first",
            "last",
            "before + seen - size AS start",
            "size",
        )
    )
    target_bins = bins.filter("index BETWEEN start AND start + size - 1").collect()
    return {
        (name, index): _Bracket(name, *bounds) for index, name, *bounds in target_bins
    }


def summarize_columns(values: DataFrame) -> DataFrame:
    """Like ``summarize``, but per ``column_name`` of a materialized ``value`` and ``n`` table; values may repeat."""
    return _summary(
        values.join(broadcast(select_quantiles(values, QUARTILES)), "column_name"),
        ["column_name"],
    )


def summarize(frequencies: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute spread, quartiles, shape and box-plot statistics per group from distinct ``value`` and count ``n``.

    ``std`` is the sample standard deviation, and ``skew`` and ``kurtosis`` (excess) are corrected for sample size.
    Central moments are computed in a second pass, so they stay numerically stable for values far from zero.
    """
    sliced = assign_range_slices(frequencies, ["value"], by)
    return _summary(
        join_lookup(sliced, _compute_group_quantiles(sliced, QUARTILES), ["_group"]), by
    )


def _summary(with_quartiles: DataFrame, by: Sequence[str]) -> DataFrame:
    value, count = col("value"), col("n")
    is_inlier = value.between(*outlier_fences(col("q1"), col("q3")))
    aggregates = with_quartiles.groupBy(*map(column, by), "mean", *QUARTILES).agg(
        F.sum(count).alias("n"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.min(when(is_inlier, value)).alias("whisker_low"),
        F.max(when(is_inlier, value)).alias("whisker_high"),
        F.sum(when(is_inlier, 0).otherwise(count)).alias("n_outliers"),
        *(
            F.sum(count * F.pow(value - col("mean"), power)).alias(f"_m{power}")
            for power in (2, 3, 4)
        ),
    )
    return aggregates.withColumns(_shape_statistics()).drop("_m2", "_m3", "_m4")


def _compute_group_quantiles(
    sliced: DataFrame, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute each group's quantiles and ``mean``, sorting only the slices that contain a quantile."""
    value, count = col("value"), col("n")
    indexes = {
        name: (col("_total") - 1) * float(probability)
        for name, probability in probabilities.items()
    }
    window = Window.partitionBy(*SLICE_KEYS)
    if sliced.rdd.getNumPartitions() > 1:
        with_offsets = join_lookup(
            sliced, _find_quantile_slices(sliced, list(indexes.values())), SLICE_KEYS
        )
    else:
        with_offsets = sliced.withColumns(
            {
                "_before": lit(0),
                "_total": F.sum(count).over(window),
                "_sum": F.sum(value * count).over(window),
            }
        )
    ranked = with_offsets.withColumn(
        "_seen", col("_before") + F.sum(count).over(window.orderBy(value))
    )

    def value_at(index: Column) -> Column:
        return F.min(when(col("_seen") > index, value))

    def interpolate(index: Column) -> Column:
        lower = value_at(floor(index))
        upper = value_at(ceil(index))
        return when(lower == upper, lower).otherwise(
            lower + (upper - lower) * F.max(index % 1)
        )

    mean = F.max(col("_sum") / col("_total")).alias("mean")
    return ranked.groupBy("_group").agg(
        mean, *(interpolate(index).alias(name) for name, index in indexes.items())
    )


def _find_quantile_slices(sliced: DataFrame, indexes: Sequence[Column]) -> DataFrame:
    group_window = Window.partitionBy("_group")
    size = col("_size")
    offset = col("_before")
    slices = sliced.groupBy(*SLICE_KEYS).agg(
        F.sum("n").alias("_size"), F.sum(col("value") * col("n")).alias("_sum")
    )
    window_cols = {
        "_before": F.sum(size).over(group_window.orderBy("_slice")) - size,
        "_total": F.sum(size).over(group_window),
        "_sum": F.sum("_sum").over(group_window),
    }
    contains_quantile = exists(
        array(*indexes), lambda index: index.between(offset - 1, offset + size)
    )
    return slices.withColumns(window_cols).filter(contains_quantile)


def _shape_statistics() -> dict[str, Column]:
    n = col("n").cast("double")
    has_variance = col("min_value") < col("max_value")
    variance = col("_m2") / n
    skew = try_divide(col("_m3") / n, F.pow(variance, 1.5))
    excess_kurtosis = try_divide(col("_m4") / n, F.pow(variance, 2)) - 3
    return {
        "std": when(has_variance, sqrt(col("_m2") / (n - 1))).when(n > 1, 0.0),
        "skew": when(has_variance & (n > 2), skew * sqrt(n * (n - 1)) / (n - 2)),
        "kurtosis": when(
            has_variance & (n > 3),
            ((n + 1) * excess_kurtosis + 6) * (n - 1) / ((n - 2) * (n - 3)),
        ),
    }
