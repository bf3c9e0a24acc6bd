"""Top-k, ranking and running total operators that avoid sorting an entire group in a single task."""

import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
)

from loomstat.functions.columns import ColumnLike, column, get_type_kind
from loomstat.functions.numbers import zero_if_null
from loomstat.operators.joins import group_key
from loomstat.workspace import materialize, materialize_unless_scan

SLICE_KEYS = ("_group", "_slice")

# The rank error of percentile_approx is at most the row count divided by this value.
_SKETCH_ACCURACY = 10_000


def top_k_per_group(
    df: DataFrame,
    by: Sequence[ColumnLike],
    order: Sequence[ColumnLike],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark limits each input partition to ``k`` rows per group before the shuffle, so large groups are cheap.
    By default this optimization applies for ``k`` up to 1,000; use ``with_row_number`` for larger values.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def top_n(
    df: DataFrame, order: Sequence[ColumnLike], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. The limit is applied before the unpartitioned window."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    )


def top_array_values(
    df: DataFrame, name: str, by: Sequence[str] = (), k: int = 10
) -> DataFrame:
    """Return each group's ``k`` most frequent non-null array elements as ``element``, ``count`` and ``rank``."""
    elements = df.select(*by, explode(column(name)).alias("element")).filter(
        col("element").isNotNull()
    )
    return top_k_per_group(
        elements.groupBy(*by, "element").count(), by, [desc("count"), "element"], k
    )


def assign_range_slices(
    df: DataFrame, order: Sequence[ColumnLike], by: Sequence[str] = ()
) -> DataFrame:
    """Range-partition by group and ``order``, adding the group key ``_group`` and the partition ID ``_slice``.

    A large group can span many slices. Range boundaries are based on sampling, so the result is materialized to
    ensure that retried tasks see the same boundaries.
    """
    partitioned = df.repartitionByRange(*map(column, by), *order)
    return materialize(
        partitioned.withColumns(
            {"_group": group_key(by), "_slice": spark_partition_id()}
        )
    )


def running_total(
    df: DataFrame,
    order: Sequence[ColumnLike],
    sums: Mapping[str, Column],
    by: Sequence[str] = (),
    earlier_max: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute cumulative sums ordered by ``order``, which must be unique within each group.

    Each entry in ``sums`` adds two columns: ``name``, the sum up to and including the current row, and
    ``name_total``, the group total. Each entry in ``earlier_max`` adds the maximum over the group's preceding rows.

    Each slice is aggregated in its own task. Groups that span slices are then adjusted with per-slice offsets.
    """
    earlier_max = earlier_max or {}
    sliced = assign_range_slices(df, order, by)
    n_slices = max(sliced.rdd.getNumPartitions(), 1)
    slice_window = Window.partitionBy(*SLICE_KEYS).orderBy(*order)
    running_window, preceding_window, full_window = (
        slice_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (0, -1, Window.unboundedFollowing)
    )
    local_aggs = {
        name: zero_if_null(F.sum(value).over(running_window))
        for name, value in sums.items()
    }
    local_aggs |= {
        f"{name}_total": zero_if_null(F.sum(value).over(full_window))
        for name, value in sums.items()
    }
    local_aggs |= {
        name: F.max(value).over(preceding_window) for name, value in earlier_max.items()
    }
    if n_slices == 1:
        return sliced.withColumns(local_aggs).drop(*SLICE_KEYS)

    partials = sliced.repartitionById(n_slices, "_slice").withColumns(local_aggs)
    # Only a slice's first and last groups can span slices, so the broadcast table has at most two rows per slice.
    offsets = broadcast(_compute_slice_offsets(sliced, sums, earlier_max))
    final_aggs = {
        name: col(name) + zero_if_null(col("_carry")[name])
        for name in local_aggs
        if name not in earlier_max
    }
    final_aggs |= {name: greatest(name, col("_carry")[name]) for name in earlier_max}
    return (
        partials.join(offsets, list(SLICE_KEYS), "left")
        .withColumns(final_aggs)
        .drop(*SLICE_KEYS, "_carry")
    )


def _compute_slice_offsets(
    sliced: DataFrame, sums: Mapping[str, Column], earlier_max: Mapping[str, Column]
) -> DataFrame:
    slice_totals = sliced.groupBy(*SLICE_KEYS).agg(
        *(zero_if_null(F.sum(value)).alias(name) for name, value in sums.items()),
        *(F.max(value).alias(name) for name, value in earlier_max.items()),
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry = struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in sums),
        *(
            (F.sum(name).over(full_window) - col(name)).alias(f"{name}_total")
            for name in sums
        ),
        *(F.max(name).over(preceding_window).alias(name) for name in earlier_max),
    )
    offsets = slice_totals.select(
        *SLICE_KEYS,
        carry.alias("_carry"),
        count("*").over(full_window).alias("_pieces"),
    )
    return offsets.filter(col("_pieces") > 1).drop("_pieces")


def with_row_number(
    df: DataFrame,
    order: Sequence[ColumnLike],
    by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by ``order``, and the group size as ``name_total``."""
    return running_total(df, order, {name: lit(1)}, by)


def find_quantile_boundaries(
    df: DataFrame, name: str, quantiles: Sequence[Fraction]
) -> list:
    """Return the exact value at 1-based rank ``floor(q * row_count)`` for each quantile, or None if that rank is 0.

    Nulls sort first. Approximate percentiles split numeric values into buckets, with a narrow bucket around each
    target rank. All buckets are counted, but only those containing a target rank are sorted, so the approximation
    affects performance and never the result. Non-numeric values share a single bucket.
    """
    values, bounds = materialize_unless_scan(df.select(column(name).alias("value"))), []
    if get_type_kind(values.schema["value"].dataType) == "number":
        bound_quantiles = [
            min(max(q + margin / _SKETCH_ACCURACY, 0.0), 1.0)
            for q in quantiles
            for margin in (-2, 2)
        ]
        bounds = (
            values.agg(
                percentile_approx("value", bound_quantiles, _SKETCH_ACCURACY)
            ).first()[0]
            or []
        )
    bucket_id = sum(
        (when(col("value") > bound, 1).otherwise(0) for bound in bounds), lit(0)
    )
    bucketed = values.withColumn("zone", bucket_id)
    bucket_sizes = dict(bucketed.groupBy("zone").count().collect())
    offsets = list(
        accumulate(
            (bucket_sizes.get(bucket, 0) for bucket in range(len(bounds) + 1)),
            initial=0,
        )
    )
    ranks = [math.floor(min(q, 1) * offsets[-1]) for q in quantiles]
    buckets = [max(bisect_left(offsets, rank) - 1, 0) for rank in ranks]
    ranked = with_row_number(
        bucketed.filter(col("zone").isin(buckets)), ["value"], ["zone"]
    )
    conditions = (
        expr(f"zone = {bucket} AND position = {rank - offsets[bucket]}")
        for bucket, rank in zip(buckets, ranks)
    )
    return list(
        ranked.agg(
            *(F.max(when(condition, col("value"))) for condition in conditions)
        ).first()
    )
