"""Aggregations for box plots, histograms, density curves and maps."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    create_map,
    exp,
    explode,
    floor,
    least,
    lit,
    nullif,
    sequence,
    when,
)

from loomstat.functions.columns import column
from loomstat.functions.numbers import is_finite, zero_if_null, zero_below
from loomstat.operators.frequencies import melt, numeric_value_counts, summarize
from loomstat.operators.joins import (
    group_key,
    join_lookup,
    share_of_total,
    with_group_aggregates,
)
from loomstat.parallel import spread
from loomstat.workspace import materialize

_DENSITY_FLOOR = 1e-12


def group_summary(
    df: DataFrame, names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, min, max, quartiles, whiskers and outlier count per group and ``variable``."""
    return summarize(numeric_value_counts(df, names, by, "variable"), [*by, "variable"])


def histogram(
    df: DataFrame, bin_widths: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows`` and ``density`` per ``variable`` and non-empty bin. Bins start at multiples of their width."""
    bin_width = create_map(
        *(lit(item) for pair in bin_widths.items() for item in pair)
    )[col("variable")]
    values = melt(df, by, list(bin_widths), "double", "variable").filter(
        is_finite("value")
    )
    bin_start = (floor(col("value") / bin_width) * bin_width).alias("bin_start")
    bins = values.groupBy("variable", *by, bin_start).agg(count("*").alias("n_rows"))
    shares = share_of_total(materialize(bins), "n_rows", ["variable", *by])
    return shares.withColumn("density", col("share") / bin_width).drop("share")


def kernel_density(
    df: DataFrame, names: Sequence[str], by: Sequence[str] = (), points: int = 512
) -> DataFrame:
    """Compute Gaussian KDEs with Silverman's bandwidth, on one grid per ``variable`` shared by all groups.

    The kernel is evaluated once per distinct value and weighted by its count. Constant groups are omitted.
    """
    keys = ["variable", *by]
    value_counts = materialize(numeric_value_counts(df, names, by, "variable"))
    summary = materialize(summarize(value_counts, keys))
    summary_with_bounds = with_group_aggregates(
        summary, ["variable"], start=F.min("min_value"), end=F.max("max_value")
    )
    robust_std = least("std", nullif((col("q3") - col("q1")) / 1.34, lit(0.0)))
    curve_params = summary_with_bounds.filter(
        col("min_value") < col("max_value")
    ).select(
        group_key(keys).alias("_curve"),
        "start",
        "end",
        (0.9 * robust_std * F.pow("n", -0.2)).alias("bandwidth"),
    )
    values = join_lookup(
        spread(value_counts).withColumn("_curve", group_key(keys)),
        curve_params,
        ["_curve"],
    )
    grid_df = values.withColumn("point_no", explode(sequence(lit(0), lit(points - 1))))
    x = col("start") + (col("end") - col("start")) * col("point_no") / (points - 1)
    distance = (x - col("value")) / col("bandwidth")
    kernel = exp(-0.5 * distance * distance) / col("bandwidth") / math.sqrt(math.tau)
    density = zero_below(F.sum(kernel * col("n")) / F.sum("n"), _DENSITY_FLOOR)
    return grid_df.groupBy(*keys, "point_no", x.alias("x"), "bandwidth").agg(
        density.alias("density")
    )


def geo_summary(df: DataFrame, longitude: str, latitude: str) -> DataFrame:
    """Return one row with the bounding box and counts of points, rows missing coordinates and distinct locations."""
    has_coordinates = is_finite(longitude) & is_finite(latitude)
    axes = {"longitude": longitude, "latitude": latitude}
    locations = df.groupBy(
        *(
            when(has_coordinates, column(name)).alias(axis)
            for axis, name in axes.items()
        )
    ).count()
    has_location = col("longitude").isNotNull()
    return locations.agg(
        zero_if_null(F.sum(when(has_location, col("count")))).alias("n_points"),
        zero_if_null(F.sum(when(~has_location, col("count")))).alias("n_missing"),
        count_if(has_location).alias("n_locations"),
        *(F.min(axis).alias(f"min_{axis}") for axis in axes),
        *(F.max(axis).alias(f"max_{axis}") for axis in axes),
    )


def geo_grid(
    df: DataFrame,
    longitude: str,
    latitude: str,
    value: str,
    weight: str,
    cells_per_degree: int = 4,
) -> DataFrame:
    """Compute ``n_rows``, the unweighted ``mean_value`` and ``total_weight`` per non-empty grid cell."""
    x, y = column(longitude), column(latitude)
    valid_df = df.filter(
        x.between(-180, 180) & y.between(-90, 90) & is_finite(value) & is_finite(weight)
    )
    return valid_df.groupBy(
        floor(x * cells_per_degree).cast("int").alias("cell_x"),
        floor(y * cells_per_degree).cast("int").alias("cell_y"),
    ).agg(
        count("*").alias("n_rows"),
        avg(column(value)).alias("mean_value"),
        F.sum(column(weight)).alias("total_weight"),
    )
