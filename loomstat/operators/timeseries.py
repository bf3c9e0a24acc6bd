"""Daily resampling, seasonal decomposition and survival curves."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    exp,
    explode,
    first,
    last,
    lead,
    lit,
    log1p,
    pmod,
    sequence,
    unix_date,
    when,
)

from loomstat.functions.columns import column
from loomstat.functions.numbers import finite_or_null, round_for_ranking, zero_below
from loomstat.operators.joins import with_group_aggregates
from loomstat.operators.ordering import running_total

_NOISE_FLOOR = 1e-12


def resample_daily(
    df: DataFrame, time: str, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_values`` and ``mean_value`` for every ``day`` in each series' date range, including empty days."""
    daily = (
        df.filter(column(time).isNotNull())
        .groupBy(*by, column(time).cast("date").alias("_day"))
        .agg(
            count(finite_or_null(value)).alias("n_values"),
            avg(finite_or_null(value)).alias("mean_value"),
        )
    )
    # After aggregation each series has at most one row per day, so the window partitions are small.
    gap_end = coalesce(
        date_sub(lead("_day").over(Window.partitionBy(*by).orderBy("_day")), 1), "_day"
    )
    date_spine = daily.withColumn("_end", gap_end).withColumn(
        "day", explode(sequence("_day", "_end"))
    )
    is_observed = col("day") == col("_day")
    return date_spine.select(
        *by,
        "day",
        when(is_observed, col("n_values")).otherwise(0).alias("n_values"),
        when(is_observed, col("mean_value")).alias("mean_value"),
    )


def seasonal_decompose(
    daily: DataFrame, period: int = 7, by: Sequence[str] = ()
) -> DataFrame:
    """Decompose the output of ``resample_daily`` into additive ``trend``, ``seasonal`` and ``residual`` components.

    The trend is a centred moving average over one period, and is null near gaps and series boundaries. The seasonal
    component is each phase's mean detrended value, centred on 0. It is null unless every phase has such a mean.
    """
    value = col("mean_value")
    half_width = period // 2
    series_window = Window.partitionBy(*by)
    trend_window = series_window.orderBy("day").rowsBetween(-half_width, half_width)
    # For an even period the window spans one extra day, so both endpoints get half weight.
    endpoint_correction = (
        0
        if period % 2
        else (first(value).over(trend_window) + last(value).over(trend_window)) / 2
    )
    trend = when(
        count(value).over(trend_window) == 2 * half_width + 1,
        (F.sum(value).over(trend_window) - endpoint_correction) / period,
    )
    phase_window = Window.partitionBy(*by, pmod(unix_date("day"), lit(period)))
    effects = daily.withColumn("trend", trend).withColumns(
        {
            "_effect": avg(value - col("trend")).over(phase_window),
            "_opens_phase": col("day") == F.min("day").over(phase_window),
        }
    )
    phase_effect = when(col("_opens_phase"), col("_effect"))
    seasonal = when(
        count(phase_effect).over(series_window) == period,
        col("_effect") - avg(phase_effect).over(series_window),
    )
    components = {"seasonal": seasonal, "residual": value - col("trend") - seasonal}
    thresholded = {
        name: zero_below(component, _NOISE_FLOOR)
        for name, component in components.items()
    }
    return effects.withColumns(thresholded).drop("_effect", "_opens_phase")


def kaplan_meier(
    df: DataFrame, duration: str, event: str, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate Kaplan-Meier ``survival`` at each distinct duration. ``event`` is false for censored subjects.

    ``is_median`` flags the first duration at which survival is at most 0.5.
    """
    event_observed = column(event).cast("boolean")
    counts = (
        df.dropna(subset=[duration, event])
        .groupBy(*by, duration)
        .agg(
            count_if(event_observed).alias("n_events"),
            count_if(~event_observed).alias("n_censored"),
        )
    )
    n_removed = col("n_events") + col("n_censored")
    cumulative_removed = running_total(counts, [duration], {"_left": n_removed}, by)
    at_risk = cumulative_removed.withColumn(
        "n_at_risk", col("_left_total") - col("_left") + n_removed
    )
    hazard = col("n_events") / col("n_at_risk")
    log_survival = running_total(
        at_risk, [duration], {"_log_survival": log1p(-hazard)}, by
    )
    survival = when(hazard == 1, 0.0).otherwise(exp("_log_survival"))
    curve = log_survival.select(
        *by, duration, "n_at_risk", "n_events", "n_censored", survival.alias("survival")
    )
    median = F.min(when(round_for_ranking("survival") <= 0.5, column(duration)))
    with_median = with_group_aggregates(curve, by, _median=median)
    return with_median.withColumn(
        "is_median", column(duration).eqNullSafe(col("_median"))
    ).drop("_median")
