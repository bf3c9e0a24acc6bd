"""Type coercion and handling of missing values, duplicates and outliers."""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    desc,
    isnan,
    lit,
    lower,
    nullif,
    substring,
    upper,
    when,
)

from loomstat.functions.columns import (
    column,
    get_columns_by_kind,
    is_floating,
    get_type_kind,
)
from loomstat.functions.numbers import finite_or_null, parse_number, parse_whole_number
from loomstat.functions.text import strip
from loomstat.functions.times import parse_date
from loomstat.operators.frequencies import (
    QUARTILES,
    outlier_fences,
    melt,
    melt_numeric_values,
    select_quantiles,
)
from loomstat.operators.ordering import top_k_per_group

PARSERS: Mapping[str, Callable[[Column], Column]] = {
    "double": parse_number,
    "bigint": parse_whole_number,
    "int": lambda text: parse_whole_number(text).try_cast("int"),
    "date": parse_date,
    "timestamp": lambda text: text.try_cast("timestamp_ntz"),
    "boolean": lambda text: text.try_cast("boolean"),
    "string": lambda text: nullif(text, lit("")),
}


def select_by_type(
    df: DataFrame, kind: str, exclude: Collection[str] = ()
) -> DataFrame:
    """Select the columns of the given kind: 'number', 'text', 'time' or 'boolean'."""
    return df.select(*map(column, get_columns_by_kind(df, kind, exclude)))


def coerce_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse string columns into the given types. Empty strings and unparseable values become null."""
    if unsupported_types := set(types.values()) - set(PARSERS):
        raise ValueError(f"cannot parse text as {', '.join(sorted(unsupported_types))}")
    return df.withColumns(
        {name: PARSERS[dtype](column(name)) for name, dtype in types.items()}
    )


def normalize_strings(
    df: DataFrame,
    names: Sequence[str],
    trim: bool = True,
    case: str | None = None,
    max_length: int | None = None,
) -> DataFrame:
    """Trim string columns, convert them to 'upper' or 'lower' case, and truncate to ``max_length`` code points."""

    def normalize(text: Column) -> Column:
        text = strip(text) if trim else text
        text = {"upper": upper, "lower": lower}[case](text) if case else text
        return text if max_length is None else substring(text, 1, max_length)

    return df.withColumns({name: normalize(column(name)) for name in names})


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.withColumns(
        {
            field.name: finite_or_null(field.name)
            for field in df.schema
            if is_floating(field.dataType)
        }
    )


def drop_missing(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of the given columns (all columns by default)."""
    is_complete = lit(True)
    for name in df.columns if names is None else names:
        is_complete &= (
            finite_or_null(name)
            if is_floating(df.schema[name].dataType)
            else column(name)
        ).isNotNull()
    return df.filter(is_complete)


def fill_missing(df: DataFrame, fill_values: Mapping[str, object]) -> DataFrame:
    """Replace nulls and NaN with a constant per column. A string fill value casts the column to string."""

    def fill_column(name: str, value: object) -> Column:
        source_col = column(name)
        if is_floating(df.schema[name].dataType):
            source_col = when(~isnan(source_col), source_col)
        return coalesce(
            source_col.cast("string") if isinstance(value, str) else source_col,
            lit(value),
        )

    return df.withColumns(
        {name: fill_column(name, value) for name, value in fill_values.items()}
    )


def column_quartiles(df: DataFrame, names: Sequence[str]) -> dict[str, Row]:
    """Return ``q1``, ``median`` and ``q3`` for each given column that has finite values."""
    return {
        row["column_name"]: row
        for row in select_quantiles(melt_numeric_values(df, names), QUARTILES).collect()
    }


def impute_missing(
    df: DataFrame, names: Sequence[str], strategy: str = "median"
) -> DataFrame:
    """Impute numeric columns with their 'mean', 'median' or 'mode', and string columns with their mode.

    Ties for the mode resolve to the lowest value. An all-null column stays null.
    """
    numeric_cols, text_cols = (
        [n for n in names if get_type_kind(df.schema[n].dataType) == kind]
        for kind in ("number", "text")
    )
    if strategy == "mean":
        fill_values = (
            df.agg(*(avg(finite_or_null(name)).alias(name) for name in numeric_cols))
            .first()
            .asDict()
            if numeric_cols
            else {}
        )
    elif strategy == "median":
        fill_values = {
            name: row["median"]
            for name, row in column_quartiles(df, numeric_cols).items()
        }
    elif strategy == "mode":
        fill_values = _compute_modes(df, numeric_cols, "double")
    else:
        raise ValueError(
            f"unknown strategy '{strategy}'; choose from mean, median, mode"
        )
    return fill_missing(df, fill_values | _compute_modes(df, text_cols, "string"))


def _compute_modes(
    df: DataFrame, names: Sequence[str], dtype: str
) -> dict[str, object]:
    counts = (
        drop_missing(melt(df, [], names, dtype)).groupBy("column_name", "value").count()
    )
    modes = top_k_per_group(counts, ["column_name"], [desc("count"), "value"], 1)
    return {row["column_name"]: row["value"] for row in modes.take(len(names))}


def dedupe_rows(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate on all columns except the ID, keeping the lowest ID and the original row count as ``copies``."""
    dedupe_cols = [column(name) for name in df.columns if name != id_column]
    deduped_df = df.groupBy(*dedupe_cols).agg(
        F.min(column(id_column)).alias(id_column), count("*").alias("copies")
    )
    return deduped_df.select(column(id_column), "copies", *dedupe_cols)


def treat_outliers(
    df: DataFrame, names: Sequence[str], action: str = "clip"
) -> DataFrame:
    """Either 'clip' values to their column's outlier fences or 'drop' rows with an outlier. Nulls are preserved."""
    if action not in ("clip", "drop"):
        raise ValueError(f"unknown action '{action}'; choose from clip, drop")
    clipped_cols, is_inlier = {}, lit(True)
    for name, row in column_quartiles(df, names).items():
        value, (lower_fence, upper_fence) = column(name), outlier_fences(
            row["q1"], row["q3"]
        )
        too_low = value < lower_fence
        too_high = (value > upper_fence) & ~isnan(value)
        clipped_cols[name] = (
            when(too_low, lower_fence).when(too_high, upper_fence).otherwise(value)
        )
        is_inlier &= value.isNull() | ~(too_low | too_high)
    return df.withColumns(clipped_cols) if action == "clip" else df.filter(is_inlier)
