"""Helpers to reference, classify and validate columns when the schema is only known at runtime."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from loomstat.errors import InputError

ColumnLike = Column | str

_TYPES_BY_KIND = {
    "number": NumericType,
    "text": StringType,
    "time": (TimestampType, TimestampNTZType, DateType),
    "boolean": BooleanType,
}


def column(name: ColumnLike) -> Column:
    """Reference a column by its literal name, escaping dots and backticks. A ``Column`` is returned unchanged."""
    return (
        name if isinstance(name, Column) else col("`" + name.replace("`", "``") + "`")
    )


def prevent_inlining(expr: Column) -> Column:
    """Prevent the optimiser from inlining an expensive expression into downstream filters and projections."""
    return explode(array(expr))


def get_type_kind(dtype: DataType) -> str:
    """Classify a data type as ``number``, ``text``, ``time``, ``boolean`` or ``other``."""
    return next(
        (kind for kind, types in _TYPES_BY_KIND.items() if isinstance(dtype, types)),
        "other",
    )


def get_columns_by_kind(
    df: DataFrame, kind: str, exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of the columns of the given kind, in schema order."""
    if kind not in _TYPES_BY_KIND:
        raise ValueError(
            f"unknown kind '{kind}'; choose from {', '.join(_TYPES_BY_KIND)}"
        )
    return [
        field.name
        for field in df.schema
        if get_type_kind(field.dataType) == kind and field.name not in exclude
    ]


def is_floating(dtype: DataType) -> bool:
    """Check whether the type is floating-point, and so can hold NaN and infinities."""
    return isinstance(dtype, (FloatType, DoubleType))


def find_missing_columns(df: DataFrame, required: Sequence[str]) -> list[str]:
    """Return the required columns that are missing from the schema. No data is read."""
    return [name for name in required if name not in df.columns]


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise an ``InputError`` listing every missing required column."""
    if missing := find_missing_columns(df, required):
        raise InputError(f"missing required columns: {', '.join(missing)}")
    return df
