"""Null-safe arithmetic and strict parsing of numeric strings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    length,
    lit,
    regexp_extract,
    repeat,
    rtrim,
    try_divide,
    when,
)

from loomstat.functions.columns import ColumnLike, column

# An ASCII decimal with optional surrounding spaces. Captures the sign, integer digits, fraction digits and exponent.
_DECIMAL_PATTERN = (
    r"\A *+([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))? *+\z"
)
_LONG_DIGITS = 19

# Compare scores at this many decimal places so that floating-point summation order cannot break ties.
TIE_DECIMALS = 9
TIE_TOLERANCE = 10.0**-TIE_DECIMALS


def is_finite(value: ColumnLike) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(column(value).cast("double")) < math.inf


def finite_or_null(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), column(value))


def zero_if_null(value: ColumnLike) -> Column:
    """Replace null with 0."""
    return coalesce(column(value), lit(0))


def ratio_or_zero(part: ColumnLike, whole: ColumnLike) -> Column:
    """Return ``part / whole``, or 0 if the denominator is 0 or either operand is null."""
    return zero_if_null(try_divide(column(part), column(whole)))


def zero_below(value: Column, threshold: float) -> Column:
    """Replace values whose magnitude is below ``threshold`` with 0."""
    return when(F.abs(value) < threshold, 0.0).otherwise(value)


def round_for_ranking(score: ColumnLike) -> Column:
    """Round a score to the precision used for ranking."""
    return F.round(column(score), TIE_DECIMALS)


def to_significant_digits(value: ColumnLike, digits: int) -> Column:
    """Round to ``digits`` significant digits, for comparing scores of any magnitude."""
    return format_string(f"%.{digits - 1}e", column(value)).try_cast("double")


def parse_number(text: ColumnLike) -> Column:
    """Parse a finite ASCII decimal as a double. Currency signs, thousands separators, words and 'NaN' yield null."""
    text = column(text)
    return finite_or_null(when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double")))


def parse_whole_number(text: ColumnLike) -> Column:
    """Parse an ASCII decimal such as '12', '12.0' or '1.2e1' as a bigint; null unless it is a 64-bit integer.

    The decimal point is shifted with string operations because a double cannot represent every 64-bit integer.
    """
    text = column(text)
    sign, integer, fraction, exponent = (
        regexp_extract(text, _DECIMAL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = rtrim(concat(integer, fraction), lit("0"))
    n_zeros = (
        length(integer) - length(digits) + zero_if_null(exponent.try_cast("double"))
    )
    padded = concat(sign, digits, repeat(lit("0"), n_zeros.cast("int")))
    return (
        when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))
        .when(~text.rlike(_DECIMAL_PATTERN), None)
        .when(digits == "", 0)
        .when(n_zeros.between(0, _LONG_DIGITS), padded.try_cast("bigint"))
    )
