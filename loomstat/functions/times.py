"""Date and time arithmetic on ``timestamp_ntz`` values. Results are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, expr, lit, month, weekday, when, year

from loomstat.functions.columns import ColumnLike, column

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

CALENDAR_PARTS = {
    "year": year,
    "month": month,
    "day": dayofmonth,
    "day_of_week": weekday,
}

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a timestamp literal without a time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    elapsed = column(end).cast("timestamp_ntz") - column(start).cast("timestamp_ntz")
    return (elapsed.cast("decimal(18,6)") * 1_000_000).cast("bigint")


def days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the fractional number of 24-hour days from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_DAY


def to_micros(time: ColumnLike) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01 00:00, without time zone conversion."""
    return micros_between(timestamp_ntz_literal(_EPOCH), time)


def from_micros(micros: ColumnLike) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of ``to_micros``."""
    return timestamp_ntz_literal(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * column(
        micros
    )


def parse_date(text: ColumnLike) -> Column:
    """Parse a date in strict yyyy-MM-dd format; null for other formats and invalid dates."""
    text = column(text)
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def calendar_features(time: ColumnLike, prefix: str = "") -> list[Column]:
    """Extract ``year``, ``month``, ``day`` and ``day_of_week`` (0 for Monday to 6 for Sunday)."""
    return [
        extract(column(time).cast("date")).alias(prefix + name)
        for name, extract in CALENDAR_PARTS.items()
    ]
