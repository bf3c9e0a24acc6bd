"""Column expressions for words and spans."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    collect_set,
    get,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
)

from loomstat.functions.columns import ColumnLike
from loomstat.functions.text import empty_if_null

# A word is a maximal run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_BYTES = string.whitespace.encode()

SPANS_TYPE = "array<struct<start: int, end: int>>"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if a lambda references it for every array element."""
    return transform(array(value), lambda x: func(x))[0]


def extract_words(text: ColumnLike, pattern: str = WORD_PATTERN) -> Column:
    """Split text into an array of words. Null input returns an empty array."""
    return regexp_extract_all(empty_if_null(text), lit(pattern), 0)


def collect_merged_spans() -> Column:
    """Aggregate half-open ``[start, end)`` spans into a sorted array, merging overlapping and adjacent spans."""

    def merge(bounds: Column) -> Column:
        starts = F.filter(
            bounds.start, lambda start, i: (i == 0) | (start > get(bounds.end, i - 1))
        )
        ends = F.filter(
            bounds.end,
            lambda end, i: coalesce(get(bounds.start, i + 1) > end, lit(True)),
        )
        return arrays_zip(starts, ends).cast(SPANS_TYPE)

    spans = collect_set(struct("start", "end"))
    return let(
        struct(*(sort_array(spans[field]).alias(field) for field in ("start", "end"))),
        merge,
    )


def spans_or_empty(spans: Column) -> Column:
    """Replace a null span array with an empty array."""
    return coalesce(spans, array().cast(SPANS_TYPE))


def covered_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
