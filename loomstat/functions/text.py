"""Text cleaning, tokenization and formatting."""

import string
from collections.abc import Collection, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    btrim,
    coalesce,
    collect_list,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    sort_array,
    split,
    struct,
    to_json,
    trim,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StringType

from loomstat.functions.columns import ColumnLike, column

# Regex character classes for tokenization.
LETTERS = r"\p{L}"
LETTERS_AND_DIGITS = r"[\p{L}\p{N}]"
WORD_CHARACTERS = r"[\p{L}\p{N}_]"

NOT_AVAILABLE = "N/A"

_SENTENCE_BREAK = r"(?<=[.!?]) "


def empty_if_null(text: ColumnLike) -> Column:
    """Replace null with an empty string."""
    return coalesce(column(text), lit(""))


def strip(text: ColumnLike) -> Column:
    """Remove leading and trailing ASCII whitespace. Spark's ``trim`` removes only spaces."""
    return btrim(column(text), lit(string.whitespace))


def collapse_whitespace(text: ColumnLike) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim the result."""
    return trim(regexp_replace(column(text), r"\s{2,}|[^\S ]", " "))


def normalize_text(text: ColumnLike) -> Column:
    """Lowercase the text and remove ASCII punctuation."""
    return regexp_replace(F.lower(column(text)), r"\p{Punct}+", "")


def fold_accents(text: ColumnLike) -> Column:
    """Strip accents by applying NFKD normalization and removing combining marks."""

    @arrow_udf(StringType())
    def decompose(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, form="NFKD")

    return regexp_replace(decompose(column(text)), r"\p{M}+", "")


def tokenize(
    text: ColumnLike,
    alphabet: str = LETTERS_AND_DIGITS,
    min_length: int = 1,
    lower: bool = True,
) -> Column:
    """Extract maximal runs of ``alphabet`` with at least ``min_length`` code points. Null yields an empty array."""
    text = empty_if_null(text)
    return regexp_extract_all(
        F.lower(text) if lower else text, lit(f"{alphabet}{{{min_length},}}"), 0
    )


def index_terms(text: ColumnLike) -> Column:
    """Extract TF-IDF terms: lowercased runs of two or more letters, digits or underscores."""
    return tokenize(text, WORD_CHARACTERS, min_length=2)


def remove_tokens(tokens: ColumnLike, stop_words: Collection[str]) -> Column:
    """Filter out ``stop_words``, preserving token order and duplicates."""
    return (
        F.filter(column(tokens), lambda token: ~token.isin(*stop_words))
        if stop_words
        else column(tokens)
    )


def clean_words(text: ColumnLike, stop_words: Collection[str]) -> Column:
    """Lowercase the text, keep only a-z and whitespace, then tokenize and remove stop words."""
    cleaned = regexp_replace(F.lower(column(text)), r"[^a-z\p{IsWhite_Space}]+", "")
    return remove_tokens(regexp_extract_all(cleaned, lit("[a-z]+"), 0), stop_words)


def chunk_text(text: ColumnLike, size: int = 500) -> Column:
    """Split text into chunks of up to ``size`` code points in a single pass. Empty text yields an empty array."""
    return regexp_extract_all(empty_if_null(text), lit(f"(?s).{{1,{size}}}"), 0)


def characters(text: ColumnLike) -> Column:
    """Split text into an array with one string per code point."""
    return chunk_text(text, 1)


def split_sentences(text: ColumnLike) -> Column:
    """Split text into sentences, each ending at '.', '!' or '?' followed by whitespace, or at the end of the text."""
    return array_remove(
        split(collapse_whitespace(empty_if_null(text)), _SENTENCE_BREAK), ""
    )


def lead_summary(text: ColumnLike, n_sentences: int = 3) -> Column:
    """Return the first ``n_sentences`` sentences as a single line."""
    return array_join(F.slice(split_sentences(text), 1, n_sentences), " ")


def render_template(template: str, missing: str = "None") -> Column:
    """Replace each ``{name}`` placeholder in ``template`` with that column's value, using ``missing`` for null."""
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        parts.append(lit(literal))
        if name is not None:
            parts.append(coalesce(column(name).cast("string"), lit(missing)))
    return concat(*parts)


def row_to_json(columns: Sequence[str]) -> Column:
    """Serialize the given columns as a JSON object of strings, using 'N/A' for nulls."""
    fields = [
        coalesce(column(name).cast("string"), lit(NOT_AVAILABLE)).alias(name)
        for name in columns
    ]
    return to_json(struct(*fields))


def extract_json_string(document: ColumnLike, path: str) -> Column:
    """Extract the string at a dot-separated path; null for malformed JSON, a missing key or a non-string value."""
    value = try_variant_get(try_parse_json(column(document)), f"$.{path}", "variant")
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def collect_sorted_list(value: ColumnLike, *order_by: ColumnLike) -> Column:
    """Aggregate a group's values into an array in ascending ``order_by`` order. Each group must fit in one row."""
    sort_keys = [
        column(key).alias(f"key_{index}") for index, key in enumerate(order_by)
    ]
    return sort_array(collect_list(struct(*sort_keys, column(value).alias("item"))))[
        "item"
    ]
