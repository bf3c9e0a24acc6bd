"""Parse semi-structured text into rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    transform,
)

from loomstat.functions.columns import ColumnLike
from loomstat.functions.text import NOT_AVAILABLE, WORD_CHARACTERS, chunk_text, strip

CHUNK_SIZE = 500

# Preamble and line prefixes to remove when parsing question lists.
_PREAMBLE = "Here are"
_QUESTION_PREFIX = r"\A(?:Q|Question):"


def split_into_chunks(
    df: DataFrame, keys: Sequence[str], text: str, size: int = CHUNK_SIZE
) -> DataFrame:
    """Return one row per ``chunk`` of ``size`` code points, with a 0-based ``chunk_no``."""
    return df.select(
        *keys, posexplode(chunk_text(text, size)).alias("chunk_no", "chunk")
    )


def split_sections(df: DataFrame, keys: Sequence[str], text: str) -> DataFrame:
    """Parse blank-line-separated 'heading: body' sections, keeping the last ``body`` for each ``heading``."""
    sections = df.select(*keys, posexplode(split(text, "\n\n")).alias("index", "piece"))
    parts = split("piece", ":", 2)
    return (
        sections.filter(col("piece").contains(":"))
        .groupBy(*keys, strip(parts[0]).alias("heading"))
        .agg(max_by(strip(parts[1]), "index").alias("body"))
    )


def extract_questions(text: ColumnLike) -> Column:
    """Parse one question per line into an array, dropping blank lines, preambles and 'Q:' prefixes."""
    lines = F.filter(
        split(text, "\n"),
        lambda line: ~line.startswith(_PREAMBLE) & (strip(line) != ""),
    )
    return transform(
        lines, lambda line: strip(regexp_replace(strip(line), _QUESTION_PREFIX, ""))
    )


def split_questions(df: DataFrame, keys: Sequence[str], text: str) -> DataFrame:
    """Return one row per ``question`` found by ``extract_questions``, with a 1-based ``question_no``."""
    questions = df.select(
        *keys, posexplode(extract_questions(text)).alias("index", "question")
    )
    return questions.select(*keys, (col("index") + 1).alias("question_no"), "question")


def build_year_crosswalk(
    df: DataFrame, keys: Sequence[str], text: str, years: Iterable[int]
) -> DataFrame:
    """For each ``year``, extract the first ``code`` after its two-digit tag (e.g. '[13]AB1'), or 'N/A' if absent."""
    codes = [
        struct(
            lit(year).alias("year"),
            coalesce(
                nullif(
                    regexp_extract(
                        text, rf"\[{year % 100:02d}\]({WORD_CHARACTERS}+)", 1
                    ),
                    lit(""),
                ),
                lit(NOT_AVAILABLE),
            ).alias("code"),
        )
        for year in years
    ]
    return df.select(*keys, inline(array(*codes)))
