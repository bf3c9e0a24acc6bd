"""Readers for line-oriented text formats: labelled examples, word vectors and raw genotype files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    get,
    lit,
    raise_error,
    regexp_extract,
    rtrim,
    size,
    split,
    trim,
    when,
)

from loomstat.sources.storage import require_path

GENOTYPE_FILE_SCHEMA = "raw_line string"
# Matches a directory or file name such as "sample_id=17" or "sample_17.txt". The last match in a path is used.
SAMPLE_PATH_PATTERN = r".*/sample(?:_id=|_)(-?[0-9]+)"


def scan_labeled_lines(
    spark: SparkSession, path: str, fields: Sequence[str], sep: str = "|"
) -> DataFrame:
    """Read text lines and split them on ``sep`` into ``fields``, trimming surrounding spaces.

    The raw text is retained in ``line``. ``reason`` is 'fields' if the field count is wrong, and null otherwise.
    """
    require_path(spark, path)
    lines = spark.read.text(path).select(
        col("value").alias("line"), split("value", rf"\Q{sep}\E").alias("parts")
    )
    return lines.select(
        "line",
        *(trim(get("parts", index)).alias(name) for index, name in enumerate(fields)),
        when(size("parts") != len(fields), "fields").alias("reason"),
    )


def scan_word_vectors(spark: SparkSession, path: str, dimensions: int) -> DataFrame:
    """Read word embeddings into ``word`` and ``vector`` columns.

    Each line has a word, which may contain spaces, followed by ``dimensions`` numbers. Lines with too few fields
    are dropped, and malformed numbers become null elements.
    """
    require_path(spark, path)
    lines = spark.read.text(path).select(split(rtrim("value"), " ").alias("parts"))
    n_word_tokens = size("parts") - dimensions
    return lines.filter(n_word_tokens > 0).select(
        array_join(F.slice("parts", 1, n_word_tokens), " ").alias("word"),
        F.slice("parts", n_word_tokens + 1, dimensions)
        .try_cast("array<float>")
        .alias("vector"),
    )


def scan_genotype_files(
    spark: SparkSession, path: str, sample_pattern: str = SAMPLE_PATH_PATTERN
) -> DataFrame:
    """Recursively read the headerless files under ``path`` into ``sample_id`` and ``raw_line`` columns.

    The first capture group of ``sample_pattern`` extracts the sample ID from the file path. A missing sample ID or
    an unreadable file fails the job. Lines are not split, so that validation can count their tab-separated fields.
    """
    require_path(spark, path)
    reader = spark.read.schema(GENOTYPE_FILE_SCHEMA).options(
        ignoreCorruptFiles=False, ignoreMissingFiles=False
    )
    file_path = col("_metadata.file_path")
    sample_id = coalesce(
        regexp_extract(file_path, sample_pattern, 1).try_cast("bigint"),
        raise_error(concat(lit("no sample id in the path "), file_path)),
    )
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        sample_id.alias("sample_id"), "raw_line"
    )
