"""Lightweight file utilities for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession

from loomstat.errors import InputError


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match ``pattern``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def require_path(spark: SparkSession, pattern: str) -> None:
    """Raise ``InputError`` if no path matches ``pattern``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    if not fs.globStatus(hadoop_path):
        raise InputError(f"no input found at {pattern}")


def require_content(spark: SparkSession, pattern: str) -> None:
    """Raise ``InputError`` unless a non-empty data file exists at or under ``pattern``."""
    require_path(spark, pattern)
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    for match in fs.globStatus(hadoop_path):
        listing = fs.listFiles(match.getPath(), True)
        while listing.hasNext():
            status = listing.next()
            if status.getLen() > 0 and not status.getPath().getName().startswith(
                ("_", ".")
            ):
                return
    raise InputError(f"the input at {pattern} is empty")


def read_lines(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the lines of a UTF-8 file on the driver. Intended for config files and headers, not bulk data."""
    require_path(spark, path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    java_io = spark._jvm.java.io
    with closing(
        java_io.BufferedReader(java_io.InputStreamReader(fs.open(hadoop_path), "UTF-8"))
    ) as reader:
        yield from iter(reader.readLine, None)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))
