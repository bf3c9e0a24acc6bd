"""DataFrame writers. All of them fail if the output path already exists."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, translate, url_encode

from loomstat.parallel import run_concurrently, choose_task_count
from loomstat.workspace import new_folder

log = logging.getLogger(__name__)


def sink_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, so that downstream steps scan the files instead of recomputing it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(
    df: DataFrame, path: str, sep: str = ",", partition_by: Sequence[str] = ()
) -> None:
    """Write delimited text with a header and RFC 4180 quoting. The output round-trips through ``scan_csv``."""
    df.write.partitionBy(*partition_by).csv(
        path,
        sep=sep,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def sink_json(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write JSON Lines, including null fields."""
    df.write.json(path, compression=compression, ignoreNullFields=False)


def write_partitioned_text(
    df: DataFrame, path: str, partition_col: str, text_col: str, order_by: Sequence[str]
) -> None:
    """Write text partitioned by ``partition_col`` and sorted by ``order_by`` when files are read in name order.

    Range partitioning spreads a skewed partition value across many tasks. Not every system supports Unicode
    directory names, so partition values are URL-encoded, with '~' in place of '%'.
    """
    encoded_df = df.withColumn(
        partition_col,
        translate(url_encode(col(partition_col).cast("string")), "%", "~"),
    )
    sorted_df = encoded_df.repartitionByRange(
        choose_task_count(df.sparkSession), partition_col, *order_by
    ).sortWithinPartitions(partition_col, *order_by)
    sorted_df.select(partition_col, text_col).write.partitionBy(partition_col).text(
        path
    )


def save_reports(output_dir: str | None, **reports: DataFrame) -> None:
    """Write each report as JSON Lines to ``output_dir/<name>``, defaulting to a new directory in shared storage."""
    spark = next(iter(reports.values())).sparkSession
    base_dir = output_dir or new_folder(spark, "reports")
    run_concurrently(
        spark,
        [
            partial(sink_json, report, f"{base_dir}/{name}")
            for name, report in reports.items()
        ],
    )
    log.info("wrote %s to %s", ", ".join(reports), base_dir)
