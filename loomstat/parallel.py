"""Parallelism helpers for repartitioning small inputs and running independent jobs concurrently."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from loomstat.sizing import estimate_size_bytes

Result = TypeVar("Result")

# Files are read in row groups of about this size, so fewer than one row group per core leaves cores idle.
_ROW_GROUP_BYTES = 128 << 20
# Target input size per partition. Compressed input expands about 20x when exploded into terms or cells and grouped.
_GROUPED_BYTES = 8 << 20
# Sentinel reported by sources without size statistics, such as databases.
_UNKNOWN_BYTES = (1 << 63) - 1
_CONCURRENT_JOBS = 6


def choose_task_count(spark: SparkSession, n_pieces: float = math.inf) -> int:
    """Return a compute-heavy stage's task count: shuffle partitions capped at ``n_pieces``, at least one per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(min(shuffle_partitions, n_pieces)),
    )


def spread(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition ``df`` across all cores before work that is much more expensive than the scan.

    With ``keys``, rows are hash-partitioned so later aggregations on those keys can reuse the partitioning, and the
    partition count scales with input file size. Without keys, an input large enough to use every core is unchanged.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(df) < n_cores * _ROW_GROUP_BYTES
    if not keys:
        return df.repartition(n_cores) if is_small else df
    n_partitions = max(
        n_cores if is_small else choose_task_count(spark),
        math.ceil(_input_file_bytes(df) / _GROUPED_BYTES),
    )
    return df.repartition(n_partitions, *keys)


def _input_file_bytes(df: DataFrame) -> int:
    """Return the total size of the files ``df`` scans. Unlike the output size estimate, it is not inflated by joins."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    sizes = (
        int(str(source.stats().sizeInBytes()))
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs in a thread pool and return their results in submission order."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
