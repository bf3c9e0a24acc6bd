"""Centralized size checks for all broadcasts and data-dependent collects to the driver."""

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    lit,
    octet_length,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from loomstat.errors import TooLargeError
from loomstat.functions.columns import column

BROADCAST_BYTES_KEY = "spark.loomstat.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20
MODEL_BYTES_KEY = "spark.loomstat.modelBytes"
DEFAULT_MODEL_BYTES = 256 << 20

_WORD_BYTES = 8
_BROADCASTS_PER_HEAP = 32


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes, or 0 if broadcast joins are disabled.

    Building a broadcast uses several times its size in memory, so the default is capped at a fraction of driver heap.
    """
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    heap_limit = spark._jvm.Runtime.getRuntime().maxMemory() // _BROADCASTS_PER_HEAP
    return int(
        spark.conf.get(
            BROADCAST_BYTES_KEY, str(min(DEFAULT_BROADCAST_BYTES, heap_limit))
        )
    )


def get_cache_capacity_bytes(spark: SparkSession) -> int:
    """Return the total storage memory for caching across the driver and current executors."""
    memory_statuses = (
        spark.sparkContext._jsc.sc().getExecutorMemoryStatus().values().toList()
    )
    return sum(
        memory_statuses.apply(index)._1() for index in range(memory_statuses.size())
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. It runs no job and is accurate enough to pick a task count."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame, max_bytes: float = math.inf) -> bool:
    """Return whether ``df`` is below the broadcast limit, optionally lowered by ``max_bytes``.

    Scans the rows to measure their size, because optimizer estimates can be far too low. A ``LocalRelation`` skips
    the scan, since its rows are already embedded in every plan that uses it.
    """
    limit = min(get_broadcast_limit(df.sparkSession), max_bytes)
    if limit <= 0:
        return False
    if df._jdf.queryExecution().optimizedPlan().nodeName() == "LocalRelation":
        return True
    row_bytes = sum(
        _value_bytes(column(field.name), field.dataType) for field in df.schema
    )
    return (df.agg(F.sum(lit(row_bytes))).first()[0] or 0) < limit


def _value_bytes(value: Column, dtype: DataType) -> Column | int:
    if isinstance(dtype, StructType):
        return _WORD_BYTES + sum(
            _value_bytes(value[field.name], field.dataType) for field in dtype
        )
    if isinstance(dtype, (StringType, BinaryType)):
        data_bytes = octet_length(value)
    elif isinstance(dtype, MapType):
        data_bytes = octet_length(to_json(value))
    elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        data_bytes = array_size(value) * _WORD_BYTES
    elif isinstance(dtype, ArrayType):
        data_bytes = aggregate(
            value, lit(0), lambda acc, x: acc + _value_bytes(x, dtype.elementType)
        )
    else:
        return _WORD_BYTES
    return _WORD_BYTES + coalesce(data_bytes, lit(0))


def require_model_fits(spark: SparkSession, n_weights: int, label: str) -> None:
    """Raise ``TooLargeError`` before training if the model is too large for each task to hold in memory."""
    if n_weights * _WORD_BYTES > int(
        spark.conf.get(MODEL_BYTES_KEY, str(DEFAULT_MODEL_BYTES))
    ):
        raise TooLargeError(
            f"the {label} has {n_weights} weights; raise {MODEL_BYTES_KEY} if the machines can hold them"
        )


def collect_bounded(df: DataFrame, limit: int, label: str) -> list[Row]:
    """Collect a small DataFrame, raising ``TooLargeError`` instead of truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooLargeError(f"more than {limit} {label}")
    return rows


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame of settings or small results that the optimizer treats as a ``LocalRelation``."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
