"""Dense matrix operations and aggregations over the Arrow batches of a partitioned DataFrame."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from loomstat.workspace import cached, materialize

Sums = list[np.ndarray]

_SUMS_SCHEMA = "part bigint, sums binary"
_BLOCKS_SCHEMA = "start bigint, sums binary"
# Maximum number of partial sums that one task, or the driver, combines in a tree aggregation.
_FAN_IN = 16
_CELLS_PER_SLICE = 1 << 20
_VALUES_PER_BLOCK = 1 << 15


def to_matrix(
    lists: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return (
        lists.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(dtype, copy=False)
        .reshape(len(lists), -1)
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array; the inverse of ``to_matrix``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def row_slices(n_rows: int, width: int) -> Iterator[slice]:
    """Yield row slices sized so that each slice of a matrix with ``width`` columns takes a few megabytes."""
    step = max(_CELLS_PER_SLICE // max(width, 1), 1)
    return (slice(start, min(start + step, n_rows)) for start in range(0, n_rows, step))


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product. Centre data that is far from the origin first."""
    sq_distances = (-2 * points) @ other_points.T
    sq_distances += (points**2).sum(axis=1)[:, None]
    sq_distances += (other_points**2).sum(axis=1)
    return np.maximum(sq_distances, 0, out=sq_distances)


def softmax_rows(logits: np.ndarray) -> np.ndarray:
    """Compute the softmax along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function; numerically stable in both tails."""
    return np.exp(-np.logaddexp(0, -logits))


def scatter_sum(rows: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    """Return a matrix with ``n_rows`` rows, where row i sums the ``values`` whose index in ``rows`` is i."""
    width = values.shape[1]
    flat_indices = rows[:, None] * width + np.arange(width)
    return np.bincount(flat_indices.ravel(), values.ravel(), n_rows * width).reshape(
        n_rows, width
    )


def rebatch(batches: Iterable[pa.RecordBatch], min_rows: int) -> Iterator[pa.Table]:
    """Concatenate consecutive batches into tables of at least ``min_rows`` rows; the last may have fewer."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def sum_partials(partials: Iterable[Sequence[np.ndarray]]) -> Sums:
    """Sum identically shaped lists of arrays element-wise; return an empty list if there are none."""
    total: Sums = []
    for partial in partials:
        total = (
            [left + right for left, right in zip(total, partial, strict=True)]
            if total
            else list(partial)
        )
    return total


@dataclass(frozen=True)
class Passes:
    """Runs repeated aggregations over a DataFrame for iterative fitting. Tasks emit only model-sized partial sums."""

    rows: DataFrame
    n_partitions: int

    @classmethod
    def over(cls, rows: DataFrame) -> "Passes":
        """Wrap a DataFrame that is already materialized or cached."""
        return cls(rows, rows.rdd.getNumPartitions())

    def sum_batches(
        self, batch_fn: Callable[[pa.RecordBatch], Sequence[np.ndarray]]
    ) -> Sums:
        """Sum the results of ``batch_fn`` over all batches; return an empty list for an empty DataFrame."""
        return self.sum_partitions(
            lambda batches: sum_partials(
                batch_fn(batch) for batch in batches if batch.num_rows
            )
        )

    def sum_in_blocks(
        self, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
    ) -> np.ndarray:
        """Sum a potentially vocabulary-sized vector of doubles over all batches.

        Per-partition sums are shuffled in blocks and added in a fixed order, so the driver collects only the total.
        """

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for total in sum_partials(
                [batch_fn(batch)] for batch in batches if batch.num_rows
            ):
                for start in range(0, len(total), _VALUES_PER_BLOCK):
                    block = total[start : start + _VALUES_PER_BLOCK]
                    yield pa.record_batch({"start": [start], "sums": [block.tobytes()]})

        def combine(key: tuple, partials: pa.Table) -> pa.Table:
            total = sum(
                map(np.frombuffer, partials.sort_by("part")["sums"].to_pylist())
            )
            return pa.table({"start": [key[0].as_py()], "sums": [total.tobytes()]})

        partials = self.rows.mapInArrow(aggregate_partition, _BLOCKS_SCHEMA).withColumn(
            "part", spark_partition_id()
        )
        blocks = (
            partials.groupBy("start").applyInArrow(combine, _BLOCKS_SCHEMA).collect()
        )
        return np.frombuffer(b"".join(block["sums"] for block in sorted(blocks)))

    def sum_partitions(
        self, partition_fn: Callable[[Iterator[pa.RecordBatch]], Sequence[np.ndarray]]
    ) -> Sums:
        """Sum the results of ``partition_fn`` over all partitions, using tree aggregation in a fixed order."""

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if sums := partition_fn(batches):
                yield pa.record_batch({"sums": [pickle.dumps(sums)]})

        def combine(key: tuple, partials: pa.Table) -> pa.Table:
            total = sum_partials(
                map(pickle.loads, partials.sort_by("part")["sums"].to_pylist())
            )
            return pa.table({"part": [key[0].as_py()], "sums": [pickle.dumps(total)]})

        partials = self.rows.mapInArrow(aggregate_partition, "sums binary").select(
            spark_partition_id().alias("part"), "sums"
        )
        n_partials = self.n_partitions
        while n_partials > _FAN_IN:
            branches = partials.withColumn("branch", expr(f"part div {_FAN_IN}"))
            partials, n_partials = branches.groupBy("branch").applyInArrow(
                combine, _SUMS_SCHEMA
            ), -(-n_partials // _FAN_IN)
        return sum_partials(
            pickle.loads(row["sums"]) for row in sorted(partials.collect())
        )


@contextmanager
def passes_over(rows: DataFrame) -> Iterator[Passes]:
    """Cache ``rows`` within the context. If an executor is lost, its partitions are reloaded from a checkpoint."""
    with cached(materialize(rows)) as cached_df:
        yield Passes.over(cached_df)
