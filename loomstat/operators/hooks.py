"""Apply user-defined Python functions and models to a DataFrame in Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, lead, lit, pandas_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from loomstat.functions.columns import column
from loomstat.operators.batches import matrix_to_lists
from loomstat.operators.joins import join_lookup
from loomstat.operators.ordering import top_k_per_group
from loomstat.parallel import spread

Model = Callable[[pa.Array], pa.Array | np.ndarray | Sequence]
GroupFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[dict]]

_RESULT_ROWS = 2048


def map_column(
    df: DataFrame,
    name: str,
    function: Callable[[pd.Series], pd.Series],
    output: str,
    dtype: str,
) -> DataFrame:
    """Add the column ``output`` by applying ``function`` to the column ``name`` as a pandas UDF."""
    return df.withColumn(
        output, pandas_udf(lambda values: function(values), dtype)(column(name))
    )


def apply_groups(
    df: DataFrame, by: Sequence[str], function: GroupFunction, schema: str
) -> DataFrame:
    """Call ``function`` once per group. It takes an iterator of the group's Arrow batches and returns result records.

    Groups are streamed, so they need not fit in memory. Many groups share one Arrow transfer to the Python worker,
    which for small groups is many times faster than ``applyInArrow``.
    """
    result_schema = to_arrow_schema(StructType.fromDDL(schema))

    def split_by_group(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        group_id = 0
        for batch in batches:
            rows, start = batch.drop_columns(["_is_last"]), 0
            for end in np.flatnonzero(batch["_is_last"]).tolist():
                yield group_id, rows[start : end + 1]
                group_id, start = group_id + 1, end + 1
            if start < rows.num_rows:
                yield group_id, rows[start:]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = (
            map(itemgetter(1), chunks)
            for _, chunks in groupby(split_by_group(batches), itemgetter(0))
        )
        records = (record for group in groups for record in function(group))
        while output_records := list(islice(records, _RESULT_ROWS)):
            yield pa.RecordBatch.from_pylist(output_records, result_schema)

    is_last = lead(lit(False), 1, True).over(Window.partitionBy(*by).orderBy(*by))
    return (
        spread(df, *by)
        .withColumn("_is_last", is_last)
        .mapInArrow(process_partition, schema)
    )


def score_candidates(
    rows: DataFrame,
    id_column: str,
    candidates: DataFrame,
    candidate_id: str,
    on: Sequence[str],
    score: Column | Callable[[pd.DataFrame], pd.Series],
    n: int = 3,
) -> DataFrame:
    """Return each row's top ``n`` candidates with ``rank`` and ``score``, breaking ties by lowest ``candidate_id``.

    ``score`` is an expression over a joined row, or a function that maps a batch of joined rows to their scores.
    """

    @pandas_udf("double")
    def score_udf(pairs: pd.DataFrame) -> pd.Series:
        return score(pairs)

    pairs = join_lookup(spread(rows), candidates, on)
    score_expr = score if isinstance(score, Column) else score_udf(struct("*"))
    scores = pairs.select(id_column, candidate_id, score_expr.alias("score"))
    ranked = top_k_per_group(scores, [id_column], [desc("score"), candidate_id], n)
    return ranked.select(id_column, "rank", candidate_id, "score")


def batch_inference(
    df: DataFrame,
    name: str,
    load_model: Callable[[], Model],
    output: str,
    dtype: str,
    batch_rows: int = 512,
) -> DataFrame:
    """Replace the column ``name`` with a model's ``output`` column and an ``error`` column.

    ``load_model`` runs once per task. The model receives the non-null inputs, up to ``batch_rows`` at a time, and
    returns one result for each. If it raises, the batch is recursively bisected to isolate the failing rows. Those
    rows record the exception in ``error``, and all other rows still get their results.
    """
    passthrough_fields = [field for field in df.schema if field.name != name]
    schema = (
        StructType(passthrough_fields)
        .add(output, DataType.fromDDL(dtype))
        .add("error", "string")
    )
    result_type = to_arrow_type(schema[output].dataType)

    def to_output(
        batch: pa.RecordBatch, results: pa.Array | None = None, error: str | None = None
    ) -> pa.RecordBatch:
        results = pa.nulls(batch.num_rows, result_type) if results is None else results
        errors = pa.repeat(pa.scalar(error, pa.string()), batch.num_rows)
        return (
            batch.append_column(output, results)
            .append_column("error", errors)
            .drop_columns([name])
        )

    def predict(model: Model, batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        try:
            results = model(batch[name])
            is_matrix = isinstance(results, np.ndarray) and results.ndim == 2
            return [
                to_output(
                    batch,
                    (matrix_to_lists(results) if is_matrix else pa.array(results)).cast(
                        result_type
                    ),
                )
            ]
        except Exception as error:
            if batch.num_rows == 1:
                return [to_output(batch, error=f"{type(error).__name__}: {error}")]
        middle = batch.num_rows // 2
        return predict(model, batch[:middle]) + predict(model, batch[middle:])

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = load_model()
        for batch in batches:
            yield to_output(batch.filter(batch[name].is_null()))
            non_null = batch.filter(batch[name].is_valid())
            for start in range(0, non_null.num_rows, batch_rows):
                yield from predict(model, non_null.slice(start, batch_rows))

    return df.mapInArrow(predict_partition, schema)
