"""Shared test helpers for sample tables, DuckDB reference queries and row comparison."""

import inspect
import json
import math
import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from loomstat.sizing import create_literal_df

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

# Force large-data execution plans even for tiny tables, and use a time zone with daylight saving time.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}


def get_sample_dir(name: str) -> str:
    """Return the directory of a sample dataset, such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def table(schema: str, *rows) -> DataFrame:
    """Create a small DataFrame. Single-column rows may be passed as bare values."""
    return create_literal_df(
        SparkSession.active(),
        [row if isinstance(row, tuple) else (row,) for row in rows],
        schema,
    )


def read_pandas_table(data_dir: str, name: str) -> pd.DataFrame:
    """Read a Parquet table from `data_dir` into pandas without using Spark."""
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def to_sorted_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    """Convert a DataFrame to pandas, sorted by the given columns."""
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def run_jobs_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable], data_dir: str
) -> dict[str, Future]:
    """Run jobs concurrently, since they mostly wait on small stages. Each future holds a result table and its plan.

    A job fails if the physical plan of its result or of any intermediate checkpoint contains an unscalable operator.
    """
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint

    def assert_scalable(df: DataFrame) -> DataFrame:
        plan = get_physical_plan(df)
        assert not [
            operator for operator in UNSCALABLE_OPERATORS if operator in plan
        ], plan
        return df

    def run_job(job: Callable) -> tuple[pa.Table, str]:
        result_df = assert_scalable(job(spark, data_dir))
        return result_df.toArrow(), get_physical_plan(result_df)

    with patch.object(
        df_class, "checkpoint", lambda df: checkpoint(assert_scalable(df))
    ), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, job) for name, job in jobs.items()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only `columns`."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def read_report_rows(report_dir: Path | str) -> list[dict]:
    """Read the records of a JSON Lines report."""
    return [
        json.loads(line)
        for file in sorted(Path(report_dir).glob("*.json"))
        for line in file.read_text().splitlines()
    ]


def read_text_files(directory: Path) -> str:
    """Concatenate the text part files in a directory in filename order."""
    return "".join(
        file.read_text(encoding="utf-8") for file in sorted(directory.glob("part-*"))
    )


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_embedded_database_url(spark: SparkSession, name: str) -> str:
    """Return the JDBC URL of an in-memory Derby database in Spark's JVM, disabling Derby's log file."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:{name};create=true"


def get_sql_path(job: Callable) -> Path:
    """Return the path of a job's DuckDB reference query. The file may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with every table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        cursor = connection.execute(query)
        column_names = [description[0] for description in cursor.description]
        rows = cursor.fetchall()
    return pa.table(
        {name: [row[index] for row in rows] for index, name in enumerate(column_names)}
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and small float differences."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert actual_row == expected_row or _is_close(
            list(actual_row.values()), list(expected_row.values())
        ), f"{actual_row} != {expected_row}"


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    return (0, 0) if value is None else (1, value)


def _is_close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, (float, int, Decimal)):
        return math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-10)
    return left == right
