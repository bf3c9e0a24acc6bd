"""Helpers for row keys, joining findings to documents, and skew-aware joins to per-key counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, struct, xxhash64

from loomstat.functions.columns import column, prevent_inlining
from loomstat.parallel import choose_task_count
from loomstat.sizing import is_broadcastable
from loomstat.workspace import materialize

# Small lookup tables such as sources and strata are broadcast in full; tables that grow with the corpus should not be.
_FEW_KEYS = 10_000
_MAX_HOT_KEYS = 100_000


def row_key(id_col: str, text_col: str) -> Column:
    """Build a null-safe join ``key`` that distinguishes different texts with the same id."""
    return struct(
        column(id_col).alias("id"), xxhash64(column(text_col)).alias("text_hash")
    ).alias("key")


def key_columns(id_col: str) -> list[Column]:
    """Unpack ``key`` into the id and text hash columns used in reports."""
    return [col("key.id").alias(id_col), col("key.text_hash")]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def expand_struct(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate an expensive struct once per row and add its fields as columns."""
    name = unique_column_name(df, "packed")
    struct_df = df.withColumn(name, prevent_inlining(struct_expr))
    return struct_df.withColumns(
        {field: col(name)[field] for field in struct_df.schema[name].dataType.names}
    ).drop(name)


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and delete its upstream shuffle files, which would otherwise persist through later steps."""
    checkpointed = materialize(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed


def with_join_hint(df: DataFrame) -> DataFrame:
    """Broadcast a materialized table if its measured size is small enough; otherwise hint a sort-merge join."""
    return broadcast(df) if is_broadcastable(df) else df.hint("merge")


def join_findings(
    df: DataFrame, key: Column, findings: DataFrame
) -> tuple[DataFrame, Column]:
    """Left join ``df`` to the materialized ``findings``, which must be unique on ``key``.

    Returns the joined DataFrame and a struct column with each row's finding, which is null for unmatched rows.
    """
    key_col = unique_column_name(df, "key")
    finding_col = unique_column_name(df, "found")
    lookup = findings.select(
        col("key").alias(key_col),
        struct(*findings.drop("key").columns).alias(finding_col),
    )
    return df.withColumn(key_col, key).join(
        with_join_hint(lookup), key_col, "left"
    ), col(finding_col)


def select_columns_like(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Select only the columns of ``reference_df``, in the same order."""
    return df.select(*map(column, reference_df.columns))


def anti_join_by_key(df: DataFrame, key: Column, excluded: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is not in the materialized table ``excluded``."""
    key_col = unique_column_name(df, "key")
    return (
        df.withColumn(key_col, key)
        .join(
            with_join_hint(excluded.select(col("key").alias(key_col))),
            key_col,
            "left_anti",
        )
        .drop(key_col)
    )


def skew_aware_join(
    rows: DataFrame, key_counts: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join to a materialized table with one row per key, whose ``count`` is the key's frequency in ``rows``.

    A key is hot if it exceeds a quarter of the average rows per task, so there are few hot keys. They use a broadcast
    join to avoid shuffling their rows; other keys use a sort-merge join. A table with few keys is broadcast in full.
    """
    n_keys, total_count, max_count = key_counts.agg(
        count("*"), F.sum("count"), F.max("count")
    ).first()
    if n_keys <= _FEW_KEYS:
        return rows.join(broadcast(key_counts), list(on))
    threshold = total_count / min(
        4 * choose_task_count(rows.sparkSession), _MAX_HOT_KEYS
    )
    if max_count <= threshold:
        return rows.join(key_counts.hint("merge"), list(on))
    key = xxhash64(*(column(name).cast(rows.schema[name].dataType) for name in on))
    is_hot = key.isin(
        [
            key_hash
            for (key_hash,) in key_counts.filter(col("count") > threshold)
            .select(key)
            .collect()
        ]
    )
    merge_joined = rows.filter(~is_hot).join(
        key_counts.filter(~is_hot).hint("merge"), list(on)
    )
    return rows.join(broadcast(key_counts.filter(is_hot)), list(on)).unionByName(
        merge_joined
    )
