"""Joins and group aggregates that handle skewed keys."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    inline,
    lit,
    min_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from loomstat.errors import TooLargeError
from loomstat.functions.columns import column
from loomstat.functions.numbers import ratio_or_zero
from loomstat.functions.text import extract_json_string
from loomstat.parallel import choose_task_count
from loomstat.sizing import is_broadcastable
from loomstat.workspace import materialize_unless_scan

_MIN_SALTS = 32
_MAX_SALTS = 1024


class Lookup:
    """A lookup table with few rows per key, whose size is checked once for reuse across joins.

    Below the broadcast threshold it is broadcast. Above it, both sides are shuffled and the hot keys are salted.
    ``max_bytes`` lowers that threshold.
    """

    def __init__(
        self, table: DataFrame, on: Sequence[str], max_bytes: float = math.inf
    ):
        self._on = list(on)
        self._table = materialize_unless_scan(table)
        self.is_broadcast = is_broadcastable(self._table, max_bytes)

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the table; ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'."""
        if self.is_broadcast:
            return rows.join(broadcast(self._table), self._on, how)
        return join_salted(rows, self._table, self._on, how)


def join_lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``table`` of any size that has few rows per key."""
    return Lookup(table, on).join(rows, how)


def join_salted(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a shuffle join, salting the hot keys of ``rows`` to distribute each across many tasks.

    With n salts, a frequent-items sketch finds every key with over 1/n of the rows without a shuffle. The salt is a
    hash of the row's integer columns and input partition ID, which also distributes duplicate rows and is stable
    across task retries.
    """
    n_salts = min(max(choose_task_count(rows.sparkSession), _MIN_SALTS), _MAX_SALTS)
    key_hash = xxhash64(*(column(name).cast(rows.schema[name].dataType) for name in on))
    is_hot = key_hash.isin(
        rows.select(key_hash.alias("key")).freqItems(["key"], 1 / n_salts).first()[0]
    )
    integer_cols = [
        column(name) for name, dtype in rows.dtypes if dtype in ("int", "bigint")
    ]
    salt = pmod(F.hash(spark_partition_id(), *integer_cols), lit(n_salts))
    salted = rows.withColumn("_salt", when(is_hot, salt).otherwise(0))
    replicated = table.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    )
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def enrich_annotations(
    df: DataFrame,
    responses: DataFrame,
    key: str,
    fields: Mapping[str, tuple[str, str]],
    precedence: str,
) -> DataFrame:
    """Add string columns from stored JSON ``responses``; ``fields`` maps each new column to a JSON column and path.

    Each field is resolved independently, using the key's non-null value with the lowest ``precedence``.
    """
    values = responses.select(
        key,
        precedence,
        *(extract_json_string(*source).alias(name) for name, source in fields.items()),
    )
    agg_exprs = (
        min_by(name, when(col(name).isNotNull(), col(precedence))).alias(name)
        for name in fields
    )
    return join_lookup(df, values.groupBy(key).agg(*agg_exprs), [key], "left")


def bounded_cross_join(
    df: DataFrame, small_df: DataFrame, limit: int, label: str
) -> DataFrame:
    """Cross join ``df`` with ``small_df`` (e.g. a panel's traits), which must have at most ``limit`` rows."""
    if small_df.count() > limit:
        raise TooLargeError(f"more than {limit} {label}")
    with_array = df.withColumn(
        "_options", small_df.agg(collect_list(struct("*"))).scalar()
    )
    return with_array.select(*map(column, df.columns), inline("_options"))


def group_key(by: Sequence[str]) -> Column:
    """Combine the grouping columns into a struct for use as a null-safe join key."""
    return struct(*map(column, by)) if by else struct(lit(0).alias("all"))


def with_group_aggregates(
    df: DataFrame, by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Add aggregates of each row's group, or of the whole table, as columns.

    Unlike a window, this never shuffles a whole group to one task. It reads ``df`` twice, so materialize an
    expensive input first.
    """
    agg_struct = struct(*(expr.alias(name) for name, expr in aggregates.items())).alias(
        "_totals"
    )
    if by:
        keyed = df.withColumn("_by", group_key(by))
        joined = join_lookup(keyed, keyed.groupBy("_by").agg(agg_struct), ["_by"])
    else:
        joined = df.withColumn("_totals", df.agg(agg_struct).scalar())
    return joined.select(*map(column, df.columns), "_totals.*")


def share_of_total(
    df: DataFrame, value: str, by: Sequence[str] = (), name: str = "share"
) -> DataFrame:
    """Add a column with ``value`` divided by its group's sum, or 0 if the sum is 0."""
    with_sum = with_group_aggregates(df, by, _sum=F.sum(column(value)))
    return with_sum.withColumn(name, ratio_or_zero(value, "_sum")).drop("_sum")


def normalize_by_max(
    df: DataFrame, value: str, by: Sequence[str] = (), name: str = "score"
) -> DataFrame:
    """Add a column with ``value`` divided by its group's maximum, or 0 if the maximum is 0."""
    with_max = with_group_aggregates(df, by, _max=F.max(column(value)))
    return with_max.withColumn(name, ratio_or_zero(value, "_max")).drop("_max")
