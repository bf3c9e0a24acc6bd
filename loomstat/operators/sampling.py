"""Data splitting, class balancing, sampling and synthetic data. Results are independent of row order and partitioning."""

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from loomstat.functions.columns import column, get_type_kind
from loomstat.functions.hashing import DEFAULT_SEED, random_key, uniform
from loomstat.functions.numbers import finite_or_null
from loomstat.functions.times import from_micros, to_micros
from loomstat.operators.joins import join_lookup
from loomstat.operators.ordering import find_quantile_boundaries, top_n, with_row_number
from loomstat.parallel import choose_task_count
from loomstat.workspace import materialize

_COPIES_PER_BLOCK = 10_000
_SYNTHETIC_ROWS_PER_TASK = 1_000_000


def split_random(
    df: DataFrame, id_column: str, train_fraction: float = 0.8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``is_train``, true for approximately ``train_fraction`` of the rows. Does not shuffle."""
    return df.withColumn("is_train", uniform(id_column, seed=seed) < train_fraction)


def is_held_out(id_column: str, modulus: int = 5) -> Column:
    """Return a holdout condition that other tools can reproduce: the row's id is divisible by ``modulus``."""
    return column(id_column) % modulus == 0


def with_random_position(
    df: DataFrame, id_column: str, by: Sequence[str] = (), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``position``, a randomly ordered row number within each group, and the group size ``position_total``."""
    return with_row_number(
        df, [random_key(id_column, seed=seed), column(id_column)], by
    )


def is_in_first_fraction(fraction: float | Fraction, ceiling: bool = False) -> Column:
    """Check whether a row's ``position`` is in the first ``fraction`` of its group, using exact integer arithmetic."""
    numerator, denominator = Fraction(str(fraction)).as_integer_ratio()
    position = col("position").cast("decimal(19)")
    cutoff = col("position_total").cast("decimal(19)") * numerator
    return (
        (position - 1) * denominator < cutoff
        if ceiling
        else position * denominator <= cutoff
    )


def split_exact(
    df: DataFrame, id_column: str, train_fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``is_train``, true for exactly floor(``train_fraction`` * n) random rows."""
    return _drop_position_columns(
        with_random_position(df, id_column, seed=seed).withColumn(
            "is_train", is_in_first_fraction(train_fraction)
        )
    )


def split_stratified(
    df: DataFrame,
    id_column: str,
    label: str,
    train_fraction: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``is_train``, true for exactly ceil(``train_fraction`` * n) random rows of each class."""
    numbered = with_random_position(df, id_column, [label], seed)
    return _drop_position_columns(
        numbered.withColumn(
            "is_train", is_in_first_fraction(train_fraction, ceiling=True)
        )
    )


def split_ordered(
    df: DataFrame,
    order_by: str,
    train_fraction: float = 0.7,
    validation_fraction: float = 0.1,
) -> DataFrame:
    """Add ``split``: contiguous 'train', 'validation' and 'test' ranges of the unique column ``order_by``.

    Avoids shuffling the rows by computing two quantile boundaries from that column and comparing each row with them.
    """
    key = column(order_by)
    train = Fraction(str(train_fraction))
    train_end, validation_end = find_quantile_boundaries(
        df, order_by, [train, train + Fraction(str(validation_fraction))]
    )
    split = (
        when(key <= train_end, "train")
        .when(key <= validation_end, "validation")
        .otherwise("test")
    )
    return df.withColumn("split", split)


def assign_folds(
    df: DataFrame, order_by: Sequence[Column | str], label: str, n_folds: int = 5
) -> DataFrame:
    """Add a zero-based ``fold``, assigned round-robin within each class in ``order_by`` order."""
    fold = ((col("position") - 1) % n_folds).cast("int")
    return _drop_position_columns(
        with_row_number(df, order_by, [label]).withColumn("fold", fold)
    )


def undersample(
    df: DataFrame, id_column: str, label: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly downsample every class to the size of the smallest class."""
    numbered = with_random_position(df, id_column, [label], seed)
    return _drop_position_columns(
        numbered.filter(col("position") <= _class_size(numbered, label, F.min))
    )


def oversample(
    df: DataFrame, id_column: str, label: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Replicate rows as evenly as possible until every class is as large as the largest; ``copy_no`` starts at 1.

    Copies are generated in blocks that are repartitioned first, so a tiny class is not exploded in a single task.
    """
    numbered = with_random_position(df, id_column, [label], seed).withColumn(
        "_target", _class_size(df, label, F.max)
    )
    n_copies = expr(
        "_target div position_total + cast(position <= _target % position_total AS int)"
    )
    block_starts = sequence(lit(1), "_copies", lit(_COPIES_PER_BLOCK))
    blocks = numbered.withColumn("_copies", n_copies).withColumn(
        "_start", explode(block_starts)
    )
    copy_numbers = sequence(
        "_start", least(col("_start") + _COPIES_PER_BLOCK - 1, "_copies")
    )
    repartitioned = blocks.repartition(
        choose_task_count(df.sparkSession), column(id_column), "_start"
    )
    return repartitioned.select(
        *map(column, df.columns), explode(copy_numbers).alias("copy_no")
    )


def compute_sampling_fraction(sample_size: int, n_rows: int) -> float:
    """Return a sampling fraction that yields fewer than ``sample_size`` of ``n_rows`` with probability below 1e-20."""
    return (2 * sample_size + 100) / max(n_rows, 1)


def sample_rows(
    df: DataFrame,
    id_column: str,
    n: int,
    n_rows: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``n`` rows (all if there are fewer) in random order. Pass ``n_rows``, if known, to skip a count."""
    random_value = uniform(id_column, seed=seed)
    return (
        df.filter(
            random_value
            < compute_sampling_fraction(n, df.count() if n_rows is None else n_rows)
        )
        .orderBy(random_value, id_column)
        .limit(n)
    )


def sample_eligible_keys(
    df: DataFrame, key: str, min_rows: int = 5, n: int = 1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample ``n`` of the keys with at least ``min_rows`` rows; ``n_eligible`` is the number of such keys."""
    counts = df.dropna(subset=key).groupBy(key).agg(F.count("*").alias("n_rows"))
    eligible = materialize(counts.filter(col("n_rows") >= min_rows))
    sampled = top_n(eligible, [random_key(key, seed=seed), key], n, "draw_no")
    return sampled.select(
        "draw_no",
        key,
        "n_rows",
        eligible.agg(F.count("*")).scalar().alias("n_eligible"),
    )


def synthesize_table(
    df: DataFrame, n_rows: int | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``n_rows`` synthetic rows (by default as many as ``df``), sampling each column independently.

    Numeric and time columns are uniform over their range; other columns are uniform over their distinct values,
    including null. Rows are numbered by ``row_no``.
    """
    kinds = {field.name: get_type_kind(field.dataType) for field in df.schema}
    converters = {
        "number": lambda name: finite_or_null(name).cast("double"),
        "time": to_micros,
    }
    continuous = {
        name: converters[kind](name)
        for name, kind in kinds.items()
        if kind in converters
    }
    count, *bounds = df.agg(
        F.count("*"), *(array(F.min(v), F.max(v)) for v in continuous.values())
    ).first()
    n_rows = count if n_rows is None else n_rows
    n_partitions = choose_task_count(df.sparkSession, n_rows / _SYNTHETIC_ROWS_PER_TASK)
    result = df.sparkSession.range(1, n_rows + 1, numPartitions=n_partitions).toDF(
        "row_no"
    )
    for name, (low, high) in zip(continuous, bounds):
        offset = (lit(high) - lit(low)) * uniform("row_no", seed=f"{seed}:{name}")
        is_time = kinds[name] == "time"
        result = result.withColumn(
            name, from_micros(offset.cast("bigint") + low) if is_time else offset + low
        )
    for name in (name for name in kinds if name not in continuous):
        levels = with_row_number(
            df.select(column(name)).distinct(), [column(name)], name="_level"
        ).drop("_level_total")
        sampled_level = (
            pmod(
                random_key("row_no", seed=f"{seed}:{name}"), lit(max(levels.count(), 1))
            )
            + 1
        )
        result = join_lookup(
            result.withColumn("_level", sampled_level), levels, ["_level"], "left"
        )
    return result.select("row_no", *map(column, df.columns))


def _class_size(df: DataFrame, label: str, agg_func: Callable[[str], Column]) -> Column:
    return df.groupBy(column(label)).count().agg(agg_func("count")).scalar()


def _drop_position_columns(df: DataFrame) -> DataFrame:
    return df.drop("position", "position_total")
