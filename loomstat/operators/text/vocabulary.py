"""Vocabulary building, token id encoding and word embeddings."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    avg,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    sequence,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType

from loomstat.functions.arrays import is_finite_vector
from loomstat.functions.columns import ColumnLike, column, prevent_inlining
from loomstat.functions.hashing import DEFAULT_SEED, normal
from loomstat.functions.text import collect_sorted_list
from loomstat.operators.batches import matrix_to_lists
from loomstat.operators.joins import join_lookup
from loomstat.operators.ordering import top_n, with_row_number
from loomstat.operators.text.occurrences import POSITION, look_up_tokens
from loomstat.parallel import spread
from loomstat.sizing import is_broadcastable, create_literal_df


def build_vocabulary(
    df: DataFrame, tokens: Column, reserved: Sequence[str], max_size: int | None = None
) -> DataFrame:
    """Build a vocabulary table of ``token_id``, ``token`` and ``frequency``.

    Ids are assigned to ``reserved`` tokens first, then by descending frequency with ties broken by code point order.
    ``max_size`` includes the reserved tokens. If it is None, every token gets an id.
    """
    counts = (
        spread(df)
        .select(explode(tokens).alias("token"))
        .groupBy("token")
        .agg(count("*").alias("frequency"))
    )
    order = [desc("frequency"), "token"]
    if max_size is None:
        ranked = with_row_number(counts, order, name="rank")
    else:
        ranked = top_n(counts, order, max_size - len(reserved))
    reserved_rows = [(token_id, token, 0) for token_id, token in enumerate(reserved)]
    return create_literal_df(
        df.sparkSession,
        reserved_rows,
        "token_id bigint, token string, frequency bigint",
    ).union(ranked.select(col("rank") + len(reserved) - 1, "token", "frequency"))


def map_tokens(
    df: DataFrame,
    keys: Sequence[str],
    tokens: Column,
    table: DataFrame,
    result: Column,
    rarity: str | None = None,
) -> DataFrame:
    """Return each key's ``tokens`` with every token replaced by the ``result`` expression, preserving order.

    ``result`` can reference ``token`` and the columns of ``table``, which are null for unmatched tokens. ``rarity``
    optionally names a numeric column in ``table`` that is lowest for the most frequent tokens, and is used to avoid
    shuffling their individual occurrences.
    """
    mapped_tokens = collect_sorted_list(result, POSITION)
    return (
        look_up_tokens(df, keys, tokens, table, "token", "left", rarity)
        .groupBy(*keys)
        .agg(F.slice(mapped_tokens, 1, count(POSITION).cast("int")).alias("tokens"))
    )


def encode_sequences(
    df: DataFrame,
    keys: Sequence[str],
    tokens: Column,
    vocabulary: DataFrame,
    unknown_id: int,
) -> DataFrame:
    """Encode each key's tokens as ``token_ids``, preserving order."""
    token_id = coalesce("token_id", lit(unknown_id))
    encoded = map_tokens(
        df,
        keys,
        tokens,
        vocabulary.select("token", "token_id"),
        token_id,
        rarity="token_id",
    )
    return encoded.withColumnRenamed("tokens", "token_ids")


def pad_sequence(ids: ColumnLike, length: int, padding_id: int) -> Column:
    """Truncate or right-pad ``ids`` to exactly ``length`` elements."""
    truncated = F.slice(column(ids), 1, length)
    return concat(truncated, array_repeat(lit(padding_id), length - size(truncated)))


def build_shifted_pairs(ids: ColumnLike, start_id: int, end_id: int) -> list[Column]:
    """Build ``input_ids`` and ``target_ids`` for next-token prediction, with targets one position ahead of inputs."""
    return [
        concat(array(lit(start_id)), column(ids)).alias("input_ids"),
        concat(column(ids), array(lit(end_id))).alias("target_ids"),
    ]


def filter_valid_vectors(word_vectors: DataFrame, dimensions: int) -> DataFrame:
    """Return ``token`` and ``vector`` for words whose vector consists of ``dimensions`` finite values."""
    return word_vectors.filter(is_finite_vector("vector", dimensions)).select(
        col("word").alias("token"), "vector"
    )


def align_embeddings(
    vocabulary: DataFrame,
    vectors: DataFrame,
    dimensions: int,
    std: float = 0.6,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add each token's ``vector`` and a ``pretrained`` flag, filling missing vectors with seeded normal samples."""
    positions = sequence(lit(1), lit(dimensions))
    random_vector = transform(
        positions,
        lambda position: (std * normal("token", position, seed=seed)).cast("float"),
    )
    vocabulary_vectors = join_lookup(
        vectors, vocabulary.select("token"), ["token"], "left_semi"
    )
    return vocabulary.join(vocabulary_vectors, "token", "left").select(
        *vocabulary.columns,
        col("vector").isNotNull().alias("pretrained"),
        coalesce("vector", random_vector).alias("vector"),
    )


class TextEmbedder:
    """Embeds texts by mean pooling word vectors from ``vectors``, a table of ``token`` and ``vector``.

    Tables small enough to broadcast are shipped to executors in a UDF to avoid a shuffle. Larger tables are joined.
    """

    def __init__(self, vectors: DataFrame, dimensions: int):
        self._vectors = vectors
        self._dimensions = dimensions
        self._in_memory = (
            _make_mean_vector_udf(vectors.toArrow(), dimensions)
            if is_broadcastable(vectors)
            else None
        )

    def mean_vectors(
        self, df: DataFrame, keys: Sequence[str], tokens: Column
    ) -> DataFrame:
        """Return each key's mean token ``vector`` in double precision, or null if none of its tokens has a vector."""
        if self._in_memory:
            return spread(df).select(
                *keys, prevent_inlining(self._in_memory(tokens)).alias("vector")
            )
        occurrences = spread(df).select(*keys, explode_outer(tokens).alias("token"))
        means = array(*(avg(col("vector")[index]) for index in range(self._dimensions)))
        joined = join_lookup(occurrences, self._vectors, ["token"], "left")
        return joined.groupBy(*keys).agg(
            when(count("vector") > 0, means).alias("vector")
        )


def _make_mean_vector_udf(
    vectors: pa.Table, dimensions: int
) -> Callable[[Column], Column]:
    vocabulary = vectors["token"].combine_chunks()
    by_dimension = (
        vectors["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, dimensions)
        .T.copy()
    )

    @arrow_udf(ArrayType(DoubleType()))
    def mean_pool(texts: pa.Array) -> pa.Array:
        token_ids = pc.index_in(texts.flatten(), vocabulary)
        row_indices = (
            pc.list_parent_indices(texts).filter(token_ids.is_valid()).to_numpy()
        )
        valid_ids = token_ids.drop_null().to_numpy()
        counts = np.bincount(row_indices, minlength=len(texts))
        sums = np.stack(
            [
                np.bincount(row_indices, values[valid_ids], len(texts))
                for values in by_dimension
            ],
            axis=1,
        )
        return pc.if_else(
            counts > 0, matrix_to_lists(sums / np.maximum(counts, 1)[:, None]), None
        )

    return mean_pool
