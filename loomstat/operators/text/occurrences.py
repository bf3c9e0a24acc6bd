"""Join the tokens of a corpus to a vocabulary table of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    percentile_approx,
    posexplode_outer,
    struct,
    when,
)

from loomstat.operators.joins import Lookup
from loomstat.parallel import spread
from loomstat.sizing import get_broadcast_limit
from loomstat.workspace import materialize, materialize_unless_scan

POSITION = "_position"

_MAX_COMMON_TOKENS = 500_000
_BYTES_PER_TOKEN = 64


def look_up_tokens(
    df: DataFrame,
    keys: Sequence[str],
    tokens: Column,
    table: DataFrame,
    on: str,
    how: str,
    rarity: str | None = None,
) -> DataFrame:
    """Return one row per token with its ``keys``, ``POSITION`` and matching ``table`` columns, partitioned by key.

    ``how`` is 'inner' or 'left'. A left join keeps unknown tokens and emits one null-position row per empty text.
    ``rarity`` names a numeric column in ``table`` that is lowest for the most frequent tokens. If the full table is
    too large to broadcast, those tokens still use a broadcast join and only the remaining occurrences are shuffled.
    """

    def explode_tokens(
        texts: DataFrame, token_array: Column, *extra_columns: str
    ) -> DataFrame:
        return texts.select(
            *keys, *extra_columns, posexplode_outer(token_array).alias(POSITION, on)
        )

    table = materialize_unless_scan(table)
    full_lookup = Lookup(table, [on])
    common_lookup = (
        _build_common_token_lookup(table, on, rarity)
        if rarity and not full_lookup.is_broadcast
        else None
    )
    if common_lookup is None:
        return full_lookup.join(explode_tokens(spread(df, *keys), tokens), how)

    fields = [POSITION, *table.columns]
    rare_struct = col("_rare")
    rare_tokens = materialize(
        common_lookup.join(explode_tokens(df, tokens), "left_anti").filter(
            col(POSITION).isNotNull()
        )
    )
    rare_results = full_lookup.join(rare_tokens, how).select(
        *keys, struct(*fields).alias("_rare")
    )
    combined = spread(df.unionByName(rare_results, allowMissingColumns=True), *keys)
    joined = common_lookup.join(
        explode_tokens(combined, when(rare_struct.isNull(), tokens), "_rare"), "left"
    )
    should_keep = col(rarity).isNotNull() | (
        col(POSITION).isNull() if how == "left" else rare_struct.isNotNull()
    )
    return joined.filter(should_keep).select(
        *keys, *(coalesce(rare_struct[name], name).alias(name) for name in fields)
    )


def _build_common_token_lookup(table: DataFrame, on: str, rarity: str) -> Lookup | None:
    """Build a lookup of the most frequent tokens that fit in a broadcast. The cutoff only affects performance."""
    n_common = min(
        get_broadcast_limit(table.sparkSession) // _BYTES_PER_TOKEN, _MAX_COMMON_TOKENS
    )
    if n_common <= 0:
        return None
    (cutoff,) = table.agg(
        percentile_approx(rarity, n_common / max(table.count(), n_common))
    ).first()
    common_lookup = Lookup(table.filter(col(rarity) < cutoff), [on])
    return common_lookup if common_lookup.is_broadcast else None
