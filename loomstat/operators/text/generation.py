"""Generate completions for a table of prompts by sampling from an n-gram model."""

import math
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_remove,
    broadcast,
    call_function,
    col,
    concat_ws,
    explode,
    lit,
    pmod,
    regexp_replace,
    sequence,
    size,
    struct,
    when,
)

from loomstat.functions.columns import prevent_inlining
from loomstat.functions.hashing import DEFAULT_SEED, random_key
from loomstat.operators.joins import Lookup, join_salted
from loomstat.operators.ordering import running_total
from loomstat.operators.text.ngrams import END
from loomstat.sizing import is_broadcastable
from loomstat.workspace import cached, materialize, materialize_unless_scan

_SLOTS_PER_PAGE = 64
_SUCCESSORS_PER_TASK = 500_000
_PAGE_KEYS = ["context", "page"]


def complete_prompts(
    prompts: DataFrame,
    id_column: str,
    grams: DataFrame,
    max_tokens: int = 20,
    weighted: bool = True,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``prompt_known``, the sampled ``completion`` and its ``stop_reason``: 'end', 'unseen' or 'limit'.

    Each ``prompt`` is looked up as a context in ``grams`` (``context``, ``token``, ``n``). Tokens are sampled in
    proportion to their counts, or uniformly if ``weighted`` is false. All prompts advance together, with one join
    per token. A context's successors cover consecutive ranges of cumulative weight, bucketed into fixed-size pages,
    so each sampled offset joins to a single page regardless of how many successors the context has.
    """
    weights = grams.select(
        "context", "token", (col("n") if weighted else lit(1)).alias("n")
    )
    cumulative_weights = running_total(
        weights, ["token"], {"end": col("n")}, ["context"]
    ).drop("end_total")
    totals = Lookup(
        cumulative_weights.groupBy("context").agg(F.sum("n").alias("n_tickets")),
        ["context"],
    )
    pages = materialize_unless_scan(_build_successor_pages(cumulative_weights, totals))
    walks = totals.join(prompts.withColumn("context", col("prompt")), "left")
    draws = {
        f"_draw_{step}": pmod(random_key(id_column, lit(step), seed=seed), "n_tickets")
        for step in range(max_tokens)
    }
    generated = (
        _generate_broadcast if is_broadcastable(pages) else _generate_partitioned
    )(walks, pages, draws)
    stop_reason = when(array_contains("drawn", END), "end").when(
        size("drawn") == max_tokens, "limit"
    )
    return generated.withColumn(
        "drawn", prevent_inlining(array_compact(array(*draws)))
    ).select(
        *prompts.columns,
        (size("drawn") > 0).alias("prompt_known"),
        array_remove("drawn", END).alias("completion"),
        stop_reason.otherwise("unseen").alias("stop_reason"),
    )


def _build_successor_pages(cumulative_weights: DataFrame, totals: Lookup) -> DataFrame:
    """Bucket successors into pages by offset range, attaching the next context and its total weight to each."""
    shifted = regexp_replace(concat_ws(" ", "context", "token"), r"\A[^ ]* ", "")
    next_context = when(
        col("token") != END, when(col("context") == "", "").otherwise(shifted)
    )
    joined = totals.join(
        cumulative_weights.withColumns(
            {"origin": col("context"), "context": next_context}
        ),
        "left",
    )
    first = col("end") - col("n")
    last = col("end") - 1
    return joined.select(
        col("origin").alias("context"),
        explode(sequence(_page_index(first), _page_index(last))).alias("page"),
        struct(
            first.alias("first"), last.alias("last"), "token", "context", "n_tickets"
        ).alias("successor"),
    )


def _page_index(offset: Column) -> Column:
    return call_function("div", offset, lit(_SLOTS_PER_PAGE))


def _generate_broadcast(
    walks: DataFrame, pages: DataFrame, draws: Mapping[str, Column]
) -> DataFrame:
    for output_column, offset in draws.items():
        candidates = walks.withColumn("page", _page_index(offset)).join(
            broadcast(pages), _PAGE_KEYS, "left"
        )
        walks = _advance(
            walks,
            candidates.filter(offset.isNull() | _is_in_successor_range(offset)),
            output_column,
        )
    return walks


def _generate_partitioned(
    walks: DataFrame, pages: DataFrame, draws: Mapping[str, Column]
) -> DataFrame:
    """Shuffle and sort the pages once, then sort-merge join each step's distinct sampled offsets to them."""
    n_tasks = max(
        pages.sparkSession.sparkContext.defaultParallelism,
        math.ceil(pages.count() / _SUCCESSORS_PER_TASK),
    )
    finished_walks = []
    sample_keys = ["context", "_ticket"]
    with cached(
        pages.repartition(n_tasks, *_PAGE_KEYS).sortWithinPartitions(*_PAGE_KEYS)
    ) as sorted_pages:
        # Populate the cache first so the optimiser knows its partitioning and sort order.
        sorted_pages.count()
        for output_column, offset in draws.items():
            walks = materialize(walks)
            finished_walks.append(walks.filter("n_tickets IS NULL"))
            active = walks.filter("n_tickets IS NOT NULL").withColumn("_ticket", offset)
            samples = (
                active.select(*sample_keys)
                .distinct()
                .withColumn("page", _page_index(col("_ticket")))
            )
            matched = (
                samples.repartition(n_tasks, *_PAGE_KEYS)
                .join(sorted_pages.hint("merge"), _PAGE_KEYS)
                .filter(_is_in_successor_range(col("_ticket")))
            )
            walks = _advance(
                walks,
                join_salted(
                    active, matched.select(*sample_keys, "successor"), sample_keys
                ),
                output_column,
            )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            finished_walks,
            materialize(walks),
        )


def _is_in_successor_range(offset: Column) -> Column:
    return offset.between(col("successor.first"), col("successor.last"))


def _advance(walks: DataFrame, matched: DataFrame, output_column: str) -> DataFrame:
    passthrough = [
        name for name in walks.columns if name not in ("context", "n_tickets")
    ]
    return matched.select(
        *passthrough,
        col("successor.token").alias(output_column),
        "successor.context",
        "successor.n_tickets",
    )
