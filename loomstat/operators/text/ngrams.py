"""N-gram language models stored as tables of ``context``, ``token``, count and probability.

A context is the preceding tokens joined by spaces. N-grams never cross row boundaries.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    exp,
    explode,
    get,
    inline,
    lit,
    log,
    posexplode,
    row_number,
    struct,
    try_divide,
    when,
)

from loomstat.functions.columns import prevent_inlining
from loomstat.functions.numbers import zero_if_null
from loomstat.operators.joins import join_lookup
from loomstat.parallel import spread
from loomstat.sizing import create_literal_df
from loomstat.workspace import materialize

START, END = "<s>", "</s>"
UNSEEN_PROBABILITY = 1e-6
SPLITS = ("train", "validation", "test")


def ngrams(
    df: DataFrame, tokens: Column, padding: Mapping[int, bool], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per n-gram for each ``gram_size`` in ``padding``, using a single pass over the tokens.

    If padding is enabled for size n, non-empty rows get n - 1 start tokens and one end token.
    """
    tokenized = df.select(*keep, prevent_inlining(tokens).alias("_tokens")).filter(
        F.size("_tokens") > 0
    )
    exploded = tokenized.select(
        "*", posexplode(array_append("_tokens", END)).alias("_at", "token")
    )
    position = col("_at")

    def build_context(n: int) -> Column:
        preceding = (
            coalesce(get("_tokens", position - lag), lit(START))
            for lag in range(n - 1, 0, -1)
        )
        return when(
            lit(padding[n]) | position.between(n - 1, F.size("_tokens") - 1),
            concat_ws(" ", *preceding),
        )

    contexts = exploded.select(
        *keep, "token", *(build_context(n).alias(str(n)) for n in padding)
    )
    grams = contexts.unpivot([*keep, "token"], None, "gram_size", "context").filter(
        col("context").isNotNull()
    )
    return grams.withColumn("gram_size", col("gram_size").cast("int"))


def ngram_counts(df: DataFrame, tokens: Column, n: int, pad: bool = True) -> DataFrame:
    """Return each distinct n-gram with its count in column ``n``."""
    return (
        ngrams(spread(df), tokens, {n: pad})
        .groupBy("context", "token")
        .agg(F.count("*").alias("n"))
    )


def fit_ngram_model(
    df: DataFrame, tokens: Column, n: int, pad: bool = True
) -> DataFrame:
    """Return ``ngram_counts`` with each token's conditional ``probability`` given its context."""
    counts = materialize(ngram_counts(df, tokens, n, pad))
    totals = counts.groupBy("context").agg(F.sum("n").alias("total"))
    joined = join_lookup(counts, totals, ["context"])
    return joined.select(
        "context", "token", "n", (col("n") / col("total")).alias("probability")
    )


def score_sequences(
    df: DataFrame,
    by: Sequence[str],
    tokens: Column,
    model: DataFrame,
    n: int,
    pad: bool = True,
) -> DataFrame:
    """Compute ``n_grams``, ``n_unseen``, total ``log_probability`` and ``perplexity`` per group under ``model``."""
    probabilities = model.select("context", "token", "probability")
    grams = join_lookup(
        ngrams(df, tokens, {n: pad}, by), probabilities, ["context", "token"], "left"
    )
    log_probability = log(coalesce("probability", lit(UNSEEN_PROBABILITY)))
    return grams.groupBy(*by).agg(
        F.count("*").alias("n_grams"),
        count_if(col("probability").isNull()).alias("n_unseen"),
        F.sum(log_probability).alias("log_probability"),
        exp(-avg(log_probability)).alias("perplexity"),
    )


def split_perplexities(
    df: DataFrame, tokens: Column, padding: Mapping[int, bool]
) -> DataFrame:
    """Compute perplexity per ``split`` and n-gram size in ``padding``, using an unsmoothed model fit on 'train'.

    The log-likelihood is a sum over n-grams minus a sum over contexts, so it needs two aggregations and no join.
    """
    is_seen = col("train") > 0
    train_count = col("train")

    def aggregate_context_stats(split: str) -> Column:
        n_grams = F.sum(split)
        n_seen = zero_if_null(F.sum(when(is_seen, col(split))))
        seen_log_prob = zero_if_null(
            F.sum(col(split) * log(train_count)) - n_seen * log(F.sum(train_count))
        )
        return struct(
            lit(split).alias("split"),
            n_grams.alias("n_grams"),
            (n_grams - n_seen).alias("n_unseen"),
            (seen_log_prob + (n_grams - n_seen) * math.log(UNSEEN_PROBABILITY)).alias(
                "log_probability"
            ),
        )

    contexts = _counts_by_split(df, tokens, padding).groupBy("gram_size", "context")
    stats = contexts.agg(
        array(*map(aggregate_context_stats, SPLITS)).alias("parts")
    ).select("gram_size", inline("parts"))
    zero_rows = [(size, split, 0, 0, 0.0) for size in padding for split in SPLITS]
    default_stats = create_literal_df(df.sparkSession, zero_rows, stats.schema)
    return (
        stats.union(default_stats)
        .groupBy("gram_size", "split")
        .agg(
            F.sum("n_grams").alias("n_grams"),
            F.sum("n_unseen").alias("n_unseen"),
            exp(try_divide(-F.sum("log_probability"), F.sum("n_grams"))).alias(
                "perplexity"
            ),
        )
    )


def smooth_add_lambda(
    count: Column,
    context_total: Column,
    strength: Column | float,
    n_tokens: Column | int,
) -> Column:
    """Return an n-gram's add-lambda smoothed probability, with lambda ``strength`` and vocabulary size ``n_tokens``."""
    return try_divide(count + strength, context_total + strength * n_tokens)


def tune_lambda(
    df: DataFrame, tokens: Column, sizes: Sequence[int], strengths: Sequence[float]
) -> DataFrame:
    """Grid search unpadded add-lambda models, returning ``validation_perplexity`` per ``gram_size`` and ``strength``.

    For each size, the model with the lowest perplexity is flagged ``is_best`` and refit on 'train' plus 'validation'
    to compute ``test_perplexity``. The vocabulary always comes from 'train'. N-grams with identical counts are
    scored once, so the grid adds little cost.
    """
    counts = materialize(
        _counts_by_split(df, tokens, dict.fromkeys({1, *sizes}, False))
    )
    vocab_size = counts.filter("gram_size = 1 AND train > 0").count() or None
    fit_counts = counts.withColumn("refit", col("train") + col("validation"))
    totals = fit_counts.groupBy("gram_size", "context").agg(
        *(
            F.sum(fit_split).alias(f"{fit_split}_total")
            for fit_split in ("train", "refit")
        )
    )
    count_groups = (
        join_lookup(
            fit_counts.filter("validation + test > 0"), totals, ["gram_size", "context"]
        )
        .groupBy("gram_size", "train", "train_total", "refit", "refit_total")
        .agg(F.sum("validation").alias("validation"), F.sum("test").alias("test"))
        .withColumn(
            "strength", explode(lit([float(strength) for strength in strengths]))
        )
    )

    def compute_perplexity(split: str, fit_split: str) -> Column:
        probability = smooth_add_lambda(
            col(fit_split), col(f"{fit_split}_total"), col("strength"), lit(vocab_size)
        )
        return exp(
            try_divide(-F.sum(col(split) * log(probability)), F.sum(split))
        ).alias(f"{split}_perplexity")

    scores = count_groups.groupBy("gram_size", "strength").agg(
        compute_perplexity("validation", "train"), compute_perplexity("test", "refit")
    )
    grid_rows = [(size, float(strength)) for size in sizes for strength in strengths]
    grid = create_literal_df(
        df.sparkSession, grid_rows, "gram_size int, strength double"
    )
    rank_window = Window.partitionBy("gram_size").orderBy(
        asc_nulls_last("validation_perplexity"), "strength"
    )
    is_best = (row_number().over(rank_window) == 1) & col(
        "validation_perplexity"
    ).isNotNull()
    return grid.join(scores, grid.columns, "left").select(
        *(*grid.columns, "validation_perplexity"),
        is_best.alias("is_best"),
        when(is_best, col("test_perplexity")).alias("test_perplexity"),
    )


def _counts_by_split(
    df: DataFrame, tokens: Column, padding: Mapping[int, bool]
) -> DataFrame:
    grams = ngrams(spread(df), tokens, padding, ["split"]).groupBy(
        "gram_size", "context", "token"
    )
    return grams.agg(
        *(count_if(col("split") == split).alias(split) for split in SPLITS)
    )
