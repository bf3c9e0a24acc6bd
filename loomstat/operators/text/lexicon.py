"""Lexicon-based lemmatisation, sentiment scoring and named entity extraction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    explode_outer,
    lit,
    posexplode,
    size,
    split,
)

from loomstat.functions.columns import prevent_inlining
from loomstat.functions.numbers import zero_if_null
from loomstat.operators.joins import join_lookup
from loomstat.operators.text.vocabulary import map_tokens
from loomstat.parallel import spread
from loomstat.sizing import collect_bounded

_MAX_NAME_LENGTHS = 100
_MAX_STOP_WORDS = 100_000


def stop_words(lexicon: DataFrame) -> DataFrame:
    """Return the lexicon's stop words as a single ``word`` column."""
    return lexicon.filter("is_stopword").select("word")


def stop_word_list(lexicon: DataFrame) -> list[str]:
    """Collect the stop words into a list, for use in filters that preserve word order."""
    return [
        row["word"]
        for row in collect_bounded(stop_words(lexicon), _MAX_STOP_WORDS, "stop words")
    ]


def build_lemma_table(lexicon: DataFrame, with_word_class: bool = False) -> DataFrame:
    """Map ``token`` to ``lemma`` for words that have one, optionally appending the part of speech (e.g. 'run.v')."""
    lemma = concat_ws(".", "lemma", "pos") if with_word_class else col("lemma")
    return lexicon.dropna(subset="lemma").select(
        col("word").alias("token"), lemma.alias("lemma")
    )


def lemmatize(
    df: DataFrame, keys: Sequence[str], tokens: Column, lemmas: DataFrame
) -> DataFrame:
    """Return the ``lemmas`` for each key in token order. Tokens without a lemma are left unchanged."""
    lemmatized = map_tokens(df, keys, tokens, lemmas, coalesce("lemma", "token"))
    return lemmatized.withColumnRenamed("tokens", "lemmas")


def sentiment(
    df: DataFrame, keys: Sequence[str], tokens: Column, lexicon: DataFrame
) -> DataFrame:
    """Return each key's mean ``polarity`` over the ``n_matched`` tokens that have one, or 0 if none match."""
    polarities = lexicon.filter(col("polarity").between(-1, 1)).select(
        col("word").alias("token"), "polarity"
    )
    occurrences = spread(df).select(*keys, explode_outer(tokens).alias("token"))
    return (
        join_lookup(occurrences, polarities, ["token"], "left")
        .groupBy(*keys)
        .agg(
            count("polarity").cast("int").alias("n_matched"),
            zero_if_null(avg("polarity")).alias("polarity"),
        )
    )


def extract_entities(
    df: DataFrame, keys: Sequence[str], tokens: Column, lexicon: DataFrame
) -> DataFrame:
    """Return ``start_token`` (1-based), ``entity`` and ``entity_type`` for each token span matching an entity name.

    Candidate spans are generated only for the name lengths in the lexicon, then matched with a single equi-join.
    """
    entities = lexicon.dropna(subset="entity_type").select(
        col("word").alias("entity"), "entity_type"
    )
    word_counts = entities.select(size(split("entity", " "))).distinct()
    lengths = collect_bounded(word_counts, _MAX_NAME_LENGTHS, "name lengths")
    spans = (
        spread(df)
        .select(*keys, prevent_inlining(tokens).alias("_tokens"))
        .select("*", posexplode("_tokens").alias("_at", "_token"))
        .withColumn(
            "_length", explode(lit([row[0] for row in lengths]).cast("array<int>"))
        )
        .filter(col("_at") + col("_length") <= size("_tokens"))
    )
    start = (col("_at") + 1).alias("start_token")
    phrases = spans.select(
        *keys,
        start,
        array_join(F.slice("_tokens", start, "_length"), " ").alias("entity"),
    )
    return join_lookup(phrases, entities, ["entity"]).select(
        *keys, "start_token", "entity", "entity_type"
    )
