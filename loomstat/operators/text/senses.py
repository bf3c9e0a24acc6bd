"""Word-sense disambiguation.

``contexts`` contains an id, the ``target`` word and its surrounding ``text``. ``senses`` contains ``target``,
``sense_no``, ``definition`` and ``examples``. Contexts whose target has no senses produce no output rows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    inline,
    lit,
    lower,
    map_from_entries,
    posexplode,
    row_number,
    struct,
    substring_index,
    try_element_at,
    when,
)

from loomstat.functions.arrays import cosine
from loomstat.functions.numbers import round_for_ranking, zero_if_null, ratio_or_zero
from loomstat.functions.text import tokenize
from loomstat.operators.joins import Lookup, join_lookup
from loomstat.operators.ordering import top_k_per_group
from loomstat.operators.text.vocabulary import TextEmbedder
from loomstat.parallel import spread

# Sentinel token prepended to every context and gloss so the join retains senses with no overlapping words.
_ANCHOR = "<text>"


@dataclass(frozen=True)
class OverlapScorer:
    """Defines how to score a maximal run of matching lemmas by its length, and whether glosses include examples."""

    run_score: Callable[[Column], Column]
    with_examples: bool = False

    def gloss(self) -> Column:
        """Return the sense text to compare contexts against."""
        return (
            concat_ws(" ", "definition", "examples")
            if self.with_examples
            else col("definition")
        )


def sum_of_lengths(run: Column) -> Column:
    """Sum the lengths of all contiguous subsequences of a sequence of length ``run``."""
    return call_function("div", run * (run + 1) * (run + 2), lit(6))


def sum_of_squared_lengths(run: Column) -> Column:
    """Sum the squared lengths of all contiguous subsequences of a sequence of length ``run``."""
    return call_function("div", run * (run + 1) * (run + 1) * (run + 2), lit(12))


OVERLAP_SCORERS = {
    "linear": OverlapScorer(sum_of_lengths),
    "squared": OverlapScorer(sum_of_squared_lengths, with_examples=True),
}


def extract_target_word(lemma_pos: str) -> Column:
    """Extract the lowercase word from a label such as 'Bank.n'."""
    return substring_index(lower(lemma_pos), ".", 1)


def build_sense_table(lexicon: DataFrame) -> DataFrame:
    """Explode the lexicon into one row per word sense, with a 1-based ``sense_no``."""
    senses = lexicon.select(
        col("word").alias("target"), posexplode("senses").alias("index", "sense")
    )
    return senses.select(
        "target",
        (col("index") + 1).alias("sense_no"),
        "sense.definition",
        "sense.examples",
    )


def rank_senses_by_overlap(
    contexts: DataFrame,
    id_column: str,
    senses: DataFrame,
    lemmas: DataFrame,
    methods: Mapping[str, OverlapScorer] = OVERLAP_SCORERS,
    n: int = 3,
) -> DataFrame:
    """Return the top ``n`` senses by ``score`` per context and ``method``, with their ``share`` of the total score."""
    lemma_lookup = Lookup(lemmas, ["token"])
    sense_keys = [id_column, "method", "sense_no"]
    texts = (
        struct(lit(name).alias("method"), scorer.gloss().alias("text"))
        for name, scorer in methods.items()
    )
    glosses = senses.select("target", "sense_no", inline(array(*texts)))
    gloss_lemmas = _lemmas_with_positions(
        glosses, ["target", "method", "sense_no"], lemma_lookup, "gloss_at"
    )
    context_lemmas = _lemmas_with_positions(
        spread(contexts, id_column), [id_column, "target"], lemma_lookup, "at"
    )
    runs = _run_lengths(
        join_lookup(context_lemmas, gloss_lemmas, ["target", "lemma"]), sense_keys
    )
    length = col("length")
    run_score = coalesce(
        *(
            when(col("method") == name, scorer.run_score(length))
            for name, scorer in methods.items()
        )
    )
    scores = runs.groupBy(*sense_keys).agg(
        zero_if_null(F.sum(when(length > 0, run_score))).alias("score")
    )
    total_score = F.sum("score").over(Window.partitionBy(id_column, "method"))
    shares = scores.withColumn("share", ratio_or_zero("score", total_score))
    ranked = top_k_per_group(
        shares, [id_column, "method"], [desc("score"), "sense_no"], n
    )
    return ranked.select(id_column, "method", "rank", "sense_no", "score", "share")


def _run_lengths(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the length of each run of consecutive lemma matches with the same context-to-gloss position offset."""
    with_offsets = pairs.withColumn("shift", col("at") - col("gloss_at"))
    run_no = col("at") - row_number().over(
        Window.partitionBy(*by, "shift").orderBy("at")
    )
    runs = with_offsets.withColumn("run_no", run_no).groupBy(*by, "shift", "run_no")
    return runs.agg(count_if(col("lemma") != _ANCHOR).alias("length"))


def _lemmas_with_positions(
    df: DataFrame, keep: Sequence[str], lemmas: Lookup, position: str
) -> DataFrame:
    tokens = df.select(
        *keep,
        posexplode(concat(lit([_ANCHOR]), tokenize("text"))).alias(position, "token")
    )
    return lemmas.join(tokens, "left").select(
        *keep, position, coalesce("lemma", "token").alias("lemma")
    )


def rank_senses_by_embedding(
    contexts: DataFrame,
    id_column: str,
    senses: DataFrame,
    embedder: TextEmbedder,
    n: int = 3,
) -> DataFrame:
    """Return the top ``n`` senses per context by cosine ``similarity`` to each definition's mean word vector."""
    context_vectors = embedder.mean_vectors(
        contexts, [id_column, "target"], tokenize("text")
    )
    sense_vectors = embedder.mean_vectors(
        senses, ["target", "sense_no"], tokenize("definition")
    )
    pairs = join_lookup(
        context_vectors,
        sense_vectors.withColumnRenamed("vector", "sense_vector"),
        ["target"],
    )
    scored = pairs.select(
        id_column, "sense_no", cosine("vector", "sense_vector").alias("similarity")
    )
    ranked = top_k_per_group(
        scored, [id_column], [round_for_ranking("similarity").desc(), "sense_no"], n
    )
    return ranked.select(id_column, "rank", "sense_no", "similarity")


def sense_accuracy(
    examples: DataFrame, id_column: str, predictions: DataFrame, methods: Sequence[str]
) -> DataFrame:
    """Compute prediction counts and accuracy per ``method``. Missing predictions count as incorrect.

    ``examples`` has a ``label`` and is weighted by ``copies``. ``predictions`` has one ``sense_no`` per id and method.
    """
    predictions_by_id = predictions.groupBy(id_column).agg(
        map_from_entries(collect_list(struct("method", "sense_no"))).alias("answers")
    )

    def aggregate_counts(method: str) -> Column:
        prediction = try_element_at("answers", lit(method))
        weight = col("copies")
        return struct(
            lit(method).alias("method"),
            zero_if_null(F.sum(weight)).alias("n_examples"),
            zero_if_null(F.sum(when(prediction.isNotNull(), weight))).alias(
                "n_predicted"
            ),
            zero_if_null(F.sum(when(prediction == col("label"), weight))).alias(
                "n_correct"
            ),
        )

    totals = examples.join(predictions_by_id, id_column, "left").agg(
        array(*map(aggregate_counts, methods)).alias("methods")
    )
    return totals.select(inline("methods")).withColumn(
        "accuracy", ratio_or_zero("n_correct", "n_examples")
    )
