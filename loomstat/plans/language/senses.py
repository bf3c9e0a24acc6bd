"""Word sense disambiguation for annotated target words."""

from collections.abc import Callable, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    col,
    count,
    lit,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
)

from loomstat.functions.numbers import ratio_or_zero
from loomstat.functions.text import tokenize
from loomstat.operators.hooks import score_candidates
from loomstat.operators.text import senses
from loomstat.operators.text.lexicon import build_lemma_table
from loomstat.plans.language.sentences import ID, read_embedder, read_sentences
from loomstat.sources.files import read_table
from loomstat.sources.lines import scan_labeled_lines
from loomstat.sources.sinks import save_reports
from loomstat.workspace import materialize


def word_sense_overlap(
    spark: SparkSession,
    data_dir: str,
    methods: Mapping[str, senses.OverlapScorer] = senses.OVERLAP_SCORERS,
) -> DataFrame:
    """Rank each target word's senses by phrase overlap between its sentence and their glosses."""
    return _rank_by_overlap(
        _read_annotated_sentences(spark, data_dir), data_dir, methods
    )


def word_sense_overlap_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each target word's senses by word overlap, matching on both lemma and part of speech."""
    lexicon = read_table(spark, data_dir, "lexicon")
    lemmas = build_lemma_table(lexicon, with_word_class=True)
    return senses.rank_senses_by_overlap(
        _read_annotated_sentences(spark, data_dir),
        ID,
        senses.build_sense_table(lexicon),
        lemmas,
    )


def word_sense_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each target word's senses by embedding similarity between its sentence and their definitions."""
    return _rank_by_embedding(_read_annotated_sentences(spark, data_dir), data_dir)


def word_sense_custom(
    spark: SparkSession,
    data_dir: str,
    score: Callable[[pd.DataFrame], pd.Series] | None = None,
) -> DataFrame:
    """Rank each target word's senses with a custom scorer over ``words`` and ``sense_words`` (default: Jaccard)."""
    intersection_size, union_size = (
        size(set_op("words", "sense_words"))
        for set_op in (array_intersect, array_union)
    )
    contexts = _read_annotated_sentences(spark, data_dir).select(
        ID, "target", tokenize("text").alias("words")
    )
    glosses = senses.build_sense_table(read_table(spark, data_dir, "lexicon"))
    candidates = glosses.select(
        "target", "sense_no", tokenize("definition").alias("sense_words")
    )
    return score_candidates(
        contexts,
        ID,
        candidates,
        "sense_no",
        ["target"],
        score or ratio_or_zero(intersection_size, union_size),
    )


def evaluate_word_senses(
    spark: SparkSession,
    examples_path: str,
    data_dir: str,
    sep: str = "|",
    output_dir: str | None = None,
) -> DataFrame:
    """Evaluate each method on 'word.class | sense | sentence' lines; malformed lines are counted and quarantined."""
    lines = scan_labeled_lines(
        spark, examples_path, ["lemma_pos", "label", "text"], sep
    )
    lines = lines.withColumn(
        "reason",
        coalesce("reason", when(~col("label").rlike(r"\A[+-]?[0-9]+\z"), "label")),
    )
    rejected = lines.where(col("reason").isNotNull()).select("line", "reason")
    save_reports(output_dir, quarantine=rejected)
    grouped_examples = lines.where(col("reason").isNull()).groupBy(
        senses.extract_target_word("lemma_pos").alias("target"),
        col("label").try_cast("bigint").alias("label"),
        "text",
    )
    # Use a content hash as the ID so it is deterministic across task retries.
    example_id = unhex(sha2(to_json(struct("target", "label", "text")), 256))
    examples = materialize(
        grouped_examples.agg(count("*").alias("copies")).withColumn(ID, example_id)
    )
    embedding_predictions = _rank_by_embedding(examples, data_dir, n=1).withColumn(
        "method", lit("embedding")
    )
    overlap_predictions = _rank_by_overlap(
        examples, data_dir, senses.OVERLAP_SCORERS, n=1
    )
    predictions = overlap_predictions.unionByName(
        embedding_predictions, allowMissingColumns=True
    )
    metrics = senses.sense_accuracy(
        examples, ID, predictions, [*senses.OVERLAP_SCORERS, "embedding"]
    )
    n_rejected = rejected.agg(count("*")).scalar().alias("n_rejected")
    return metrics.select(
        "method", "n_examples", n_rejected, "n_predicted", "n_correct", "accuracy"
    )


def _read_annotated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    annotated = read_sentences(spark, data_dir).where(col("lemma_pos").isNotNull())
    return annotated.select(
        ID,
        senses.extract_target_word("lemma_pos").alias("target"),
        col("sentence").alias("text"),
    )


def _rank_by_overlap(
    contexts: DataFrame,
    data_dir: str,
    methods: Mapping[str, senses.OverlapScorer],
    n: int = 3,
) -> DataFrame:
    lexicon = read_table(contexts.sparkSession, data_dir, "lexicon")
    return senses.rank_senses_by_overlap(
        contexts,
        ID,
        senses.build_sense_table(lexicon),
        build_lemma_table(lexicon),
        methods,
        n,
    )


def _rank_by_embedding(contexts: DataFrame, data_dir: str, n: int = 3) -> DataFrame:
    spark = contexts.sparkSession
    glosses = senses.build_sense_table(read_table(spark, data_dir, "lexicon"))
    return senses.rank_senses_by_embedding(
        contexts, ID, glosses, read_embedder(spark, data_dir), n
    )
