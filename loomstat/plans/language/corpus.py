"""Corpus analysis: speaker demographics, term weights, sentiment, named entities and spelling correction."""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, avg, col, count, explode, lit, size

from loomstat.functions.numbers import round_for_ranking
from loomstat.functions.text import LETTERS, index_terms, tokenize
from loomstat.operators.frequencies import QUARTILES, melt, summarize
from loomstat.operators.hooks import Model, map_column
from loomstat.operators.joins import with_group_aggregates
from loomstat.operators.text import lexicon
from loomstat.operators.text.spelling import fit_char_ngram_model, spell_correct
from loomstat.operators.text.tfidf import fit_terms, summed_weights, tfidf
from loomstat.operators.text.translation import translate_texts
from loomstat.parallel import spread
from loomstat.plans.language.sentences import (
    ID,
    SPEAKER_COLUMNS,
    fill_missing_speaker_fields,
    read_sentences,
)
from loomstat.sources.files import read_table
from loomstat.sources.sinks import save_reports
from loomstat.workspace import materialize


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile sentence counts and lengths by speaker attribute to show the corpus's demographic coverage."""
    sentences = read_sentences(spark, data_dir)
    token_count = size(tokenize("sentence", lower=False))
    with_lengths = fill_missing_speaker_fields(spread(sentences)).withColumns(
        {"length": token_count, "all": lit("all")}
    )
    unpivoted = melt(
        with_lengths, ["length"], [*SPEAKER_COLUMNS, "all"], "string", "attribute"
    )
    length_counts = (
        unpivoted.groupBy("attribute", "value", "length")
        .count()
        .toDF("attribute", "level", "value", "n")
    )
    return summarize(length_counts, ["attribute", "level"]).select(
        "attribute",
        col("level").alias("value"),
        col("n").alias("n_rows"),
        (col("n") / sentences.agg(count("*")).scalar()).alias("share"),
        *("mean", "std"),
        col("min_value").cast("int").alias("min_tokens"),
        *QUARTILES,
        col("max_value").cast("int").alias("max_tokens"),
    )


def corpus_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus's top terms, weighted by summed TF-IDF."""
    sentences = read_sentences(spark, data_dir)
    terms = index_terms("sentence")
    vocabulary = fit_terms(
        sentences,
        terms,
        stop_words=lexicon.stop_words(read_table(spark, data_dir, "lexicon")),
    )
    return summed_weights(tfidf(sentences, [ID], terms, vocabulary), vocabulary)


def sentiment_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each sentence's lexicon-based polarity with the corpus mean, and report the polarity distribution."""
    lexicon_df = read_table(spark, data_dir, "lexicon")
    scores = materialize(
        lexicon.sentiment(
            read_sentences(spark, data_dir), [ID], tokenize("sentence"), lexicon_df
        )
    )
    share = count("*") / scores.agg(count("*")).scalar()
    shares = scores.groupBy(round_for_ranking("polarity").alias("polarity")).agg(
        share.alias("share")
    )
    save_reports(output_dir, polarity_shares=shares)
    return with_group_aggregates(scores, corpus_mean=avg("polarity"))


def entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract mentions of the people, places and companies listed in the lexicon."""
    lexicon_df = read_table(spark, data_dir, "lexicon")
    return lexicon.extract_entities(
        read_sentences(spark, data_dir), [ID], tokenize("sentence"), lexicon_df
    )


def mapped_sentences(
    spark: SparkSession, data_dir: str, function: Callable[[pd.Series], pd.Series]
) -> DataFrame:
    """Apply a user-supplied pandas function to every sentence."""
    sentences = spread(read_sentences(spark, data_dir))
    return map_column(sentences, "sentence", function, "mapped", "string").select(
        ID, "mapped"
    )


def sentence_translation(
    spark: SparkSession, data_dir: str, load_model: Callable[[], Model]
) -> DataFrame:
    """Translate every sentence with a user-supplied pretrained model, running inference once per distinct sentence."""
    return translate_texts(read_sentences(spark, data_dir), ID, "sentence", load_model)


def character_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a character trigram model that captures the corpus's spelling patterns."""
    return fit_char_ngram_model(
        read_sentences(spark, data_dir), array_join(tokenize("sentence", LETTERS), " ")
    )


def lemmatized_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each sentence to lemmas with part-of-speech tags so that inflected forms are counted together."""
    lemmas = lexicon.build_lemma_table(
        read_table(spark, data_dir, "lexicon"), with_word_class=True
    )
    return lexicon.lemmatize(
        read_sentences(spark, data_dir), [ID], tokenize("sentence"), lemmas
    )


def spelling_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct out-of-vocabulary words to the lexicon word at edit distance 1 with the best character model score."""
    tokens = spread(read_sentences(spark, data_dir)).select(
        explode(tokenize("sentence", LETTERS)).alias("word")
    )
    word_counts = tokens.groupBy("word").agg(count("*").alias("occurrences"))
    return spell_correct(
        word_counts,
        read_table(spark, data_dir, "lexicon").select("word"),
        character_model(spark, data_dir),
    )
