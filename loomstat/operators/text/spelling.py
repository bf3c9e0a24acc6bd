"""Spelling correction that ranks candidates at edit distance 1 with a character n-gram model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    inline,
    left,
    length,
    lit,
    sequence,
    struct,
    substr,
)

from loomstat.functions.arrays import argmax
from loomstat.functions.text import characters, collect_sorted_list
from loomstat.operators.joins import join_lookup
from loomstat.operators.text.ngrams import fit_ngram_model, score_sequences
from loomstat.parallel import spread
from loomstat.workspace import materialize

_GRAM_SIZE = 3


def fit_char_ngram_model(df: DataFrame, text: Column, n: int = _GRAM_SIZE) -> DataFrame:
    """Fit a padded character-level n-gram model on ``text``."""
    return fit_ngram_model(df, characters(text), n)


def spell_correct(
    words: DataFrame, dictionary: DataFrame, character_model: DataFrame
) -> DataFrame:
    """Return ``n_candidates`` and the most likely ``correction`` for each distinct ``word`` not in the dictionary.

    Candidates differ by one deletion, adjacent transposition, substitution or insertion. Only the letters a-z are
    inserted or substituted. Ties are broken by code point order, and words without candidates are left unchanged.
    """
    unknown_words = materialize(words.join(dictionary, "word", "left_anti"))
    candidates = materialize(one_edit_candidates(unknown_words, dictionary))
    scores = score_sequences(
        candidates.select("candidate").distinct(),
        ["candidate"],
        characters("candidate"),
        character_model,
        _GRAM_SIZE,
    )
    best_candidate = get(
        collect_sorted_list("candidate", "candidate"),
        argmax(collect_sorted_list("log_probability", "candidate")),
    )
    corrections = (
        candidates.join(scores, "candidate")
        .groupBy("word")
        .agg(
            count("*").cast("int").alias("n_candidates"),
            best_candidate.alias("correction"),
        )
    )
    corrected = unknown_words.join(corrections, "word", "left").fillna(
        0, ["n_candidates"]
    )
    return corrected.withColumn("correction", coalesce("correction", "word"))


def one_edit_candidates(words: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Find distinct pairs of ``word`` and dictionary ``candidate`` one edit apart, via an equi-join on edit patterns.

    A pattern is a spelling plus the position of a single-letter wildcard (0 for no wildcard). Each word produces four
    patterns per character, and each pattern matches at most 26 dictionary words.
    """
    word, position = col("word"), col("at")
    prefix = left(word, position - 1)
    remainder = substr(word, position)
    suffix = substr(word, position + 1)
    letter = left(remainder, lit(1))
    without_letter = concat(prefix, suffix)
    transposed = concat(
        prefix, left(suffix, lit(1)), letter, substr(word, position + 2)
    )

    def build_pattern(wildcard_position: Column | int, spelling: Column) -> Column:
        return struct(lit(wildcard_position).alias("gap"), spelling.alias("spelling"))

    dictionary_patterns = (
        dictionary.select("word", explode(sequence(lit(0), length(word))).alias("at"))
        .filter((position == 0) | letter.between("a", "z"))
        .select(
            position.alias("gap"),
            without_letter.alias("spelling"),
            word.alias("candidate"),
        )
    )
    max_length = dictionary.agg(F.max(length(word))).scalar()
    edits = array(
        build_pattern(0, without_letter),
        build_pattern(0, transposed),
        build_pattern(position, without_letter),
        build_pattern(position, word),
    )
    word_patterns = (
        spread(words.filter(length(word) <= max_length + 1))
        .select("word", explode(sequence(lit(1), length(word) + 1)).alias("at"))
        .select("word", inline(edits))
    )
    matched = join_lookup(word_patterns, dictionary_patterns, ["gap", "spelling"])
    return (
        matched.filter(word != col("candidate")).select("word", "candidate").distinct()
    )
