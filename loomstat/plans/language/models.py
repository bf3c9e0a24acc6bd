"""N-gram language models of the sentence corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, rint, substring_index

from loomstat.functions.text import LETTERS_AND_DIGITS, tokenize
from loomstat.operators.sampling import is_held_out, split_ordered
from loomstat.operators.text import ngrams
from loomstat.operators.text.generation import complete_prompts
from loomstat.parallel import spread
from loomstat.plans.language.sentences import ID, read_sentences
from loomstat.sources.files import read_table

# Whether to pad sentences with start and end tokens, keyed by n-gram order.
PADDING = {1: False, 2: False, 3: True}
SMOOTHING_TENTHS = range(1, 21)


def unigram_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each token's count and relative frequency in the corpus."""
    model = ngrams.fit_ngram_model(
        read_sentences(spark, data_dir), tokenize("sentence", lower=False), 1, pad=False
    )
    return model.drop("context")


def trigram_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each token's probability given the previous two, padding sentences with start and end tokens."""
    model = ngrams.fit_ngram_model(
        read_sentences(spark, data_dir), tokenize("sentence", lower=False), 3
    )
    first, second = (substring_index("context", " ", side) for side in (1, -1))
    return model.select(
        first.alias("first"), second.alias("second"), "token", "n", "probability"
    )


def language_model_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-split perplexity for unigram, bigram and trigram models trained on the first 70% of the corpus."""
    return ngrams.split_perplexities(
        _read_corpus_splits(spark, data_dir), tokenize("sentence", lower=False), PADDING
    )


def language_model_smoothing_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune add-lambda smoothing for unigram and bigram models on the validation set and evaluate on the test set."""
    lambdas = [tenths / 10 for tenths in SMOOTHING_TENTHS]
    trials = ngrams.tune_lambda(
        _read_corpus_splits(spark, data_dir),
        tokenize("sentence", lower=False),
        [1, 2],
        lambdas,
    )
    tenths = rint(10 * col("strength")).cast("int")
    return trials.withColumn("strength", tenths).withColumnRenamed(
        "strength", "lambda_tenths"
    )


def sentence_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sentence's perplexity under a bigram model fit on the training set; unusual sentences score high."""
    sentences = read_sentences(spark, data_dir).withColumn("is_train", ~is_held_out(ID))
    model = ngrams.fit_ngram_model(
        sentences.filter("is_train"), tokenize("sentence"), 2
    )
    return ngrams.score_sequences(
        spread(sentences), [ID, "is_train"], tokenize("sentence"), model, 2
    )


def prompt_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate text by sampling corpus trigrams, using the first two words of each item description as the prompt."""
    items = spread(read_table(spark, data_dir, "content_catalog"))
    prompts = items.select(
        "content_id",
        array_join(F.slice(tokenize("description"), 1, 2), " ").alias("prompt"),
    )
    trigram_counts = ngrams.ngram_counts(
        read_sentences(spark, data_dir), tokenize("sentence"), 3
    )
    return complete_prompts(
        prompts.filter(col("prompt").contains(" ")), "content_id", trigram_counts
    )


def _read_corpus_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_ordered(
        read_sentences(spark, data_dir).filter(
            col("sentence").rlike(LETTERS_AND_DIGITS)
        ),
        ID,
    )
