"""Text cleaning and topic modelling for content catalog descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, lit

from loomstat.functions.numbers import zero_if_null
from loomstat.functions.text import clean_words, tokenize, remove_tokens
from loomstat.operators.models.topics import fit_topic_model
from loomstat.operators.text.lexicon import stop_word_list
from loomstat.operators.text.tfidf import fit_terms
from loomstat.parallel import spread
from loomstat.sources.files import read_table


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise descriptions for summarisation by lowercasing them and removing non-letters and stop words."""
    words = clean_words(
        "description", stop_word_list(read_table(spark, data_dir, "lexicon"))
    )
    catalog_df = spread(read_table(spark, data_dir, "content_catalog")).select(
        "content_id", words.alias("words")
    )
    return catalog_df.select(
        "content_id",
        array_join("words", " ").alias("cleaned"),
        zero_if_null(array_size("words")).alias("n_words"),
    )


def topic_model(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Fit a model with ``k`` topics on the catalog descriptions and return the top ten terms per topic."""
    terms = remove_tokens(
        tokenize("description", min_length=4),
        stop_word_list(read_table(spark, data_dir, "lexicon")),
    )
    catalog_df = read_table(spark, data_dir, "content_catalog")
    model = fit_topic_model(
        catalog_df, [], terms, fit_terms(catalog_df, terms, max_terms=None), k
    )
    return model.leading_terms().select(
        "*",
        lit(model.log_perplexity()).cast("double").alias("log_perplexity"),
        lit(model.documents.count()).cast("bigint").alias("n_documents"),
    )
