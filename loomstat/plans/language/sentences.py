"""Readers for the corpus of sentences recorded by volunteers and voted on by listeners."""

from pyspark.sql import DataFrame, SparkSession

from loomstat.operators.cleaning import fill_missing
from loomstat.operators.text.vocabulary import TextEmbedder, filter_valid_vectors
from loomstat.sources.files import read_table

ID, VOTES = "sentence_id", "up_votes"
SPEAKER_COLUMNS = ("age", "gender", "accents")
VECTOR_SIZE = 100


def read_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``voted_sentences`` table from ``data_dir``."""
    return read_table(spark, data_dir, "voted_sentences")


def read_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lexicon's pretrained word vectors, dropping incomplete ones."""
    return filter_valid_vectors(read_table(spark, data_dir, "lexicon"), VECTOR_SIZE)


def read_embedder(spark: SparkSession, data_dir: str) -> TextEmbedder:
    """Build a ``TextEmbedder`` from the lexicon's word vectors."""
    return TextEmbedder(read_word_vectors(spark, data_dir), VECTOR_SIZE)


def fill_missing_speaker_fields(sentences: DataFrame) -> DataFrame:
    """Fill missing speaker attributes with 'unknown'."""
    return fill_missing(sentences, dict.fromkeys(SPEAKER_COLUMNS, "unknown"))
