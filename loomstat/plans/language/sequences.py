"""Encode text as token ID sequences and build the corresponding embedding matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from loomstat.functions.text import tokenize
from loomstat.operators.sampling import is_held_out
from loomstat.operators.text import vocabulary
from loomstat.parallel import spread
from loomstat.plans.language.sentences import ID, VECTOR_SIZE, read_sentences
from loomstat.sources.files import read_table
from loomstat.sources.lines import scan_word_vectors
from loomstat.workspace import materialize

VOCABULARY_SIZE = 10_000
# Special tokens in ID order, for classifiers and for next-token models.
CLASSIFIER_TOKENS = ("<pad>", "<unk>")
SEQUENCE_TOKENS = ("<unk>", "<pad>", "<start>", "<end>")


def sequence_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode sentences as padded token IDs for a classifier. Vocabulary and max length come from the training set."""
    sentences = read_sentences(spark, data_dir).withColumn("is_train", ~is_held_out(ID))
    tokens = tokenize("sentence")
    train = sentences.filter("is_train")
    max_length = spread(train).agg(F.max(size(tokens))).first()[0] or 0
    vocab = vocabulary.build_vocabulary(
        train, tokens, CLASSIFIER_TOKENS, VOCABULARY_SIZE
    )
    encoded = vocabulary.encode_sequences(
        sentences, [ID, "is_train"], tokens, vocab, CLASSIFIER_TOKENS.index("<unk>")
    )
    padded = vocabulary.pad_sequence(
        col("token_ids").cast("array<int>"),
        max_length,
        CLASSIFIER_TOKENS.index("<pad>"),
    )
    return encoded.select(
        ID, "is_train", size("token_ids").alias("n_tokens"), padded.alias("token_ids")
    )


def next_token_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode full documents as input and target ID sequences for next-token training, with no vocabulary size limit."""
    documents = read_table(spark, data_dir, "documents")
    tokens = tokenize("text")
    unk_id, _, start_id, end_id = range(len(SEQUENCE_TOKENS))
    vocab = vocabulary.build_vocabulary(documents, tokens, SEQUENCE_TOKENS)
    encoded = vocabulary.encode_sequences(documents, ["doc_id"], tokens, vocab, unk_id)
    return encoded.select(
        "doc_id", *vocabulary.build_shifted_pairs("token_ids", start_id, end_id)
    )


def build_embedding_matrix(
    spark: SparkSession, data_dir: str, vectors_path: str
) -> DataFrame:
    """Initialize the corpus vocabulary's embeddings from a pretrained vector text file, or randomly where missing."""
    sentences = read_sentences(spark, data_dir)
    vocab = vocabulary.build_vocabulary(
        sentences, tokenize("sentence"), SEQUENCE_TOKENS, VOCABULARY_SIZE
    )
    vectors = vocabulary.filter_valid_vectors(
        scan_word_vectors(spark, vectors_path, VECTOR_SIZE), VECTOR_SIZE
    )
    matrix = vocabulary.align_embeddings(materialize(vocab), vectors, VECTOR_SIZE)
    return matrix.withColumn("token_id", col("token_id").cast("int"))
