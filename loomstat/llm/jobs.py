"""Jobs that run the operators on the tables in a data directory, using production settings.

The input tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and ``benchmark``
(item_id, text). A ``.sql`` file named after a job contains the equivalent DuckDB query.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from loomstat.errors import InputError
from loomstat.functions.text import empty_if_null
from loomstat.llm.chat import ChatTemplate, reconstruct_messages
from loomstat.llm.decontamination import Decontaminator
from loomstat.llm.expressions import covered_length, extract_words
from loomstat.llm.fixity import audit_replicas
from loomstat.llm.jaccard import JaccardJoin
from loomstat.llm.language import UNDETERMINED, LanguageModel
from loomstat.llm.licenses import LicenseScanner
from loomstat.llm.mixing import SourceMix
from loomstat.llm.quality import QualityRules
from loomstat.llm.repeats import RepeatFinder
from loomstat.llm.tokens import count_tokens, load_piece_model
from loomstat.llm.warc import index_warc
from loomstat.operators.ordering import with_row_number
from loomstat.sources.files import read_table, scan_parquet

QUALITY_RULES = QualityRules(
    max_false_rejection=0.05, confidence=0.95, stratum_col="lang"
)
NEAR_DUPLICATE_JOIN = JaccardJoin(width=5, min_percent=80)
REPEAT_FINDER = RepeatFinder(min_bytes=200)
DECONTAMINATOR = Decontaminator(window_words=10)
SOURCE_MIX = SourceMix(total_factor=1.5, max_repeats=2)

SOURCE_WEIGHTS = (3, 1, 2)
TOKENIZER_FILE = "piece_bpe_32k.model"


def document_size() -> Column:
    """Return a document's word count, used as its size in the source mix."""
    return size(extract_words("text"))


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the distinct sources, sorted by code point with nulls last."""
    ranked = with_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight_index = ((col("position") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    return ranked.select(
        "source", lit(list(SOURCE_WEIGHTS))[weight_index].alias("weight")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and its number of similar documents."""
    return NEAR_DUPLICATE_JOIN.components(
        read_table(spark, data_dir, "documents")
    ).drop("text_hash")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document for a mix 1.5 times the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    mix_plan = SOURCE_MIX.plan(docs, document_size(), assign_source_weights(docs))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules calibrated for its language."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return QUALITY_RULES.judge(docs, labels).select(
        "doc_id", *metric_cols, "base_failed", "kept", "broken_rules", "calibration"
    )


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None, limit: int = 4096
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a context length of ``limit`` tokens.

    If ``model_path`` is omitted, the default model is loaded from the directory given by TOKENIZER_DIR.
    """
    if model_path is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError("give the path of a SentencePiece model, or set TOKENIZER_DIR")
    model = load_piece_model(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    counts = count_tokens(read_table(spark, data_dir, "documents"), model)
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, their restrictiveness category and the ids of matching sentences."""
    scanned = LicenseScanner().scan(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "license_category", "sentence_ids")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the corpus. ``rejected`` flags low-margin results."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    return (
        LanguageModel.fit(docs.filter("NOT held_out"))
        .identify(docs)
        .select(
            "doc_id",
            "held_out",
            col("best_language").alias("lang_pred"),
            col("margin").alias("score"),
            (col("language") == UNDETERMINED).alias("rejected"),
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document is in passages duplicated within the corpus, and hash the remaining bytes."""
    return REPEAT_FINDER.mark(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        octet_length(empty_if_null("text")).cast("bigint").alias("n_bytes"),
        covered_length(col("repeats")).alias("n_removed"),
        size("repeats").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and hash the ids of the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return DECONTAMINATOR.report(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def format_chat_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Render transcripts and loss masks from a Parquet log of chat events."""
    return ChatTemplate().render(reconstruct_messages(scan_parquet(spark, log_path)))


def index_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Index a folder of WARC files. Save the result for use in later audits."""
    return index_warc(spark, folder)


def audit_archive(spark: SparkSession, index_path: str, folders: str) -> DataFrame:
    """Return the records of a saved index that are damaged in any of the comma-separated replica folders."""
    replicas = {folder: folder for folder in folders.split(",")}
    return audit_replicas(scan_parquet(spark, index_path), replicas).filter(
        size("damaged_in") > 0
    )
