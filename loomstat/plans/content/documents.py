"""Build web page digests and prepare long documents for search and summarisation."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loomstat.functions.columns import prevent_inlining
from loomstat.functions.markup import html_paragraph_text
from loomstat.functions.text import index_terms, lead_summary, render_template
from loomstat.operators.hooks import Model
from loomstat.operators.text.answering import (
    TextStep,
    ask_about_key_terms,
    synthesize_texts,
)
from loomstat.operators.text.extraction import split_into_chunks
from loomstat.operators.text.tfidf import fit_terms, tfidf
from loomstat.parallel import spread
from loomstat.sources.files import read_table
from loomstat.workspace import materialize, new_folder

DIGEST_ENTRY = "URL: {url}\nSummary: {summary}\n"


def page_summary_digest(
    spark: SparkSession,
    data_dir: str,
    summarize: TextStep = lead_summary,
    output_dir: str | None = None,
) -> DataFrame:
    """Summarise each stored page that has paragraph text, and write a text digest of URLs and summaries."""
    pages_df = spread(read_table(spark, data_dir, "pages"))
    content_df = pages_df.select(
        "page_id", "url", prevent_inlining(html_paragraph_text("html")).alias("content")
    )
    summaries_df = materialize(
        content_df.filter(col("content") != "").withColumn(
            "summary", summarize(col("content"))
        )
    )
    summaries_df.select(render_template(DIGEST_ENTRY)).write.text(
        output_dir or new_folder(spark, "page-digest")
    )
    return summaries_df


def chunk_documents(
    spark: SparkSession, data_dir: str, chunk_size: int = 500
) -> DataFrame:
    """Split each document into consecutive chunks sized for a search index or model input."""
    return split_into_chunks(
        spread(read_table(spark, data_dir, "documents")), ["doc_id"], "text", chunk_size
    )


def document_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's L2-normalised TF-IDF vector over the 1,000 most frequent terms in the corpus."""
    documents_df = read_table(spark, data_dir, "documents")
    terms = index_terms("text")
    return tfidf(documents_df, ["doc_id"], terms, fit_terms(documents_df, terms))


def research_synthesis(
    spark: SparkSession,
    data_dir: str,
    summarize: TextStep = lead_summary,
    generate_questions: TextStep = ask_about_key_terms,
    load_model: Callable[[], Model] | None = None,
) -> DataFrame:
    """Summarise each document, generate questions from the summary, answer them from the text and combine the results.

    Each of the three steps can use a caller-supplied language model; the defaults are purely extractive.
    """
    return synthesize_texts(
        read_table(spark, data_dir, "documents"),
        "doc_id",
        "text",
        summarize,
        generate_questions,
        load_model,
    )
