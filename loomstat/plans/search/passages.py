"""Passage retrieval and question answering over a document collection."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from loomstat.operators.hooks import Model
from loomstat.operators.search.terms import retrieve_passages
from loomstat.operators.text.answering import answer_questions
from loomstat.sources.files import read_table


def retrieve_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top five passages for each benchmark question and concatenate them as model context."""
    return _retrieve(spark, data_dir).select(
        "item_id", "sources", "context", "best_score"
    )


def generate_rag_answers(
    spark: SparkSession, data_dir: str, load_model: Callable[[], Model]
) -> DataFrame:
    """Answer each benchmark question from retrieved passages with the given language model, and list the sources."""
    return _generate_answers(spark, data_dir, load_model)


def supporting_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retrieved sentence with the highest term overlap for each benchmark question, with its sources."""
    return (
        _generate_answers(spark, data_dir, None)
        .drop("error")
        .withColumnRenamed("answer", "quote")
    )


def _generate_answers(
    spark: SparkSession, data_dir: str, load_model: Callable[[], Model] | None
) -> DataFrame:
    retrieved = _retrieve(spark, data_dir).withColumn("questions", array("text"))
    answers = answer_questions(retrieved, ["item_id", "sources"], load_model)
    return answers.select("item_id", "question", "answer", "sources", "error")


def _retrieve(spark: SparkSession, data_dir: str) -> DataFrame:
    questions, documents = (
        read_table(spark, data_dir, name) for name in ("benchmark", "documents")
    )
    return retrieve_passages(questions, "item_id", documents)
