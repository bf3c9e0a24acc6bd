"""Context-based question answering, and a pipeline that summarises texts, generates questions and answers them."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_position,
    array_sort,
    col,
    concat_ws,
    contains,
    count,
    format_string,
    length,
    lit,
    nullif,
    posexplode_outer,
    size,
    transform,
    try_element_at,
    when,
    zip_with,
)

from loomstat.functions.columns import prevent_inlining
from loomstat.functions.text import (
    index_terms,
    lead_summary,
    render_template,
    collect_sorted_list,
    split_sentences,
)
from loomstat.operators.hooks import Model, batch_inference
from loomstat.operators.text.extraction import extract_questions
from loomstat.parallel import spread

PROMPT = "Answer the question from the context alone.\n\nContext:\n{context}\n\nQuestion: {question}\nAnswer:"

TextStep = Callable[[Column], Column]


def answer_questions(
    df: DataFrame,
    keys: Sequence[str],
    load_model: Callable[[], Model] | None = None,
    known: str | None = None,
) -> DataFrame:
    """Answer each row's ``questions`` from its ``context``, returning ``index``, ``question`` and ``answer``.

    With ``load_model``, prompts are sent to a language model in batches and failures are recorded in ``error``.
    Otherwise the answer is extractive: the first sentence with the highest term overlap with the question, or null
    if none overlaps. Sentences contained in the ``known`` column are used only if no other sentence overlaps. Rows
    without questions are retained with nulls.
    """
    exploded_questions = posexplode_outer("questions").alias("index", "question")
    if load_model is not None:
        prompt = when(
            col("question").isNotNull() & (col("context") != ""),
            render_template(PROMPT),
        )
        prompts = (
            df.select(*keys, "context", exploded_questions)
            .withColumn("prompt", prompt)
            .drop("context")
        )
        return batch_inference(prompts, "prompt", load_model, "answer", "string")
    overlap_scores = transform(
        "terms", lambda terms: size(array_intersect(terms, "wanted"))
    )
    if known:
        overlap_scores = zip_with(
            overlap_scores,
            "sentences",
            lambda n, text: when(contains(known, text), n / (n + 1)).otherwise(n),
        )
    best_position = array_position("shared", nullif(array_max("shared"), lit(0))).cast(
        "int"
    )
    return (
        df.withColumn("sentences", split_sentences("context"))
        .withColumn("terms", prevent_inlining(transform("sentences", index_terms)))
        .select("*", exploded_questions)
        .withColumn("wanted", prevent_inlining(index_terms("question")))
        .withColumn("shared", prevent_inlining(overlap_scores))
        .select(
            *keys,
            "index",
            "question",
            try_element_at("sentences", best_position).alias("answer")
        )
        .withColumn("error", lit(None).cast("string"))
    )


def ask_about_key_terms(summary: Column, n: int = 3) -> Column:
    """Generate one question per line for the ``n`` longest terms in the summary, without using a model."""
    terms = array_distinct(index_terms(summary))
    longest_terms = F.slice(
        array_sort(terms, lambda left, right: length(right) - length(left)), 1, n
    )
    lines = transform(
        longest_terms, lambda term: format_string("Q: What about %s?", term)
    )
    return array_join(lines, "\n")


def synthesize_texts(
    df: DataFrame,
    id_column: str,
    text: str,
    summarize: TextStep = lead_summary,
    ask: TextStep = ask_about_key_terms,
    load_model: Callable[[], Model] | None = None,
) -> DataFrame:
    """Return each text's ``summary``, ``questions`` about the summary, ``answers`` from the full text, and a
    ``synthesis`` that combines them. ``ask`` must produce one question per line.
    """
    texts = spread(df, id_column).select(id_column, col(text).alias("context"))
    summarized = texts.withColumn("summary", summarize(col("context")))
    with_questions = summarized.withColumn(
        "questions", extract_questions(ask(col("summary")))
    )
    answers = answer_questions(
        with_questions, [id_column, "summary"], load_model, known="summary"
    )
    header = render_template("Summary: {summary}", missing="")
    qa_pair = render_template("Q{number}: {question}\nA{number}: {answer}", missing="")

    def collect_in_order(value: Column | str) -> Column:
        return F.slice(
            collect_sorted_list(value, "index"), 1, count("index").cast("int")
        )

    return (
        answers.withColumn("number", col("index") + 1)
        .groupBy(id_column, "summary")
        .agg(
            collect_in_order("question").alias("questions"),
            collect_in_order("answer").alias("answers"),
            count("error").cast("int").alias("n_errors"),
            concat_ws("\n\n", header, collect_in_order(qa_pair)).alias("synthesis"),
        )
    )
