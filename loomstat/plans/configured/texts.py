"""Annotate any text column, as described in a configuration file::

path: /lake/catalog
file_type: parquet
id_column: content_id
text_column: description
lexicon: /lake/lexicon.parquet
analyses: [summary, sentiment, entities, topics]
n_topics: 5
output_dir: /annotated/catalog-2024-04-01
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, collect_set, sort_array

from loomstat.errors import named_step
from loomstat.functions.arrays import argmax
from loomstat.functions.columns import column
from loomstat.functions.numbers import zero_if_null
from loomstat.functions.text import index_terms, lead_summary, tokenize
from loomstat.operators.models.topics import fit_topic_model
from loomstat.operators.text.lexicon import extract_entities, sentiment, stop_words
from loomstat.operators.text.tfidf import fit_terms, summed_weights, tfidf
from loomstat.parallel import run_concurrently, spread
from loomstat.sources.files import scan_parquet
from loomstat.sources.settings import Source, read_settings, validate_choices
from loomstat.sources.sinks import save_reports, sink_parquet
from loomstat.workspace import materialize


@dataclass(frozen=True, kw_only=True)
class TextConfig(Source):
    """Configuration for ``annotate_texts``."""

    id_column: str
    text_column: str
    lexicon: str
    output_dir: str
    analyses: Sequence[str] = ("summary", "sentiment", "entities", "topics")
    n_topics: int = 5


def annotate_texts(spark: SparkSession, config_path: str) -> DataFrame:
    """Write each text's configured annotations (summary, polarity, entities, topics) to the ``annotated`` table.

    Also saves reports of the mean polarity, each vocabulary term's total TF-IDF weight and each topic's top ten terms.
    """
    config = read_settings(spark, config_path, TextConfig)
    annotators = {
        "summary": _summary,
        "sentiment": _score_sentiment,
        "entities": _annotate_entities,
        "topics": _assign_topics,
    }
    validate_choices(config.analyses, annotators, "analyses")
    columns = [config.id_column, config.text_column]
    texts = materialize(
        spread(
            config.load(spark, columns).select(*map(column, columns)).toDF("id", "text")
        )
    )
    lexicon = scan_parquet(spark, config.lexicon)

    def run_annotator(name: str) -> DataFrame:
        with named_step(name):
            return annotators[name](texts, lexicon, config)

    annotation_dfs = run_concurrently(
        spark, [partial(run_annotator, name) for name in config.analyses]
    )
    annotated_df = reduce(
        lambda left, right: left.join(right, "id"), annotation_dfs, texts.select("id")
    )
    return sink_parquet(
        annotated_df.withColumnRenamed("id", config.id_column),
        f"{config.output_dir}/annotated",
    )


def _summary(texts: DataFrame, lexicon: DataFrame, config: TextConfig) -> DataFrame:
    return texts.select("id", lead_summary("text").alias("summary"))


def _score_sentiment(
    texts: DataFrame, lexicon: DataFrame, config: TextConfig
) -> DataFrame:
    scores_df = materialize(
        sentiment(texts, ["id"], tokenize("text"), lexicon).select("id", "polarity")
    )
    save_reports(
        config.output_dir,
        mean_polarity=scores_df.agg(avg("polarity").alias("mean_polarity")),
    )
    return scores_df


def _annotate_entities(
    texts: DataFrame, lexicon: DataFrame, config: TextConfig
) -> DataFrame:
    mentions_df = texts.select("id").join(
        extract_entities(texts, ["id"], tokenize("text"), lexicon), "id", "left"
    )
    return mentions_df.groupBy("id").agg(
        sort_array(collect_set("entity")).alias("entities")
    )


def _assign_topics(
    texts: DataFrame, lexicon: DataFrame, config: TextConfig
) -> DataFrame:
    terms = index_terms("text")
    vocabulary = fit_terms(texts, terms, stop_words=stop_words(lexicon))
    weights_df = materialize(tfidf(texts, ["id"], terms, vocabulary))
    model = fit_topic_model(
        texts, ["id"], terms, vocabulary, config.n_topics, use_idf=True
    )
    save_reports(
        config.output_dir,
        topics=model.leading_terms(),
        term_weights=summed_weights(weights_df, vocabulary),
    )
    joined_df = texts.join(weights_df.groupBy("id").count(), "id", "left").join(
        model.shares(), "id", "left"
    )
    return joined_df.select(
        "id",
        zero_if_null("count").cast("int").alias("n_terms"),
        argmax("topic_shares", 0).alias("topic"),
        "topic_shares",
    )
