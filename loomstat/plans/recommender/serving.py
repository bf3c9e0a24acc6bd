"""Recommendation lists for all users."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loomstat.functions.numbers import zero_if_null
from loomstat.operators.joins import join_lookup
from loomstat.operators.recommend.catalog import item_tags
from loomstat.operators.recommend.engagement import EngagementModel, NoTrainingDataError
from loomstat.operators.recommend.history import (
    get_most_used_items,
    recency_weighted_scores,
)
from loomstat.operators.recommend.ranking import (
    diversify,
    personalized_lists,
    get_popular_items,
    recommend,
)
from loomstat.plans import DEFAULT_AS_OF
from loomstat.plans.recommender.training import read_item_texts, train_on_log
from loomstat.sizing import create_literal_df
from loomstat.sources.files import read_table
from loomstat.sources.sinks import sink_parquet
from loomstat.workspace import materialize, new_folder

log = logging.getLogger(__name__)


def recommend_all_users(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write ten recommendations per user, falling back from personalized to cold-start to popular items.

    Uses the model saved in ``model_dir``, training a new one only if none is available.
    """
    model_dir = model_dir or new_folder(spark, "engagement-model")
    texts = read_item_texts(spark, data_dir)
    try:
        scores = (
            EngagementModel.load(spark, model_dir)
            or train_on_log(texts, data_dir, model_dir)[0]
        ).score(texts)
    except NoTrainingDataError as error:
        log.warning("recommending popular items only: %s", error)
        scores = create_literal_df(spark, [], "content_id bigint, score double")
    interactions = read_table(spark, data_dir, "interactions")
    history = get_most_used_items(
        interactions, read_table(spark, data_dir, "content_catalog")
    )
    recommendations = recommend(interactions, scores, history)
    return sink_parquet(
        recommendations, output_dir or new_folder(spark, "recommendations")
    )


def build_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most used items with counts, last interaction time, title, tags and a score in [0, 1]."""
    catalog = read_table(spark, data_dir, "content_catalog").select(
        "content_id", "title"
    )
    top_items = materialize(
        get_most_used_items(read_table(spark, data_dir, "interactions"), catalog)
    )
    item_ids = top_items.select("content_id").distinct()
    taggings = read_table(spark, data_dir, "taggings").join(
        item_ids.toDF("taggable_id"), "taggable_id", "left_semi"
    )
    item_metadata = catalog.join(
        item_tags(taggings, distinct=False), "content_id", "left"
    )
    history = join_lookup(top_items, item_metadata, ["content_id"])
    return history.select(
        "user_id",
        "content_id",
        "n_interactions",
        "last_interaction",
        "title",
        "tags",
        "interaction_score",
    )


def recommend_personalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by like rate for each user with history, once boosting their most used items and once without them."""
    catalog = read_table(spark, data_dir, "content_catalog")
    like_rate = (zero_if_null("like_count") / col("total_interactions")).alias("score")
    scores = catalog.filter(col("total_interactions") > 0).select(
        "content_id", like_rate
    )
    return personalized_lists(
        scores,
        get_most_used_items(read_table(spark, data_dir, "interactions"), catalog),
    )


def recommend_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most favorited items, used as fallback recommendations."""
    return get_popular_items(read_table(spark, data_dir, "interactions"))


def recommend_recent_diverse(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rank the items in each user's history by recency score, penalizing repeated categories for diversity."""
    recency_scores = recency_weighted_scores(
        read_table(spark, data_dir, "interactions"), as_of
    )
    categories = read_table(spark, data_dir, "content_catalog").select(
        "content_id", "category"
    )
    ranked = diversify(
        join_lookup(recency_scores, categories, ["content_id"]), "recency_score"
    )
    return ranked.select(
        "user_id", "rank", "content_id", "category", "recency_score", "score"
    )
