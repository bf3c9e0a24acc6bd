"""Per-user aggregations of interaction history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    desc,
    max_by,
    struct,
)

from loomstat.functions.times import days_between, timestamp_ntz_literal
from loomstat.operators.joins import join_lookup, with_group_aggregates
from loomstat.operators.ordering import top_k_per_group
from loomstat.operators.recommend.catalog import MIN_INTERACTIONS
from loomstat.workspace import materialize

HISTORY_SIZE = 50


def count_interactions(interactions: DataFrame) -> DataFrame:
    """Return ``n_interactions`` and ``last_interaction`` for each user-item pair, ignoring null IDs."""
    grouped = interactions.dropna(subset=["user_id", "content_id"]).groupBy(
        "user_id", "content_id"
    )
    return grouped.agg(
        count("*").alias("n_interactions"),
        F.max("created_at").alias("last_interaction"),
    )


def get_most_used_items(
    interactions: DataFrame,
    catalog: DataFrame,
    min_interactions: int = MIN_INTERACTIONS,
    k: int = HISTORY_SIZE,
) -> DataFrame:
    """Return each user's ``k`` most used catalog items, with ``interaction_score`` = count / the user's max count."""
    frequent_pairs = count_interactions(interactions).filter(
        col("n_interactions") >= min_interactions
    )
    catalog_pairs = join_lookup(
        frequent_pairs, catalog.select("content_id"), ["content_id"]
    )
    top_items = top_k_per_group(
        catalog_pairs, ["user_id"], [desc("n_interactions"), "content_id"], k
    ).drop("rank")
    max_count = F.max("n_interactions").over(Window.partitionBy("user_id"))
    return top_items.withColumn("interaction_score", col("n_interactions") / max_count)


def get_active_users(
    interactions: DataFrame,
    as_of: datetime,
    lookback_days: int = 30,
    min_interactions: int = 10,
    min_items: int = 3,
) -> DataFrame:
    """Return users meeting the recent activity thresholds. ``is_top`` flags the most active; ties go to the latest."""
    recent = interactions.filter(
        col("user_id").isNotNull()
        & (col("created_at") >= timestamp_ntz_literal(as_of - timedelta(lookback_days)))
    )
    user_stats = recent.groupBy("user_id").agg(
        count("*").alias("n_interactions"),
        count_distinct("content_id").alias("n_items"),
        F.max("created_at").alias("last_activity"),
    )
    active_users = materialize(
        user_stats.filter(
            (col("n_interactions") >= min_interactions) & (col("n_items") >= min_items)
        )
    )
    top_user_id = max_by(
        "user_id", struct("n_interactions", "last_activity", bitwise_not("user_id"))
    )
    return with_group_aggregates(active_users, top=top_user_id).select(
        *active_users.columns, (col("user_id") == col("top")).alias("is_top")
    )


def recency_weighted_scores(
    interactions: DataFrame, as_of: datetime, half_life_days: float = 7
) -> DataFrame:
    """Compute ``recency_score`` per user-item pair: the exponentially decayed interaction count before ``as_of``."""
    past_interactions = interactions.dropna(subset=["user_id", "content_id"]).filter(
        col("created_at") < timestamp_ntz_literal(as_of)
    )
    decay_weight = F.pow(
        0.5, days_between("created_at", timestamp_ntz_literal(as_of)) / half_life_days
    )
    return past_interactions.groupBy("user_id", "content_id").agg(
        F.sum(decay_weight).alias("recency_score")
    )
