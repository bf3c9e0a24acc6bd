"""Item co-occurrence, similarity and association rules from user likes and interactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, col, count, desc, explode

from loomstat.functions.numbers import round_for_ranking
from loomstat.operators.joins import join_lookup
from loomstat.operators.recommend.affinity import (
    cooccurrence_counts,
    mine_association_rules,
    pivot_preferences,
    build_rated_pairs,
)
from loomstat.operators.recommend.embeddings import factorize
from loomstat.operators.search.neighbors import nearest_neighbors
from loomstat.parallel import run_concurrently
from loomstat.sizing import create_literal_df
from loomstat.sources.files import read_table
from loomstat.sources.sinks import save_reports
from loomstat.workspace import materialize


def compute_item_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who like both items in each item pair."""
    return cooccurrence_counts(_read_likes(spark, data_dir))


def train_item_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Factorize co-occurrences into 50-dimensional item embeddings and report the squared error per iteration.

    Item pairs are only needed for ``n_partners`` and the initial loss; embeddings are trained directly on the likes.
    """
    likes = materialize(_read_likes(spark, data_dir))

    def compute_item_stats() -> DataFrame:
        pair_items = cooccurrence_counts(likes).withColumn(
            "content_id", explode(array("item_a", "item_b"))
        )
        sum_of_squares = F.sum(F.pow("n_users", 2)).alias("squares")
        return materialize(
            pair_items.groupBy("content_id").agg(
                count("*").alias("n_partners"), sum_of_squares
            )
        )

    embeddings, item_stats = run_concurrently(
        spark, [lambda: factorize(likes), compute_item_stats]
    )
    history = create_literal_df(
        spark,
        enumerate(embeddings.explained, start=1),
        "iteration int, explained double",
    )
    loss = item_stats.agg(F.sum("squares")).scalar() - col("explained")
    save_reports(output_dir, losses=history.select("iteration", loss.alias("loss")))
    return item_stats.drop("squares").join(embeddings.vectors, "content_id")


def find_similar_items_from_ratings(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return each item's ``k`` nearest neighbors, with titles, by cosine similarity of embeddings trained on likes."""
    points = factorize(_read_likes(spark, data_dir)).vectors.withColumnRenamed(
        "content_id", "id"
    )
    titles = read_table(spark, data_dir, "content_catalog").select(
        col("content_id").alias("neighbor_id"), "title"
    )
    return join_lookup(
        nearest_neighbors(points, k, "cosine"), titles, ["neighbor_id"], "left"
    ).select(
        col("id").alias("content_id"),
        "rank",
        col("neighbor_id").alias("similar_id"),
        "title",
        round_for_ranking("score").alias("similarity"),
    )


def build_preference_matrix(
    spark: SparkSession, data_dir: str, width: int = 10, output_dir: str | None = None
) -> DataFrame:
    """Build a binary matrix of users with ratings by most liked items, and report the column-to-item mapping."""
    ratings = materialize(
        build_rated_pairs(read_table(spark, data_dir, "interactions"))
    )
    top_items = (
        ratings.filter("liked")
        .groupBy("content_id")
        .count()
        .orderBy(desc("count"), "content_id")
        .take(width)
    )
    mapping_rows = [
        (f"item_{rank}", *item) for rank, item in enumerate(top_items, start=1)
    ]
    column_mapping = create_literal_df(
        spark, mapping_rows, "column_name string, content_id bigint, n_users bigint"
    )
    save_reports(output_dir, columns=column_mapping)
    return pivot_preferences(ratings, [item["content_id"] for item in top_items], width)


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine item association rules from user interactions, with support, confidence and lift."""
    rules = mine_association_rules(
        read_table(spark, data_dir, "interactions"), "user_id", "content_id"
    )
    return rules.withColumns(
        {
            side: array_join(col(side).cast("array<string>"), ",")
            for side in ("antecedent", "consequent")
        }
    )


def _read_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_rated_pairs(read_table(spark, data_dir, "interactions")).filter(
        "liked"
    )
