"""Nearest neighbor search over stored vectors."""

from pyspark.sql import DataFrame, SparkSession

from loomstat.functions.arrays import has_length, zero_non_finite
from loomstat.operators.joins import join_lookup
from loomstat.operators.search.neighbors import nearest_neighbors
from loomstat.plans.images.glyphs import read_images_with_features
from loomstat.sources.files import read_table

EMBEDDING_SIZE = 64


def find_similar_vectors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each embedding's exact ``k`` nearest neighbors by cosine similarity, with their labels."""
    embeddings = read_table(spark, data_dir, "embeddings")
    valid_df = embeddings.filter(has_length("embedding", EMBEDDING_SIZE))
    hits = nearest_neighbors(
        valid_df.select("vec_id", zero_non_finite("embedding")).toDF("id", "vector"),
        k,
        "cosine",
    )
    labels = embeddings.select("vec_id", "label").toDF("neighbor_id", "neighbor_label")
    labeled_hits = join_lookup(
        hits.toDF("vec_id", "rank", "neighbor_id", "similarity"),
        labels,
        ["neighbor_id"],
    )
    return labeled_hits.select(
        "vec_id", "rank", "neighbor_id", "neighbor_label", "similarity"
    )


def find_approximate_neighbors(
    spark: SparkSession, data_dir: str, k: int = 5, recall: float = 0.95
) -> DataFrame:
    """Return the approximate nearest neighbors of each image's feature vector at the target ``recall``."""
    points = (
        read_images_with_features(spark, data_dir)
        .select("image_id", "features")
        .toDF("id", "vector")
    )
    hits = nearest_neighbors(points, k, decimals=None, recall=recall)
    return hits.toDF("image_id", "rank", "neighbor_id", "distance")
