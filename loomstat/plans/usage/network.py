"""Graph analysis of the network of users who follow each other's shared links."""

from pyspark.sql import DataFrame, SparkSession

from loomstat.operators import graph
from loomstat.sources.files import read_table


def summarize_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, mean degree, triangle count and clustering of the sharing network."""
    return graph.graph_summary(_read_sharing_edges(spark, data_dir))


def compute_user_clustering_coefficients(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute each user's local clustering coefficient. Hubs whose neighbors are rarely connected score near 0."""
    nodes = graph.clustering_coefficients(_read_sharing_edges(spark, data_dir))
    return nodes.withColumnRenamed("node", "user_id").drop("has_loop")


def find_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's connected component in the sharing network."""
    return graph.connected_components(
        _read_sharing_edges(spark, data_dir)
    ).withColumnRenamed("node", "user_id")


def _read_sharing_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.undirected_edges(
        read_table(spark, data_dir, "interactions"), "user_id", "shared_by"
    )
