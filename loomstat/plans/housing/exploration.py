"""Exploratory analysis of census blocks: geospatial summaries, correlations, PCA, clustering and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loomstat.operators import distributions, significance
from loomstat.operators.features import to_points, to_standardized_points
from loomstat.operators.models.anomalies import isolation_forest, local_outlier_factors
from loomstat.operators.models.clustering import kmeans, pca
from loomstat.plans.housing.blocks import ID, NUMBERS, VALUE, read_blocks
from loomstat.sizing import create_literal_df
from loomstat.sources.sinks import save_reports

# Thresholds on |r| for flagging correlation graph edges and potentially redundant columns.
CORRELATION_FLAGS = {"is_edge": 0.5, "is_high": 0.8}


def geo_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blocks with valid coordinates and their distinct locations, and compute the bounding box."""
    return distributions.geo_summary(
        read_blocks(spark, data_dir), "longitude", "latitude"
    )


def geo_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mean house value and total population per 0.25-degree grid cell for a price map."""
    grid = distributions.geo_grid(
        read_blocks(spark, data_dir), "longitude", "latitude", VALUE, "population"
    )
    return grid.withColumnsRenamed(
        {"n_rows": "n_blocks", "total_weight": "total_population"}
    )


def correlation_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric columns, test their significance and flag the strong ones."""
    flags = {
        name: (F.abs("r") > threshold).eqNullSafe(True)
        for name, threshold in CORRELATION_FLAGS.items()
    }
    return significance.correlation_tests(
        read_blocks(spark, data_dir), NUMBERS
    ).withColumns(flags)


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each complete block's standardized features onto the first two principal components."""
    points = to_standardized_points(read_blocks(spark, data_dir), ID, NUMBERS)
    components = pca(points, len(NUMBERS))
    variance_ratios = [
        lit(ratio).cast("double").alias(f"ratio{index}")
        for index, ratio in enumerate(components.ratios, 1)
    ]
    return points.select(col("id").alias(ID), *components.scores(), *variance_ratios)


def kmeans_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster complete blocks with k-means (k=3) and report the centroids in standardized units."""
    clusters = kmeans(to_standardized_points(read_blocks(spark, data_dir), ID, NUMBERS))
    centroid_rows = [
        (cluster_id, *feature)
        for cluster_id, centroid in enumerate(clusters.centres)
        for feature in zip(NUMBERS, centroid)
    ]
    save_reports(
        output_dir,
        centres=create_literal_df(
            spark, centroid_rows, "cluster int, column_name string, centre double"
        ),
    )
    return clusters.members.withColumnRenamed("id", ID)


def isolation_forest_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the top 10% of complete blocks by isolation forest anomaly score."""
    return isolation_forest(
        to_points(read_blocks(spark, data_dir), ID, NUMBERS)
    ).withColumnRenamed("id", ID)


def local_outlier_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the top 10% of complete blocks by local outlier factor (LOF)."""
    return local_outlier_factors(
        to_points(read_blocks(spark, data_dir), ID, NUMBERS)
    ).withColumnRenamed("id", ID)
