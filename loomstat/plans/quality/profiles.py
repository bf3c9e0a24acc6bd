"""Data profiling, quality checks, feature preparation and synthetic test data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loomstat.functions.columns import get_columns_by_kind
from loomstat.functions.times import calendar_features
from loomstat.operators import profiling
from loomstat.operators.features import minmax_scale
from loomstat.operators.sampling import synthesize_table
from loomstat.parallel import spread
from loomstat.sources.files import read_table

CHECKED_TABLES = ("interactions", "content_catalog", "product_listings")


def data_dictionary(
    spark: SparkSession, data_dir: str, table: str = "interactions"
) -> DataFrame:
    """Build a data dictionary with each column's kind, missing values, distinct values, range and examples."""
    return profiling.data_dictionary(read_table(spark, data_dir, table))


def numeric_profile(
    spark: SparkSession, data_dir: str, table: str = "housing_blocks"
) -> DataFrame:
    """Compute dispersion, exact quartiles, shape and outlier counts for numeric columns, excluding the leading ID."""
    df = read_table(spark, data_dir, table)
    return profiling.describe_numeric(
        df, get_columns_by_kind(df, "number", exclude=df.columns[:1])
    )


def approximate_profile(
    spark: SparkSession, data_dir: str, table: str = "interactions"
) -> DataFrame:
    """Profile a large table's numeric columns in one pass, using approximate distinct counts and quartiles."""
    df = read_table(spark, data_dir, table)
    return profiling.approximate_profile(spread(df), get_columns_by_kind(df, "number"))


def column_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every column of the main tables for nulls and duplicates, and report each table's pass rate."""
    tables = {name: read_table(spark, data_dir, name) for name in CHECKED_TABLES}
    checks = (
        profiling.check_expectations(tables[name]).select(
            lit(name).alias("dataset"), "*"
        )
        for name in tables
    )
    return reduce(DataFrame.union, checks)


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract calendar features from events and min-max scale ``value`` to [0, 1]."""
    events = minmax_scale(read_table(spark, data_dir, "events"), ["value"])
    return events.select(
        "event_id", *calendar_features("ts"), col("value").alias("value_scaled")
    )


def synthetic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stand-in for the starred repositories that keeps their value ranges but no link between columns."""
    repos = read_table(spark, data_dir, "starred_repos")
    return synthesize_table(
        repos.select("stars", "forks", "created_at", "repo_language")
    )
