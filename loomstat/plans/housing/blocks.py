"""Schema and reader for the census blocks table."""

from pyspark.sql import DataFrame, SparkSession

from loomstat.sources.files import read_table

ID = "block_id"
AREA = "area_type"
INCOME = "median_income"
VALUE = "median_house_value"
NUMBERS = (
    "longitude",
    "latitude",
    "median_age",
    "total_rooms",
    "total_bedrooms",
    "population",
    "households",
    INCOME,
    VALUE,
)
SCHEMA = ", ".join(
    [f"{ID} bigint", *(f"{name} double" for name in NUMBERS), f"{AREA} string"]
)


def read_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``housing_blocks`` table from ``data_dir``."""
    return read_table(spark, data_dir, "housing_blocks")
