"""Read and validate the table of 28 x 28 glyph images, each with a precomputed 32-dimensional embedding."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains

from loomstat.functions.arrays import has_length, zero_non_finite
from loomstat.sources.files import read_table

ID, LABEL = "image_id", "class_label"
N_CLASSES, N_FEATURES, N_PIXELS = 10, 32, 28 * 28
WHITE = 255


def read_images_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read images whose ``features`` vector has the expected length, replacing non-finite values with 0."""
    images = read_table(spark, data_dir, "glyph_images").filter(
        has_length("features", N_FEATURES)
    )
    return images.select(
        ID, "is_test", LABEL, zero_non_finite("features").alias("features")
    )


def has_all_pixels() -> Column:
    """Check that ``pixels`` has the expected length and contains no nulls."""
    # Fast null check: searching for a value outside the 16-bit pixel range returns null if and only if a pixel is null.
    return (
        has_length("pixels", N_PIXELS) & array_contains("pixels", 1 << 16).isNotNull()
    )
