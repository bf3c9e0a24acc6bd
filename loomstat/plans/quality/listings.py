"""Scraped product listings: typed ingestion and drift detection between crawls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loomstat.functions.columns import get_columns_by_kind
from loomstat.operators.cleaning import coerce_types, normalize_strings
from loomstat.operators.drift import table_drift
from loomstat.operators.profiling import top_values
from loomstat.sources.files import load_dataset, read_table
from loomstat.sources.sinks import sink_parquet

TEXT_COLUMNS = ("product_name", "main_category", "sub_category", "image_url", "seller")
NUMBER_TYPES = {
    "ratings": "double",
    "no_of_ratings": "bigint",
    "discount_price": "double",
    "actual_price": "double",
}
COLUMN_TYPES = {
    "listing_id": "bigint",
    "crawl": "int",
    **dict.fromkeys(TEXT_COLUMNS, "string"),
    **NUMBER_TYPES,
    "listed_on": "date",
}
MAX_TEXT_LENGTH = 200


def load_listings(
    spark: SparkSession,
    path: str,
    table_path: str,
    file_type: str = "csv",
    multiline: bool = True,
) -> DataFrame:
    """Load scraped listings into a typed Parquet table at ``table_path``.

    Scrapers emit every field as a string. Unparseable values become null and their rows are kept.
    """
    options = (
        {"all_strings": True, "multiline": multiline}
        if file_type in ("csv", "tsv")
        else {}
    )
    raw = load_dataset(spark, path, file_type, required=list(COLUMN_TYPES), **options)
    typed = coerce_types(
        raw.select(*(col(name).cast("string") for name in COLUMN_TYPES)), COLUMN_TYPES
    )
    return sink_parquet(
        normalize_strings(typed, TEXT_COLUMNS, trim=False, max_length=MAX_TEXT_LENGTH),
        table_path,
    )


def dataset_drift_report(
    spark: SparkSession, data_dir: str, old_crawl: int = 1, new_crawl: int = 2
) -> DataFrame:
    """Measure per-column drift between two crawls to detect changes in the source site or the scraper."""
    listings = coerce_types(
        read_table(spark, data_dir, "product_listings"),
        dict.fromkeys(NUMBER_TYPES, "double"),
    )
    baseline, current = (
        listings.filter(col("crawl") == crawl).drop("listing_id", "crawl")
        for crawl in (old_crawl, new_crawl)
    )
    return table_drift(baseline, current)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent values in each text column of the listings to help spot placeholder values."""
    listings = read_table(spark, data_dir, "product_listings")
    return top_values(listings, get_columns_by_kind(listings, "text"))
