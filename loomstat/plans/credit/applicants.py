"""Schema and readers for the credit applicants table. ``response`` is 1 for a good risk and 0 for a bad one."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from loomstat.sources.files import load_dataset, read_table

ID, LABEL = "obs_id", "response"
CORE_NUMBERS = ("chk_acct", "sav_acct", "duration", "amount", "age", "own_res")
NUMBERS = (*CORE_NUMBERS, "radio_tv")
CATEGORIES = ("purpose", "employment")
FEATURES = (*NUMBERS, *CATEGORIES)

# Schema of the lender's CSV export, and renames for the headers that are not usable as column names.
EXPORT_SCHEMA = """
    `OBS#` bigint, chk_acct int, sav_acct int, duration int, amount int, age int, own_res int, `RADIO/TV` int,
    purpose string, employment string, bureau_score double, response int
"""
EXPORT_HEADERS = {"OBS#": "obs_id", "RADIO/TV": "radio_tv"}


def read_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the applicants that have a non-null label."""
    return read_table(spark, data_dir, "credit_applicants").filter(
        col(LABEL).isNotNull()
    )


def read_export(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read all applicants from a CSV export."""
    return load_dataset(
        spark, path, "csv", EXPORT_SCHEMA, multiline=multiline
    ).withColumnsRenamed(EXPORT_HEADERS)


def filter_valid_responses(applicants_df: DataFrame) -> DataFrame:
    """Keep only the applicants whose response is 0 or 1."""
    return applicants_df.filter(col(LABEL).isin(0, 1))


def is_good() -> Column:
    """Return a predicate for good credit risks, the positive class in all evaluation metrics."""
    return col(LABEL) == 1
