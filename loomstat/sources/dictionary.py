"""Reader for XML word sense dictionaries, where each ``entry`` contains a ``word`` and its ``sense`` elements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    nullif,
    posexplode,
    transform,
)

from loomstat.functions.text import strip
from loomstat.sources.storage import require_path

ENTRY_SCHEMA = (
    "word string, sense array<struct<definition string, example array<string>>>"
)


def scan_xml_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per ``word`` and ``sense_no``, with the trimmed ``definition`` and non-empty ``examples``.

    A malformed file fails the job with an error that includes the file name.
    """
    require_path(spark, path)
    entries = spark.read.xml(
        path,
        rowTag="entry",
        schema=ENTRY_SCHEMA,
        ignoreSurroundingSpaces=False,
        mode="FAILFAST",
    )
    senses = entries.select("word", posexplode("sense").alias("index", "sense"))
    examples = F.filter(
        transform("sense.example", strip), lambda example: example != ""
    )
    return senses.select(
        "word",
        (col("index") + 1).alias("sense_no"),
        nullif(strip(col("sense.definition")), lit("")).alias("definition"),
        coalesce(examples, array()).alias("examples"),
    )
