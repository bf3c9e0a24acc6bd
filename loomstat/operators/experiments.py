"""A/B test impression and success metrics from batch or streaming interactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from loomstat.operators.joins import with_group_aggregates
from loomstat.workspace import materialize


def extract_impressions(interactions: DataFrame) -> DataFrame:
    """Return ``variant``, ``impressions`` (1) and ``successes`` (0 or 1) per A/B test row, keeping duplicates."""
    return interactions.filter(col("test_name").isNotNull()).select(
        "interaction_id",
        "test_name",
        coalesce("test_variant", lit("unknown")).alias("variant"),
        lit(1).alias("impressions"),
        col("test_success").eqNullSafe(True).cast("int").alias("successes"),
    )


def with_success_rates(counts: DataFrame) -> DataFrame:
    """Add ``success_rate`` and the per-test total ``test_impressions`` to the counts per test and variant."""
    rates_df = counts.withColumn("success_rate", col("successes") / col("impressions"))
    return with_group_aggregates(
        rates_df, ["test_name"], test_impressions=F.sum("impressions")
    )


def ab_test_results(interactions: DataFrame) -> DataFrame:
    """Compute counts and success rates per test and variant, deduplicating redelivered interactions."""
    by_variant = (
        extract_impressions(interactions).distinct().groupBy("test_name", "variant")
    )
    return with_success_rates(
        materialize(
            by_variant.agg(
                *(F.sum(name).alias(name) for name in ("impressions", "successes"))
            )
        )
    )
