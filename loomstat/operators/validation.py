"""Row-level validation against ordered rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, when

from loomstat.functions.text import collect_sorted_list
from loomstat.operators.ordering import top_k_per_group


def validate_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add a ``reason`` column naming the first rule that evaluates to false or null. It is null if all rules pass."""
    failures = (
        when(~condition.eqNullSafe(True), name) for name, condition in rules.items()
    )
    return df.withColumn("reason", coalesce(*failures))


def first_errors(
    validated_df: DataFrame, group_col: str, position_col: str, k: int = 10
) -> DataFrame:
    """For each group with errors, collect the first ``k`` into a ``first_errors`` array, formatted like '17:rsid'."""
    errors_df = validated_df.filter(col("reason").isNotNull()).select(
        group_col, position_col, "reason"
    )
    error_label = concat_ws(":", position_col, "reason")
    first_errors_df = top_k_per_group(errors_df, [group_col], [position_col], k)
    return first_errors_df.groupBy(group_col).agg(
        collect_sorted_list(error_label, "rank").alias("first_errors")
    )
