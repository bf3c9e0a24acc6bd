"""User activity, A/B test and latency analysis."""

from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, when

from loomstat.functions.hashing import DEFAULT_SEED
from loomstat.functions.times import days_between
from loomstat.operators import experiments
from loomstat.operators.hooks import GroupFunction, apply_groups
from loomstat.operators.recommend.history import get_active_users
from loomstat.operators.sampling import sample_eligible_keys
from loomstat.operators.significance import t_test
from loomstat.operators.timeseries import (
    kaplan_meier,
    resample_daily,
    seasonal_decompose,
)
from loomstat.plans import DEFAULT_AS_OF
from loomstat.sources.files import read_table

BASKET_SCHEMA = "user_id bigint, n_rows bigint, basket array<bigint>"


def most_active_users(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return users who interacted with several items in the last 30 days, flagging the most active user."""
    return get_active_users(read_table(spark, data_dir, "interactions"), as_of)


def sample_eligible_users(
    spark: SparkSession, data_dir: str, n: int = 1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample users with enough interactions, for spot-checking their recommendations."""
    sampled_users = sample_eligible_keys(
        read_table(spark, data_dir, "interactions"), "user_id", n=n, seed=seed
    )
    return sampled_users.withColumnRenamed("n_rows", "n_interactions")


def build_basket(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield one user's row count and distinct items, ordered by first interaction."""
    table = pa.Table.from_batches(batches).sort_by(
        [("created_at", "ascending"), ("content_id", "ascending")]
    )
    basket = table["content_id"].unique().to_pylist()
    yield {
        "user_id": table["user_id"][0].as_py(),
        "n_rows": table["n_rows"].to_numpy().sum(),
        "basket": basket,
    }


def build_user_baskets(
    spark: SparkSession,
    data_dir: str,
    group_func: GroupFunction = build_basket,
    schema: str = BASKET_SCHEMA,
) -> DataFrame:
    """Apply ``group_func`` to each user's interactions. Custom functions receive all rows and columns.

    The default, ``build_basket``, only needs the first interaction with each item, so its input is pre-aggregated
    before the shuffle, with counts in ``n_rows``. This limits each group to one row per item, even for bots.
    """
    df = read_table(spark, data_dir, "interactions").dropna(
        subset=["user_id", "content_id"]
    )
    if group_func is build_basket:
        first_interaction = F.min("created_at").alias("created_at")
        df = df.groupBy("user_id", "content_id").agg(
            first_interaction, count("*").alias("n_rows")
        )
    return apply_groups(df, ["user_id"], group_func, schema)


def compute_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier curve of days to first favorite, censoring users without one at their last visit."""
    users = (
        read_table(spark, data_dir, "interactions")
        .dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            F.min("created_at").alias("start"),
            F.min(when(col("is_favorite"), col("created_at"))).alias("first_favorite"),
            F.max("created_at").alias("last_seen"),
        )
    )
    subjects = users.select(
        floor(days_between("start", coalesce("first_favorite", "last_seen"))).alias(
            "duration_days"
        ),
        col("first_favorite").isNotNull().alias("event"),
    )
    return kaplan_meier(subjects, "duration_days", "event")


def compute_ab_test_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's success rates from the stored log, to backfill or audit the streaming counters."""
    return experiments.ab_test_results(read_table(spark, data_dir, "interactions"))


def run_ab_latency_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a t-test comparing the mean latency of each experiment's two variants."""
    experiment_df = read_table(spark, data_dir, "interactions").filter(
        col("test_name").isNotNull()
    )
    return t_test(experiment_df, "test_variant", "latency_s", ["test_name"])


def decompose_daily_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose daily mean latency into trend, weekly seasonality and residual to help identify real slowdowns."""
    return seasonal_decompose(
        resample_daily(
            read_table(spark, data_dir, "interactions"), "created_at", "latency_s"
        )
    )
