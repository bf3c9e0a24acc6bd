"""Streaming aggregations: experiment counters, request metrics, trending items and per-user history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, max_by, when

from loomstat.functions.numbers import finite_or_null, zero_if_null
from loomstat.functions.times import timestamp_ntz_literal
from loomstat.operators.experiments import extract_impressions, with_success_rates
from loomstat.operators.joins import join_lookup
from loomstat.operators.ordering import top_k_per_group
from loomstat.operators.recommend.catalog import MIN_INTERACTIONS
from loomstat.operators.recommend.history import count_interactions
from loomstat.sources.versions import KeyedTable
from loomstat.streaming.base import StreamJob
from loomstat.workspace import materialize

# The upper bounds of the cumulative latency buckets, in seconds.
LATENCY_BUCKETS = {
    "le_100ms": 0.1,
    "le_500ms": 0.5,
    "le_1s": 1.0,
    "le_2s": 2.0,
    "le_5s": 5.0,
}


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _indicator(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)


class ExperimentCounters(StreamJob):
    """Counts impressions and successes per test and variant, deduplicating redelivered interactions.

    Seen IDs are stored in a table sorted by ID. Each batch is checked only against its own ID range, so files
    covering earlier ranges are skipped.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = (
            "test_name string, variant string, impressions bigint, successes bigint"
        )
        self._counters = KeyedTable(
            spark,
            f"{path}/counters",
            schema,
            ["test_name", "variant"],
            _sum_columns("impressions", "successes"),
        )
        merge_exprs = [F.min("batch").alias("batch")]
        self._seen = KeyedTable(
            spark,
            f"{path}/seen",
            "interaction_id bigint, batch bigint",
            ["interaction_id"],
            merge_exprs,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return extract_impressions(stream)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Seen IDs are committed last, so retrying a failed batch identifies the same rows as new.
        if batch_id > self._seen.last_applied():
            deduped_df = materialize(batch_df.distinct())
            min_id, max_id = deduped_df.agg(
                F.min("interaction_id"), F.max("interaction_id")
            ).first()
            seen_df = self._seen.read().filter(
                col("interaction_id").between(min_id, max_id)
            )
            new_df = materialize(
                deduped_df.join(seen_df, "interaction_id", "left_anti")
            )
            self._counters.upsert(new_df, batch_id)
            self._seen.upsert(new_df.withColumn("batch", lit(batch_id)), batch_id)

    def read(self) -> DataFrame:
        return with_success_rates(self._counters.read())


class RequestMetrics(StreamJob):
    """Aggregates requests, errors and cumulative latency buckets over hourly tumbling windows of ``created_at``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        metrics = ["n_requests", "n_errors", "n_timed", "latency_sum", *LATENCY_BUCKETS]
        metrics_ddl = ", ".join(
            f"{name} {'double' if name == 'latency_sum' else 'bigint'}"
            for name in metrics
        )
        self._hours = KeyedTable(
            spark,
            f"{path}/hours",
            f"window_start timestamp_ntz, {metrics_ddl}",
            ["window_start"],
            _sum_columns(*metrics),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        latency = finite_or_null("latency_s")
        return stream.select(
            F.window("created_at", "1 hour")["start"].alias("window_start"),
            lit(1).alias("n_requests"),
            _indicator(col("is_error")).alias("n_errors"),
            _indicator(latency.isNotNull()).alias("n_timed"),
            zero_if_null(latency).alias("latency_sum"),
            *(
                _indicator(latency <= bound).alias(name)
                for name, bound in LATENCY_BUCKETS.items()
            ),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._hours.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._hours.read()


class TrendingItems(StreamJob):
    """Tracks the ``k`` most used items per sliding window. Each batch re-ranks only the affected range of windows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: str = "24 hours",
        slide: str = "6 hours",
        k: int = 10,
    ):
        super().__init__(spark, path)
        self._length = length
        self._slide = slide
        self._k = k
        self._counts = KeyedTable(
            spark,
            f"{path}/counts",
            "window_start timestamp_ntz, content_id bigint, n_interactions bigint",
            ["window_start", "content_id"],
            _sum_columns("n_interactions"),
        )
        self._ranking = KeyedTable(
            spark,
            f"{path}/ranking",
            "window_start timestamp_ntz, rank int, content_id bigint, n_interactions bigint, batch bigint",
            ["window_start", "rank"],
            [
                max_by(name, "batch").alias(name)
                for name in ("content_id", "n_interactions", "batch")
            ],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        window = F.window("created_at", self._length, self._slide)
        valid_df = stream.filter(col("content_id").isNotNull())
        return valid_df.select(
            window["start"].alias("window_start"),
            "content_id",
            lit(1).alias("n_interactions"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.upsert(batch_df, batch_id)
        min_start, max_start = (
            self._counts.written_by(batch_id)
            .agg(F.min("window_start"), F.max("window_start"))
            .first()
        )
        if min_start is None:
            return
        affected_df = self._counts.read().filter(
            col("window_start").between(
                timestamp_ntz_literal(min_start), timestamp_ntz_literal(max_start)
            )
        )
        ranked_df = top_k_per_group(
            affected_df,
            ["window_start"],
            [desc("n_interactions"), "content_id"],
            self._k,
        )
        self._ranking.upsert(ranked_df.withColumn("batch", lit(batch_id)), batch_id)

    def read(self) -> DataFrame:
        return self._ranking.read().drop("batch")


class UsageHistory(StreamJob):
    """Tracks the interaction count and last interaction time per user and item in the static ``catalog``."""

    def __init__(self, spark: SparkSession, path: str, catalog: DataFrame):
        super().__init__(spark, path)
        self._items = catalog.select("content_id")
        self._pairs = KeyedTable(
            spark,
            f"{path}/pairs",
            "user_id bigint, content_id bigint, n_interactions bigint, last_interaction timestamp_ntz",
            ["user_id", "content_id"],
            [
                *_sum_columns("n_interactions"),
                F.max("last_interaction").alias("last_interaction"),
            ],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._pairs.upsert(
            join_lookup(count_interactions(batch_df), self._items, ["content_id"]),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._pairs.read().withColumn(
            "is_familiar", col("n_interactions") >= MIN_INTERACTIONS
        )
