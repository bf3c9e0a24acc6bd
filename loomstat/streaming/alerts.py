"""Alerts on consecutive failed requests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, max_by

from loomstat.errors import InputError
from loomstat.functions.numbers import zero_if_null
from loomstat.functions.times import timestamp_ntz_literal
from loomstat.operators.joins import join_lookup
from loomstat.operators.ordering import running_total, with_row_number
from loomstat.sizing import create_literal_df
from loomstat.sources.versions import KeyedTable, VersionedStore
from loomstat.streaming.base import StreamJob
from loomstat.workspace import materialize

STREAK_LENGTH = 5
REQUEST_COLUMNS = ("received_at", "interaction_id", "user_id", "is_error")

_STATE_SCHEMAS = {
    "undecided": "received_at timestamp_ntz, interaction_id bigint, user_id bigint, is_error boolean",
    "last_alerts": "user_id bigint, last_alert bigint",
    "progress": "newest timestamp_ntz",
}
_ALERT_SCHEMA = """
    interaction_id bigint, user_id bigint, alert_no bigint, streak_start timestamp_ntz, alert_at timestamp_ntz
"""


def detect_failure_streaks(
    requests: DataFrame, length: int = STREAK_LENGTH
) -> tuple[DataFrame, DataFrame]:
    """Return the alerts and the trailing failures of open streaks. ``requests`` must already be deduplicated.

    A user's cumulative success count identifies each run of failures, and every ``length`` failures in a run trigger
    an alert. Both counts are running totals, so even a skewed user such as a bot is spread across many tasks.
    """
    order_by = ["received_at", "interaction_id"]
    with_run_ids = running_total(
        requests, order_by, {"run": (~col("is_error")).cast("int")}, ["user_id"]
    )
    failures = with_row_number(
        with_run_ids.filter("is_error"), order_by, ["user_id", "run"]
    )
    is_remainder = (
        col("position") > col("position_total") - col("position_total") % length
    )
    streaks = (
        failures.filter(~is_remainder)
        .groupBy("user_id", "run", ceil(col("position") / length).alias("part"))
        .agg(
            max_by("interaction_id", "position").alias("interaction_id"),
            F.min("received_at").alias("streak_start"),
            F.max("received_at").alias("alert_at"),
        )
    )
    numbered_streaks = with_row_number(
        streaks, ["run", "part"], ["user_id"], "alert_no"
    )
    alerts = numbered_streaks.select(
        "interaction_id", "user_id", "alert_no", "streak_start", "alert_at"
    )
    pending_failures = failures.filter(is_remainder & (col("run") == col("run_total")))
    return alerts, pending_failures.select(*REQUEST_COLUMNS)


class FailureAlerts(StreamJob):
    """Emits an alert for every ``length`` consecutive failures per user, on a stream ordered by ``received_at``.

    State between batches holds each user's last alert number and the pending requests: failures in open streaks, and
    requests at the latest timestamp, for which ties and duplicates may still arrive. Call ``finish`` once the stream
    has ended. Requests older than that timestamp raise an error, because they could invalidate an emitted alert.
    """

    def __init__(self, spark: SparkSession, path: str, length: int = STREAK_LENGTH):
        super().__init__(spark, path)
        self._length = length
        self._states = VersionedStore(spark, f"{path}/state")
        merge_exprs = [
            F.min(name).alias(name) for name in ("alert_no", "streak_start", "alert_at")
        ]
        self._alerts = KeyedTable(
            spark,
            f"{path}/alerts",
            _ALERT_SCHEMA,
            ["interaction_id", "user_id"],
            merge_exprs,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(col("user_id").isNotNull()).select(*REQUEST_COLUMNS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batches use even versions, reserving odd ones for a finish() call between any two batches.
        version = 2 * batch_id
        if version <= self._last_step():
            return
        min_ts, max_ts = batch_df.agg(
            F.min("received_at"), F.max("received_at")
        ).first()
        if max_ts is None:
            return
        if (high_watermark := self._newest()) and min_ts < high_watermark:
            raise InputError(
                f"requests received at {min_ts} arrived after those of {high_watermark}"
            )
        requests = materialize(self._state("undecided").union(batch_df).distinct())
        is_latest = col("received_at") == timestamp_ntz_literal(max_ts)
        self._advance(
            requests.filter(~is_latest), requests.filter(is_latest), max_ts, version
        )

    def finish(self) -> None:
        """Flush the requests buffered at the latest timestamp."""
        pending = self._state("undecided")
        if (
            not pending.filter("is_error")
            .groupBy("user_id")
            .count()
            .filter(col("count") >= self._length)
            .isEmpty()
        ):
            self._advance(
                pending, pending.limit(0), self._newest(), self._last_step() + 1
            )

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _last_step(self) -> int:
        return max(self._states.complete(), default=-1)

    def _state(self, name: str) -> DataFrame:
        if self._last_step() < 0:
            return create_literal_df(self.spark, [], _STATE_SCHEMAS[name])
        return self.spark.read.schema(_STATE_SCHEMAS[name]).parquet(
            f"{self._states.latest()}/{name}"
        )

    def _newest(self) -> datetime | None:
        return (self._state("progress").first() or [None])[0]

    def _advance(
        self,
        ready_df: DataFrame,
        buffered_df: DataFrame,
        max_ts: datetime,
        version: int,
    ) -> None:
        """Upsert alerts and save state. State is committed last, so a failed attempt retries from the same state."""
        alerts, pending_failures = detect_failure_streaks(ready_df, self._length)
        last_alerts = self._state("last_alerts")
        state_dir = self._states.new_folder(version)
        joined_df = join_lookup(alerts, last_alerts, ["user_id"], "left")
        new_alerts = materialize(
            joined_df.withColumn(
                "alert_no", col("alert_no") + zero_if_null("last_alert")
            )
        )
        self._alerts.upsert(new_alerts, version)
        by_user = last_alerts.union(new_alerts.select("user_id", "alert_no")).groupBy(
            "user_id"
        )
        by_user.agg(F.max("last_alert").alias("last_alert")).write.parquet(
            f"{state_dir}/last_alerts"
        )
        pending_failures.union(buffered_df).write.parquet(f"{state_dir}/undecided")
        create_literal_df(
            self.spark, [(max_ts,)], _STATE_SCHEMAS["progress"]
        ).write.parquet(f"{state_dir}/progress")
        self._states.publish(state_dir)
