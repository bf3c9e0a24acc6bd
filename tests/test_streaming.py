"""Tests for streaming jobs across micro-batches, restarts and replays."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from loomstat.plans.usage.activity import compute_ab_test_results
from loomstat.plans.usage.live import refresh_live_table
from loomstat.streaming.alerts import FailureAlerts, detect_failure_streaks
from loomstat.streaming.base import INTERACTION_SCHEMA, read_interaction_stream
from loomstat.streaming.counters import (
    ExperimentCounters,
    RequestMetrics,
    TrendingItems,
    UsageHistory,
)
from tests.support import collect_sorted_rows, table


def at(hours):
    return datetime(2024, 3, 10) + timedelta(hours=hours)


def make_request(interaction_id, hours=0, **overrides):
    return {
        "interaction_id": interaction_id,
        "user_id": 1,
        "created_at": at(hours),
        "received_at": at(hours),
        "is_error": False,
    } | overrides


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends requests and runs a job. ``crash`` forces a restart after the batch is written."""

    def append_and_run(job, requests, crash=False):
        columns = StructType.fromDDL(INTERACTION_SCHEMA).names
        table(
            INTERACTION_SCHEMA, *(tuple(map(row.get, columns)) for row in requests)
        ).write.mode("append").parquet(f"{tmp_path}/inbox")
        stream_df = read_interaction_stream(spark, f"{tmp_path}/inbox")
        original_apply = job.apply
        if crash:
            job.apply = lambda batch_df, batch_id: (
                original_apply(batch_df, batch_id),
                1 / 0,
            )
            with pytest.raises(StreamingQueryException):
                job.catch_up(stream_df)
            job.apply = original_apply
        job.catch_up(stream_df)

    return append_and_run


def test_experiment_counters_deduplicate_interactions(spark, tmp_path, deliver):
    job = ExperimentCounters(spark, f"{tmp_path}/job")
    duplicate = make_request(1, test_name="t", test_variant="a", test_success=True)
    deliver(
        job,
        [duplicate, duplicate, make_request(2, test_name="t"), make_request(3)],
        crash=True,
    )
    deliver(job, [duplicate, make_request(4, -30, test_name="t", test_variant="a")])
    assert collect_sorted_rows(job.read()) == [
        ("t", "a", 2, 1, 0.5, 3),
        ("t", "unknown", 1, 0, 0, 3),
    ]


def test_incremental_refreshes_match_batch_result(spark, small_dir, tmp_path):
    for split_df in spark.read.parquet(f"{small_dir}/interactions.parquet").randomSplit(
        [1.0, 1.0], seed=1
    ):
        split_df.write.mode("append").parquet(f"{tmp_path}/inbox")
        counters_df = refresh_live_table(
            spark, "experiments", f"{tmp_path}/inbox", str(tmp_path)
        )
    assert collect_sorted_rows(counters_df) == collect_sorted_rows(
        compute_ab_test_results(spark, small_dir)
    )


def test_late_requests_update_their_hourly_window(spark, tmp_path, deliver, as_if_huge):
    job = RequestMetrics(spark, f"{tmp_path}/job")
    deliver(
        job,
        [
            make_request(1, 2.5, latency_s=0.1),
            make_request(2, 900, latency_s=float("nan")),
        ],
        crash=True,
    )
    deliver(job, [make_request(3, 2, latency_s=2.0, is_error=True)])
    assert collect_sorted_rows(job.read()) == [
        (at(2), 2, 1, 2, 2.1, 1, 1, 1, 2, 2),
        (at(900), 1, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_late_requests_rerank_only_affected_windows(spark, tmp_path, deliver):
    job = TrendingItems(spark, f"{tmp_path}/job", "12 hours", "6 hours", k=1)
    deliver(
        job,
        [
            make_request(1, 0, content_id=7),
            make_request(2, 0, content_id=8),
            make_request(3, 500),
        ],
        crash=True,
    )
    deliver(job, [make_request(4, 6, content_id=8)])
    assert collect_sorted_rows(job.read()) == [
        (at(-6), 1, 7, 1),
        (at(0), 1, 8, 2),
        (at(6), 1, 8, 1),
    ]


def test_late_requests_preserve_latest_usage_timestamp(spark, tmp_path, deliver):
    job = UsageHistory(spark, f"{tmp_path}/job", table("content_id bigint", 7))
    deliver(
        job,
        [make_request(1, 9, content_id=7)] * 4
        + [make_request(2, content_id=8), make_request(3, content_id=7, user_id=None)],
        crash=True,
    )
    deliver(
        job,
        [make_request(4, 1, content_id=7), make_request(5, 1, content_id=7, user_id=2)],
    )
    assert collect_sorted_rows(job.read()) == [
        (1, 7, 5, at(9), True),
        (2, 7, 1, at(1), False),
    ]


def test_failure_streaks_match_reference_implementation(either_size):
    rng = random.Random(0)
    rows = [
        (at(i // 3), i, rng.choice([1, 1, 1, 2]), rng.random() < 0.8)
        for i in range(400)
    ]
    expected, streaks = [], {1: [], 2: []}
    for row in rows:
        received_at, interaction_id, user_id, is_error = row
        streaks[user_id] = [*streaks[user_id], row] if is_error else []
        if len(streaks[user_id]) == 5:
            expected.append(
                (
                    interaction_id,
                    user_id,
                    1 + sum(alert[1] == user_id for alert in expected),
                    streaks[user_id][0][0],
                    received_at,
                )
            )
            streaks[user_id] = []
    alerts_df, open_streaks_df = detect_failure_streaks(
        table(
            "received_at timestamp_ntz, interaction_id int, user_id int, is_error boolean",
            *rows,
        )
    )
    assert collect_sorted_rows(alerts_df) == expected and collect_sorted_rows(
        open_streaks_df
    ) == sorted(streaks[1] + streaks[2])


def test_failure_streaks_handle_restarts_and_timestamp_ties_across_batches(
    spark, tmp_path, deliver
):
    def make_failures(*interaction_ids, hours):
        return [
            make_request(interaction_id, hours, is_error=True)
            for interaction_id in interaction_ids
        ]

    job = FailureAlerts(spark, f"{tmp_path}/job", length=3)
    deliver(
        job,
        make_failures(1, 2, 3, 4, hours=0) + make_failures(6, 7, hours=1),
        crash=True,
    )
    deliver(
        job,
        [make_request(5, 1), *make_failures(7, hours=1), *make_failures(8, hours=2)],
    )
    assert collect_sorted_rows(job.read()) == [(3, 1, 1, at(0), at(0))]
    for _ in range(2):
        job.finish()
    assert collect_sorted_rows(job.read()) == [
        (3, 1, 1, at(0), at(0)),
        (8, 1, 2, at(1), at(2)),
    ]


def test_failure_alerts_reject_out_of_order_requests(spark, tmp_path, deliver):
    job = FailureAlerts(spark, f"{tmp_path}/job")
    deliver(job, [make_request(2, 5, is_error=True)])
    with pytest.raises(StreamingQueryException, match="arrived after"):
        deliver(job, [make_request(1, 4)])


def test_scheduled_refresh_reads_all_files_in_one_batch_and_flushes_alerts(
    spark, tmp_path
):
    interrupted_streak = [make_request(i, i, is_error=True) for i in (1, 2, 3, 5, 6, 7)]
    complete_streak = [
        make_request(i, i, is_error=True, user_id=2) for i in range(10, 15)
    ]
    columns = StructType.fromDDL(INTERACTION_SCHEMA).names
    for requests in (interrupted_streak + complete_streak, [make_request(4, 4)]):
        requests_df = table(
            INTERACTION_SCHEMA, *(tuple(map(row.get, columns)) for row in requests)
        )
        requests_df.write.mode("append").parquet(f"{tmp_path}/inbox")
    assert collect_sorted_rows(
        refresh_live_table(spark, "alerts", f"{tmp_path}/inbox", str(tmp_path))
    ) == [(14, 2, 1, at(10), at(14))]
