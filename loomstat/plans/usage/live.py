"""Run the streaming jobs as scheduled incremental batches."""

from pyspark.sql import DataFrame, SparkSession

from loomstat.errors import InputError
from loomstat.sources.files import scan_parquet
from loomstat.streaming.alerts import FailureAlerts
from loomstat.streaming.base import read_interaction_stream
from loomstat.streaming.counters import (
    ExperimentCounters,
    RequestMetrics,
    TrendingItems,
    UsageHistory,
)

LIVE_TABLES = {
    "experiments": ExperimentCounters,
    "requests": RequestMetrics,
    "trending": TrendingItems,
    "alerts": FailureAlerts,
}


def refresh_live_table(
    spark: SparkSession,
    name: str,
    input_dir: str,
    store_dir: str,
    catalog_path: str | None = None,
) -> DataFrame:
    """Incrementally update a live table from the new files in ``input_dir``.

    ``name`` is 'experiments', 'requests', 'trending', 'alerts' or 'history'; 'history' also requires ``catalog_path``.
    Each batch is assumed to contain all requests for its latest timestamp, so no alert is deferred to the next batch.
    """
    if name == "history" and catalog_path:
        job = UsageHistory(
            spark, f"{store_dir}/{name}", scan_parquet(spark, catalog_path)
        )
    elif name in LIVE_TABLES:
        job = LIVE_TABLES[name](spark, f"{store_dir}/{name}")
    else:
        raise InputError(
            f"choose from {', '.join(LIVE_TABLES)}, or history with a catalog path"
        )
    job.catch_up(read_interaction_stream(spark, input_dir))
    job.finish()
    return job.read()
