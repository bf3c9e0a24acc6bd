"""The interaction stream source and the base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

INTERACTION_SCHEMA = """
    interaction_id bigint, user_id bigint, content_id bigint, created_at timestamp_ntz, received_at timestamp_ntz,
    is_favorite boolean, rating double, shared_by bigint, test_name string, test_variant string,
    test_success boolean, latency_s double, is_error boolean
"""


def read_interaction_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream Parquet files from ``input_dir``.

    Files delivered together are unordered, so each micro-batch reads all available files.
    """
    return spark.readStream.schema(INTERACTION_SCHEMA).parquet(input_dir)


class StreamJob(ABC):
    """Base class for jobs that merge micro-batches into tables under ``path``, which also holds the checkpoint.

    Aggregates are stored in those tables rather than in Spark's state store, so no watermark is needed and
    arbitrarily late rows are still counted. Writes are versioned by batch ID, so replaying a batch after a restart
    is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one prepared micro-batch into the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def finish(self) -> None:
        """Flush any rows that were buffered while waiting for more input."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as '1 minute', or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream).writeStream.foreachBatch(self.apply).trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.path}/checkpoint").start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream).awaitTermination()
