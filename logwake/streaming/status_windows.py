"""Hourly counts per status. Windows close shortly after the hour, and late lines are stored separately."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import StreamingQuery

from logwake.functions import clock
from logwake.operators.ingest import REQUEST_SCHEMA, deduplicate_feed, prepare_requests
from logwake.primitives.sequences import hour_chunk, to_timed_events
from logwake.sources.sinks import start_store_sink
from logwake.sources.store import Store, Table

WINDOW_CLOSE_SECONDS = 75 * clock.MINUTE

HOURLY_STATUS = Table(
    "hourly_status",
    "hour_start timestamp_ntz, status int, requests bigint, bytes bigint, late_requests bigint",
    partition_by="CAST(hour_start AS DATE)",
    key=("hour_start", "status"),
)
LATE_LINES = Table(
    "late_lines",
    f"line_id bigint, server string, shipped_at timestamp_ntz, {REQUEST_SCHEMA}",
    partition_by="CAST(shipped_at AS DATE)",
)


def start(feed: DataFrame, folder: str, every: str | None = None) -> StreamingQuery:
    """Count each line in its hourly window, marking it late if it was shipped after the window closed.

    Lateness is based on the line's ``shipped_at`` rather than a watermark, which would make the
    counts depend on micro-batch boundaries.
    """
    lines = to_timed_events(prepare_requests(deduplicate_feed(feed))).withColumns(
        {
            "hour_start": clock.from_seconds(hour_chunk()),
            "is_late": col("shipped_at")
            > clock.from_seconds(hour_chunk() + WINDOW_CLOSE_SECONDS),
        }
    )
    return start_store_sink(lines, folder, _add_batch, every)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return the on-time request and byte totals and the late request count per hour and status."""
    return Store(spark, folder).read(HOURLY_STATUS)


def read_late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests that were shipped after their hourly window closed."""
    return Store(spark, folder).read(LATE_LINES)


def _add_batch(store: Store, lines: DataFrame) -> None:
    is_late = col("is_late")
    counts = lines.groupBy(*HOURLY_STATUS.key).agg(
        count_if(~is_late).alias("requests"),
        F.sum(when(is_late, 0).otherwise(col("content_size"))).alias("bytes"),
        count_if(is_late).alias("late_requests"),
    )
    store.accumulate(HOURLY_STATUS, counts)
    store.append(LATE_LINES, lines.filter(is_late))
