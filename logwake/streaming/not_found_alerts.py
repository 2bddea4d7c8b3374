"""Alerts for sliding ten-minute windows with a high 404 rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, window
from pyspark.sql.streaming import StreamingQuery

from logwake.functions import measures
from logwake.operators.ingest import deduplicate_feed, prepare_requests
from logwake.primitives.filters import filter_not_null
from logwake.sources.sinks import start_store_sink
from logwake.sources.store import Store, Table

WINDOW = "10 minutes"
SLIDE = "5 minutes"
MIN_NOT_FOUND = 5
MIN_PERCENT = 15

ALERTS = Table(
    "not_found_alerts",
    "window_start timestamp_ntz, requests bigint, not_found bigint, share double",
    partition_by="CAST(window_start AS DATE)",
    key=("window_start",),
)


def start(feed: DataFrame, folder: str, every: str | None = None) -> StreamingQuery:
    """Alert as soon as a window meets the thresholds, and retract the alert if it later falls below them."""
    windows = (
        filter_not_null(prepare_requests(deduplicate_feed(feed)), "time")
        .groupBy(window("time", WINDOW, SLIDE).start.alias("window_start"))
        .agg(measures.requests(), measures.not_found())
        .withColumn("share", col("not_found") / col("requests"))
    )
    return start_store_sink(windows, folder, _update_alerts, every)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active alerts."""
    return Store(spark, folder).read(ALERTS)


def _update_alerts(store: Store, windows: DataFrame) -> None:
    not_found = col("not_found")
    is_alert = (not_found >= MIN_NOT_FOUND) & (
        not_found * 100 >= col("requests") * MIN_PERCENT
    )
    store.upsert(ALERTS, windows, keep=is_alert)
