"""Detect bad releases by alerting on 404s for files that the publishing system lists as online."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logwake.operators.ingest import deduplicate_feed, prepare_requests
from logwake.operators.not_found import not_found_requests
from logwake.operators.site_files import file_requests, build_version_lookup
from logwake.sources.sinks import start_store_sink
from logwake.sources.store import Store, Table

ALERTS = Table(
    "missing_file_alerts",
    "line_id bigint, server string, time timestamp_ntz, file string, file_id bigint",
    partition_by="CAST(time AS DATE)",
)


def start(
    feed: DataFrame, folder: str, every: str | None = None, *, site_files: DataFrame
) -> StreamingQuery:
    """Append one alert per 404 on an online file. ``site_files`` is read once, at stream startup."""
    with_online_version = build_version_lookup(site_files)

    def append_alerts(store: Store, failed_requests: DataFrame) -> None:
        store.append(
            ALERTS, with_online_version(failed_requests).dropna(subset="file_id")
        )

    failed_requests = file_requests(
        deduplicate_feed(not_found_requests(prepare_requests(feed)))
    )
    columns = ["line_id", "server", "time", "file"]
    return start_store_sink(
        failed_requests.select(columns), folder, append_alerts, every
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return all alerts so far, each with the latest file version online at request time."""
    return Store(spark, folder).read(ALERTS)
