"""Incrementally maintain exact daily counts of unique hosts and average requests per host."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import try_divide
from pyspark.sql.streaming import StreamingQuery

from logwake.jobs import daily_summary
from logwake.operators.ingest import deduplicate_feed, prepare_requests
from logwake.sources.sinks import start_store_sink
from logwake.sources.store import Store


def start(feed: DataFrame, folder: str, every: str | None = None) -> StreamingQuery:
    """Merge each micro-batch into the stored daily summary, rewriting the affected dates.

    Streaming aggregations do not support exact distinct counts, so this relies on the summary,
    which tracks the hosts seen on each date.
    """
    requests = prepare_requests(deduplicate_feed(feed))
    columns = ["host", "status", "content_size", "time"]
    return start_store_sink(
        requests.select(columns), folder, daily_summary.add_requests, every
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the request count, unique host count and average requests per host for each date."""
    avg_requests = try_divide("requests", "unique_hosts").alias("avg_requests")
    summary = Store(spark, folder).read(daily_summary.SUMMARY)
    return summary.select("date", "requests", "unique_hosts", avg_requests)
