"""Sessionize the feed into visits, extending and merging them as late lines arrive.

Spark's session windows need a watermark and would drop late lines, so the stored visits serve as
the state: each micro-batch is merged with the stored visits for the same hosts and nearby times.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from logwake.functions import clock, measures
from logwake.operators.ingest import deduplicate_feed, prepare_requests
from logwake.operators.visits import (
    VISIT_TIMEOUT_SECONDS,
    activity_slices,
    merge_into_visits,
)
from logwake.sources.scratch import cached
from logwake.sources.sinks import start_store_sink
from logwake.sources.store import Store, Table
from logwake.streaming.hours import hour_partition_expr, hour_partitions_around

# Visits are partitioned by end hour. A visit of up to a day ends within a day of each of its
# requests. Longer visits have no such bound, so they are stored in separate partitions.
LONG_VISIT_PREFIX = "long-"

VISITS = Table(
    "visits",
    "host string, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "requests bigint, not_found bigint, bytes bigint",
    f"IF(ended_at - started_at > INTERVAL 1 DAY, '{LONG_VISIT_PREFIX}', '') || {hour_partition_expr('ended_at')}",
)


def start(feed: DataFrame, folder: str, every: str | None = None) -> StreamingQuery:
    """Start a query that keeps the stored visits up to date with all lines received so far."""
    requests = prepare_requests(deduplicate_feed(feed))
    columns = ["host", "status", "content_size", "time"]
    return start_store_sink(requests.select(columns), folder, _merge_batch, every)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visit's host, start and end times, request count, 404 count and bytes."""
    return Store(spark, folder).read(VISITS)


def _merge_batch(store: Store, requests: DataFrame) -> None:
    partitions = hour_partitions_around(
        requests, "time", VISIT_TIMEOUT_SECONDS, clock.DAY + VISIT_TIMEOUT_SECONDS
    )
    if not partitions:
        return
    min_long_partition = LONG_VISIT_PREFIX + min(partitions)
    partitions |= {
        name for name in store.partitions(VISITS) if name >= min_long_partition
    }
    bounds = {
        "first_second": clock.to_seconds(col("started_at")),
        "last_second": clock.to_seconds(col("ended_at")),
    }
    slices = activity_slices(requests, measures.not_found(), measures.sum_bytes()).drop(
        "slice"
    )
    hosts = requests.select("host").distinct()
    with cached(
        store.read(VISITS, partitions).join(hosts, "host", "left_semi")
    ) as existing_visits:
        spans = slices.unionByName(
            existing_visits.withColumns(bounds).select(slices.columns)
        )
        with cached(
            merge_into_visits(spans, *measures.sum_measures("not_found", "bytes"))
        ) as updated_visits:
            store.revise(VISITS, existing_visits, updated_visits)
