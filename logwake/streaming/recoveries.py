"""Match each server error with the same client's first successful retry within the retry window.

A stream-stream outer join needs watermarks and would drop late lines. Instead, errors and successes
are stored in hourly partitions, and each micro-batch is matched against them by host, path and time.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull
from pyspark.sql.streaming import StreamingQuery

from logwake.functions import clock, outcomes
from logwake.operators.ingest import prepare_requests
from logwake.primitives.filters import filter_not_null
from logwake.primitives.sequences import split_into_overlapping_spans
from logwake.sources.scratch import cached
from logwake.sources.sinks import start_store_sink
from logwake.sources.store import Store, Table
from logwake.streaming.hours import hour_partition_expr, hour_partitions_around

RETRY_WINDOW_SECONDS = 5 * clock.MINUTE

ERRORS = Table(
    "errors",
    "line_id bigint, host string, path string, status int, "
    "failed_at timestamp_ntz, recovered_at timestamp_ntz",
    partition_by=hour_partition_expr("failed_at"),
)
SUCCESSES = Table(
    "successes",
    "host string, path string, time timestamp_ntz",
    hour_partition_expr("time"),
)


def start(feed: DataFrame, folder: str, every: str | None = None) -> StreamingQuery:
    """Store each error immediately and fill in its recovery time, regardless of arrival order."""
    requests = filter_not_null(prepare_requests(feed), "status", "host", "path", "time")
    attempts = requests.filter("path != ''").select(
        "line_id", "host", "path", "status", "time"
    )
    return start_store_sink(attempts, folder, _match_batch, every)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return every error with the time of the first success 1 to 300 seconds later, or null if none."""
    return Store(spark, folder).read(ERRORS)


def _match_batch(store: Store, attempts: DataFrame) -> None:
    new_successes = attempts.filter(outcomes.is_served()).select(SUCCESSES.columns)
    store.append(SUCCESSES, new_successes.distinct())
    new_errors = attempts.filter(outcomes.is_server_error()).withColumnRenamed(
        "time", "failed_at"
    )
    stored_errors = store.read(
        ERRORS, hour_partitions_around(attempts, "time", RETRY_WINDOW_SECONDS, 0)
    )
    affected_errors = stored_errors.join(
        attempts.select("host", "path").distinct(), ["host", "path"], "left_semi"
    )
    # distinct() also deduplicates redelivered errors.
    errors = affected_errors.select(new_errors.columns).union(new_errors).distinct()
    with cached(affected_errors), cached(errors):
        successes = store.read(
            SUCCESSES,
            hour_partitions_around(errors, "failed_at", 0, RETRY_WINDOW_SECONDS),
        )
        retries = _first_successful_retries(errors, successes)
        matched = errors.join(retries, ["host", "path", "failed_at"], "left")
        with cached(
            matched.withColumnRenamed("retry", "recovered_at")
        ) as updated_errors:
            store.revise(ERRORS, affected_errors, updated_errors)


def _first_successful_retries(errors: DataFrame, successes: DataFrame) -> DataFrame:
    """Return the first successful ``retry`` time for each host, path and ``failed_at`` in ``errors``."""
    join_keys = ["host", "path"]
    candidate_retries = successes.join(
        errors.select(join_keys).distinct(), join_keys, "left_semi"
    )
    events = (
        errors.select(*join_keys, "failed_at")
        .unionByName(candidate_retries, allowMissingColumns=True)
        .groupBy(
            *join_keys, clock.to_seconds(coalesce("failed_at", "time")).alias("second")
        )
        .agg(F.max("failed_at").alias("failed_at"), F.max("time").alias("succeeded_at"))
    )
    retry_window = (
        Window.partitionBy(*join_keys, "span")
        .orderBy("second")
        .rangeBetween(1, RETRY_WINDOW_SECONDS)
    )
    return (
        split_into_overlapping_spans(
            events, width=clock.HOUR, reach=RETRY_WINDOW_SECONDS
        )
        .withColumn("retry", F.min("succeeded_at").over(retry_window))
        .filter(col("own") & isnotnull("failed_at"))
        .select(*join_keys, "failed_at", "retry")
    )
