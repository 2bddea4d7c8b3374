"""Maintain a live ban list of hosts that probe for missing or forbidden paths.

A failed request is a ban trigger if it is at least the host's tenth within ten minutes, and each
trigger bans the host for an hour. A late event can only add triggers, and only within ten minutes
of its event time. Each micro-batch therefore recomputes only the time range around its failures
and applies the delta to the stored bans, regardless of their duration.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, lit, sequence, when
from pyspark.sql.streaming import StreamingQuery

from logwake.functions import clock, measures
from logwake.operators.ingest import deduplicate_feed, prepare_requests
from logwake.primitives.filters import filter_not_null
from logwake.primitives.sequences import hour_chunk, split_into_overlapping_spans
from logwake.sources.scratch import cached
from logwake.sources.sinks import start_store_sink
from logwake.sources.store import Store, Table
from logwake.streaming.hours import hour_partition_expr, hour_partitions_around

FAILURE_STATUSES = (403, 404)
MIN_FAILURES = 10
LOOK_BACK_SECONDS = 10 * clock.MINUTE - 1
BAN_SECONDS = clock.HOUR

ACTIVITY = Table(
    "activity",
    "host string, time timestamp_ntz, requests bigint, failures bigint",
    partition_by=hour_partition_expr("time"),
)
BANS = Table(
    "bans",
    "host string, banned_from timestamp_ntz, banned_until timestamp_ntz, "
    "triggers bigint, blocked bigint",
    partition_by=hour_partition_expr("banned_until"),
)


def start(feed: DataFrame, folder: str, every: str | None = None) -> StreamingQuery:
    """Start a query that keeps the stored bans consistent with all log lines received so far."""
    requests = filter_not_null(prepare_requests(deduplicate_feed(feed)), "host", "time")
    return start_store_sink(
        requests.select("host", "time", "status"), folder, _update_bans, every
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ban with its counts of ``triggers`` and of requests it would have ``blocked``."""
    return Store(spark, folder).read(BANS)


def _update_bans(store: Store, requests: DataFrame) -> None:
    failure_count = count_if(col("status").isin(*FAILURE_STATUSES)).alias("failures")
    batch_activity = requests.groupBy("host", "time").agg(
        measures.requests(), failure_count
    )
    failures = requests.filter(col("status").isin(*FAILURE_STATUSES))
    activity_partitions = hour_partitions_around(
        failures, "time", LOOK_BACK_SECONDS, LOOK_BACK_SECONDS + BAN_SECONDS
    )
    history = _filter_to_batch_hosts(
        store.read(ACTIVITY, activity_partitions), failures
    )
    first_hour = min(hour_partitions_around(requests, "time", 0, 0))
    ban_partitions = [name for name in store.partitions(BANS) if name >= first_hour]
    with (
        cached(
            _filter_to_batch_hosts(store.read(BANS, ban_partitions), requests)
        ) as existing_bans,
        cached(_count_per_host_second(history, batch_activity)) as activity,
        cached(_merge_bans(existing_bans, activity)) as updated_bans,
    ):
        store.revise(BANS, existing_bans, updated_bans)
    store.append(ACTIVITY, batch_activity)


def _filter_to_batch_hosts(df: DataFrame, requests: DataFrame) -> DataFrame:
    return df.join(requests.select("host").distinct(), "host", "left_semi")


def _count_per_host_second(history: DataFrame, batch_activity: DataFrame) -> DataFrame:
    """Sum counts per host and ``second``. The ``old_`` columns exclude the current batch."""
    history = history.withColumns(
        {f"old_{name}": col(name) for name in ("requests", "failures")}
    )
    return (
        history.unionByName(batch_activity, allowMissingColumns=True)
        .groupBy("host", clock.to_seconds(col("time")).alias("second"))
        .agg(
            *measures.sum_measures(
                "requests", "failures", "old_requests", "old_failures"
            )
        )
        .fillna(0)
    )


def _merge_bans(bans: DataFrame, activity: DataFrame) -> DataFrame:
    """Merge the stored ``bans`` with the ban intervals newly triggered by the batch."""
    existing = bans.select(
        "host",
        clock.to_seconds(col("banned_from")).alias("first"),
        clock.to_seconds(col("banned_until")).alias("last"),
        "triggers",
        "blocked",
    )
    # Subtract already counted requests to avoid double counting; they are re-added after the merge.
    existing = _add_blocked_counts(
        existing, activity.withColumn("requests", -col("old_requests"))
    )
    host_window = Window.partitionBy("host").orderBy("first")
    banned_until = F.max("last").over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        existing.unionByName(_bans_from_new_triggers(activity))
        .withColumn("ban_no", count_if(col("first") > banned_until).over(host_window))
        .groupBy("host", "ban_no")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *measures.sum_measures("triggers", "blocked"),
        )
    )
    bounds = {"banned_from": "first", "banned_until": "last"}
    return _add_blocked_counts(merged, activity).withColumns(
        {
            name: clock.from_seconds(col(seconds_col))
            for name, seconds_col in bounds.items()
        }
    )


def _bans_from_new_triggers(activity: DataFrame) -> DataFrame:
    """Build one ban per host and hour from the failures that became triggers in this batch."""
    span_window = Window.partitionBy("host", "span").orderBy("second")
    lookback_window = span_window.rangeBetween(-LOOK_BACK_SECONDS, 0)
    current_triggers, previous_triggers = (
        when(F.sum(name).over(lookback_window) >= MIN_FAILURES, col(name)).otherwise(0)
        for name in ("failures", "old_failures")
    )
    return (
        split_into_overlapping_spans(
            activity.filter("failures > 0"), width=BAN_SECONDS, reach=-LOOK_BACK_SECONDS
        )
        .withColumn("triggers", current_triggers - previous_triggers)
        .filter("own AND triggers > 0")
        .groupBy("host", "span")
        .agg(
            F.min("second").alias("first"),
            (F.max("second") + BAN_SECONDS).alias("last"),
            *measures.sum_measures("triggers"),
            lit(0).alias("blocked"),
        )
        .drop("span")
    )


def _add_blocked_counts(bans: DataFrame, activity: DataFrame) -> DataFrame:
    """Increment ``blocked`` by the ``requests`` within each ban interval, excluding both bounds."""
    hours = sequence(clock.floor_to(col("first"), clock.HOUR), "last", lit(clock.HOUR))
    return (
        bans.withColumn("hour", explode(hours))
        .join(activity.withColumn("hour", hour_chunk()), ["host", "hour"], "left")
        .groupBy(bans.columns)
        .agg(expr("sum(if(second > first AND second < last, requests, 0)) AS inside"))
        .withColumn("blocked", col("blocked") + col("inside"))
        .drop("inside")
    )
