"""Incident detection: 404 spikes, path outages, unhealthy servers and log gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    lit,
    min_by,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from logwake.functions import clock, measures, outcomes
from logwake.primitives.filters import with_pushdown_barrier, filter_not_null
from logwake.primitives.sequences import (
    EVENT_ORDER,
    hierarchical_chunks,
    hour_chunk,
    to_timed_events,
    split_into_overlapping_spans,
)


def not_found_spikes(
    requests: DataFrame,
    z_threshold: float = 3,
    min_not_found: int = 10,
    min_baseline_hours: int = 24,
) -> DataFrame:
    """Find hours with a 404 count far above the baseline, each with its top 404 path.

    The baseline is the mean and sample standard deviation over the preceding week, using only
    hours with at least one request.
    """
    not_found_path = when(outcomes.is_not_found(), col("path")).alias("path")
    hourly_counts = (
        to_timed_events(requests)
        .groupBy(hour_chunk().alias("second"), not_found_path)
        .agg(measures.not_found())
        .groupBy("second")
        .agg(
            *measures.sum_measures("not_found"),
            min_by("path", struct(-col("not_found"), "path")).alias("top_path"),
        )
    )
    span_window = Window.partitionBy("span").orderBy("second")
    baseline_window = span_window.rangeBetween(-clock.WEEK, -clock.HOUR)
    baseline = {
        "baseline_hours": count("*").over(baseline_window),
        "baseline_mean": avg("not_found").over(baseline_window),
        "baseline_stddev": stddev_samp("not_found").over(baseline_window),
    }
    threshold = col("baseline_mean") + z_threshold * col("baseline_stddev")
    return (
        split_into_overlapping_spans(hourly_counts, width=clock.WEEK, reach=-clock.WEEK)
        .withColumns(baseline)
        .filter(col("own") & (col("baseline_hours") >= min_baseline_hours))
        .filter((col("not_found") >= min_not_found) & (col("not_found") > threshold))
        .withColumn("hour_start", clock.from_seconds(col("second")))
        .select(
            "hour_start", "not_found", "baseline_mean", "baseline_stddev", "top_path"
        )
    )


def path_outages(requests: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find runs of consecutive 404s or server errors on paths that were previously served.

    A run consists of consecutive failures and the success that ends them. Each request starts as
    its own run, and adjacent runs for a path are merged within progressively larger chunks.
    """
    is_success = outcomes.is_served()
    is_failure = outcomes.is_not_found() | outcomes.is_server_error()
    filtered = with_pushdown_barrier(requests, "status", "path").filter(
        is_success | is_failure
    )
    runs = to_timed_events(filtered.filter(col("path") != "")).select(
        "path",
        *EVENT_ORDER,
        is_failure.cast("bigint").alias("failures"),
        when(is_failure, col("second")).alias("last_failed"),
        when(is_success, col("second")).alias("recovered"),
        lit(False).alias("follows_success"),
    )
    has_min_failures = col("failures") >= min_failures
    # A run bounded by a success on both sides cannot be extended by later merges.
    is_complete = col("follows_success") & isnotnull("recovered")
    for chunk in hierarchical_chunks(settled=is_complete):
        runs = _merge_failure_runs(runs, chunk).filter(has_min_failures | ~is_complete)
    return runs.filter(has_min_failures & col("follows_success")).select(
        "path",
        col("line_id").alias("first_line_id"),
        clock.from_seconds(col("second")).alias("started_at"),
        clock.from_seconds(col("last_failed")).alias("last_failed_at"),
        "failures",
        clock.from_seconds(col("recovered")).alias("recovered_at"),
    )


def hourly_server_health(requests: DataFrame) -> DataFrame:
    """Count requests by status class per server and hour, with server and peer error rates."""
    status_classes = {
        f"n_{digit}xx": outcomes.in_status_class(digit) for digit in (2, 3, 4, 5)
    }
    request_count = col("requests")
    error_count = col("n_4xx") + col("n_5xx")
    hour_window = Window.partitionBy("hour_start")
    peer_requests = F.sum(request_count).over(hour_window) - request_count
    peer_errors = F.sum(error_count).over(hour_window) - error_count
    return (
        filter_not_null(requests, "time")
        .groupBy("server", clock.hour_start(col("time")).alias("hour_start"))
        .agg(
            measures.requests(),
            *(
                count_if(condition).alias(name)
                for name, condition in status_classes.items()
            ),
        )
        .withColumns(
            {
                "n_other": request_count - sum(map(col, status_classes)),
                "error_rate": error_count / request_count,
                "peer_error_rate": try_divide(peer_errors, peer_requests),
            }
        )
    )


def server_silences(
    requests: DataFrame, max_gap_seconds: int = clock.HOUR
) -> DataFrame:
    """Find gaps longer than ``max_gap_seconds`` in each server's log (downtime or lost files).

    Such a gap cannot fit inside a time bucket of that width, so only the first and last timestamps
    of each bucket are compared.
    """
    server_window = Window.partitionBy("server").orderBy("first")
    return (
        to_timed_events(requests)
        .groupBy("server", clock.floor_to(col("second"), max_gap_seconds))
        .agg(F.min("second").alias("first"), F.max("second").alias("last"))
        .withColumn("before", lag("last").over(server_window))
        .select(
            "server",
            clock.from_seconds(col("before")).alias("silent_from"),
            clock.from_seconds(col("first")).alias("silent_until"),
            (col("first") - col("before")).alias("seconds"),
        )
        .filter(col("seconds") > max_gap_seconds)
    )


def _merge_failure_runs(runs: DataFrame, chunk: Column) -> DataFrame:
    """Merge each chunk's runs up to the next success. Only the first and last can be incomplete."""
    preceding_window = (
        Window.partitionBy("path", "chunk")
        .orderBy(*EVENT_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("chunk", chunk)
        .withColumn("successes", count("recovered").over(preceding_window))
        .groupBy("path", "chunk", "successes")
        .agg(
            F.min(struct(*EVENT_ORDER)).alias("start"),
            F.sum("failures").alias("failures"),
            F.max("last_failed").alias("last_failed"),
            F.max("recovered").alias("recovered"),
            (bool_or("follows_success") | (col("successes") > 0)).alias(
                "follows_success"
            ),
        )
        .select(
            "path", "start.*", "failures", "last_failed", "recovered", "follows_success"
        )
    )
