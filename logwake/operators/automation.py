"""Detect automated clients: request bursts, periodic polling and scanner groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    get,
    lag,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from logwake.functions import clock, measures, outcomes
from logwake.primitives.components import connected_components
from logwake.primitives.filters import filter_not_null
from logwake.primitives.sequences import to_timed_events, split_into_overlapping_spans
from logwake.sources.scratch import checkpoint, materialize


def host_burst_rates(requests: DataFrame, seconds: int = 60) -> DataFrame:
    """Return each host's peak request count in a sliding window of ``seconds``, and its start time.

    Requests are pre-aggregated per second, so a window partition is bounded by a day's seconds.
    """
    per_second = (
        to_timed_events(requests, "host")
        .groupBy("host", "second")
        .agg(measures.requests())
    )
    window = (
        Window.partitionBy("host", "span")
        .orderBy("second")
        .rangeBetween(0, seconds - 1)
    )
    peak_second = max_by("second", struct("burst", -col("second")))
    return (
        split_into_overlapping_spans(
            per_second, width=max(clock.DAY, seconds), reach=seconds - 1
        )
        .withColumn("burst", F.sum("requests").over(window))
        .filter("own")
        .groupBy("host")
        .agg(
            *measures.sum_measures("requests"),
            F.max("burst").alias("peak_requests"),
            clock.from_seconds(peak_second).alias("peak_start"),
        )
    )


def polling_hosts(
    requests: DataFrame, min_gaps: int = 10, steady_percent: int = 80
) -> DataFrame:
    """Find hosts that poll a path at a regular interval, such as monitors and beacons.

    ``period_seconds`` is the most frequent gap between distinct request times, with ties broken by
    the shortest gap. A gap counts as steady if it is within one second of that period.
    """
    host_path_window = Window.partitionBy("host", "path")
    period = max_by("gap", struct("count", -col("gap"))).over(host_path_window)
    is_steady = F.abs(col("gap") - col("period")) <= 1
    return (
        _count_request_gaps(requests)
        .withColumn("period", period)
        .groupBy("host", "path")
        .agg(
            F.sum("count").alias("gaps"),
            F.max("period").alias("period_seconds"),
            F.sum(when(is_steady, col("count"))).alias("steady_gaps"),
        )
        .filter(col("gaps") >= min_gaps)
        .filter(col("steady_gaps") * 100 >= col("gaps") * steady_percent)
    )


def scanner_groups(requests: DataFrame, min_not_found: int = 10) -> DataFrame:
    """Group scanners into campaigns, each identified by its lexicographically smallest host.

    A scanner has at least ``min_not_found`` 404s, which make up at least half of its requests.
    Campaigns are the connected components of scanners linked by a 404 on the same path.
    """
    missing_path = when(outcomes.is_not_found(), col("path")).alias("path")
    path_counts = checkpoint(
        filter_not_null(requests, "host")
        .groupBy("host", missing_path)
        .agg(measures.requests(), measures.not_found())
    )
    not_found = col("not_found")
    scanners = materialize(
        path_counts.groupBy("host")
        .agg(*measures.sum_measures("requests", "not_found"))
        .filter((not_found >= min_not_found) & (2 * not_found >= col("requests")))
        .select("host", "not_found")
    )
    probes = path_counts.filter(col("path") != "").join(scanners, "host", "left_semi")
    # Linking a path's scanners to one hub gives the same components as linking all pairs.
    hubs = materialize(probes.groupBy("path").agg(F.min("host").alias("target")))
    edges = probes.join(hubs, "path").select(col("host").alias("source"), "target")
    members = checkpoint(
        connected_components(scanners.withColumn("node", col("host")), edges)
    )
    groups = members.groupBy("component").agg(
        F.min("host").alias("group_host"), count("*").alias("group_size")
    )
    return members.join(materialize(groups), "component").select(
        "host", "not_found", "group_host", "group_size"
    )


def _count_request_gaps(requests: DataFrame) -> DataFrame:
    """Count occurrences of each ``gap`` between distinct request times, per host and path.

    Gaps are pre-aggregated per day, which has at most 86,400 distinct times and about 400 distinct
    gaps. Only those counts are shuffled by host and path, where cross-day gaps are added.
    """
    second, index = col("second"), col("index")
    intraday_gaps = (
        to_timed_events(requests, "host")
        .groupBy("host", "path", clock.floor_to(second, clock.DAY).alias("day"))
        .agg(sort_array(collect_set(second)).alias("seconds"))
        .select("*", posexplode("seconds").alias("index", "second"))
        .groupBy(
            "host", "path", "day", (second - get("seconds", index - 1)).alias("gap")
        )
        .agg(count("*").alias("count"), F.max(second).alias("until"))
    )
    # A day's first time has a null gap. The preceding row holds the previous day's last time.
    window = Window.partitionBy("host", "path").orderBy("until")
    return (
        intraday_gaps.withColumn(
            "gap", coalesce("gap", col("until") - lag("until").over(window))
        )
        .dropna(subset="gap")
        .groupBy("host", "path", "gap")
        .agg(*measures.sum_measures("count"))
    )
