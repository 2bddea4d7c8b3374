"""Capacity planning for a shared LRU cache in front of the servers.

A request's *reuse distance* is the number of other distinct paths requested since the previous
request for the same path. It is an LRU cache hit if that distance is less than the cache capacity.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    length,
    lit,
    ltrim,
    md5,
    sequence,
    unhex,
    xxhash64,
)

from logwake.functions import outcomes
from logwake.primitives.filters import with_pushdown_barrier
from logwake.primitives.ranking import with_rank
from logwake.primitives.sequences import EVENT_ORDER, to_timed_events, with_neighbours
from logwake.sources.scratch import materialize

# At this sample size, the probability of a hit rate error of 0.02 or more is below 1e-6.
SAMPLE_SIZE = 20_000
STRIPS = 128


def cache_size_curve(requests: DataFrame, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """Estimate the ``hit_rate`` of successful requests for each power-of-two cache ``capacity``.

    The estimate uses the exact reuse distances of ``sample_size`` randomly sampled repeat requests,
    each computed against the full log. It is exact if the sample covers all repeat requests.
    ``best_hit_rate`` is the exact hit rate of an unbounded cache.
    """
    served = (
        with_pushdown_barrier(requests, "status", "path")
        .filter(outcomes.is_ok())
        .filter("path != ''")
    )
    path_hash = unhex(md5("path")).alias("path")
    events = materialize(to_timed_events(served).select(*EVENT_ORDER, path_hash))
    ranked = with_rank(events, [], EVENT_ORDER).withColumn("may_be_hot", lit(True))
    lagged = with_neighbours(
        ranked, ["path"], "rank", {"previous": -1}, crowded="may_be_hot"
    )
    repeats = materialize(lagged.select("previous", "rank").dropna())
    n_requests = events.count()
    n_repeats = repeats.count()

    sampled = materialize(repeats.orderBy(xxhash64("rank"), "rank").limit(sample_size))
    # A reuse distance with bit length b is a hit for any capacity >= 2 ** b.
    bit_length = length(ltrim(F.bin("distance"), lit("0")))
    histogram = (
        _compute_reuse_distances(sampled, repeats, n_requests)
        .groupBy(bit_length)
        .count()
        .collect()
    )
    curve = []
    for exponent in range(
        (n_requests - n_repeats - 1).bit_length() + 1 if n_requests else 0
    ):
        hits = sum(count for n_bits, count in histogram if n_bits <= exponent)
        best_hit_rate = n_repeats / n_requests
        curve.append(
            (
                1 << exponent,
                n_requests,
                best_hit_rate * (hits / (min(sample_size, n_repeats) or 1)),
                best_hit_rate,
            )
        )
    schema = "capacity bigint, requests bigint, hit_rate double, best_hit_rate double"
    return requests.sparkSession.createDataFrame(curve, schema)


def _compute_reuse_distances(
    sampled: DataFrame, repeats: DataFrame, n_requests: int
) -> DataFrame:
    """Compute the reuse ``distance`` of each sampled repeat request.

    Each repeat is an interval from ``previous`` to ``rank``. Its distance is the number of requests
    inside the interval minus the number of repeats nested in it.

    Ranks are bucketed into ``STRIPS`` ranges. Repeats that share a start or end bucket with a
    sampled interval are compared with it directly; all others are pre-aggregated by bucket pair.
    """

    def to_bucket(col_name: str) -> Column:
        return expr(f"{col_name} DIV {n_requests // STRIPS + 1}")

    repeats = repeats.withColumns(
        {"from_strip": to_bucket("previous"), "to_strip": to_bucket("rank")}
    )
    intervals = sampled.toDF("start", "end")
    intervals = broadcast(
        intervals.withColumns(
            {"start_strip": to_bucket("start"), "end_strip": to_bucket("end")}
        )
    )
    in_start_bucket = expr(
        "from_strip = start_strip AND previous > start AND rank < end"
    )
    in_end_bucket = expr(
        "to_strip = end_strip AND from_strip > start_strip AND rank < end"
    )
    cumulative_counts = (
        repeats.filter("from_strip > 0")
        .groupBy("from_strip", "to_strip")
        .count()
        .withColumn("after_strip", explode(sequence(lit(0), col("from_strip") - 1)))
        .groupBy("after_strip", "to_strip")
        .agg(F.sum("count").alias("count"))
    )
    interior_counts = cumulative_counts.join(
        intervals, expr("after_strip = start_strip AND to_strip < end_strip")
    )
    return (
        sampled.selectExpr("rank AS end", "rank - previous - 1 AS distance")
        .union(interior_counts.selectExpr("end", "-count"))
        .union(
            repeats.join(intervals, in_start_bucket).groupBy("end").agg(-F.count("*"))
        )
        .union(repeats.join(intervals, in_end_bucket).groupBy("end").agg(-F.count("*")))
        .groupBy("end")
        .agg(F.sum("distance").alias("distance"))
    )
