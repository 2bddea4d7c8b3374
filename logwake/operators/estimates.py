"""Approximate aggregations that shuffle mergeable sketches instead of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
    when,
)

from logwake.functions import clock, measures, outcomes, urls
from logwake.operators.daily import with_request_date
from logwake.operators.visits import page_views
from logwake.session import shuffle_partitions
from logwake.sources.scratch import materialize

# Sketches of 2 ** 14 and 2 ** 12 entries have standard errors of about 0.8% and 1.6%.
PERIOD_SKETCH_BITS = 14
PATH_SKETCH_BITS = 12
SECTION_SKETCH_BITS = 14
# A KLL sketch of this size has a rank error of about 0.05%.
SIZE_SKETCH_ITEMS = 8000
# Each task emits one sketch per group. A two-stage merge with this many buckets ensures that
# no task merges more than about a thousand sketches, even after a scan with a million tasks.
MERGE_LOTS = 1024
SECTIONS_PER_TILE = 32


def daily_host_sketches(requests: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of hosts per date. Store these for later queries."""
    sketch = hll_sketch_agg("host", PERIOD_SKETCH_BITS).alias("sketch")
    return with_request_date(requests, "host").groupBy("date").agg(sketch)


def approx_unique_hosts(sketches: DataFrame) -> DataFrame:
    """Estimate unique hosts per date, week, month and overall using only the daily sketches."""
    date = col("date")
    period_starts = {
        "date": date,
        "week": clock.truncate_to_week(date),
        "month": trunc(date, "month"),
        "all": lit(None).cast("date"),
    }
    periods = map_from_arrays(lit(list(period_starts)), array(*period_starts.values()))
    return (
        sketches.select(explode(periods).alias("level", "period_start"), "sketch")
        .groupBy("level", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate"))
    )


def approx_hosts_per_path(requests: DataFrame) -> DataFrame:
    """Count requests and estimate unique hosts per path. Sketches for rare paths stay small."""
    estimate = hll_sketch_estimate(hll_sketch_agg("host", PATH_SKETCH_BITS))
    return requests.groupBy("path").agg(measures.requests(), estimate.alias("estimate"))


def approx_size_percentiles(
    requests: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate response size percentiles per status. Each estimate is an observed value."""
    sizes = requests.select("status", "content_size", _merge_bucket())
    partial_sketches = sizes.groupBy("status", "lot").agg(
        measures.requests(),
        kll_sketch_agg_bigint("content_size", SIZE_SKETCH_ITEMS).alias("sketch"),
    )
    merged_sketch = call_function(
        "kll_merge_agg_bigint", col("sketch"), lit(SIZE_SKETCH_ITEMS)
    )
    percentile_exprs = (
        kll_sketch_get_quantile_bigint(merged_sketch, lit(percentile / 100)).alias(
            f"p{percentile}"
        )
        for percentile in percentiles
    )
    return partial_sketches.groupBy("status").agg(
        *measures.sum_measures("requests"), *percentile_exprs
    )


def approx_heavy_hitters(requests: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find hosts, paths and 404 paths with at least ``1 / inverse_support`` of their dimension.

    There are no false negatives, and no item below half that frequency is reported. The sketch is
    sized to keep the count error below a quarter of the threshold.
    """
    dimension_exprs = {
        "host": col("host"),
        "path": col("path"),
        "not_found_path": when(outcomes.is_not_found(), col("path")),
    }
    dimensions = map_from_arrays(
        lit(list(dimension_exprs)), array(*dimension_exprs.values())
    )
    max_items_tracked = lit(12 * inverse_support)
    sketch = call_function("approx_top_k_accumulate", col("item"), max_items_tracked)
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_k = call_function(
        "approx_top_k_estimate", merged_sketch, lit(2 * inverse_support)
    )
    return (
        requests.select(explode(dimensions).alias("dimension", "item"))
        .dropna(subset="item")
        .select("*", _merge_bucket())
        .groupBy("dimension", "lot")
        .agg(count("*").alias("total"), sketch.alias("sketch"))
        .groupBy("dimension")
        .agg(*measures.sum_measures("total"), top_k.alias("leaders"))
        .select("dimension", "total", inline("leaders"))
        .filter(col("count") >= 0.75 * col("total") / inverse_support)
        .select("dimension", "item", col("count").alias("estimate"))
    )


def approx_audience_overlap(requests: DataFrame) -> DataFrame:
    """Estimate the host union and intersection counts for each pair of site sections.

    The log is aggregated to one Theta sketch per section. The result has a row for every pair, so
    sections are hashed into tiles and each tile pair is joined within a single task.
    """
    sketches = materialize(
        page_views(requests)
        .groupBy(urls.section(col("page")).alias("section"))
        .agg(theta_sketch_agg("host", SECTION_SKETCH_BITS).alias("hosts"))
        .filter(col("section") != "")
        .withColumn("count", theta_sketch_estimate("hosts"))
    )
    tiles = sketches.count() // SECTIONS_PER_TILE + 1
    left, right = (
        _replicate_to_tile_pairs(sketches, tiles, side) for side in ("low", "high")
    )
    union_count = theta_sketch_estimate(
        theta_union("a.hosts", "b.hosts", SECTION_SKETCH_BITS)
    )
    intersection_count = col("a.count") + col("b.count") - col("either_hosts")
    return (
        left.alias("a")
        .join(right.alias("b").hint("shuffle_hash"), ["low", "high"])
        .filter("low < high OR a.section < b.section")
        .withColumn("either_hosts", union_count)
        .select(
            least("a.section", "b.section").alias("section_a"),
            greatest("a.section", "b.section").alias("section_b"),
            "either_hosts",
            least(greatest(intersection_count, lit(0)), "either_hosts").alias(
                "shared_hosts"
            ),
        )
    )


def _replicate_to_tile_pairs(sketches: DataFrame, tiles: int, side: str) -> DataFrame:
    """Replicate each sketch to every (``low``, ``high``) tile pair that has its tile on ``side``."""
    tile_id = pmod(F.hash("section"), lit(tiles))
    if side == "low":
        join_keys = {"low": tile_id, "high": explode(sequence(tile_id, lit(tiles - 1)))}
    else:
        join_keys = {"low": explode(sequence(lit(0), tile_id)), "high": tile_id}
    # Sketches are small but expensive to compare, so data size must not set the partition count.
    n_partitions = shuffle_partitions(sketches.sparkSession)
    return sketches.withColumns(join_keys).repartition(n_partitions, "low", "high")


def _merge_bucket() -> Column:
    return (spark_partition_id() % MERGE_LOTS).alias("lot")
