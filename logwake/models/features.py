"""Extract per-host behavioural features from the request table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    hour,
    isnotnull,
    lit,
    ln,
    log1p,
    signum,
    stddev_pop,
    when,
)

from logwake.functions import clock, measures, outcomes, urls
from logwake.primitives.filters import filter_not_null

# Static assets that a browser loads automatically when rendering a page.
ASSET_EXTENSIONS = (
    "css",
    "gif",
    "ico",
    "jpeg",
    "jpg",
    "js",
    "png",
    "svg",
    "webp",
    "woff",
    "woff2",
)
# Pseudo-count that smooths ratio features, so a single unusual request cannot dominate them.
PRIOR_REQUESTS = 3


def host_activity(requests: DataFrame) -> DataFrame:
    """Aggregate activity metrics per host. Spark prunes the columns the caller does not use."""
    path = col("path")
    has_time = isnotnull("time")
    hour_bit = call_function("shiftleft", lit(1), hour("time"))
    per_path = (
        filter_not_null(requests, "host")
        .groupBy("host", "path")
        .agg(
            measures.requests(),
            measures.sum_bytes(),
            # Summed as a double so that, unlike the exact total, it cannot overflow.
            F.sum(col("content_size").cast("double")).alias("volume"),
            measures.not_found(),
            count_if(outcomes.is_page_view() & has_time).alias("page_views"),
            count_if(col("status") == outcomes.NOT_MODIFIED).alias("not_modified"),
            bit_or(hour_bit).alias("hours"),
            F.min("time").alias("first_seen"),
            F.max("time").alias("last_seen"),
        )
    )
    observed_seconds = clock.to_seconds(F.max("last_seen")) - clock.to_seconds(
        F.min("first_seen")
    )
    return per_path.groupBy("host").agg(
        *measures.sum_measures("requests"),
        count("*").alias("paths"),
        *measures.sum_measures(
            "bytes", "volume", "not_found", "page_views", "not_modified"
        ),
        F.max("requests").alias("top_path_requests"),
        _count_requests_where(urls.extension(path).isin(*ASSET_EXTENSIONS)).alias(
            "assets"
        ),
        _count_requests_where(path.contains("?")).alias("with_query"),
        _count_requests_where(path == "/robots.txt").alias("robots_txt"),
        coalesce(bit_count(bit_or("hours")), lit(0)).alias("hours_of_day"),
        coalesce(observed_seconds / clock.DAY, lit(0.0)).alias("days_known"),
    )


def behaviour_features() -> dict[str, Column]:
    """Return feature expressions over ``host_activity`` that distinguish bots from humans."""

    def smoothed_share(col_name: str) -> Column:
        return col(col_name) / (col("requests") + PRIOR_REQUESTS)

    return {
        "request_volume": ln("requests"),
        "response_size": log1p(col("volume") / col("requests")),
        "path_variety": smoothed_share("paths"),
        "single_path_share": smoothed_share("top_path_requests"),
        "not_found_share": smoothed_share("not_found"),
        "page_view_share": smoothed_share("page_views"),
        "asset_share": smoothed_share("assets"),
        "cache_hit_share": smoothed_share("not_modified"),
        "query_share": smoothed_share("with_query"),
        "reads_robots_txt": signum("robots_txt"),
        "hours_of_day": col("hours_of_day") / 24,
        "days_known": log1p("days_known"),
    }


def with_scaled_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add a ``features`` array standardized to mean 0, variance 1. Constant features become 0."""
    means, stddevs = df.agg(
        array(*map(avg, features.values())), array(*map(stddev_pop, features.values()))
    ).first()
    scaled = (
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(features.values(), means, stddevs)
    )
    return df.withColumn("features", array(*scaled))


def _count_requests_where(condition: Column) -> Column:
    return F.sum(when(condition, col("requests")).otherwise(0))
