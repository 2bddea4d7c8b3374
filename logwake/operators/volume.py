"""Request volume, response size and status code metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    ln,
    mean,
    stddev_samp,
    when,
)

from logwake.functions import measures, outcomes, urls
from logwake.operators.daily import with_request_date
from logwake.primitives.ranking import with_running_totals


def request_count(requests: DataFrame) -> DataFrame:
    """Return the ``count`` of all requests."""
    return requests.groupBy().count()


def size_summary(requests: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of response sizes.

    Missing sizes that were filled with zero are included.
    """
    size = col("content_size")
    return requests.agg(
        count(size).alias("count"),
        mean(size).alias("mean"),
        stddev_samp(size).alias("stddev"),
        F.min(size).alias("min"),
        F.max(size).alias("max"),
    )


def size_stats(requests: DataFrame) -> DataFrame:
    """Return the minimum, average and maximum response size."""
    return size_summary(requests).select("min", col("mean").alias("avg"), "max")


def status_counts(requests: DataFrame) -> DataFrame:
    """Count requests per status, sorted by status. Null statuses form their own group."""
    return requests.groupBy("status").count().orderBy("status")


def status_log_counts(requests: DataFrame) -> DataFrame:
    """Add each count's natural log to ``status_counts`` so rare statuses are visible on a chart."""
    return status_counts(requests).withColumn("log_count", ln("count"))


def distinct_status_count(requests: DataFrame) -> DataFrame:
    """Return the ``count`` of distinct statuses, including null."""
    return requests.select("status").distinct().groupBy().count()


def size_percentiles_by_type(
    requests: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank size percentiles of 200 responses per file extension.

    Spark's exact percentile holds a whole group in one task's memory, so ranks are derived from
    cumulative counts over the distinct sizes instead.
    """
    sizes = (
        requests.filter(outcomes.is_ok())
        .groupBy(urls.extension(col("path")).alias("extension"), "content_size")
        .agg(measures.requests(), measures.sum_bytes())
    )
    ranked = with_running_totals(sizes, ["extension"], ["content_size"], ["requests"])
    running_count = col("running_requests")
    total = col("total_requests")
    percentiles = (
        F.min(when(running_count * 100 >= total * pct, col("content_size"))).alias(
            f"p{pct}"
        )
        for pct in percents
    )
    return ranked.groupBy("extension").agg(
        *measures.sum_measures("requests", "bytes"), *percentiles
    )


def cache_efficiency(requests: DataFrame) -> DataFrame:
    """Measure client cache usage and potential byte savings per file extension.

    ``sent`` counts non-empty 200 responses and ``not_modified`` counts 304s. A response counts as
    ``resent`` if its host already received the same path, with the same size, on the same date.
    """
    is_sent = outcomes.is_ok() & (col("content_size") > 0)
    resent = greatest(col("sent") - 1, lit(0))
    return (
        with_request_date(
            requests.filter(col("status").isin(outcomes.OK, outcomes.NOT_MODIFIED)),
            "host",
        )
        .groupBy("host", "path", "date", "content_size")
        .agg(
            count_if(is_sent).alias("sent"),
            count_if(~outcomes.is_ok()).alias("not_modified"),
        )
        .groupBy(urls.extension(col("path")).alias("extension"))
        .agg(
            *measures.sum_measures("sent", "not_modified"),
            F.sum(resent).alias("resent"),
            F.sum(resent * col("content_size")).alias("resent_bytes"),
        )
    )


def method_counts(records: DataFrame) -> DataFrame:
    """Count requests, hosts and errors per method and protocol in ``parse_full_record`` output.

    Useful for tracking legacy protocol usage. Invalid lines have a null method and protocol.
    """
    return records.groupBy("method", "protocol").agg(
        measures.requests(),
        measures.count_unique_hosts(),
        count_if(outcomes.in_status_class(4, 5)).alias("errors"),
    )
