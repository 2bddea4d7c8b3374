"""404 reports by path, host and time. Pass ``status`` to report on another error code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, inline, lit, struct, when

from logwake.functions.outcomes import NOT_FOUND
from logwake.operators.daily import DayUnit, daily_requests, day
from logwake.operators.hosts import host_counts
from logwake.operators.paths import top_paths
from logwake.primitives.ranking import top_per_group

TOP_PATHS = 20
TOP_HOSTS = 25
TOP_DAYS = 5

# Up to 31 days of the month plus the null day. No series in the combined report is longer.
_MAX_SERIES_LENGTH = 32


def not_found_requests(requests: DataFrame, status: int = NOT_FOUND) -> DataFrame:
    """Return the requests with the given response status."""
    return requests.filter(col("status") == status)


def not_found_count(requests: DataFrame, status: int = NOT_FOUND) -> DataFrame:
    """Return the ``count`` of requests with the given response status."""
    return not_found_requests(requests, status).groupBy().count()


def not_found_paths(
    requests: DataFrame, k: int | None = None, status: int = NOT_FOUND
) -> DataFrame:
    """Return all distinct paths with a 404, or the first ``k`` sorted by path."""
    paths = not_found_requests(requests, status).select("path").distinct()
    return paths if k is None else paths.orderBy("path").limit(k)


def top_not_found_paths(
    requests: DataFrame, k: int = TOP_PATHS, status: int = NOT_FOUND
) -> DataFrame:
    """Return the ``k`` paths with the most 404s."""
    return top_paths(not_found_requests(requests, status), k)


def top_not_found_hosts(
    requests: DataFrame, k: int = TOP_HOSTS, status: int = NOT_FOUND
) -> DataFrame:
    """Return the ``k`` hosts with the most 404s, breaking ties by host ascending, nulls first."""
    counts = host_counts(not_found_requests(requests, status))
    return counts.orderBy(desc("count"), "host").limit(k)


def daily_not_found(
    requests: DataFrame, by: DayUnit = "day", status: int = NOT_FOUND
) -> DataFrame:
    """Count 404s per day."""
    return daily_requests(not_found_requests(requests, status), by)


def top_not_found_days(
    requests: DataFrame, k: int = TOP_DAYS, by: DayUnit = "day", status: int = NOT_FOUND
) -> DataFrame:
    """Return the ``k`` days with the most 404s, breaking ties by earliest day."""
    return daily_not_found(requests, by, status).orderBy(desc("count"), "day").limit(k)


def hourly_not_found(requests: DataFrame, status: int = NOT_FOUND) -> DataFrame:
    """Count 404s per hour of the day across all days."""
    hour = F.hour("time").alias("hour")
    return not_found_requests(requests, status).groupBy(hour).count().orderBy("hour")


def not_found_report(requests: DataFrame, status: int = NOT_FOUND) -> DataFrame:
    """Combine the total, three top-k lists and two time series into one table in a single pass.

    ``report`` names the equivalent standalone function. ``position`` orders a top-k list by count
    and a time series by day or hour. The total row is present even when the count is zero.
    """
    total = _report_entry("not_found_count", 1)
    entries = array(
        total,
        _report_entry("top_not_found_paths", TOP_PATHS, text=col("path")),
        _report_entry("top_not_found_hosts", TOP_HOSTS, text=col("host")),
        _report_entry("top_not_found_days", TOP_DAYS, number=day()),
        _report_entry("daily_not_found", _MAX_SERIES_LENGTH, number=day()),
        _report_entry("hourly_not_found", _MAX_SERIES_LENGTH, number=F.hour("time")),
    )
    zero_total = requests.sparkSession.range(1).select(inline(array(total)), lit(0))
    counts = (
        not_found_requests(requests, status)
        .select(inline(entries), lit(1).alias("count"))
        .union(zero_total)
        .groupBy("report", "length", "number", "text")
        .agg(F.sum("count").alias("count"))
    )
    order = [when(col("report").startswith("top_"), -col("count")), "number", "text"]
    return (
        top_per_group(
            counts, ["report"], order, max(TOP_PATHS, TOP_HOSTS, _MAX_SERIES_LENGTH)
        )
        .filter(col("rank") <= col("length"))
        .select(
            "report",
            col("rank").alias("position"),
            coalesce("text", col("number").cast("string")).alias("item"),
            "count",
        )
    )


def _report_entry(
    report_name: str,
    max_rows: int,
    number: Column | None = None,
    text: Column | None = None,
) -> Column:
    """Build a request's grouping key for one section of the combined report."""
    return struct(
        lit(report_name).alias("report"),
        lit(max_rows).alias("length"),
        lit(number).cast("int").alias("number"),
        lit(text).cast("string").alias("text"),
    )
