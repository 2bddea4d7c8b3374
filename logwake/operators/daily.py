"""Daily traffic aggregations in server local time. Days without requests are omitted."""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    dayofmonth,
    floor,
    isnotnull,
    try_divide,
    unix_date,
    when,
)

from logwake.functions import measures
from logwake.primitives.filters import filter_not_null

# "day" is the day of the month, aggregated across months; "date" is the calendar date.
DayUnit = Literal["day", "date"]


def day(by: DayUnit = "day") -> Column:
    """Return the request's ``day`` in the given unit, or null if ``time`` is null."""
    unit_exprs = {"day": dayofmonth("time"), "date": col("time").cast("date")}
    if by not in unit_exprs:
        raise ValueError(f"by must be 'day' or 'date', not {by!r}")
    return unit_exprs[by].alias("day")


def with_request_date(requests: DataFrame, *required_cols: str) -> DataFrame:
    """Add a calendar ``date`` column, dropping rows with a null in ``time`` or ``required_cols``."""
    return filter_not_null(requests, *required_cols, "time").withColumn(
        "date", day("date")
    )


def daily_host_pairs(requests: DataFrame, by: DayUnit = "day") -> DataFrame:
    """Return the distinct (host, day) pairs, excluding null hosts."""
    return filter_not_null(requests, "host").select("host", day(by)).distinct()


def daily_unique_hosts(requests: DataFrame, by: DayUnit = "day") -> DataFrame:
    """Return the exact ``count`` of distinct hosts per day."""
    return daily_host_pairs(requests, by).groupBy("day").count().orderBy("day")


def daily_requests(requests: DataFrame, by: DayUnit = "day") -> DataFrame:
    """Return the ``count`` of requests per day."""
    return requests.groupBy(day(by)).count().orderBy("day")


def daily_requests_per_host(requests: DataFrame, by: DayUnit = "day") -> DataFrame:
    """Return the average requests per host for each day, both unrounded and rounded down."""
    return daily_traffic_report(requests, by).select(
        "day", "avg_requests", "avg_requests_int"
    )


def daily_traffic_report(requests: DataFrame, by: DayUnit = "day") -> DataFrame:
    """Aggregate requests, unique hosts and requests per host for each day in a single pass."""
    return (
        requests.groupBy(day(by))
        .agg(measures.requests(), measures.count_unique_hosts(), _avg_requests())
        .withColumn("avg_requests_int", floor("avg_requests"))
        .orderBy("day")
    )


def traffic_by_date(requests: DataFrame) -> DataFrame:
    """Aggregate traffic and 404s per calendar date, with the week-over-week change in requests."""
    weekday_window = Window.partitionBy(F.weekday("date")).orderBy(unix_date("date"))
    dated_requests = when(isnotnull("date"), col("requests"))
    prev_week_requests = F.max(dated_requests).over(weekday_window.rangeBetween(-7, -7))
    return (
        requests.groupBy(day("date").alias("date"))
        .agg(
            measures.requests(),
            measures.count_unique_hosts(),
            _avg_requests(),
            measures.not_found(),
            measures.sum_bytes(),
        )
        .withColumn("weekly_change", col("requests") / prev_week_requests - 1)
    )


def traffic_cube(requests: DataFrame) -> DataFrame:
    """Aggregate requests, bytes and exact unique hosts by server, weekday (Monday is 1) and hour.

    All subtotals are included, with null for the rolled-up dimensions. The log is pre-aggregated
    to one row per host and dimension combination before it is expanded into eight grouping sets.
    """
    weekday = (F.weekday("time") + 1).alias("weekday")
    hour = F.hour("time").alias("hour")
    return (
        filter_not_null(requests, "time")
        .groupBy("server", weekday, hour, "host")
        .agg(measures.requests(), measures.sum_bytes())
        .cube("server", "weekday", "hour")
        .agg(*measures.sum_measures("requests", "bytes"), measures.count_unique_hosts())
    )


def _avg_requests() -> Column:
    return try_divide(count("*"), count_distinct("host")).alias("avg_requests")
