"""Active host counts and cohort retention over time.

Requests are first deduplicated by host and date or week, which keeps per-host windows small.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from logwake.functions import clock
from logwake.operators.daily import with_request_date

WEEK_DAYS = 7
MONTH_DAYS = 28


def active_hosts_by_date(requests: DataFrame) -> DataFrame:
    """Count active and new hosts per date, with exact rolling 7-day and 28-day distinct counts.

    Within a rolling window, a host is counted once, by its latest active date. Each active date
    therefore covers the days until the host's next one, which makes the counts additive and avoids
    a distinct count over 28 copies of the data.
    """
    host_window = Window.partitionBy("host").orderBy("date")
    days_until_next = datediff(lead("date").over(host_window), "date")
    host_counts = (
        with_request_date(requests, "host")
        .select("host", "date")
        .distinct()
        .select(
            "date",
            lag("date").over(host_window).isNull().alias("is_new"),
            least(days_until_next, lit(MONTH_DAYS)).alias("days"),
        )
        .groupBy("date", "is_new", "days")
        .count()
    )
    age = col("age")
    return (
        host_counts.withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("date", age).alias("date"))
        .agg(
            _count_hosts_where(age == 0).alias("daily_hosts"),
            _count_hosts_where((age == 0) & col("is_new")).alias("new_hosts"),
            _count_hosts_where(age < WEEK_DAYS).alias("hosts_7d"),
            F.sum("count").alias("hosts_28d"),
        )
        .filter("daily_hosts > 0")
    )


def weekly_host_retention(requests: DataFrame) -> DataFrame:
    """Compute weekly retention for each cohort of hosts first seen in the same week."""
    weeks_later = (datediff("week", "cohort_week") / WEEK_DAYS).cast("int")
    return (
        with_request_date(requests, "host")
        .select("host", clock.truncate_to_week(col("date")).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("host")))
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(count("*").alias("active_hosts"))
        # Every host in a cohort is active in its first week, so the maximum is the cohort size.
        .withColumn(
            "cohort_hosts",
            F.max("active_hosts").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_hosts") / col("cohort_hosts"))
    )


def _count_hosts_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))
