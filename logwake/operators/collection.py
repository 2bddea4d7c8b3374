"""Log collection health checks: delivery latency, duplicate deliveries and clock faults."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    lag,
    lit,
    row_number,
)

from logwake.functions import clock, measures
from logwake.operators.daily import with_request_date
from logwake.operators.ingest import prepare_requests


def feed_delivery_report(feed: DataFrame) -> DataFrame:
    """Report line counts, duplicate deliveries and delivery latency per server and shipping date.

    Lines with an event time are bucketed by delay; ``early`` counts those shipped before their
    event time. Use this report to choose the watermark delay for streaming reports.
    """
    delay = col("delay")
    lines = (
        prepare_requests(feed)
        .groupBy("line_id", "server", "shipped_at", "time")
        .agg((count("*") - 1).alias("repeats"))
    )
    shipped_at = clock.ceil_seconds(col("shipped_at"))
    logged_at = clock.to_seconds(col("time"))
    return (
        lines.withColumn("delay", shipped_at - logged_at)
        .groupBy("server", col("shipped_at").cast("date").alias("date"))
        .agg(
            count("*").alias("lines"),
            *measures.sum_measures("repeats"),
            count_if(delay < 0).alias("early"),
            count_if(delay.between(0, clock.MINUTE)).alias("within_minute"),
            count_if(delay.between(clock.MINUTE + 1, clock.HOUR)).alias("within_hour"),
            count_if(delay > clock.HOUR).alias("later"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def detect_clock_faults(requests: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Find groups of lines with outlier timestamps in each log file, e.g. after a clock reset.

    Each file's dates are split into runs at gaps longer than ``max_gap_days``. The run with the
    most lines (the latest on ties) is assumed correct, and all other runs are reported.
    """
    file_keys = ["server", "log_file"]
    agg_exprs = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("lines").alias("lines"),
        F.min("first_line_id").alias("first_line_id"),
    ]
    time = col("time")
    daily_stats = (
        with_request_date(requests)
        .withColumns({"first_time": time, "last_time": time, "lines": lit(1)})
        .withColumnRenamed("line_id", "first_line_id")
        .groupBy(*file_keys, "date")
        .agg(*agg_exprs)
    )
    date_window = Window.partitionBy(*file_keys).orderBy("date")
    is_new_run = datediff("date", lag("date").over(date_window)) > max_gap_days
    size_window = Window.partitionBy(*file_keys).orderBy(desc("lines"), desc("run"))
    return (
        daily_stats.withColumn("run", count_if(is_new_run).over(date_window))
        .groupBy(*file_keys, "run")
        .agg(*agg_exprs)
        .withColumn("place", row_number().over(size_window))
        .filter("place > 1")
        .drop("run", "place")
    )
