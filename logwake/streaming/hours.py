"""Hourly partitioning of stream state, so that a micro-batch reads only the partitions it can affect."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from logwake.functions import clock


def hour_partition_expr(time_col: str) -> str:
    """Return a SQL expression for a timestamp's hourly partition name. Names sort chronologically."""
    return f"concat(CAST({time_col} AS DATE), 'T', lpad(hour({time_col}), 2, '0'))"


def hour_partitions_around(
    df: DataFrame, time_col: str, seconds_before: int, seconds_after: int
) -> set[str]:
    """Return the hourly partition names that overlap the given range around any row's ``time_col``."""
    epoch_seconds = clock.to_seconds(col(time_col))
    hour_ranges = df.select(
        clock.floor_to(epoch_seconds - seconds_before, clock.HOUR).alias("first"),
        clock.floor_to(epoch_seconds + seconds_after, clock.HOUR).alias("last"),
    )
    hour_starts = hour_ranges.distinct().select(
        explode(sequence("first", "last", lit(clock.HOUR)))
    )
    hours = hour_starts.select(clock.from_seconds(col("col")).alias("start"))
    return {
        name
        for (name,) in hours.selectExpr(hour_partition_expr("start"))
        .distinct()
        .collect()
    }
