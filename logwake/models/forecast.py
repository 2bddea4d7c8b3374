"""Forecast each server's hourly requests from its daily and weekly seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    median,
    percentile,
    pmod,
    sequence,
)

from logwake.functions import clock, measures
from logwake.primitives.sequences import hour_chunk, to_timed_events
from logwake.sources.scratch import checkpoint


def hourly_requests(requests: DataFrame) -> DataFrame:
    """Count ``requests`` per ``server`` and hour, where ``second`` is the start of the hour."""
    hour = hour_chunk().alias("second")
    return to_timed_events(requests).groupBy("server", hour).agg(measures.requests())


def forecast_week(hourly: DataFrame, start: int) -> DataFrame:
    """Forecast requests for each known server over the 168 hours from ``start`` (in seconds).

    The forecast is the server's median daily total for that weekday times that hour's share of its
    traffic, which is robust to a single spike or outage. All hours before ``start`` are used. Idle
    days count as 0 in weeks with traffic. Weeks with no traffic carry no seasonal signal and are
    excluded.
    """
    offset = col("second") - start
    calendar_cols = {"day": floor(offset / clock.DAY), "hour": pmod(offset, clock.DAY)}
    weekday = pmod("day", lit(7)).alias("weekday")
    window = Window.partitionBy("server")
    history = hourly.filter(offset < 0).withColumns(calendar_cols)

    active_days = history.groupBy("server", "day").agg(
        *measures.sum_measures("requests")
    )
    week_start = col("day") - weekday
    daily = (
        active_days.withColumn("first_day", F.min("day").over(window))
        .withColumn("any_day", explode(sequence(week_start, week_start + 6)))
        .filter("any_day >= first_day")
        .groupBy("server", "any_day")
        .agg(expr("sum(if(any_day = day, requests, 0)) AS requests"))
        .withColumnRenamed("any_day", "day")
    )
    by_weekday = daily.groupBy("server", weekday).agg(
        median("requests").alias("on_weekday")
    )
    overall = daily.groupBy("server").agg(median("requests").alias("on_any_day"))

    # Cap each day's weight at the median so that spikes do not skew the hourly profile.
    damping = least(
        lit(1.0), percentile("that_day", 0.5).over(window) / col("that_day")
    )
    by_hour = (
        history.withColumn(
            "that_day", F.sum("requests").over(Window.partitionBy("server", "day"))
        )
        .withColumn("weight", col("requests") * damping)
        .groupBy("server", "hour")
        .agg(*measures.sum_measures("weight"))
        .withColumn("share", col("weight") / F.sum("weight").over(window))
    )
    forecast = coalesce("on_weekday", "on_any_day") * coalesce("share", lit(0.0))
    first_hour = lit(start).cast("bigint")
    hours = sequence(first_hour, first_hour + clock.WEEK - 1, lit(clock.HOUR))
    return (
        overall.withColumn("second", explode(hours))
        .withColumns(calendar_cols)
        .select("*", weekday)
        .join(by_weekday, ["server", "weekday"], "left")
        .join(by_hour, ["server", "hour"], "left")
        .select("server", "second", forecast.alias("forecast"))
    )


def hourly_traffic_forecast(requests: DataFrame) -> DataFrame:
    """Backtest on the log's last seven dates, returning ``forecast`` and ``actual`` requests."""
    hourly = checkpoint(hourly_requests(requests))
    last_midnight = (
        hourly.agg(clock.floor_to(F.max("second"), clock.DAY)).first()[0] or 0
    )
    return (
        forecast_week(hourly, start=last_midnight + clock.DAY - clock.WEEK)
        .join(hourly, ["server", "second"], "left")
        .select(
            "server",
            clock.from_seconds(col("second")).alias("hour_start"),
            coalesce("requests", lit(0)).alias("actual"),
            "forecast",
        )
    )


def forecast_error(forecast: DataFrame) -> dict[str, float | None]:
    """Return the MAE of the hourly totals across all servers, and their actual mean for scale."""
    return (
        forecast.groupBy("hour_start")
        .agg(*measures.sum_measures("actual", "forecast"))
        .agg(
            avg(F.abs(col("actual") - col("forecast"))).alias("mean_absolute_error"),
            avg("actual").alias("mean_actual"),
        )
        .first()
        .asDict()
    )
