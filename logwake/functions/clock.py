"""Arithmetic on wall-clock timestamps.

``date_trunc``, ``unix_timestamp`` and ``timestamp_diff`` convert a ``timestamp_ntz`` using the
session time zone, which shifts times that fall in a daylight-saving gap. These functions do not.
"""

from pyspark.sql import Column
from pyspark.sql.functions import ceil, expr, lit, pmod, trunc

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_seconds(time: Column) -> Column:
    """Convert a whole-second timestamp to epoch seconds, without time zone conversion."""
    return (time - expr(_EPOCH)).cast("bigint")


def ceil_seconds(time: Column) -> Column:
    """Convert a timestamp to epoch seconds, rounding fractional seconds up."""
    return ceil((time - expr(_EPOCH)).cast("decimal(20, 6)")).cast("bigint")


def from_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of ``to_seconds``."""
    return expr(_EPOCH) + seconds.cast("interval second")


def floor_to(seconds: Column, bucket_size: int) -> Column:
    """Round ``seconds`` down to a multiple of ``bucket_size``."""
    return seconds - pmod(seconds, lit(bucket_size))


def date_of(seconds: Column) -> Column:
    """Convert epoch seconds to a calendar date."""
    return from_seconds(seconds).cast("date")


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return from_seconds(floor_to(to_seconds(time), HOUR))


def truncate_to_week(date: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date, "week")
