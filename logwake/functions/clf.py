"""Parse fields from Common Log Format lines.

The format is ``host ident user [time offset] "method target protocol" status size``. Each field
has its own regex, so intact fields can still be extracted from a malformed line, and Spark prunes
the regexes for fields that a query does not use.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    lit,
    nullif,
    regexp_extract,
    substring,
    substring_index,
    try_make_timestamp_ntz,
    when,
)

# Each field is the first capture group of its pattern's first match.
HOST_PATTERN = r"^(\S+)\s"
TIMESTAMP = r"\[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]"
PATH_PATTERN = r'\]\s+"\w+\s+(\S+)\s+HTTP[^"]*"'
STATUS_PATTERN = r'"\s+(\d+)(?:\s+\S+)?\s*\z'
CONTENT_SIZE_PATTERN = r'"\s+\S+\s+(\d+)\s*\z'

# Month abbreviations used in log timestamps, in calendar order.
MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]


def host(line: Column) -> Column:
    """Extract the client hostname or IP address, or null if missing."""
    return _extract_group(line, HOST_PATTERN)


def timestamp(line: Column) -> Column:
    """Extract the ``dd/Mon/yyyy:HH:mm:ss +zzzz`` timestamp string, or null if missing."""
    return _extract_group(line, TIMESTAMP)


def path(line: Column) -> Column:
    """Extract the raw request target; empty if it contains a space or no protocol follows it."""
    return coalesce(regexp_extract(line, PATH_PATTERN, 1), lit(""))


def status(line: Column) -> Column:
    """Extract the HTTP status code, or null if it is missing or overflows an int."""
    candidates = (_trailing_fields(line), line)
    return coalesce(
        *(
            regexp_extract(text, STATUS_PATTERN, 1).try_cast("int")
            for text in candidates
        )
    )


def content_size(line: Column) -> Column:
    """Extract the response size in bytes, or null if it is ``-``, missing or overflows a bigint."""
    candidates = (_trailing_fields(line), line)
    return coalesce(
        *(_extract_group(text, CONTENT_SIZE_PATTERN) for text in candidates)
    ).try_cast("bigint")


def ends_in_digit(line: Column) -> Column:
    """Check whether the line ends in an ASCII digit, as it does when a size was logged."""
    return substring(line, -1, 1).between("0", "9")


def parse_local_time(raw_timestamp: Column) -> Column:
    """Parse a log timestamp as local time, ignoring its UTC offset. Return null if it is invalid.

    The timestamp is built from its components because Spark's format parsers either apply the
    session time zone or fail the job on an invalid date.
    """
    day = _extract_int(raw_timestamp, 1, 2)
    year = _extract_int(raw_timestamp, 8, 4)
    hour, minute, second = (
        _extract_int(raw_timestamp, start, 2) for start in (13, 16, 19)
    )
    month = array_position(lit(MONTHS), substring(raw_timestamp, 4, 3)).cast("int")
    time = try_make_timestamp_ntz(year, month, day, hour, minute, second)
    return when((year >= 1) & (second <= 59), time)


def utc_offset_seconds(raw_timestamp: Column) -> Column:
    """Return a log timestamp's UTC offset in seconds, positive when ahead of UTC."""
    sign = when(substring(raw_timestamp, 22, 1) == "-", -1).otherwise(1)
    return sign * (
        _extract_int(raw_timestamp, 23, 2) * 3600
        + _extract_int(raw_timestamp, 25, 2) * 60
    )


def _extract_group(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def _extract_int(text: Column, start: int, length: int) -> Column:
    return substring(text, start, length).try_cast("int")


def _trailing_fields(line: Column) -> Column:
    """Return the last three fields, a fast path to the status and size of a well-formed line."""
    return substring_index(line, " ", -3)
