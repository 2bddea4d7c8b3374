"""Strict parsing of all fields in the Common and Combined Log Formats."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    isnotnull,
    length,
    lit,
    nullif,
    regexp_extract,
    split,
    substr,
    substring_index,
    when,
)

from logwake.functions import clf, clock

# Capture groups: the three leading fields, the request line, and everything after it.
RECORD_PATTERN = (
    r'(?s)^(\S+ \S+ \S+) \[\S{20} [+-]\d{4}\] "(.*?)" '
    r'(\d{3} (?:\d{1,18}|-)(?: "[^"]*" "[^"]*")?)\s*\z'
)
# Capture groups: method, target and protocol.
REQUEST_PATTERN = r"(?s)^(\S+) (.+?)(?: (HTTP/\S+))?\z"


def parse_full_record(lines: DataFrame) -> DataFrame:
    """Replace ``value`` with a ``valid`` flag and all parsed fields, converting the time to UTC.

    A line is valid if it fully matches the format and has a valid timestamp. All fields of an
    invalid line are null, as is any field that is missing or logged as ``-``.
    """
    line = col("value")
    timestamp = col("_stamp")
    request = col("_request")
    parsed = lines.withColumns(
        {
            "_stamp": clf.timestamp(line),
            "_words": split(line, " ", 4),
            "_request": regexp_extract(line, RECORD_PATTERN, 2),
            # Status and size, then the referrer, a separator and the user agent if present.
            "_ending": split(regexp_extract(line, RECORD_PATTERN, 3), '"'),
        }
    )
    utc_seconds = clock.to_seconds(
        clf.parse_local_time(timestamp)
    ) - clf.utc_offset_seconds(timestamp)
    parsed = parsed.withColumns(
        {
            "_utc_time": clock.from_seconds(utc_seconds),
            "_numbers": split(get("_ending", 0), " "),
            "_target": nullif(regexp_extract(request, REQUEST_PATTERN, 2), lit("")),
        }
    )
    method = when(isnotnull("_target"), substring_index(request, " ", 1))
    protocol = substr(request, length(method) + length("_target") + 3)
    fields = {
        "host": _get_field("_words", 0),
        "ident": _get_field("_words", 1),
        "auth_user": _get_field("_words", 2),
        "utc_time": col("_utc_time"),
        "method": method,
        "target": col("_target"),
        "protocol": nullif(protocol, lit("")),
        "status": _get_field("_numbers", 0).try_cast("int"),
        "content_size": _get_field("_numbers", 1).try_cast("bigint"),
        "referrer": _get_field("_ending", 1),
        "agent": _get_field("_ending", 3),
    }
    is_valid = isnotnull("_utc_time") & (get("_ending", 0) != "")
    return parsed.select(
        *(name for name in lines.columns if name != "value"),
        is_valid.alias("valid"),
        *(when(is_valid, field).alias(name) for name, field in fields.items()),
    )


def _get_field(array_col: str, index: int) -> Column:
    return nullif(get(array_col, index), lit("-"))
