"""Ingestion of raw log lines into the request table.

Parsing and cleaning are projections: they keep every row, support streaming DataFrames, and pass
through any other input columns, such as ``line_id`` and ``server``.
"""

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from logwake.functions import clf

PARSED_FIELDS = ("host", "timestamp", "path", "status", "content_size")
REQUEST_FIELDS = ("host", "path", "status", "content_size", "time")
REQUEST_SCHEMA = (
    "host string, path string, status int, content_size bigint, time timestamp_ntz"
)


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Replace ``value`` with its five parsed fields. Missing fields are null, or '' for the path."""
    fields = _get_parser_expressions(lines.sparkSession)
    return lines.withColumns({name: fields[name] for name in PARSED_FIELDS}).drop(
        "value"
    )


def fill_missing_size(parsed: DataFrame, default: int = 0) -> DataFrame:
    """Fill null ``content_size`` values, which servers log as ``-``, with ``default``."""
    return parsed.withColumn("content_size", coalesce("content_size", lit(default)))


def with_request_time(parsed: DataFrame) -> DataFrame:
    """Replace the ``timestamp`` string with a ``time`` column in server local time."""
    return parsed.withColumn(
        "time", _get_parser_expressions(parsed.sparkSession)["time"]
    ).drop("timestamp")


def prepare_requests(lines: DataFrame, cache: bool = False) -> DataFrame:
    """Parse, clean and cast raw lines into the request table used by the reports.

    Set ``cache`` to reuse the parsed result across reports; call ``unpersist`` on it afterwards.
    """
    requests = with_request_time(fill_missing_size(parse_access_log(lines)))
    return requests.cache() if cache else requests


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate an at-least-once feed by ``line_id``.

    Duplicates can arrive arbitrarily late, so a streaming query keeps every id in state.
    """
    return feed.dropDuplicates(["line_id"])


@lru_cache(maxsize=1)
def _get_parser_expressions(spark: SparkSession) -> dict[str, Column]:
    """Return the parser's column expressions, cached per session to avoid many JVM calls."""
    line = col("value")
    return {
        "host": clf.host(line),
        "timestamp": clf.timestamp(line),
        "path": clf.path(line),
        "status": clf.status(line),
        "content_size": clf.content_size(line),
        "time": clf.parse_local_time(col("timestamp")),
    }
