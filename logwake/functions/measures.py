"""Aggregate expressions for the request table, with the column aliases shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if

from logwake.functions import outcomes


def requests() -> Column:
    """Count all rows, including duplicate and malformed ones, as ``requests``."""
    return count("*").alias("requests")


def not_found() -> Column:
    """Count 404 responses as ``not_found``."""
    return count_if(outcomes.is_not_found()).alias("not_found")


def sum_bytes() -> Column:
    """Sum response sizes as ``bytes``."""
    return F.sum("content_size").alias("bytes")


def count_unique_hosts() -> Column:
    """Return the exact distinct count of non-null hosts as ``unique_hosts``."""
    return count_distinct("host").alias("unique_hosts")


def sum_measures(*names: str) -> list[Column]:
    """Sum pre-aggregated measures, preserving their column names."""
    return [F.sum(name).alias(name) for name in names]
