"""Input loaders for queries. Spark parses only the fields that a query uses."""

from pyspark.sql import DataFrame, SparkSession

from logwake.operators import ingest
from logwake.sources.tables import read_table


def load_lines(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Load archived log lines with ``line_id``, any ``extra_columns`` and ``value``."""
    return read_table(spark, data_dir, "access_log").select(
        "line_id", *extra_columns, "value"
    )


def load_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse archived log lines without cleaning them."""
    return ingest.parse_access_log(load_lines(spark, data_dir))


def load_requests(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Load cleaned requests from the archive, with ``line_id`` and any ``extra_columns``."""
    return ingest.prepare_requests(load_lines(spark, data_dir, *extra_columns))
