"""Builders for small test inputs. All hosts, paths and lines are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from logwake.functions.clf import MONTHS
from logwake.operators.ingest import prepare_requests
from logwake.sources.tables import SCHEMAS, table_path

START = datetime(2024, 3, 4, 9, 0, 0)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def time_at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return ``START`` plus the given offset."""
    return START + timedelta(seconds=seconds, **timedelta_kwargs)


def line(
    host="a.example", time=START, path="/", status=200, size=100, offset="-0400"
) -> str:
    """Build a Common Log Format line."""
    timestamp = f"{time.day:02d}/{MONTHS[time.month - 1]}/{time.year:04d}:{time:%H:%M:%S} {offset}"
    return f'{host} - - [{timestamp}] "GET {path} HTTP/1.1" {status} {size}'


def make_lines(spark: SparkSession, values: list[str | None]) -> DataFrame:
    """Create a DataFrame of raw lines with sequential ids starting at 0."""
    return make_df(spark, "line_id bigint, value string", list(enumerate(values)))


def make_requests(spark: SparkSession, values: list[str | None]) -> DataFrame:
    """Parse raw lines into a DataFrame of requests."""
    return prepare_requests(make_lines(spark, values))


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Create an Arrow table from rows and a DDL schema string."""
    fields = [
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    columns = [[row[index] for row in rows] for index in range(len(fields))]
    return pa.table(columns, schema=pa.schema(fields))


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), table_path(folder, name)
        )
    return str(folder)


def write_feed_file(feed_dir: Path, rows: list[tuple]) -> None:
    """Write a feed file atomically, so that a running stream never reads a partial file."""
    feed_dir.mkdir(exist_ok=True)
    temp_path = feed_dir / ".draft"
    pq.write_table(make_arrow_table(SCHEMAS["log_feed"], rows), temp_path)
    temp_path.rename(feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet")
