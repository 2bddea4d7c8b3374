"""Date-partitioned request table, with a quarantine for invalid lines."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, isnull, when

from logwake.functions import clf
from logwake.operators.ingest import REQUEST_SCHEMA, prepare_requests
from logwake.primitives.filters import with_pushdown_barrier
from logwake.sources.store import Store, Table

TARGETS = ("requests", "quarantine")
_TARGET_EXPR = "IF(reason IS NULL, 'requests', 'quarantine')"

# Both targets are partitions of the same table, so they can be written in a single pass.
LINES = Table(
    "lines",
    f"line_id bigint, {REQUEST_SCHEMA}, value string, reason string, date date",
    partition_by=f"concat_ws('-', {_TARGET_EXPR}, CAST(date AS STRING))",
)


def store_requests(
    lines: DataFrame, folder: str, date: datetime.date | None = None
) -> None:
    """Store each line as a request, or quarantine it if its host, time or status is missing.

    By default both targets are fully overwritten. If ``date`` is given, only its partitions are,
    so a date can be reprocessed at any time. Readers see the old rows until the write commits.
    """
    store = Store(lines.sparkSession, folder)
    if date is None:
        store.replace(LINES, _validate_lines(lines))
    else:
        partitions = [f"{target}-{date}" for target in TARGETS]
        store.replace(LINES, _validate_lines_for_date(lines, date), partitions)
    store.commit()


def list_stored_dates(spark: SparkSession, folder: str) -> list[datetime.date]:
    """Return the dates that have stored requests, in ascending order."""
    name_parts = (
        name.partition("-") for name in Store(spark, folder).partitions(LINES)
    )
    return sorted(
        datetime.date.fromisoformat(day)
        for target, _, day in name_parts
        if target == "requests"
    )


def read_date(spark: SparkSession, folder: str, date: datetime.date) -> DataFrame:
    """Read the requests for one date, scanning only that partition."""
    return (
        Store(spark, folder)
        .read(LINES, [f"requests-{date}"])
        .drop("value", "reason", "date")
    )


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read quarantined lines with their ``reason`` and ``date`` (null if the time is missing)."""
    store = Store(spark, folder)
    partitions = [
        name for name in store.partitions(LINES) if name.startswith("quarantine")
    ]
    return store.read(LINES, partitions).select("line_id", "value", "reason", "date")


def summarize_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and line id range per request date and per quarantine reason."""
    bucket = coalesce("reason", col("date").cast("string"))
    return (
        Store(spark, folder)
        .read(LINES)
        .groupBy(expr(_TARGET_EXPR).alias("target"), bucket.alias("bucket"))
        .agg(
            count("*").alias("row_count"),
            F.min("line_id").alias("min_line_id"),
            F.max("line_id").alias("max_line_id"),
        )
    )


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Parse lines and add ``date``. Invalid rows also get a ``reason`` and the raw ``value``."""
    reason = (
        when(isnull("host"), "no_host")
        .when(isnull("time"), "no_time")
        .when(isnull("status"), "no_status")
    )
    return (
        prepare_requests(lines.select("line_id", "value", col("value").alias("line")))
        .withColumns({"reason": reason, "date": col("time").cast("date")})
        .withColumn("value", when(isnotnull("reason"), col("line")))
        .drop("line")
    )


def _validate_lines_for_date(lines: DataFrame, date: datetime.date) -> DataFrame:
    """Run ``_validate_lines`` for one date. A substring prefilter avoids parsing other dates."""
    timestamp_prefix = f"[{date.day:02d}/{clf.MONTHS[date.month - 1]}/{date.year:04d}:"
    rows = _validate_lines(lines.filter(col("value").contains(timestamp_prefix)))
    return with_pushdown_barrier(rows, "date").filter(col("date") == date.isoformat())
