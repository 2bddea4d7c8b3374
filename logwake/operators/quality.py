"""Data quality checks to run on a log before relying on its reports."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    struct,
    xxhash64,
)

from logwake.functions import clf
from logwake.operators import ingest
from logwake.primitives.filters import with_pushdown_barrier
from logwake.sources.scratch import materialize


def null_line_count(lines: DataFrame) -> DataFrame:
    """Return the ``count`` of null lines. Empty lines are not counted as null."""
    return lines.agg(count_if(isnull("value")).alias("count"))


def lines_without_size(lines: DataFrame) -> DataFrame:
    """Return the lines that do not end in a digit, which account for most missing sizes."""
    return lines.filter(~clf.ends_in_digit(col("value")))


def incomplete_rows(parsed: DataFrame) -> DataFrame:
    """Return the parsed rows with a null field. Run this before filling missing sizes."""
    flagged = with_pushdown_barrier(
        parsed.withColumn("is_incomplete", _has_missing_field()), "is_incomplete"
    )
    return flagged.filter("is_incomplete").drop("is_incomplete")


def null_counts(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one row with the null count for each of ``columns`` (all columns by default)."""
    return rows.agg(
        *(count_if(isnull(name)).alias(name) for name in columns or rows.columns)
    )


def log_quality_report(lines: DataFrame) -> DataFrame:
    """Return one row of quality issue counts for raw lines, parsed rows and cleaned requests."""
    return fault_counts(requests_with_quality_flags(lines))


def requests_with_quality_flags(lines: DataFrame) -> DataFrame:
    """Build the request table in one pass, with each stage's flags in a ``faults`` struct."""
    raw_flags = struct(
        isnull("value").alias("null_lines"),
        (~clf.ends_in_digit(col("value"))).alias("lines_without_size"),
    )
    parsed = _add_fault_flags(
        ingest.parse_access_log(lines.withColumn("faults", raw_flags)),
        **{f"null_{name}": isnull(name) for name in ingest.PARSED_FIELDS},
        incomplete_rows=_has_missing_field(),
    )
    return _add_fault_flags(
        ingest.with_request_time(ingest.fill_missing_size(parsed)),
        null_size_after_fill=isnull("content_size"),
        null_time=isnull("time"),
    )


def fault_counts(checked: DataFrame) -> DataFrame:
    """Count the ``lines`` from ``requests_with_quality_flags``, in total and per quality flag."""
    flags = checked.select("faults.*")
    counts = (count_if(name).alias(name) for name in flags.columns)
    return flags.agg(count("*").alias("lines"), *counts)


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Find duplicate non-empty lines, with their occurrence and log file counts.

    Most lines are unique, so hashes are counted first and only lines with a duplicate hash are
    grouped by their full text.
    """
    hashed = lines.filter(col("value") != "").withColumn("hash", xxhash64("value"))
    duplicate_hashes = materialize(
        hashed.groupBy("hash").count().filter("count > 1").select("hash")
    )
    return (
        hashed.join(duplicate_hashes, "hash", "left_semi")
        .groupBy("value")
        .agg(
            count("*").alias("copies"),
            count_distinct("log_file").alias("log_files"),
            F.min("line_id").alias("first_line_id"),
        )
        .filter("copies > 1")
    )


def _has_missing_field() -> Column:
    return reduce(or_, map(isnull, ingest.PARSED_FIELDS))


def _add_fault_flags(rows: DataFrame, **flags: Column) -> DataFrame:
    flag_cols = (condition.alias(name) for name, condition in flags.items())
    return rows.withColumn("faults", struct("faults.*", *flag_cols))
