"""Queries that parse, validate and clean log lines."""

from pyspark.sql import DataFrame, SparkSession

from logwake.operators import collection, full_record, ingest, quality
from logwake.plans.inputs import load_lines, load_parsed, load_requests
from logwake.sources.tables import read_table


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the host, raw timestamp, path, status and size from each line."""
    return ingest.parse_access_log(load_lines(spark, data_dir))


def fill_missing_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed rows with missing response sizes filled with 0."""
    return ingest.fill_missing_size(load_parsed(spark, data_dir))


def with_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed rows with the raw timestamp converted to wall-clock time."""
    return ingest.with_request_time(load_parsed(spark, data_dir))


def prepare_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned, typed request table used by all reports."""
    return ingest.prepare_requests(load_lines(spark, data_dir))


def parse_full_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all fields from lines that pass strict validation, with timestamps in UTC."""
    return full_record.parse_full_record(load_lines(spark, data_dir))


def null_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null log lines."""
    return quality.null_line_count(load_lines(spark, data_dir))


def incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed rows with at least one missing field."""
    return quality.incomplete_rows(load_parsed(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each parsed field."""
    return quality.null_counts(load_parsed(spark, data_dir), ingest.PARSED_FIELDS)


def lines_without_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines that do not end in a digit."""
    return quality.lines_without_size(load_lines(spark, data_dir))


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues before and after cleaning."""
    return quality.log_quality_report(load_lines(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate log lines."""
    return quality.repeated_lines(load_lines(spark, data_dir, "log_file"))


def clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lines whose timestamps are outliers within their log file."""
    return collection.detect_clock_faults(
        load_requests(spark, data_dir, "server", "log_file")
    )


def feed_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery latency and duplicate deliveries per server and date."""
    return collection.feed_delivery_report(read_table(spark, data_dir, "log_feed"))
