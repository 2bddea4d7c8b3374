"""Queries that run a streaming job on the available feed data and read back its output table."""

from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from logwake.sources.feed import read_feed
from logwake.sources.scratch import new_scratch_path
from logwake.sources.tables import read_table, table_path
from logwake.streaming import (
    daily_hosts,
    host_bans,
    live_visits,
    missing_files,
    not_found_alerts,
    recoveries,
    status_windows,
    top_not_found,
)


def stream_status_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per status in hourly windows, separating out late records."""
    return _run_streaming_job(status_windows, spark, data_dir)


def stream_not_found_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect 10-minute windows with a high 404 rate."""
    return _run_streaming_job(not_found_alerts, spark, data_dir)


def stream_daily_unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact unique host counts and requests per host for each date."""
    return _run_streaming_job(daily_hosts, spark, data_dir)


def stream_top_not_found_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the top 20 paths by running 404 count."""
    return _run_streaming_job(top_not_found, spark, data_dir)


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests into visits, merging visits when a late record bridges the gap."""
    return _run_streaming_job(live_visits, spark, data_dir)


def stream_missing_file_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect 404s for files that are listed as online."""
    site_files = read_table(spark, data_dir, "site_files")
    return _run_streaming_job(missing_files, spark, data_dir, site_files=site_files)


def stream_error_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match server errors to subsequent successful retries."""
    return _run_streaming_job(recoveries, spark, data_dir)


def stream_host_bans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate bans for hosts that probe for missing or forbidden paths."""
    return _run_streaming_job(host_bans, spark, data_dir)


def _run_streaming_job(
    job: ModuleType, spark: SparkSession, data_dir: str, **tables: DataFrame
) -> DataFrame:
    output_dir = new_scratch_path(spark, "stream")
    feed = read_feed(spark, table_path(data_dir, "log_feed"))
    job.start(feed, output_dir, **tables).awaitTermination()
    return job.read(spark, output_dir)
