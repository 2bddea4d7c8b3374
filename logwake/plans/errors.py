"""Queries for 404 errors, outages, server health and site files."""

from pyspark.sql import DataFrame, SparkSession

from logwake.operators import broken_links, hotspots, incidents, not_found
from logwake.operators import site_files as files
from logwake.plans.inputs import load_requests
from logwake.sources.tables import read_table


def not_found_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests with a 404 status."""
    return not_found.not_found_requests(load_requests(spark, data_dir))


def not_found_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests with a 404 status."""
    return not_found.not_found_count(load_requests(spark, data_dir))


def not_found_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct paths that returned a 404."""
    return not_found.not_found_paths(load_requests(spark, data_dir))


def top_not_found_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 paths by 404 count."""
    return not_found.top_not_found_paths(load_requests(spark, data_dir))


def top_not_found_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 hosts by 404 count."""
    return not_found.top_not_found_hosts(load_requests(spark, data_dir))


def daily_not_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 404s per day of the month."""
    return not_found.daily_not_found(load_requests(spark, data_dir))


def top_not_found_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 days of the month by 404 count."""
    return not_found.top_not_found_days(load_requests(spark, data_dir))


def hourly_not_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 404s per hour of the day."""
    return not_found.hourly_not_found(load_requests(spark, data_dir))


def not_found_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the 404 total, rankings and time series into one report."""
    return not_found.not_found_report(load_requests(spark, data_dir))


def broken_link_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the likely referring page for each broken link."""
    return broken_links.broken_link_sources(load_requests(spark, data_dir))


def not_found_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the cause of each file's 404s using its publishing history."""
    site_files = read_table(spark, data_dir, "site_files")
    return broken_links.not_found_causes(load_requests(spark, data_dir), site_files)


def not_found_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a redirect for each misspelt path."""
    site_files = read_table(spark, data_dir, "site_files")
    return broken_links.not_found_suggestions(
        load_requests(spark, data_dir), site_files
    )


def not_found_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly 404 spikes relative to the previous week."""
    return incidents.not_found_spikes(load_requests(spark, data_dir))


def path_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of repeated failures on previously working paths."""
    return incidents.path_outages(load_requests(spark, data_dir))


def hourly_server_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each server's hourly status distribution and error rate against its peers."""
    return incidents.hourly_server_health(load_requests(spark, data_dir, "server"))


def server_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than one hour in each server's log."""
    return incidents.server_silences(load_requests(spark, data_dir, "server"))


def unused_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that are online but were never served."""
    site_files = read_table(spark, data_dir, "site_files")
    return files.unused_files(load_requests(spark, data_dir), site_files)


def aborted_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with incomplete downloads."""
    site_files = read_table(spark, data_dir, "site_files")
    return files.aborted_downloads(load_requests(spark, data_dir), site_files)


def error_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the broadest server/host/section slices with unusually high error rates per date."""
    return hotspots.error_hotspots(load_requests(spark, data_dir, "server"))
