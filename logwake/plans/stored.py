"""Queries that run a batch job in a new scratch directory and read back its output table."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from logwake.jobs import (
    daily_summary,
    date_store,
    feed_merge,
    host_profiles,
    publication,
    retention,
    warehouse,
)
from logwake.plans.inputs import load_lines
from logwake.sources.metrics import report_metrics
from logwake.sources.scratch import new_scratch_path
from logwake.sources.store import Store
from logwake.sources.tables import read_table


def store_requests_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write requests partitioned by date, rerun the latest date and summarize the output."""
    lines = load_lines(spark, data_dir)
    output_dir = new_scratch_path(spark, "requests-by-date")
    date_store.store_requests(lines, output_dir)
    if dates := date_store.list_stored_dates(spark, output_dir):
        date_store.store_requests(lines, output_dir, dates[-1])
    return date_store.summarize_store(spark, output_dir)


def merge_feed_into_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request table from the archive, merge in the feed and return the result."""
    output_dir = new_scratch_path(spark, "merged-requests")
    feed_merge.build_table(load_lines(spark, data_dir), output_dir)
    feed_merge.merge_feed(read_table(spark, data_dir, "log_feed"), output_dir)
    return Store(spark, output_dir).read(feed_merge.REQUESTS)


def refresh_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the archive's daily summary, refresh it from the feed and return the result."""
    output_dir = new_scratch_path(spark, "daily-traffic")
    daily_summary.add_archive(load_lines(spark, data_dir), output_dir)
    daily_summary.add_feed(read_table(spark, data_dir, "log_feed"), output_dir)
    return Store(spark, output_dir).read(daily_summary.SUMMARY)


def upsert_host_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build host profiles from the archive, upsert from the feed and return the result."""
    output_dir = new_scratch_path(spark, "host-profiles")
    host_profiles.add_archive(load_lines(spark, data_dir), output_dir)
    host_profiles.add_feed(read_table(spark, data_dir, "log_feed"), output_dir)
    return host_profiles.read_profiles(spark, output_dir)


def build_request_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive and feed into a star schema and return facts joined to hosts and paths."""
    output_dir = new_scratch_path(spark, "warehouse")
    warehouse.load_archive(load_lines(spark, data_dir), output_dir)
    warehouse.load_feed(read_table(spark, data_dir, "log_feed"), output_dir)
    return warehouse.read_requests(spark, output_dir)


def expire_old_requests(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime.datetime = datetime.datetime(2024, 3, 25),
) -> DataFrame:
    """Apply retention to the request table and return totals for both storage tiers.

    Expires archived requests at ``cutoff``, loads the feed, then runs the next week's expiry twice.
    """
    output_dir = new_scratch_path(spark, "retained-requests")
    retention.add_archive(load_lines(spark, data_dir), output_dir)
    retention.expire_requests(spark, output_dir, cutoff)
    retention.add_feed(read_table(spark, data_dir, "log_feed"), output_dir)
    for _ in range(2):
        retention.expire_requests(
            spark, output_dir, cutoff + datetime.timedelta(weeks=1)
        )
    return retention.read_totals(spark, output_dir)


def publish_pseudonymous_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return requests for external analysts, replacing hosts with numeric IDs."""
    output_dir = new_scratch_path(spark, "published-log")
    counts = publication.publish_log(load_lines(spark, data_dir), output_dir)
    report_metrics(spark, "publish_pseudonymous_log", counts)
    return publication.read_published(spark, output_dir)
