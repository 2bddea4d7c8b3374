"""Approximate queries that trade a small, bounded error for less shuffling."""

from pyspark.sql import DataFrame, SparkSession

from logwake.jobs import host_sketches
from logwake.operators import estimates
from logwake.plans.inputs import load_lines, load_requests
from logwake.sources.scratch import new_scratch_path


def approx_unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique hosts per date, week, month and overall from stored daily sketches."""
    output_dir = new_scratch_path(spark, "host-sketches")
    host_sketches.add_lines(load_lines(spark, data_dir), output_dir)
    return host_sketches.read_unique_hosts(spark, output_dir)


def approx_hosts_per_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of unique hosts per path."""
    return estimates.approx_hosts_per_path(load_requests(spark, data_dir))


def approx_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of response size per status."""
    return estimates.approx_size_percentiles(load_requests(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which hosts, paths and 404 paths account for a large share of traffic."""
    return estimates.approx_heavy_hitters(load_requests(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of hosts shared by each pair of site sections."""
    return estimates.approx_audience_overlap(load_requests(spark, data_dir))
