"""Queries for traffic volume, hosts, paths and trends over time."""

from pyspark.sql import DataFrame, SparkSession

from logwake.operators import audience, caching, daily, hosts, paths, volume
from logwake.operators.full_record import parse_full_record
from logwake.plans.inputs import load_lines, load_requests
from logwake.sources.tables import read_table


def request_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all requests."""
    return volume.request_count(load_requests(spark, data_dir))


def size_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, minimum and maximum of response sizes."""
    return volume.size_summary(load_requests(spark, data_dir))


def size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, mean and maximum response size."""
    return volume.size_stats(load_requests(spark, data_dir))


def size_percentiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact response size percentiles per file extension."""
    return volume.size_percentiles_by_type(load_requests(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and log-scaled request counts per status."""
    return volume.status_log_counts(load_requests(spark, data_dir))


def distinct_status_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct status codes."""
    return volume.distinct_status_count(load_requests(spark, data_dir))


def method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, hosts and errors per HTTP method and protocol."""
    return volume.method_counts(parse_full_record(load_lines(spark, data_dir)))


def cache_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cache hits and redundant bytes transferred per file extension."""
    return volume.cache_efficiency(load_requests(spark, data_dir))


def host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per host."""
    return hosts.host_counts(load_requests(spark, data_dir))


def frequent_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hosts with more than 10 requests."""
    return hosts.frequent_hosts(load_requests(spark, data_dir))


def unique_host_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique hosts."""
    return hosts.unique_host_count(load_requests(spark, data_dir))


def sample_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all requests from a deterministic 10% sample of hosts."""
    return hosts.sample_hosts(load_requests(spark, data_dir))


def traffic_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by client domain."""
    return hosts.traffic_by_domain(load_requests(spark, data_dir))


def traffic_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate IPv4 client traffic by network operator."""
    ip_blocks = read_table(spark, data_dir, "ip_blocks")
    return hosts.traffic_by_network(load_requests(spark, data_dir), ip_blocks)


def path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per path, sorted by descending count."""
    return paths.path_counts(load_requests(spark, data_dir))


def top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most requested paths."""
    return paths.top_paths(load_requests(spark, data_dir))


def path_popularity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request counts by popularity rank for the top 1,000 paths."""
    return paths.path_popularity_curve(load_requests(spark, data_dir))


def non_200_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-200 responses per path."""
    return paths.non_200_path_counts(load_requests(spark, data_dir))


def top_non_200_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 paths by non-200 response count."""
    return paths.top_non_200_paths(load_requests(spark, data_dir))


def bandwidth_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all paths by bytes served and compute their cumulative share."""
    return paths.bandwidth_concentration(load_requests(spark, data_dir))


def daily_top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 paths per date with their previous-day rank."""
    return paths.daily_top_paths(load_requests(spark, data_dir))


def trending_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paths with the largest week-over-week traffic increases and decreases."""
    return paths.trending_paths(load_requests(spark, data_dir))


def directory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic by directory, including all subdirectories."""
    return paths.directory_rollup(load_requests(spark, data_dir))


def query_parameter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count decoded query parameters per file."""
    return paths.query_parameter_counts(load_requests(spark, data_dir))


def daily_host_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the active hosts for each day of the month."""
    return daily.daily_host_pairs(load_requests(spark, data_dir))


def daily_unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique hosts per day of the month."""
    return daily.daily_unique_hosts(load_requests(spark, data_dir))


def daily_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per day of the month."""
    return daily.daily_requests(load_requests(spark, data_dir))


def daily_requests_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average requests per host for each day of the month."""
    return daily.daily_requests_per_host(load_requests(spark, data_dir))


def daily_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requests, unique hosts and requests per host for each day of the month."""
    return daily.daily_traffic_report(load_requests(spark, data_dir))


def traffic_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by calendar date, with a week-over-week comparison."""
    return daily.traffic_by_date(load_requests(spark, data_dir))


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by server, weekday and hour, including all subtotals."""
    return daily.traffic_cube(load_requests(spark, data_dir, "server"))


def active_hosts_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new hosts and daily, weekly and monthly active hosts per date."""
    return audience.active_hosts_by_date(load_requests(spark, data_dir))


def weekly_host_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention rates for each weekly cohort of new hosts."""
    return audience.weekly_host_retention(load_requests(spark, data_dir))


def cache_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the hit rate of a shared cache at each capacity."""
    return caching.cache_size_curve(load_requests(spark, data_dir))
