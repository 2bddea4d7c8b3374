"""Queries on visits, navigation and automated clients."""

from pyspark.sql import DataFrame, SparkSession

from logwake.operators import automation, campaigns, navigation
from logwake.operators import visits as visiting
from logwake.plans.inputs import load_requests
from logwake.sources.metrics import report_metrics
from logwake.sources.scratch import materialize


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each host's requests into visits with a 30-minute inactivity timeout."""
    return visiting.visits(load_requests(spark, data_dir))


def peak_concurrent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent visits per date."""
    return visiting.peak_concurrent_visits(load_requests(spark, data_dir))


def download_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits at each funnel stage: home page, another page, download."""
    return visiting.download_funnel(load_requests(spark, data_dir))


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, entries, exits, bounce rate and dwell time per page."""
    return navigation.page_engagement(load_requests(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count direct transitions from one page to another."""
    return navigation.page_transitions(load_requests(spark, data_dir))


def top_page_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common three-page sequences."""
    return navigation.top_page_routes(load_requests(spark, data_dir))


def related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's top five co-occurring pages within a distance of three views."""
    return navigation.related_pages(load_requests(spark, data_dir))


def frequent_page_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or three pages viewed in the same visit."""
    return navigation.frequent_page_sets(load_requests(spark, data_dir))


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank in the transition graph."""
    return navigation.page_rank(load_requests(spark, data_dir))


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of clicks from the home page to each page."""
    return navigation.click_depth(load_requests(spark, data_dir))


def page_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect page communities in the transition graph and report their modularity."""
    links = navigation.page_links(load_requests(spark, data_dir))
    pages = materialize(navigation.page_communities(links))
    report_metrics(
        spark, "page_communities", navigation.community_modularity(links, pages)
    )
    return pages


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute document downloads to the campaign links that led to them."""
    return campaigns.campaign_attribution(load_requests(spark, data_dir))


def host_burst_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's peak request count over a one-minute sliding window."""
    return automation.host_burst_rates(load_requests(spark, data_dir))


def polling_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that poll a path at a regular interval."""
    return automation.polling_hosts(load_requests(spark, data_dir))


def scanner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts that scan for the same missing paths."""
    return automation.scanner_groups(load_requests(spark, data_dir))
