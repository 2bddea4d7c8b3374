"""Client traffic aggregations by host, domain and network."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count_distinct,
    lit,
    struct,
    xxhash64,
)

from logwake.functions import hostnames, measures
from logwake.functions.text import ascii_lower
from logwake.primitives.filters import filter_not_null
from logwake.primitives.ranges import tiled_lookup

_TRAFFIC_METRICS = ("requests", "not_found", "bytes")


def host_counts(requests: DataFrame) -> DataFrame:
    """Count requests per host. Null hosts form their own group."""
    return requests.groupBy("host").count()


def frequent_hosts(requests: DataFrame, more_than: int = 10) -> DataFrame:
    """Return the hosts whose request count is strictly greater than ``more_than``."""
    return host_counts(requests).filter(col("count") > more_than).select("host")


def unique_host_count(requests: DataFrame) -> DataFrame:
    """Return the exact ``count`` of distinct non-null hosts."""
    return requests.agg(count_distinct("host").alias("count"))


def sample_hosts(
    requests: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample a fraction of hosts, keeping all their requests so that visits stay complete.

    Sampling depends only on the host name and seed, so it is stable across reruns and new data.
    """
    normalized_hash = xxhash64("host", lit(seed)) / 2.0**64 + 0.5
    return filter_not_null(requests.filter(normalized_hash <= fraction), "host")


def traffic_by_domain(requests: DataFrame) -> DataFrame:
    """Aggregate unique hosts, requests, 404s and bytes per client domain, ignoring ASCII case."""
    hosts = _host_traffic(requests).withColumn("host", ascii_lower(col("host")))
    return hosts.groupBy(hostnames.domain(col("host")).alias("domain")).agg(
        measures.count_unique_hosts(), *measures.sum_measures(*_TRAFFIC_METRICS)
    )


def traffic_by_network(requests: DataFrame, ip_blocks: DataFrame) -> DataFrame:
    """Aggregate addresses, requests, 404s and bytes of IPv4 clients per network operator.

    Each address is matched to the smallest IP block containing it, with ties broken by the lowest
    block id. Unmatched addresses are grouped under a null network.
    """
    hosts = _host_traffic(requests).withColumn(
        "point", hostnames.ipv4_to_long(col("host"))
    )
    low = col("first_address").cast("decimal(20, 0)")
    high = col("last_address").cast("decimal(20, 0)")
    ip_ranges = ip_blocks.select(
        col("first_address").alias("low"),
        col("last_address").alias("high"),
        struct(low - high, bitwise_not("block_id"), "network").alias("choice"),
    )
    return (
        filter_not_null(hosts, "point")
        .transform(tiled_lookup(ip_ranges))
        .groupBy("choice.network")
        .agg(
            count_distinct("point").alias("addresses"),
            *measures.sum_measures(*_TRAFFIC_METRICS)
        )
    )


def _host_traffic(requests: DataFrame) -> DataFrame:
    return (
        filter_not_null(requests, "host")
        .groupBy("host")
        .agg(measures.requests(), measures.not_found(), measures.sum_bytes())
    )
