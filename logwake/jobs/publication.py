"""Pseudonymised export for external analysts, without hosts, logins, query strings or rare paths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when
from pyspark.sql.types import StructType

from logwake.functions import measures, urls
from logwake.operators.ingest import prepare_requests
from logwake.primitives.filters import filter_not_null
from logwake.primitives.ranking import with_rank
from logwake.sources.scratch import materialize

SCHEMA = (
    "client bigint, time timestamp_ntz, file string, status int, content_size bigint"
)
# Paths requested by fewer hosts are suppressed because they could re-identify a host.
MIN_HOSTS = 5


def publish_log(
    lines: DataFrame, folder: str, min_hosts: int = MIN_HOSTS
) -> dict[str, int]:
    """Write gzipped JSON Lines to a new folder, partitioned by date, and verify the row count.

    Hosts are replaced with ``client`` ids assigned in order of first request. Lines missing a host,
    time or status are excluded. Return the ``published`` and ``withheld`` line counts.
    """
    requests = prepare_requests(lines.select("line_id", "value"))
    requests = filter_not_null(requests, "host", "status", "time")
    valid_requests = materialize(
        requests.withColumn("file", urls.file_path(col("path"))).drop("path")
    )
    first_requests = valid_requests.groupBy("host").agg(
        F.min(struct("time", "line_id")).alias("first")
    )
    client_ids = with_rank(first_requests, [], ["first"]).select(
        "host", col("rank").alias("client")
    )
    hosts_per_file = valid_requests.groupBy("file").agg(measures.count_unique_hosts())
    publishable_files = hosts_per_file.filter(col("unique_hosts") >= min_hosts)
    (
        valid_requests.join(materialize(client_ids), "host")
        .join(materialize(publishable_files), "file", "left")
        .withColumn("file", when(isnotnull("unique_hosts"), col("file")))
        .select(
            *StructType.fromDDL(SCHEMA).names, col("time").cast("date").alias("date")
        )
        .hint("rebalance", "date")
        .write.partitionBy("date")
        .json(folder, compression="gzip", ignoreNullFields=False)
    )
    published_count = read_published(lines.sparkSession, folder).count()
    expected_count = valid_requests.count()
    if published_count != expected_count:
        raise OSError(
            f"{folder} holds {published_count} requests in place of {expected_count}"
        )
    return {"published": published_count, "withheld": lines.count() - published_count}


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read requests from an export or one of its ``date=`` partitions."""
    return spark.read.json(folder, SCHEMA, mode="FAILFAST", recursiveFileLookup=True)
