"""Per-host profiles, updated incrementally using merge-on-read.

A feed touches hosts across the whole table, so updates append partial profiles instead of rewriting
existing data. These are merged with earlier profiles on read and during compaction.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    flatten,
    size,
    struct,
)

from logwake.functions import measures
from logwake.jobs.ledger import register_new_lines
from logwake.operators.daily import with_request_date
from logwake.operators.ingest import deduplicate_feed, prepare_requests
from logwake.sources.store import Store, Table


def _merged(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("host").agg(
        F.min("first_seen").alias("first_seen"),
        *measures.sum_measures("requests", "not_found", "bytes"),
        array_distinct(flatten(collect_list("dates"))).alias("dates"),
        F.max("latest").alias("latest"),
    )


# Partial profiles merge exactly because active dates are stored as a set and the latest request
# is stored with its full sort key.
PROFILES = Table(
    "host_profiles",
    "host string, first_seen timestamp_ntz, requests bigint, not_found bigint, bytes bigint, "
    "dates array<date>, latest struct<time: timestamp_ntz, line_id: bigint, path: string>",
    combine=_merged,
)


def add_archive(lines: DataFrame, folder: str) -> None:
    """Aggregate unprocessed lines into the profile table, creating it on the first call.

    The result matches a full rebuild, and an interrupted run is safe to retry.
    """
    store = Store(lines.sparkSession, folder)
    new_lines = register_new_lines(store, lines.select("line_id", "value"))
    store.append(PROFILES, _build_profiles(prepare_requests(new_lines)))
    store.commit()


def add_feed(feed: DataFrame, folder: str) -> None:
    """Deduplicate the feed, which may redeliver lines, and pass it to ``add_archive``."""
    add_archive(deduplicate_feed(feed), folder)


def read_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each host's first and last seen times, totals, active day count and last path."""
    return _merged(Store(spark, folder).read(PROFILES)).select(
        "host",
        "first_seen",
        col("latest.time").alias("last_seen"),
        "requests",
        "not_found",
        "bytes",
        size("dates").cast("bigint").alias("active_days"),
        col("latest.path").alias("last_path"),
    )


def _build_profiles(requests: DataFrame) -> DataFrame:
    return (
        with_request_date(requests, "host")
        .groupBy("host")
        .agg(
            F.min("time").alias("first_seen"),
            measures.requests(),
            measures.not_found(),
            measures.sum_bytes(),
            collect_set("date").alias("dates"),
            F.max(struct("time", "line_id", "path")).alias("latest"),
        )
    )
