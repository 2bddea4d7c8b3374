"""Request table with a retention policy: expired requests are rolled up into totals without hosts."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from logwake.functions import measures
from logwake.jobs.ledger import register_new_lines
from logwake.operators.ingest import REQUEST_SCHEMA, deduplicate_feed, prepare_requests
from logwake.sources.scratch import cached
from logwake.sources.store import NULL_PARTITION, Store, Table

DETAIL = Table("requests", f"line_id bigint, {REQUEST_SCHEMA}", "CAST(time AS DATE)")
SUMMARY = Table(
    "expired_totals",
    "date date, path string, status int, requests bigint, bytes bigint",
    partition_by="date",
    key=("date", "path", "status"),
)


def add_archive(lines: DataFrame, folder: str) -> None:
    """Append requests from previously unseen lines only, so expired requests are not re-ingested."""
    store = Store(lines.sparkSession, folder)
    store.append(
        DETAIL,
        prepare_requests(register_new_lines(store, lines.select("line_id", "value"))),
    )
    store.commit()


def add_feed(feed: DataFrame, folder: str) -> None:
    """Deduplicate a feed, which may redeliver lines, and ingest it with ``add_archive``."""
    add_archive(deduplicate_feed(feed), folder)


def expire_requests(
    spark: SparkSession, folder: str, cutoff: datetime.datetime
) -> list[str]:
    """Roll up requests before ``cutoff``, and those with a null time, into the summary table.

    Both tables are updated atomically, and date partitions with no expired requests are untouched.
    The job is idempotent, so it is safe to rerun after an interrupted or completed run.

    Expired rows are removed from the table, but their files remain in storage. Returns the
    superseded folders, which the caller must delete to enforce the retention period.
    """
    store = Store(spark, folder)
    is_retained = col("time") >= lit(cutoff.isoformat()).cast("timestamp_ntz")
    cutoff_date = cutoff.date().isoformat()
    dates = {
        date
        for date in store.partitions(DETAIL)
        if date < cutoff_date or date == NULL_PARTITION
    }
    if not store.read(DETAIL, [cutoff_date]).filter(~is_retained).isEmpty():
        dates.add(cutoff_date)
    if dates:
        expired = store.read(DETAIL, dates).filter(isnull("time") | ~is_retained)
        with cached(_aggregate_totals(expired)) as expired_totals:
            store.accumulate(SUMMARY, expired_totals)
        store.replace(
            DETAIL, store.read(DETAIL, dates & {cutoff_date}).filter(is_retained), dates
        )
        store.commit()
    return store.superseded()


def read_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return request and byte totals by date, path and status from both tiers.

    ``unique_hosts`` is only available for the detail tier.
    """
    store = Store(spark, folder)
    detail = _aggregate_totals(
        store.read(DETAIL), measures.count_unique_hosts(), lit("detail").alias("tier")
    )
    summary = store.read(SUMMARY).withColumn("tier", lit("summary"))
    totals = detail.unionByName(summary, allowMissingColumns=True)
    return totals.select(*SUMMARY.key, "tier", "requests", "bytes", "unique_hosts")


def _aggregate_totals(requests: DataFrame, *extra_aggs: Column) -> DataFrame:
    grouped = requests.groupBy(col("time").cast("date").alias("date"), "path", "status")
    return grouped.agg(measures.requests(), measures.sum_bytes(), *extra_aggs)
