"""Daily traffic summary, updated incrementally from new and late-arriving lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnotnull, isnull, lit

from logwake.functions import measures
from logwake.jobs.ledger import register_new_lines
from logwake.operators.daily import with_request_date
from logwake.operators.ingest import deduplicate_feed, prepare_requests
from logwake.sources.scratch import cached
from logwake.sources.store import Store, Table

# ``added`` is the part of ``requests`` that came from the feed.
SUMMARY = Table(
    "daily_traffic",
    "date date, requests bigint, unique_hosts bigint, not_found bigint, bytes bigint, added bigint",
    partition_by="date",
    key=("date",),
)
# Distinct counts are not additive, so the hosts already counted for each date are stored too.
DAILY_HOSTS = Table("daily_hosts", "date date, host string", partition_by="date")


def add_archive(lines: DataFrame, folder: str) -> None:
    """Aggregate archived lines into the summary, creating it on the first call."""
    _add_lines(lines, folder, from_feed=False)


def add_feed(feed: DataFrame, folder: str) -> None:
    """Aggregate unprocessed feed lines into the summary by event date.

    Only date partitions with new lines are rewritten. The result matches a full rebuild, and the
    update is idempotent and safe to retry after an interruption.
    """
    _add_lines(deduplicate_feed(feed), folder, from_feed=True)


def add_requests(store: Store, requests: DataFrame, from_feed: bool = True) -> None:
    """Aggregate requests known to be new into the summary. The caller must commit the store."""
    per_host = (
        with_request_date(requests)
        .groupBy("date", "host")
        .agg(measures.requests(), measures.not_found(), measures.sum_bytes())
    )
    with cached(per_host):
        known_hosts = store.read(DAILY_HOSTS, DAILY_HOSTS.partitions_of(per_host))
        flagged_hosts = per_host.join(
            known_hosts.withColumn("is_known", lit(True)), ["date", "host"], "left"
        )
        is_new = isnotnull("host") & isnull("is_known")
        deltas = flagged_hosts.groupBy("date").agg(
            *measures.sum_measures("requests", "not_found", "bytes"),
            count_if(is_new).alias("unique_hosts"),
            (F.sum("requests") if from_feed else lit(0)).alias("added"),
        )
        with cached(deltas):
            store.accumulate(SUMMARY, deltas)
        store.append(DAILY_HOSTS, flagged_hosts.filter(is_new))


def _add_lines(lines: DataFrame, folder: str, from_feed: bool) -> None:
    store = Store(lines.sparkSession, folder)
    new_lines = register_new_lines(store, lines.select("line_id", "value"))
    add_requests(store, prepare_requests(new_lines), from_feed)
    store.commit()
