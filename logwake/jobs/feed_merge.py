"""Upsert feed lines into a stored request table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from logwake.jobs.ledger import prefilter_by_line_ids
from logwake.operators.ingest import (
    REQUEST_FIELDS,
    REQUEST_SCHEMA,
    deduplicate_feed,
    prepare_requests,
)
from logwake.sources.scratch import checkpoint
from logwake.sources.store import Store, Table

# ``change`` records the merge action applied to a row: 'kept', 'updated' or 'inserted'.
REQUESTS = Table(
    "merged_requests",
    f"line_id bigint, {REQUEST_SCHEMA}, change string",
    "CAST(time AS DATE)",
)


def build_table(lines: DataFrame, folder: str) -> None:
    """Build the table from archived lines, overwriting any existing data."""
    store = Store(lines.sparkSession, folder)
    requests = prepare_requests(lines).withColumn("change", lit("kept"))
    store.replace(REQUESTS, requests)
    store.commit()


def merge_feed(feed: DataFrame, folder: str) -> None:
    """Upsert the feed by ``line_id``. On a match, feed values (even nulls) overwrite every field.

    Only date partitions with outdated rows are rewritten; new rows are appended to their
    partitions. The merge is atomic and idempotent.
    """
    store = Store(feed.sparkSession, folder)
    fields = struct(*REQUEST_FIELDS)
    existing_rows = prefilter_by_line_ids(store.read(REQUESTS), feed).select(
        "line_id", fields.alias("before"), "change"
    )
    change_type = when(col("change") != "inserted", "updated").otherwise("inserted")
    changes = checkpoint(
        prepare_requests(deduplicate_feed(feed.select("line_id", "value")))
        .join(existing_rows, "line_id", "left")
        .filter(~fields.eqNullSafe(col("before")))
        .withColumn("change", change_type)
    )
    outdated = changes.dropna(subset="before").select("line_id", "before.time")
    affected_partitions = REQUESTS.partitions_of(outdated)
    unchanged = store.read(REQUESTS, affected_partitions).join(
        outdated, "line_id", "left_anti"
    )
    store.replace(
        REQUESTS, unchanged.unionByName(changes.drop("before")), affected_partitions
    )
    store.commit()
