"""Maintain a running top-k list of paths by 404 count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from pyspark.sql.streaming import StreamingQuery

from logwake.operators.ingest import deduplicate_feed, prepare_requests
from logwake.operators.not_found import TOP_PATHS, not_found_requests
from logwake.primitives.ranking import top_k_with_rank
from logwake.sources.sinks import start_store_sink
from logwake.sources.store import Store, Table

TOP_LIST = Table("top_not_found_paths", "rank int, path string, count bigint")


def start(feed: DataFrame, folder: str, every: str | None = None) -> StreamingQuery:
    """Keep an exact 404 count per path and publish the top-k list after each micro-batch."""
    not_found = deduplicate_feed(not_found_requests(prepare_requests(feed)))
    return start_store_sink(
        not_found.groupBy("path").count(), folder, _update_top_list, every, cache=False
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most recently published top-k list."""
    return Store(spark, folder).read(TOP_LIST)


def _update_top_list(store: Store, changed: DataFrame) -> None:
    """Re-rank the previous top k and the changed paths. Counts only grow, so no other path can qualify."""
    candidates = store.read(TOP_LIST).drop("rank").unionByName(changed)
    latest_counts = candidates.groupBy("path").agg(F.max("count").alias("count"))
    store.replace(
        TOP_LIST, top_k_with_rank(latest_counts, [desc("count"), "path"], TOP_PATHS)
    )
