"""Star schema for business reporting: facts reference hosts and paths by surrogate key.

Each dimension's keys are consecutive from 1 and immutable once stored. Key 0 is the null host.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from logwake.jobs.ledger import prefilter_by_line_ids
from logwake.operators.ingest import deduplicate_feed, prepare_requests
from logwake.primitives.joins import broadcast_hot_key_rows, shuffled
from logwake.primitives.ranking import with_rank
from logwake.sources.scratch import materialize
from logwake.sources.store import Store, Table

NULL_KEY = 0
DIMENSIONS = {
    "host": Table("hosts", "host_key bigint, host string"),
    "path": Table("paths", "path_key bigint, path string"),
}
FACTS = Table(
    "facts",
    "line_id bigint, load_no int, host_key bigint, path_key bigint, "
    "status int, content_size bigint, time timestamp_ntz",
    partition_by="load_no",
)


def load_archive(lines: DataFrame, folder: str) -> None:
    """Incrementally load new lines, adding any new hosts and paths to the dimensions.

    The load is validated and then committed atomically. An interrupted load is safe to rerun.
    """
    store = Store(lines.sparkSession, folder)
    load_no = store.version + 1
    lines = lines.select("line_id", "value")
    if store.partitions(FACTS):
        lines = lines.join(
            prefilter_by_line_ids(store.read(FACTS), lines), "line_id", "left_anti"
        )
    requests = materialize(prepare_requests(lines))
    for name, dimension in DIMENSIONS.items():
        store.append(dimension, _new_members(store.read(dimension), requests, name))
    facts = _with_surrogate_keys(store, requests)
    store.append(FACTS, facts.withColumn("load_no", lit(load_no)), shuffle=False)
    _check_referential_integrity(store, load_no, requests.count())
    store.commit()


def load_feed(feed: DataFrame, folder: str) -> None:
    """Deduplicate a feed, which may redeliver lines, and load it with ``load_archive``."""
    load_archive(deduplicate_feed(feed), folder)


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return all facts joined to the host and path dimensions."""
    store = Store(spark, folder)
    facts = _join_dimensions(store, store.read(FACTS))
    dimension_cols = (
        column for dimension in DIMENSIONS.values() for column in dimension.columns
    )
    return facts.select(
        "line_id", "load_no", *dimension_cols, "status", "content_size", "time"
    )


def _new_members(known: DataFrame, requests: DataFrame, name: str) -> DataFrame:
    new_values = materialize(
        requests.select(name).distinct().subtract(known.select(name))
    )
    max_key = known.agg(F.max(f"{name}_key")).first()[0] or NULL_KEY
    key = when(isnull(name), NULL_KEY).otherwise(col("rank") + max_key)
    return with_rank(new_values, [], [asc_nulls_last(name)]).withColumn(
        f"{name}_key", key
    )


def _with_surrogate_keys(store: Store, requests: DataFrame) -> DataFrame:
    """Replace hosts and paths with surrogate keys. Hot paths are resolved before any shuffle."""

    def replace_with_key(df: DataFrame, name: str) -> DataFrame:
        key = when(isnull(name), NULL_KEY).otherwise(col(f"{name}_key"))
        return df.withColumn(f"{name}_key", key).drop(name)

    hosts, paths = map(store.read, DIMENSIONS.values())
    hot_paths = broadcast_hot_key_rows(paths, requests, "path")
    cold_requests = requests.join(hot_paths, "path", "left_anti").join(
        shuffled(paths), "path", "left"
    )
    facts = replace_with_key(
        requests.join(hot_paths, "path").unionByName(cold_requests), "path"
    )
    return replace_with_key(facts.join(shuffled(hosts), "host", "left"), "host")


def _join_dimensions(store: Store, facts: DataFrame) -> DataFrame:
    """Join facts to the host and path dimensions. Hot paths are joined after the last shuffle."""
    hosts, paths = map(store.read, DIMENSIONS.values())
    hot_paths = broadcast_hot_key_rows(paths, facts, "path_key").toDF(
        "path_key", "popular_path"
    )
    cold_facts = facts.join(hot_paths, "path_key", "left_anti").join(
        shuffled(paths), "path_key"
    )
    facts = facts.join(hot_paths, "path_key", "left_semi").unionByName(
        cold_facts, allowMissingColumns=True
    )
    facts = facts.join(shuffled(hosts), "host_key").join(hot_paths, "path_key", "left")
    return facts.withColumn("path", coalesce("path", "popular_path"))


def _check_referential_integrity(store: Store, load_no: int, n_requests: int) -> None:
    """Check that dimension keys are unique and each new fact matches exactly one row per dimension.

    Facts are counted by key map-side, so only the partial counts are shuffled.
    """
    facts = store.read(FACTS, [str(load_no)])
    for name, dimension in DIMENSIONS.items():
        key = f"{name}_key"
        members = store.read(dimension).selectExpr(key, "1 AS members", "0 AS facts")
        counts = members.union(facts.selectExpr(key, "0", "1")).groupBy(key)
        counts = counts.agg(
            F.sum("members").alias("members"), F.sum("facts").alias("facts")
        )
        is_resolved = isnotnull(key) & (col("members") == 1)
        n_duplicate_keys, n_facts = counts.agg(
            count_if(col("members") > 1),
            coalesce(F.sum(when(is_resolved, col("facts"))), lit(0)),
        ).first()
        if n_duplicate_keys:
            raise ValueError(f"Load {load_no} would give two {name}s one key")
        if n_facts != n_requests:
            raise ValueError(
                f"Load {load_no} resolves {n_facts} facts for {n_requests} requests"
            )
