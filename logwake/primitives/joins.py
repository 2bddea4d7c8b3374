"""Join helpers for skewed keys and potentially large lookup tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc

from logwake.sources.scratch import materialize

POPULAR_KEYS = 100_000
HOT_KEY_SAMPLE_FRACTION = 1 / 16


def skew_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``key``, to a table from ``scratch.materialize``.

    Spark broadcasts the table if it is small, and otherwise splits the skewed partition. By default
    it skips the split if a downstream operation, such as a ``groupBy`` on the same key, could reuse
    the partitioning. Adding the key's hash as a second join key prevents that reuse.
    """
    rows, table = (df.withColumn("_key_hash", F.hash(key)) for df in (rows, table))
    return rows.join(table, [key, "_key_hash"], how).drop("_key_hash")


def shuffled(table: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a table with at most a few rows per key.

    The join runs on the executors without a sort. Otherwise Spark broadcasts any table whose files
    are small, and every broadcast passes through the driver. That becomes expensive for a table
    that grows with the data and is joined repeatedly.
    """
    return table.hint("shuffle_hash")


def broadcast_hot_key_rows(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter ``table`` to the most frequent keys in a sample of ``rows`` and add a broadcast hint.

    ``table`` must have one row per ``key``, and ``rows`` should be materialized. The result is
    bounded, so it is safe to broadcast regardless of table size, and only rows with other keys
    need a shuffle. Sampling affects the cost of the join, not its result.
    """
    key_counts = (
        rows.select(key).sample(HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    hot_keys = key_counts.orderBy(desc("count")).limit(POPULAR_KEYS)
    return broadcast(materialize(table.join(broadcast(hot_keys), key, "left_semi")))
