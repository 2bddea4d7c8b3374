"""Streaming sinks with exactly-once output across restarts.

``every`` is a trigger interval such as ``"1 minute"``. If omitted, the query processes all
available data and stops, which suits scheduled jobs. Progress is stored in ``_checkpoint`` under
the output directory, so starting a query on the same directory resumes it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logwake.session import is_local
from logwake.sources.folders import Folder
from logwake.sources.scratch import cached
from logwake.sources.store import Store

CHECKPOINT_SUBDIR = "_checkpoint"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query, applying ``_stream_defaults`` for any unset session config."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    defaults = _stream_defaults(spark)
    for name, value in defaults.items():
        spark.conf.set(name, value)
    try:
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{folder}/{CHECKPOINT_SUBDIR}"
        )
    finally:
        # The query copies the config at startup, so the session config can be restored.
        for name in defaults:
            spark.conf.unset(name)


def start_store_sink(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[Store, DataFrame], None],
    every: str | None = None,
    cache: bool = True,
) -> StreamingQuery:
    """Merge each micro-batch of new or updated rows into a store using ``process_batch``.

    The batch id is committed with its changes, so each batch is applied exactly once even if it is
    replayed after a restart. Disable ``cache`` if ``process_batch`` reads the whole batch exactly
    once.
    """
    spark = stream_df.sparkSession
    store = Store(spark, folder)
    if store.last_batch >= 0 and CHECKPOINT_SUBDIR not in Folder(spark, folder).names():
        raise FileNotFoundError(
            f"{folder} has lost its {CHECKPOINT_SUBDIR}; rebuild it in a new folder"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.last_batch:
            # Already committed, but the batch must still run to rebuild the streaming state.
            batch_df.write.format("noop").mode("append").save()
            return
        if cache:
            with cached(batch_df):
                # count() evaluates the whole batch, which the state store requires even if
                # ``process_batch`` reads only part of it.
                if batch_df.count():
                    process_batch(store, batch_df)
        else:
            process_batch(store, batch_df)
        store.commit(batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(commit_batch)
    return start(spark, writer, folder, every)


def _stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for unset config: RocksDB state, and one partition per core in local mode."""
    defaults = {STATE_STORE_SETTING: ROCKSDB_PROVIDER}
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        name: value
        for name, value in defaults.items()
        if not spark.conf.get(name, None)
    }
