"""Incrementally load rotated log files into a stored request table, exactly once per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from logwake.functions import measures
from logwake.operators.ingest import REQUEST_SCHEMA, prepare_requests
from logwake.sources.log_files import watch_log_files
from logwake.sources.sinks import start_store_sink
from logwake.sources.store import Store, Table

# Partitioned by run, so downstream jobs can read only the runs they have not yet processed.
REQUESTS = Table("requests", f"log_file string, run_no int, {REQUEST_SCHEMA}", "run_no")


def load_new_files(spark: SparkSession, landing_dir: str, folder: str) -> None:
    """Append requests from the files in ``landing_dir`` that have not been loaded yet.

    The checkpoint in ``folder`` durably tracks loaded files. Files are recorded there before they
    are read, so an interrupted run resumes with the same files and the same ``run_no``.
    """
    requests = prepare_requests(watch_log_files(spark, landing_dir))
    start_store_sink(requests, folder, _append_run, cache=False).awaitTermination()


def summarize_loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the run number, request count, 404 count and total bytes for each loaded file."""
    return (
        Store(spark, folder)
        .read(REQUESTS)
        .groupBy("log_file", "run_no")
        .agg(measures.requests(), measures.not_found(), measures.sum_bytes())
    )


def _append_run(store: Store, requests: DataFrame) -> None:
    store.append(
        REQUESTS, requests.withColumn("run_no", lit(store.version + 1)), shuffle=False
    )
