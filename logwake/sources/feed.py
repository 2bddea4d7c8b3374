"""Streaming source for the live feed of shipped log lines."""

from pyspark.sql import DataFrame, SparkSession

from logwake.sources.folders import Folder, escape_glob
from logwake.sources.log_files import MAX_FILE_AGE
from logwake.sources.tables import SCHEMAS

MAX_BATCH_BYTES = 16 * 2**30


def read_feed(
    spark: SparkSession, path: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream of ``log_feed`` rows.

    A backlog is processed in micro-batches of about ``max_batch_bytes`` of input files.
    """
    if Folder(spark, path).is_file():
        # The file stream source accepts a directory or a glob, but not a plain file path.
        path = escape_glob(path)
    return (
        spark.readStream.schema(SCHEMAS["log_feed"])
        .options(maxBytesPerTrigger=max_batch_bytes, maxFileAge=MAX_FILE_AGE)
        .parquet(path)
    )
