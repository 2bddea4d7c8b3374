"""Ingest text log files into the ``access_log`` table with stable line ids.

An id is the file number followed by a 32-bit line number. File numbers are stored in a registry
next to the table, so ids are unique across runs, stable on reruns and increasing within a file.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, regexp_extract, shiftleft, xxhash64

from logwake.jobs.ledger import prefilter_by_line_ids
from logwake.primitives.ranking import with_rank
from logwake.sources.folders import Folder
from logwake.sources.log_files import read_numbered_lines
from logwake.sources.scratch import materialize
from logwake.sources.store import Store, Table
from logwake.sources.tables import read_table, table_path

FOLDER_NAME_PATTERN = r"([^/]+)/[^/]+$"
LINE_BITS = 32
# Files are keyed by path and first-line hash, so a name reused by log rotation is a new file.
FILE_KEY = ["log_file", "opening"]
FILES = Table("files", "log_file string, opening bigint, file_no bigint")


def archive_logs(
    spark: SparkSession,
    log_paths: str | Sequence[str],
    data_dir: str,
    server_pattern: str = FOLDER_NAME_PATTERN,
) -> None:
    """Append lines not yet in the table, from both new and previously archived files.

    The server is extracted from the file path by the first capture group of ``server_pattern``.
    The job is idempotent and safe to retry after an interruption. A moved file is treated as new.
    """
    lines = read_numbered_lines(spark, log_paths)
    files = lines.filter("line_no = 0").select(
        "log_file", xxhash64("value").alias("opening")
    )
    file_numbers = _register_files(
        Store(spark, f"{data_dir}/archived_files"), materialize(files)
    )
    rows = lines.join(file_numbers, "log_file").select(
        (shiftleft("file_no", LINE_BITS) + col("line_no")).alias("line_id"),
        regexp_extract("log_file", server_pattern, 1).alias("server"),
        "log_file",
        "value",
    )
    output_path = table_path(data_dir, "access_log")
    if Folder(spark, output_path).names():
        existing_rows = prefilter_by_line_ids(
            read_table(spark, data_dir, "access_log"), rows
        )
        rows = rows.join(existing_rows, "line_id", "left_anti")
    rows.write.mode("append").parquet(output_path)


def _register_files(registry: Store, files: DataFrame) -> DataFrame:
    """Commit sequential numbers for new files, and return ``files`` with their ``file_no``."""
    registered_files = registry.read(FILES)
    last_file_no = registered_files.agg(F.max("file_no")).first()[0]
    if last_file_no is None:
        # Each registry starts at a hash-derived offset, so separate archives can feed one summary.
        last_file_no = (
            files.agg(pmod(F.min(xxhash64(*FILE_KEY)), 1 << 30)).first()[0] or 0
        )
    new_files = with_rank(
        files.join(registered_files, FILE_KEY, "left_anti"), [], FILE_KEY
    )
    registry.append(FILES, new_files.withColumn("file_no", col("rank") + last_file_no))
    registry.commit()
    return materialize(files.join(registry.read(FILES), FILE_KEY))
