"""Read and write text log files with one request per line. Input may be compressed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    row_number,
    when,
)

from logwake.functions import measures, urls
from logwake.sources.folders import Folder
from logwake.sources.scratch import materialize

# By default, Spark's file stream source skips files over a week older than the newest file.
MAX_FILE_AGE = "36500d"
BYTE_ORDER_MARK = "\ufeff"
# Spark cannot use an empty string as a partition value, so every exported name gets a prefix.
NAME_PREFIX = "@"


def read_log_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Recursively read files, globs or directories into one ``value`` row per line."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths, recursiveFileLookup=True)


def read_numbered_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read lines with their ``log_file`` and a 0-based ``line_no`` independent of input splits."""
    lines = materialize(
        read_log_lines(spark, paths).select(
            urls.percent_decode(col("_metadata.file_path")).alias("log_file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("tick"),
            "value",
        )
    )
    max_row_id = F.max("tick").alias("last")
    splits = lines.groupBy("log_file", "split").agg(max_row_id, measures.requests())
    running_count = F.sum("requests").over(
        Window.partitionBy("log_file").orderBy("split")
    )
    offsets = splits.select(
        "log_file", "split", (running_count - 1 - col("last")).alias("shift")
    )
    numbered = lines.join(materialize(offsets), ["log_file", "split"])
    return numbered.selectExpr("log_file", "tick + shift AS line_no", "value")


def watch_log_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream ``log_file`` and ``value`` rows from files arriving in ``input_dir``.

    Each file is read once, so it must be complete when it appears. ``log_file`` is the path
    relative to ``input_dir``, or the original name if ``write_log_files`` exported the file.
    """
    lines = spark.readStream.option("maxFileAge", MAX_FILE_AGE).text(
        input_dir, recursiveFileLookup=True
    )
    log_name = _log_name(col("_metadata.file_path"), Folder(spark, input_dir).depth)
    return lines.select(log_name.alias("log_file"), "value")


def write_log_files(lines: DataFrame, output_dir: str) -> None:
    """Append lines as text to ``output_dir``, with one ``log_file=@<name>/`` partition per file.

    Null values become empty lines, and embedded line breaks become spaces. A file too large for
    one task is written in multiple parts, each sorted by ``line_id``.

    Readers strip a byte order mark (BOM) at the start of a file. In the rare case that a line
    starts with one, its file is written as a single part, with an extra BOM if that line is first.
    """
    lines = lines.select("log_file", "line_id", "value")
    value = col("value")
    bom_files = lines.filter(value.startswith(BYTE_ORDER_MARK)).select("log_file")
    if not bom_files.isEmpty():
        bom_files = materialize(bom_files.distinct())
        is_first = (
            row_number().over(Window.partitionBy("log_file").orderBy("line_id")) == 1
        )
        extra_bom = when(is_first & value.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK)
        bom_file_lines = lines.join(bom_files, "log_file", "left_semi")
        _write_text(
            bom_file_lines.withColumn("value", concat_ws("", extra_bom, value)),
            output_dir,
        )
        lines = lines.join(bom_files, "log_file", "left_anti")
    _write_text(lines.hint("rebalance", "log_file"), output_dir)


def _write_text(lines: DataFrame, output_dir: str) -> None:
    text = regexp_replace(coalesce("value", lit("")), r"[\r\n]", " ")
    (
        lines.withColumn("log_file", concat(lit(NAME_PREFIX), "log_file"))
        .sortWithinPartitions("log_file", "line_id")
        .select("log_file", text.alias("value"))
        .write.mode("append")
        .partitionBy("log_file")
        .text(output_dir)
    )


def _log_name(uri: Column, base_depth: int) -> Column:
    relative_path_pattern = rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{base_depth}}}/(.*)"
    relative_path = urls.percent_decode(regexp_extract(uri, relative_path_pattern, 1))
    export_pattern = f"^log_file={NAME_PREFIX}([^/]*)/"
    original_name = urls.percent_decode(
        regexp_extract(relative_path, export_pattern, 1)
    )
    return when(relative_path.rlike(export_pattern), original_name).otherwise(
        relative_path
    )
