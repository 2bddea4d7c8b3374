"""Input tables, each stored in the data directory as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Archived log files, one row per line.
    "access_log": "line_id bigint, server string, log_file string, value string",
    # Live log feed. Delivery is at-least-once; rows with the same line_id are duplicates.
    "log_feed": "line_id bigint, server string, shipped_at timestamp_ntz, value string",
    # File inventory from the publishing system, one row per file version.
    "site_files": (
        "file_id bigint, path string, media_type string, size_bytes bigint, "
        "published_at timestamp_ntz, removed_at timestamp_ntz"
    ),
    # Manual labels marking whether a host is a robot. Later reviews have higher ids.
    "host_labels": "review_id bigint, host string, is_robot boolean, held_out boolean",
    # IPv4 ranges and their network operators. Ranges are inclusive and may overlap.
    "ip_blocks": "block_id bigint, first_address bigint, last_address bigint, network string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
