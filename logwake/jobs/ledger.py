"""Track the lines a stored summary has processed, to prevent double counting.

Each update appends its line ids in sorted order and reads only row groups that overlap their range.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, shiftright

from logwake.sources.scratch import checkpoint
from logwake.sources.store import Store, Table

PROCESSED_LINES = Table("counted_lines", "line_id bigint")
ID_BLOCK_BITS = 10
MAX_BROADCAST_BLOCKS = 2_000_000


def register_new_lines(store: Store, lines: DataFrame) -> DataFrame:
    """Return the unprocessed ``lines``. They are marked as processed when the store commits."""
    if store.partitions(PROCESSED_LINES):
        processed_ids = prefilter_by_line_ids(store.read(PROCESSED_LINES), lines)
        lines = checkpoint(lines.join(processed_ids, "line_id", "left_anti"))
    store.append(
        PROCESSED_LINES, lines.select("line_id").sortWithinPartitions("line_id")
    )
    return lines


def prefilter_by_line_ids(existing_rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Return existing rows that may share an id with ``lines``, to reduce a later join's shuffle.

    Parquet statistics skip row groups outside the id range. The remaining rows are semi-joined
    with the id blocks present in ``lines``, if there are few enough blocks to broadcast.
    """
    block = shiftright("line_id", ID_BLOCK_BITS)
    blocks = checkpoint(
        lines.groupBy(block.alias("block")).agg(
            F.min("line_id").alias("low"), F.max("line_id").alias("high")
        )
    )
    block_count, min_id, max_id = blocks.agg(
        count("*"), F.min("low"), F.max("high")
    ).first()
    rows_in_range = existing_rows.filter(
        col("line_id").between(lit(min_id), lit(max_id))
    )
    if block_count > MAX_BROADCAST_BLOCKS:
        return rows_in_range
    return rows_in_range.join(broadcast(blocks), block == col("block"), "left_semi")
