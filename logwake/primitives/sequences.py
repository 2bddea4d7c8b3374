"""Skew-resistant window operations on the ordered events of a host or path.

A window partitioned by key sends all of a key's rows to one task, and a hot key such as a proxy or
a logo can account for a third of the log. Each key's events are therefore split into chunks that
are contiguous in event order, and only rows at chunk boundaries are reprocessed at the next level.
The levels are a block of line ids within one second (which also splits a burst of identical
lines), then one hour, then the full time range.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    shiftright,
    struct,
    when,
)

from logwake.functions import clock
from logwake.primitives.filters import filter_not_null

EVENT_ORDER = ("second", "line_id")
LINE_BLOCK_BITS = 16


def to_timed_events(requests: DataFrame, *keys: str) -> DataFrame:
    """Keep requests with non-null time and ``keys``, and add the time as a numeric ``second``."""
    valid_requests = filter_not_null(requests, *keys, "time")
    return valid_requests.withColumn("second", clock.to_seconds(col("time")))


def line_block() -> Column:
    """Return the index of the row's block of 65,536 consecutive line ids."""
    return shiftright("line_id", LINE_BLOCK_BITS)


def fine_chunk() -> Column:
    """Return the finest chunk key, which bounds chunk size regardless of skew."""
    return struct("second", line_block().alias("block"))


def hour_chunk() -> Column:
    """Return the hourly chunk key, used to merge the boundary rows of fine chunks."""
    return clock.floor_to(col("second"), clock.HOUR)


def hierarchical_chunks(settled: Column) -> list[Column]:
    """Return the chunk keys for three passes over a key's events: fine, hourly and all time.

    Rows resolved by an earlier pass (``settled``) each get their own chunk to avoid skew.
    """
    salt = when(settled, col("line_id"))
    return [struct(fine_chunk(), salt), struct(hour_chunk(), salt), salt]


def with_neighbours(
    events: DataFrame,
    keys: Sequence[str],
    column: str,
    offsets: Mapping[str, int],
    crowded: str,
) -> DataFrame:
    """Add lag and lead values of ``column`` within ``keys``, or null where there is no such event.

    ``offsets`` maps each output column to its row offset, negative for a lag. ``crowded`` names a
    boolean column that flags hot keys too large for one task. Only those keys are chunked.
    """
    window = Window.partitionBy(*keys, crowded).orderBy(*EVENT_ORDER)
    unskewed = events.filter(~col(crowded)).withColumns(
        {name: F.lead(column, offset).over(window) for name, offset in offsets.items()}
    )
    skewed = _with_chunked_neighbours(
        events.filter(crowded), [*keys, crowded], column, offsets
    )
    return unskewed.unionByName(skewed)


def split_into_overlapping_spans(
    events: DataFrame, width: int, reach: int
) -> DataFrame:
    """Bucket events by time so a window over ``span`` can read ``reach`` seconds past its bounds.

    ``reach`` is negative for a lookback and must not exceed ``width`` in magnitude. Rows in the
    overlap are duplicated into the adjacent span with ``own`` set to false; drop them after
    applying the window.
    """
    span = clock.floor_to(col("second"), width)
    overlap_span = clock.floor_to(col("second") - reach, width)
    spans = when(span == overlap_span, array(span)).otherwise(array(span, overlap_span))
    return events.withColumn("span", explode(spans)).withColumn(
        "own", col("span") == span
    )


def _with_chunked_neighbours(
    events: DataFrame, keys: Sequence[str], column: str, offsets: Mapping[str, int]
) -> DataFrame:
    max_offset = max(abs(offset) for offset in offsets.values())
    window = Window.partitionBy(*keys, "_chunk").orderBy(*EVENT_ORDER)
    lag, lead = (
        F.lead("second", offset).over(window) for offset in (-max_offset, max_offset)
    )
    is_resolved = col("_settled") | (lag.isNotNull() & lead.isNotNull())
    # The struct distinguishes a neighbour with a null value from one that has not been found yet.
    neighbour_cols = {
        name: coalesce(name, F.lead(struct(column), offset).over(window))
        for name, offset in offsets.items()
    }
    df = events.withColumns(
        {**dict.fromkeys(offsets, lit(None)), "_settled": lit(False)}
    )
    for chunk in hierarchical_chunks(col("_settled")):
        df = df.withColumn("_chunk", chunk).withColumns(
            {**neighbour_cols, "_settled": is_resolved}
        )
    return df.select(
        *events.columns, *(col(name)[column].alias(name) for name in offsets)
    )
