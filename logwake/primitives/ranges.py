"""Point-in-range lookups over overlapping ranges, using only equi-joins.

Each range has inclusive ``low`` and ``high`` bounds and a ``choice`` value. Ranges are preprocessed
once into a lookup function. It takes distinct rows with a bigint ``point`` column and adds the
maximum ``choice`` among the ranges containing that point, or null if none match.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_union,
    call_function,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from logwake.primitives.joins import skew_join
from logwake.session import shuffle_partitions
from logwake.sources.scratch import materialize

Lookup = Callable[[DataFrame], DataFrame]

# Maximum absolute point value. Covers IPv4 addresses and epoch seconds for years 1 to 9999.
POINT_LIMIT = 2**38
MAX_LISTED_RANGES = 32

_LEVEL_BITS = 4
_LAST_CHILD = 2**_LEVEL_BITS - 1
_LEVELS = list(range(0, POINT_LIMIT.bit_length(), _LEVEL_BITS))


def tiled_lookup(ranges: DataFrame, *keys: str) -> Lookup:
    """Build a range lookup that matches on ``keys``, with a cost independent of range overlap.

    Ranges are split into aligned cells of 1, 16, 256... points, and each cell stores its maximum
    ``choice``. Each point is then joined to one cell per level in use.
    """
    cells = materialize(
        _split_into_cells(ranges)
        .groupBy(*keys, "_level", "_cell")
        .agg(F.max("choice").alias("choice"))
    )
    levels = [level for (level,) in cells.select("_level").distinct().collect()] or [0]

    def look_up(points: DataFrame) -> DataFrame:
        return (
            points.withColumn("_level", explode(lit(levels)))
            .withColumn("_cell", _cell_index(col("point")))
            .join(cells, [*keys, "_level", "_cell"], "left")
            .groupBy(points.columns)
            .agg(F.max("choice").alias("choice"))
        )

    return look_up


def keyed_lookup(ranges: DataFrame, key: str) -> Lookup:
    """Build a range lookup for data where most keys have few ranges, such as file versions.

    Keys with at most ``MAX_LISTED_RANGES`` ranges are joined to an array of their ranges. The
    remaining keys use ``tiled_lookup``.
    """
    hot_keys = (
        ranges.groupBy(key).count().filter(col("count") > MAX_LISTED_RANGES).select(key)
    )
    if hot_keys.isEmpty():
        return _build_list_lookup(ranges, key)
    hot_keys = materialize(hot_keys)
    cold_key_lookup = _build_list_lookup(ranges.join(hot_keys, key, "left_anti"), key)
    hot_key_lookup = tiled_lookup(ranges.join(hot_keys, key, "left_semi"), key)

    def look_up(points: DataFrame) -> DataFrame:
        cold_points, hot_points = (
            skew_join(points, hot_keys, key, how) for how in ("left_anti", "left_semi")
        )
        return cold_key_lookup(cold_points).unionByName(hot_key_lookup(hot_points))

    return look_up


def _build_list_lookup(ranges: DataFrame, key: str) -> Lookup:
    ranges_by_key = materialize(
        ranges.groupBy(key).agg(
            collect_list(struct("low", "high", "choice")).alias("_all")
        )
    )
    matches = transform(
        "_all", lambda r: when(col("point").between(r.low, r.high), r.choice)
    )

    def look_up(points: DataFrame) -> DataFrame:
        joined = skew_join(points, ranges_by_key, key, "left")
        return joined.select(*points.columns, array_max(matches).alias("choice"))

    return look_up


def _split_into_cells(ranges: DataFrame) -> DataFrame:
    """Explode each range into the cells it fully covers without fully covering their parent."""
    low = greatest("low", lit(-POINT_LIMIT))
    high = least("high", lit(POINT_LIMIT))
    first = col("_first")
    last = col("_last")
    cell = col("_cell")
    boundary_cells = array_union(
        sequence(first, least(first + _LAST_CHILD, last)),
        sequence(greatest(first, last - _LAST_CHILD), last),
    )
    # Repartition even a small input first, since each range explodes into roughly a hundred cells.
    return (
        ranges.repartition(shuffle_partitions(ranges.sparkSession), "choice")
        .withColumn("_level", explode(lit(_LEVELS)))
        .withColumns(
            {"_first": _cell_index(low - 1) + 1, "_last": _cell_index(high + 1) - 1}
        )
        .filter(first <= last)
        .withColumn("_cell", explode(boundary_cells))
        .filter(
            (cell.bitwiseAND(~_LAST_CHILD) < first)
            | (cell.bitwiseOR(_LAST_CHILD) > last)
        )
    )


def _cell_index(point: Column) -> Column:
    return call_function("shiftright", point, col("_level"))
