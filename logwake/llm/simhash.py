"""64-bit SimHash fingerprints and block-based bucketing for near-duplicate search.

See Charikar, "Similarity estimation techniques from rounding algorithms", STOC 2002, and Manku,
Jain and Das Sarma, "Detecting near-duplicates for web crawling", WWW 2007.
"""

from collections.abc import Callable, Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from logwake.llm.lookups import broadcast_if_small
from logwake.primitives.joins import shuffled
from logwake.primitives.ranking import top_per_group
from logwake.session import shuffle_partitions
from logwake.sources.scratch import materialize

BITS = 64
TILE_FINGERPRINTS = 4096
SAMPLE_ONE_IN = 64
PIVOTS_PER_BUCKET = 3


def simhash_by(
    rows: DataFrame,
    keys: Sequence[str],
    n_features: Column,
    feature_at: Callable[[Column], Column],
) -> DataFrame:
    """Compute each row's SimHash ``fingerprint``, and the number of ``times`` its ``keys`` occur.

    Features are ``feature_at(i)`` for each index below ``n_features``. A fingerprint bit is set if
    it is set in more than half of their XXH64 hashes. A row with no features gets 0.

    Higher-order functions are interpreted, so bit votes are counted by an aggregation, which uses
    codegen. Seven features at a time are added in 4-bit lanes, and each 64-bit sum then packs two
    vote counts, one per half. The sums are complete before the shuffle.
    """
    half_bits = BITS // 2
    lane_mask = 0x1111111111111111
    packed_ones = 1 << half_bits | 1
    start = col("first_feature")
    hashes = {
        f"hash_{n}": when(
            start < n_features - n, xxhash64(feature_at(start + n))
        ).otherwise(0)
        for n in range(7)
    }
    batch_starts = sequence(lit(0), greatest(n_features - 1, lit(0)), lit(len(hashes)))
    lane_counts = {
        f"tally_{shift}": expr(
            " + ".join(f"({name} >> {shift} & {lane_mask})" for name in hashes)
        )
        for shift in range(4)
    }
    sum_exprs = (
        f"sum(tally_{n % 4} >> {n - n % 4} & {15 * packed_ones}) AS votes_{n}"
        for n in range(half_bits)
    )
    votes = (
        rows.withColumn("first_feature", explode(batch_starts))
        .withColumns(hashes)
        .withColumns(lane_counts)
        .groupBy(*keys)
        .agg(
            count_if(start == 0).alias("times"),
            F.sum(when(start == 0, n_features)).alias("voters"),
            *map(expr, sum_exprs),
        )
    )
    # With this bias, a count carries into bit 30 of its half if and only if it is a majority.
    bias = expr(f"({(1 << 30) - 1} - (voters >> 1)) * {packed_ones}")
    bit_exprs = (
        f"((votes_{n} + head_start >> 30 & {packed_ones}) << {n})"
        for n in range(half_bits)
    )
    fingerprint = expr(" | ".join(bit_exprs)).alias("fingerprint")
    return votes.withColumn("head_start", bias).select(*keys, fingerprint, "times")


def hamming_distance(left_col: str, right_col: str) -> Column:
    """Return the number of bits that differ between two columns."""
    return bit_count(col(left_col).bitwiseXOR(col(right_col)))


def segment_masks(n_segments: int) -> list[int]:
    """Return signed masks that split a fingerprint into ``n_segments`` near-equal bit ranges."""
    boundaries = [BITS * index // n_segments for index in range(n_segments + 1)]
    return [
        (1 << high) % (1 << BITS) - (1 << low) for low, high in pairwise(boundaries)
    ]


def pigeonhole_masks(radius: int, n_fingerprints: int, bucket_load: float) -> list[int]:
    """Return masks such that any two fingerprints within ``radius`` match under at least one.

    Of ``radius + k`` blocks, ``k`` must match, so there is a mask for every combination of ``k``
    blocks. A larger ``k`` needs more masks but gives smaller buckets. This uses the smallest ``k``
    that averages at most ``bucket_load`` random fingerprints per bucket; any ``k`` finds the same
    pairs.
    """
    if not 0 <= radius < BITS // 4:
        raise ValueError(f"radius must be from 0 to {BITS // 4 - 1}")
    n_matching = 1
    while n_fingerprints > bucket_load * 2 ** (
        BITS * n_matching / (radius + n_matching)
    ):
        n_matching += 1
    return [
        sum(blocks)
        for blocks in combinations(segment_masks(radius + n_matching), n_matching)
    ]


def join_near_neighbors(
    members: DataFrame, max_distance: int, how: str = "inner"
) -> DataFrame:
    """Self-join rows that share a ``bucket`` and have a ``fingerprint`` within ``max_distance``.

    Right-side columns are renamed by ``with_other_prefix``, and self-matches are excluded. A skewed
    bucket is split into tiles, and each pair of tiles gets its own join key. This distributes its
    comparisons across the cluster without missing any, though a semi-join may then return duplicate
    rows. A sample is enough to detect skewed buckets.
    """
    value_cols = members.drop("bucket").columns
    is_distinct = expr(" OR ".join(f"{name} != other_{name}" for name in value_cols))
    is_near = hamming_distance("fingerprint", "other_fingerprint") <= max_distance

    def join_on_keys(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
        key_conditions = [col(key) == col(f"other_{key}") for key in keys]
        # Force a sort-merge join: Spark would broadcast by file size, ignoring the bucket fan-out.
        pairs = left.join(
            with_other_prefix(right).hint("merge"),
            [*key_conditions, is_near, is_distinct],
            how,
        )
        return pairs.drop("row", "column", *(f"other_{key}" for key in keys))

    sample = members.filter(pmod(xxhash64(*value_cols), SAMPLE_ONE_IN) == 0)
    n_tiles = ceil(count("*") * SAMPLE_ONE_IN / TILE_FINGERPRINTS).alias("tiles")
    skewed_buckets = sample.groupBy("bucket").agg(n_tiles).filter("tiles > 1")
    if not skewed_buckets.count():
        return join_on_keys(members, members, "bucket")
    skewed_buckets = broadcast_if_small(materialize(skewed_buckets))
    unskewed = members.join(skewed_buckets, "bucket", "left_anti")
    assigned_tile = pmod(F.hash(*value_cols), col("tiles"))
    all_tiles = explode(sequence(lit(0), col("tiles") - 1))
    tile_keys = ("bucket", "row", "column")
    tiled_sides = (
        members.join(skewed_buckets, "bucket")
        .select(*members.columns, tile_row.alias("row"), tile_column.alias("column"))
        .repartition(shuffle_partitions(members.sparkSession), *tile_keys)
        for tile_row, tile_column in (
            (assigned_tile, all_tiles),
            (all_tiles, assigned_tile),
        )
    )
    return join_on_keys(unskewed, unskewed, "bucket").unionByName(
        join_on_keys(*tiled_sides, *tile_keys)
    )


def find_pivot_edges(members: DataFrame, max_distance: int) -> DataFrame:
    """Pair each fingerprint with those of its bucket's pivots that are within ``max_distance``.

    Returns ``fingerprint`` and ``other_fingerprint``. When every row has a near neighbor, a few
    pivots connect most of a dense cluster at a cost linear in its size. The exact search then only
    needs to report pairs that are not yet connected.
    """
    sample_order = xxhash64("bucket", "fingerprint")
    pivots = top_per_group(members, ["bucket"], [sample_order], PIVOTS_PER_BUCKET)
    pivots = materialize(
        pivots.selectExpr("bucket", "fingerprint AS other_fingerprint")
    )
    edge_cols = ("fingerprint", "other_fingerprint")
    pairs = members.join(shuffled(pivots), "bucket")
    pairs = pairs.filter(hamming_distance(*edge_cols).between(1, max_distance))
    return (
        pairs.select(least(*edge_cols), greatest(*edge_cols))
        .toDF(*edge_cols)
        .distinct()
    )


def with_other_prefix(rows: DataFrame) -> DataFrame:
    """Prefix every column name with ``other_``, for the right side of a self-join."""
    return rows.toDF(*(f"other_{name}" for name in rows.columns))
