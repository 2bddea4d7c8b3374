"""An exact edit-distance join that uses blocking to avoid a cross join.

If a string is split into k + 1 segments, k edits must leave one segment intact and near its
original position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Strings that share such a
segment form a block, and only pairs within a block are compared. URLs share long segments such as
``/index.html``, so some blocks are oversized. The same argument holds for the remainder of each
string once the shared segment is removed, so an oversized block is split again on the substring
where its candidates differ.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    least,
    levenshtein,
    lit,
    nullif,
    overlay,
    reverse,
    split,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from logwake.sources.scratch import checkpoint, materialize

SMALL_BLOCK_SIZE = 256


def fuzzy_join(
    texts: DataFrame,
    candidates: DataFrame,
    max_distance: int,
    size_limit: int = SMALL_BLOCK_SIZE,
) -> DataFrame:
    """Return all ``text``/``candidate`` pairs within ``max_distance`` edits, with ``distance``.

    Other input columns are preserved, and the result may contain duplicate pairs. A block is
    compared once either side has at most ``size_limit`` rows, which keeps the cost linear.
    """
    n_segments = max_distance + 1
    texts = _assign_initial_block(texts, "text")
    candidates = _assign_initial_block(candidates, "candidate")
    pairs = []
    while True:
        texts = _split_blocks(
            checkpoint(texts.distinct()), n_segments, _alignments(max_distance)
        )
        candidates = _split_blocks(
            checkpoint(candidates), n_segments, [(i, 0, 0) for i in range(n_segments)]
        )
        blocks = materialize(_shared_blocks(texts, candidates, n_segments, size_limit))
        leaf_blocks = blocks.filter(isnull("common")).select("block")
        oversized = blocks.filter(isnotnull("common"))
        # Spark underestimates the size of exploded data, so neither side is safe to broadcast.
        block_pairs = texts.join(leaf_blocks, "block", "left_semi").join(
            candidates.join(leaf_blocks, "block", "left_semi").hint("merge"), "block"
        )
        pairs.append(block_pairs.drop("block", "rest"))
        if oversized.isEmpty():
            break
        texts = texts.join(oversized, "block")
        candidates = candidates.join(oversized, "block")
    distance = levenshtein("text", "candidate", max_distance)
    return (
        reduce(DataFrame.union, pairs)
        .withColumn("distance", distance)
        .filter("distance >= 0")
    )


def _assign_initial_block(df: DataFrame, column: str) -> DataFrame:
    """Assign all rows to a single block with no fixed length and no common prefix or suffix."""
    block = _block_key(lit(None).cast("int"), lit(0))
    affixes = _common_affix_lengths(lit(0), lit(0))
    return df.withColumns({"block": block, "rest": col(column), "common": affixes})


def _block_key(length: Column, block_hash: Column) -> Column:
    """Build a key from candidate remainder length and a hash. Collisions only add comparisons."""
    return struct(length.alias("length"), block_hash.alias("identity"))


def _common_affix_lengths(prefix_len: Column, suffix_len: Column) -> Column:
    """Build a struct of the prefix and suffix lengths shared by a block's candidate remainders."""
    return struct(prefix_len.alias("head"), suffix_len.alias("tail"))


def _alignments(max_distance: int) -> list[tuple[int, int, int]]:
    """List the (segment index, text length minus candidate length, shift) tuples to probe.

    At least one intact segment has no more edits than segments before it, and likewise after it.
    """
    return [
        (segment, length_diff, shift)
        for segment in range(max_distance + 1)
        for length_diff in range(-max_distance, max_distance + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_distance - segment
    ]


def _split_blocks(
    df: DataFrame, n_segments: int, alignments: list[tuple[int, int, int]]
) -> DataFrame:
    """For each alignment, remove one segment from ``rest`` and hash it into the ``block`` key."""
    segment, length_diff, shift = (col("alignment")[index] for index in range(3))
    remainder = col("rest")
    prefix_len = col("common.head")
    suffix_len = col("common.tail")
    length = F.length(remainder) - length_diff

    def segment_boundary(index: Column) -> Column:
        interior = prefix_len + floor(
            (length - prefix_len - suffix_len) * index / n_segments
        )
        position = (
            when(index == 0, 0).when(index == n_segments, length).otherwise(interior)
        )
        return position.cast("int") + shift

    start, end = col("start"), col("end")
    size = end - start
    block = _block_key(
        length - size, xxhash64("block", segment, substr(remainder, start + 1, size))
    )
    return (
        df.withColumn(
            "alignment", explode(lit([list(alignment) for alignment in alignments]))
        )
        .filter(length == coalesce("block.length", length))
        .withColumns(
            {"start": segment_boundary(segment), "end": segment_boundary(segment + 1)}
        )
        .filter((start >= 0) & (size >= 0) & (end <= F.length(remainder)))
        .withColumns(
            {"block": block, "rest": overlay(remainder, lit(""), start + 1, size)}
        )
        .drop("alignment", "common", "start", "end")
    )


def _shared_blocks(
    texts: DataFrame, candidates: DataFrame, n_segments: int, size_limit: int
) -> DataFrame:
    """Return blocks present on both sides, with ``common`` affix lengths for those to split again.

    A block cannot be split if the substring where its candidates differ is shorter than
    ``n_segments``.
    """
    remainder = col("rest")
    members = candidates.select("block", remainder).union(
        texts.select("block", lit(None))
    )
    min_side_rows = least(count(remainder), count_if(remainder.isNull()))
    affixes = _common_affix_lengths(
        _common_prefix_length(remainder), _common_prefix_length(reverse(remainder))
    )
    is_splittable = expr("block.length - common.head - common.tail") >= n_segments
    return (
        members.groupBy("block")
        .agg(
            min_side_rows.alias("rows"),
            when(min_side_rows > size_limit, affixes).alias("common"),
        )
        .filter("rows > 0")
        .select("block", when(is_splittable, col("common")).alias("common"))
    )


def _common_prefix_length(text: Column) -> Column:
    """Return the common prefix length of a group's equal-length strings, or null if identical."""
    min_chars, max_chars = (split(agg_func(text), "") for agg_func in (F.min, F.max))
    first_mismatch = array_position(
        zip_with(min_chars, max_chars, lambda a, b: a != b), True
    )
    return nullif(first_mismatch, lit(0)) - 1
