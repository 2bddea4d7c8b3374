"""Sharding by jump consistent hashing.

Each key seeds a pseudorandom generator that determines the shard counts at which the key moves to
the newest shard. No hash ring or lookup table is needed, and adding a shard moves only 1/n of the
rows, all into the new shard (Lamping and Veach, "A fast, minimal memory, consistent hash
algorithm", 2014).
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    explode,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from logwake.llm.columns import let
from logwake.llm.lookups import wrap_rows, unwrap_rows
from logwake.session import shuffle_partitions

# The published algorithm's 64-bit linear congruential generator is state * MULTIPLIER + 1.
MULTIPLIER = 2862933555777941757
LOW_32_BITS_MASK = (1 << 32) - 1
LOOP_WIDTH = 8
SLICES_PER_TASK = 8


def jump_hash(seed: Column, n_shards: int) -> Column:
    """Map a 64-bit ``seed`` to a shard in ``[0, n_shards)``."""
    if not 0 < n_shards < 1 << 31:
        raise ValueError("n_shards must be a positive 32-bit integer")
    # Spark raises on integer overflow, so the generator works on 32-bit halves. The multiplier's
    # low half is treated as negative, which keeps every partial sum within 63 bits.
    mult_high = (MULTIPLIER >> 32) + 1
    mult_low = (MULTIPLIER & LOW_32_BITS_MASK) - (1 << 32)

    def make_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        fields = {
            "high": high,
            "low": low.bitwiseAND(LOW_32_BITS_MASK),
            "shard": shard,
            "target": target,
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def jump(state: Column) -> Column:
        low = state.low * mult_low + 1
        high = state.high * mult_low + state.low * mult_high + shiftright(low, 32)
        high = high.bitwiseAND(LOW_32_BITS_MASK)
        target = (state.target + 1) * (lit(2.0**31) / (shiftright(high, 1) + 1))
        return make_state(high, low, state.target, target)

    initial = let(
        seed, lambda s: make_state(shiftrightunsigned(s, 32), s, lit(0), lit(0))
    )
    return _bounded_while(
        initial, jump, lambda state: state.target < n_shards, n_shards
    ).shard.cast("int")


def _bounded_while(
    state: Column,
    step: Callable[[Column], Column],
    condition: Callable[[Column], Column],
    max_steps: int,
) -> Column:
    """Apply ``step`` while ``condition`` holds. The loop must terminate within ``max_steps``.

    A fold cannot exit early, but nested folds skip whole runs of steps once the state is final.
    """
    if max_steps == 1:
        return step(state)
    inner_steps = -(-max_steps // LOOP_WIDTH)
    return aggregate(
        array_repeat(lit(0), LOOP_WIDTH),
        state,
        lambda acc, _: when(
            condition(acc), _bounded_while(acc, step, condition, inner_steps)
        ).otherwise(acc),
    )


def shard_for_key(key: Column | str, n_shards: int) -> Column:
    """Return the shard for a key, hashed as a string so that its integer type does not matter."""
    key = col(key) if isinstance(key, str) else key
    return jump_hash(xxhash64(key.cast("string")), n_shards)


def with_shards(
    df: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    id_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add the ``shard`` for each row's ``key``, and the row's zero-based ``slot`` in that shard.

    Slots are ordered by a hash of ``id_cols``, which permutes each shard deterministically. Rows
    are numbered within slices of the hash range, so no single task processes a whole shard or hot
    key. The key and id columns are evaluated twice and must be deterministic.

    Null is treated like any other key. Duplicate rows get the same shard and adjacent slots.
    """
    slice_bits = (SLICES_PER_TASK * shuffle_partitions(df.sparkSession)).bit_length()
    row = col("row")
    sort_key = xxhash64(lit("slot"), *(row[name] for name in id_cols))
    sharded = wrap_rows(df).select(
        "row",
        # explode() makes Spark compute the shard once, and not again for the join's null check.
        explode(array(shard_for_key(row[key], n_shards))).alias("shard"),
        shiftright(sort_key, 64 - slice_bits).alias("slice"),
        sort_key.alias("rank"),
    )
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("slice"))
    sizes = sharded.groupBy("shard", "slice").count()
    offsets = sizes.select(
        "shard", "slice", (running_total - col("count")).alias("first_slot")
    )
    index_in_slice = (
        row_number().over(Window.partitionBy("shard", "slice").orderBy("rank")) - 1
    )
    numbered = sharded.withColumn("in_slice", index_in_slice).join(
        offsets, ["shard", "slice"]
    )
    return unwrap_rows(
        numbered, shard=col("shard"), slot=col("first_slot") + col("in_slice")
    )
