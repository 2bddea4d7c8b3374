"""Top-k, ranking and running totals that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id

from logwake.sources.scratch import checkpoint

Order = Sequence[Column | str]


def top_k_with_rank(
    df: DataFrame, order: Order, k: int, first_rank: int = 1
) -> DataFrame:
    """Return the top ``k`` rows with a leading ``rank`` column, ranking only after the limit."""
    rank = row_number().over(Window.orderBy(*order)) + (first_rank - 1)
    return df.orderBy(*order).limit(k).select(rank.alias("rank"), "*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    For ``k`` up to 1,000, Spark also applies the limit before the shuffle, so even a very large
    group shuffles only ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order: Order, sum_cols: Sequence[str]
) -> DataFrame:
    """Add ``running_<col>`` and ``total_<col>`` for ``sum_cols``, per group of non-null ``keys``.

    Rows are range-partitioned into roughly equal parts. Each partition computes a local cumulative
    sum and adds the total of the preceding partitions, derived from one aggregate row per
    partition. Range boundaries are sampled, so a checkpoint keeps them stable across both uses.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order).withColumn("_range", spark_partition_id())
    )
    by_key = Window.partitionBy(*keys)
    offsets = partitioned.groupBy(*keys, "_range").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offsets = offsets.select(
        *keys,
        "_range",
        *(F.sum(name).over(by_key).alias(f"total_{name}") for name in sum_cols),
        *(
            (F.sum(name).over(by_key.orderBy("_range")) - col(name)).alias(
                f"running_{name}"
            )
            for name in sum_cols
        ),
    )
    window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{name}": col(f"running_{name}") + F.sum(name).over(window)
        for name in sum_cols
    }
    return (
        partitioned.join(offsets, [*keys, "_range"])
        .withColumns(running_totals)
        .drop("_range")
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], order: Order, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``rank`` and running totals of ``sum_cols``, per ``keys`` (global if empty)."""
    ranked = with_running_totals(
        df.withColumn("one", lit(1)), keys, order, ["one", *sum_cols]
    )
    return ranked.withColumnRenamed("running_one", "rank").drop("one", "total_one")
