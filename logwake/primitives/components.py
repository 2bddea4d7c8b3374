"""Connected components by randomised contraction.

In each pass, every node points to its minimum-hash neighbour, then merges into either that
neighbour or the node it points to, whichever has the smaller hash. A star or clique contracts in
one pass. Reseeding the hash each pass contracts even a long chain in O(log n) passes (based on
Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from logwake.primitives.joins import shuffled
from logwake.sources.scratch import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column identifying the connected component of each ``node``.

    ``edges`` has ``source`` and ``target`` columns and is treated as undirected. Each component
    is labelled with the ID of one of its nodes.
    """
    edges = materialize(_symmetrize_edges(edges))
    merge_history: list[DataFrame] = []
    while not edges.isEmpty():
        merges = _compute_merges(edges, seed=len(merge_history))
        merge_history.append(merges)
        contracted = _relabel(_relabel(edges, "source", merges), "target", merges)
        edges = materialize(_symmetrize_edges(contracted).distinct())
    labelled_nodes = nodes.withColumn("component", col("node"))
    if not merge_history:
        return labelled_nodes
    # Compose the mappings in reverse order so each pass's nodes are joined only once.
    component_mapping = merge_history.pop()
    for merges in reversed(merge_history):
        component_mapping = _relabel(merges, "into", component_mapping)
    return _relabel(labelled_nodes, "component", component_mapping)


def _compute_merges(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("hash"), col(column).alias("node")
        )

    pointers = materialize(
        edges.groupBy("source").agg(F.min(sort_key("target")).node.alias("near"))
    )
    merge_target = least(sort_key("near"), sort_key("far")).node.alias("into")
    next_hops = shuffled(pointers.toDF("near", "far"))
    return materialize(pointers.join(next_hops, "near").select("source", merge_target))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct("source", "target")
    backward = struct(col("target").alias("source"), col("source").alias("target"))
    return edges.filter("source != target").select(inline(array(forward, backward)))


def _relabel(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = df.join(shuffled(merges.toDF(column, "_merged")), column, "left")
    return joined.withColumn(column, coalesce("_merged", column)).select(df.columns)
