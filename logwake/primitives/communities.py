"""Parallel Louvain community detection for undirected graphs.

Each node moves to the neighbouring community with the highest modularity gain. Communities are then
collapsed into nodes and the process repeats on the coarsened graph (Blondel et al., "Fast unfolding
of communities in large networks", 2008). ``links`` must contain each edge in both directions, with
its ``weight``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from logwake.primitives.components import connected_components
from logwake.primitives.joins import shuffled, skew_join
from logwake.sources.scratch import materialize

SWEEPS_PER_LEVEL = 3
# Move only a sample of nodes per sweep; otherwise neighbours would just swap communities.
MOVE_SAMPLE_PERCENT = 60
# Stop coarsening when a level's ratio of communities to nodes is at least this value.
MAX_COARSENING_RATIO = 0.9


def louvain(links: DataFrame) -> DataFrame:
    """Assign each ``node`` in ``links`` to an internally connected ``community``."""
    total_weight = links.agg(F.sum("weight")).first()[0]
    communities = _run_louvain_level(links, total_weight or 1, depth=0).select(
        "node", "community"
    )
    internal_links = _aggregate_community_links(links, communities).filter(
        "source_community = target_community"
    )
    return connected_components(communities.select("node"), internal_links).toDF(
        "node", "community"
    )


def modularity(links: DataFrame, communities: DataFrame) -> float | None:
    """Compute the fraction of weight within communities minus the fraction expected by chance."""
    internal_weight = when(
        col("source_community") == col("target_community"), col("weight")
    )
    community_weights = (
        _aggregate_community_links(links, communities)
        .groupBy("source_community")
        .agg(
            F.sum(internal_weight.otherwise(0)).alias("inside"),
            F.sum("weight").alias("weight"),
        )
    )
    return community_weights.selectExpr(
        "sum(inside) / sum(weight) - sum(pow(weight, 2)) / pow(sum(weight), 2)"
    ).first()[0]


def _run_louvain_level(links: DataFrame, total_weight: int, depth: int) -> DataFrame:
    """Run local moves, recurse on the coarsened graph and refine the assignments at depth 0."""
    degrees = links.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    state = _run_local_moves(
        links,
        materialize(degrees.withColumn("community", col("node"))),
        total_weight,
        depth,
    )
    node_count, community_count = state.agg(
        count("*"), count_distinct("community")
    ).first()
    if community_count >= MAX_COARSENING_RATIO * node_count:
        return state
    coarse_links = (
        _aggregate_community_links(links, state)
        .groupBy("source_community", "target_community")
        .sum("weight")
    )
    coarse_state = _run_louvain_level(
        materialize(coarse_links.toDF("source", "target", "weight")),
        total_weight,
        depth + 1,
    )
    coarse_state = shuffled(coarse_state.selectExpr("node AS group", "community"))
    state = materialize(
        state.withColumnRenamed("community", "group").join(coarse_state, "group")
    )
    return (
        _run_local_moves(links, state, total_weight, seed=-1) if depth == 0 else state
    )


def _run_local_moves(
    links: DataFrame, state: DataFrame, total_weight: int, seed: int
) -> DataFrame:
    for sweep in range(SWEEPS_PER_LEVEL):
        is_sampled = (
            pmod(xxhash64("source", lit(seed), lit(sweep)), 100) < MOVE_SAMPLE_PERCENT
        )
        # Join community sizes once per node. Joining per candidate would shuffle all candidates.
        community_sizes = materialize(
            state.groupBy("community").agg(F.sum("degree").alias("size"))
        )
        assignments = state.join(shuffled(community_sizes), "community").select(
            "node", "community", "size"
        )
        candidates = (
            links.filter(is_sampled & (col("source") != col("target")))
            .join(shuffled(assignments.toDF("target", "offer", "size")), "target")
            .selectExpr("source AS node", "offer", "size", "weight")
            .union(assignments.selectExpr("*", "0"))
            .groupBy("node", "offer", "size")
            .agg(F.sum("weight").alias("weight"))
        )
        is_current = col("offer") == col("community")
        size_without_node = col("size") - when(is_current, col("degree")).otherwise(0)
        gain = col("weight") - col("degree") * (size_without_node / total_weight)
        best_community = F.max(
            struct(gain.alias("gain"), is_current.alias("stays"), "offer")
        ).offer
        joined = skew_join(candidates, shuffled(state), "node")
        state = materialize(
            joined.groupBy("node", "degree").agg(best_community.alias("community"))
        )
    return state


def _aggregate_community_links(links: DataFrame, communities: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        assignments = communities.select("node", "community").toDF(
            endpoint, f"{endpoint}_community"
        )
        links = links.join(shuffled(assignments), endpoint)
    return links
