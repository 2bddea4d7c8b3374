"""Message-passing algorithms for directed graphs, using one shuffle per iteration.

Edges are distinct (``source``, ``target``) pairs with a positive ``weight`` and no self-loops.
"""

import itertools
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from logwake.primitives.joins import shuffled
from logwake.session import shuffle_partitions, clone_session
from logwake.sources.scratch import cached, checkpoint, materialize

STEPS_PER_CHECKPOINT = 8
LINKS_PER_TASK = 50_000
MAX_BROADCAST_FRONTIER = 20_000


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``.

    Iteration stops when the maximum relative score change between checkpoints is at most
    ``tolerance``. Scores of dangling nodes are not redistributed: normalising the result to sum
    to 1 is equivalent to redistributing them uniformly in every iteration.
    """
    value = col("value")
    updated_score = (1 - damping) + damping * F.sum(col("share") * value)
    with _prepare_graph(edges) as graph:
        scores, max_delta = graph.start(lit(1.0)), math.inf
        while max_delta > tolerance:
            prev_scores = scores.toDF("id", "before")
            for _ in range(STEPS_PER_CHECKPOINT):
                scores = _aggregate_messages(graph.send(scores), updated_score)
            scores = checkpoint(scores)
            delta_df = scores.join(prev_scores, "id").agg(
                F.max(F.abs(value / col("before") - 1))
            )
            max_delta = delta_df.first()[0] or 0
        total = scores.agg(F.sum(value)).scalar()
        return graph.finish(scores.withColumn("value", value / total)).toDF(
            "node", "score"
        )


def shortest_hops(edges: DataFrame, start: str) -> DataFrame:
    """Return each ``node`` reachable from ``start``, with its minimum hop count as ``depth``.

    ``previous`` is the smallest predecessor on any shortest path. The breadth-first search expands
    only the current frontier in each iteration. Small frontiers are broadcast to avoid shuffling
    the edges; no other nodes pass through the driver.
    """
    edges = materialize(edges.select(col("source").alias("node"), "target"))
    start_df = edges.sparkSession.sql(
        "SELECT :start AS node, 0 AS depth, CAST(NULL AS STRING) AS previous",
        {"start": start},
    )
    # Checkpoint to prevent constant folding in the join condition, which forces a nested loop join.
    frontier = checkpoint(start_df)
    visited, frontier_size = frontier, 1
    for depth in itertools.count(1):
        join_hint = broadcast if frontier_size <= MAX_BROADCAST_FRONTIER else shuffled
        neighbours = edges.join(join_hint(frontier), "node", "left_semi").groupBy(
            "target"
        )
        neighbours = neighbours.agg(lit(depth), F.min("node")).toDF(*visited.columns)
        frontier = materialize(neighbours.join(shuffled(visited), "node", "left_anti"))
        if not (frontier_size := frontier.count()):
            return visited
        visited = visited.union(frontier)
        if depth % STEPS_PER_CHECKPOINT == 0:
            visited = materialize(visited)


@dataclass(frozen=True)
class _Graph:
    """A graph prepared for iterative message passing, with one state ``value`` per node ``id``.

    ``links`` holds the edges between node IDs, each with its ``share`` of the source's outgoing
    weight. Every node also has a self-loop with share 0 so it is never dropped from the state.
    Outgoing links of high-degree nodes (``hubs``) are sharded.
    """

    edges: DataFrame
    nodes: DataFrame
    links: DataFrame
    hubs: DataFrame | None

    def start(self, initial_value: Column) -> DataFrame:
        """Create the initial state by assigning ``initial_value`` to each node."""
        return materialize(
            self.nodes.select("id", initial_value.alias("value")),
            self.links.sparkSession,
        )

    def send(self, state: DataFrame) -> DataFrame:
        """Join each link to the ``value`` of its source node."""
        join_keys = ["id"]
        if self.hubs is not None:
            shards = sequence(lit(0), coalesce(col("shards") - 1, lit(0)))
            state = state.join(self.hubs, "id", "left").withColumn(
                "shard", explode(shards)
            )
            join_keys.append("shard")
        return self.links.join(state.hint("shuffle_hash"), join_keys)

    def finish(self, state: DataFrame) -> DataFrame:
        """Convert the state to ``node`` and ``value`` rows in the original Spark session."""
        values = materialize(state, self.nodes.sparkSession)
        return self.nodes.join(values, "id").select("node", "value")


def _aggregate_messages(messages: DataFrame, agg_expr: Column) -> DataFrame:
    """Aggregate each node's incoming messages to produce the next state."""
    return messages.groupBy("target").agg(agg_expr).toDF("id", "value")


@contextmanager
def _prepare_graph(edges: DataFrame) -> Iterator[_Graph]:
    """Assign node IDs and cache the links, partitioned by source, until the context exits.

    Every iteration processes the same amount of data, so iterations run in a dedicated session
    with a partition count sized to the graph and adaptive query execution off to avoid replanning.
    """
    spark = edges.sparkSession
    edges = checkpoint(edges)
    nodes = materialize(_index_nodes(edges))
    link_count, hub_count = nodes.selectExpr(
        "sum(degree + 1)", "count_if(shards > 1)"
    ).first()
    num_partitions = min(
        math.ceil((link_count or 1) / LINKS_PER_TASK), shuffle_partitions(spark)
    )
    session = clone_session(
        spark,
        {
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.adaptive.enabled": "false",
        },
    )
    hubs, partition_keys = None, ["id"]
    if hub_count:
        hubs = materialize(nodes.filter("shards > 1").select("id", "shards"), session)
        partition_keys.append("shard")
    with cached(
        materialize(_build_links(edges, nodes), session).repartition(*partition_keys)
    ) as links:
        yield _Graph(edges, nodes, links, hubs)


def _index_nodes(edges: DataFrame) -> DataFrame:
    outgoing_weight = when(col("end") == 0, col("weight"))
    return (
        edges.select(
            "weight", posexplode(array("source", "target")).alias("end", "node")
        )
        .groupBy("node")
        .agg(
            count(outgoing_weight).alias("degree"),
            F.sum(outgoing_weight).alias("outflow"),
        )
        .withColumn("shards", floor(col("degree") / LINKS_PER_TASK) + 1)
        .withColumn("id", monotonically_increasing_id())
    )


def _build_links(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    sources = nodes.withColumnRenamed("node", "source")
    targets = nodes.select(col("node").alias("target"), col("id").alias("target_id"))
    links = edges.join(sources, "source").join(targets, "target")
    links = links.select(
        "id",
        pmod(xxhash64("target"), "shards").alias("shard"),
        col("target_id").alias("target"),
        (col("weight") / col("outflow")).alias("share"),
    )
    return links.union(nodes.select("id", lit(0), "id", lit(0.0)))
