"""Tests that breadth-first search broadcasts only small frontiers through the driver."""

from logwake.primitives import graphs
from tests.writes import parquet_writes


def test_large_frontier_and_visited_nodes_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(graphs, "MAX_BROADCAST_FRONTIER", 1)
    pairs = [("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("d", "a")]
    edges = spark.createDataFrame(pairs, "source string, target string")
    with parquet_writes() as plans:
        shortest_paths = graphs.shortest_hops(edges, "a")
    assert sorted(shortest_paths.collect()) == [
        ("a", 0, None),
        ("b", 1, "a"),
        ("c", 1, "a"),
        ("d", 2, "b"),
    ]
    _, *iteration_plans = plans.values()
    assert [plan.count("BroadcastExchange") for plan in iteration_plans] == [1, 0, 1]
