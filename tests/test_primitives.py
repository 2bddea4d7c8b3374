"""Tests that the skew-resistant primitives match their naive equivalents."""

import itertools
import random
import string

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, lit

from logwake.plans import behaviour
from logwake.plans.catalog import all_sql
from logwake.primitives import graphs, ranges
from logwake.primitives.components import connected_components
from logwake.primitives.ranking import with_running_totals
from logwake.primitives.sequences import with_neighbours
from logwake.primitives.similarity import fuzzy_join
from tests import brute_force
from tests.builders import make_df
from tests.compare import assert_rows, query_duckdb


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so small shuffles span multiple partitions, as large ones do."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_running_totals_accumulate_across_range_partitions(spark, rng, many_partitions):
    data = [
        (rng.choice("aaaaabc"), position, rng.randrange(9)) for position in range(500)
    ]
    df = make_df(spark, "key string, place int, amount int", data)
    window = Window.partitionBy("key")
    total = F.sum("amount")
    expected = df.select("*", total.over(window), total.over(window.orderBy("place")))
    assert_rows(
        with_running_totals(df, ["key"], ["place"], ["amount"]), expected.collect()
    )


def test_with_neighbours_matches_lead_and_lag_across_chunks(spark, rng):
    seconds = [
        rng.randint(-spread, spread) for spread in (0, 30, 90_000) for _ in range(300)
    ]
    ids = rng.sample(range(-300_000, 300_000), len(seconds))
    data = [
        (rng.choice("aaabc"), *row, rng.choice([None, row[1]]))
        for row in zip(seconds, ids)
    ]
    events = make_df(
        spark, "key string, second bigint, line_id bigint, value bigint", data
    )
    events = events.withColumn("is_large", col("key") != "c")
    offsets = {"back_3": -3, "back_1": -1, "ahead_2": 2}
    window = Window.partitionBy("key").orderBy("second", "line_id")
    expected = events.select(
        "*", *(lead("value", n).over(window) for n in offsets.values())
    )
    actual = with_neighbours(events, ["key"], "value", offsets, crowded="is_large")
    assert_rows(actual, expected.collect())


@pytest.mark.parametrize("lookup", [ranges.tiled_lookup, ranges.keyed_lookup])
def test_range_lookup_returns_max_choice_among_containing_ranges(spark, rng, lookup):
    def random_bound():
        return rng.choice([-1, 1]) * rng.randrange(2 ** rng.randrange(1, 38))

    intervals = [
        (rng.choice("aaaaaaab"), random_bound(), random_bound(), choice)
        for choice in range(150)
    ]
    bounds = [
        end + offset
        for _, low, high, _ in intervals
        for end in (low, high)
        for offset in (-1, 0, 1)
    ]
    points = list(
        itertools.product("abc", {*bounds, -ranges.POINT_LIMIT, ranges.POINT_LIMIT})
    )
    expected = []
    for key, point in points:
        choices = [
            choice
            for k, low, high, choice in intervals
            if k == key and low <= point <= high
        ]
        expected.append((key, point, max(choices, default=None)))
    lookup_fn = lookup(
        make_df(spark, "key string, low bigint, high bigint, choice int", intervals),
        "key",
    )
    assert_rows(lookup_fn(make_df(spark, "key string, point bigint", points)), expected)


@pytest.mark.parametrize("max_distance, small_block", [(1, 2), (2, 3), (2, 1000)])
def test_fuzzy_join_matches_brute_force_across_block_sizes(
    spark, rng, max_distance, small_block
):
    def random_strings():
        infixes = ("".join(rng.choices("ab😀", k=rng.randrange(7))) for _ in range(250))
        long_text = "x" * 300 + rng.choice("ab") + "y" * 300
        return {
            long_text,
            *(rng.choice(["{}", "/dir/{}", "/{}.html"]).format(s) for s in infixes),
        }

    texts = random_strings()
    candidates = random_strings()
    pairs = itertools.product(texts, candidates)
    distances = [
        (*pair, brute_force.edit_distance(*pair, max_distance)) for pair in pairs
    ]
    actual = fuzzy_join(
        make_df(spark, "text string", list(zip(texts))),
        make_df(spark, "candidate string", list(zip(candidates))),
        max_distance,
        small_block,
    )
    assert_rows(actual.distinct(), [row for row in distances if row[2] <= max_distance])


def test_fuzzy_join_limits_duplicate_matches_with_long_common_affixes(spark, rng):
    names = {"".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(400)}
    candidates = [f"/{'long/' * 200}{name}{'/tail' * 100}" for name in sorted(names)]
    positions = [rng.randrange(len(candidate)) for candidate in candidates]
    texts = [
        f"{candidate[:pos]}#{candidate[pos:]}"
        for candidate, pos in zip(candidates, positions)
    ]
    matches = fuzzy_join(
        make_df(spark, "text string", list(zip(texts))),
        make_df(spark, "candidate string", list(zip(candidates))),
        max_distance=2,
    )
    assert_rows(matches.distinct(), zip(texts, candidates, itertools.repeat(1)))
    assert matches.count() <= 9 * len(texts)


@pytest.mark.parametrize("links_per_task", [3, graphs.LINKS_PER_TASK])
def test_page_rank_with_sinks_and_hubs(spark, rng, monkeypatch, links_per_task):
    monkeypatch.setattr(graphs, "LINKS_PER_TASK", links_per_task)
    targets = {
        node: rng.sample(range(30), 20 if node == 0 else 4) for node in range(22)
    }
    edges = [
        (str(src), str(dst), 1 / len(targets[src]))
        for src in targets
        for dst in targets[src]
    ]
    scores = graphs.page_rank(
        make_df(spark, "source string, target string, weight double", edges)
    )
    assert dict(scores.collect()) == pytest.approx(
        brute_force.page_rank(edges), rel=1e-6
    )


def test_page_rank_matches_brute_force_on_sample_data(spark, sample_dir):
    transitions_sql = (
        f"SELECT from_page, to_page, share FROM ({all_sql()['page_transitions']})"
    )
    expected = brute_force.page_rank(query_duckdb(sample_dir, transitions_sql))
    scores = behaviour.page_rank(spark, sample_dir)
    assert dict(scores.collect()) == pytest.approx(expected, rel=1e-6)


def test_shortest_hops_traverses_long_chain_across_checkpoints(spark, monkeypatch):
    monkeypatch.setattr(graphs, "LINKS_PER_TASK", 2)
    chain = [f"n{i}" for i in range(2 * graphs.STEPS_PER_CHECKPOINT + 2)]
    edges = [
        *itertools.pairwise(chain),
        *((node, "n0") for node in chain[1:]),
        ("apart", "n3"),
    ]
    edges_df = make_df(spark, "source string, target string", edges).withColumn(
        "weight", lit(1)
    )
    shortest_paths = graphs.shortest_hops(edges_df, "n0")
    assert_rows(shortest_paths, zip(chain, itertools.count(), [None, *chain]))


def test_connected_components_handles_long_chains_and_stars(spark):
    chain = [(node, node + 1) for node in range(999)]
    star = [(1000, node) for node in range(1001, 1300)]
    edges = make_df(
        spark, "source bigint, target bigint", [*chain, *star, (1300, 1300)]
    )
    labelled = connected_components(spark.range(1302).toDF("node"), edges)
    components = (
        labelled.groupBy("component").agg(F.min("node"), count("*")).drop("component")
    )
    assert_rows(components, [(0, 1000), (1000, 300), (1300, 1), (1301, 1)])
