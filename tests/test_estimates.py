"""Tests that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from functools import lru_cache
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from logwake.jobs import host_sketches
from logwake.operators import caching, estimates
from logwake.plans import sketches, traffic
from tests.builders import time_at, line, make_lines, make_requests
from tests.compare import assert_rows, query_duckdb


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_unique_hosts_per_period(spark, data_dir):
    sql = """
        SELECT level, date_trunc(unit, date)::DATE, count(DISTINCT host)
        FROM (
            SELECT host, date, unnest(['date', 'week', 'month', 'all']) AS level,
                unnest(['day', 'week', 'month', NULL]) AS unit
            FROM requests WHERE host IS NOT NULL AND date IS NOT NULL
        ) GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in query_duckdb(data_dir, sql)}
    approx = {
        row[:2]: row[2]
        for row in sketches.approx_unique_hosts(spark, data_dir).collect()
    }
    assert approx == pytest.approx(exact, rel=0.05, abs=2)


def test_stored_sketches_merge_new_lines_without_double_counting(spark, tmp_path):
    for values in (
        [line("a"), line("b")],
        [line("b"), line("c"), line("a", time_at(days=1))],
    ):
        host_sketches.add_lines(make_lines(spark, values), str(tmp_path))
    periods = host_sketches.read_unique_hosts(spark, str(tmp_path)).drop("period_start")
    assert_rows(
        periods, [("date", 3), ("date", 1), ("week", 3), ("month", 3), ("all", 3)]
    )


def test_approx_hosts_per_path(spark, data_dir):
    sql = "SELECT path, count(*), count(DISTINCT host) FROM requests GROUP BY 1"
    exact = query_duckdb(data_dir, sql)
    approx = {
        row.path: row
        for row in sketches.approx_hosts_per_path(spark, data_dir).collect()
    }
    assert len(approx) == len(exact)
    for path, requests, hosts in exact:
        assert approx[path].requests == requests
        assert approx[path].estimate == pytest.approx(
            hosts, rel=0.1, abs=2 if hosts else 0
        )


def test_size_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    sql = "SELECT status, list(content_size ORDER BY content_size) FROM requests GROUP BY 1"
    exact = dict(query_duckdb(data_dir, sql))
    rows = sketches.approx_size_percentiles(spark, data_dir).collect()
    assert {row.status: row.requests for row in rows} == {
        key: len(exact[key]) for key in exact
    }
    for row in rows:
        sizes = exact[row.status]
        for quantile, size in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert size in sizes
            assert bisect_left(sizes, size) / len(sizes) <= quantile + 0.002
            assert bisect_right(sizes, size) / len(sizes) >= quantile - 0.002


def test_size_percentiles_stay_accurate_when_merging_many_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(estimates, "MERGE_LOTS", 7)
    requests = spark.range(0, 1_000_000, 1, 50).selectExpr(
        "200 AS status", "id AS content_size"
    )
    row = estimates.approx_size_percentiles(requests).first()
    assert row[1:] == pytest.approx((1_000_000, 500_000, 900_000, 990_000), abs=2000)


def test_heavy_hitters_include_all_frequent_items_and_exclude_rare_items(
    spark, data_dir
):
    dimensions = {
        "host": "host",
        "path": "path",
        "not_found_path": "if(status = 404, path, NULL)",
    }
    rows = sketches.approx_heavy_hitters(spark, data_dir).collect()
    for dimension, item in dimensions.items():
        sql = f"SELECT {item} AS item, count(*) FROM requests WHERE item IS NOT NULL GROUP BY 1"
        exact = dict(query_duckdb(data_dir, sql))
        total = sum(exact.values())
        approx = {row.item: row.estimate for row in rows if row.dimension == dimension}
        assert {item for item in exact if exact[item] >= total / 1000} <= approx.keys()
        for item, estimate in approx.items():
            assert exact[item] >= total / 2000
            assert abs(estimate - exact[item]) <= total / 2000


def test_heavy_hitters_are_detected_when_long_tail_exceeds_sketch_capacity(spark):
    row_id = col("id")
    path = when(row_id % 4 == 0, concat(lit("/é"), row_id % 1000)).otherwise(
        F.hex(row_id)
    )
    requests = spark.range(0, 400_000, 1, 40).select(
        path.alias("path"), lit("h").alias("host")
    )
    rows = estimates.approx_heavy_hitters(
        requests.withColumn("status", lit(200))
    ).collect()
    approx = {row.item: row.estimate for row in rows if row.dimension == "path"}
    assert approx == pytest.approx(
        {f"/é{suffix}": 400 for suffix in range(0, 1000, 4)}, abs=200
    )


def test_audience_overlap_for_all_section_pairs(spark, data_dir, monkeypatch):
    monkeypatch.setattr(estimates, "SECTIONS_PER_TILE", 3)
    sql = """
        SELECT split_part(page, '/', 2) AS section, list(DISTINCT host)
        FROM page_views WHERE page LIKE '%/%/%' AND section <> '' GROUP BY 1"""
    audiences = {section: set(hosts) for section, hosts in query_duckdb(data_dir, sql)}
    rows = sketches.approx_audience_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(audiences), 2))
    for row in rows:
        hosts_a = audiences[row.section_a]
        hosts_b = audiences[row.section_b]
        tolerance = max(2, 0.05 * len(hosts_a | hosts_b))
        assert abs(row.either_hosts - len(hosts_a | hosts_b)) <= tolerance
        assert abs(row.shared_hosts - len(hosts_a & hosts_b)) <= tolerance


def test_audience_overlap_when_sections_exceed_sketch_capacity(spark):
    requests = spark.range(300_000).selectExpr(
        "string(if(id < 150000, id, id - 50000)) AS host",
        "if(id < 150000, '/a/', '/b/') AS path",
        "200 AS status",
        "TIMESTAMP_NTZ '2024-03-04' AS time",
    )
    row = estimates.approx_audience_overlap(requests).first()
    assert row[2:] == pytest.approx((250_000, 50_000), abs=10_000)


def simulate_lru_hit_rate(paths, capacity):
    cache = lru_cache(capacity)(str)
    for path in paths:
        cache(path)
    return cache.cache_info().hits / len(paths)


def test_cache_size_curve_approximates_lru_simulation(spark, data_dir):
    sql = """
        SELECT list(path ORDER BY "time", line_id) FROM requests
        WHERE status = 200 AND "time" IS NOT NULL AND path <> ''"""
    [(paths,)] = query_duckdb(data_dir, sql)
    curve = traffic.cache_size_curve(spark, data_dir).collect()
    assert [row.capacity for row in curve] == [2**power for power in range(len(curve))]
    assert curve[-2].capacity < len(set(paths)) <= curve[-1].capacity
    for row in curve:
        assert row.requests == len(paths)
        assert row.best_hit_rate == pytest.approx(1 - len(set(paths)) / len(paths))
        assert row.hit_rate == pytest.approx(
            simulate_lru_hit_rate(paths, row.capacity), abs=0.01
        )


@pytest.mark.parametrize(
    "numbers", [[0], [*range(16)] * 40 + [*range(17)] * 40 + [3, 3, 90, 3]]
)
def test_cache_size_curve_is_exact_for_short_logs(spark, numbers):
    paths = [f"/{number}" for number in numbers]
    curve = caching.cache_size_curve(
        make_requests(spark, [line(path=path) for path in paths])
    ).collect()
    expected = [simulate_lru_hit_rate(paths, row.capacity) for row in curve]
    assert curve and [row.hit_rate for row in curve] == pytest.approx(expected)
