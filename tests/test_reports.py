"""Tests for report output and parameters."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import size

from logwake.operators import (
    automation,
    broken_links,
    daily,
    hosts,
    incidents,
    navigation,
    not_found,
    paths,
    visits,
    volume,
)
from logwake.operators.full_record import parse_full_record
from logwake.plans import errors
from tests.brute_force import edit_distance
from tests.builders import time_at, make_df, line, make_lines, make_requests
from tests.compare import assert_rows, query_duckdb


def test_grouping_merges_months_by_day_but_not_by_date(spark):
    requests = make_requests(
        spark, [line(status=404), line("b", time_at(days=31), status=404), "junk"]
    )
    march, april = date(2024, 3, 4), date(2024, 4, 4)
    assert_rows(daily.daily_requests(requests), [(None, 1), (4, 2)])
    assert_rows(
        daily.daily_requests(requests, by="date"), [(None, 1), (march, 1), (april, 1)]
    )
    assert_rows(daily.daily_unique_hosts(requests, by="date"), [(march, 1), (april, 1)])
    assert_rows(not_found.top_not_found_days(requests, k=1, by="date"), [(march, 1)])
    with pytest.raises(ValueError, match="week"):
        daily.daily_requests(requests, by="week")


def test_series_and_top_k_results_are_sorted(spark):
    hits = [("/c", 500, 3), ("/b", 404, 2), ("/c", 200, 1), ("/a", 404, 0)]
    requests = make_requests(
        spark, [line("h", time_at(hours=25 * n), *fields) for *fields, n in hits]
    )
    assert [row.status for row in volume.status_counts(requests).collect()] == [
        200,
        404,
        500,
    ]
    assert [row.path for row in paths.path_counts(requests).collect()] == [
        "/c",
        "/a",
        "/b",
    ]
    assert [row.day for row in daily.daily_requests_per_host(requests).collect()] == [
        4,
        5,
        6,
        7,
    ]
    assert [row.hour for row in not_found.hourly_not_found(requests).collect()] == [
        9,
        11,
    ]
    assert_rows(
        paths.path_popularity_curve(requests, k=2), [(0, "/c", 2), (1, "/a", 1)]
    )
    assert_rows(not_found.not_found_paths(requests, k=1), [("/a",)])
    assert_rows(not_found.top_not_found_paths(requests, status=500), [("/c", 1)])


def test_methods_are_counted_per_protocol(spark):
    post = line(status=501).replace("GET", "POST").replace(" HTTP/1.1", "")
    records = parse_full_record(
        make_lines(spark, [line("a"), line("b", status=404), post, None])
    )
    expected = [
        ("GET", "HTTP/1.1", 2, 2, 1),
        ("POST", None, 1, 1, 1),
        (None, None, 1, 0, 0),
    ]
    assert_rows(volume.method_counts(records), expected)


def test_frequent_hosts_threshold_is_exclusive(spark):
    requests = make_requests(spark, [line("ten")] * 10 + [line("eleven")] * 11)
    assert_rows(hosts.frequent_hosts(requests), [("eleven",)])


def test_visit_ends_only_when_inactivity_exceeds_thirty_minutes(spark):
    hits = [(0, "/"), (1800, "/logo.png"), (3600, "/b.html?x"), (5401, "/logo.png")]
    requests = make_requests(
        spark, [line("h", time_at(second), path) for second, path in hits]
    )
    first_visit = ("h", 1, time_at(0), time_at(3600), 3, 300, 2, "/", "/b.html")
    second_visit = ("h", 2, time_at(5401), time_at(5401), 1, 100, 0, None, None)
    assert_rows(visits.visits(requests), [first_visit, second_visit])
    assert_rows(navigation.page_transitions(requests), [("/", "/b.html", 1, 1, 1.0)])


def test_download_funnel_requires_stages_in_order(spark):
    routes = {
        "a": ["/", "/x/", "/d.pdf"],
        "b": ["/", "/d.pdf", "/x/"],
        "c": ["/x/", "/", "/d.pdf"],
    }
    requests = make_requests(
        spark, [line(host, path=path) for host in routes for path in routes[host]]
    )
    assert_rows(visits.download_funnel(requests), [(date(2024, 3, 4), 3, 3, 2, 1)])


def test_outage_requires_prior_success_and_can_be_ongoing(spark):
    statuses = [
        404,
        404,
        404,
        200,
        500,
        403,
        404,
        503,
        200,
        404,
        404,
        200,
        404,
        404,
        404,
    ]
    lines = [
        line(time=time_at(hours=hour), status=status)
        for hour, status in enumerate(statuses)
    ]
    resolved = ("/", 4, time_at(hours=4), time_at(hours=7), 3, time_at(hours=8))
    ongoing = ("/", 12, time_at(hours=12), time_at(hours=14), 3, None)
    assert_rows(
        incidents.path_outages(make_requests(spark, lines)), [resolved, ongoing]
    )


def test_bursts_and_broken_links_are_detected_across_midnight(spark):
    midnight = 15 * 3600
    views = [line("h", time_at(midnight - 30))] * 2
    failures = [
        line("h", time_at(midnight + second), "/gone", 404) for second in (29, 30, 31)
    ]
    requests = make_requests(spark, views + failures)
    assert_rows(
        automation.host_burst_rates(requests), [("h", 5, 3, time_at(midnight - 30))]
    )
    expected = [
        ("/", "/gone", 2, 1, time_at(midnight + 30)),
        (None, "/gone", 1, 1, time_at(midnight + 31)),
    ]
    assert_rows(broken_links.broken_link_sources(requests), expected)


def test_spike_detection_uses_preceding_week_as_baseline(spark):
    baseline = [line(time=time_at(hours=hour), status=404) for hour in range(0, 168, 7)]
    spike = [
        line(time=time_at(hours=168), path=f"/{n % 2}", status=404) for n in range(10)
    ]
    spikes = incidents.not_found_spikes(make_requests(spark, baseline + spike))
    assert_rows(spikes, [(time_at(hours=168), 10, 1.0, 0.0, "/0")])
    assert incidents.not_found_spikes(
        make_requests(spark, baseline[1:] + spike)
    ).isEmpty()


def test_identical_crawler_baskets_yield_only_pairs_and_triples(spark):
    lines = [
        line(f"crawler{host}", path=f"/{page}/")
        for host in range(5)
        for page in range(40)
    ]
    itemsets = navigation.frequent_page_sets(make_requests(spark, lines))
    assert_rows(itemsets.groupBy(size("pages")).count(), [(2, 780), (3, 9880)])


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_not_found_suggestions_match_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    online = query_duckdb(
        data_dir, "SELECT DISTINCT path FROM site_files WHERE removed_at IS NULL"
    )
    missing = query_duckdb(
        data_dir,
        """SELECT file, count(*) FROM requests
        WHERE status = 404 AND file <> '' AND file NOT IN (SELECT path FROM site_files)
        GROUP BY file""",
    )
    expected = []
    for file, count in missing:
        lowercased = file.encode().lower().decode()
        distances = [
            (edit_distance(lowercased, p.encode().lower().decode(), 2), p)
            for (p,) in online
        ]
        distance, suggestion = min(distances)
        if distance <= 2:
            expected.append((file, suggestion, distance, count))
    assert expected
    assert_rows(errors.not_found_suggestions(spark, data_dir), expected)


def test_ip_lookup_prefers_narrowest_block_then_lowest_id(spark):
    blocks = make_df(
        spark, "ip_blocks", [(3, 0, 255, "wide"), (2, 1, 2, "twin"), (1, 2, 3, "first")]
    )
    requests = make_requests(
        spark, list(map(line, ["0.0.0.1", "0.0.0.2", "0.0.0.9", "0.0.1.0"]))
    )
    networks = hosts.traffic_by_network(requests, blocks).select("network", "addresses")
    assert_rows(networks, [("twin", 1), ("first", 1), ("wide", 1), (None, 1)])


def test_host_sampling_is_deterministic_and_keeps_all_requests_per_host(spark):
    hostnames = [f"host{i}" for i in range(2500)]
    sample = hosts.sample_hosts(make_requests(spark, [*map(line, hostnames), None]))
    sampled_hosts = [row.host for row in sample.collect()]
    assert abs(len(sampled_hosts) - 250) <= 1.2 * 50 + 1
    shuffled = random.Random(0).sample(hostnames * 2, 5000)
    doubled_sample = hosts.sample_hosts(make_requests(spark, list(map(line, shuffled))))
    assert_rows(
        doubled_sample.groupBy("host").count(), [(host, 2) for host in sampled_hosts]
    )
