"""Tests that models perform well on held-out data and never train on it."""

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from logwake.models import (
    forecast,
    outliers,
    recommendations,
    returning,
    robots,
    segments,
    templates,
)
from logwake.plans import behaviour, learning
from logwake.plans.catalog import all_sql
from logwake.plans.inputs import load_requests
from logwake.sources.metrics import METRICS_SETTING, read_metrics
from logwake.sources.tables import read_table
from tests.builders import time_at, make_df, line, make_requests
from tests.compare import assert_rows, connect, query_duckdb


def test_robot_classifier_meets_auc_threshold_on_test_set(spark, large_dir):
    scored = learning.robot_host_classifier(spark, large_dir)
    rows = scored.collect()
    assert all(0 <= row.robot_score <= 1 for row in rows)
    assert all(row.predicted == (row.robot_score >= 0.5) for row in rows)
    human_scores, robot_scores = (
        np.array(
            [
                row.robot_score
                for row in rows
                if row.split == "test" and row.label == label
            ]
        )
        for label in (False, True)
    )
    auc = (np.sign(robot_scores[:, None] - human_scores) + 1).mean() / 2
    assert auc >= 0.85
    assert robots.evaluate_on_test_set(scored)["area_under_roc"] == pytest.approx(
        auc, abs=0.01
    )


def test_each_host_gets_latest_non_null_label(spark, awkward_dir):
    expected_sql = """
        SELECT host,
            CASE held_out WHEN true THEN 'test' WHEN false THEN 'train' ELSE 'unlabelled' END,
            is_robot
        FROM (SELECT DISTINCT host FROM requests WHERE host IS NOT NULL)
        LEFT JOIN (
            FROM host_labels WHERE is_robot IS NOT NULL
            QUALIFY review_id = max(review_id) OVER (PARTITION BY host)
        ) USING (host)"""
    scored = learning.robot_host_classifier(spark, awkward_dir).filter(
        "robot_score BETWEEN 0 AND 1"
    )
    assert_rows(
        scored.select("host", "split", "label"), query_duckdb(awkward_dir, expected_sql)
    )


def test_held_out_labels_do_not_affect_scores(spark, sample_dir):
    requests = load_requests(spark, sample_dir)
    labels = read_table(spark, sample_dir, "host_labels")
    flipped_labels = labels.withColumn("is_robot", col("is_robot") != col("held_out"))
    original_scores, flipped_scores = (
        dict(
            robots.classify_robots(requests, label_set)
            .select("host", "robot_score")
            .collect()
        )
        for label_set in (labels, flipped_labels)
    )
    assert original_scores == pytest.approx(flipped_scores, abs=1e-9)


def test_scores_default_to_half_with_single_training_class(spark):
    labels = make_df(
        spark, "host_labels", [(1, "a", True, False), (2, "b", False, True)]
    )
    scored = robots.classify_robots(
        make_requests(spark, [line("a"), line("b")]), labels
    )
    assert_rows(
        scored, [("a", "train", True, 0.5, True), ("b", "test", False, 0.5, True)]
    )


def test_robot_classifier_handles_size_totals_exceeding_int64(spark):
    labels = make_df(
        spark, "host_labels", [(1, "a", True, False), (2, "b", False, False)]
    )
    values = [line("a", size=2**62 + 5), line("a", size=2**62 + 5), line("b")]
    scored = robots.classify_robots(make_requests(spark, values), labels)
    assert_rows(scored.select("host", "predicted"), [("a", True), ("b", False)])


@pytest.mark.parametrize("data", ["sample_dir", "large_dir"])
def test_segments_are_compact(spark, request, data):
    rows = learning.host_segments(spark, request.getfixturevalue(data)).collect()
    requests, paths, size, not_found, views, segment = np.array(
        [row[1:] for row in rows]
    ).T
    log_volumes = np.log([requests, paths, 1 + size])
    features = np.column_stack([*log_volumes, not_found / requests, views / requests])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segment) == set(range(5))
    centroids = np.array(
        [features[segment == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == segment).mean() >= 0.95
    assert ((features - centroids[segment]) ** 2).sum() <= 0.5 * (features**2).sum()


def test_segments_include_per_host_totals(spark, awkward_dir):
    expected_sql = """
        SELECT host, count(*), count(DISTINCT path), sum(content_size),
            count(*) FILTER (status = 404),
            (SELECT count(*) FROM page_views WHERE page_views.host = requests.host)
        FROM requests WHERE host IS NOT NULL GROUP BY host"""
    hosts = learning.host_segments(spark, awkward_dir).filter("segment BETWEEN 0 AND 4")
    assert_rows(hosts.drop("segment"), query_duckdb(awkward_dir, expected_sql))


@pytest.mark.parametrize("model", [segments.host_segments, outliers.unusual_hosts])
@pytest.mark.parametrize("sizes", [(1, 1, 1), (1, 1, 900)])
def test_models_handle_one_or_two_distinct_feature_vectors(spark, model, sizes):
    values = [line(host, size=size) for host, size in zip("abc", sizes)]
    assert len(model(make_requests(spark, [*values, None])).dropna().collect()) == 3


def test_injected_outliers_rank_above_normal_hosts(spark):
    normal = [
        line(
            f"person{user_id}",
            time_at(hours=step * user_id % 50),
            path,
            size=900 + user_id,
        )
        for user_id in range(300)
        for step in range(2 + user_id % 5)
        for path in (f"/{(user_id + step) % 9}/", "/site.css")
    ]
    scanners = [
        line(f"scanner{n % 20}", time_at(n), f"/{n}.php", 404, 900) for n in range(300)
    ]
    ranked = sorted(
        outliers.unusual_hosts(make_requests(spark, normal + scanners)).collect()
    )
    assert [row["rank"] for row in ranked] == list(range(1, 321))
    assert all(row.host.startswith("scanner") for row in ranked[:20])
    assert {row.reason for row in ranked[:20]} == {"high not_found_share"}
    assert [row.reason_rank for row in ranked[:21]] == [*range(1, 21), 1]


def test_top_outliers_are_mostly_labelled_robots(spark, large_dir):
    labels = robots.latest_labels(read_table(spark, large_dir, "host_labels"))
    top_hosts = (
        learning.unusual_hosts(spark, large_dir)
        .filter("rank <= 500")
        .join(labels, "host")
    )
    assert top_hosts.agg(avg(col("label").cast("int"))).first()[0] >= 0.7


def views_by_host(data_dir):
    """Return training and test page sets per host, holding out the last seven days."""
    sql = "SELECT DISTINCT host, page, date > max(date) OVER () - 7 FROM page_views"
    training = defaultdict(set)
    test = defaultdict(set)
    for host, page, is_recent in query_duckdb(data_dir, sql):
        (test if is_recent else training)[host].add(page)
    return training, test


def collect_recommendations(spark, data_dir):
    host_recs = defaultdict(list)
    for row in learning.page_recommendations(spark, data_dir).orderBy("rank").collect():
        host_recs[row.host].append(row)
    return host_recs


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_recommends_up_to_five_unseen_pages_per_host(spark, request, data):
    data_dir = request.getfixturevalue(data)
    training, _ = views_by_host(data_dir)
    pages = set().union(*training.values())
    host_recs = collect_recommendations(spark, data_dir)
    assert host_recs.keys() <= training.keys()
    for host, seen in training.items():
        rows, expected_count = host_recs[host], min(5, len(pages - seen))
        assert [row["rank"] for row in rows] == list(range(1, expected_count + 1))
        assert len({row.page for row in rows} & (pages - seen)) == expected_count
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    (training, test), host_recs = views_by_host(large_dir), collect_recommendations(
        spark, large_dir
    )
    host_counts = Counter(page for seen in training.values() for page in seen)
    by_popularity = sorted(host_counts, key=lambda page: (-host_counts[page], page))
    hits = baseline_hits = personalized_count = 0
    for host, seen in training.items():
        baseline = set(islice((page for page in by_popularity if page not in seen), 5))
        recommended = {row.page for row in host_recs[host]}
        hits += len(recommended & test[host])
        baseline_hits += len(baseline & test[host])
        personalized_count += recommended != baseline
    assert hits >= 1.2 * baseline_hits
    assert personalized_count >= 0.75 * len(training)


def test_recent_views_are_used_only_for_evaluation(spark):
    history = [line("a", path="/x/"), line("b", path="/y/"), line("c", path="/y/")]
    recent = [
        line(host, time_at(days=7), path) for host in "ad" for path in ("/y/", "/new/")
    ]
    training, test = recommendations.split_views(make_requests(spark, history + recent))
    recommended = recommendations.recommend_pages(training)
    assert_rows(
        recommended.select("host", "page"), [("a", "/y/"), ("b", "/x/"), ("c", "/x/")]
    )
    assert recommendations.recommendation_hits(recommended, test) == dict(
        returning_hosts=1, hits=1
    )


def test_forecast_outperforms_historical_mean_baseline(spark, large_dir):
    baseline_sql = """
        SELECT count(*) / 672 FROM requests
        WHERE (SELECT max(date) FROM requests) - date BETWEEN 7 AND 34"""
    [(baseline,)] = query_duckdb(large_dir, baseline_sql)
    result = learning.hourly_traffic_forecast(spark, large_dir)
    actual, predicted = np.array(
        [row[1:] for row in result.groupBy("hour_start").sum().collect()]
    ).T
    mae = np.abs(actual - predicted).mean()
    assert mae <= 0.75 * np.abs(actual - baseline).mean()
    assert forecast.forecast_error(result)["mean_absolute_error"] == pytest.approx(mae)


def test_forecast_covers_known_servers_without_test_week_leakage(spark):
    daily = [line("old", time_at(days=day)) for day in range(14)]
    spike = [line("old", time_at(days=13))] * 9
    others = [
        line("gone", time_at(days=-407)),
        line("gone", time_at(days=-400)),
        line("new", time_at(days=13)),
    ]
    requests = make_requests(spark, daily + spike + others).withColumn(
        "server", col("host")
    )
    result = forecast.hourly_traffic_forecast(requests)
    assert_rows(result.groupBy("server").count(), [("old", 168), ("gone", 168)])
    expected = [
        ("old", time_at(days=day), 10 if day == 13 else 1, 1.0) for day in range(7, 14)
    ]
    assert_rows(
        result.filter("server = 'old' AND (actual > 0 OR forecast > 0)"), expected
    )
    assert_rows(
        result.filter("server = 'gone' AND forecast > 0"),
        [("gone", time_at(days=13), 0, 1.0)],
    )


def test_forecast_handles_traffic_gaps_and_weekly_seasonality(spark):
    paused = [line("paused", time_at(days=day)) for day in range(140)]
    weekdays = [
        line("office", time_at(days=day)) for day in range(217) if day % 7 < 5
    ] * 3
    clock_reset = [line(server, time_at(days=-8000)) for server in ("paused", "office")]
    requests = make_requests(
        spark, [*paused, *weekdays, *clock_reset, line("new", time_at(days=216))]
    )
    result = forecast.hourly_traffic_forecast(
        requests.withColumn("server", col("host"))
    )
    expected = [("paused", time_at(days=day), 1.0) for day in range(210, 217)]
    expected += [("office", time_at(days=day), 3.0) for day in range(210, 215)]
    assert_rows(result.filter("forecast > 0").drop("actual"), expected)


def test_templates_replace_variable_path_segments_with_placeholders(spark):
    names = [first + second for first in "klmno" for second in "pqrstu"]
    values = [
        line(path=f"/people/{name}/photos/{n}.jpg?big") for n, name in enumerate(names)
    ]
    values += [line(path=f"/people/{name}/index.html") for name in names]
    values += [
        line(path=f"/order/5f3a9c{number}", status=404) for number in range(10, 30)
    ]
    values += [line(path="/about.html"), None]
    result = templates.path_templates(make_requests(spark, values))
    assert_rows(
        result.select("template", "files", "requests", "not_found"),
        [
            ("/people/{name}/photos/{number}.jpg", 30, 30, 0),
            ("/people/{name}/index.html", 30, 30, 0),
            ("/order/{id}", 20, 20, 20),
            ("/about.html", 1, 1, 0),
            ("", 1, 1, 0),
        ],
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_templates_count_every_request_once(spark, request, data):
    data_dir = request.getfixturevalue(data)
    result = learning.path_templates(spark, data_dir)
    totals = result.groupBy().sum("files", "requests", "not_found")
    expected_sql = "SELECT count(DISTINCT file), count(*), count(*) FILTER (status = 404) FROM requests"
    assert_rows(totals, query_duckdb(data_dir, expected_sql))


@pytest.fixture
def reported(spark, configure, tmp_path):
    """Return a function that reads the metrics recorded during the test."""
    configure(METRICS_SETTING, str(tmp_path / "metrics"))
    return lambda: dict(read_metrics(spark).select("metric", "value").collect())


def test_return_probabilities_meet_auc_and_brier_score_thresholds(
    spark, large_dir, reported
):
    scored = learning.returning_host_model(spark, large_dir)
    expected_sql = """
        SELECT host, max("time") FILTER (NOT is_recent) AS last_seen, bool_or(is_recent)
        FROM (
            SELECT *, date > max(date) OVER () - 7 AS is_recent
            FROM requests WHERE host IS NOT NULL AND date IS NOT NULL
        ) GROUP BY host HAVING last_seen IS NOT NULL"""
    assert_rows(scored.drop("probability"), query_duckdb(large_dir, expected_sql))
    labels, probabilities = np.array([row[2:] for row in scored.collect()]).T
    brier_score = np.mean((probabilities - labels) ** 2)
    assert brier_score <= 0.97 * labels.var()
    assert reported()["squared_error"] == pytest.approx(brier_score)
    assert reported()["area_under_roc"] >= 0.62


def test_held_out_week_does_not_affect_return_probabilities(spark):
    history = [
        line(f"h{n}", time_at(days=day))
        for n in range(1, 20)
        for day in range(0, 21, n)
    ]
    first, second = (
        returning.returning_host_model(
            make_requests(spark, [*history, line(host, time_at(days=27))])
        )
        for host in ("h1", "h19")
    )
    assert_rows(first.drop("returned"), second.drop("returned").collect())
    cold_start_requests = make_requests(
        spark, [line("a"), line("b"), line("a", time_at(days=7))]
    )
    expected = [("a", time_at(), True, 0.5), ("b", time_at(), False, 0.5)]
    assert_rows(returning.returning_host_model(cold_start_requests), expected)


def test_communities_are_connected_and_outperform_section_baseline(
    spark, large_dir, reported
):
    pages = {
        row.page: row for row in behaviour.page_communities(spark, large_dir).collect()
    }
    degrees = Counter()
    volumes = Counter()
    neighbours = defaultdict(set)
    internal_weight = 0
    for *edge, weight, _, _ in (
        connect(large_dir).sql(all_sql()["page_transitions"]).fetchall()
    ):
        for page, neighbour in (edge, edge[::-1]):
            degrees[page] += weight
            volumes[pages[page].community] += weight
            if pages[page].community == pages[neighbour].community:
                neighbours[page].add(neighbour)
                internal_weight += weight
    assert {page: row.weight for page, row in pages.items()} == degrees
    for community in volumes:
        members, frontier = set(), {community}
        while frontier:
            members |= frontier
            frontier = {
                neighbour for page in frontier for neighbour in neighbours[page]
            } - members
        assert (min(members), len(members)) == pages[community][2:]
    total = degrees.total()
    modularity = internal_weight / total - sum(
        (volume / total) ** 2 for volume in volumes.values()
    )
    assert reported()["modularity"] == pytest.approx(modularity)
    assert modularity >= reported()["baseline_modularity"] + 0.01
