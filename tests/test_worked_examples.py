"""Tests for reports on small inputs with hand-calculated expected values."""

from datetime import date, datetime

from pyspark.sql.functions import col, when

from logwake.operators import (
    automation,
    broken_links,
    campaigns,
    collection,
    daily,
    hotspots,
    navigation,
    not_found,
    paths,
    quality,
    volume,
)
from logwake.operators.ingest import prepare_requests
from tests.builders import time_at, make_df, line, make_lines, make_requests
from tests.compare import assert_rows

MONDAY = date(2024, 3, 4)


def make_page_views(host, pages, start_second=0):
    """Build log lines for views of single-letter pages, ten seconds apart."""
    return [
        line(host, time_at(start_second + 10 * n), f"/{page}/")
        for n, page in enumerate(pages)
    ]


def test_log_quality_report(spark):
    lines = [
        line(),
        None,
        "",
        line(size="-"),
        line() + " ",
        line().replace("04/Mar", "31/Feb"),
    ]
    assert quality.log_quality_report(make_lines(spark, lines)).first().asDict() == {
        "lines": 6,
        "null_lines": 1,
        "lines_without_size": 3,
        "null_host": 2,
        "null_timestamp": 2,
        "null_path": 0,
        "null_status": 2,
        "null_content_size": 3,
        "incomplete_rows": 3,
        "null_size_after_fill": 0,
        "null_time": 3,
    }


def test_not_found_report(spark):
    lines = [
        line("b", time_at(days=6, hours=1), "/a", 404),
        line("B", path="/Z", status=404),
        line(),
    ]
    assert_rows(
        not_found.not_found_report(make_requests(spark, [*lines, 'b "junk" 404 -'])),
        [
            ("not_found_count", 1, None, 3),
            *(
                ("top_not_found_paths", n, path, 1)
                for n, path in enumerate(["", "/Z", "/a"], 1)
            ),
            ("top_not_found_hosts", 1, "b", 2),
            ("top_not_found_hosts", 2, "B", 1),
            *(
                ("top_not_found_days", n, day, 1)
                for n, day in enumerate([None, "4", "10"], 1)
            ),
            *(
                ("daily_not_found", n, day, 1)
                for n, day in enumerate([None, "4", "10"], 1)
            ),
            *(
                ("hourly_not_found", n, hour, 1)
                for n, hour in enumerate([None, "9", "10"], 1)
            ),
        ],
    )


def test_daily_traffic_report(spark):
    lines = [
        line("a"),
        line("a"),
        line("A"),
        line(""),
        line("a", time_at(days=31)),
        None,
    ]
    report = daily.daily_traffic_report(make_requests(spark, lines))
    assert_rows(report, [(4, 5, 2, 2.5, 2), (None, 1, 0, None, None)])


def test_size_summary(spark):
    lines = [line(size="-"), line(size=30), line(size=60, status=500)]
    assert_rows(
        volume.size_summary(make_requests(spark, lines)), [(3, 30.0, 30.0, 0, 60)]
    )
    assert_rows(
        volume.size_summary(make_requests(spark, lines[2:])), [(1, 60.0, None, 60, 60)]
    )


def test_top_non_200_paths(spark):
    lines = [line(path=f"/{letter}", status=304) for letter in "kkjihgfedcbA"]
    lines += [line(path="/fine"), line(path="/unknown", status="x")] * 3
    top_paths = paths.top_non_200_paths(make_requests(spark, lines))
    assert top_paths.collect() == [
        ("/k", 2),
        *((f"/{letter}", 1) for letter in "Abcdefghi"),
    ]


def test_not_found_causes(spark):
    versions = [
        (1, "/a", None, None, time_at(10), time_at(20)),
        (2, "/a", None, None, time_at(30), None),
    ]
    lines = [
        line(f"h{second % 2}", time_at(second), "/a?x", 404)
        for second in (9, 10, 19, 20, 30)
    ]
    lines += [line(path="/A", status=404), line(path="/b", status=404), line(path="/c")]
    assert_rows(
        broken_links.not_found_causes(
            make_requests(spark, lines), make_df(spark, "site_files", versions)
        ),
        [
            ("/a", "not_yet_published", 1, 1),
            ("/a", "online", 3, 2),
            ("/a", "removed", 1, 1),
            ("/A", "wrong_case", 1, 1),
            ("/b", "unknown", 1, 1),
        ],
    )


def test_page_engagement(spark):
    lines = [
        *make_page_views("x", "aa"),
        *make_page_views("x", "b", 40),
        line("x", time_at(50), "/logo.png"),
        *make_page_views("y", "a"),
    ]
    expected = [("/a/", 3, 2, 1, 0.5, 20.0), ("/b/", 1, 0, 1, None, None)]
    assert_rows(navigation.page_engagement(make_requests(spark, lines)), expected)


def test_related_pages(spark):
    lines = [
        *make_page_views("x", "abbbc"),
        *make_page_views("y", "cbba"),
        *make_page_views("z", "a"),
    ]
    assert_rows(
        navigation.related_pages(make_requests(spark, lines)),
        [
            ("/a/", 1, "/b/", 2, 2 / 3),
            ("/b/", 1, "/a/", 2, 1.0),
            ("/b/", 2, "/c/", 2, 1.0),
            ("/c/", 1, "/b/", 2, 1.0),
        ],
    )


def test_polling_hosts(spark):
    host_seconds = {
        "steady": [0, 60, 120, 120, 180, 241, 300, 360, 420, 480, 900, 2000],
        "erratic": [0, 60, 120, 180, 240, 300, 360, 420, 482, 900, 2000],
        "brief": range(0, 600, 60),
    }
    lines = [
        line(host, time_at(second))
        for host in host_seconds
        for second in host_seconds[host]
    ]
    assert_rows(
        automation.polling_hosts(make_requests(spark, lines)),
        [("steady", "/", 10, 60, 8)],
    )


def test_cache_efficiency(spark):
    lines = [line("a", path="/s.css")] * 3 + [
        line("a", path="/s.css", status=304, size="-")
    ]
    lines += [
        line("b", path="/s.css"),
        line("a", time_at(days=1), "/s.css"),
        line("a", path="/s.css", size=7),
    ]
    assert_rows(
        volume.cache_efficiency(make_requests(spark, lines)), [("css", 6, 1, 2, 200)]
    )


def test_clock_faults(spark):
    reset_times = [datetime(2000, 1, 1), datetime(2000, 1, 2)]
    times = [time_at(), *reset_times, time_at(days=30), time_at(days=31)]
    rows = [
        (line_id, "www1", "a.log", line(time=time))
        for line_id, time in enumerate(times)
    ]
    log_df = make_df(
        spark, "access_log", [*rows, (9, "www1", "b.log", line(time=reset_times[0]))]
    )
    assert_rows(
        collection.detect_clock_faults(prepare_requests(log_df)),
        [("www1", "a.log", *reset_times, 2, 1)],
    )


def test_feed_delivery_report(spark):
    rows = [
        (n, "www1", time_at(delay), line())
        for n, delay in enumerate([-1, 0, 60, 60.5, 3600, 3601])
    ]
    feed = make_df(
        spark, "log_feed", [*rows, rows[0], rows[0], (9, "www1", time_at(), None)]
    )
    assert_rows(
        collection.feed_delivery_report(feed),
        [("www1", MONDAY, 7, 2, 1, 2, 2, 1, 3601)],
    )


def test_campaign_attribution(spark):
    lines = [
        line("x", time_at(), "/a/?from=mail&from=ads"),
        line("x", time_at(5), "/b/?id=1&from="),
        line("x", time_at(6), "/b/?notfrom=ads"),
        line("x", time_at(days=7), "/both.pdf?from=ads", status=206),
        line("x", time_at(1, days=7), "/second-only.pdf"),
        line("y", time_at(), "/before-any.pdf"),
        line("y", time_at(), "/a/?from=ads"),
    ]
    assert_rows(
        campaigns.campaign_attribution(make_requests(spark, lines)),
        [
            ("mail", "/a/", 1, 1, 0, 0.5),
            ("", "/b/", 1, 1, 2, 1.5),
            ("ads", "/a/", 1, 0, 0, 0.0),
            (None, None, 0, 1, 1, 1.0),
        ],
    )


def test_error_hotspots(spark):
    """Only the combination of server and section has three times the error rate of the rest."""
    groups = [("www1", "/a/", 10, 10), ("www1", "/b/", 40, 0)]
    groups += [("www2", "/a/", 40, 0), ("www2", "/b/", 10, 9)]
    rows = [
        (
            0,
            server,
            "a.log",
            line(f"h{n}", path=path, status=500 if n < n_errors else 200),
        )
        for server, path, n_requests, n_errors in groups
        for n in range(n_requests)
    ]
    requests = prepare_requests(make_df(spark, "access_log", rows))
    assert_rows(
        hotspots.error_hotspots(requests),
        [(MONDAY, "www1", None, "a", 10, 10, 10 / 19, 0.1)],
    )
    single_host_df = requests.withColumn("host", when(col("status") == 500, "probe"))
    actual = hotspots.error_hotspots(single_host_df).select("server", "host", "section")
    assert_rows(actual, [("www1", None, "a"), (None, "probe", None)])
