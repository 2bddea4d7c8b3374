"""Tests that streaming jobs match batch results regardless of line order, batching and restarts."""

import random

import pytest

from logwake.plans.catalog import all_sql
from logwake.sources.feed import read_feed
from logwake.sources.sinks import STATE_STORE_SETTING
from logwake.sources.store import Store
from logwake.sources.tables import read_table
from logwake.streaming import (
    daily_hosts,
    host_bans,
    live_visits,
    missing_files,
    not_found_alerts,
    recoveries,
    request_table,
    status_windows,
    top_not_found,
)
from tests import awkward_data
from tests.builders import time_at, write_feed_file, line, write_tables
from tests.compare import assert_matches_sql, assert_rows, query_duckdb
from tests.stops import stopped_at_commit

JOBS = {
    "stream_status_windows": status_windows,
    "stream_not_found_alerts": not_found_alerts,
    "stream_daily_unique_hosts": daily_hosts,
    "stream_top_not_found_paths": top_not_found,
    "stream_visits": live_visits,
    "stream_missing_file_alerts": missing_files,
    "stream_error_recoveries": recoveries,
    "stream_host_bans": host_bans,
}
LOG_FEED_TABLE = awkward_data.tables()["log_feed"]


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    """Limit shuffle partitions, since each one opens a state store on every restart."""
    configure("spark.sql.shuffle.partitions", "2")


class StreamingJobHarness:
    """Run a streaming job against temporary input and output directories."""

    def __init__(self, spark, tmp_path, job, **tables):
        self.spark = spark
        self.job = job
        self.tables = tables
        self.inbox = tmp_path / "inbox"
        self.folder = tmp_path / "output"

    def start(self, every=None):
        """Start the job with one feed file per micro-batch."""
        feed = read_feed(self.spark, str(self.inbox), 1)
        return self.job.start(feed, str(self.folder), every, **self.tables)

    def feed(self, rows):
        """Write rows to a feed file, process all available input and return the output table."""
        write_feed_file(self.inbox, rows)
        self.start().awaitTermination()
        return self.job.read(self.spark, str(self.folder))


def make_log_feed_rows(first_id, *lines):
    return [
        (line_id, "www1", time_at(), value)
        for line_id, value in enumerate(lines, first_id)
    ]


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_sql_with_unordered_batches_and_restarts(
    spark, awkward_dir, tmp_path, name
):
    job = JOBS[name]
    tables = {"site_files": read_table(spark, awkward_dir, "site_files")}
    harness = StreamingJobHarness(
        spark, tmp_path, job, **(tables if job is missing_files else {})
    )
    with stopped_at_commit(after=True):
        harness.feed(LOG_FEED_TABLE[0::3])
    with stopped_at_commit(after=False):
        harness.feed(LOG_FEED_TABLE[1::3])
    assert_matches_sql(harness.feed(LOG_FEED_TABLE[2::3]), awkward_dir, all_sql()[name])


def test_request_table_batch_replay_is_idempotent(spark, awkward_dir, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, request_table)
    harness.feed(LOG_FEED_TABLE[::2])
    # Delete the commit marker to simulate a crash just after the first batch was written.
    for marker in (harness.folder / "_checkpoint" / "commits").iterdir():
        marker.unlink()
    expected_sql = """
        SELECT line_id, server, host, path, status, content_size, "time", date FROM feed_requests"""
    assert_rows(harness.feed(LOG_FEED_TABLE), query_duckdb(awkward_dir, expected_sql))


def test_running_stream_publishes_after_each_batch(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, top_not_found)
    write_feed_file(
        harness.inbox,
        make_log_feed_rows(0, *(line(path=f"/{n:02d}", status=404) for n in range(30))),
    )
    query = harness.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert_rows(
            top_not_found.read(spark, harness.folder).filter("rank = 1"),
            [(1, "/00", 1)],
        )
        write_feed_file(
            harness.inbox, make_log_feed_rows(30, line(path="/29", status=404))
        )
        query.processAllAvailable()
        assert_rows(
            top_not_found.read(spark, harness.folder).filter("rank = 1"),
            [(1, "/29", 2)],
        )
    finally:
        query.stop()
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


def test_redelivered_lines_are_deduplicated_regardless_of_delay(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, not_found_alerts)
    initial = make_log_feed_rows(0, *[line(status=404)] * 5)
    late = make_log_feed_rows(5, line(status=404))
    harness.feed(initial)
    harness.feed(make_log_feed_rows(6, line(time=time_at(days=30))))
    assert_rows(harness.feed(initial + late).select("not_found"), [(6,), (6,)])


def test_state_persists_across_batches_without_table_changes(
    spark, empty_dir, tmp_path
):
    empty_site_files = read_table(spark, empty_dir, "site_files")
    harness = StreamingJobHarness(
        spark, tmp_path, missing_files, site_files=empty_site_files
    )
    for line_id, status in enumerate([404, 200, 404]):
        assert harness.feed(make_log_feed_rows(line_id, line(status=status))).isEmpty()


def test_existing_table_without_checkpoint_is_rejected(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, top_not_found)
    Store(spark, harness.folder).commit(batch_id=3)
    with pytest.raises(FileNotFoundError, match="_checkpoint"):
        harness.feed(make_log_feed_rows(0, line(status=404)))


def test_later_lines_retract_alert(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, not_found_alerts)
    alerts = harness.feed(make_log_feed_rows(0, *[line(status=404)] * 5))
    assert_rows(alerts, [(time_at(minutes=-5), 5, 5, 1.0), (time_at(), 5, 5, 1.0)])
    alerts = harness.feed(make_log_feed_rows(5, *[line(time=time_at(minutes=7))] * 29))
    assert_rows(alerts, [(time_at(minutes=-5), 5, 5, 1.0)])


def test_late_line_merges_multi_day_visit_with_next_visit(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, live_visits)
    lines = [line("h", time_at(minutes=30 * step)) for step in range(200)]
    late_line = lines.pop(190)
    assert harness.feed(make_log_feed_rows(0, *lines)).count() == 2
    assert_rows(
        harness.feed(make_log_feed_rows(200, late_line)),
        [("h", time_at(), time_at(hours=99.5), 200, 0, 20000)],
    )


def test_retry_matches_error_across_midnight_in_either_arrival_order(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, recoveries)
    failed_at = time_at(-100, hours=15)
    retried_at = time_at(200, hours=15)
    harness.feed(
        make_log_feed_rows(0, line("a", failed_at, status=503), line("b", retried_at))
    )
    errors = harness.feed(
        make_log_feed_rows(2, line("a", retried_at), line("b", failed_at, status=503))
    )
    assert_rows(
        errors.select("host", "recovered_at"), [("a", retried_at), ("b", retried_at)]
    )


def test_lines_shipped_after_window_closes_are_stored_as_late(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, status_windows)
    rows = [
        (1, "www1", time_at(minutes=75), line()),
        (2, "www1", time_at(0.001, minutes=75), line()),
    ]
    assert_rows(harness.feed(rows), [(time_at(), 200, 1, 100, 1)])
    assert_rows(
        status_windows.read_late_lines(spark, harness.folder).select("line_id"), [(2,)]
    )


@pytest.mark.parametrize("job", [live_visits, recoveries])
def test_batch_rewrites_only_hourly_partition_with_updated_row(spark, tmp_path, job):
    harness = StreamingJobHarness(spark, tmp_path, job)
    lines = [line(f"h{n}", time_at(hours=n % 5), status=503) for n in range(20)]
    original_files = set(harness.feed(make_log_feed_rows(0, *lines)).inputFiles())
    assert original_files < set(
        harness.feed(make_log_feed_rows(20, line("unseen", status=503))).inputFiles()
    )
    updated_df = harness.feed(make_log_feed_rows(21, line("h2", time_at(10, hours=2))))
    assert (
        len(original_files - set(updated_df.inputFiles())) == 1
        and updated_df.count() == 21
    )


def test_late_failure_triggers_ban_that_merges_with_next_ban(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, host_bans)
    lines = [line("h", time_at(599), status=404)] * 9 + [
        line("h", time_at(4199), status=403)
    ] * 10
    lines += [line("h", time_at(second)) for second in (599, 600, 4200, 7799)]
    assert_rows(
        harness.feed(make_log_feed_rows(0, *lines)),
        [("h", time_at(4199), time_at(7799), 10, 1)],
    )
    bans = harness.feed(
        make_log_feed_rows(
            50, line("h", time_at(), status=404), line("h", time_at(7798))
        )
    )
    assert_rows(bans, [("h", time_at(599), time_at(7799), 19, 13)])


def test_bans_are_independent_of_arrival_order(spark, tmp_path):
    rng = random.Random(3)
    harness = StreamingJobHarness(spark, tmp_path, host_bans)
    rows = make_log_feed_rows(
        0,
        *(
            line(
                rng.choice("aaabbc"),
                time_at(60 * rng.randrange(900)),
                status=rng.choice([200, 404]),
            )
            for _ in range(2500)
        ),
    )
    for batch in (rows[:1700], rows[1700:2480], rows[2480:]):
        bans = harness.feed(batch)
    assert bans.count() > 3
    assert_matches_sql(
        bans, write_tables(tmp_path, log_feed=rows), all_sql()["stream_host_bans"]
    )
