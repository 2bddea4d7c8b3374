"""Tests for batch job output, failure recovery and idempotency."""

import gzip
import json
from datetime import date

import pytest

from logwake.jobs import (
    archive,
    daily_summary,
    date_store,
    feed_merge,
    file_loader,
    host_profiles,
    publication,
    retention,
    warehouse,
)
from logwake.jobs.ledger import PROCESSED_LINES, prefilter_by_line_ids
from logwake.plans.catalog import all_sql
from logwake.primitives import joins
from logwake.sources.log_files import write_log_files
from logwake.sources.store import Store
from logwake.sources.tables import read_table
from tests.builders import time_at, make_df, line, make_lines
from tests.compare import assert_matches_sql, assert_rows, query_duckdb
from tests.stops import stopped_at_commit
from tests.writes import parquet_writes, get_physical_plan

SQL = all_sql()
FIRST_DATE = date(2024, 3, 4)
SECOND_DATE = date(2024, 3, 5)


def make_table_reader(table):
    return lambda spark, folder: Store(spark, folder).read(table)


def list_partition_files(spark, folder, table, partition):
    return Store(spark, folder).read(table, [str(partition)]).inputFiles()


def test_rerunning_a_date_overwrites_only_its_partitions(spark, tmp_path):
    folder = str(tmp_path)
    invalid_line = line(time=time_at(days=1), status="x")
    date_store.store_requests(
        make_lines(spark, [line(), invalid_line, None, "h junk"]), folder
    )
    read_quarantine = date_store.read_quarantine
    undated = [(2, None, "no_host", None), (3, "h junk", "no_time", None)]
    assert_rows(
        read_quarantine(spark, folder),
        [(1, invalid_line, "no_status", SECOND_DATE), *undated],
    )
    files_before = list_partition_files(
        spark, folder, date_store.LINES, f"requests-{FIRST_DATE}"
    )

    repaired = make_lines(spark, [line(path="/ignored"), line(time=time_at(days=1))])
    date_store.store_requests(repaired, folder, SECOND_DATE)
    assert_rows(
        date_store.read_date(spark, folder, SECOND_DATE).select("line_id"), [(1,)]
    )
    assert_rows(read_quarantine(spark, folder), undated)
    assert (
        list_partition_files(spark, folder, date_store.LINES, f"requests-{FIRST_DATE}")
        == files_before
        != []
    )


@pytest.mark.parametrize("after_commit", [False, True])
def test_retried_load_keeps_load_number_and_adds_no_duplicates(
    spark, tmp_path, after_commit
):
    landing = tmp_path / "landing"
    folder = str(tmp_path / "table")
    (landing / "www 2").mkdir(parents=True)
    (landing / "a+b.log").write_text(f"{line()}\n{line()}\n\n")
    file_loader.load_new_files(spark, str(landing), folder)
    file_loader.load_new_files(spark, str(landing), folder)
    (landing / "www 2" / "a+b.log").write_text(line(status=404, size=5))
    with stopped_at_commit(after_commit):
        file_loader.load_new_files(spark, str(landing), folder)
    file_loader.load_new_files(spark, str(landing), folder)
    expected = [("a+b.log", 1, 3, 0, 200), ("www 2/a+b.log", 2, 1, 1, 5)]
    assert_rows(file_loader.summarize_loaded_files(spark, folder), expected)


def test_export_and_load_preserve_file_names(spark, awkward_dir, tmp_path):
    landing = str(tmp_path / "landing")
    folder = str(tmp_path / "table")
    write_log_files(read_table(spark, awkward_dir, "access_log"), landing)
    file_loader.load_new_files(spark, landing, folder)
    expected = query_duckdb(
        awkward_dir, "SELECT log_file, count(*) FROM access_log GROUP BY 1"
    )
    assert_rows(
        file_loader.summarize_loaded_files(spark, folder).select(
            "log_file", "requests"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "query, build, update, read",
    [
        (
            "merge_feed_into_requests",
            feed_merge.build_table,
            feed_merge.merge_feed,
            make_table_reader(feed_merge.REQUESTS),
        ),
        (
            "refresh_daily_traffic",
            daily_summary.add_archive,
            daily_summary.add_feed,
            make_table_reader(daily_summary.SUMMARY),
        ),
        (
            "upsert_host_profiles",
            host_profiles.add_archive,
            host_profiles.add_feed,
            host_profiles.read_profiles,
        ),
    ],
)
def test_incremental_update_is_atomic_and_idempotent(
    spark, awkward_dir, tmp_path, query, build, update, read
):
    folder = str(tmp_path)
    feed = read_table(spark, awkward_dir, "log_feed")
    build(read_table(spark, awkward_dir, "access_log"), folder)
    rows_before = read(spark, folder).collect()
    with stopped_at_commit():
        update(feed, folder)
    assert_rows(read(spark, folder), rows_before)
    for batch in (feed.filter("line_id > 100000"), feed, feed):
        update(batch, folder)
    assert_matches_sql(read(spark, folder), awkward_dir, SQL[query])


def test_refresh_rewrites_only_partitions_with_new_lines(spark, tmp_path):
    folder = str(tmp_path)
    values = [line(), line(time=time_at(days=1))]
    daily_summary.add_archive(make_lines(spark, values), folder)
    files_before = list_partition_files(
        spark, folder, daily_summary.SUMMARY, FIRST_DATE
    )
    daily_summary.add_feed(
        make_lines(spark, [*values, line(time=time_at(days=1))]), folder
    )
    summary = Store(spark, folder).read(daily_summary.SUMMARY)
    assert_rows(
        summary, [(FIRST_DATE, 1, 1, 0, 100, 0), (SECOND_DATE, 2, 1, 0, 200, 1)]
    )
    assert (
        list_partition_files(spark, folder, daily_summary.SUMMARY, FIRST_DATE)
        == files_before
    )


@pytest.mark.parametrize("max_blocks, rows_kept", [(2, 2048), (1, 10240)])
def test_prefilter_uses_broadcast_only_within_block_limit(
    spark, monkeypatch, max_blocks, rows_kept
):
    monkeypatch.setattr("logwake.jobs.ledger.MAX_BROADCAST_BLOCKS", max_blocks)
    stored = spark.range(-20_000, 20_000).toDF("line_id")
    lines = stored.filter("line_id IN (-5120, 5119)")
    candidates = prefilter_by_line_ids(stored, lines)
    assert candidates.count() == rows_kept and lines.subtract(candidates).isEmpty()


@pytest.mark.parametrize("data_dirs", [("data", "data"), ("monday", "tuesday")])
def test_separately_archived_days_are_counted_exactly_once(spark, tmp_path, data_dirs):
    daily_dir = str(tmp_path / "daily")
    profiles_dir = str(tmp_path / "profiles")
    for day in (0, 1, 0):
        log_dir = tmp_path / f"logs{day}"
        data_dir = str(tmp_path / data_dirs[day])
        log_dir.mkdir(exist_ok=True)
        (log_dir / "a.log").write_text(
            "\n".join(line(f"h{day}.{n}", time_at(days=day)) for n in range(100))
        )
        archive.archive_logs(spark, str(log_dir), data_dir)
    for data_dir in data_dirs:
        lines = read_table(spark, str(tmp_path / data_dir), "access_log")
        daily_summary.add_archive(lines, daily_dir)
        host_profiles.add_archive(lines, profiles_dir)
    summary = (
        Store(spark, daily_dir).read(daily_summary.SUMMARY).select("date", "requests")
    )
    assert_rows(summary, [(FIRST_DATE, 100), (SECOND_DATE, 100)])
    assert_rows(
        host_profiles.read_profiles(spark, profiles_dir).groupBy("requests").count(),
        [(1, 200)],
    )


def test_line_ids_are_stable_across_split_sizes_appends_and_rotation(
    spark, tmp_path, configure
):
    log_file = tmp_path / "a.log"
    data_dir = str(tmp_path / "data")
    values = [line(path=f"/{n}") for n in range(90)]
    for split_bytes, content in [
        ("1m", values[:40]),
        ("700", values[:70]),
        ("1m", values[70:]),
    ]:
        configure("spark.sql.files.maxPartitionBytes", split_bytes)
        log_file.write_text("\n".join(content))
        archive.archive_logs(spark, str(log_file), data_dir)
    rows = read_table(spark, data_dir, "access_log").orderBy("line_id").collect()
    assert [row.value for row in rows] == values
    assert [row.line_id % 2**32 for row in rows] == [*range(70), *range(20)]


def test_export_and_load_preserve_empty_file_name(spark, tmp_path):
    landing = str(tmp_path / "landing")
    folder = str(tmp_path / "table")
    rows = [(1, "www1", "", line()), (2, "www1", "@", line())]
    write_log_files(make_df(spark, "access_log", rows), landing)
    file_loader.load_new_files(spark, landing, folder)
    assert_rows(
        file_loader.summarize_loaded_files(spark, folder).select("log_file"),
        [("",), ("@",)],
    )


def test_updates_write_deltas_without_rewriting_archive_files(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("logwake.sources.store.MAX_PARTITION_FOLDERS", 3)
    folder = str(tmp_path)
    tables = (host_profiles.PROFILES, PROCESSED_LINES)
    host_profiles.add_archive(read_table(spark, sample_dir, "access_log"), folder)
    archive_files = {
        table: set(Store(spark, folder).read(table).inputFiles()) for table in tables
    }
    for batch_id in range(3):
        rows = [(-1 - 100 * batch_id - n, line(f"new{n}")) for n in range(100)]
        host_profiles.add_feed(
            make_df(spark, "line_id bigint, value string", rows), folder
        )
    # The first two updates have been compacted, which merges their profiles.
    for table, rows_written in zip(tables, (200, 300)):
        files = set(Store(spark, folder).read(table).inputFiles())
        assert archive_files[table] < files
        assert spark.read.parquet(*files - archive_files[table]).count() == rows_written
    new_profile = host_profiles.read_profiles(spark, folder).filter("host = 'new7'")
    assert_rows(new_profile.select("requests"), [(3,)])


@pytest.mark.parametrize("job", [date_store.store_requests, feed_merge.build_table])
def test_writes_one_file_per_date_from_mixed_input_partitions(spark, tmp_path, job):
    values = [line(time=time_at(days=n % 5)) for n in range(500)]
    job(make_lines(spark, values).repartition(32), str(tmp_path))
    assert len(list(tmp_path.rglob("*.parquet"))) == 5


def test_surrogate_keys_are_contiguous_and_stable_across_loads(
    spark, awkward_dir, tmp_path
):
    folder = str(tmp_path)
    feed = read_table(spark, awkward_dir, "log_feed")
    warehouse.load_archive(read_table(spark, awkward_dir, "access_log"), folder)
    rows_before = warehouse.read_requests(spark, folder).collect()
    with stopped_at_commit():
        warehouse.load_feed(feed, folder)
    for _ in range(2):
        warehouse.load_feed(feed, folder)
    facts = warehouse.read_requests(spark, folder)
    assert_rows(facts.filter("load_no = 1"), rows_before)
    expected_sql = """
        SELECT line_id, if(origin = 'archive', 1, 2), host, path, status, content_size, "time"
        FROM archive_and_new_requests"""
    assert_rows(
        facts.drop("host_key", "path_key"), query_duckdb(awkward_dir, expected_sql)
    )
    for rows in (rows_before, facts.collect()):
        for dimension in ("host", "path"):
            members = {(row[dimension], row[f"{dimension}_key"]) for row in rows} - {
                (None, 0)
            }
            assert sorted(dict(members).values()) == list(range(1, len(members) + 1))
            assert None not in dict(members)


def test_hot_path_keys_are_broadcast_when_full_dimension_is_too_large(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "POPULAR_KEYS", 1)
    requests = [(f"host{n % 7}", "/" if n % 4 else f"/rare{n}") for n in range(400)]
    lines = make_lines(spark, [line(host, path=path) for host, path in requests])
    with parquet_writes() as plans:
        warehouse.load_archive(lines, str(tmp_path))
    (plan,) = (plan for folder, plan in plans.items() if "/facts/" in folder)
    assert "BroadcastHashJoin [path" in plan and "SortMergeJoin" not in plan
    stored = warehouse.read_requests(spark, str(tmp_path)).select("host", "path")
    read_plan = get_physical_plan(stored)
    assert sorted(stored.collect()) == sorted(requests)
    # Path strings for hot keys are not included in the shuffle on host.
    assert "path#" not in plan[: plan.index("ShuffledHashJoin [host")]
    assert read_plan.index("BroadcastHashJoin [path_key") < read_plan.index(
        "ShuffledHashJoin [host"
    )


@pytest.mark.parametrize(
    "copies, message", [(0, "resolves 0 facts"), (2, "two hosts one key")]
)
def test_load_rejects_missing_or_duplicate_dimension_keys(
    spark, tmp_path, monkeypatch, copies, message
):
    original_fn = warehouse._new_members
    monkeypatch.setattr(
        warehouse,
        "_new_members",
        lambda *args: original_fn(*args).crossJoin(spark.range(copies)),
    )
    with pytest.raises(ValueError, match=message):
        warehouse.load_archive(make_lines(spark, [line("a")]), str(tmp_path))
    assert Store(spark, str(tmp_path)).version == 0


def test_expiry_is_restartable_idempotent_and_lists_all_expired_copies(spark, tmp_path):
    folder = str(tmp_path)
    cutoff = time_at(days=1, hours=1)
    values = [
        line("old"),
        "old junk",
        line("old", time_at(days=1)),
        line("a", cutoff),
        line("b", time_at(days=2)),
    ]
    retention.add_archive(make_lines(spark, values), folder)
    files_before = list_partition_files(
        spark, folder, retention.DETAIL, date(2024, 3, 6)
    )
    with stopped_at_commit():
        retention.expire_requests(spark, folder, cutoff)
    retention.expire_requests(spark, folder, cutoff)
    retention.add_feed(make_lines(spark, [*values, line("old")]), folder)
    for _ in range(2):
        dirs_to_delete = retention.expire_requests(spark, folder, cutoff)
    assert_rows(
        retention.read_totals(spark, folder),
        [
            (None, "", None, "summary", 1, 0, None),
            (FIRST_DATE, "/", 200, "summary", 2, 200, None),
            (SECOND_DATE, "/", 200, "summary", 1, 100, None),
            (SECOND_DATE, "/", 200, "detail", 1, 100, 1),
            (date(2024, 3, 6), "/", 200, "detail", 1, 100, 1),
        ],
    )
    assert (
        list_partition_files(spark, folder, retention.DETAIL, date(2024, 3, 6))
        == files_before
    )
    files = (tmp_path / retention.DETAIL.name).rglob("*.parquet")
    remaining = [
        str(file) for file in files if f"file:{file.parent}" not in dirs_to_delete
    ]
    assert spark.read.parquet(*remaining).filter("host = 'old'").isEmpty()


def test_published_log_pseudonymizes_hosts_and_suppresses_rare_files(spark, tmp_path):
    values = [line(f"secret{n}", time_at(-n), '/é\\"?who=me') for n in range(5)]
    values += [line("secret0", time_at(days=1), "/private"), "secret junk"]
    counts = publication.publish_log(
        make_lines(spark, values), str(tmp_path / "export")
    )
    assert counts == {"published": 6, "withheld": 1}
    [file] = (tmp_path / "export" / f"date={SECOND_DATE}").glob("*.json.gz")
    assert json.loads(gzip.decompress(file.read_bytes())) == dict(
        client=5,
        time="2024-03-05T09:00:00.000",
        file=None,
        status=200,
        content_size=100,
    )
    first_day = publication.read_published(
        spark, str(tmp_path / "export" / f"date={FIRST_DATE}")
    )
    assert_rows(first_day, [(5 - n, time_at(-n), '/é\\"', 200, 100) for n in range(5)])
