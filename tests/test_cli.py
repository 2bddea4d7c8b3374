"""Tests that each CLI command dispatches to its job."""

import pytest

from logwake.cli import main
from logwake.jobs import date_store, file_loader, host_profiles
from logwake.sources.tables import read_table, table_path
from logwake.streaming import missing_files
from tests.builders import time_at, line, write_tables
from tests.compare import assert_rows

LINES = [line("a", size=10), line("b", path="/gone", status=404, size="-"), "junk"]


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path,
        access_log=[
            (line_id, "www1", "a.log", value) for line_id, value in enumerate(LINES)
        ],
        log_feed=[(9, "www1", time_at(), LINES[1])],
        site_files=[(1, "/gone", None, None, None, None)],
    )


@pytest.fixture
def logs(tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "a.log").write_text("\n".join(LINES))
    return str(tmp_path / "logs")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_list(capsys):
    main(["list"])
    assert "The ten most requested paths." in capsys.readouterr().out


def test_query(spark, data_dir, output, capsys):
    main(["query", "not_found_paths", data_dir])
    assert "/gone" in capsys.readouterr().out
    main(["query", "request_count", data_dir, "--output", output])
    assert_rows(spark.read.parquet(output), [(3,)])


def test_report(spark, logs, output):
    main(["report", logs, output])
    assert_rows(
        spark.read.parquet(f"{output}/overview"), [(3, 0, 10 / 3, 10, 3, 2, 1, 1)]
    )


def test_archive(spark, logs, output):
    main(["archive", logs, output])
    rows = read_table(spark, output, "access_log").orderBy("line_id").collect()
    assert [(row.server, row.value) for row in rows] == [
        ("logs", value) for value in LINES
    ]
    assert rows[0].log_file.endswith(f"{logs}/a.log")


def test_load(spark, logs, output):
    main(["load", logs, output])
    assert_rows(
        file_loader.summarize_loaded_files(spark, output), [("a.log", 1, 3, 1, 10)]
    )


def test_store(spark, data_dir, output):
    main(["store", table_path(data_dir, "access_log"), output, "--date", "2024-03-04"])
    assert_rows(
        date_store.summarize_store(spark, output), [("requests", "2024-03-04", 2, 0, 1)]
    )


def test_update_and_superseded(spark, data_dir, output, capsys):
    archive = table_path(data_dir, "access_log")
    feed = table_path(data_dir, "log_feed")
    main(["update", "host-profiles", output, "--archive", archive, "--feed", feed])
    profiles = host_profiles.read_profiles(spark, output)
    assert_rows(profiles.select("host", "requests"), [("a", 1), ("b", 2)])
    daily_dir = f"{output}-daily"
    main(["update", "daily-traffic", daily_dir, "--archive", archive, "--feed", feed])
    main(["superseded", daily_dir])
    assert capsys.readouterr().out.count(f"{daily_dir}/daily_traffic/") == 1


def test_expire(spark, data_dir, output, capsys):
    main(
        [
            "update",
            "retained-requests",
            output,
            "--archive",
            table_path(data_dir, "access_log"),
        ]
    )
    main(["expire", output, "2024-03-05"])
    assert capsys.readouterr().out.count(f"{output}/requests/") == 2


def test_publish_and_metrics(spark, data_dir, output, capsys):
    main(["publish", table_path(data_dir, "access_log"), output])
    assert "withheld: 1" in capsys.readouterr().out
    main(["query", "publish_pseudonymous_log", data_dir])
    main(["metrics"])
    assert "|withheld" in capsys.readouterr().out


def test_stream(spark, data_dir, output):
    command = ["stream", "missing-files", table_path(data_dir, "log_feed"), output]
    with pytest.raises(SystemExit, match="--site-files"):
        main(command)
    main([*command, "--site-files", table_path(data_dir, "site_files")])
    assert_rows(missing_files.read(spark, output), [(9, "www1", time_at(), "/gone", 1)])
