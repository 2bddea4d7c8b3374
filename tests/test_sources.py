"""Tests for log file I/O, the table store and scratch storage."""

import gzip
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from logwake.session import shuffle_partitions, clone_session
from logwake.sources import scratch
from logwake.sources.log_files import read_log_lines, write_log_files
from logwake.sources.store import Store, Table
from logwake.sources.tables import read_table
from tests.builders import make_df
from tests.compare import assert_rows

COUNTS = Table(
    "counts", "shelf string, item string, count bigint", "shelf", key=("shelf", "item")
)


def test_reads_files_directories_and_gzip_archives(spark, tmp_path):
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "a.log.gz").write_bytes(gzip.compress(b"packed\n"))
    (tmp_path / "b.log").write_bytes('same\r\n\nsame\n "é"\t'.encode())
    uncompressed_rows = [("same",), ("",), ("same",), (' "é"\t',)]
    assert_rows(read_log_lines(spark, str(tmp_path)), [("packed",), *uncompressed_rows])
    assert_rows(read_log_lines(spark, [str(tmp_path / "b.log")]), uncompressed_rows)


def test_exported_lines_round_trip(spark, awkward_dir, tmp_path):
    lines = read_table(spark, awkward_dir, "access_log")
    write_log_files(lines, str(tmp_path))
    expected = [
        ((row.value or "").replace("\r", " ").replace("\n", " "),)
        for row in lines.collect()
    ]
    assert_rows(read_log_lines(spark, str(tmp_path)), expected)
    assert (
        len(list(tmp_path.glob("*/part-*")))
        == lines.select("log_file").distinct().count()
    )


def test_round_trip_preserves_leading_byte_order_mark(spark, tmp_path):
    lines_by_file = {
        "a": ["\ufeffx", "\ufeffy", None],
        "b": ["x", "\ufeff"],
        "c": ["plain"],
    }
    entries = [(name, value) for name in lines_by_file for value in lines_by_file[name]]
    rows = [(line_id, "www1", *row) for line_id, row in enumerate(entries)]
    write_log_files(make_df(spark, "access_log", rows), str(tmp_path))
    assert_rows(
        read_log_lines(spark, str(tmp_path)), [(value or "",) for _, value in entries]
    )


@pytest.fixture
def store(spark, tmp_path):
    seeded_store = Store(spark, str(tmp_path))
    seeded_store.append(
        COUNTS, make_counts(spark, ("a/1", "x", 1), ("a/1", None, 2), (None, "x", 3))
    )
    seeded_store.commit()
    return seeded_store


def make_counts(spark, *rows):
    return make_df(spark, COUNTS.schema, list(rows))


def test_changes_are_visible_only_after_commit(spark, store, tmp_path):
    snapshot = store.read(COUNTS)
    store.replace(COUNTS, make_counts(spark, ("b", "y", 9)))
    assert Store(spark, str(tmp_path)).read(COUNTS).count() == 3
    store.commit()
    assert_rows(Store(spark, str(tmp_path)).read(COUNTS), [("b", "y", 9)])
    assert snapshot.count() == 3


def test_upsert_updates_inserts_and_deletes_only_in_affected_partitions(spark, store):
    original_files = store.read(COUNTS, ["none"]).inputFiles()
    changes = make_counts(spark, ("a/1", None, 5), ("a/1", "x", 0), ("b", "y", 6))
    store.upsert(COUNTS, changes, keep=col("count") > 0)
    assert_rows(store.read(COUNTS), [("a/1", None, 5), ("b", "y", 6), (None, "x", 3)])
    assert store.read(COUNTS, ["none"]).inputFiles() == original_files


def test_accumulate_adds_to_existing_counts(spark, store):
    store.accumulate(COUNTS, make_counts(spark, ("a/1", None, 5), ("a/1", "y", 6)))
    assert_rows(
        store.read(COUNTS, ["a/1"]),
        [("a/1", "x", 1), ("a/1", None, 7), ("a/1", "y", 6)],
    )


def test_revise_rewrites_only_partitions_with_removed_rows(spark, store):
    original_files = store.read(COUNTS, ["none"]).inputFiles()
    before = make_counts(spark, ("a/1", None, 2), (None, "x", 3))
    store.revise(
        COUNTS,
        before,
        make_counts(spark, ("a/1", None, 4), (None, "x", 3), (None, "y", 5)),
    )
    expected = [("a/1", "x", 1), ("a/1", None, 4), (None, "x", 3), (None, "y", 5)]
    assert_rows(store.read(COUNTS), expected)
    assert set(original_files) < set(store.read(COUNTS, ["none"]).inputFiles())


def test_repeated_appends_trigger_compaction(spark, store, monkeypatch):
    monkeypatch.setattr("logwake.sources.store.MAX_PARTITION_FOLDERS", 3)
    for count in range(4):
        store.append(COUNTS, make_counts(spark, ("b", "y", count)))
    assert_rows(store.read(COUNTS, ["b"]), [("b", "y", count) for count in range(4)])
    assert len(store.read(COUNTS, ["b"]).inputFiles()) == 2


def test_superseded_directories_are_listed_but_not_deleted(spark, store):
    [replaced_file] = store.read(COUNTS, ["none"]).inputFiles()
    store.upsert(COUNTS, make_counts(spark, (None, "x", 4)))
    store.commit()
    [superseded_dir] = (Path(uri.removeprefix("file:")) for uri in store.superseded())
    assert superseded_dir.is_dir() and replaced_file.startswith(
        f"file://{superseded_dir}/"
    )


def test_conflicting_commit_is_rejected(spark, store, tmp_path):
    Store(spark, str(tmp_path)).commit()
    with pytest.raises(FileExistsError):
        store.commit()


def test_scratch_tables_are_written_to_checkpoint_directory(spark):
    [file] = scratch.materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert file.startswith(Path(spark.conf.get(scratch.CHECKPOINT_SETTING)).as_uri())


def test_cloned_session_inherits_config_and_isolates_overrides(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    clone = clone_session(spark, {"spark.sql.shuffle.partitions": "3"})
    assert clone.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert (shuffle_partitions(clone), shuffle_partitions(spark)) == (3, 8)


def test_cluster_requires_checkpoint_directory():
    session = Mock()
    session.sparkContext.master = "yarn"
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_scratch_root(session)
