"""Analyse web server access logs with Apache Spark."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from logwake.jobs import (
    archive,
    daily_summary,
    date_store,
    feed_merge,
    file_loader,
    host_profiles,
    host_sketches,
    publication,
    report,
    retention,
    warehouse,
)
from logwake.plans.catalog import all_queries
from logwake.session import build_session
from logwake.sources.feed import read_feed
from logwake.sources.metrics import read_metrics
from logwake.sources.store import Store
from logwake.sources.tables import SCHEMAS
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

# Maps each stored table to its (archive loader, feed loader) functions.
STORED_TABLES = {
    "requests": (feed_merge.build_table, feed_merge.merge_feed),
    "daily-traffic": (daily_summary.add_archive, daily_summary.add_feed),
    "host-profiles": (host_profiles.add_archive, host_profiles.add_feed),
    "host-sketches": (host_sketches.add_lines, host_sketches.add_lines),
    "warehouse": (warehouse.load_archive, warehouse.load_feed),
    "retained-requests": (retention.add_archive, retention.add_feed),
}
STREAMS = {
    "requests": request_table,
    "status-windows": status_windows,
    "not-found-alerts": not_found_alerts,
    "daily-hosts": daily_hosts,
    "top-not-found": top_not_found,
    "visits": live_visits,
    "missing-files": missing_files,
    "recoveries": recoveries,
    "host-bans": host_bans,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    logging.basicConfig(format="%(message)s")
    logging.getLogger("logwake").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.run(args)


def _list_queries(args: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:28} {inspect.getdoc(query)}")


def _run_query(args: argparse.Namespace) -> None:
    """Run a built-in query on a folder of input tables."""
    result = all_queries()[args.name](_get_spark_session(args), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=80)


def _run_report(args: argparse.Namespace) -> None:
    """Validate and clean raw log files, and write all standard reports."""
    report.write_reports(_get_spark_session(args), args.logs, args.output_dir).show(
        vertical=True
    )


def _run_archive(args: argparse.Namespace) -> None:
    """Append new lines from raw log files to the access_log table in a data folder."""
    archive.archive_logs(
        _get_spark_session(args), args.logs, args.data_dir, args.server_pattern
    )


def _run_load(args: argparse.Namespace) -> None:
    """Load log files that have landed since the last run into a stored request table."""
    file_loader.load_new_files(_get_spark_session(args), args.landing_dir, args.folder)


def _run_store(args: argparse.Namespace) -> None:
    """Store archived lines as requests partitioned by date, and quarantine invalid lines."""
    lines = (
        _get_spark_session(args)
        .read.schema(SCHEMAS["access_log"])
        .parquet(args.archive)
    )
    date_store.store_requests(lines, args.folder, args.date)


def _run_update(args: argparse.Namespace) -> None:
    """Build a stored table from the archive, update it from the feed, or both."""
    load_archive, load_feed = STORED_TABLES[args.table]
    reader = _get_spark_session(args).read
    if args.archive:
        load_archive(
            reader.schema(SCHEMAS["access_log"]).parquet(args.archive), args.folder
        )
    if args.feed:
        load_feed(reader.schema(SCHEMAS["log_feed"]).parquet(args.feed), args.folder)


def _run_stream(args: argparse.Namespace) -> None:
    """Run a streaming job on the feed, resuming from its last checkpoint."""
    job = STREAMS[args.job]
    spark = _get_spark_session(args)
    tables = {}
    if job is missing_files:
        if not args.site_files:
            raise SystemExit("missing-files needs --site-files")
        tables["site_files"] = spark.read.schema(SCHEMAS["site_files"]).parquet(
            args.site_files
        )
    job.start(
        read_feed(spark, args.feed), args.folder, args.every, **tables
    ).awaitTermination()


def _run_expire(args: argparse.Namespace) -> None:
    """Roll up expired requests into totals, and print the folders that you must then delete."""
    for folder in retention.expire_requests(
        _get_spark_session(args), args.folder, args.cutoff
    ):
        print(folder)


def _run_publish(args: argparse.Namespace) -> None:
    """Export archived lines for external analysts, replacing hosts with numeric ids."""
    lines = (
        _get_spark_session(args)
        .read.schema(SCHEMAS["access_log"])
        .parquet(args.archive)
    )
    for name, count in publication.publish_log(lines, args.folder).items():
        print(f"{name}: {count}")


def _show_metrics(args: argparse.Namespace) -> None:
    """Show the latest metrics reported by models and jobs."""
    read_metrics(_get_spark_session(args)).orderBy("reported_at", ascending=False).show(
        args.rows, False
    )


def _list_superseded(args: argparse.Namespace) -> None:
    """Print a stored table's superseded folders, for use by a retention job."""
    for folder in Store(_get_spark_session(args), args.folder).superseded():
        print(folder)


def _get_spark_session(args: argparse.Namespace) -> SparkSession:
    return build_session(args.master)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logwake", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        return command

    add_command("list", _list_queries)

    command = add_command("query", _run_query)
    command.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    command.add_argument(
        "data_dir", help="folder with access_log.parquet and the other tables"
    )
    command.add_argument(
        "--output", help="new folder to write the result to as Parquet"
    )
    command.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )

    command = add_command("report", _run_report)
    command.add_argument("logs", nargs="+", help="log files, globs or folders")
    command.add_argument("output_dir", help="new folder for the reports")

    command = add_command("archive", _run_archive)
    command.add_argument("logs", nargs="+", help="log files, globs or folders")
    command.add_argument("data_dir", help="data folder, new or from earlier runs")
    command.add_argument(
        "--server-pattern",
        default=archive.FOLDER_NAME_PATTERN,
        help="regex whose group finds the server in a file's path; by default its folder's name",
    )

    command = add_command("load", _run_load)
    command.add_argument("landing_dir", help="folder in which rotated log files land")
    command.add_argument("folder", help="folder of the stored table")

    command = add_command("store", _run_store)
    command.add_argument("archive", help="access_log table")
    command.add_argument("folder", help="folder of the stored tables")
    command.add_argument(
        "--date", type=datetime.date.fromisoformat, help="redo this date only"
    )

    command = add_command("update", _run_update)
    command.add_argument("table", choices=STORED_TABLES)
    command.add_argument("folder", help="folder of the stored table")
    command.add_argument("--archive", help="access_log table")
    command.add_argument("--feed", help="log_feed table")

    command = add_command("stream", _run_stream)
    command.add_argument("job", choices=STREAMS)
    command.add_argument("feed", help="folder in which log_feed files arrive")
    command.add_argument("folder", help="folder for the output and the saved progress")
    command.add_argument(
        "--every", help='keep running at an interval such as "1 minute"'
    )
    command.add_argument("--site-files", help="site_files table, for missing-files")

    command = add_command("expire", _run_expire)
    command.add_argument("folder", help="folder of the retained-requests table")
    command.add_argument(
        "cutoff", type=datetime.datetime.fromisoformat, help="first time to keep"
    )

    command = add_command("publish", _run_publish)
    command.add_argument("archive", help="access_log table")
    command.add_argument("folder", help="new folder for the export")

    command = add_command("metrics", _show_metrics)
    command.add_argument("--rows", type=int, default=50, help="figures to print")

    command = add_command("superseded", _list_superseded)
    command.add_argument("folder", help="folder of the stored table")
    return parser
