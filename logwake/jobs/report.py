"""End-to-end reporting job: validate and clean raw log files, then write all reports."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if

from logwake.functions import outcomes
from logwake.operators import daily, hosts, not_found, paths, quality, volume
from logwake.sources.log_files import read_log_lines

CONCURRENT_REPORTS = 4


def overview(requests: DataFrame) -> DataFrame:
    """Return a single row of summary metrics for a stored request table.

    Each distinct count is a scalar subquery that reads only its own columns. Computing them in one
    aggregation would make Spark expand each input row into several.
    """
    return requests.agg(
        count("*").alias("request_count"),
        F.min("content_size").alias("min_size"),
        avg("content_size").alias("avg_size"),
        F.max("content_size").alias("max_size"),
        volume.distinct_status_count(requests).scalar().alias("distinct_status_count"),
        hosts.unique_host_count(requests).scalar().alias("unique_host_count"),
        paths.non_200_path_counts(requests)
        .groupBy()
        .count()
        .scalar()
        .alias("non_200_paths"),
        count_if(outcomes.is_not_found()).alias("not_found_count"),
    )


REPORTS = {
    "overview": overview,
    "log_quality_report": quality.fault_counts,
    "size_summary": volume.size_summary,
    "status_counts": volume.status_log_counts,
    "frequent_hosts": hosts.frequent_hosts,
    "top_paths": paths.top_paths,
    "path_popularity_curve": paths.path_popularity_curve,
    "top_non_200_paths": paths.top_non_200_paths,
    "daily_traffic_report": daily.daily_traffic_report,
    "not_found_report": not_found.not_found_report,
    "not_found_paths": not_found.not_found_paths,
}


def write_reports(
    spark: SparkSession, log_paths: str | Sequence[str], output_dir: str
) -> DataFrame:
    """Write ``requests`` and each of ``REPORTS`` as Parquet into a new folder; return the overview.

    The logs are read and parsed once. The reports then run concurrently on the written request
    table, each reading only the columns it needs. Existing output is never overwritten.
    """
    flagged_requests = quality.requests_with_quality_flags(
        read_log_lines(spark, log_paths)
    )
    flagged_requests.write.parquet(f"{output_dir}/requests")
    requests = spark.read.schema(flagged_requests.schema).parquet(
        f"{output_dir}/requests"
    )

    @inheritable_thread_target(spark)
    def write_report(name: str) -> None:
        REPORTS[name](requests).write.parquet(f"{output_dir}/{name}")

    with ThreadPoolExecutor(CONCURRENT_REPORTS) as pool:
        list(pool.map(write_report, REPORTS))
    return spark.read.parquet(f"{output_dir}/overview")
