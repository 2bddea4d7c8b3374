"""Join the access log with the publishing system's file version history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, isnull, lit, struct, when

from logwake.functions import clock, outcomes, urls
from logwake.primitives.filters import with_pushdown_barrier, filter_not_null
from logwake.primitives.ranges import POINT_LIMIT, Lookup, keyed_lookup


def file_requests(requests: DataFrame) -> DataFrame:
    """Return the requests with a non-null time and path, adding the requested ``file``."""
    return filter_not_null(requests, "time", "path").withColumn(
        "file", urls.file_path(F.col("path"))
    )


def build_version_lookup(site_files: DataFrame) -> Lookup:
    """Build a point-in-time lookup function for the version of ``file`` active at ``time``.

    Input rows must be distinct. The lookup adds ``file_id`` and ``size_bytes``, which are null if
    no version matches. A version is active from ``published_at`` (inclusive) to ``removed_at``
    (exclusive); a null bound is open-ended. If versions overlap, the highest ``file_id`` is used.
    """
    published, removed = (
        clock.ceil_seconds(F.col(col)) for col in ("published_at", "removed_at")
    )
    versions = site_files.select(
        F.col("path").alias("file"),
        coalesce(published, lit(-POINT_LIMIT)).alias("low"),
        coalesce(removed - 1, lit(POINT_LIMIT)).alias("high"),
        struct("file_id", "size_bytes").alias("choice"),
    )
    lookup_version = keyed_lookup(versions, "file")

    def with_active_version(df: DataFrame) -> DataFrame:
        points = df.withColumn("point", clock.to_seconds(F.col("time")))
        return lookup_version(points).select(*df.columns, "choice.*")

    return with_active_version


def unused_files(requests: DataFrame, site_files: DataFrame) -> DataFrame:
    """Return the latest active version of each path that was never served."""
    served = requests.filter(outcomes.is_served()).select(
        urls.file_path(F.col("path")).alias("path")
    )
    return (
        site_files.filter(isnull("removed_at"))
        .groupBy("path")
        .agg(F.max(struct("file_id", "media_type", "size_bytes")).alias("newest"))
        .join(with_pushdown_barrier(served, "path").distinct(), "path", "left_anti")
        .select("path", "newest.*")
    )


def aborted_downloads(requests: DataFrame, site_files: DataFrame) -> DataFrame:
    """Find files with a non-empty 200 response smaller than the version active at request time."""
    sent = with_pushdown_barrier(
        requests.filter(outcomes.is_ok()), "content_size"
    ).filter("content_size > 0")
    transfers = file_requests(sent).select("line_id", "file", "time", "content_size")
    missing_bytes = F.col("size_bytes") - F.col("content_size")
    is_aborted = F.col("content_size") < F.col("size_bytes")
    return (
        transfers.transform(build_version_lookup(site_files))
        .groupBy("file")
        .agg(
            count("size_bytes").alias("transfers"),
            count_if(is_aborted).alias("aborted"),
            F.sum(when(is_aborted, missing_bytes)).alias("missing_bytes"),
        )
        .filter("aborted > 0")
    )
