"""Diagnose 404s: source pages, root causes and redirect suggestions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    isnotnull,
    isnull,
    last,
    lit,
    struct,
    when,
)

from logwake.functions import clock, measures, outcomes, urls
from logwake.functions.text import ascii_lower
from logwake.operators.not_found import not_found_requests
from logwake.operators.site_files import file_requests, build_version_lookup
from logwake.primitives.filters import with_pushdown_barrier
from logwake.primitives.joins import skew_join
from logwake.primitives.sequences import (
    fine_chunk,
    to_timed_events,
    split_into_overlapping_spans,
)
from logwake.primitives.similarity import fuzzy_join
from logwake.sources.scratch import checkpoint, materialize


def broken_link_sources(requests: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Count 404s per path and ``source_page``, the last page the host viewed before the 404.

    The source is null if the host viewed no page in the preceding ``within_seconds``.
    """
    events = _resolve_sources_within_second(requests)
    window = Window.partitionBy("host", "span").orderBy(
        "chunk", desc_nulls_last("path")
    )
    view = when(isnull("path"), struct("second", "page"))
    last_view = last(view, ignorenulls=True).over(window)
    recent_page = when(
        col("second") - last_view.second <= within_seconds, last_view.page
    )
    return (
        split_into_overlapping_spans(
            events, width=max(clock.HOUR, within_seconds), reach=-within_seconds
        )
        .withColumn("source_page", coalesce("page", recent_page))
        .filter(col("own") & isnotnull("path"))
        .groupBy("source_page", "path")
        .agg(
            F.sum("count").alias("not_found"),
            measures.count_unique_hosts(),
            clock.from_seconds(F.max("second")).alias("last_seen"),
        )
    )


def not_found_causes(requests: DataFrame, site_files: DataFrame) -> DataFrame:
    """Count 404s per file and cause, based on the file's state as of each request.

    A file listed in ``site_files`` is ``online``, ``removed`` or ``not_yet_published``. An unlisted
    file is ``wrong_case`` if it matches a listed path case-insensitively, otherwise ``unknown``.
    """
    failures = (
        file_requests(not_found_requests(requests))
        .groupBy("file", "time", "host")
        .count()
    )
    listed_files = site_files.groupBy(col("path").alias("file")).agg(
        lit(True).alias("is_listed"), F.min("removed_at").alias("first_removed_at")
    )
    lowercase_paths = site_files.select(
        ascii_lower(col("path")).alias("folded"), lit(True).alias("has_namesake")
    )
    cause = (
        when(isnotnull("file_id"), "online")
        .when(col("first_removed_at") <= col("time"), "removed")
        .when(col("is_listed"), "not_yet_published")
        .when(col("has_namesake"), "wrong_case")
        .otherwise("unknown")
    )
    return (
        failures.transform(build_version_lookup(site_files))
        .transform(skew_join, materialize(listed_files), "file", "left")
        .withColumn("folded", ascii_lower(col("file")))
        .transform(skew_join, materialize(lowercase_paths.distinct()), "folded", "left")
        .groupBy("file", cause.alias("cause"))
        .agg(F.sum("count").alias("not_found"), measures.count_unique_hosts())
    )


def not_found_suggestions(
    requests: DataFrame, site_files: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the nearest online path within ``max_distance`` edits of each missing, unlisted file.

    Matching ignores ASCII case, and ties are broken by the lexicographically smallest path.
    """
    files = not_found_requests(requests).select(
        urls.file_path(col("path")).alias("file")
    )
    missing_files = checkpoint(
        files.filter(col("file") != "")
        .groupBy("file")
        .agg(count("*").alias("not_found"))
        .join(
            site_files.select(col("path").alias("file")).distinct(), "file", "left_anti"
        )
        .withColumn("text", ascii_lower(col("file")))
    )
    online_paths = (
        site_files.filter(isnull("removed_at"))
        .groupBy(ascii_lower(col("path")).alias("candidate"))
        .agg(F.min("path").alias("suggestion"))
    )
    best_matches = (
        fuzzy_join(missing_files.select("text"), online_paths, max_distance)
        .groupBy("text")
        .agg(F.min(struct("distance", "suggestion")).alias("nearest"))
    )
    return missing_files.join(best_matches, "text").select(
        "file", "nearest.suggestion", "nearest.distance", "not_found"
    )


def _resolve_sources_within_second(requests: DataFrame) -> DataFrame:
    """Attribute 404s to the preceding page view within each fine-grained chunk of a host's events.

    Return the ``count`` of 404s per ``path`` and preceding ``page`` in the chunk, if any, plus one
    row with a null path for the chunk's last page view, which later chunks can use as a source.
    """
    is_view = outcomes.is_page_view()
    is_not_found = outcomes.is_not_found()
    views_and_404s = with_pushdown_barrier(requests, "status", "path").filter(
        is_view | is_not_found
    )
    events = to_timed_events(views_and_404s, "host").select(
        "host",
        "line_id",
        fine_chunk().alias("chunk"),
        when(is_not_found, col("path")).alias("path"),
        when(is_view, urls.file_path(col("path"))).alias("page"),
    )
    chunk_window = Window.partitionBy("host", "chunk")
    last_view_id = F.max(when(isnull("path"), col("line_id"))).over(chunk_window)
    latest_page = last("page", ignorenulls=True).over(chunk_window.orderBy("line_id"))
    return (
        events.withColumns({"page": latest_page, "last_view_id": last_view_id})
        .filter(isnotnull("path") | (col("line_id") == col("last_view_id")))
        .groupBy("host", "chunk", "path", "page")
        .count()
        .withColumn("second", col("chunk.second"))
    )
