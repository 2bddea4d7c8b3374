"""Infer URL templates such as ``/news/{name}/img/{number}.png`` from the requested paths.

A segment is static, and kept as a literal, if it is served under several distinct parents (like
``img/``) or is a high-traffic top-level directory or file. Any other segment is a variable,
provided that enough distinct segments share its position and placeholder.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    get,
    left,
    length,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from logwake.functions import measures, outcomes, urls
from logwake.sources.scratch import checkpoint, materialize

_NUMBER_PATTERN = r"^\d+\z"
_IDENTIFIER_PATTERN = r"(?i)^(?=.*\d)[0-9a-f-]{8,}\z"
_SUFFIX_PATTERN = r"(/|\.[A-Za-z][A-Za-z0-9]{0,4})?\z"
_TRAFFIC_MEASURES = ("requests", "not_found", "bytes")


def path_templates(
    requests: DataFrame,
    min_parents: int = 3,
    min_values: int = 10,
    popular_share: float = 0.002,
) -> DataFrame:
    """Aggregate files, requests, 404s and bytes per inferred ``template``.

    ``example`` is the template's most requested file. Query strings are ignored, and every request
    counts under exactly one template.
    """
    files = checkpoint(
        requests.groupBy(urls.file_path(col("path")).alias("file")).agg(
            measures.requests(),
            measures.not_found(),
            measures.sum_bytes(),
            bool_or(outcomes.is_served()).alias("is_served"),
        )
    )
    segments = _explode_segments(files)
    popular_threshold = popular_share * (files.agg(F.sum("requests")).first()[0] or 0)
    variables = _find_variable_segments(
        segments, min_parents, min_values, popular_threshold
    )
    replacements = (
        segments.join(variables, ["place", "segment"])
        .groupBy("file")
        .agg(map_from_entries(collect_list(struct("place", "shape"))).alias("shapes"))
    )
    parts = transform(
        _split_path(), lambda part, pos: coalesce(col("shapes")[pos], part)
    )
    return (
        files.join(replacements, "file", "left")
        .groupBy(array_join(parts, "").alias("template"))
        .agg(
            count("*").alias("files"),
            *measures.sum_measures(*_TRAFFIC_MEASURES),
            (F.sum("not_found") / F.sum("requests")).alias("not_found_share"),
            min_by("file", struct(-col("requests"), "file")).alias("example"),
        )
    )


def _split_path() -> Column:
    """Split ``file`` into path segments, keeping each directory's trailing slash."""
    return regexp_extract_all("file", lit("[^/]*/|[^/]+"), 0)


def _explode_segments(files: DataFrame) -> DataFrame:
    return (
        files.withColumn("segments", _split_path())
        .select("*", posexplode("segments").alias("place", "segment"))
        .withColumn("parent", get("segments", col("place") - 1))
    )


def _segment_placeholder(segment: Column) -> Column:
    """Return the placeholder for a segment, preserving its trailing slash or file extension."""
    suffix = regexp_extract(segment, _SUFFIX_PATTERN, 1)
    stem = left(segment, length(segment) - length(suffix))
    kind = when(stem.rlike(_NUMBER_PATTERN), "{number}").when(
        stem.rlike(_IDENTIFIER_PATTERN), "{id}"
    )
    return concat(kind.otherwise("{name}"), suffix)


def _find_variable_segments(
    segments: DataFrame, min_parents: int, min_values: int, popular_threshold: float
) -> DataFrame:
    """Return each variable ``segment`` with its position (``place``) and placeholder (``shape``)."""
    segment = col("segment")
    placeholder = col("shape")
    is_structural = (col("parents") >= min_parents) & placeholder.startswith("{name}")
    is_top_level_or_file = (col("place") <= 1) | ~segment.endswith("/")
    is_popular = is_top_level_or_file & (
        col("requests") >= max(popular_threshold, min_values)
    )
    candidates = checkpoint(
        segments.groupBy("place", "segment")
        .agg(
            *measures.sum_measures("requests"),
            count_distinct(when(col("is_served"), col("parent"))).alias("parents"),
        )
        .withColumn("shape", _segment_placeholder(segment))
        .filter(~segment.isin("/", "./", "../") & ~is_structural & ~is_popular)
        .select("place", "segment", "shape")
    )
    variable_slots = (
        candidates.groupBy("place", "shape").count().filter(col("count") >= min_values)
    )
    return materialize(
        candidates.join(materialize(variable_slots), ["place", "shape"], "left_semi")
    )
