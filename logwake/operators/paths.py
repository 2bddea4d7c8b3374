"""Request metrics by path. All rankings break ties by path ascending."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    col,
    concat,
    count,
    date_add,
    datediff,
    desc,
    explode,
    lit,
    sequence,
    size,
    split,
    struct,
    substring_index,
    try_divide,
    when,
)

from logwake.functions import measures, outcomes, urls
from logwake.functions.text import substring_after
from logwake.operators.daily import with_request_date
from logwake.primitives.filters import with_pushdown_barrier
from logwake.primitives.joins import skew_join
from logwake.primitives.ranking import top_k_with_rank, top_per_group, with_rank
from logwake.sources.scratch import checkpoint, materialize


def path_counts(requests: DataFrame) -> DataFrame:
    """Count requests per path, sorted by count descending."""
    return requests.groupBy("path").count().orderBy(*_order_by_count_desc())


def top_paths(requests: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested paths."""
    return path_counts(requests).limit(k)


def path_popularity_curve(requests: DataFrame, k: int = 1000) -> DataFrame:
    """Return the top ``k`` paths with a zero-based ``rank``, for a rank-frequency plot."""
    return top_k_with_rank(
        path_counts(requests), _order_by_count_desc(), k, first_rank=0
    )


def non_200_path_counts(requests: DataFrame) -> DataFrame:
    """Count requests per path with a non-null, non-200 status, including redirects and 304s."""
    return path_counts(requests.filter(~outcomes.is_ok()))


def top_non_200_paths(requests: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` paths with the most non-200 responses."""
    return non_200_path_counts(requests).limit(k)


def bandwidth_concentration(requests: DataFrame) -> DataFrame:
    """Rank all paths by bytes served, with cumulative bytes and cumulative share."""
    path_bytes = requests.groupBy("path").agg(measures.sum_bytes())
    return with_rank(path_bytes, [], [desc("bytes"), "path"], ["bytes"]).select(
        "path",
        "bytes",
        "rank",
        col("running_bytes").alias("cumulative_bytes"),
        try_divide("running_bytes", "total_bytes").alias("cumulative_share"),
    )


def daily_top_paths(requests: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` paths per date, with their daily request share and previous-day rank.

    The previous rank may be far outside the top ``k``. It is computed by counting the paths that
    ranked at least as high, which avoids a full sort of each date.
    """
    counts = _daily_counts(requests)
    daily_top_k = materialize(
        top_per_group(counts, ["date"], _order_by_count_desc(), k)
    )
    previous_day = counts.select(
        date_add("date", 1).alias("date"),
        "path",
        struct(-col("count"), "path").alias("standing"),
    )
    previous_sort_keys = previous_day.join(daily_top_k, ["date", "path"], "left_semi")
    previous_ranks = (
        previous_day.select("date", col("standing").alias("rival"))
        .transform(skew_join, materialize(previous_sort_keys), "date")
        .filter(col("rival") <= col("standing"))
        .groupBy("date", "path")
        .agg(count("*").alias("previous_rank"))
    )
    totals = counts.groupBy("date").agg(F.sum("count").alias("total"))
    return (
        daily_top_k.join(totals, "date")
        .join(previous_ranks, ["date", "path"], "left")
        .select(
            "date",
            "rank",
            "path",
            col("count").alias("requests"),
            (col("count") / col("total")).alias("share"),
            "previous_rank",
        )
    )


def trending_paths(requests: DataFrame, k: int = 25, days: int = 7) -> DataFrame:
    """Return the top ``k`` paths by change in request count in each direction.

    Compares the last ``days`` days of the log with the preceding period of the same length.
    """
    counts = _daily_counts(requests)
    age, change = col("age"), col("change")
    recent_count = F.sum(when(age < days, col("count")).otherwise(0))
    path_changes = (
        counts.withColumn("age", datediff(counts.agg(F.max("date")).scalar(), "date"))
        .filter(age < 2 * days)
        .groupBy("path")
        .agg(
            recent_count.alias("recent"),
            (F.sum("count") - recent_count).alias("earlier"),
        )
        .withColumn("change", col("recent") - col("earlier"))
        .filter(change != 0)
        .withColumn("direction", when(change > 0, "up").otherwise("down"))
    )
    top_changes = top_per_group(
        path_changes, ["direction"], [F.abs(change).desc(), "path"], k
    )
    return top_changes.select(
        "direction", "rank", "path", "recent", "earlier", "change"
    )


def directory_rollup(requests: DataFrame) -> DataFrame:
    """Roll up requests, 404s, bytes and distinct hosts per directory, including subdirectories."""
    leaf_dir, depth = col("deepest"), col("depth")
    per_host = (
        with_pushdown_barrier(requests, "path")
        .filter(col("path").startswith("/"))
        .groupBy(urls.directory(col("path")).alias("deepest"), "host")
        .agg(measures.requests(), measures.not_found(), measures.sum_bytes())
    )
    depths = sequence(lit(0), size(split(leaf_dir, "/")) - 2)
    ancestor = call_function("substring_index", leaf_dir, lit("/"), depth + 1)
    return (
        per_host.withColumn("depth", explode(depths))
        .groupBy(concat(ancestor, lit("/")).alias("directory"), "depth")
        .agg(
            *measures.sum_measures("requests", "not_found", "bytes"),
            measures.count_unique_hosts()
        )
    )


def query_parameter_counts(requests: DataFrame) -> DataFrame:
    """Count uses and distinct hosts per file, query parameter name and decoded value."""
    path, query_param = col("path"), col("piece")
    return (
        requests.filter(path.contains("?"))
        .withColumn("piece", explode(split(urls.query_string(path), "&")))
        .filter(query_param != "")
        .groupBy(
            urls.file_path(path).alias("file"),
            substring_index(query_param, "=", 1).alias("name"),
            urls.decode_query_param(substring_after(query_param, "=")).alias(
                "argument"
            ),
        )
        .agg(count("*").alias("uses"), measures.count_unique_hosts())
    )


def _daily_counts(requests: DataFrame) -> DataFrame:
    """Return the request ``count`` per date and path, checkpointed for reuse."""
    return checkpoint(with_request_date(requests).groupBy("date", "path").count())


def _order_by_count_desc() -> list[Column]:
    return [desc("count"), asc("path")]
