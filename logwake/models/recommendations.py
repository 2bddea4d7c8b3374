"""Recommend pages that a host has not viewed yet.

The probability that a host views a page is modelled as its affinity for the page's section times
the page's share of that section's audience. Affinities are the host's own history smoothed with a
global prior, so cold-start hosts fall back to popular pages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    desc,
    explode,
    least,
    lit,
    sequence,
    when,
)

from logwake.functions import urls
from logwake.operators.visits import page_views
from logwake.primitives.ranking import top_per_group, with_rank
from logwake.sources.scratch import checkpoint, materialize

# Weight of the global prior, as a pseudo-count of pages in a host's own history.
PRIOR_PAGES = 5
RANKS_PER_BATCH = 1000

# Sentinel for the scope containing every page. Section names never contain a slash.
_SITE_WIDE_SCOPE = "/"


def split_views(requests: DataFrame, test_days: int = 7) -> tuple[DataFrame, DataFrame]:
    """Split distinct (host, page) views into train and test (the last ``test_days`` dates)."""
    date = col("time").cast("date")
    views = checkpoint(
        page_views(requests)
        .groupBy("host", "page")
        .agg(F.min(date).alias("first_date"), F.max(date).alias("last_date"))
    )
    last_training_date = lit(
        views.agg(date_sub(F.max("last_date"), test_days)).first()[0]
    )
    training = views.filter(col("first_date") <= last_training_date)
    test = views.filter(col("last_date") > last_training_date)
    return training.select("host", "page"), test.select("host", "page")


def recommend_pages(views: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` unseen pages per host, given distinct (host, page) pairs.

    Pages are ranked by popularity in two scopes (the ``shelf`` column): their section and the whole
    site. If a host has viewed n pages in a scope, its top k are among the first n + k. Scoring only
    those candidates gives the same result as scoring every page, at a cost linear in the views.
    """
    is_section = col("shelf") != _SITE_WIDE_SCOPE
    host_affinity = when(is_section, col("seen") / col("total_hosts")).otherwise(0)
    global_prior = PRIOR_PAGES / max(views.count(), 1)
    candidates = (
        _generate_candidate_ranks(views, k)
        .join(_rank_pages_by_scope(views), ["shelf", "place"])
        .groupBy("host", "page")
        .agg(F.max(col("hosts") * (host_affinity + global_prior)).alias("score"))
        .join(views, ["host", "page"], "left_anti")
    )
    top_k = top_per_group(candidates, ["host"], [desc("score"), "page"], k)
    return top_k.select("host", "rank", "page", "score")


def recommendation_hits(recommendations: DataFrame, test: DataFrame) -> dict[str, int]:
    """Count hosts in ``test`` that have recommendations, and the recommended pages they viewed."""
    return (
        recommendations.join(test.select("host").distinct(), "host", "left_semi")
        .join(test.withColumn("is_hit", lit(True)), ["host", "page"], "left")
        .selectExpr("count_if(rank = 1) AS returning_hosts", "count(is_hit) AS hits")
        .first()
        .asDict()
    )


def _explode_scopes() -> Column:
    return explode(array(urls.section(col("page")), lit(_SITE_WIDE_SCOPE))).alias(
        "shelf"
    )


def _generate_candidate_ranks(views: DataFrame, k: int) -> DataFrame:
    """Generate ranks 1 to ``seen`` + k per host and scope, batched to avoid skew from proxies."""
    batch_start = col("first")
    max_rank = col("seen") + k
    return (
        views.select("host", _explode_scopes())
        .groupBy("host", "shelf")
        .agg(count("*").alias("seen"))
        .withColumn("first", explode(sequence(lit(1), max_rank, lit(RANKS_PER_BATCH))))
        .repartition("host", "shelf", "first")
        .withColumn("last", least(max_rank, batch_start + RANKS_PER_BATCH - 1))
        .withColumn("place", explode(sequence("first", "last")))
    )


def _rank_pages_by_scope(views: DataFrame) -> DataFrame:
    """Rank pages by ``hosts`` per scope, adding the rank (``place``) and ``total_hosts``."""
    pages = (
        views.groupBy("page")
        .agg(count("*").alias("hosts"))
        .select("*", _explode_scopes())
    )
    ranked = with_rank(pages, ["shelf"], [desc("hosts"), "page"], ["hosts"])
    return materialize(ranked.withColumnRenamed("rank", "place").drop("running_hosts"))
