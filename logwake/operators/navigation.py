"""Page navigation analysis within visits. Requests need a ``line_id`` to break ties."""

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    nullif,
    product,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from logwake.functions import measures, urls
from logwake.operators.visits import HOME_PAGE, VISIT_KEY, visit_page_views
from logwake.primitives import communities, graphs
from logwake.primitives.joins import shuffled
from logwake.primitives.ranking import top_k_with_rank, top_per_group
from logwake.primitives.sequences import with_neighbours
from logwake.session import shuffle_partitions
from logwake.sources.scratch import checkpoint, materialize


def page_engagement(requests: DataFrame) -> DataFrame:
    """Compute views, entries, exits, bounce rate and mean seconds to the next view per page."""
    views = _with_visit_neighbours(
        visit_page_views(requests), "second", before=-1, after=1
    )
    is_entry = isnull("before")
    is_exit = isnull("after")
    return views.groupBy("page").agg(
        count("*").alias("views"),
        count_if(is_entry).alias("entries"),
        count_if(is_exit).alias("exits"),
        try_divide(count_if(is_entry & is_exit), count_if(is_entry)).alias(
            "bounce_rate"
        ),
        avg(col("after") - col("second")).alias("avg_seconds"),
    )


def page_transitions(requests: DataFrame) -> DataFrame:
    """Count direct transitions and distinct hosts for each ordered pair of different pages.

    ``share`` is the fraction of all transitions from ``from_page`` that go to ``to_page``.
    """
    counts = checkpoint(
        _page_transitions(requests)
        .groupBy("from_page", "to_page")
        .agg(count("*").alias("transitions"), measures.count_unique_hosts())
    )
    # Use a join to avoid skew: a window would put all of the home page's successors in one task.
    outgoing = materialize(
        counts.groupBy("from_page").agg(F.sum("transitions").alias("leaving"))
    )
    share = col("transitions") / col("leaving")
    return counts.join(outgoing, "from_page").select(
        *counts.columns, share.alias("share")
    )


def top_page_routes(requests: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` three-page sequences that occur in the most visits, ignoring reloads."""
    page_cols = ["first_page", "second_page", "third_page"]
    routes = (
        _with_visit_neighbours(_page_transitions(requests), "from_page", first_page=-1)
        .dropna(subset="first_page")
        .withColumnsRenamed({"from_page": "second_page", "to_page": "third_page"})
        .groupBy(*page_cols)
        .agg(
            count_distinct(*VISIT_KEY).alias("visits"), count("*").alias("occurrences")
        )
    )
    return top_k_with_rank(routes, [desc("visits"), *page_cols], k)


def related_pages(
    requests: DataFrame, k: int = 5, places: int = 3, min_visits: int = 2
) -> DataFrame:
    """Return each page's top ``k`` co-occurring pages within a distance of ``places`` views.

    ``together`` counts the visits in which the pair co-occurs, and ``confidence`` is their share
    of the page's visits.
    """
    lag_offsets = {f"earlier_{lag}": -lag for lag in range(1, places + 1)}
    # Also pair each page with itself to count its total visits in the same aggregation.
    pairs = (
        _with_visit_neighbours(visit_page_views(requests), "page", **lag_offsets)
        .withColumn("other", explode(array_distinct(array("page", *lag_offsets))))
        .dropna(subset="other")
        .groupBy(
            least("page", "other").alias("a"), greatest("page", "other").alias("b")
        )
        .agg(count_distinct(*VISIT_KEY).alias("together"))
        .filter(col("together") >= min_visits)
        .withColumn("page", explode(array_distinct(array("a", "b"))))
    )
    related_page = coalesce(nullif("a", "page"), nullif("b", "page"))
    # The self-pair has the highest count and a null related page, so it ranks first.
    order = [desc("together"), asc_nulls_first("related_page")]
    page_visits = F.max("together").over(Window.partitionBy("page"))
    return (
        top_per_group(
            pairs.withColumn("related_page", related_page), ["page"], order, k + 1
        )
        .select(
            "page",
            (col("rank") - 1).alias("rank"),
            "related_page",
            "together",
            (col("together") / page_visits).alias("confidence"),
        )
        .filter("rank > 0")
    )


def frequent_page_sets(
    requests: DataFrame,
    min_visits: int = 5,
    one_visit_in: int = 1000,
    max_pages: int = 3,
) -> DataFrame:
    """Find frequent itemsets of two to ``max_pages`` pages viewed in one visit, with their lift.

    An itemset must occur in at least ``min_visits`` visits and at least ``1 / one_visit_in`` of
    the visits with a page view. Infrequent pages cannot belong to a frequent itemset and are
    pruned before each visit's pages are collected, which bounds basket size even for crawlers.
    An itemset is a subsequence of a sorted basket, so PrefixSpan can mine it; unlike FP-growth,
    PrefixSpan supports a maximum pattern length.
    """
    visit_pages = checkpoint(
        visit_page_views(requests).select(*VISIT_KEY, "page").distinct()
    )
    basket_count = visit_pages.select(*VISIT_KEY).distinct().count()
    min_count = max(min_visits, math.ceil(basket_count / one_visit_in))
    singletons = materialize(
        visit_pages.groupBy("page").count().filter(col("count") >= min_count)
    )
    # Keep visits with no frequent page as empty baskets: they count in the support denominator.
    frequent_page = when(isnotnull("count"), array("page"))
    baskets = (
        visit_pages.join(singletons, "page", "left")
        .groupBy(*VISIT_KEY)
        .agg(sort_array(collect_list(frequent_page)).alias("sequence"))
    )
    # Subtract 0.5 so floating-point error cannot raise the threshold by one.
    min_support = min(1.0, (min_count - 0.5) / max(basket_count, 1))
    page_sets = _mine_frequent_itemsets(baskets, min_support, max_pages).filter(
        size("pages") > 1
    )
    support = col("visits") / basket_count
    expected_support = product(col("count") / basket_count)
    return (
        page_sets.withColumn("page", explode("pages"))
        .join(singletons, "page")
        .groupBy("pages", "visits")
        .agg(support.alias("support"), (support / expected_support).alias("lift"))
    )


def page_rank(requests: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each page's PageRank ``score`` in the frequency-weighted transition graph."""
    edges = _count_transitions(requests).filter("source != target")
    return graphs.page_rank(edges, damping).toDF("page", "score")


def click_depth(requests: DataFrame, start: str = HOME_PAGE) -> DataFrame:
    """Compute each viewed page's shortest-path distance from ``start`` over observed transitions.

    ``previous_page`` is the lexicographically smallest predecessor on a shortest path. Both
    ``depth`` and ``previous_page`` are null for unreachable pages.
    """
    transitions = checkpoint(_count_transitions(requests))
    edges = transitions.filter("source != target")
    shortest_paths = graphs.shortest_hops(edges, start).toDF(
        "page", "depth", "previous_page"
    )
    pages = transitions.select(col("target").alias("page")).distinct()
    depth = when(col("page") == start, 0).otherwise(col("depth"))
    return pages.join(shuffled(shortest_paths), "page", "left").withColumn(
        "depth", depth
    )


def page_links(requests: DataFrame) -> DataFrame:
    """Build a symmetric edge list whose ``weight`` counts page transitions in either direction."""
    reverse = struct(
        col("to_page").alias("from_page"), col("from_page").alias("to_page")
    )
    edges = inline(array(struct("from_page", "to_page"), reverse))
    counts = (
        _page_transitions(requests)
        .select(edges)
        .groupBy("from_page", "to_page")
        .count()
    )
    return materialize(counts.toDF("source", "target", "weight"))


def page_communities(links: DataFrame) -> DataFrame:
    """Detect page communities with Louvain and label each with its first page in sort order."""
    members = materialize(communities.louvain(links).toDF("page", "group"))
    groups = members.groupBy("group").agg(
        F.min("page").alias("community"), count("*").alias("community_size")
    )
    weights = links.groupBy(col("source").alias("page")).agg(
        *measures.sum_measures("weight")
    )
    pages = weights.join(shuffled(members), "page")
    return pages.join(shuffled(materialize(groups)), "group").drop("group")


def community_modularity(links: DataFrame, pages: DataFrame) -> dict[str, float | None]:
    """Compute the modularity of ``page_communities`` and of a baseline grouped by site section."""
    sections = pages.withColumn("community", urls.section(col("page")))
    return {
        name: communities.modularity(
            links, assignments.withColumnRenamed("page", "node")
        )
        for name, assignments in {
            "modularity": pages,
            "baseline_modularity": sections,
        }.items()
    }


def _mine_frequent_itemsets(
    baskets: DataFrame, min_support: float, max_pages: int
) -> DataFrame:
    """Mine frequent page sets and visit counts. Repartition so even small inputs use all cores."""
    sequences = baskets.select("sequence").repartition(
        shuffle_partitions(baskets.sparkSession)
    )
    prefix_span = PrefixSpan(minSupport=min_support, maxPatternLength=max_pages)
    patterns = prefix_span.findFrequentSequentialPatterns(checkpoint(sequences))
    return patterns.select(
        flatten("sequence").alias("pages"), col("freq").alias("visits")
    )


def _with_visit_neighbours(views: DataFrame, column: str, **offsets: int) -> DataFrame:
    return with_neighbours(views, VISIT_KEY, column, offsets, crowded="is_long")


def _views_with_previous_page(requests: DataFrame) -> DataFrame:
    """Return each view as ``to_page``, with the visit's previous page, if any, as ``from_page``."""
    views = _with_visit_neighbours(visit_page_views(requests), "page", from_page=-1)
    return views.withColumnRenamed("page", "to_page")


def _page_transitions(requests: DataFrame) -> DataFrame:
    """Return the page views that directly follow a different page in the same visit."""
    return _views_with_previous_page(requests).filter("from_page != to_page")


def _count_transitions(requests: DataFrame) -> DataFrame:
    """Count transitions from ``source`` to ``target``. ``source`` is null for entry views."""
    counts = _views_with_previous_page(requests).groupBy("from_page", "to_page").count()
    return counts.toDF("source", "target", "weight")
