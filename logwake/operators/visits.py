"""Sessionize each host's requests into visits, split by gaps of more than 30 minutes.

Visit length is unbounded, and a busy proxy's visit may span the whole log, so sessionization
avoids sorting each host's requests. Requests are first aggregated into 30-minute tumbling windows
(slices), which cannot span two visits. Only the slices, at most 48 a day, are sorted per host.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
)

from logwake.functions import clock, measures, outcomes, urls
from logwake.primitives.filters import with_pushdown_barrier
from logwake.primitives.sequences import EVENT_ORDER, line_block, to_timed_events
from logwake.sources.scratch import materialize

VISIT_TIMEOUT_SECONDS = 30 * clock.MINUTE
LONG_VISIT_REQUESTS = 50_000
SLICE_SALT_BUCKETS = 32
VISIT_KEY = ("host", "visit_no")
HOME_PAGE = "/"


def page_views(requests: DataFrame) -> DataFrame:
    """Return the page views with a non-null host and time, adding ``page`` and ``second``."""
    views = with_pushdown_barrier(requests, "path").filter(outcomes.is_page_view())
    return to_timed_events(views, "host").withColumn("page", _page())


def visit_page_views(requests: DataFrame) -> DataFrame:
    """Return the page views with their ``visit_no`` and the visit's ``is_long`` flag."""
    events = _labelled_events(requests, when(outcomes.is_page_view(), _page()))
    visit_requests = F.sum("requests").over(Window.partitionBy(*VISIT_KEY))
    slices = assign_visit_numbers(_aggregate_slices(events)).select(
        *VISIT_KEY, "slice", (visit_requests > LONG_VISIT_REQUESTS).alias("is_long")
    )
    views = events.dropna(subset="label").join(slices, ["host", "slice"])
    return views.select(*VISIT_KEY, *EVENT_ORDER, col("label").alias("page"), "is_long")


def activity_slices(requests: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate requests per host and 30-minute slice.

    Each row has ``first_second``, ``last_second``, ``requests`` and any extra ``aggregates``.
    """
    slices = to_timed_events(requests, "host").groupBy("host", _slice().alias("slice"))
    return slices.agg(
        F.min("second").alias("first_second"),
        F.max("second").alias("last_second"),
        measures.requests(),
        *aggregates,
    )


def assign_visit_numbers(spans: DataFrame) -> DataFrame:
    """Add a one-based ``visit_no`` per host to spans of continuous activity, which may overlap."""
    window = Window.partitionBy("host").orderBy("first_second")
    active_until = F.max("last_second").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = col("first_second") - active_until > VISIT_TIMEOUT_SECONDS
    return spans.withColumn(
        "visit_no", (count_if(is_new_visit).over(window) + 1).cast("int")
    )


def merge_into_visits(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge spans into one row per visit, with its start, end, request count and ``aggregates``."""
    return (
        assign_visit_numbers(spans)
        .groupBy(*VISIT_KEY)
        .agg(
            clock.from_seconds(F.min("first_second")).alias("started_at"),
            clock.from_seconds(F.max("last_second")).alias("ended_at"),
            *measures.sum_measures("requests"),
            *aggregates,
        )
    )


def visits(requests: DataFrame) -> DataFrame:
    """Return each visit's time range, requests, bytes, page views, entry page and exit page."""
    view = when(outcomes.is_page_view(), struct(*EVENT_ORDER, _page().alias("page")))
    slices = activity_slices(
        requests,
        measures.sum_bytes(),
        count(view).alias("page_views"),
        F.min(view).alias("first_view"),
        F.max(view).alias("last_view"),
    )
    return merge_into_visits(
        slices,
        *measures.sum_measures("bytes", "page_views"),
        F.min("first_view").page.alias("entry_page"),
        F.max("last_view").page.alias("exit_page"),
    )


def peak_concurrent_visits(requests: DataFrame) -> DataFrame:
    """Compute each date's active visit count, peak concurrency and first second at that peak.

    Visits are clipped to each date they overlap and aggregated into arrivals and departures per
    second, so the running total for a date covers at most 86,401 rows.
    """
    start, end = (clock.to_seconds(col(name)) for name in ("started_at", "ended_at"))
    midnight = col("midnight")
    midnights = sequence(clock.floor_to(start, clock.DAY), end, lit(clock.DAY))
    arrival = greatest(start, midnight)
    departure = least(end + 1, midnight + clock.DAY)
    per_second = (
        merge_into_visits(activity_slices(requests))
        .withColumn("midnight", explode(midnights))
        .select(
            "midnight", posexplode(array(departure, arrival)).alias("arrives", "second")
        )
        .groupBy("midnight", "second")
        .agg(
            F.sum("arrives").alias("arrivals"),
            F.sum(2 * col("arrives") - 1).alias("change"),
        )
    )
    running_window = Window.partitionBy("midnight").orderBy("second")
    peak_second = max_by("second", struct("open", -col("second")))
    return (
        per_second.withColumn("open", F.sum("change").over(running_window))
        .groupBy("midnight")
        .agg(
            F.sum("arrivals").alias("open_visits"),
            F.max("open").alias("peak"),
            clock.from_seconds(peak_second).alias("peak_at"),
        )
        .select(clock.date_of(midnight).alias("date"), "open_visits", "peak", "peak_at")
    )


def download_funnel(requests: DataFrame) -> DataFrame:
    """Count visits by start date at each funnel stage: home page, another page, PDF download.

    A visit completes the funnel if another page was viewed between its first home page view and
    its last download. Both bounds are aggregates, so a visit's events never need to be sorted.
    """
    stage = (
        when(outcomes.is_page_view() & (_page() == HOME_PAGE), "home")
        .when(outcomes.is_page_view(), "other page")
        .when(outcomes.is_document_download(), "download")
    )
    events = _labelled_events(requests, stage)
    home, other_page, download = (
        when(col("label") == name, struct(*EVENT_ORDER))
        for name in ("home", "other page", "download")
    )
    slices = _aggregate_slices(
        events, F.min(home).alias("home"), F.max(download).alias("download")
    )
    visit_window = Window.partitionBy(*VISIT_KEY)
    funnel_bounds = assign_visit_numbers(slices).select(
        *VISIT_KEY,
        "slice",
        clock.date_of(F.min("first_second").over(visit_window)).alias("date"),
        F.min("home").over(visit_window).alias("first_home"),
        F.max("download").over(visit_window).alias("last_download"),
    )
    first_home = col("first_home")
    return (
        events.join(funnel_bounds, ["host", "slice"])
        .groupBy("date", *VISIT_KEY, first_home.isNotNull().alias("saw_home"))
        .agg(
            bool_or(other_page > first_home).alias("browsed"),
            bool_or(other_page.between(first_home, col("last_download"))).alias(
                "downloaded"
            ),
        )
        .groupBy("date")
        .agg(
            count("*").alias("visits"),
            *(
                count_if(name).alias(name)
                for name in ("saw_home", "browsed", "downloaded")
            ),
        )
    )


def _page() -> Column:
    return urls.file_path(col("path"))


def _slice() -> Column:
    return clock.floor_to(col("second"), VISIT_TIMEOUT_SECONDS)


def _salted_slice() -> Column:
    """Salt the slice key so traffic spikes do not skew the join from slices back to events."""
    return _slice() + pmod(line_block(), lit(SLICE_SALT_BUCKETS))


def _labelled_events(requests: DataFrame, label: Column) -> DataFrame:
    """Materialize one row per request with a non-null ``label``, so the log is parsed only once.

    Unlabelled requests only keep a visit active, so they are aggregated into one row per host and
    ``slice``.
    """
    events = to_timed_events(
        with_pushdown_barrier(requests, "path", "status"), "host"
    ).select("host", *EVENT_ORDER, _salted_slice().alias("slice"), label.alias("label"))
    return materialize(
        events.withColumn("line_id", when(isnotnull("label"), col("line_id")))
        .groupBy("host", "slice", "line_id", "label")
        .agg(
            F.min("second").alias("second"),
            F.max("second").alias("last_second"),
            measures.requests(),
        )
    )


def _aggregate_slices(events: DataFrame, *aggregates: Column) -> DataFrame:
    return events.groupBy("host", "slice").agg(
        F.min("second").alias("first_second"),
        F.max("last_second").alias("last_second"),
        *measures.sum_measures("requests"),
        *aggregates,
    )
