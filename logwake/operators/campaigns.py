"""Attribution of document downloads to tagged campaign links."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    regexp_extract,
    when,
)

from logwake.functions import clock, measures, outcomes, urls
from logwake.primitives.filters import with_pushdown_barrier
from logwake.primitives.ranking import with_running_totals
from logwake.primitives.sequences import to_timed_events
from logwake.sources.scratch import materialize

CAMPAIGN_TAG_PATTERN = r"(?:^|&)from=([^&]*)"
# Credit uses fixed-point integer units, so that an amount added at one touch and subtracted at a
# later one cancels exactly.
UNITS_PER_DOWNLOAD = 10**18


def campaign_attribution(
    requests: DataFrame, lookback_seconds: int = clock.WEEK
) -> DataFrame:
    """Attribute downloads to each campaign and page with first-touch, last-touch and linear models.

    A touch is a page view tagged ``from=<campaign>``. A download is attributed to the same host's
    touches in the preceding ``lookback_seconds``, or to a null campaign and page if there are none.

    Touches are numbered by host and time, so each download maps to a contiguous range. Credit is
    recorded as deltas at the range boundaries, which avoids joining downloads to all their touches.
    """
    timeline = materialize(_build_touch_timeline(requests, lookback_seconds))
    touch_ranges = materialize(
        timeline.dropna(subset="download")
        .groupBy("download")
        .agg((F.min("number") + 1).alias("first"), F.max("number").alias("last"))
    )
    share = expr(f"CAST({UNITS_PER_DOWNLOAD} DIV (last - first + 1) AS DECIMAL(20))")
    credited = touch_ranges.filter("first <= last").withColumn("share", share)
    contributions = (
        timeline.filter("touch = 1").selectExpr(
            "number", "'touch' AS note", "campaign", "page"
        ),
        credited.selectExpr("first AS number", "'first' AS note", "share AS units"),
        credited.selectExpr("last AS number", "'last' AS note"),
        credited.selectExpr("last + 1 AS number", "-share AS units"),
    )
    metric_labels = {"touches": "touch", "first_touch": "first", "last_touch": "last"}
    touches = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), contributions)
        .groupBy("number")
        .agg(
            *(F.max(name).alias(name) for name in ("campaign", "page")),
            *(
                count_if(col("note") == label).alias(name)
                for name, label in metric_labels.items()
            ),
            coalesce(F.sum("units"), lit(0)).alias("units"),
        )
    )
    shared_credit = (F.sum("running_units").cast("double") / UNITS_PER_DOWNLOAD).alias(
        "shared_credit"
    )
    attributed = (
        with_running_totals(touches, [], ["number"], ["units"])
        .filter("touches > 0")
        .groupBy("campaign", "page")
        .agg(*measures.sum_measures(*metric_labels), shared_credit)
    )
    unattributed = (
        touch_ranges.filter("first > last").groupBy().count().filter("count > 0")
    )
    return attributed.union(
        unattributed.selectExpr("NULL", "NULL", "0", "count", "count", "count")
    )


def _build_touch_timeline(requests: DataFrame, lookback_seconds: int) -> DataFrame:
    """Return touches and lookback window boundaries, with a running touch count as ``number``."""
    query = urls.query_string(col("path"))
    is_touch = outcomes.is_page_view() & query.rlike(CAMPAIGN_TAG_PATTERN)
    events = with_pushdown_barrier(requests, "path").filter(
        is_touch | outcomes.is_document_download()
    )
    events = to_timed_events(events, "host").withColumn("touch", is_touch.cast("int"))
    window_start_flags = when(col("touch") == 1, lit([False])).otherwise(
        lit([False, True])
    )
    timeline = events.withColumn("opens", explode(window_start_flags)).select(
        "host",
        (col("second") - col("opens").cast("int") * lookback_seconds).alias("second"),
        # A null line_id sorts the window start before every line in the same second.
        when(~col("opens"), col("line_id")).alias("line_id"),
        "touch",
        when(col("touch") == 0, col("line_id")).alias("download"),
        regexp_extract(query, CAMPAIGN_TAG_PATTERN, 1).alias("campaign"),
        urls.file_path(col("path")).alias("page"),
    )
    numbered = with_running_totals(
        materialize(timeline), [], ["host", "second", "line_id"], ["touch"]
    )
    return numbered.selectExpr(
        "running_touch AS number", "touch", "download", "campaign", "page"
    )
