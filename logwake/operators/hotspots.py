"""Daily error hotspot detection by server, host and section."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    struct,
    when,
)

from logwake.functions import measures, outcomes, urls
from logwake.operators.daily import with_request_date
from logwake.sources.scratch import materialize

SLICE_DIMENSIONS = ("server", "host", "section")


def error_hotspots(
    requests: DataFrame,
    min_errors: int = 10,
    inverse_support: int = 20,
    min_ratio: int = 3,
) -> DataFrame:
    """Find the most general slices of server, host and section with unusually high error rates.

    A slice is a hotspot on a date if it has at least ``min_errors`` errors, ``1 / inverse_support``
    of that date's errors, and ``min_ratio`` times the error rate of that date's other requests. It
    is excluded if a more general slice is also a hotspot. Unconstrained dimensions are null.

    Few slices can reach that share of errors, so requests are only counted for those candidates.
    """
    base_counts = materialize(
        with_request_date(requests, "status")
        .groupBy(
            "date",
            "server",
            "host",
            urls.section(urls.file_path(col("path"))).alias("section"),
        )
        .agg(
            measures.requests(),
            count_if(outcomes.in_status_class(4, 5)).alias("errors"),
        )
    )
    agg_exprs = measures.sum_measures("requests", "errors")
    daily_totals = (
        base_counts.groupBy("date")
        .agg(*agg_exprs)
        .toDF("date", "all_requests", "all_errors")
    )
    errors = col("errors")
    candidates = materialize(
        _explode_slices(base_counts.filter(errors > 0))
        .groupBy("date", "slice")
        .agg(*measures.sum_measures("errors"))
        .filter(errors >= min_errors)
        .join(materialize(daily_totals), "date")
        .filter(errors * inverse_support >= col("all_errors"))
        .drop("errors")
    )
    # Cast to decimal because the product of two counts can overflow 64 bits.
    other_requests = (col("all_requests") - col("requests")).cast("decimal(19)")
    other_errors = (col("all_errors") - errors).cast("decimal(19)")
    hotspots = materialize(
        _explode_slices(base_counts)
        .join(candidates, ["date", "slice"])
        .groupBy(candidates.columns)
        .agg(*agg_exprs)
        .filter(other_requests > 0)
        .filter(errors * other_requests >= other_errors * col("requests") * min_ratio)
    )
    dimension_conditions = [
        expr(f"other.{name} IS NULL OR other.{name} = slice.{name}")
        for name in SLICE_DIMENSIONS
    ]
    other_hotspots = hotspots.selectExpr("date AS other_date", "slice AS other")
    is_ancestor = [expr("date = other_date AND slice != other"), *dimension_conditions]
    return hotspots.join(other_hotspots, is_ancestor, "left_anti").select(
        "date",
        "slice.*",
        "requests",
        "errors",
        (errors / col("all_errors")).alias("error_share"),
        (other_errors.cast("double") / other_requests).alias("other_error_rate"),
    )


def _explode_slices(base_counts: DataFrame) -> DataFrame:
    """Explode each row into one row per ``slice``, skipping slices with a null grouping value."""
    slices = (
        when(
            expr(" AND ".join(f"{name} IS NOT NULL" for name in grouping_set)),
            struct(
                *(
                    expr(name if name in grouping_set else f"NULL {name}")
                    for name in SLICE_DIMENSIONS
                )
            ),
        )
        for size in range(1, len(SLICE_DIMENSIONS) + 1)
        for grouping_set in combinations(SLICE_DIMENSIONS, size)
    )
    exploded = base_counts.select(
        "date", explode(array(*slices)).alias("slice"), "requests", "errors"
    )
    return exploded.filter(isnotnull("slice"))
