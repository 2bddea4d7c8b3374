"""Filters on columns that are expensive to compute."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on ``columns`` without changing the data.

    Spark pushes a filter below a projection by inlining the column's full expression. For a
    timestamp parsed from a raw line, this evaluates the regex a dozen times. A filter cannot be
    pushed below the generator that produces its column, and exploding a single-element array has
    negligible cost.
    """
    for column in columns:
        df = df.withColumn(column, explode(array(column)))
    return df


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return with_pushdown_barrier(df, *columns).dropna(subset=list(columns))
