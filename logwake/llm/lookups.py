"""Helpers for joining results back to documents, avoiding a shuffle of the text where safe."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct

from logwake.llm.columns import text_or_empty

MAX_BROADCAST_BYTES = 32 << 20
# The version is a hash of the text. It distinguishes different texts that share an id.
DOCUMENT_KEY = ["doc_id", "version"]


def broadcast_if_small(table: DataFrame, row_bytes: Column | int = 48) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits in ``MAX_BROADCAST_BYTES``.

    Size is estimated as the sum of ``row_bytes``, whose default suits a few numeric columns. Larger
    tables fall back to a shuffle join with the same result.
    """
    total_bytes = table.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return broadcast(table) if total_bytes <= MAX_BROADCAST_BYTES else table


def wrap_rows(rows: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct so temporary columns cannot collide with them."""
    return rows.select(struct("*").alias("row"))


def unwrap_rows(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Undo ``wrap_rows``, with ``result_cols`` replacing or appended to the original columns."""
    original_cols = [
        result_cols.pop(name.lower(), col("row")[name]).alias(name)
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(
        *original_cols, *(value.alias(name) for name, value in result_cols.items())
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and ``text`` from rows with a non-null id."""
    return docs.dropna(subset="doc_id").select(
        col("doc_id").cast("long").alias("doc_id"),
        F.hash(text_or_empty()).alias("version"),
        text_or_empty().alias("text"),
    )


def join_by_document_key(
    docs: DataFrame, results: DataFrame, row_bytes: Column | int = 48
) -> DataFrame:
    """Apply ``wrap_rows`` to ``docs``, then left join materialized ``results`` on ``DOCUMENT_KEY``."""
    row = col("row")
    keyed = wrap_rows(docs).select(
        "row",
        row["doc_id"].cast("long").alias("doc_id"),
        F.hash(text_or_empty(row["text"])).alias("version"),
    )
    return keyed.join(broadcast_if_small(results, row_bytes), DOCUMENT_KEY, "left")
