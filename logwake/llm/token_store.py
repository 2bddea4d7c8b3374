"""Parquet storage for token ids as list columns, optimized for selective reads.

A store is a directory with two tables. ``documents`` has one row per document, sorted by ``doc_id``
within and across its files. ``parts`` records each file's offset range in the global token stream;
it is written last, so it also marks the store as complete.

Small row groups and pages, with Parquet's page indexes, let a reader fetch a few documents or a
token range without decoding the rest. Column pruning skips ``token_ids`` unless it is selected.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, xxhash64

from logwake.llm.batches import small_batches
from logwake.llm.lookups import broadcast_if_small
from logwake.llm.token_stream import encode_parts, part_ranges, stream_schema

PARTS_SCHEMA = "part int, part_start long, part_end long"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet settings. Use ``dictionary`` encoding for text, ``delta`` for slowly varying ids."""

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_documents: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return Parquet writer options. The v2 writer delta-encodes non-dictionary integers."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError("encoding must be 'dictionary' or 'delta'")
        return {
            "compression": self.compression,
            "parquet.compression.codec.zstd.level": 1,
            "parquet.size.statistics.enabled": False,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            # Document sizes vary too much for the writer to estimate when to check the page size.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


def write_token_store(
    docs: DataFrame,
    path: str,
    end_id: int = 2,
    tokenizer_file: str | None = None,
    layout: StorageLayout = StorageLayout(),
) -> None:
    """Tokenize all documents and write them to ``path``, which must not already contain a store.

    Each document ends with ``end_id``, so a null or empty text encodes as that id alone. Every row
    is stored: null ids sort first, and rows with the same id are adjacent, ordered by a hash of
    their text. Other columns are ignored. The texts are shuffled once, into one file per ``doc_id``
    range.
    """
    sort_keys = ("doc_id", xxhash64("text"))
    sorted_docs = (
        docs.select("doc_id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    encoded = encode_parts(sorted_docs, end_id, tokenizer_file)
    with small_batches(docs.sparkSession):
        encoded.write.options(**layout.writer_options()).parquet(f"{path}/documents")
    part_ranges(_read_documents(docs.sparkSession, path)).write.parquet(f"{path}/parts")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``doc_id`` with its ``start`` offset in the stream, ``n_tokens`` and ``token_ids``.

    Filters on ``doc_id`` are pushed down to skip row groups and pages that cannot match.
    """
    return _with_global_offsets(_read_documents(spark, path), _read_parts(spark, path))


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the token ids at stream offsets ``[start, end)``, one row per overlapping document."""
    parts = _read_parts(spark, path).filter(
        (col("part_start") < end) & (col("part_end") > start)
    )
    first_part, last_part = parts.agg(F.min("part"), F.max("part")).first()
    documents = _with_global_offsets(
        _read_documents(spark, path).filter(col("part").between(first_part, last_part)),
        parts,
    )
    overlap_start = greatest("start", lit(start))
    count = least(col("start") + col("n_tokens"), lit(end)) - overlap_start
    ids = F.slice(
        "token_ids", (overlap_start - col("start") + 1).cast("int"), count.cast("int")
    )
    return documents.filter(count > 0).select(
        "doc_id",
        overlap_start.alias("start"),
        count.alias("n_tokens"),
        ids.alias("token_ids"),
    )


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(stream_schema()).parquet(f"{path}/documents")


def _read_parts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PARTS_SCHEMA).parquet(f"{path}/parts")


def _with_global_offsets(documents: DataFrame, parts: DataFrame) -> DataFrame:
    start = (col("part_start") + col("offset_in_part")).alias("start")
    joined = documents.join(broadcast_if_small(parts), "part")
    return joined.select("doc_id", start, "n_tokens", "token_ids")
