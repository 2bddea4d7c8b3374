"""Predefined corpus queries that run each operator on a data directory with default settings."""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract_all,
    sha2,
)

from logwake.llm import packing, quality, sharding, token_store
from logwake.llm.batches import lengths_to_offsets
from logwake.llm.columns import WORD_PATTERN, text_or_empty
from logwake.llm.decontamination import with_contamination
from logwake.llm.line_dedup import remove_duplicate_lines
from logwake.llm.near_duplicates import near_duplicate_groups
from logwake.llm.substring_dedup import remove_repeated_spans
from logwake.llm.tables import read_benchmark, read_documents, read_labels
from logwake.llm.token_counts import with_token_counts
from logwake.llm.token_stream import ID_TYPE
from logwake.sources.scratch import new_scratch_path

CONTEXT_TOKENS = 1024
SHARDS = 8

# DuckDB reference implementation of ``repeated_span_report``.
REPEATED_SPAN_REPORT_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS content
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
),
repeats AS (
    SELECT doc_id, place, true AS is_repeat FROM windows
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)
),
judged AS (
    SELECT doc_id, place, word,
        count(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) > 0 AS removed
    FROM words LEFT JOIN repeats USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labeled documents and score the corpus: 0 is junk, 1 is toxic and 2 is clean."""
    docs = read_documents(spark, data_dir)
    model = quality.fit_quality_model(
        docs, quality.labels_to_grades(read_labels(spark, data_dir))
    )
    scored = quality.with_quality(docs, model)
    return scored.select("doc_id", "expected_grade", "tail_probability", "keep")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that contain a benchmark item, and report the best match for each."""
    flagged = with_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "similarity")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate component."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicates of earlier lines removed."""
    cleaned = remove_duplicate_lines(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "text", "n_lines_removed")


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones, and hash the remaining words."""
    cleaned = remove_repeated_spans(read_documents(spark, data_dir))
    remaining_text = concat_ws(" ", regexp_extract_all("text", lit(WORD_PATTERN), 0))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    return build_piece_manifest(packing.pack_documents(read_documents(spark, data_dir)))


def build_piece_manifest(pieces: DataFrame) -> DataFrame:
    """Replace the token ids of each packed piece with their CRC-32 checksum."""
    checksums = pieces.withColumn("token_ids", crc32("token_ids"))
    return checksums.withColumnRenamed("token_ids", "ids_crc32")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    return with_token_counts(read_documents(spark, data_dir)).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after one more shard is added."""
    manifest = read_documents(spark, data_dir).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = sharding.with_shards(manifest, SHARDS)
    return sharded.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", SHARDS + 1)
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store, then read it back and summarize each document."""
    store_path = new_scratch_path(spark, "token-store")
    token_store.write_token_store(read_documents(spark, data_dir), store_path)
    checksum = arrow_udf(_compute_checksums, "long")("token_ids").alias("ids_crc32")
    stored = token_store.read_token_store(spark, store_path)
    return stored.select("doc_id", "start", "n_tokens", checksum)


def _compute_checksums(id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().to_numpy().astype(ID_TYPE)
    offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
    )
