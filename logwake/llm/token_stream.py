"""Tokenize a corpus into a single token stream, with offsets from a two-pass prefix sum.

The first pass encodes each partition (``part``) and computes partition-local offsets. Once that is
written, the second pass takes a cumulative sum of the partition totals. Computing global offsets
never shuffles the token ids.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from logwake.llm.batches import from_buffers, text_slices
from logwake.llm.bpe import (
    ChunkedTokenizer,
    ChunkCache,
    cache_per_worker,
    broadcast_tokenizer,
)
from logwake.llm.columns import text_or_empty

ID_TYPE = np.dtype("<u4")


def stream_schema(as_bytes: bool = False) -> str:
    """Return the output schema of ``encode_parts`` as a DDL string."""
    token_ids_type = "binary" if as_bytes else "array<int>"
    return f"doc_id long, part int, offset_in_part long, n_tokens long, token_ids {token_ids_type}"


def encode_parts(
    docs: DataFrame,
    end_id: int,
    tokenizer_file: str | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Encode each document as token ids plus ``end_id``, in an array or as ``ID_TYPE`` bytes.

    Partition ids and offsets depend on how ``docs`` is partitioned. Write the result before reusing
    it, so a retried task replaces its whole partition and all readers see the same offsets.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    tokenizer = cache_per_worker(
        docs.sparkSession, lambda: ChunkedTokenizer(tokenizer_bc.value)
    )
    chunk_cache = cache_per_worker(
        docs.sparkSession, lambda: ChunkCache(tokenizer().encode_chunks)
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split_chunks = tokenizer().chunks
        encode_chunks = chunk_cache()
        partition_id = TaskContext.get().partitionId()
        tokens_emitted = 0
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                chunks, chunk_offsets = split_chunks(batch["text"][row_slice])
                chunk_tokens = encode_chunks(chunks)
                offsets = chunk_tokens.offsets.to_numpy()[chunk_offsets]
                token_ids = np.insert(
                    chunk_tokens.values.to_numpy(), offsets[1:], end_id
                )
                offsets = offsets + np.arange(len(offsets))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "part": np.full(len(offsets) - 1, partition_id, np.int32),
                        "offset_in_part": tokens_emitted + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": _build_id_column(token_ids, offsets, as_bytes),
                    }
                )
                tokens_emitted += len(token_ids)

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    return texts.mapInArrow(encode_partition, stream_schema(as_bytes))


def _build_id_column(
    token_ids: np.ndarray, offsets: np.ndarray, as_bytes: bool
) -> pa.Array:
    if as_bytes:
        return from_buffers(pa.binary(), token_ids.astype(ID_TYPE), offsets)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), token_ids)


def part_ranges(encoded: DataFrame) -> DataFrame:
    """Return the global offset range ``[part_start, part_end)`` of each partition."""
    totals = encoded.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    end = F.sum("total").over(Window.orderBy("part"))
    return totals.select(
        "part", (end - col("total")).alias("part_start"), end.alias("part_end")
    )
