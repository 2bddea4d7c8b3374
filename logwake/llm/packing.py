"""Sequence packing: concatenate all documents and split the tokens into fixed-length sequences."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from logwake.llm.batches import small_batches
from logwake.llm.lookups import broadcast_if_small
from logwake.llm.token_stream import ID_TYPE, encode_parts, part_ranges
from logwake.sources.scratch import materialize

SEQUENCE_LENGTH = 2048


def pack_documents(
    docs: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = 1,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per chunk.

    A chunk holds ``length`` of the document's ``doc_tokens`` tokens, beginning at ``start``, and is
    placed at ``offset`` in ``sequence_id``. ``token_ids`` stores them as little-endian uint32.
    Every sequence but the last is full. Documents keep their input order and are not shuffled.

    Each document ends with ``eos_id``, so null or empty text yields only that token. Every row is
    packed, even if its ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    with small_batches(docs.sparkSession):
        encoded = materialize(encode_parts(docs, eos_id, tokenizer_file, as_bytes=True))
    with_offsets = encoded.join(
        broadcast_if_small(materialize(part_ranges(encoded))), "part"
    )
    doc_start = col("part_start") + col("offset_in_part")
    doc_end = doc_start + col("n_tokens")
    sequence_ids = sequence(
        *(
            call_function("div", pos, lit(sequence_length))
            for pos in (doc_start, doc_end - 1)
        )
    )
    sequence_start = col("sequence_id") * sequence_length
    chunk_start = greatest(doc_start, sequence_start)
    start = chunk_start - doc_start
    length = least(doc_end, sequence_start + sequence_length) - chunk_start
    width = ID_TYPE.itemsize
    ids = substring(
        "token_ids", (start * width + 1).cast("int"), (length * width).cast("int")
    )
    return with_offsets.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        ids.alias("token_ids"),
        col("n_tokens").alias("doc_tokens"),
        "sequence_id",
        (chunk_start - sequence_start).alias("offset"),
    )


def assemble_sequences(
    chunks: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate the chunks from ``pack_documents`` into one training row per ``sequence_id``.

    ``token_ids`` is padded to ``sequence_length`` unless its unpadded length, ``n_tokens``, is a
    power of two. ``boundaries`` lists the chunks in order, for attention masks and position ids.
    """
    boundary = struct("offset", "length", "doc_id", "start")
    sequences = chunks.groupBy("sequence_id").agg(
        expr("listagg(token_ids) WITHIN GROUP (ORDER BY offset)").alias("token_ids"),
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(boundary)).alias("boundaries"),
    )
    length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_length
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.withColumn(
        "token_ids", rpad("token_ids", (length * ID_TYPE.itemsize).cast("int"), padding)
    )
