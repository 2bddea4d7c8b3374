"""Cross-document substring deduplication using a compacted de Bruijn graph.

Every window of k words is an edge between its first and its last k - 1 words, and a document is a
walk along such edges. A *transition* is the pair of words before and after one occurrence of a
node, including the start or end of the document. A node with more than one distinct transition is
a *junction*. The graph does not branch between two junctions, so a document that contains one edge
of that path contains all of them (Minkin, Pham and Medvedev, "TwoPaCo", Bioinformatics 2017).

1. Group the transitions by node to find the junctions.
2. Join the junctions to the walks to compact each walk into its nonbranching paths.
3. Look up each path's words by document and position, and group the paths by the SHA-256 of those
   words. A path is a duplicate if it also occurs in a document with a smaller id.

Nodes and transitions are shuffled as 32-bit hashes, but step 3 verifies every match, so no word is
removed incorrectly. A node collision causes an unnecessary split. A transition collision hides a
junction, with a probability of 1 in 2^32.

Documents are processed in blocks. Each block emits a node at most twice and one candidate source
per path, so even a passage that occurs in a third of all documents does not create a hot key.
"""

import hashlib
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lag,
    lit,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from logwake.llm.batches import (
    buffers,
    from_buffers,
    run_offsets,
    split_words,
    hash_strings,
)
from logwake.llm.columns import WORD_PATTERN, array_sum, let, text_or_empty
from logwake.llm.lookups import (
    DOCUMENT_KEY,
    join_by_document_key,
    select_keyed_texts,
    unwrap_rows,
)
from logwake.session import shuffle_partitions
from logwake.sources.scratch import materialize

WINDOW_WORDS = 13
BLOCK_BYTES = 4 << 20
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)

# Messages between a document block and a node bucket. Each record is 8 bytes, with the node hash in
# the high half. The low half holds a transition hash in a request and the bucket id in a response.
MESSAGE_SCHEMA = pa.schema(
    {"block": pa.int32(), "bucket": pa.int32(), "records": pa.binary()}
)
PATH_SCHEMA = pa.schema(
    {
        "path": pa.binary(),
        "doc_id": pa.int64(),
        "version": pa.int32(),
        "starts": pa.list_(pa.int32()),
        "n_words": pa.int32(),
        "source_id": pa.int64(),
    }
)


def remove_repeated_spans(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from ``text``.

    Adds ``n_words``, the original word count, and ``n_removed``. Each word is removed with its
    trailing whitespace; the remaining text is unchanged. A null text stays null and has no words.
    Rows with a null id keep their text, and duplicate rows get the same result.
    """
    spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
    spans_by_doc = materialize(
        find_repeated_spans(docs, window_words).groupBy(*DOCUMENT_KEY).agg(spans)
    )
    spans, text = col("spans"), col("row")["text"]
    remaining_segments = let(
        regexp_extract_all(text, lit(rf"\s*+{WORD_PATTERN}\s*+"), 0),
        lambda words: zip_with(
            array_prepend(spans["end"], 0),
            array_append(spans["start"], size(words)),
            lambda start, end: array_join(F.slice(words, start + 1, end - start), ""),
        ),
    )
    return unwrap_rows(
        join_by_document_key(docs, spans_by_doc, 80 + 32 * size(spans)),
        text=when(spans.isNull(), text).otherwise(array_join(remaining_segments, "")),
        n_words=regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long"),
        n_removed=coalesce(
            array_sum(spans, lambda span: span["end"] - span["start"]), lit(0)
        ),
    )


def find_repeated_spans(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Find the maximal word spans covered by windows that also occur under a smaller ``doc_id``.

    Each span has its ``DOCUMENT_KEY``, its word range ``[start, end)``, and the ``source_id`` of an
    earlier document that contains at least part of it. Repeats within one id are ignored.
    """
    paths = build_compacted_paths(docs, window_words)
    # Duplicates already found within their block need no global check, so salt them to avoid skew.
    salt = when(col("source_id") < col("doc_id"), col("doc_id"))
    min_source_id = F.min("source_id").over(Window.partitionBy("path", salt))
    duplicates = (
        paths.withColumn("source_id", min_source_id)
        .where("source_id < doc_id")
        .select(*DOCUMENT_KEY, "source_id", "n_words", explode("starts").alias("start"))
        .withColumn("end", col("start") + col("n_words"))
    )
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    # Paths are sequential along the walk, so the previous row has the largest end so far.
    starts_new_span = col("start") > lag("end").over(doc_window)
    return (
        duplicates.withColumn("after_gap", starts_new_span)
        .withColumn("span", count_if("after_gap").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "span")
        .agg(
            *map(expr, ["min(start) start", "max(end) end", "min(source_id) source_id"])
        )
        .drop("span")
    )


def build_compacted_paths(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each document's nonbranching paths as a digest, ``starts`` positions and ``n_words``.

    ``source_id`` is the minimum id with the same ``path`` digest in the document's block.
    """
    if window_words < 2:
        raise ValueError("window_words must be at least 2")
    texts = select_keyed_texts(docs)
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    # Use as many node buckets as blocks, so both fit in a task at any corpus size.
    n_blocks = max(shuffle_partitions(docs.sparkSession), -(-n_bytes // BLOCK_BYTES))
    block_id = pmod(xxhash64(*DOCUMENT_KEY), n_blocks).cast("int")
    blocks = texts.withColumn("block", block_id).repartition("block").groupBy("block")
    build_walks = partial(_BlockWalks, window_words - 1, n_blocks)
    message_schema = from_arrow_schema(MESSAGE_SCHEMA)
    transitions = blocks.applyInArrow(
        lambda block: build_walks(block).ways(), message_schema
    )
    junctions = transitions.groupBy("bucket").applyInArrow(
        _find_branching_nodes, message_schema
    )
    return blocks.cogroup(junctions.groupBy("block")).applyInArrow(
        lambda block, messages: build_walks(block).paths(_unpack_messages(messages)[0]),
        from_arrow_schema(PATH_SCHEMA),
    )


class _BlockWalks:
    """The nodes visited by a block's documents, ordered by document id and word position."""

    def __init__(self, node_words: int, n_buckets: int, block: pa.Table) -> None:
        self.block = block.sort_by("doc_id")
        self.node_words = node_words
        self.words, self.offsets = split_words(self.block["text"].combine_chunks())
        hashes = np.concatenate(
            [hash_strings(self.words), np.zeros(node_words, np.uint64)]
        )
        n_words = np.diff(self.offsets)
        doc_indices = np.repeat(np.arange(len(n_words), dtype=np.int32), n_words)
        words_left = self.offsets[doc_indices + 1] - np.arange(len(doc_indices))
        self.places = np.flatnonzero(
            (words_left >= node_words) & (n_words[doc_indices] > node_words)
        )
        self.documents = doc_indices[self.places]
        self.is_first = self.places == self.offsets[self.documents]
        self.is_last = words_left[self.places] == node_words

        node_hashes = _combine_hashes(
            [hashes[i : i + len(doc_indices)] for i in range(node_words)]
        )[self.places]
        self.nodes = node_hashes & HIGH_32_BITS_MASK
        self.buckets = (node_hashes & ~HIGH_32_BITS_MASK) % np.uint64(n_buckets)
        self.before = hashes[self.places - 1] * ~self.is_first
        self.after = hashes[self.places + node_words] * ~self.is_last

    def ways(self) -> pa.Table:
        """Emit each node's min and max transition hash, which is enough to detect a junction."""
        records = self.nodes | _combine_hashes([self.before, self.after]) >> np.uint64(
            32
        )
        order = np.lexsort((records, self.buckets))
        records = records[order]
        buckets = self.buckets[order]
        runs = run_offsets(buckets, records & HIGH_32_BITS_MASK)
        min_idx, max_idx = runs[:-1], runs[1:] - 1
        emit_mask = np.zeros(len(records), bool)
        emit_mask[min_idx] = emit_mask[
            max_idx[records[min_idx] != records[max_idx]]
        ] = True
        blocks = np.full(emit_mask.sum(), self.block["block"][0].as_py())
        return _pack_messages(blocks, buckets[emit_mask], records[emit_mask])

    def paths(self, junctions: np.ndarray) -> pa.Table:
        """Split the walks at ``junctions`` and hash the words of each resulting path."""
        is_boundary = self.is_first | self.is_last
        is_boundary |= np.asarray(
            pc.is_in(self.nodes | self.buckets, pa.array(junctions))
        )
        is_path_start = is_boundary & ~self.is_last
        is_path_end = is_boundary & ~self.is_first
        doc_indices = self.documents[is_path_start]
        starts = self.places[is_path_start]
        ends = self.places[is_path_end] + self.node_words
        data, byte_offsets = buffers(pc.binary_replace_slice(self.words, 0, 0, " "))
        word_bytes = memoryview(data)

        starts_by_path = defaultdict(list)
        path_columns = (doc_indices, starts - self.offsets[doc_indices], ends - starts)
        for row, start, n_words, byte_start, byte_end in zip(
            *(
                column.tolist()
                for column in (*path_columns, byte_offsets[starts], byte_offsets[ends])
            )
        ):
            starts_by_path[
                hashlib.sha256(word_bytes[byte_start:byte_end]).digest()[:16],
                row,
                n_words,
            ].append(start)
        ids, versions = (self.block[name].to_pylist() for name in DOCUMENT_KEY)
        source_ids: dict[bytes, int] = {}
        rows = [
            (
                path,
                ids[row],
                versions[row],
                path_starts,
                n_words,
                source_ids.setdefault(path, ids[row]),
            )
            for (path, row, n_words), path_starts in starts_by_path.items()
        ]
        return (
            pa.table(list(zip(*rows)), schema=PATH_SCHEMA)
            if rows
            else PATH_SCHEMA.empty_table()
        )


def _find_branching_nodes(parcels: pa.Table) -> pa.Table:
    """Return, for each block, its nodes in this bucket that have multiple distinct transitions."""
    records, blocks = _unpack_messages(parcels)
    order = np.argsort(records)
    records, blocks = records[order], blocks[order]
    runs = run_offsets(records & HIGH_32_BITS_MASK)
    is_junction = records[runs[:-1]] != records[runs[1:] - 1]
    junction_idx = np.flatnonzero(np.repeat(is_junction, np.diff(runs)))
    junction_idx = junction_idx[np.argsort(blocks[junction_idx])]
    buckets = np.full(len(junction_idx), parcels["bucket"][0].as_py(), np.uint64)
    return _pack_messages(
        blocks[junction_idx],
        buckets,
        records[junction_idx] & HIGH_32_BITS_MASK | buckets,
    )


def _combine_hashes(hashes: list[np.ndarray]) -> np.ndarray:
    """Combine hash arrays element-wise into one order-sensitive hash."""
    state = np.zeros_like(hashes[0])
    for part in hashes:
        state += part
        state *= ODD_MULTIPLIER
        state ^= state >> np.uint64(29)
    return state


def _pack_messages(
    blocks: np.ndarray, buckets: np.ndarray, records: np.ndarray
) -> pa.Table:
    runs = run_offsets(blocks, buckets)
    key_columns = [keys[runs[:-1]].astype(np.int32) for keys in (blocks, buckets)]
    return pa.table(
        [*key_columns, from_buffers(pa.binary(), records, runs)], schema=MESSAGE_SCHEMA
    )


def _unpack_messages(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Unpack messages into a flat array of records and the block id of each record."""
    data, offsets = buffers(parcels["records"].combine_chunks())
    return data.view(np.uint64), np.repeat(
        parcels["block"].to_numpy(), np.diff(offsets) // 8
    )
