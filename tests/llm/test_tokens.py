"""Tests for token counting, packing and storage against the tokenizers library on unchunked text."""

import os
import subprocess
import sys
import tracemalloc
import zlib
from collections import defaultdict
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer, models, pre_tokenizers

from logwake.llm import batches, bpe, packing, queries, token_counts, token_store
from tests.llm import corpora
from tests.llm.corpora import sort_rows, documents, make_edge_case_rows, make_sentence

# Text fragments that exercise the boundaries of the pre-tokenizer's splitting rules.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0   　aZé×ЖÿĠ9.,'|<-漢",
    "'s",
    "'ll",
    "<|endoftext|>",
]

# Encodes synthetic words in five jobs and prints the process's anonymous RSS (kB) after each.
REPEATED_JOBS_SCRIPT = """
import random, re, sys
from pathlib import Path
import pyarrow as pa
from logwake.llm import batches, bpe

draw = random.Random(1)
words = pa.array([" " + "".join(draw.choices("qxzjkvw", k=8)) for _ in range(160_000)])
for _ in range(5):
    bpe.ChunkedTokenizer(Path(sys.argv[1]).read_text("utf-8")).encode_chunks(words)
    batches.release_memory()
    print(re.search("RssAnon:(.*)kB", Path("/proc/self/status").read_text())[1])
"""


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4"))


@pytest.fixture(scope="module")
def chunked(tokenizer):
    return bpe.ChunkedTokenizer(tokenizer.to_str())


@pytest.fixture
def tiny_buffers(monkeypatch):
    """Shrink the slice and chunk cache sizes to force many slices and frequent cache misses."""
    monkeypatch.setattr(batches, "SLICE_BYTES", 300)
    monkeypatch.setattr(bpe, "MEMO_BYTES", 50)


@settings(max_examples=500, deadline=None, database=None)
@given(
    strategies.lists(strategies.lists(strategies.sampled_from(FRAGMENTS)).map("".join))
)
def test_chunking_preserves_token_ids(chunked, encode, texts):
    chunks, offsets = chunked.chunks(pa.array(texts, pa.string()))
    token_ids = bpe.ChunkCache(chunked.encode_chunks)(chunks)
    assert [
        token_ids[start:end].flatten().to_pylist() for start, end in pairwise(offsets)
    ] == list(map(encode, texts))


def test_reloading_tokenizer_does_not_leak_memory():
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER)
    command = [sys.executable, "-c", REPEATED_JOBS_SCRIPT, os.path.abspath(path)]
    stdout = subprocess.check_output(command, cwd=Path(__file__).parents[2])
    first_rss_kb, *_, last_rss_kb = map(int, stdout.split())
    assert last_rss_kb - first_rss_kb < 40_000


def test_chunk_cache_has_low_memory_overhead():
    chunks = pa.array([f" word{n}" for n in range(100_000)])
    miss_counts = []
    tracemalloc.start()
    try:
        baseline_bytes = pa.total_allocated_bytes()
        cache = bpe.ChunkCache(
            lambda misses: miss_counts.append(len(misses)) or misses.is_valid()
        )
        cache(chunks)
        cache_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_bytes
        )
    finally:
        tracemalloc.stop()
    cache(chunks)
    assert sum(miss_counts) == len(chunks)
    assert cache_bytes < 3 * chunks.nbytes


def test_chunk_cache_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        bpe, "distinct_hashes", lambda chunks: np.zeros(len(chunks), np.uint64)
    )
    cache = bpe.ChunkCache(lambda chunks: chunks)
    for chunks in (["a", "b", "a"], [], ["c", "b", "a"], ["b", "d", "c"]):
        assert cache(pa.array(chunks, pa.string())).to_pylist() == chunks


def test_small_batches_limits_batch_size_only_inside_context(spark):
    def measure_batches(batch_iter):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batch_iter)

    def get_max_batch_bytes():
        texts_df = spark.range(0, 5000, 1, 1).selectExpr("repeat('x', 1000) AS text")
        return max(
            row.size
            for row in texts_df.mapInArrow(measure_batches, "size long").collect()
        )

    with batches.small_batches(spark):
        assert get_max_batch_bytes() <= batches.SLICE_BYTES
    assert get_max_batch_bytes() > batches.SLICE_BYTES


def test_token_counts_for_edge_case_rows(spark, encode, tiny_buffers):
    docs = corpora.with_conflicting_columns(
        documents(spark, make_edge_case_rows())
    ).selectExpr("*", "'x' n_tokens")
    counts_df = token_counts.with_token_counts(docs)
    expected = [(doc_id, len(encode(text))) for doc_id, text in make_edge_case_rows()]
    assert sort_rows(counts_df.select("doc_id", "n_tokens").collect()) == sort_rows(
        expected
    )
    corpora.assert_preserves_conflicting_columns(counts_df)


def test_vocab_entry_unreachable_by_merges_is_not_a_single_token(spark, tmp_path):
    vocab = [*sorted(pre_tokenizers.ByteLevel.alphabet()), "bc", "ab", "abc"]
    merges = [("b", "c"), ("a", "b"), ("ab", "c")]
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(vocab)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "tiny.json"))
    assert set(vocab) - token_counts.find_single_token_strings(tokenizer) == {"abc"}
    docs = documents(spark, [(1, "abc"), (2, "ab")])
    counts_df = token_counts.with_token_counts(docs, str(tmp_path / "tiny.json"))
    assert sort_rows(counts_df.collect()) == [(1, "abc", 2), (2, "ab", 1)]


def test_rejects_tokenizer_that_normalizes_text(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.broadcast_tokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_token_count_query_matches_tokenizer(spark, sample_dir, sample_texts, encode):
    sizes = [
        (doc_id, len(text.encode()), len(encode(text)))
        for doc_id, text in sample_texts.items()
    ]
    expected = [(*row, row[2] > 1024) for row in sizes]
    assert sort_rows(queries.token_counts(spark, sample_dir).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize(("length", "partitions"), [(7, 30), (2048, 2)])
def test_packed_sequences_concatenate_documents_in_order(
    spark, encode, tiny_buffers, length, partitions
):
    docs = corpora.with_conflicting_columns(
        documents(spark, make_edge_case_rows(), partitions)
    )
    sequences = sorted(
        packing.assemble_sequences(
            packing.pack_documents(docs, length), length
        ).collect()
    )
    token_stream = list(
        chain.from_iterable([*encode(text), 1] for _, text in make_edge_case_rows())
    )
    assert [row.sequence_id for row in sequences] == list(
        range(-(-len(token_stream) // length))
    )
    assert [
        i for row in sequences for i in unpack_token_ids(row.token_ids)[: row.n_tokens]
    ] == token_stream
    pieces = [piece for row in sequences for piece in row.boundaries]
    assert [piece.doc_id for piece in pieces if not piece.start] == [
        doc_id for doc_id, _ in make_edge_case_rows()
    ]
    end_offsets = accumulate(piece.length for piece in pieces)
    assert [piece.offset for piece in pieces[1:]] == [
        end % length for end in end_offsets
    ][:-1]


@pytest.mark.parametrize(
    ("n_empty", "expected"), [(3, [1, 1, 1, 9, 9, 9, 9, 9]), (4, [1, 1, 1, 1])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, n_empty, expected
):
    pieces = packing.pack_documents(
        documents(spark, [(n, "") for n in range(n_empty)], 1), 8
    )
    assert (
        unpack_token_ids(
            packing.assemble_sequences(pieces, 8, pad_id=9).first().token_ids
        )
        == expected
    )


def test_packing_query_covers_each_token_exactly_once(
    spark, sample_dir, sample_texts, encode
):
    pieces = (
        queries.packed_pieces(spark, sample_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    token_ids = {doc_id: [*encode(text), 1] for doc_id, text in sample_texts.items()}
    doc_offsets = defaultdict(int)
    global_offset = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(global_offset, 2048)
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        assert 0 < piece.length <= 2048 - piece.offset
        assert piece.ids_crc32 == checksum(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
        global_offset += piece.length
    assert doc_offsets == {doc_id: len(token_ids[doc_id]) for doc_id in token_ids}


@pytest.mark.parametrize(
    ("encoding", "written_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_store_round_trips_with_requested_layout(
    spark, tmp_path, configure, encode, encoding, written_as
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        *make_edge_case_rows(),
        *((5000 - n, make_sentence(n, 100)) for n in range(2000)),
    ]
    layout = token_store.StorageLayout(
        encoding, row_group_bytes=40_000, page_bytes=20_000
    )
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    token_store.write_token_store(docs, str(tmp_path), layout=layout)

    stored_rows = (
        token_store.read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    )
    assert sort_rows((row.doc_id, row.token_ids) for row in stored_rows) == sort_rows(
        (doc_id, [*encode(text), 2]) for doc_id, text in rows
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(len(row.token_ids) for row in stored_rows)
    )

    files = [
        pq.ParquetFile(file) for file in sorted(tmp_path.glob("documents/*.parquet"))
    ]
    token_stream = [
        i for file in files for ids in file.read()["token_ids"].to_pylist() for i in ids
    ]
    assert len(files) > 1 and token_stream == [
        i for row in stored_rows for i in row.token_ids
    ]
    ids_column = files[-1].metadata.row_group(0).column(4)
    assert files[-1].num_row_groups > 1 and written_as in ids_column.encodings
    assert ids_column.has_column_index and ids_column.has_offset_index

    range_df = token_store.read_token_range(
        spark, str(tmp_path), 200_001, 300_000
    ).orderBy("start")
    assert [i for row in range_df.collect() for i in row.token_ids] == token_stream[
        200_001:300_000
    ]


def test_token_store_query_matches_tokenizer(spark, sample_dir, sample_texts, encode):
    token_ids = {doc_id: [*encode(text), 2] for doc_id, text in sample_texts.items()}
    starts = accumulate(map(len, token_ids.values()), initial=0)
    expected = [
        (doc_id, start, len(token_ids[doc_id]), checksum(token_ids[doc_id]))
        for doc_id, start in zip(token_ids, starts)
    ]
    assert sort_rows(
        queries.stored_token_ids(spark, sample_dir).collect()
    ) == sort_rows(expected)


def test_empty_input_produces_no_tokens(spark, tmp_path):
    docs = documents(spark, [], 1)
    assert token_counts.with_token_counts(docs).collect() == []
    assert packing.assemble_sequences(packing.pack_documents(docs)).collect() == []
    token_store.write_token_store(docs, str(tmp_path))
    assert token_store.read_token_store(spark, str(tmp_path)).collect() == []
    assert token_store.read_token_range(spark, str(tmp_path), 0, 9).collect() == []
