"""Tests that each pipeline stage consumes the previous output and its changes reach the final result."""

import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from logwake.llm import batches, near_duplicates, quality
from logwake.sources.scratch import materialize
from logwake.sources.tables import table_path
from tests.llm import corpora
from tests.llm.corpora import documents, make_edge_case_rows, make_words, make_sentence
from tests.writes import parquet_writes

BENCHMARK_ITEM = make_sentence("item", 20)
STORY_WORDS = make_words("story", 200)
RATED_DOCS = [
    (1000 + n, make_sentence(n, 30) + " SPAM!!" * 30 * (n % 4 == 0)) for n in range(80)
]
INJECTED_DOCS = [
    (2000, make_sentence("junk", 30) + " SPAM!!" * 30),
    (2001, f"Cookie notice\n{make_sentence('first', 40)}"),
    (2002, f"{make_sentence('second', 40)}\nCOOKIE notice"),
    (2003, "Cookie notice"),
    (2004, " ".join(STORY_WORDS)),
    (2005, f"{' '.join(STORY_WORDS[:100])}\n{' '.join(STORY_WORDS[100:])}"),
    (
        2006,
        f"{make_sentence('before', 25)} {BENCHMARK_ITEM} {make_sentence('after', 25)}",
    ),
]


def write_corpus(spark, data_dir, rows):
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    labels = [(doc_id, int(doc_id % 4 > 0), 0) for doc_id, _ in RATED_DOCS] + [
        (2001, None, None)
    ]
    tables = {
        "documents": docs.selectExpr(
            "*", "bigint(length(text)) n_chars", "'mine' n_lines_removed"
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM), (2, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(data_dir, name))
    return tables["documents"]


def test_injected_docs_are_dropped_by_expected_stage(spark, tmp_path, encode):
    docs = write_corpus(
        spark, tmp_path, [*make_edge_case_rows(), *RATED_DOCS, *INJECTED_DOCS]
    )
    expected_dtypes = docs.dtypes
    remaining_ids = set(dict(INJECTED_DOCS))
    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == expected_dtypes
        corpora.assert_preserves_conflicting_columns(docs)
        dropped_by_stage.append(remaining_ids - {row.doc_id for row in docs.collect()})
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage == [{2000}, {2003}, {2005}, {2006}]
    assert docs.filter(
        "NOT n_chars <=> length(text) OR n_lines_removed != 'mine'"
    ).isEmpty()
    assert docs.filter("doc_id = 100").count() == 1
    pieces = (
        corpus_pipeline.pack(spark, docs, str(tmp_path))
        .filter("doc_id = 2002")
        .orderBy("start")
    )
    token_ids = np.frombuffer(
        b"".join(row.token_ids for row in pieces.collect()), "<u4"
    )
    assert token_ids.tolist() == [*encode(make_sentence("second", 40)), 1]


def test_line_dedup_does_not_materialize_all_pairs_sharing_a_passage(spark, tmp_path):
    # Synthetic lines that share a passage but fall below the near-duplicate threshold.
    rows = [
        (
            n,
            f"{make_sentence(f'before {n}', 10)} {make_sentence('quote', 60)} {make_sentence(f'after {n}', 10)}",
        )
        for n in range(300)
    ]
    with parquet_writes() as writes:
        deduped_df = corpus_pipeline.deduplicate_lines(
            spark, documents(spark, rows), str(tmp_path)
        )
    assert corpora.sort_rows(deduped_df.collect()) == corpora.sort_rows(rows)
    assert max(spark.read.parquet(path).count() for path in writes) < 20 * len(rows)


@pytest.mark.parametrize("name", ["quality_classifier", "simhash_near_dedup"])
def test_stage_limits_arrow_batch_size(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(batches, "SLICE_BYTES", 5000)
    original_slices = batches.text_slices
    original_lower = near_duplicates._ascii_lower

    def check_batch_size(texts):
        if texts.nbytes > 10_000:
            raise MemoryError(f"{texts.nbytes} bytes in one batch")
        return texts

    def checked_lower(texts: pa.Array) -> pa.Array:
        return original_lower(check_batch_size(texts))

    monkeypatch.setattr(
        quality,
        "text_slices",
        lambda texts, share: original_slices(check_batch_size(texts), share),
    )
    monkeypatch.setattr(near_duplicates, "_ascii_lower", checked_lower)
    docs = materialize(write_corpus(spark, tmp_path, RATED_DOCS).coalesce(1))
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    # The 20 spam documents are both low quality and near duplicates of one another.
    assert len(filtered_df.collect()) == (60 if name == "quality_classifier" else 61)


@pytest.mark.parametrize(("rows", "n_packed"), [([], 0), (RATED_DOCS, 60)])
def test_pipeline_end_to_end(spark, tmp_path, monkeypatch, rows, n_packed):
    write_corpus(spark, tmp_path, rows)
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", str(tmp_path), f"{tmp_path}/output"]
    )
    corpus_pipeline.main()
    pieces = spark.read.parquet(f"{tmp_path}/output").selectExpr("inline(boundaries)")
    assert pieces.filter("start = 0").count() == n_packed


def test_completed_stages_clean_up_shuffle_files(spark, tmp_path, monkeypatch):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    write_corpus(spark, tmp_path, RATED_DOCS)
    stage = ("shuffle", lambda spark, docs, data_dir: docs.repartition("doc_id"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage, stage])
    initial_files = list_shuffle_files()
    corpus_pipeline.run(spark, str(tmp_path))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= initial_files
