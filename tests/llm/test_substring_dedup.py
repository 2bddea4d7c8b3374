"""Tests for compacted-path substring deduplication against a brute-force n-gram scan."""

import random

import duckdb
import pytest

from logwake.llm import lookups, queries, substring_dedup
from logwake.sources.tables import table_path
from tests.llm import corpora
from tests.llm.corpora import (
    sort_rows,
    documents,
    replace_random_words,
    make_edge_case_rows,
    make_words,
    make_sentence,
    split_words,
)


def brute_force_dedup(rows, width):
    def extract_ngrams(text):
        words = split_words(text)
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    first_doc_by_ngram = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for ngram in extract_ngrams(text):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        removed_positions = {
            pos
            for start, ngram in enumerate(extract_ngrams(text))
            if doc_id is not None and first_doc_by_ngram[ngram] < doc_id
            for pos in range(start, start + width)
        }
        kept_words = [
            word
            for pos, word in enumerate(split_words(text))
            if pos not in removed_positions
        ]
        yield doc_id, kept_words, len(kept_words) + len(removed_positions), len(
            removed_positions
        )


def assert_matches_brute_force(spark, rows, width):
    result = substring_dedup.remove_repeated_spans(
        documents(spark, rows), width
    ).collect()
    actual = [
        (row.doc_id, split_words(row.text), row.n_words, row.n_removed)
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows, width))


@pytest.mark.parametrize(
    ("letters", "width"), [("abcdefghijklmnopqrst", 2), ("abc", 6), ("ab", 13)]
)
def test_handles_graphs_with_branches_and_cycles(spark, letters, width):
    rng = random.Random(width)
    rows = [
        (n, " ".join(rng.choices(letters, k=rng.randint(0, 60)))) for n in range(150)
    ]
    assert_matches_brute_force(spark, rows, width)


def test_edge_cases_and_frequent_passage_with_broadcast_disabled(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    passage = make_words("hot", 60)
    rows = make_edge_case_rows() + [
        (200 + n, text) for n, (_, text) in enumerate(make_edge_case_rows())
    ]
    rows += [
        (
            1000 + n,
            " ".join(make_words(n, n % 20) + replace_random_words(passage, n, n % 3)),
        )
        for n in range(200)
    ]
    rows += [(2000 + n, " ".join(passage[5 : 5 + n])) for n in (11, 12, 13, 14)]
    assert_matches_brute_force(spark, [*rows, (None, " ".join(passage))], 13)


def test_shared_passage_compacts_to_one_path_and_one_span(spark):
    passage = make_sentence("shared", 500)
    docs = documents(
        spark,
        [
            (7, f"Before\nit: {passage} after"),
            (9, f" Other  start {passage}\nThe end\n"),
        ],
    )
    assert sorted(
        row.n_words for row in substring_dedup.build_compacted_paths(docs).collect()
    )[-2:] == [500, 500]
    spans_df = substring_dedup.find_repeated_spans(docs).drop("version")
    assert sort_rows(spans_df.collect()) == [(9, 2, 502, 7)]
    result = substring_dedup.remove_repeated_spans(
        corpora.with_conflicting_columns(docs)
    )
    assert result.filter("doc_id = 9").first().text == " Other  start The end\n"
    corpora.assert_preserves_conflicting_columns(result)


def test_query_matches_duckdb_reference(spark, sample_dir):
    conn = duckdb.connect()
    conn.read_parquet(table_path(sample_dir, "documents")).create_view("documents")
    expected = conn.sql(queries.REPEATED_SPAN_REPORT_SQL).fetchall()
    assert sort_rows(
        queries.repeated_span_report(spark, sample_dir).collect()
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], 13)
