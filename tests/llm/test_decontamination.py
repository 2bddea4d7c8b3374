"""Test that decontamination detects injected benchmark items and preserves clean documents."""

from collections import Counter

import pytest

from logwake.llm import decontamination, lookups, queries
from logwake.llm.tables import read_benchmark
from tests.llm import corpora
from tests.llm.corpora import (
    sort_rows,
    documents,
    replace_random_words,
    make_edge_case_rows,
    plain_words,
    make_words,
    make_sentence,
    signed,
)


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def similarity(left, right):
    left, right = (
        Counter(zip(*(words[offset:] for offset in range(5))))
        for words in (left, right)
    )
    return (left & right).total() / (left | right).total()


def test_sliding_fingerprints_match_simhash_of_each_window(spark):
    words = make_words("slide", 50) + ["same"] * 40
    sizes = decontamination.WINDOW_SIZES
    texts = spark.createDataFrame([(words,), ([],)], "words array<string>")
    windows = decontamination.sliding_fingerprints(texts, sizes).drop("words")
    assert sort_rows(windows.collect()) == sort_rows(
        (offset, size, signed(corpora.simhash(words[offset : offset + size])))
        for size in sizes
        for offset in range(len(words) - size + 1)
    )


@pytest.mark.parametrize("broadcast_bytes", [12_000, lookups.MAX_BROADCAST_BYTES])
def test_finds_verbatim_items_at_any_length_and_offset(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(decontamination, "MAX_INDEX_BYTES", broadcast_bytes)
    items = [(size, make_sentence(size, size)) for size in (5, 6, 14, 30, 64, 700)]
    rows, expected = make_edge_case_rows(), []
    for item_id, text in items:
        for n_before, n_after in [(0, 0), (0, 9), (7, 0), (301, 40)]:
            reformatted = text.upper().replace(" ", ",\n ")
            rows.append(
                (
                    1000 + len(rows),
                    f"{make_sentence('a', n_before)} {reformatted} {make_sentence('b', n_after)}",
                )
            )
            expected.append((rows[-1][0], item_id, 1.0, n_before))
    matches = decontamination.benchmark_matches(
        documents(spark, rows), make_benchmark(spark, items)
    )
    assert sort_rows(matches.drop("version").collect()) == sort_rows(expected)


def test_short_and_unsegmented_items_match_only_in_full(spark):
    # The questions and the documents that quote them are synthetic.
    items = [(size, make_sentence(size, size)) for size in (1, 2, 3, 4)]
    rows = [
        (size, f"{make_sentence('a', 3)} {text.upper()}, and so on")
        for size, text in items
    ]
    rows += [(10 + size, text) for size, text in items]
    rows += [(20 + size, text.replace(" ", " not ", 1)) for size, text in items[1:]]
    items += [(5, "哪一条河流最长？请说明理由"), (6, "แม่น้ำสายใดยาวที่สุด")]
    rows += [
        (5, "他问哪一条河流最长？请说明理由吧"),
        (6, "ถามแม่น้ำสายใดยาวที่สุดนะ"),
        (7, "一条河流"),
    ]
    matches = decontamination.benchmark_matches(
        documents(spark, rows), make_benchmark(spark, items)
    )
    assert sort_rows(matches.drop("version").collect()) == sort_rows(
        [(size, size, 1.0, 3) for size in (1, 2, 3, 4)]
        + [(10 + size, size, 1.0, 0) for size in (1, 2, 3, 4)]
        + [(5, 5, 1.0, 2), (6, 6, 1.0, 3)]
    )


def test_index_above_size_limit_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_INDEX_BYTES", 2000)
    plans = []
    original_materialize = decontamination.materialize

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    items = make_benchmark(spark, [(n, make_sentence(n, 8)) for n in range(5)])
    docs = documents(
        spark, [(1, f"So {make_sentence(3, 8)}"), (2, make_sentence("clean", 20))]
    )
    matches = materialize_spy(decontamination.benchmark_matches(docs, items))
    assert sort_rows(matches.drop("version").collect()) == [(1, 3, 1.0, 1)]
    assert not any("BroadcastHashJoin [block" in plan for plan in plans)
    assert any("SortMergeJoin [block" in plan for plan in plans)


def test_edited_items_match_with_exact_scores_and_high_recall(spark):
    items = {n: make_words(f"item {n}", 25 + n) for n in range(120)}
    edited_items = {
        n: replace_random_words(words, n, 1 + n % 2) for n, words in items.items()
    }
    rows = [
        (n, " ".join(make_words(n, 20) + edited + make_words(-n, 20)))
        for n, edited in edited_items.items()
    ]
    benchmark = make_benchmark(
        spark, [(n, " ".join(words)) for n, words in items.items()]
    )
    matches = decontamination.benchmark_matches(
        documents(spark, rows), benchmark
    ).collect()
    scores = {n: similarity(items[n], edited_items[n]) for n in items}
    assert all(row.doc_id == row.item_id for row in matches)
    assert all(
        0.8 <= row.similarity == pytest.approx(scores[row.doc_id]) for row in matches
    )
    assert len(matches) >= 0.9 * sum(score >= 0.8 for score in scores.values()) > 50


def test_shared_instruction_alone_does_not_match(spark):
    instruction = make_sentence("instruction", 60)
    items = make_benchmark(
        spark, [(n, f"{instruction} {make_sentence(n, 6)}") for n in range(20)]
    )
    rows = [
        (1, f"{instruction} {make_sentence('other', 6)}"),
        (2, f"{instruction} {make_sentence(7, 6)}"),
    ]
    matches = decontamination.benchmark_matches(documents(spark, rows), items)
    assert sort_rows(matches.select("doc_id", "item_id").collect()) == [(2, 7)]


def test_item_with_missing_line_matches_on_remaining_lines(spark):
    first = make_sentence("first", 9)
    middle = make_sentence("middle", 20)
    last = make_sentence("last", 7)
    items = decontamination.with_item_lines(
        make_benchmark(spark, [(1, f"{first}\n{middle}\n{last}")])
    )
    docs = documents(spark, [(1, f"So {first}\n{last} too"), (2, f"Only {last}")])
    assert [
        row.doc_id for row in decontamination.drop_contaminated(docs, items).collect()
    ] == [2]


def test_handles_edge_case_items_ties_and_conflicting_columns(spark):
    text = make_sentence("leak", 12)
    items = make_benchmark(
        spark, [(4, text), (3, text), (3, text), (5, None), (6, ""), (7, "one")]
    )
    rows = [(1, text), (1, text), (2, "one"), (3, None), (None, text)]
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    result = decontamination.with_contamination(docs, items)
    actual = result.select("doc_id", "contaminated", "n_items", "item_id", "similarity")
    assert sort_rows(actual.collect()) == sort_rows(
        [(1, True, 2, 3, 1.0)] * 2
        + [(2, True, 1, 7, 1.0)]
        + [(doc_id, False, 0, None, 0.0) for doc_id in (3, None)]
    )
    corpora.assert_preserves_conflicting_columns(result)
    clean_docs = decontamination.drop_contaminated(
        docs, make_benchmark(spark, [(None, text)])
    )
    assert clean_docs.columns == docs.columns
    assert sort_rows(clean_docs.select("doc_id").collect()) == sort_rows(
        [(2,), (3,), (None,)]
    )


def test_query_flags_exactly_the_documents_containing_an_item(
    spark, sample_dir, sample_texts
):
    def normalize(text):
        return f" {' '.join(plain_words(text))} "

    items = [normalize(row.text) for row in read_benchmark(spark, sample_dir).collect()]
    texts = {doc_id: normalize(text) for doc_id, text in sample_texts.items()}
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    result = queries.benchmark_contamination(spark, sample_dir)
    assert dict(result.select("doc_id", "contaminated").collect()) == expected
    assert any(expected.values())


def test_handles_empty_tables(spark):
    text = make_sentence("leak", 12)
    empty_benchmark_result = decontamination.drop_contaminated(
        documents(spark, [(1, text)]), make_benchmark(spark, [])
    )
    assert sort_rows(empty_benchmark_result.collect()) == [(1, text)]
    empty_docs_result = decontamination.with_contamination(
        documents(spark, []), make_benchmark(spark, [(1, text)])
    )
    assert empty_docs_result.collect() == []
