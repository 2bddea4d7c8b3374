"""Tests for line deduplication against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import array_join

from logwake.llm import columns, line_dedup, lookups, queries, simhash
from tests.llm import corpora
from tests.llm.corpora import (
    sort_rows,
    documents,
    replace_random_words,
    make_edge_case_rows,
    plain_words,
    make_words,
    signed,
)
from tests.writes import parquet_writes


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_word != right_word),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row[-1]


def brute_force_dedup(rows, percent=80):
    occurrences = [
        (doc_id, text, line_no, plain_words(line))
        for doc_id, text in sorted({row for row in rows if None not in row})
        for line_no, line in enumerate(text.split("\n"))
        if plain_words(line)
    ]

    def is_near_duplicate(a, b):
        left, right = occurrences[a][3], occurrences[b][3]
        max_edits = max(len(left), len(right)) * (100 - percent) // 100
        lower_bound = max(abs(len(left) - len(right)), len(set(left) - set(right)))
        return lower_bound <= max_edits and edit_distance(left, right) <= max_edits

    component_ids = corpora.brute_force_components(len(occurrences), is_near_duplicate)
    duplicates = {
        occurrence[:3]
        for i, occurrence in enumerate(occurrences)
        if component_ids[i] != i
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line_no, line in enumerate(lines)
            if (doc_id, text, line_no) not in duplicates
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines) - len(kept_lines)


def run_line_dedup(spark, rows):
    return sort_rows(
        line_dedup.remove_duplicate_lines(documents(spark, rows)).collect()
    )


def test_keeps_first_occurrence_ignoring_case_and_punctuation(spark):
    rows = [
        (2, "ACCEPT cookies!\r\nNews of the day\n\n---\nNews of the day\n---"),
        (1, "Hello\nAccept cookies"),
        (3, "hello."),
    ]
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    result = line_dedup.remove_duplicate_lines(docs)
    assert sort_rows(result.select("doc_id", "text", "n_lines_removed").collect()) == [
        (1, "Hello\nAccept cookies", 0),
        (2, "News of the day\n\n---\n---", 2),
        (3, "", 1),
    ]
    corpora.assert_preserves_conflicting_columns(result)


def test_edge_cases_chains_and_clusters_with_broadcast_disabled(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = make_edge_case_rows()
    words = make_words("drift", 70)
    for step in range(40):
        words = replace_random_words(words, step)
        cluster_line = " ".join(replace_random_words(make_words("crowd", 60), step))
        rows.append(
            (1000 - step, f"Footer\n{' '.join(words)}\n{cluster_line}\nown line {step}")
        )
    expected = list(brute_force_dedup(rows))
    assert run_line_dedup(spark, rows) == sort_rows(expected)
    assert sum(n_removed for _, _, n_removed in expected) > 70


def test_similarity_depends_on_word_order(spark, monkeypatch):
    """Three permutations of the same words form separate clusters, none fully matched by a single pivot."""
    monkeypatch.setattr(line_dedup, "CROWD_ONE_IN", 1)
    rows = []
    for cluster_id in range(3):
        words = random.Random(cluster_id).sample(make_words("shuffled", 20), 20)
        for step in range(8):
            words[2 * step : 2 * step + 2] = reversed(words[2 * step : 2 * step + 2])
            rows.append((100 * step + cluster_id, " ".join(words)))
    result = run_line_dedup(spark, rows)
    assert result == sort_rows(brute_force_dedup(rows))
    assert sorted(doc_id for doc_id, text, _ in result if text) == [0, 1, 2]


@pytest.mark.parametrize("percent, crowd_one_in", [(80, 16), (80, 1), (40, 16)])
def test_removes_all_near_duplicates_within_threshold(
    spark, monkeypatch, percent, crowd_one_in
):
    monkeypatch.setattr(line_dedup, "CROWD_ONE_IN", crowd_one_in)
    # Synthetic lines, plus variants with the maximum allowed number of edits or one more.
    rng, lines = random.Random(5), []
    for cluster_id, size in enumerate([*range(1, 31), 50, 75] * 3):
        lines.append(make_words(f"family {cluster_id}", size))
        for extra_edits in (0, 0, 1):
            variant = make_words(f"family {cluster_id}", size)
            for _ in range(size * (100 - percent) // 100 + extra_edits):
                pos, (n_deleted, n_inserted) = rng.randrange(len(variant)), rng.choice(
                    [(1, 1), (1, 0), (0, 1)]
                )
                variant[pos : pos + n_deleted] = make_words(rng.random(), n_inserted)
            lines.append(variant)
    rng.shuffle(lines)
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(lines)]
    result = line_dedup.remove_duplicate_lines(
        documents(spark, rows), min_similarity=percent / 100
    )
    expected = list(brute_force_dedup(rows, percent))
    assert sort_rows(result.collect()) == sort_rows(expected)
    assert sum(n_removed for _, _, n_removed in expected) >= len(rows) // 2


def test_lines_sharing_a_passage_are_searched_in_passes_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "WORDS_PER_PASS", 100)
    monkeypatch.setattr(line_dedup, "TILE_LINES", 16)
    # Synthetic lines. The shortest have no near duplicates, so only the full search finds matches.
    affix_lengths = [(0, 16), (0, 17), (0, 18)] + [
        (20 + n % 8, n // 8) for n in range(24)
    ]
    lines = []
    for n, (n_before, n_after) in enumerate(affix_lengths):
        words = (
            make_words(f"before {n}", n_before)
            + make_words("passage", 40)
            + make_words(f"after {n}", n_after)
        )
        lines += (
            [words, replace_random_words(words, n, len(words) // 5 + n % 2)]
            if n_before
            else [words]
        )
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(lines)]
    with parquet_writes() as plans:
        result = run_line_dedup(spark, rows)
    assert result == sort_rows(brute_force_dedup(rows))
    assert sum(n_removed for _, _, n_removed in result) == 12
    assert (
        sum("lag(n_words" in plan for plan in plans.values()) == line_dedup.MAX_PASSES
    )


def test_cluster_not_matching_shortest_lines_does_not_materialize_all_pairs(spark):
    # Synthetic lines. The two shortest start with a passage, and the near duplicates end with it.
    passage = make_words("passage", 50)
    lines = [passage + make_words(f"after {n}", 8 + n) for n in range(2)]
    lines += [make_words(f"before {n}", 10) + passage for n in range(300)]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(lines)]
    with parquet_writes() as writes:
        result = run_line_dedup(spark, rows)
    assert sorted(doc_id for doc_id, text, _ in result if text) == [0, 2]
    assert max(spark.read.parquet(path).count() for path in writes) < 20 * len(rows)


@pytest.fixture
def joins(monkeypatch):
    """Capture the joins used to compare lines during the test."""
    captured_joins = []
    original_join = line_dedup._mates

    def join_spy(*args):
        captured_joins.append(original_join(*args))
        return captured_joins[-1]

    monkeypatch.setattr(line_dedup, "_mates", join_spy)
    return captured_joins


def test_line_matching_a_cluster_is_not_joined_to_every_member(spark, joins):
    # Synthetic lines. The shortest connects the cluster, and the "late" lines match only the cluster.
    passage = make_words("passage", 40)
    extended_passage = passage + make_words("sequel", 8)
    lines = [passage, replace_random_words(passage, 1)]
    lines += [extended_passage + make_words(f"crowd {n}", 1) for n in range(200)]
    lines += [extended_passage + make_words(f"late {n}", 10) for n in range(50)]
    result = run_line_dedup(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(lines)]
    )
    assert [doc_id for doc_id, text, _ in result if text] == [0]
    assert 50 <= max(join.count() for join in joins) < len(lines)


def test_merges_groups_beyond_per_block_cluster_limit(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "CROWDS_PER_BLOCK", 2)
    monkeypatch.setattr(line_dedup, "TILE_LINES", 2)
    # Synthetic lines sharing one passage. Each matches its neighbors, except at one gap in the chain.
    passage = make_words("passage", 30)
    suffix_words = make_words("ribbon", 200)
    starts = [4 * step for step in range(40) if step != 25]
    rows = [
        (start, " ".join(passage + suffix_words[start : start + 20]))
        for start in starts
    ]
    result = run_line_dedup(spark, rows)
    assert result == sort_rows(brute_force_dedup(rows))
    assert sorted(doc_id for doc_id, text, _ in result if text) == [0, 104]


def test_first_occurrence_aggregation_includes_only_matched_lines(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    row_counts = []
    original_group_by = dataframe_cls.groupBy

    def group_by_spy(df, *keys):
        if {"group", "place"} <= set(df.columns):
            row_counts.append(df.count())
        return original_group_by(df, *keys)

    monkeypatch.setattr(dataframe_cls, "groupBy", group_by_spy)
    # Unrelated synthetic lines, plus two identical near duplicates of the first.
    lines = [make_words(f"own {n}", 10) for n in range(200)]
    lines += [replace_random_words(lines[0], 1)] * 2
    result = run_line_dedup(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(lines)]
    )
    assert sorted(doc_id for doc_id, _, n_removed in result if n_removed) == [200, 201]
    assert row_counts == [2]


def test_normalized_text_matches_normalized_words_across_unicode(spark):
    # Synthetic texts that put every character inside a word, between spaces and at both ends.
    code_points = [*range(0xD800), *range(0xE000, 0x20100), *range(0xE0000, 0xE0200)]
    texts = [
        "{0}a{0}b {0}  é{0}{0}".format(chr(cp)) for cp in code_points
    ] + corpora.EDGE_CASE_TEXTS
    docs = documents(spark, list(enumerate(texts)))
    joined_words = array_join(columns.normalized_words(docs.text), " ")
    assert (
        docs.filter(~columns.normalized_text(docs.text).eqNullSafe(joined_words)).take(
            3
        )
        == []
    )


def test_very_long_lines_are_compared_without_truncation(spark):
    huge = make_words("vast", 100_000)
    long = make_words("long", 3000)
    lines = [
        huge,
        replace_random_words(huge, 1, 5),
        long,
        long[200:] + long[:200],
        long[1000:] + long[:1000],
    ]
    result = run_line_dedup(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(lines)]
    )
    assert [n_removed for _, _, n_removed in result] == [0, 1, 0, 1, 0]


@pytest.mark.parametrize("bucket_load", [100, 1e-4, 1e-6])
def test_pigeonhole_masks_find_all_near_pairs_for_any_block_count(spark, bucket_load):
    rng = random.Random(2)
    fingerprints = {
        center ^ sum(1 << bit for bit in rng.sample(range(0, 64, 7), rng.randint(0, 3)))
        for center in (0, 2**64 - 1, rng.getrandbits(64))
        for _ in range(60)
    }
    expected = [
        sorted(map(signed, p))
        for p in combinations(fingerprints, 2)
        if (p[0] ^ p[1]).bit_count() <= 3
    ]
    masks = simhash.pigeonhole_masks(3, len(fingerprints), bucket_load)
    buckets = [
        (signed(value), signed(value) | ~mask)
        for value in fingerprints
        for mask in masks
    ]
    buckets_df = spark.createDataFrame(buckets, "fingerprint long, bucket long")
    assert corpora.find_near_pairs(buckets_df, 3) == sort_rows(expected)


def test_query_leaves_no_duplicate_lines_in_sample_corpus(
    spark, sample_dir, sample_texts
):
    result = queries.deduplicated_lines(spark, sample_dir).collect()
    input_lines = {
        tuple(plain_words(line))
        for text in sample_texts.values()
        for line in text.split("\n")
    }
    output_lines = [
        tuple(plain_words(line)) for row in result for line in row.text.split("\n")
    ]
    output_lines = [words for words in output_lines if words]
    assert len(result) == len(sample_texts)
    assert (
        0.95 * len(input_lines)
        < len(output_lines)
        == len(set(output_lines))
        < len(input_lines - {()})
    )


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(spark, []) == []
