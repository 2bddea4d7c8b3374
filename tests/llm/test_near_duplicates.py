"""Tests for SimHash fingerprints and near-duplicate groups against brute-force implementations."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import get, xxhash64

from logwake.llm import lookups, near_duplicates, queries, simhash
from logwake.sources.scratch import materialize
from tests.llm import corpora
from tests.llm.corpora import (
    sort_rows,
    documents,
    replace_random_words,
    make_edge_case_rows,
    make_words,
    signed,
)
from tests.writes import get_physical_plan


def fingerprint(text):
    words = corpora.split_words((text or "").encode().lower().decode())
    n_shingles = min(len(words), max(len(words) - 2, 1))
    return corpora.simhash([" ".join(words[i : i + 3]) for i in range(n_shingles)])


def brute_force_groups(rows):
    rows = sorted(
        (doc_id, fingerprint(text)) for doc_id, text in rows if doc_id is not None
    )
    roots = corpora.brute_force_components(
        len(rows), lambda a, b: (rows[a][1] ^ rows[b][1]).bit_count() <= 2
    )
    return [(doc_id, bits, rows[root][0]) for (doc_id, bits), root in zip(rows, roots)]


def test_simhash_is_exact_for_ties_and_long_feature_lists(spark):
    sizes = [0, 1, 2, 3, 126, 127, 128, 129, 32767, 32768]
    feature_lists = [make_words(size, size) for size in sizes] + [
        ["same"] * size for size in sizes
    ]
    features_df = spark.createDataFrame(
        list(enumerate(feature_lists)), "key int, features array<string>"
    )
    result = simhash.simhash_by(
        features_df, ["key"], F.size("features"), lambda i: get("features", i)
    )
    result = result.drop("times")
    assert sort_rows(result.collect()) == sort_rows(
        enumerate(signed(corpora.simhash(features)) for features in feature_lists)
    )


@pytest.mark.parametrize(
    ("distance", "segments"), [(1, 16), (2, 5), (2, 16), (2, 32), (4, 8)]
)
def test_grid_bucketing_finds_all_near_pairs(spark, distance, segments):
    rng = random.Random(1)
    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    bit_positions = [0, 1, 2, 3, 4, 17, 31, 32, 62, 63]
    fingerprints = {
        center ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, 3)))
        for center in centers
        for _ in range(25)
    }
    expected = [
        sorted(map(signed, pair))
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    ]
    fingerprints_df = spark.createDataFrame(
        [(signed(value),) for value in fingerprints], "fingerprint long"
    )
    buckets_df = near_duplicates.assign_grid_buckets(
        fingerprints_df, distance, segments
    )
    assert corpora.find_near_pairs(buckets_df, distance) == sort_rows(expected)


def test_tiling_a_skewed_bucket_preserves_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_FINGERPRINTS", 200)
    buckets_df = spark.range(1026).selectExpr(
        "id DIV 1024 AS bucket", "id AS fingerprint"
    )
    expected = [
        (a, a | 1 << bit) for a in range(1024) for bit in range(10) if not a >> bit & 1
    ]
    assert corpora.find_near_pairs(buckets_df, 1) == sort_rows(
        [*expected, (1024, 1025)]
    )
    components_df = (
        near_duplicates.fingerprint_components(buckets_df, 1)
        .groupBy("component")
        .count()
    )
    assert sorted(row["count"] for row in components_df.collect()) == [2, 1024]


def test_groups_edge_cases_and_transitive_near_duplicates(spark):
    rows, words = make_edge_case_rows(), make_words("drift", 1500)
    for step in range(40):
        words = replace_random_words(words, step)
        rows.append((1000 - step, " ".join(words)))
    rows += [(2000, "TWO   words"), (2001, "àéî àéî İstanbul ΟΔΟΣ straße k")]
    groups_df = near_duplicates.near_duplicate_groups(documents(spark, rows))
    expected = [
        (doc_id, signed(bits), component_id)
        for doc_id, bits, component_id in brute_force_groups(rows)
    ]
    actual = groups_df.select(
        "doc_id", "fingerprint", "component_id", "times"
    ).collect()
    assert sort_rows(row[:3] for row in actual for _ in range(row.times)) == sort_rows(
        expected
    )
    assert (
        len(
            {
                component_id
                for doc_id, _, component_id in expected
                if 900 < doc_id <= 1000
            }
        )
        < 20
    )


def test_query_matches_brute_force_on_sample_corpus(spark, sample_dir, sample_texts):
    expected = [
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in brute_force_groups(sample_texts.items())
    ]
    assert sort_rows(
        queries.near_duplicate_components(spark, sample_dir).collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize("broadcast_bytes", [0, lookups.MAX_BROADCAST_BYTES])
def test_keeps_one_row_per_group(spark, monkeypatch, configure, broadcast_bytes):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", broadcast_bytes)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    duplicates = [(doc_id, "the same old story") for doc_id in range(10, 300)]
    rows = [
        *duplicates,
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "twice"),
        (4, "alone"),
    ]
    deduped_df = near_duplicates.drop_near_duplicates(
        corpora.with_conflicting_columns(documents(spark, rows))
    )
    assert sort_rows(deduped_df.select("doc_id").collect()) == sort_rows(
        [(1,), (3,), (4,), (10,), (None,)]
    )
    corpora.assert_preserves_conflicting_columns(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates.drop_near_duplicates(documents(spark, [])).collect() == []


def test_grid_buckets_of_small_materialized_table_are_not_broadcast(spark):
    fingerprints_df = materialize(
        spark.range(1000).select(xxhash64("id").alias("fingerprint"))
    )
    buckets_df = near_duplicates.assign_grid_buckets(fingerprints_df, 2, 16)
    for join_type in ("left_semi", "inner"):
        assert "Broadcast" not in get_physical_plan(
            simhash.join_near_neighbors(buckets_df, 2, join_type)
        )
