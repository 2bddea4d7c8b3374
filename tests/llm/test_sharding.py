"""Tests that shards match the reference jump consistent hash and slots are contiguous."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from logwake.llm import queries, sharding
from tests.llm import corpora
from tests.llm.corpora import sort_rows, documents, make_edge_case_rows, signed


def jump_hash(key, n_shards):
    shard = next_shard = 0
    while next_shard < n_shards:
        key = (key * sharding.MULTIPLIER + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    ]
    assert sort_rows((row.shard, row.slot) for row in rows) == sort_rows(expected)


def test_jump_hash_expression_matches_64_bit_reference(spark):
    rng = random.Random(0)
    shard_counts = (1, 2, 8, 9, 1000, 2**31 - 1)
    keys = [
        0,
        1,
        2**32 - 1,
        2**63 - 1,
        2**63,
        2**64 - 1,
        *(rng.getrandbits(64) for _ in range(2000)),
    ]
    seeds_df = spark.createDataFrame([(signed(key),) for key in keys], "seed long")
    result = seeds_df.select(
        *(sharding.jump_hash(col("seed"), n).alias(str(n)) for n in shard_counts)
    )
    assert result.collect() == [
        tuple(jump_hash(key, n) for n in shard_counts) for key in keys
    ]


def test_adding_a_shard_moves_keys_evenly_and_only_to_new_shard(spark):
    shards_df = spark.range(90_000).select(
        sharding.shard_for_key("id", 8), sharding.shard_for_key("id", 9)
    )
    transition_counts = {
        (old, new): n
        for old, new, n in shards_df.toDF("a", "b").groupBy("a", "b").count().collect()
    }
    expected = {(old, old): 10_000 for old in range(8)} | {
        (old, 8): 1250 for old in range(8)
    }
    assert transition_counts == pytest.approx(expected, rel=0.1)


def test_edge_case_slots_are_independent_of_partitioning(spark, configure):
    docs = corpora.with_conflicting_columns(
        documents(spark, make_edge_case_rows())
    ).selectExpr("*", "'x' AS slot")
    sharded_df = sharding.with_shards(docs, 3)
    rows = sharded_df.collect()
    assert_contiguous_slots(rows)
    assert sort_rows(row[:2] for row in rows) == sort_rows(make_edge_case_rows())
    corpora.assert_preserves_conflicting_columns(sharded_df)
    configure("spark.sql.shuffle.partitions", "1")
    single_partition_df = sharding.with_shards(
        documents(spark, make_edge_case_rows()[::-1], 1), 3
    ).drop("text")
    assert sort_rows(single_partition_df.collect()) == sort_rows(
        (row.doc_id, row.shard, row.slot) for row in rows
    )


def test_hot_key_maps_to_one_shard_across_multiple_tasks(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = spark.range(4000).selectExpr("id AS doc_id", "'crawl' AS source")
    rows = (
        sharding.with_shards(docs, 8, "source")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_contiguous_slots(rows)
    assert len({row.shard for row in rows}) == 1
    assert max(Counter(row.task for row in rows).values()) < 1000


def test_shard_assignment_on_sample_corpus_and_empty_input(
    spark, sample_dir, sample_texts
):
    rows = queries.shard_assignment(spark, sample_dir).collect()
    assert_contiguous_slots(rows)
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(text.encode()) + 1 for doc_id, text in sample_texts.items()
    }
    assert {row.shard for row in rows} == set(range(8))
    assert all(row.grown_shard in (row.shard, 8) for row in rows)
    assert sharding.with_shards(documents(spark, []), 8).collect() == []
