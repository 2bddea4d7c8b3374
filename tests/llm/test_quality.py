"""Tests for ordinal regression parameter recovery and classifier accuracy on held-out documents."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, left, lit, pmod, xxhash64

from logwake.llm import ordinal, quality, queries
from logwake.llm.tables import read_documents, read_labels
from tests.llm import corpora
from tests.llm.corpora import sort_rows, documents, make_edge_case_rows, make_sentence


def make_ratings(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


def to_sparse(dense):
    return ordinal.SparseRows(*np.nonzero(dense), np.ones(dense.sum()), dense.shape)


def test_ordinal_fit_recovers_weights_and_thresholds_for_five_grades():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.5, 0.7, 0.0])
    thresholds = np.array([-1.0, 0.0, 0.6, 2.0])
    features = rng.random((20_000, 4)) < 0.4
    grades = 1 + np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    blocks = [to_sparse(rows) for rows in np.array_split(features, 3)]
    model = ordinal.fit_ordinal(blocks, grades, penalty=1.0)
    assert model.weights == pytest.approx(weights, abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)
    assert (
        model.probabilities(to_sparse(features)) @ model.grades
    ).mean() == pytest.approx(grades.mean(), abs=0.02)


def test_rejects_junk_and_toxic_and_keeps_clean_held_out_documents(spark, large_dir):
    docs = read_documents(spark, large_dir)
    ratings = quality.labels_to_grades(read_labels(spark, large_dir))
    # Split on the text prefix so duplicates don't leak between the training and held-out sets.
    is_held_out = pmod(xxhash64(left("text", lit(200))), 3) == 0
    model = quality.fit_quality_model(docs.filter(~is_held_out), ratings)
    scored_df = quality.with_quality(
        docs.filter(is_held_out).join(ratings, "doc_id"), model
    )
    means_df = scored_df.groupBy("grade").agg(
        avg(col("keep").cast("int")), avg("expected_grade")
    )
    _, keep_rates, expected_grades = zip(*sorted(means_df.collect()))
    assert (
        keep_rates[quality.JUNK] <= 0.05
        and keep_rates[quality.TOXIC] <= 0.1
        and keep_rates[quality.CLEAN] >= 0.99
    )
    assert expected_grades == pytest.approx((0, 1, 2), abs=0.2)


def test_handles_edge_case_rows_and_ratings(spark):
    examples = [
        (1000 + n, make_sentence(n, 30) + " spam spam" * (n % 2)) for n in range(60)
    ]
    ratings = [(doc_id, 2 * (1 - doc_id % 2)) for doc_id, _ in examples]
    ratings += [(1001, 2), (1000, None), (None, 0), (-3, 0), (100, 2), (999_999, 1)]
    docs = corpora.with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), *examples])
    )
    model = quality.fit_quality_model(docs, make_ratings(spark, ratings))
    assert model.grades.tolist() == [0, 2]
    scored_df = quality.with_quality(docs, model)
    rows = scored_df.collect()
    assert sort_rows(row[:2] for row in rows) == sort_rows(
        [*make_edge_case_rows(), *examples]
    )
    assert all(
        row.expected_grade == pytest.approx(2 * row.tail_probability) for row in rows
    )
    assert all(
        row.keep == (row.doc_id % 2 == 0) for row in rows if (row.doc_id or 0) >= 1000
    )
    corpora.assert_preserves_conflicting_columns(scored_df, replaced=("keep",))
    filtered_df = quality.drop_low_quality(docs, model)
    assert sort_rows(row[:2] for row in filtered_df.collect()) == sort_rows(
        row[:2] for row in rows if row.keep
    )
    corpora.assert_preserves_conflicting_columns(filtered_df)


def test_fit_peak_driver_memory_is_under_twice_model_size(spark):
    docs = documents(
        spark, [(n, make_sentence(n, 30) + " spam spam" * (n % 2)) for n in range(60)]
    )
    ratings = make_ratings(spark, [(n, 2 * (1 - n % 2)) for n in range(60)])
    # Warm up first so module imports are excluded from the measurement.
    expected = quality.fit_quality_model(docs, ratings)
    tracemalloc.start()
    try:
        model = quality.fit_quality_model(docs, ratings)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert model.weights.any() and np.array_equal(model.weights, expected.weights)
    assert peak_bytes < 2 * model.weights.nbytes


def test_handles_one_or_zero_training_examples(spark):
    docs = documents(spark, [(1, "a"), (2, "b")])
    ratings = make_ratings(spark, [(1, 2), (2, 2), (3, 0)])
    model = quality.fit_quality_model(docs, ratings, max_examples=1)
    assert sort_rows(quality.with_quality(docs, model).collect())[1] == (
        2,
        "b",
        2.0,
        1.0,
        True,
    )
    assert quality.fit_quality_model(docs, make_ratings(spark, [])) is None
    assert quality.fit_quality_model(documents(spark, []), ratings) is None
    assert sort_rows(quality.with_quality(docs, None).collect())[0] == (
        1,
        "a",
        None,
        None,
        True,
    )
    assert quality.with_quality(documents(spark, []), model).collect() == []


def test_query_grades_every_document(spark, sample_dir, sample_texts):
    rows = queries.quality_grades(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(sample_texts)
    assert 0.65 < np.mean([row.keep for row in rows]) < 0.85
