"""A quality classifier: ordinal regression from hashed text features to graded ratings.

There are two feature groups. Log-scaled frequencies of words and their stems capture content.
Relative frequencies of word shapes capture style, such as capitalization, heavy use of symbols, or
consecutive repeats of a word.
"""

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)

from logwake.llm.batches import (
    lengths_to_offsets,
    release_memory,
    small_batches,
    split_words,
    hash_strings,
    text_slices,
)
from logwake.llm.columns import text_or_empty
from logwake.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal

JUNK, TOXIC, CLEAN = range(3)

WORD_FEATURES = 1 << 20
SHAPE_FEATURES = 1 << 14
N_FEATURES = WORD_FEATURES + SHAPE_FEATURES
# Word prefixes act as language-independent stems that group inflected forms.
STEM_LENGTHS = (4, 5, 6, 7)
# Term frequencies are normalized to this many words, so long and short texts are comparable.
RATE_WORDS = 200
# Scales the square root of a shape's frequency to roughly the range of the log term frequencies.
SHAPE_SCALE = 8
# A word shape replaces each run of capitals with A, of other letters with a, and of digits with 0.
SHAPE_RULES = {r"\p{Lu}+": "A", r"[\p{Ll}\p{Lo}\p{M}]+": "a", r"\p{N}+": "0"}
MAX_EXAMPLES = 10_000
# Each word produces several features, so use smaller text slices than other operators do.
SLICE_SHARE = 0.25

_MODEL_SCHEMA = "grades array<double>, thresholds array<double>, columns array<long>, weights array<double>"


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map the ``quality`` and ``toxic`` flags to a ``grade``, or null if they are inconclusive."""
    toxicity_grade = when(col("toxic") == 0, CLEAN).when(col("toxic") == 1, TOXIC)
    grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, toxicity_grade)
    return labels.select("doc_id", grade.alias("grade"))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    sparsity: float = 0.02,
) -> OrdinalModel | None:
    """Train on the documents that have a numeric ``grade`` in ``ratings``; higher is better.

    The features of a deterministic random sample of at most ``max_examples`` documents are sent to
    one executor, and only the model is collected to the driver. The L1 penalty is ``sparsity``
    times the square root of the sample size. A document with several ratings gets the lowest, and
    null ids and grades are ignored. Returns None if there are no training examples.
    """
    labeled = (
        ratings.dropna(subset="grade")
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
    )
    labeled = labeled.join(docs.select("doc_id"), "doc_id", "semi")
    sample = labeled.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select("doc_id", _valid_utf8_text().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    texts = texts.groupBy("doc_id", "grade").agg(F.min("text").alias("text"))
    features_udf = arrow_udf(
        _extract_feature_lists, "struct<columns: array<int>, values: array<float>>"
    )
    examples = texts.select("doc_id", "grade", features_udf("text").alias("features"))
    examples = examples.repartition(1).sortWithinPartitions("doc_id")
    with small_batches(docs.sparkSession):
        model_rows = examples.mapInArrow(
            partial(_fit, sparsity=sparsity), _MODEL_SCHEMA
        ).collect()
    if not model_rows:
        return None
    grades, thresholds, columns, values = model_rows[0]
    weights = np.zeros(N_FEATURES)
    weights[columns] = values
    return OrdinalModel(np.array(grades), np.array(thresholds), weights)


def with_quality(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: float = CLEAN,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, the ``tail_probability`` of ``min_grade`` or better, and ``keep``.

    A null or empty text has no features and is scored by the thresholds alone. Every row is scored
    by its text, regardless of its id. Without a model the scores are null and every row is kept.
    """
    scores = quality_scores(docs.sparkSession, model, min_grade)
    return docs.withColumns(
        {
            "expected_grade": scores["expected_grade"],
            "tail_probability": scores["tail_probability"],
            "keep": _meets_threshold(scores, min_probability),
        }
    )


def drop_low_quality(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: float = CLEAN,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter to the rows that ``with_quality`` would keep, without adding any columns."""
    return docs.filter(
        _meets_threshold(
            quality_scores(docs.sparkSession, model, min_grade), min_probability
        )
    )


def quality_scores(
    spark: SparkSession, model: OrdinalModel | None, min_grade: float
) -> Column:
    """Return a struct column with the ``expected_grade`` and ``tail_probability`` of ``text``."""
    schema = "struct<expected_grade: double, tail_probability: double>"
    if model is None:
        return lit(None).cast(schema)
    # Safe to broadcast: the model has N_FEATURES weights regardless of corpus size.
    broadcast_params = spark.sparkContext.broadcast(vars(model))

    @arrow_udf(schema)
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = OrdinalModel(**broadcast_params.value)
        for texts in batches:
            for row_slice in text_slices(texts, SLICE_SHARE):
                probs = local_model.probabilities(
                    extract_text_features(texts[row_slice])
                )
                columns = [
                    probs @ local_model.grades,
                    probs @ (local_model.grades >= min_grade),
                ]
                yield pa.StructArray.from_arrays(
                    columns, ["expected_grade", "tail_probability"]
                )

    return score_texts(_valid_utf8_text())


def extract_text_features(texts: pa.Array) -> SparseRows:
    """Return the hashed word and shape features of each text, ordered by row."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy()
    shapes = encoded.dictionary
    normalized = pc.utf8_lower(pc.ascii_trim(encoded.dictionary, string.punctuation))
    for pattern, replacement in SHAPE_RULES.items():
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)

    n_words = np.diff(offsets)
    row_ids = np.repeat(np.arange(len(texts)), n_words)
    # A word that repeats the previous word maps to a special shape feature.
    is_repeat = np.zeros(len(codes), bool)
    is_repeat[1:] = (codes[1:] == codes[:-1]) & (row_ids[1:] == row_ids[:-1])
    row_starts = row_ids * N_FEATURES
    flat_indices = [
        row_starts
        + WORD_FEATURES
        + _hash_features(shapes, SHAPE_FEATURES)[codes] * ~is_repeat,
        row_starts + _hash_features(normalized, WORD_FEATURES)[codes],
    ]
    lengths = pc.utf8_length(normalized).to_numpy()[codes]
    for length in STEM_LENGTHS:
        stems = _hash_features(
            pc.utf8_slice_codeunits(normalized, 0, length), WORD_FEATURES
        )
        flat_indices.append((row_starts + stems[codes])[lengths > length])
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(flat_indices, N_FEATURES)
    freqs = (counts / n_words[rows]).astype(np.float32)
    is_word = columns < WORD_FEATURES
    values = np.where(
        is_word, np.log1p(RATE_WORDS * freqs), SHAPE_SCALE * np.sqrt(freqs)
    )
    return SparseRows(rows, columns.astype(np.int32), values, (len(texts), N_FEATURES))


def _hash_features(strings: pa.Array, n_features: int) -> np.ndarray:
    return (hash_strings(strings) % n_features).astype(np.int64)


def _extract_feature_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        for row_slice in text_slices(texts, SLICE_SHARE):
            features = extract_text_features(texts[row_slice])
            offsets = lengths_to_offsets(
                np.bincount(features.rows, minlength=features.shape[0])
            )
            list_arrays = [
                pa.ListArray.from_arrays(offsets.astype(np.int32), entries)
                for entries in (features.columns, features.values)
            ]
            yield pa.StructArray.from_arrays(list_arrays, ["columns", "values"])


def _to_sparse_rows(features: pa.Array) -> SparseRows:
    columns, values = features.flatten()
    rows = pc.list_parent_indices(columns).cast(pa.int32())
    coo_arrays = (rows, columns.flatten(), values.flatten())
    return SparseRows(
        *(array.to_numpy() for array in coo_arrays), (len(features), N_FEATURES)
    )


def _fit(
    examples: Iterator[pa.RecordBatch], sparsity: float
) -> Iterator[pa.RecordBatch]:
    """Fit a model on all ``examples``, if any, and yield it as one row, omitting zero weights."""
    feature_blocks, grades = [], []
    for batch in examples:
        feature_blocks.append(_to_sparse_rows(batch["features"]))
        grades += batch["grade"].to_pylist()
    if not grades:
        return
    model = fit_ordinal(
        feature_blocks, np.array(grades, float), sparsity * len(grades) ** 0.5
    )
    feature_blocks.clear()
    release_memory()
    columns = np.flatnonzero(model.weights)
    fields = (model.grades, model.thresholds, columns, model.weights[columns])
    list_arrays = [pa.ListArray.from_arrays([0, len(field)], field) for field in fields]
    yield pa.record_batch(list_arrays, ["grades", "thresholds", "columns", "weights"])


def _valid_utf8_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _meets_threshold(scores: Column, min_probability: float) -> Column:
    return coalesce(scores["tail_probability"] >= min_probability, lit(True))
