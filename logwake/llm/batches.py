"""Utilities for working with the Arrow batches that a task receives."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

# Intermediate arrays can be 50x the size of their text, so tasks process this much at a time.
SLICE_BYTES = 2 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Arrow batch size just below ``SLICE_BYTES`` to reduce memory usage."""
    previous_limit = spark.conf.get(BATCH_BYTES_CONFIG_KEY)
    spark.conf.set(BATCH_BYTES_CONFIG_KEY, SLICE_BYTES * 7 // 8)
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, previous_limit)


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of a string or binary array without nulls."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(kind: pa.DataType, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string or binary array. ``offsets`` are in elements of ``data``, not bytes."""
    offsets = (offsets * data.itemsize).astype(np.int32)
    arrow_buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(kind, len(offsets) - 1, arrow_buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def text_slices(texts: pa.Array, share: float = 1) -> Iterator[slice]:
    """Yield slices of ``texts`` of at most ``share * SLICE_BYTES`` bytes each.

    Texts are never split: one that exceeds the limit gets its own slice.
    """
    _, offsets = buffers(texts)
    start, max_bytes = 0, int(share * SLICE_BYTES)
    while start < len(texts):
        stop_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = max(stop_within_limit, start + 1)
        yield slice(start, stop)
        start = stop
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Reused workers would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` on ASCII whitespace and return the flattened words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(word_lists.values).to_numpy() > 0
    return (
        word_lists.values.filter(is_word),
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, deterministic across processes."""
    encoded = strings.dictionary_encode()
    return distinct_hashes(encoded.dictionary)[encoded.indices.to_numpy()]


def distinct_hashes(strings: pa.Array) -> np.ndarray:
    """Like ``hash_strings``, but for strings that are already distinct."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)
