"""Batched byte-level BPE that encodes each distinct chunk once with the tokenizers library.

A chunk is the text between two guaranteed pre-tokenizer boundaries. No token spans such a boundary,
so a text's token ids are the concatenation of its chunks' ids. Most chunks are words that the
worker has already seen.
"""

import codecs
import json
import os
import string
from collections.abc import Callable
from itertools import chain, pairwise
from operator import attrgetter
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from logwake.llm.batches import buffers, distinct_hashes, from_buffers

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENIZER_BYTES = 256 << 20
# Maximum bytes of chunk text cached per worker. The first chunks seen tend to be the frequent ones.
MEMO_BYTES = 3 << 20
# A run of Latin or Cyrillic letters is always one pre-token. A leading newline is a separate one.
PLAIN_WORD_PATTERN = "^[ \n]?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+$"
# BPE merging is fastest at about this many words per call. The separator never occurs in UTF-8.
WORDS_PER_CALL = 16
SEPARATOR = 0xFF

OTHER, BLANK, LETTER, PUNCTUATION = range(4)

Kept = TypeVar("Kept")


def broadcast_tokenizer(spark: SparkSession, tokenizer_file: str | None) -> Broadcast:
    """Validate a tokenizer JSON file and broadcast its contents to the executors.

    Defaults to ``DEFAULT_TOKENIZER`` in the directory given by ``TOKENIZER_DIR``.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    if path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    definition = path.read_text(encoding="utf-8")
    if not _is_plain_byte_bpe(json.loads(definition)):
        raise ValueError(
            f"{path} is not a byte-level BPE tokenizer that leaves its text unchanged"
        )
    return spark.sparkContext.broadcast(definition)


def cache_per_worker(
    spark: SparkSession, build: Callable[[], Kept]
) -> Callable[[], Kept]:
    """Return a getter that calls ``build`` lazily and caches the result per Python worker."""
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Kept:
        if not cache.value:
            cache.value.append(build())
        return cache.value[0]

    return get_or_create


def _is_plain_byte_bpe(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            len(token) > 1 and chr(SEPARATOR) in token for token in model["vocab"]
        )
        and all(byte in model["vocab"] for byte in pre_tokenizers.ByteLevel.alphabet())
        and all(
            token["content"].split() == [token["content"]]
            and not token["content"].isalpha()
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in definition.get("added_tokens", [])
        )
    )


def _byte_level_alphabet() -> str:
    """Return the byte-to-character table. Unprintable bytes map to code points from 256 up."""
    alphabet = set(pre_tokenizers.ByteLevel.alphabet())
    substitutes = map(chr, range(256, 512))
    return "".join(
        byte if byte in alphabet else next(substitutes) for byte in map(chr, range(256))
    )


class ChunkedTokenizer:
    """Tokenizer that splits text into chunks and encodes them without padding or truncation."""

    def __init__(self, definition: str) -> None:
        # Disable parallelism because Spark allocates a single core to this task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_str(definition)
        self.library.no_padding()
        self.library.no_truncation()
        # The library's cache outlives its tokenizer, so every job would leak one in the worker.
        self.library.model._resize_cache(0)
        added_tokens = self.library.get_added_tokens_decoder()
        self.special = {
            token.content: token_id for token_id, token in added_tokens.items()
        }

        char_classes = dict.fromkeys(string.whitespace, BLANK)
        char_classes |= dict.fromkeys(string.ascii_letters, LETTER)
        char_classes |= dict.fromkeys(
            set(string.punctuation) - set("".join(self.special)), PUNCTUATION
        )
        self._kinds = bytes(char_classes.get(chr(byte), OTHER) for byte in range(256))
        self._ends_wide_blank = np.zeros((256, 256), bool)
        for space_char in filter(str.isspace, map(chr, range(128, 1 << 16))):
            self._ends_wide_blank[tuple(space_char.encode()[-2:])] = True

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split ``texts`` and return the flattened chunks, in order, and per-text offsets."""
        data, offsets = buffers(texts)
        is_boundary = self._certain_cuts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return from_buffers(pa.string(), data, boundaries), np.searchsorted(
            boundaries, offsets
        )

    def encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each chunk. Plain words bypass the pre-tokenizer."""
        is_plain = np.asarray(pc.match_substring_regex(chunks, PLAIN_WORD_PATTERN))
        other_chunks = chunks.filter(~is_plain).to_pylist()
        encodings = self.library.encode_batch_fast(
            other_chunks, add_special_tokens=False
        )
        id_arrays = [
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32())),
            self._merged(chunks.filter(is_plain)),
        ]
        return pc.scatter(
            pa.concat_arrays(id_arrays), np.argsort(is_plain, kind="stable")
        )

    def _merged(self, words: pa.Array) -> pa.Array:
        """Apply BPE merges to batches of pre-tokens, separated by a byte that is never merged."""
        data, offsets = buffers(words)
        starts = offsets[:-1]
        ends = np.sort(np.append(offsets[1:], starts[data[starts] == ord("\n")] + 1))
        text, _ = codecs.charmap_decode(
            np.insert(data, ends, SEPARATOR), "strict", _byte_level_alphabet()
        )
        batch_offsets = [
            0,
            *(ends + np.arange(len(ends)))[::WORDS_PER_CALL].tolist(),
            len(text),
        ]
        batches = (text[start:end] for start, end in pairwise(batch_offsets))
        tokens = chain.from_iterable(map(self.library.model.tokenize, batches))
        ids = np.fromiter(map(attrgetter("id"), tokens), np.int32)
        is_separator = ids == self.library.token_to_id(chr(SEPARATOR))
        id_ends = np.flatnonzero(is_separator) - np.arange(len(ends))
        id_offsets = np.append(0, id_ends[np.searchsorted(ends, offsets[1:])])
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids[~is_separator])

    def _certain_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a boundary mask marking where whitespace begins or punctuation follows a letter."""
        byte_classes = np.frombuffer(data.tobytes().translate(self._kinds), np.uint8)
        prev_class = byte_classes[:-1]
        next_class = byte_classes[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (prev_class != BLANK) & (next_class == BLANK)
        is_boundary[1:-1] |= (prev_class == LETTER) & (next_class == PUNCTUATION)
        multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 128)) + 1
        is_boundary[multibyte_ends] = ~self._ends_wide_blank[
            data[multibyte_ends - 2], data[multibyte_ends - 1]
        ]
        return is_boundary


class ChunkCache:
    """Bounded cache that memoizes a function mapping each chunk to one value.

    Entries are stored in arrays sorted by hash. A dict would use several times as much memory.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array]) -> None:
        self._compute = compute
        self._hashes = np.empty(0, np.uint64)
        self._chunks = pa.array([], pa.string())
        self._values = compute(self._chunks)
        self._room = MEMO_BYTES

    def __call__(self, chunks: pa.Array) -> pa.Array:
        encoded = chunks.dictionary_encode()
        hashes = distinct_hashes(encoded.dictionary)
        indices = self._places(encoded.dictionary, hashes)
        is_miss = indices < 0
        misses = encoded.dictionary.filter(is_miss)
        indices[is_miss] = len(self._chunks) + np.arange(len(misses))
        values = pa.concat_arrays([self._values, self._compute(misses)])

        _, cumulative_bytes = buffers(misses)
        n_to_cache = np.searchsorted(cumulative_bytes, self._room, "right") - 1
        if n_to_cache:
            self._room -= cumulative_bytes[n_to_cache]
            hashes = np.append(self._hashes, hashes[is_miss][:n_to_cache])
            order = np.argsort(hashes, kind="stable")
            self._hashes, self._values = hashes[order], values.take(order)
            self._chunks = pa.concat_arrays([self._chunks, misses]).take(order)
        return values.take(indices).take(encoded.indices)

    def _places(self, chunks: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each chunk's cache index, or -1 on a miss. Hash lookups are verified by text."""
        indices = np.full(len(chunks), -1)
        if len(self._chunks):
            # Binary search is several times faster when the search keys are sorted.
            order = np.argsort(hashes)
            indices[order] = np.searchsorted(self._hashes[:-1], hashes[order])
            indices[np.asarray(pc.not_equal(self._chunks.take(indices), chunks))] = -1
        return indices
