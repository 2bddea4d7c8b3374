"""Token counting with a fast path for single-token strings.

Before the job starts, the BPE merges are applied to each vocabulary string to find those that
encode as one token. A pre-token in that set counts as 1, and only the rest go through BPE.
"""

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Tokenizer

from logwake.llm.batches import lengths_to_offsets, text_slices
from logwake.llm.bpe import ChunkedTokenizer, ChunkCache, broadcast_tokenizer
from logwake.llm.columns import text_or_empty


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that encode as exactly one token on their own.

    Being in the vocabulary is not enough: a higher-priority merge can prevent a longer entry from
    being formed.
    """
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    return frozenset(token for token in vocabulary if len(model.tokenize(token)) == 1)


def with_token_counts(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the number of tokens the tokenizers library produces for the full ``text``.

    No BOS or EOS token is added, and a special token inside a text counts as one. A null or empty
    text has 0 tokens. Each row is counted independently of its id. No shuffle is required.
    """
    tokenizer_json = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    single_tokens = docs.sparkSession.sparkContext.broadcast(
        find_single_token_strings(Tokenizer.from_str(tokenizer_json.value))
    )

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = ChunkedTokenizer(tokenizer_json.value)
        cached_count = ChunkCache(
            partial(_count_chunk_tokens, tokenizer, single_tokens.value)
        )
        for texts in batches:
            for row_slice in text_slices(texts):
                chunks, chunk_offsets = tokenizer.chunks(texts[row_slice])
                token_offsets = lengths_to_offsets(cached_count(chunks).to_numpy())[
                    chunk_offsets
                ]
                yield pa.array(token_offsets[1:] - token_offsets[:-1])

    return docs.withColumn("n_tokens", count_tokens(make_valid_utf8(text_or_empty())))


def _count_chunk_tokens(
    tokenizer: ChunkedTokenizer, whole: frozenset[str], chunks: pa.Array
) -> pa.Array:
    pre_tokenize = tokenizer.library.pre_tokenizer.pre_tokenize_str
    apply_bpe = tokenizer.library.model.tokenize
    special_tokens = sorted(tokenizer.special, key=len, reverse=True)
    special_pattern = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
    counts = []
    for chunk in chunks.to_pylist():
        segments = special_pattern.split(chunk)
        count = len(segments) - 1
        for segment in segments:
            for pre_token, _ in pre_tokenize(segment):
                count += 1 if pre_token in whole else len(apply_bpe(pre_token))
        counts.append(count)
    return pa.array(counts, pa.int64())
