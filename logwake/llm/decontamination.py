"""Detect benchmark contamination in documents using only built-in Spark functions.

1. Compute the SimHash of every sliding window of words in every document, for each window size
   that the benchmark items require.
2. Index the items' windows by pigeonhole block, so that probing with a document window's blocks
   finds every item fingerprint within the Hamming radius.
3. Each hit identifies a candidate passage for the whole item. Verify it using the weighted Jaccard
   similarity between the word shingles of the passage and the item.

Texts are compared by their ``normalized_words``, except that in scripts without spaces each
character is a word. Verbatim occurrences of an item are always found, however short it is.

An index of up to ``MAX_INDEX_BYTES`` is broadcast. A larger one is shuffle-joined with the corpus
fingerprints, and the words for each hit are fetched in a second scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    broadcast,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    first,
    floor,
    get,
    greatest,
    least,
    lit,
    lower,
    min_by,
    octet_length,
    regexp_extract_all,
    sequence,
    split,
    struct,
    transform,
    xxhash64,
)

from logwake.llm.columns import long_array, normalized_words, index_range, shingles
from logwake.llm.lookups import (
    DOCUMENT_KEY,
    broadcast_if_small,
    join_by_document_key,
    select_keyed_texts,
    unwrap_rows,
)
from logwake.llm.simhash import hamming_distance, pigeonhole_masks, simhash_by
from logwake.sources.scratch import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
MAX_DISTANCE = 4
# Shorter word sequences occur in unrelated texts by chance.
MIN_LINE_WORDS = 8
# Item lengths are rounded down to these sizes so that items of similar length share windows. Odd
# sizes avoid ties in the SimHash majority vote. Longer items are covered by multiple windows.
WINDOW_SIZES = (1, 3, 5, 7, 9, 11, 13, 17, 21, 27, 33, 41, 51, 63)
# More windows per item make an edited copy more likely to fall within the Hamming radius.
WINDOWS_PER_ITEM = 16
# The broadcast threshold is high because shuffling every window is far more expensive.
MAX_INDEX_BYTES = 512 << 20
INDEX_ROW_BYTES = 96
WORDS_PER_METHOD = 16
UNSPACED_SCRIPTS = ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar")


def with_item_lines(benchmark: DataFrame, min_words: int = MIN_LINE_WORDS) -> DataFrame:
    """Return the items plus each of their lines with at least ``min_words`` words, under the same id.

    Use this when documents may contain only some of an item's lines, such as after line removal.
    """
    lines = benchmark.select("item_id", explode(split("text", "\n")).alias("text"))
    long_lines = lines.filter(F.size(normalized_words(col("text"))) >= min_words)
    return benchmark.select("item_id", "text").union(long_lines)


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Add a ``contaminated`` flag, the matched item count ``n_items``, and the best match.

    The best match is an ``item_id`` and its ``similarity`` (null and 0 for a clean document), with
    ties broken by lowest id. Null and empty texts are clean, as are rows with a null id, which are
    not searched. Duplicate rows get the same result. ``match_options`` are passed to
    ``benchmark_matches``.
    """
    best_item_id = min_by("item_id", struct(-col("similarity"), "item_id"))
    matches = benchmark_matches(docs, benchmark, **match_options)
    match_summary = matches.groupBy(*DOCUMENT_KEY).agg(
        count_distinct(struct("item_id")).alias("n_items"),
        best_item_id.alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    return unwrap_rows(
        join_by_document_key(docs, materialize(match_summary), 80),
        contaminated=col("n_items").isNotNull(),
        n_items=coalesce("n_items", lit(0)),
        item_id=col("item_id"),
        similarity=coalesce("similarity", lit(0.0)),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Drop the rows that ``with_contamination`` would flag, without adding any columns."""
    match_counts = (
        benchmark_matches(docs, benchmark, **match_options)
        .groupBy(*DOCUMENT_KEY)
        .count()
    )
    return unwrap_rows(
        join_by_document_key(docs, materialize(match_counts)).filter(
            col("count").isNull()
        )
    )


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return matching (document, ``item_id``) pairs with ``similarity`` and word offset ``start``.

    If an item matches at several offsets, the most similar is returned, with ties broken by lowest
    offset. Shingles are counted with multiplicity, and one that occurs in n distinct items has
    weight 1/n, so a shared instruction alone does not produce a match. Items shorter than a shingle
    must occur in full, and items with no words never match.
    """
    tokenized = benchmark.select("item_id", _words(col("text")).alias("words"))
    tokenized = materialize(
        tokenized.filter(F.size("words") > 0).withColumn("item", xxhash64("words"))
    )
    items = tokenized.groupBy("item").agg(
        first("words").alias("words"), F.min("item_id").alias("id")
    )
    index = materialize(_build_window_index(items, shingle_words, min_similarity))
    candidates = _find_candidates(select_keyed_texts(docs), index, max_distance)
    scored = _score_candidates(candidates, items, shingle_words)
    scored = scored.filter(col("similarity") >= min_similarity)
    best_matches = scored.groupBy(*DOCUMENT_KEY, "item").agg(
        F.max("similarity").alias("similarity"),
        min_by("start", struct(-col("similarity"), "start")).alias("start"),
    )
    item_ids = broadcast_if_small(
        materialize(tokenized.select("item", "item_id").distinct())
    )
    start = greatest("start", lit(0)).alias("start")
    return best_matches.join(item_ids, "item").select(
        *DOCUMENT_KEY, "item_id", "similarity", start
    )


def _words(text: Column) -> Column:
    """Like ``normalized_words``, but treat each character in ``UNSPACED_SCRIPTS`` as a word."""
    word_chars = r"\p{L}\p{N}\p{M}"
    unspaced_chars = "".join(rf"\p{{Is{script}}}" for script in UNSPACED_SCRIPTS)
    word_pattern = f"[a-z[{word_chars}&&[^{unspaced_chars}]]]+|[{word_chars}]"
    return regexp_extract_all(lower(text), lit(word_pattern), 0)


def _build_window_index(
    items: DataFrame, shingle_words: int, min_similarity: float
) -> DataFrame:
    """Return the ``size``, ``offset`` and ``fingerprint`` of the windows covering each item."""
    n_words, size = F.size("words"), col("size")
    n_shingles = greatest(n_words - shingle_words + 1, lit(1))
    # A copy can lose this many words at its ends and still match, so shrink the window accordingly.
    slack = floor(n_shingles * (1 - min_similarity) / (1 + min_similarity))
    window_size = array_max(
        F.filter(lit(list(WINDOW_SIZES)), lambda s: s <= n_words - slack)
    )
    max_offset = n_words - size
    stride = least(size, (max_offset / WINDOWS_PER_ITEM).cast("int") + 1)
    offsets = array_union(sequence(lit(0), max_offset, stride), array(max_offset))
    sized_items = items.withColumns({"n_words": n_words, "size": window_size})
    windows = sized_items.withColumn("offset", explode(offsets))
    keys = ["item", "n_words", "size", "offset"]
    return simhash_by(windows, keys, size, lambda i: get("words", col("offset") + i))


def sliding_fingerprints(texts: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Add the ``size``, ``position`` and ``fingerprint`` of every sliding window over ``words``.

    Equivalent to ``simhash_by`` for odd ``sizes``, but needs no aggregation. The 64 vote counters
    are stored as bit planes, where plane i holds bit i of every counter, so a few bitwise operations
    add two words to all counters. Each size builds on the counters of the previous size.
    """

    def word_hash_sql(offset: int) -> str:
        return f"coalesce(get(hashes, position + {offset}), 0L)"

    df = texts.withColumn("hashes", transform("words", lambda word: xxhash64(word)))
    df = df.withColumn(
        "position", explode(index_range(F.size("hashes") - min(sizes) + 1))
    )
    passthrough_cols, planes = df.columns, [word_hash_sql(0)]
    for size in range(1, max(sizes) + 1, 2):
        if size > 1:
            planes = _add_to_bit_planes(
                planes, word_hash_sql(size - 2), word_hash_sql(size - 1)
            )[: size.bit_length()]
        df = df.selectExpr(
            *passthrough_cols, *(f"{sql} AS plane_{i}" for i, sql in enumerate(planes))
        )
        planes = [f"plane_{i}" for i in range(len(planes))]
        if size in sizes:
            df = df.selectExpr(
                "*", f"{_bits_above_threshold(planes, size // 2)} AS fingerprint_{size}"
            )
            passthrough_cols = [*passthrough_cols, f"fingerprint_{size}"]
        if size % WORDS_PER_METHOD == WORDS_PER_METHOD - 1:
            # The JVM does not JIT-compile very long methods; a generator makes codegen start a new one.
            df = df.selectExpr("inline(array(struct(*)))")
    windows_sql = ", ".join(
        f"struct({n} AS size, fingerprint_{n} AS fingerprint)" for n in sizes
    )
    df = df.selectExpr(*texts.columns, "position", f"inline(array({windows_sql}))")
    return df.filter("position + size <= size(words)")


def _add_to_bit_planes(planes: list[str], hash_a: str, hash_b: str) -> list[str]:
    """Build SQL that adds two hashes to the bit planes, using a full adder and then half adders."""
    lowest, *higher = planes
    sums = [f"({lowest} ^ ({hash_a} ^ {hash_b}))"]
    carry = f"(({hash_a} & {hash_b}) | ({lowest} & ({hash_a} ^ {hash_b})))"
    for plane in higher:
        sums.append(f"({plane} ^ {carry})")
        carry = f"({plane} & {carry})"
    return [*sums, carry]


def _bits_above_threshold(planes: list[str], threshold: int) -> str:
    """Build SQL for the bitmask of counters above ``threshold``, comparing from the lowest plane up."""
    mask_sql = "0L"
    for bit, plane in enumerate(planes):
        mask_sql = f"({plane} {'&' if threshold >> bit & 1 else '|'} {mask_sql})"
    return mask_sql


def _find_candidates(
    texts: DataFrame, index: DataFrame, max_distance: int
) -> DataFrame:
    """Return the ``item``, ``start`` and passage ``words`` of hits within ``max_distance``."""
    counts_by_size = dict(index.groupBy("size").count().collect())
    if not counts_by_size:
        texts = texts.filter("false")
        counts_by_size = {1: 1}
    masks = pigeonhole_masks(max_distance, max(counts_by_size.values()), bucket_load=1)

    def explode_blocks(windows: DataFrame) -> DataFrame:
        masked = windows.withColumn(
            "hidden", explode(long_array(~mask for mask in masks))
        )
        # Joins are fastest on a single, well-distributed integer key.
        block = expr("xxhash64(size, fingerprint | hidden)")
        return masked.withColumn("block", block).drop("hidden", "size")

    doc_words = texts.select(*DOCUMENT_KEY, _words(col("text")).alias("words"))
    probes = explode_blocks(sliding_fingerprints(doc_words, sorted(counts_by_size)))
    index_entries = explode_blocks(index).withColumnRenamed("fingerprint", "item_print")
    is_within_radius = hamming_distance("fingerprint", "item_print") <= max_distance
    candidate_key = [*DOCUMENT_KEY, "item", "start"]

    def filter_and_align(hits: DataFrame) -> DataFrame:
        return hits.filter(is_within_radius).withColumn(
            "start", col("position") - col("offset")
        )

    if sum(counts_by_size.values()) * len(masks) * INDEX_ROW_BYTES <= MAX_INDEX_BYTES:
        hits = filter_and_align(probes.join(broadcast(index_entries), "block"))
    else:
        # Force a sort-merge join so that Spark does not broadcast the index on a low size estimate.
        hits = filter_and_align(
            probes.drop("words").join(index_entries.hint("merge"), "block")
        )
        hits = materialize(hits.select(*candidate_key, "n_words").distinct())
        hits = doc_words.join(broadcast_if_small(hits, 80), DOCUMENT_KEY)
    clamped_start = greatest("start", lit(0))
    passage = F.slice(
        "words", clamped_start + 1, col("start") + col("n_words") - clamped_start
    )
    return hits.select(*candidate_key, passage.alias("words")).dropDuplicates(
        candidate_key
    )


def _score_candidates(
    candidates: DataFrame, items: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute the weighted Jaccard ``similarity`` between each candidate and its item."""
    shingle = explode(shingles(col("words"), shingle_words)).alias("shingle")
    occurrences = items.select("item", "id", shingle)
    counts = materialize(occurrences.groupBy(occurrences.columns).count())
    weights = counts.groupBy("shingle").agg(
        (1 / count_distinct(struct("id"))).alias("weight")
    )
    item_shingles = counts.join(materialize(weights), "shingle")
    item_shingles = materialize(
        item_shingles.selectExpr("item", "shingle", "count AS in_item", "weight")
    )
    totals = materialize(
        item_shingles.groupBy("item").agg(expr("sum(weight * in_item) AS total"))
    )

    candidate_key = [*DOCUMENT_KEY, "item", "start"]
    candidate_shingles = (
        candidates.select(*candidate_key, shingle)
        .groupBy(*candidate_key, "shingle")
        .count()
    )
    candidate_shingles = candidate_shingles.join(
        broadcast_if_small(item_shingles, 96 + 2 * octet_length("shingle")),
        ["item", "shingle"],
        "left",
    ).fillna({"weight": 1.0, "in_item": 0})
    weighted_sums = candidate_shingles.groupBy(*candidate_key).agg(
        expr("sum(weight * least(count, in_item)) AS shared"),
        expr("sum(weight * greatest(count - in_item, 0)) AS surplus"),
    )
    similarity = expr("round(shared / (total + surplus), 9) AS similarity")
    return weighted_sums.join(broadcast_if_small(totals), "item").select(
        *candidate_key, similarity
    )
