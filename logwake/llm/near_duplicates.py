"""Near-duplicate document detection using SimHash and a grid index of segment popcounts.

Each fingerprint maps to a point whose coordinates are the popcounts of its segments. Flipping a
bit moves the point by one, so Manhattan distance is a lower bound on Hamming distance. A range join
on the grid therefore has no false negatives. Candidates are verified by exact Hamming distance.

Only distinct fingerprints are searched, so a set of exact duplicates costs as much as one document.
"""

from functools import reduce
from operator import add

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    struct,
)

from logwake.llm.batches import small_batches
from logwake.llm.columns import WORD_PATTERN
from logwake.llm.lookups import (
    DOCUMENT_KEY,
    join_by_document_key,
    select_keyed_texts,
    unwrap_rows,
)
from logwake.llm.simhash import (
    BITS,
    join_near_neighbors,
    find_pivot_edges,
    segment_masks,
    simhash_by,
)
from logwake.primitives.components import connected_components
from logwake.primitives.joins import shuffled
from logwake.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Two random fingerprints share a cell with probability 2^-30 for 16 segments and 2^-45 for 32.
# The finer grid has twice the neighbouring cells, which pays off above roughly this count.
FINE_GRID_FINGERPRINTS = 1 << 28


def document_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each ``DOCUMENT_KEY`` with its row count (``times``) and SimHash ``fingerprint``.

    Features are shingles of ``shingle_words`` words, including repeats, with ASCII letters
    lowercased. A text with fewer words yields a single shingle.
    """
    lowercased = arrow_udf(_ascii_lower, "string")(make_valid_utf8("text"))
    words = regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("words")
    n_words = size("words")
    n_shingles = least(n_words, greatest(n_words - (shingle_words - 1), lit(1)))

    def shingle_at(start: Column) -> Column:
        return concat_ws(" ", *(get("words", start + n) for n in range(shingle_words)))

    texts = select_keyed_texts(docs).select(*DOCUMENT_KEY, words)
    return simhash_by(texts, DOCUMENT_KEY, n_shingles, shingle_at)


def _ascii_lower(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(texts)


def assign_grid_buckets(
    fingerprints: DataFrame, max_distance: int, segments: int
) -> DataFrame:
    """Replicate each ``fingerprint`` to nearby grid cells so near-duplicates share a ``bucket``.

    Two points within ``max_distance`` have a common cell at most half as far from either, so each
    point is assigned to all cells within that radius. The grid affects performance, not results.
    """
    if not 1 <= segments <= BITS // 2:
        raise ValueError(f"segments must be from 1 to {BITS // 2}")
    # A cell id is an integer with one digit per segment. An offset past the grid boundary carries
    # into the next digit, which can only add false positive candidates.
    base = -(-BITS // segments) + 1
    strides = [base**index for index in range(segments)]
    bits = col("fingerprint")
    popcounts = (bit_count(bits.bitwiseAND(mask)) for mask in segment_masks(segments))
    cell_id = reduce(
        add, (count.cast("long") * stride for count, stride in zip(popcounts, strides))
    )
    offsets = {0}
    for _ in range((max_distance + 1) // 2):
        offsets |= {
            offset + sign * stride
            for offset in offsets
            for stride in strides
            for sign in (-1, 1)
        }

    cells = expr(
        f"array({', '.join(f'home + {offset}L' for offset in sorted(offsets))})"
    )
    points = fingerprints.select("fingerprint", cell_id.alias("home"))
    return points.select("fingerprint", explode(cells).alias("bucket"))


def fingerprint_components(buckets: DataFrame, max_distance: int) -> DataFrame:
    """Return the connected ``component`` of each ``fingerprint`` that has a near neighbour.

    The first pass uses a few pivot edges per fingerprint. The second adds all edges between the
    resulting components.
    """
    matched = materialize(join_near_neighbors(buckets, max_distance, "left_semi"))
    edges = find_pivot_edges(matched, max_distance).toDF("source", "target")
    grouped = connected_components(
        matched.withColumn("node", col("fingerprint")), edges
    )
    grouped = materialize(
        grouped.selectExpr("bucket", "fingerprint", "component AS node")
    )
    cross_group_pairs = join_near_neighbors(grouped, max_distance).filter(
        "node < other_node"
    )
    edges = cross_group_pairs.selectExpr(
        "node AS source", "other_node AS target"
    ).distinct()
    return connected_components(grouped.drop("bucket").distinct(), edges).drop("node")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``document_fingerprints`` with a ``component_id`` and per-component ``is_first`` flag.

    The component id is the minimum ``doc_id`` reachable through fingerprints within
    ``max_distance`` bits of each other. Texts without words have fingerprint 0 and are matched like
    any other. Duplicate rows count as one document. Rows with a null id are dropped.
    """
    with small_batches(docs.sparkSession):
        members = materialize(document_fingerprints(docs, shingle_words))
    distinct = materialize(
        members.groupBy("fingerprint").agg(F.min(struct(*DOCUMENT_KEY)).alias("first"))
    )
    segments = 32 if distinct.count() > FINE_GRID_FINGERPRINTS else 16
    components = fingerprint_components(
        assign_grid_buckets(distinct, max_distance, segments), max_distance
    )
    nodes = distinct.join(shuffled(components), "fingerprint", "left")
    nodes = materialize(
        nodes.withColumn("component", coalesce("component", "fingerprint"))
    )
    canonical = materialize(
        nodes.groupBy("component").agg(F.min("first").alias("first"))
    )
    labels = nodes.drop("first").join(shuffled(canonical), "component")
    return members.join(shuffled(labels), "fingerprint").select(
        *DOCUMENT_KEY,
        "times",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (struct(*DOCUMENT_KEY) == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each near-duplicate group to a single row with the minimum ``doc_id``.

    Rows with a null id pass through unchanged.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_keys = groups.filter("NOT is_first OR times > 1").select(
        *DOCUMENT_KEY, "is_first"
    )
    duplicate_keys = materialize(duplicate_keys)
    flagged = join_by_document_key(docs, duplicate_keys)
    deduped = flagged.filter("is_first IS NULL")
    if not duplicate_keys.filter("is_first").isEmpty():
        deduped = deduped.unionByName(
            flagged.filter("is_first").dropDuplicates(DOCUMENT_KEY)
        )
    return unwrap_rows(deduped)
