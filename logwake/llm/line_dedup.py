"""Corpus-wide exact and fuzzy line deduplication, using only built-in Spark functions.

Lines are normalised with ``normalized_words``. Two lines share an edge if their word-level edit
similarity meets the threshold. Only the first occurrence in each connected component is kept.

The search has no false negatives. An edit changes at most three of a line's word trigrams, so under
a global n-gram ordering, similar lines must share an n-gram in their prefixes (the prefix filter of
Chaudhuri, Ganti and Kaushik, ICDE 2006). Lines that share a prefix n-gram form a block.

A frequently quoted passage produces a large block, whose pairs must never be materialized. A
block's shortest lines (its pivots) connect most of its near-duplicates, and a small random sample
connects most of the rest. The remaining lines are compared in a join that short-circuits at a
line's first match in a cluster. The search shuffles compact word codes, never the text itself.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_repeat,
    array_size,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    decode,
    desc,
    explode,
    expr,
    first,
    floor,
    get,
    greatest,
    lag,
    last,
    lead,
    least,
    levenshtein,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from logwake.llm.columns import (
    array_sum,
    let,
    normalized_text,
    normalized_words,
    index_range,
)
from logwake.llm.lookups import (
    DOCUMENT_KEY,
    broadcast_if_small,
    join_by_document_key,
    select_keyed_texts,
    unwrap_rows,
)
from logwake.llm.simhash import with_other_prefix
from logwake.primitives.components import connected_components
from logwake.primitives.joins import shuffled
from logwake.primitives.ranking import top_per_group
from logwake.session import shuffle_partitions
from logwake.sources.scratch import materialize, short_lived_shuffles

MIN_SIMILARITY = 0.8
WORD_BITS = 20
# The settings below affect performance only, never the results.
NGRAM_WORDS = 3
COMMON_NGRAMS = 100_000
CROWD_ONE_IN = 16
WORDS_PER_PASS = 5_000_000
MAX_PASSES = 3
PIVOTS_PER_BLOCK = 2
SAMPLES_PER_BLOCK = 8
LARGE_CLUSTER_LINES = 32
CROWDS_PER_BLOCK = 8
SKETCH_LANES = 8
TILE_LINES = 4096
CHUNK_WORDS = 500

_LINE_KEY = [*DOCUMENT_KEY, "number"]
# Padding code for positions beyond either end of a line. Exceeds any n-gram's sum of word codes.
_MARGIN = 1 << 28


def remove_duplicate_lines(
    docs: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add their count as ``n_lines_removed``.

    Lines not reported by ``find_duplicate_lines`` are preserved verbatim. Null text stays null, and
    text with every line removed becomes empty. Rows with a null id are unchanged, and duplicate
    rows get the same result.
    """
    duplicates = _group_by_document(find_duplicate_lines(docs, min_similarity))
    numbers = col("numbers")
    text = col("row")["text"]
    retained_lines = let(
        split(text, "\n"),
        lambda lines: transform(
            array_except(index_range(F.size(lines)), numbers),
            lambda number: lines[number],
        ),
    )
    return unwrap_rows(
        join_by_document_key(docs, duplicates, _estimate_row_bytes()),
        text=when(numbers.isNull(), text).otherwise(array_join(retained_lines, "\n")),
        n_lines_removed=coalesce(array_size(numbers), lit(0)).cast("long"),
    )


def find_duplicate_lines(
    docs: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return the ``DOCUMENT_KEY`` and zero-based ``number`` of each duplicate line.

    Every line but the first in its group is a duplicate, ordered by ``doc_id`` and then position in
    the document. Edit similarity is 1 - (word edit distance / word count of the longer line). Lines
    without a letter or digit are ignored.
    """
    edit_rate = 1 - min_similarity
    numbered = posexplode(split("text", "\n")).alias("number", "text")
    # The cheap regex check short-circuits normalisation for nearly all lines.
    has_words = col("text").rlike("[a-z]") | (F.size(normalized_words(col("text"))) > 0)
    occurrences = (
        select_keyed_texts(docs).select(*DOCUMENT_KEY, numbered).filter(has_words)
    )
    with short_lived_shuffles(docs.sparkSession):
        lines = _encode_distinct_lines(occurrences, edit_rate)
        near_duplicates = _near_duplicate_positions(
            lines.select("line", "place"), _group_similar_lines(lines, edit_rate)
        )
        canonical = lines.select("place.*").join(
            shuffled(near_duplicates), _LINE_KEY, "left_anti"
        )
        return materialize(
            occurrences.select(_LINE_KEY).join(
                shuffled(canonical), _LINE_KEY, "left_anti"
            )
        )


def _near_duplicate_positions(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the first position of each line in ``groups``, excluding the earliest per group."""
    grouped = materialize(_lookup_lines(lines, groups).join(shuffled(groups), "line"))
    canonical = (
        grouped.groupBy("group").agg(F.min("place").alias("first")).select("first.*")
    )
    return grouped.select("place.*").join(shuffled(canonical), _LINE_KEY, "left_anti")


def _encode_distinct_lines(occurrences: DataFrame, edit_rate: float) -> DataFrame:
    """Materialize distinct normalised lines with a ``line`` id, first ``place`` and word ``codes``.

    Long words tend to be rare, so they get smaller codes and sort first.
    """
    code = f"""shiftleft(31 - least(octet_length(word), 31), {WORD_BITS})
        | int(xxhash64(word) & {(1 << WORD_BITS) - 1})"""
    encoded = occurrences.withColumn("text", normalized_text(col("text"))).select(
        xxhash64("text").alias("content"),
        F.hash("text").alias("checksum"),
        struct(*_LINE_KEY).alias("place"),
        expr(f"transform(split(text, ' '), word -> {code})").alias("codes"),
    )
    # The two hashes form the deduplication key of a normalised line.
    lines = encoded.groupBy("content", "checksum").agg(
        F.min("place").alias("place"), first("codes").alias("codes")
    )
    derived_cols = {
        "line": monotonically_increasing_id(),
        "n_words": F.size("codes"),
        "last_rank": _max_prefix_rank(edit_rate),
    }
    return materialize(lines.select("place", "codes").withColumns(derived_cols))


def _group_similar_lines(lines: DataFrame, edit_rate: float) -> DataFrame:
    """Return each ``line`` that has a near-duplicate, with its connected component as ``group``."""
    members = _assign_blocks(lines, edit_rate)
    sketches = _build_sketches(_lookup_lines(lines, members))
    components = _find_line_components(
        _find_pivot_edges(lines, members, sketches, edit_rate)
    )
    unresolved = _filter_unresolved_members(
        materialize(_with_group(members, components)), sketches, edit_rate
    )
    if unresolved.isEmpty():
        return components
    vocabulary = array_distinct("codes").alias("vocabulary")
    encoded = materialize(
        _lookup_lines(lines, unresolved).select(
            "line", vocabulary, _encode_words_as_chars()
        )
    )
    sampled = _sample_members(unresolved)
    if not sampled.isEmpty():
        components = _find_line_components(
            _find_sampled_edges(unresolved, sampled, encoded, edit_rate).union(
                components
            )
        )
        unresolved = materialize(_with_group(unresolved.drop("group"), components))
    return _find_line_components(
        _find_remaining_edges(unresolved, encoded, edit_rate).union(components)
    )


def _max_ngram_size(edit_rate: float) -> int:
    """Return the largest n-gram size for which the allowed edits leave one n-gram intact."""
    return max(
        (size for size in range(2, NGRAM_WORDS + 1) if size * edit_rate <= 1), default=1
    )


def _max_prefix_rank(edit_rate: float) -> Column:
    """Return the rank cutoff at which a line's prefix has more n-grams than edits can change.

    An n-gram's rank is the sum of its ``codes``.
    """
    size = _max_ngram_size(edit_rate)
    padding = lit(_MARGIN)
    shifted = (
        concat(array_repeat(padding, n), "codes", array_repeat(padding, size - 1 - n))
        for n in range(size)
    )

    def add_elementwise(acc: Column, codes: Column) -> Column:
        # The sums are never null. Marking them non-nullable enables Spark's faster primitive sort.
        return zip_with(acc, codes, lambda a, b: coalesce(a + b, padding))

    ranks = reduce(add_elementwise, shifted)
    n_words = F.size("codes")
    return sort_array(ranks)[
        least(_share(n_words, size * edit_rate), n_words + size - 2)
    ]


def _prefix_ngrams(lines: DataFrame, edit_rate: float) -> DataFrame:
    """Explode each line into its n-grams up to ``last_rank``, with ``rank`` and ``position``."""
    size = _max_ngram_size(edit_rate)
    n_words = col("n_words")
    words = [
        coalesce(get("codes", col("position") + n), lit(_MARGIN)) for n in range(size)
    ]
    return (
        lines.filter(_share(n_words + 1, edit_rate) > 0)
        .withColumn("position", explode(sequence(lit(1 - size), n_words - 1)))
        .withColumn("rank", reduce(add, words))
        .filter("rank <= last_rank")
        # If every word may be edited, all pairs are candidates, so use a constant blocking key.
        .withColumn("gram", xxhash64(*words) if edit_rate < 1 else lit(0))
        .select("gram", "rank", "line", "n_words", "position")
    )


def _assign_blocks(lines: DataFrame, edit_rate: float) -> DataFrame:
    """Assign each ``line`` to blocks so that every potentially similar pair shares a block.

    The ``block`` id is that of a short line containing the n-gram, so the many n-grams of one
    passage collapse into few blocks. ``low`` and ``high`` bound the word offsets of a member's
    shared n-grams relative to that line.

    Frequent n-grams, detected by sampling, use a broadcast join to avoid skew. The rest are
    shuffled in several passes to limit peak disk usage.
    """
    head = struct("n_words", "line", "position")
    sample = _prefix_ngrams(lines.filter(col("line") % CROWD_ONE_IN == 0), edit_rate)
    counts = sample.groupBy("gram").agg(
        F.min(head).alias("head"),
        count("*").alias("times"),
        (F.min("line") < F.max("line")).alias("is_shared"),
    )
    common = (
        counts.filter("is_shared AND times > 2")
        .orderBy(desc("times"))
        .limit(COMMON_NGRAMS)
    )
    common = broadcast(materialize(common.select("gram", "head")))

    def merge_offset_ranges(rows: DataFrame, low: Column, high: Column) -> DataFrame:
        grouped = rows.groupBy("block", "line", "n_words")
        return materialize(
            grouped.agg(F.min(low).alias("low"), F.max(high).alias("high"))
        )

    ngrams = _prefix_ngrams(lines, edit_rate)
    rare = ngrams.join(common, "gram", "left_anti")
    n_passes = min(
        (lines.agg(F.sum("n_words")).first()[0] or 0) // WORDS_PER_PASS + 1, MAX_PASSES
    )
    parts = [ngrams.join(common, "gram")] + [
        _with_length_run_head(rare.filter(col("rank") % n_passes == n), head, edit_rate)
        for n in range(n_passes)
    ]
    offset = col("position") - col("head.position")
    parts = [
        merge_offset_ranges(part.withColumn("block", col("head.line")), offset, offset)
        for part in parts
    ]
    return merge_offset_ranges(reduce(DataFrame.union, parts), col("low"), col("high"))


def _with_length_run_head(
    ngrams: DataFrame, head: Column, edit_rate: float
) -> DataFrame:
    """Split each n-gram's lines into runs of similar length, adding the shortest as ``head``.

    The length gap between runs exceeds the edit budget, so single-line runs are dropped.
    """
    by_length = Window.partitionBy("gram").orderBy("n_words", "line")
    n_words = col("n_words")
    shorter = col("shorter")
    longer = col("longer")
    continues_run = coalesce(
        n_words - shorter <= _share(n_words, edit_rate), lit(False)
    )
    adjacent_lengths = {"shorter": lag(n_words), "longer": lead(n_words)}
    running_window = by_length.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ngrams.withColumns(
            {name: value.over(by_length) for name, value in adjacent_lengths.items()}
        )
        .filter(continues_run | (longer - n_words <= _share(longer, edit_rate)))
        .withColumn(
            "head",
            last(when(~continues_run, head), ignorenulls=True).over(running_window),
        )
    )


def _lookup_lines(lines: DataFrame, line_ids: DataFrame) -> DataFrame:
    """Filter ``lines`` to the given ``line_ids`` using a bitmap with one bit per line."""
    page = shiftright("line", 6).alias("page")
    bit = expr("shiftleft(1L, int(line & 63))")
    masks = materialize(line_ids.groupBy(page).agg(bit_or(bit).alias("mask")))
    paged = lines.select("*", page).join(broadcast_if_small(masks), "page")
    return paged.filter(col("mask").bitwiseAND(bit) != 0).select(lines.columns)


def _build_sketches(lines: DataFrame) -> DataFrame:
    """Build a bitset sketch per line, stored in 64-bit lanes, in which each word sets one bit."""
    lanes = (
        expr(f"bit_or(if(lane = {n}, shiftleft(1L, code & 63), 0L)) AS lane_{n}")
        for n in range(SKETCH_LANES)
    )
    words = lines.select("line", "n_words", explode("codes").alias("code"))
    words = words.withColumn("lane", shiftright("code", 6) % SKETCH_LANES)
    return materialize(words.groupBy("line", "n_words").agg(*lanes))


def _find_pivot_edges(
    lines: DataFrame, members: DataFrame, sketches: DataFrame, edit_rate: float
) -> DataFrame:
    """Return edges from each ``line`` to the similar pivots (``other_line``) in its blocks.

    Pivots are a block's shortest lines. They connect most of a near-duplicate cluster at a cost
    linear in its size.
    """

    def join_both_sides(pairs: DataFrame, table: DataFrame) -> DataFrame:
        table = table.hint("merge")
        return pairs.join(table, "line").join(with_other_prefix(table), "other_line")

    pair_key = ["line", "other_line"]
    pivots = materialize(
        top_per_group(members, ["block"], ["n_words", "line"], PIVOTS_PER_BLOCK)
    )
    is_after_pivot = array("n_words", "line") > array("other_n_words", "other_line")
    on = [
        expr("block = other_block"),
        is_after_pivot,
        _passes_length_filter(_alignment_cost(), edit_rate),
    ]
    pairs = members.join(shuffled(with_other_prefix(pivots)), on)
    pairs = pairs.groupBy(pair_key).agg(F.min(_alignment_cost()).alias("detour"))
    pairs = join_both_sides(pairs, sketches).filter(
        _passes_sketch_filter(col("detour"), edit_rate)
    )
    pairs = materialize(pairs.select(pair_key))
    if pairs.isEmpty():
        return pairs
    candidate_lines = _lookup_lines(
        lines, pairs.select(explode(array(pair_key)).alias("line"))
    )
    encoded = materialize(
        candidate_lines.select("line", "n_words", _encode_words_as_chars())
    )
    return (
        join_both_sides(pairs, encoded).filter(_is_similar(edit_rate)).select(pair_key)
    )


def _filter_unresolved_members(
    members: DataFrame, sketches: DataFrame, edit_rate: float
) -> DataFrame:
    """Return members that may still connect two groups, with their sketches and block ``tiles``.

    ``is_inside`` flags members of the block's largest group, which need no mutual comparison.
    """
    sizes = members.groupBy("block", "group").count()
    blocks = sizes.groupBy("block").agg(
        F.sum("count").alias("size"), F.max(struct("count", "group")).alias("largest")
    )
    tiles = _tile_count(members, col("size"))
    # In smaller blocks every pair includes a pivot, so it has already been compared.
    blocks = blocks.filter(f"size > {PIVOTS_PER_BLOCK + 1} AND size > largest.count")
    blocks = blocks.select(
        "block", tiles.alias("tiles"), col("largest.group").alias("largest")
    )
    members = members.join(shuffled(materialize(blocks)), "block")
    members = members.join(shuffled(sketches), ["line", "n_words"])
    members = members.withColumn("is_inside", col("group") == col("largest"))
    members = materialize(members.drop("largest"))
    if members.isEmpty():
        return members
    outside = members.filter("NOT is_inside")
    outside = materialize(
        _mates(outside, members, lit(True), edit_rate, "left_semi").distinct()
    )
    inside = members.filter("is_inside")
    inside = inside.join(
        shuffled(materialize(outside.select("block").distinct())), "block"
    )
    return outside.unionByName(materialize(inside))


def _sample_members(members: DataFrame) -> DataFrame:
    """Sample members outside the largest group from each block that still has many of them."""
    outside = members.filter("NOT is_inside")
    large_blocks = (
        outside.groupBy("block").count().filter(col("count") > LARGE_CLUSTER_LINES)
    )
    sampled = top_per_group(
        outside, ["block"], [xxhash64("block", "line")], SAMPLES_PER_BLOCK
    )
    return materialize(
        sampled.drop("rank").join(shuffled(large_blocks), "block", "left_semi")
    )


def _find_sampled_edges(
    members: DataFrame, sampled: DataFrame, encoded: DataFrame, edit_rate: float
) -> DataFrame:
    """Return edges connecting members outside the largest group to all similar ``sampled`` ones.

    Samples that match the same sample form a cluster, to which a line needs only one edge.
    """
    one_tile = lit(1).cast("long")
    untiled = sampled.withColumn("tiles", one_tile)
    sample_edges = _find_group_edges(
        untiled, untiled, encoded, expr("other_group < `group`"), edit_rate
    )
    min_groups = sample_edges.groupBy("group").agg(F.min("other_group").alias("least"))
    cluster = struct(coalesce("least", "group").alias("group"), one_tile.alias("tiles"))
    sampled = (
        sampled.join(shuffled(min_groups), "group", "left")
        .withColumn("crowd", cluster)
        .drop("least")
    )
    sampled = materialize(sampled)
    clusters = sampled.groupBy("block").agg(collect_set("crowd").alias("crowds"))
    outside = members.filter("NOT is_inside").join(shuffled(clusters), "block")
    # Salt large blocks: replicate the small sample to every salt and hash other members to one.
    probes, targets = (
        rows.withColumn("part", expr(salt)).withColumn("block", struct("block", "part"))
        for rows, salt in [
            (outside, "pmod(xxhash64(line), tiles)"),
            (sampled, "explode(sequence(0L, tiles - 1))"),
        ]
    )
    edges = _find_cluster_edges(probes, targets, encoded, edit_rate)
    return edges.union(
        sampled.filter("`group` != crowd.`group`").select("group", "crowd.group")
    )


def _find_remaining_edges(
    members: DataFrame, encoded: DataFrame, edit_rate: float
) -> DataFrame:
    """Return an edge for every pair of groups with similar members in the same block.

    A block's largest groups are probed as clusters. All other members are compared pairwise.
    """
    sizes = members.groupBy("block", "group").count().filter("count > 1")
    largest = top_per_group(
        sizes, ["block"], [desc("count"), "group"], CROWDS_PER_BLOCK
    )
    cluster = struct("rank", "group", _tile_count(members, col("count")).alias("tiles"))
    clusters = largest.groupBy("block").agg(
        sort_array(collect_list(cluster)).alias("crowds")
    )
    rank = expr("nullif(int(array_position(crowds.`group`, `group`)), 0)")
    ranked = materialize(
        members.join(shuffled(clusters), "block", "left").withColumn("rank", rank)
    )
    # For each pair of clusters, the smaller probes the larger.
    larger_clusters = expr("if(rank IS NULL, crowds, slice(crowds, 1, rank - 1))")
    targets = ranked.filter("rank IS NOT NULL").withColumn(
        "crowd", expr("crowds[rank - 1]")
    )
    edges = _find_cluster_edges(
        ranked.withColumn("crowds", larger_clusters), targets, encoded, edit_rate
    )
    others = ranked.filter("rank IS NULL")
    return edges.union(
        _find_group_edges(others, others, encoded, expr("line < other_line"), edit_rate)
    )


def _find_cluster_edges(
    probes: DataFrame, targets: DataFrame, encoded: DataFrame, edit_rate: float
) -> DataFrame:
    """Return edges from each probe's ``group`` to the clusters it matches, as ``other_group``.

    ``crowds`` lists a probe's candidate clusters. A target's ``crowd`` holds a ``group`` it is
    connected to and a number of ``tiles``. A line may match most of a cluster, so a semi join stops
    at the first match in each tile.
    """
    probes, targets = (
        rows.join(encoded.hint("merge"), "line") for rows in (probes, targets)
    )
    block_cols = {"block": struct("block", "crowd.group"), "tiles": col("crowd.tiles")}
    probes = probes.withColumn("crowd", explode("crowds")).withColumns(block_cols)
    targets = targets.withColumns(block_cols)
    matched = _mates(probes, targets, _is_match(edit_rate), edit_rate, "left_semi")
    return matched.select("group", col("block.group").alias("other_group")).distinct()


def _find_group_edges(
    members: DataFrame,
    others: DataFrame,
    encoded: DataFrame,
    condition: Column,
    edit_rate: float,
) -> DataFrame:
    """Return distinct (``group``, ``other_group``) edges of similar pairs meeting ``condition``."""
    members, others = (
        rows.join(encoded.hint("merge"), "line") for rows in (members, others)
    )
    edges = _mates(members, others, condition & _is_match(edit_rate), edit_rate)
    return edges.select("group", "other_group").distinct()


def _is_match(edit_rate: float) -> Column:
    """Check ``_is_similar`` for two members, after a cheaper count filter on their vocabularies."""
    vocab_cols = ("vocabulary", "other_vocabulary")
    diff_counts = (
        F.size(array_except(*sides)) for sides in (vocab_cols, vocab_cols[::-1])
    )
    return _passes_count_filter(
        *diff_counts, _alignment_cost(), edit_rate
    ) & _is_similar(edit_rate)


def _tile_count(members: DataFrame, size: Column) -> Column:
    """Return the tile count for a block of ``size`` rows, capped at the shuffle partition count."""
    return least(ceil(size / TILE_LINES), lit(shuffle_partitions(members.sparkSession)))


def _mates(
    members: DataFrame,
    others: DataFrame,
    test: Column,
    edit_rate: float,
    how: str = "inner",
) -> DataFrame:
    """Join ``members`` to ``others`` in the same block but a different group.

    The right side is renamed by ``with_other_prefix``. ``test`` is evaluated only on pairs that
    pass the length and sketch filters. To spread a large block across tasks, ``others`` is salted
    into tiles and ``members`` is replicated to each tile.
    """
    n_partitions = shuffle_partitions(members.sparkSession)
    tiles = col("tiles")
    probes = members.withColumn("tile", explode(sequence(lit(0), tiles - 1)))
    targets = with_other_prefix(
        others.withColumn("tile", pmod(xxhash64("line"), tiles))
    )
    on = [
        expr("block = other_block AND tile = other_tile AND `group` != other_group"),
        _passes_length_filter(lit(0), edit_rate),
        _passes_length_filter(_alignment_cost(), edit_rate),
        _passes_sketch_filter(_alignment_cost(), edit_rate),
        test,
    ]
    targets = targets.repartition(n_partitions, "other_block", "other_tile").hint(
        "merge"
    )
    return (
        probes.repartition(n_partitions, "block", "tile")
        .join(targets, on, how)
        .drop("tile")
    )


def _alignment_cost() -> Column:
    """Return the number of insert/delete pairs needed to align two members' shared n-grams.

    These edits are in addition to those required by the difference in length.
    """
    return expr("""greatest(0, low - other_high - greatest(n_words - other_n_words, 0),
            other_low - high - greatest(other_n_words - n_words, 0))""")


def _passes_length_filter(alignment_cost: Column, edit_rate: float) -> Column:
    return expr("abs(n_words - other_n_words)") + 2 * alignment_cost <= _max_edits(
        edit_rate
    )


def _passes_sketch_filter(alignment_cost: Column, edit_rate: float) -> Column:
    """Apply ``_passes_count_filter`` to sketches: each unshared bit implies an unshared word."""
    diff_counts = (
        " + ".join(f"bit_count({left}_{n} & ~{right}_{n})" for n in range(SKETCH_LANES))
        for left, right in (("lane", "other_lane"), ("other_lane", "lane"))
    )
    return _passes_count_filter(*map(expr, diff_counts), alignment_cost, edit_rate)


def _passes_count_filter(
    own: Column, others: Column, alignment_cost: Column, edit_rate: float
) -> Column:
    """Check that the edit budget covers each line's unshared words plus any length deficit."""
    budget = _max_edits(edit_rate) - alignment_cost
    length_diff = expr("n_words - other_n_words")
    return (own - least(length_diff, lit(0)) <= budget) & (
        others + greatest(length_diff, lit(0)) <= budget
    )


def _encode_words_as_chars() -> Column:
    """Encode a line's ``words`` as one character each, so Levenshtein distance counts words."""
    code_point = f"lpad(hex((code & {(1 << WORD_BITS) - 1}) + {0x10000}), 8, '0')"
    digits = array_join(expr(f"transform(codes, code -> {code_point})"), "")
    return decode(unhex(digits), "UTF-32").alias("words")


def _find_line_components(pairs: DataFrame) -> DataFrame:
    """Return each ``line`` in ``pairs`` with its connected component as ``group``."""
    edges = materialize(pairs.toDF("source", "target"))
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    return materialize(connected_components(nodes, edges).toDF("line", "group"))


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add each line's ``group``, defaulting to its own id if it has no edges."""
    grouped = rows.join(shuffled(groups), "line", "left")
    return grouped.withColumn("group", coalesce("group", "line"))


def _is_similar(edit_rate: float) -> Column:
    """Check that the edit distance between ``words`` and ``other_words`` is within budget.

    Edit distance takes quadratic time. The sum of per-chunk distances is a cheaper upper bound, so
    it is tried first for long lines.
    """
    word_cols = (col("words"), col("other_words"))
    max_length = greatest("n_words", "other_n_words")
    max_edits = _max_edits(edit_rate)
    upper_bound = array_sum(
        sequence(lit(1), max_length, lit(CHUNK_WORDS)),
        lambda start: levenshtein(
            *(substring(words, start, CHUNK_WORDS) for words in word_cols)
        ),
    )
    is_fast_match = (max_length > CHUNK_WORDS) & (upper_bound <= max_edits)
    return is_fast_match | (call_function("levenshtein", *word_cols, max_edits) >= 0)


def _max_edits(edit_rate: float) -> Column:
    return _share(greatest("n_words", "other_n_words"), edit_rate)


def _share(n_words: Column, fraction: float) -> Column:
    """Floor ``n_words * fraction``, with an epsilon so float error cannot put 0.2 * 5 below 1."""
    return floor(n_words * fraction + 1e-9).cast("int")


def _group_by_document(positions: DataFrame) -> DataFrame:
    return materialize(
        positions.groupBy(*DOCUMENT_KEY).agg(collect_set("number").alias("numbers"))
    )


def _estimate_row_bytes() -> Column:
    return 80 + 4 * F.size("numbers")
