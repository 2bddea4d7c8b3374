"""Document fingerprints as Merkle trees over sections and paragraphs.

A node is a struct of a SHA-256 ``hash``, a ``length`` in code points and its ``children``. The
levels below the root are sections, paragraphs and sentences. Sentence leaves allow edits to be
located even in a single-paragraph text. The leaves concatenate to the exact text, so equal roots
imply equal texts, and an edit changes only the affected leaves and their ancestors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    col,
    concat_ws,
    flatten,
    length,
    lit,
    posexplode,
    sha2,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
)

from logwake.llm.columns import array_sum, let, text_or_empty

# Split pattern per level: sections split after blank lines and before Markdown headings,
# paragraphs after line breaks, and sentences after terminal punctuation.
LEVELS = {
    "section": r"(?<=\n)(?:(?<=\n\n|\n\r\n)(?=[^\r\n])|(?=#{1,6} ))",
    "paragraph": r"(?<=\n)(?=[^\r\n])",
    "sentence": r"(?<=[.!?] |[。！？])(?=\S)",
}


def build_merkle_tree(text: Column | str) -> Column:
    """Build the Merkle tree of a text, treating null as an empty string."""
    return _build_node(text_or_empty(text), "document", list(LEVELS))


def _build_node(text: Column, level: str, sublevels: list[str]) -> Column:
    def build_fields(content: Column) -> tuple[Column, Column]:
        # Domain separation: the level prefix stops a leaf whose text is a list of hashes from
        # colliding with the corresponding internal node.
        digest = sha2(concat_ws(" ", lit(level), content), 256)
        return digest.alias("hash"), length(text).alias("length")

    if not sublevels:
        return struct(*build_fields(text))
    parts = split(text, LEVELS[sublevels[0]])
    return let(
        transform(parts, lambda part: _build_node(part, sublevels[0], sublevels[1:])),
        lambda children: struct(
            *build_fields(children["hash"]), children.alias("children")
        ),
    )


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add each row's Merkle ``tree``, and its root hash as ``fingerprint``.

    Both depend only on the text, so ids may be null or duplicated. No shuffle is required.
    """
    trees = docs.withColumn("tree", build_merkle_tree("text"))
    return trees.withColumn("fingerprint", col("tree.hash"))


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the length-weighted Jaccard similarity of two trees' leaves, or 1 for equal roots."""

    def get_leaf_keys(root: Column) -> Column:
        nodes = root["children"]
        for _ in range(len(LEVELS) - 1):
            nodes = flatten(nodes["children"])
        # Set operations take linear time on strings, but quadratic time on structs.
        return transform(
            nodes, lambda leaf: concat_ws(" ", leaf["length"], leaf["hash"])
        )

    def sum_lengths(leaf_keys: Column) -> Column:
        return array_sum(
            leaf_keys, lambda leaf: substring_index(leaf, " ", 1).cast("long")
        )

    similarity = let(
        array(get_leaf_keys(tree), get_leaf_keys(other)),
        lambda pair: try_divide(
            sum_lengths(array_intersect(pair[0], pair[1])),
            sum_lengths(array_union(pair[0], pair[1])),
        ),
    )
    return when(tree["hash"] == other["hash"], 1.0).otherwise(similarity)


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two fingerprinted versions of each document and return the added and removed spans.

    Each row is a leaf of ``doc_id``, with ``start`` and ``length`` in code points. These refer to
    the old text if ``change`` is "removed" and the new text if it is "added". Subtrees present in
    both versions are pruned at each level regardless of position, so moved text is not an edit.

    A document in only one input is reported as entirely removed or added. Duplicate rows count
    once, and rows with a null id are dropped because they cannot be matched.
    """
    old, new = (
        version.dropna(subset="doc_id").select(
            "doc_id",
            lit(change).alias("change"),
            col("tree.hash").alias("root"),
            lit(0).cast("long").alias("start"),
            col("tree").alias("node"),
        )
        for change, version in (("removed", before), ("added", after))
    )
    nodes = (
        old.union(new)
        .repartition("doc_id")
        .dropDuplicates(["doc_id", "change", "root"])
    )
    nodes = _filter_unmatched_nodes(nodes)
    parent_key = ("doc_id", "change", "root", "start")
    sibling_window = Window.partitionBy(*parent_key).orderBy("place")
    for _ in LEVELS:
        children = nodes.select(
            *parent_key, posexplode("node.children").alias("place", "node")
        )
        start = (
            col("start")
            + F.sum("node.length").over(sibling_window)
            - col("node.length")
        )
        nodes = _filter_unmatched_nodes(children.withColumn("start", start))
    return nodes.select("doc_id", "change", "start", "node.length").filter("length > 0")


def _filter_unmatched_nodes(nodes: DataFrame) -> DataFrame:
    hash_window = Window.partitionBy("doc_id", "node.hash")
    is_unmatched = F.min("change").over(hash_window) == F.max("change").over(
        hash_window
    )
    return (
        nodes.withColumn("one_sided", is_unmatched)
        .filter("one_sided")
        .drop("one_sided")
    )
