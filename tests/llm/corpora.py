"""Small test corpora. All texts are synthetic, including the malformed ones."""

import random
import re

import xxhash

from logwake.llm.simhash import join_near_neighbors

SCHEMA = "doc_id long, text string"
# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "row version fingerprint words numbers spans count start block part slice rank tree node "
    "item is_first size offset keep dotted.name back`tick"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "one",
    "Two words",
    "  padded \x0b and\x0c broken \r\n lines\n\n",
    "it's they'll I'M 'quoted' a.b,c!!  x",
    "ÀÉÎ àéî İstanbul ΟΔΟΣ straße K",
    "no  break   wide　\n spaces\u0085   end ",
    "漢字かな。次の文！🙂🙂 é \x00 \x1c\x1f ﻿",
    "a<|endoftext|>b  <|endoftext|> \n<|endoftext|><|endoftext|",
    "x" * 5000,
    "echo " * 300,
]


def make_words(seed, n_words):
    """Generate a list of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abdeiklmnorstu", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]


def make_sentence(seed, n_words):
    return " ".join(make_words(seed, n_words))


def replace_random_words(words, seed, n_edits=1):
    """Return a copy of ``words`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), list(words)
    for index, word in zip(
        rng.sample(range(len(words)), n_edits), make_words(f"edit {seed}", n_edits)
    ):
        words[index] = word
    return words


def make_edge_case_rows():
    """Build rows with edge-case texts, a very long text, a duplicate row, a duplicate id and null ids."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, make_sentence("long", 40_000)], start=-3))
    duplicate_row = (100, make_sentence("twice", 30))
    rows += [duplicate_row, duplicate_row, (101, "first text"), (101, "second text")]
    return [*rows, (None, "no id"), (None, None)]


def documents(spark, rows, n_partitions=3):
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, n_partitions), SCHEMA
    )


def with_conflicting_columns(docs):
    escaped_names = (name.replace("`", "``") for name in CONFLICTING_COLUMNS)
    return docs.selectExpr("*", *(f"'mine' AS `{name}`" for name in escaped_names))


def assert_preserves_conflicting_columns(result, replaced=()):
    rows = result.collect()
    assert rows and len(set(result.columns)) == len(result.columns)
    assert all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in replaced
    )


def sort_rows(rows):
    """Return the rows as tuples in a deterministic order."""
    return sorted(map(tuple, rows), key=repr)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def plain_words(text):
    return re.findall(r"(?:[^\W_]|[̀-ͯ])+", (text or "").lower())


def simhash(features):
    """Compute an unsigned SimHash fingerprint bit by bit."""
    hashes = [xxhash.xxh64_intdigest(feature.encode(), 42) for feature in features]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def brute_force_components(n_nodes, has_edge):
    """Label each node with the smallest index in its connected component by checking all pairs."""
    labels = list(range(n_nodes))
    for i in range(n_nodes):
        for j in range(i):
            if labels[i] != labels[j] and has_edge(i, j):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels


def find_near_pairs(buckets, max_distance):
    """Return the distinct fingerprint pairs found by a near-neighbor join on the buckets."""
    pairs = join_near_neighbors(buckets, max_distance).filter(
        "fingerprint < other_fingerprint"
    )
    return sort_rows(
        pairs.select("fingerprint", "other_fingerprint").distinct().collect()
    )
