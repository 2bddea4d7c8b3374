"""Tests for Merkle root hashes, tree similarity and edit detection."""

from hashlib import sha256

import pytest

from logwake.llm import merkle
from tests.llm import corpora
from tests.llm.corpora import sort_rows, documents, make_edge_case_rows

SAMPLE_DOCUMENT = "# Tides\nThey rise. They fall.\nTwice a day.\n\nCharts follow.\n# Wind\nIt blows. 風が吹く。海！"


def digest(level, *content):
    return sha256(" ".join([level, *content]).encode()).hexdigest()


def make_fingerprinted_docs(spark, rows):
    return merkle.with_fingerprints(documents(spark, rows))


def test_root_hash_matches_hand_built_tree(spark):
    sections = [
        [["# Tides\n"], ["They rise. ", "They fall.\n"], ["Twice a day.\n\n"]],
        [["Charts follow.\n"]],
        [["# Wind\n"], ["It blows. ", "風が吹く。", "海！"]],
    ]

    def hash_node(node, levels):
        content = (
            [hash_node(child, levels[1:]) for child in node] if levels[1:] else [node]
        )
        return digest(levels[0], *content)

    row = make_fingerprinted_docs(spark, [(1, SAMPLE_DOCUMENT)]).first()
    assert row.fingerprint == hash_node(sections, ["document", *merkle.LEVELS])


def test_root_hash_is_unique_per_text_and_leaves_cover_text(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "a. b"),
        (2, "a.  b"),
        (3, "a.\nb"),
        (4, "b\na."),
        (5, "\n\na. " * 20_000),
    ]
    result = merkle.with_fingerprints(
        corpora.with_conflicting_columns(documents(spark, rows))
    )
    actual = result.collect()
    pairs = {(row.text or "", row.fingerprint) for row in actual}
    assert len(actual) == len(rows)
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    for row in actual:
        paragraphs = [
            node for section in row.tree.children for node in section.children
        ]
        assert sum(leaf.length for node in paragraphs for leaf in node.children) == len(
            row.text or ""
        )
    corpora.assert_preserves_conflicting_columns(
        result, replaced=("tree", "fingerprint")
    )


def test_similarity_is_fraction_of_shared_text(spark):
    cases = [
        (None, "", 1.0),
        ("", "Text.", 0.0),
        (SAMPLE_DOCUMENT, SAMPLE_DOCUMENT, 1.0),
        ("Same start. Old.", "Same start. New.", 12 / 20),
        ("One\nTwo\n", "Three\n", 0.0),
    ]
    pairs_df = spark.createDataFrame([case[:2] for case in cases], "a string, b string")
    similarity_df = pairs_df.select(
        merkle.tree_similarity(
            merkle.build_merkle_tree("a"), merkle.build_merkle_tree("b")
        ).alias("near")
    )
    assert [row.near for row in similarity_df.collect()] == pytest.approx(
        [case[2] for case in cases]
    )


def test_locates_edits_and_ignores_moved_text(spark):
    edited_text = SAMPLE_DOCUMENT.replace("They fall.", "They ebb.").replace(
        "海！", "山！"
    )
    before = [
        (1, SAMPLE_DOCUMENT),
        (1, SAMPLE_DOCUMENT),
        (2, "One\nTwo\n"),
        (3, "Gone"),
        (5, SAMPLE_DOCUMENT),
    ]
    before += [(6, None), (None, "x")]
    after = [
        (1, edited_text),
        (2, "Two\nOne\n"),
        (4, "New"),
        (5, SAMPLE_DOCUMENT),
        (6, "Filled"),
    ]
    texts = {"removed": dict(before), "added": dict(after)}
    edits = merkle.locate_edits(
        make_fingerprinted_docs(spark, before), make_fingerprinted_docs(spark, after)
    ).collect()
    actual = [
        (doc_id, change, texts[change][doc_id][start:][:length])
        for doc_id, change, start, length in edits
    ]
    assert sort_rows(actual) == sort_rows(
        [
            (1, "removed", "They fall.\n"),
            (1, "added", "They ebb.\n"),
            (1, "removed", "海！"),
            (1, "added", "山！"),
            (3, "removed", "Gone"),
            (4, "added", "New"),
            (6, "added", "Filled"),
        ]
    )


def test_empty_tables_have_no_edits(spark):
    assert (
        merkle.locate_edits(
            make_fingerprinted_docs(spark, []), make_fingerprinted_docs(spark, [])
        ).collect()
        == []
    )
