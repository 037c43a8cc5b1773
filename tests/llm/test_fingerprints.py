"""Test that Merkle roots identify equal texts and that differing branches locate edits."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, row_multiset, create_df, generate_text
from tillbook.llm.fingerprints import (
    compare_fingerprints,
    compare_trees,
    compare_versions,
    fingerprint_documents,
    merkle_tree,
)

TEXT_STRATEGY = st.text("ab .\r\n", max_size=8).map(str.encode)


@settings(deadline=None, database=None, max_examples=500)
@given(TEXT_STRATEGY, TEXT_STRATEGY)
def test_roots_match_iff_texts_are_equal(first, second):
    trees = merkle_tree(first), merkle_tree(second)
    leaves = [
        leaf for section in trees[0]["sections"] for leaf in section["paragraphs"]
    ]
    assert b"".join(first[leaf["start"] : leaf["end"]] for leaf in leaves) == first
    assert (trees[0]["root"] == trees[1]["root"]) == (first == second)
    assert 0 <= compare_trees(*trees)[0] == compare_trees(*reversed(trees))[0] <= 1


def test_edits_in_long_text_are_located_and_change_few_sections():
    lines = [f"{generate_text(n, 12)}\n".encode() for n in range(5000)]
    original = b"".join(lines)
    edited = b"".join(
        [*lines[:10], b"put in\n", *lines[10:4000], b"changed\n", *lines[4001:]]
    )
    before = merkle_tree(original)
    after = merkle_tree(edited)

    similarity, edits = compare_trees(before, after)
    assert [edited[start:end] for start, end in edits] == [b"put in\n", b"changed\n"]
    assert similarity == pytest.approx(
        2 * (len(edited) - 15) / (len(original) + len(edited))
    )
    old_digests = {section["digest"] for section in before["sections"]}
    assert (
        sum(section["digest"] not in old_digests for section in after["sections"])
        <= 4
        < len(old_digests)
    )


@pytest.mark.parametrize("mark", [". ", "? ", ", ", "。", "，"])
def test_paragraph_similarity_reflects_unchanged_clauses(mark):
    clauses = [f"clause number {n}{mark}" for n in range(5)]
    original = "".join(clauses[:4]).encode()
    edited = "".join(clauses[1:]).encode()

    similarity, edits = compare_trees(merkle_tree(original), merkle_tree(edited))
    assert similarity == 0.75 and edits == [(0, len(edited))]


def test_repeated_clauses_use_multiset_intersection():
    assert compare_trees(merkle_tree(b"so. "), merkle_tree(b"so. so. so. "))[0] == 0.5


def test_stored_tree_comparison_matches_text_comparison(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "a\nb\n", "b\na\n", "a\nc\n", "a. b. ", "a. c. "]
    pairs = create_df(
        spark, [(a, b) for a in texts for b in texts], "text string, new string"
    )
    trees = fingerprint_documents(pairs).withColumnRenamed("tree", "old_tree")
    fingerprint_documents(trees, "new").write.parquet(str(tmp_path / "trees"))

    result_df = compare_fingerprints(
        spark.read.parquet(str(tmp_path / "trees")), "old_tree", "tree"
    )
    actual = result_df.select(
        "text", "new", "fingerprint", "likeness", "edits"
    ).collect()
    assert row_multiset(actual) == row_multiset(
        compare_versions(pairs, "new").drop("fingerprint").collect()
    )
    similarity = {(row.text, row.new): row.likeness for row in actual}
    assert similarity[None, ""] == similarity["a\nb\n", "b\na\n"] == 1
    assert similarity["a\nb\n", "a\nc\n"] == 0.5 and similarity["x", None] == 0
    assert similarity["a. b. ", "a. c. "] == 0.5
