"""Tests for Merkle fingerprints: comparing root hashes and locating edits from subtrees."""

import hashlib

import pytest
from pyspark.sql.functions import col, when

from airledger.llm.merkle import (
    compare_trees,
    fingerprint_documents,
    locate_edits,
    merkle_tree,
)
from tests.builders import make_df
from tests.compare import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

LINES = generate_text(1, 600).splitlines(keepends=True)


def test_root_hash_of_single_paragraph(spark):
    digest = b"hello\n"
    for level_prefix in (b"P", b"S", b"R"):
        digest = hashlib.sha256(level_prefix + digest).digest()
    trees_df = fingerprint_documents(documents(spark, [(1, "hello\n")]))
    assert trees_df.first().tree.root == digest.hex()


def test_root_hashes_match_only_for_identical_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "a\nb",
        "b\na",
        "a\nb\n",
        "a\n\nb",
        "a\r\nb",
        "\na\nb",
        "ab",
        "\n",
    ]
    trees_df = fingerprint_documents(
        documents(spark, [*enumerate(texts), (None, "one"), (3, "one")])
    )
    assert trees_df.count() == len(texts) + 2
    actual = rows(trees_df.dropna(), "doc_id", "tree.root", "tree.n_chars")
    pairs = {(texts[doc_id] or "", root) for doc_id, root, _ in actual}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({root for _, root in pairs})
    )
    assert all(n_chars == len(texts[doc_id] or "") for doc_id, _, n_chars in actual)


def test_locates_edits_at_paragraph_level(spark):
    old = "".join(LINES)
    new = "".join(["é new\n", *LINES[:20], "changed\n", *LINES[22:]])
    old_df, new_df = (
        fingerprint_documents(documents(spark, [(1, text), (2, "same")]))
        for text in (old, new)
    )
    (edit,) = locate_edits(old_df, new_df).collect()
    assert [old[start:end] for start, end in edit.removed] == [LINES[20] + LINES[21]]
    assert [new[start:end] for start, end in edit.added] == ["é new\n", "changed\n"]
    shared_chars = len(old) - len(LINES[20] + LINES[21])
    assert edit.likeness == pytest.approx(2 * shared_chars / (len(old) + len(new)))


def test_locates_edits_at_sentence_level_within_long_paragraph(spark):
    sentences = [f"Né {n} 😀{'.!?。'[n % 4]} " for n in range(20_000)]
    old = "".join(sentences)
    new = "".join([*sentences[:777], "Other... ", *sentences[778:]])
    old_df, new_df = (
        fingerprint_documents(documents(spark, [(1, text)])) for text in (old, new)
    )
    (edit,) = locate_edits(old_df, new_df).collect()
    assert [old[start:end] for start, end in edit.removed] == [sentences[777]]
    assert [new[start:end] for start, end in edit.added] == ["Other... "]
    assert edit.likeness == pytest.approx(
        2 * (len(old) - len(sentences[777])) / len(old + new)
    )


def test_inserting_paragraph_preserves_other_section_hashes(spark):
    texts = ["".join(LINES), "".join(["new\n", *LINES])]
    trees_df = fingerprint_documents(documents(spark, list(enumerate(texts))))
    (_, old_hashes), (_, new_hashes) = rows(trees_df, "doc_id", "tree.sections.hash")
    assert len(old_hashes) > 5 and len(set(old_hashes) - set(new_hashes)) <= 1


def test_similarity_edge_cases(spark):
    cases = [
        (None, "", 1.0),
        ("a", "", 0.0),
        ("a\n", "b\n", 0.0),
        ("a\na\na\n", "a\n", 0.5),
    ]
    cases += [("a. b.", "a. c.", 0.6), ("?! a", "?! b", 0.75), ("...", "..", 0.0)]
    df = make_df(spark, "old string, new string, expected double", cases)
    similarity = compare_trees(merkle_tree("old"), merkle_tree("new"))["likeness"]
    assert all(
        actual == expected
        for actual, expected in df.select(similarity, "expected").collect()
    )


def test_tree_is_independent_of_adjacent_rows(spark):
    edge_cases = ["a.", " b", "c\n", "\nd", "\r", "", "é。", "。x. y"]
    texts = [
        text
        for first in edge_cases
        for second in edge_cases
        for text in (first, second)
    ]
    docs_df = documents(spark, list(enumerate(texts))).coalesce(1)
    assert docs_df.select("text", merkle_tree("text")).distinct().count() == len(
        edge_cases
    )


def test_comparison_with_null_tree_returns_null(spark):
    tree = merkle_tree("text")
    comparison = compare_trees(tree, when(col("doc_id") == 1, tree))
    result_df = documents(spark, [(1, "a"), (2, "a")]).select(
        "doc_id", comparison["likeness"]
    )
    assert rows(result_df) == [(1, 1.0), (2, None)]


def test_empty_input_returns_no_edits(spark):
    trees_df = fingerprint_documents(documents(spark, []))
    assert locate_edits(trees_df, trees_df).collect() == []
