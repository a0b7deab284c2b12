import hashlib

import pytest
from pyspark.sql.functions import col

from shelfrank.llm.merkle import (
    tree_similarity,
    locate_edits,
    merkle_tree,
    with_fingerprints,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows

PARAGRAPHS = [f"Paragraph {number} é" for number in range(60)]


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def root(text):
    sections = []
    for paragraph in (text or "").split("\n"):
        leaf = f"{sha256_hex(paragraph)}{len(paragraph)}"
        if not sections or leaf[0] in "0123":
            sections.append([])
        sections[-1].append(leaf)
    return sha256_hex(",".join(sha256_hex(",".join(leaves)) for leaves in sections))


def test_root_hashes_match_iff_texts_are_equal(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\na",
        "a\nb\n",
        "a\nb",
        "\n".join(map(str, range(100_000))),
    ]
    fingerprints = with_fingerprints(
        with_conflicting_columns(create_documents_df(spark, texts))
    )
    expected = [(text, root(text), "extra") for text in texts]
    assert_same_rows(fingerprints.select("text", "fingerprint", "root"), expected)
    assert len(set(map(root, texts))) == len({text or "" for text in texts})
    assert not uses_python_udf(fingerprints)


def test_tree_similarity_is_fraction_of_shared_length(spark):
    cases = [
        ("abc\nde", "abc\nfghi", 4 / 12),
        ("a", "b", 0.0),
        (None, "", 1.0),
        ("", "a", 0.0),
    ]
    pairs = create_df(spark, "a string, b string, expected double", cases)
    similarities = pairs.select(
        tree_similarity(merkle_tree(col("a")), merkle_tree(col("b")))
    )
    assert [row[0] for row in collect_rows(similarities)] == pytest.approx(
        [case[2] for case in cases]
    )


def test_locate_edits_reports_added_and_removed_spans(spark):
    old = "\n".join(PARAGRAPHS)
    new = "\n".join(
        [*PARAGRAPHS[:5], "Inserted", *PARAGRAPHS[5:40], "Changed", *PARAGRAPHS[41:]]
    )
    before = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, old), (1, old), (2, old), (3, "Gone"), (None, "x")],
    )
    after = create_df(spark, DOCUMENTS_SCHEMA, [(1, new), (2, old)])
    edits = locate_edits(with_fingerprints(before), with_fingerprints(after))
    expected = [
        (1, "added", new.index("Inserted"), 8),
        (1, "added", new.index("Changed"), 7),
        (1, "removed", old.index(PARAGRAPHS[40]), len(PARAGRAPHS[40])),
        (3, "removed", 0, 4),
    ]
    assert_same_rows(edits.drop("section"), expected)


def test_empty_input_returns_no_rows(spark):
    trees = with_fingerprints(create_documents_df(spark, []))
    assert trees.isEmpty() and locate_edits(trees, trees).isEmpty()
