"""Merkle trees over paragraphs and sections, using only Spark SQL functions.

Equal roots imply equal texts, and the branches where two trees differ locate the edits. Paragraphs
are delimited by line feeds. Sections use content-defined chunking: a paragraph's own hash decides
whether it starts a section (one in four on average), so an insertion leaves all other sections
unchanged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    posexplode,
    sha2,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from shelfrank.llm.rows import let
from shelfrank.plans.scratch import materialize

HASH_DIGITS = 64

# Matches the commas that start a new section in a comma-separated list of paragraph hashes.
SECTION_BOUNDARY_PATTERN = ",(?=[0-3])"


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a text. Null is treated as empty text, i.e. one empty paragraph.

    Returns a struct of ``root`` and ``sections``. Each section has a ``hash`` and ``paragraphs``,
    and each paragraph has a ``hash`` and a ``length`` in code points. Hashes are SHA-256 in
    lowercase hex.
    """

    def build_leaf(paragraph: Column) -> Column:
        return concat(_hash(paragraph), F.length(paragraph).cast("string"))

    def build_section(leaves: Column) -> Column:
        paragraphs = transform(split(leaves, ","), _decode_leaf)
        return struct(_hash(leaves).alias("hash"), paragraphs.alias("paragraphs"))

    def build_tree(sections: Column) -> Column:
        root = _hash(array_join(sections["hash"], ","))
        return struct(root.alias("root"), sections.alias("sections"))

    leaves = transform(split(coalesce(text, lit("")), "\n"), build_leaf)
    return let(
        transform(
            split(array_join(leaves, ","), SECTION_BOUNDARY_PATTERN), build_section
        ),
        build_tree,
    )


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add each text's Merkle tree as ``tree`` and its root hash as ``fingerprint``."""
    with_tree = docs.withColumn("tree", merkle_tree(col("text")))
    return with_tree.withColumn("fingerprint", col("tree")["root"])


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the weighted Jaccard similarity of two trees' distinct paragraphs, from 0 to 1.

    A paragraph's weight is its length plus one for the line feed. Equal roots short-circuit to 1.
    """

    def weighted_jaccard(leaves: Column) -> Column:
        left, right = leaves[0], leaves[1]
        return _total_leaf_weight(array_intersect(left, right)) / _total_leaf_weight(
            array_union(left, right)
        )

    leaf_similarity = let(
        array(_encode_leaves(tree), _encode_leaves(other)), weighted_jaccard
    )
    return when(tree["root"] == other["root"], 1.0).otherwise(leaf_similarity)


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Find paragraphs added or removed between document versions, using only their trees.

    Both inputs have ``doc_id`` and ``tree``. Only differing roots are expanded, and within them
    only differing sections. Each output row has ``doc_id``, ``change`` (``removed`` or ``added``)
    and the paragraph's ``section``, ``start`` (both zero-based) and ``length`` in the version that
    contains it. Paragraphs that only moved are not reported. A document missing from one side is
    reported in full, duplicate rows count once, and rows with a null id or tree are skipped.
    """
    old, new = (side.select("doc_id", "tree.*").dropna() for side in (before, after))
    old, new = (side.dropDuplicates(["doc_id", "root"]) for side in (old, new))
    old, new = (
        materialize(_explode_sections(side))
        for side in _find_unmatched_nodes(old, new, "root")
    )
    old, new = map(_explode_paragraphs, _find_unmatched_nodes(old, new, "hash"))
    removed, added = (
        side.select("doc_id", lit(change).alias("change"), "section", "start", "length")
        for side, change in zip(
            _find_unmatched_nodes(old, new, "hash"), ("removed", "added")
        )
    )
    return removed.unionByName(added)


def _find_unmatched_nodes(
    old: DataFrame, new: DataFrame, hash_col: str
) -> list[DataFrame]:
    join_keys = ["doc_id", hash_col]
    return [
        a.join(b.select(join_keys), join_keys, "left_anti")
        for a, b in ((old, new), (new, old))
    ]


def _explode_sections(trees: DataFrame) -> DataFrame:
    window = Window.partitionBy("doc_id", "root").orderBy("section")
    span = _total_span(col("paragraphs")["length"])
    return (
        trees.select("doc_id", "root", posexplode("sections").alias("section", "node"))
        .select("doc_id", "root", "section", "node.*")
        .withColumn("span", span)
        .withColumn("start", F.sum("span").over(window) - col("span"))
    )


def _explode_paragraphs(sections: DataFrame) -> DataFrame:
    section_keys = ["doc_id", "root", "section"]
    window = Window.partitionBy(*section_keys).orderBy("paragraph")
    span = col("length") + 1
    return (
        sections.select(
            *section_keys, "start", posexplode("paragraphs").alias("paragraph", "node")
        )
        .select(*section_keys, "start", "paragraph", "node.*")
        .withColumn("start", col("start") + F.sum(span).over(window) - span)
    )


def _encode_leaves(tree: Column) -> Column:
    """Encode each paragraph's hash and length as one string, so Spark can use a hash set."""
    paragraphs = flatten(tree["sections"]["paragraphs"])
    return transform(
        paragraphs, lambda p: concat(p["hash"], p["length"].cast("string"))
    )


def _decode_leaf(leaf: Column) -> Column:
    return struct(
        substring(leaf, 1, HASH_DIGITS).alias("hash"),
        _leaf_length(leaf).alias("length"),
    )


def _leaf_length(leaf: Column) -> Column:
    return substr(leaf, lit(HASH_DIGITS + 1)).cast("int")


def _total_leaf_weight(leaves: Column) -> Column:
    return _total_span(transform(leaves, _leaf_length))


def _total_span(lengths: Column) -> Column:
    return aggregate(
        lengths, lit(0).cast("long"), lambda total, length: total + length + 1
    )


def _hash(value: Column) -> Column:
    return sha2(value, 256)
