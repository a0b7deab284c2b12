"""Corpus-wide removal of duplicate and near-duplicate lines.

Uses only DataFrame operations. A line is keyed by its document's id, a hash of that document's
text and its index. Line text is fetched only for lines that share a bucket.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_min,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfrank.llm import union_find
from shelfrank.llm.minhash import (
    SIGNATURE_SETTINGS,
    SKETCH_FIELDS,
    MinHash,
    may_be_similar,
)
from shelfrank.llm.rows import in_sample, let, pack_columns, unpack_columns
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ranking import top_k
from shelfrank.operators.skew import apply_by_group_size
from shelfrank.plans.scratch import materialize, releasing_shuffles, scratch_scope
from shelfrank.session import overriding

SIMILARITY_THRESHOLD = 0.8
FIRST_PIVOTS = 1_000
MEMBERS_PER_TASK = 250
SIZING_SHARE = 0.01
WINDOW_ROWS = 100_000
TRIM_CHARS = " \t\r\f\v"
LINE_KEY = ["doc_id", "content", "index"]


def remove_repeated_lines(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Keep the first line, by ``doc_id`` and position, of each connected component of duplicates.

    Two lines are connected if, after trimming whitespace, they are equal, or they share a MinHash
    band and have an exact Jaccard similarity of at least ``threshold``.

    Returns every row, with ``text`` deduplicated and the counts ``lines_kept`` and
    ``lines_removed`` added. Blank lines are always kept. A text with all lines removed becomes
    empty; a null text stays null and has no lines. Null ids sort first. Rows with the same id and
    text are treated as one document and get the same result; different texts with the same id are
    ordered by their hash.
    """
    spark = docs.sparkSession
    with releasing_shuffles(spark), scratch_scope(spark) as retained:
        with overriding(spark, SIGNATURE_SETTINGS):
            lines = materialize(_find_first_occurrences(docs, minhash))
        members = materialize(_get_bucket_members(lines))
        details = materialize(_get_line_details(members, docs, minhash))
        forest = _link_similar_lines(members, details, threshold, minhash)
        unique_lines = lines.join(
            forest.select(col("node").alias("line")), "line", "left_anti"
        )
        kept_indexes = materialize(_indexes_by_document(unique_lines))
        retained.append(kept_indexes)
    return _keep_lines(docs, kept_indexes)


def _find_first_occurrences(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Deduplicate lines by 128-bit digest and return each first occurrence with its buckets."""
    lines = (
        docs.select(_document_key().alias("document"), "text")
        .select("document.*", posexplode(split("text", "\n")).alias("index", "text"))
        .withColumn("text", _trim_line(col("text")))
        .filter(col("text") != "")
    )
    digest = {f"digest{seed}": xxhash64(lit(seed), "text") for seed in range(2)}
    first_occurrences = top_k(lines.withColumns(digest), list(digest), LINE_KEY, 1)
    with_buckets = minhash.sign(first_occurrences, "text", list(digest), LINE_KEY)
    return with_buckets.select(struct(*LINE_KEY).alias("line"), "buckets")


def _get_bucket_members(lines: DataFrame) -> DataFrame:
    """Return each ``line`` in a multi-line ``bucket``, with the bucket's ``count`` and ``first``."""

    def explode_buckets(df: DataFrame) -> DataFrame:
        return df.select(explode("buckets").alias("bucket"), "line")

    def aggregate_with_window(df: DataFrame) -> DataFrame:
        window = Window.partitionBy("bucket")
        candidates = df.withColumn("count", count("*").over(window)).filter("count > 1")
        return candidates.withColumn("first", F.min("line").over(window))

    def aggregate_with_join(df: DataFrame) -> DataFrame:
        aggregates = count("*").alias("count"), F.min("line").alias("first")
        buckets = materialize(df.groupBy("bucket").agg(*aggregates).filter("count > 1"))
        return lookup_join(df, buckets, ["bucket"], sizes=buckets)

    # Sampling only detects buckets too large for a window; neither plan runs on sampled data.
    sample = lines.filter(in_sample(xxhash64("line"), SIZING_SHARE))
    sizes = (
        explode_buckets(sample)
        .groupBy("bucket")
        .agg((count("*") / SIZING_SHARE).alias("count"))
    )
    return apply_by_group_size(
        explode_buckets(lines),
        ["bucket"],
        aggregate_with_window,
        aggregate_with_join,
        WINDOW_ROWS,
        sizes,
    )


def _get_line_details(
    members: DataFrame, docs: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return a ``detail`` struct of ``text`` and ``sketch`` for each ``line`` in ``members``."""

    def select_lines(lines: Column) -> Column:
        return transform(
            "indexes",
            lambda index: struct(index.alias("index"), lines[index].alias("text")),
        )

    line_key = struct(*LINE_KEY).alias("line")
    texts = materialize(
        docs.select(_document_key().alias("document"), "text")
        .join(_indexes_by_document(members).hint("shuffle_hash"), "document")
        .select("document", inline(let(split("text", "\n"), select_lines)))
        .distinct()
        .select("document.*", "index", _trim_line(col("text")).alias("text"))
    )
    sketches = minhash.sketch(texts, "text", LINE_KEY).select(line_key, "sketch")
    details = texts.select(line_key, "text").join(sketches.hint("shuffle_hash"), "line")
    return details.select("line", struct("text", "sketch").alias("detail"))


def _link_similar_lines(
    members: DataFrame, details: DataFrame, threshold: float, minhash: MinHash
) -> DataFrame:
    """Build the same union-find forest as verifying all pairs per bucket, at much lower cost.

    Every line is first compared with the first line of its bucket, which merges a cluster of
    similar lines of any size. Each later iteration picks pivots from outside the bucket's largest
    component, compares them with the bucket's lines in other components, and removes them from the
    bucket. A bucket is resolved when one component remains. Verification is skipped for pairs that
    are already connected or whose sketches rule out a match.
    """
    candidates = members.filter("line != first")
    pairs = materialize(candidates.selectExpr("first AS a", "line AS b").distinct())
    forest = union_find.union(_filter_similar_pairs(pairs, details, threshold, minhash))
    members = candidates.filter("count > 2").select("bucket", "line")
    pivots_per_bucket = FIRST_PIVOTS
    while not (
        unresolved := materialize(_find_unresolved_buckets(members, forest, details))
    ).isEmpty():
        pivot_candidates = unresolved.filter("root != main_root")
        pivots = materialize(
            top_k(pivot_candidates, ["bucket"], ["line"], pivots_per_bucket)
        )
        edges = materialize(_match_to_pivots(unresolved, pivots, threshold, minhash))
        forest = union_find.union(edges, forest)
        buckets_at_limit = pivots.filter(col("position") == pivots_per_bucket).select(
            "bucket"
        )
        if buckets_at_limit.isEmpty():
            break
        members = lookup_join(
            unresolved.select("bucket", "line"), buckets_at_limit, ["bucket"]
        )
        members = materialize(members.join(pivots, ["bucket", "line"], "left_anti"))
        pivots_per_bucket *= 2
    return forest


def _filter_similar_pairs(
    pairs: DataFrame, details: DataFrame, threshold: float, minhash: MinHash
) -> DataFrame:
    enriched = pairs
    match_args = ("of_a", "of_b", threshold)
    for side in ("a", "b"):
        lookup = details.toDF(side, f"of_{side}").hint("shuffle_hash")
        enriched = lookup_join(
            enriched, lookup, [side], sizes=pairs.groupBy(side).count()
        )
    return enriched.filter(
        may_be_similar(*match_args) & minhash.is_similar(*match_args)
    ).select("a", "b")


def _find_unresolved_buckets(
    members: DataFrame, forest: DataFrame, details: DataFrame
) -> DataFrame:
    """Return the members of buckets that contain more than one component.

    Each row has its ``root``, its bucket's ``main_root``, its ``detail`` and all its ``buckets``.
    """
    with_roots = materialize(union_find.find_roots(members, "line", forest))
    buckets = (
        with_roots.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "root")).alias("main"), F.sum("count").alias("count")
        )
        .filter("main.count < count")
    )
    buckets = materialize(
        buckets.selectExpr("bucket", "main.root AS main_root", "count")
    )
    return (
        lookup_join(with_roots, buckets.drop("count"), ["bucket"], sizes=buckets)
        .join(details, "line")
        .withColumn("buckets", collect_list("bucket").over(Window.partitionBy("line")))
    )


def _match_to_pivots(
    members: DataFrame, pivots: DataFrame, threshold: float, minhash: MinHash
) -> DataFrame:
    """Join members to pivots on bucket, returning only similar pairs from different components.

    Pairs that share several buckets are verified only in the lowest one.

    Sketches pass through the join as flat, non-nullable columns. Reading them from nested structs
    for each pair would make the join's generated method too long for the JVM to compile.
    """

    def flatten_side(lines: DataFrame, side: str) -> DataFrame:
        sketch_cols = (
            coalesce(f"detail.sketch.{name}", lit(0)) for name in SKETCH_FIELDS
        )
        flat = lines.select(
            "bucket", "line", "root", "buckets", "detail.text", *sketch_cols
        )
        names = ("root", "buckets", "text", *SKETCH_FIELDS)
        return flat.toDF("bucket", side, *(f"{name}_{side}" for name in names))

    def build_detail(side: str) -> Column:
        sketch = struct(*(col(f"{name}_{side}").alias(name) for name in SKETCH_FIELDS))
        return struct(col(f"text_{side}").alias("text"), sketch.alias("sketch"))

    is_lowest_bucket = array_min(array_intersect("buckets_a", "buckets_b")) == col(
        "bucket"
    )
    roots_differ = col("root_a") != col("root_b")
    match_args = ("of_a", "of_b", threshold)
    is_match = (
        may_be_similar(*match_args)
        & roots_differ
        & is_lowest_bucket
        & minhash.is_similar(*match_args)
    )
    sides = flatten_side(members, "a"), flatten_side(pivots, "b")
    pairs = lookup_join(*sides, ["bucket"], rows_per_task=MEMBERS_PER_TASK)
    enriched = pairs.withColumns(
        {f"of_{side}": build_detail(side) for side in ("a", "b")}
    )
    return enriched.filter(is_match).select("a", "b")


def _keep_lines(docs: DataFrame, kept_indexes: DataFrame) -> DataFrame:
    def filter_lines(lines: Column) -> Column:
        def build_result(indexes: Column) -> Column:
            return struct(
                array_join(transform(indexes, lambda index: lines[index]), "\n").alias(
                    "text"
                ),
                size(indexes).alias("kept"),
                (size(lines) - size(indexes)).alias("removed"),
            )

        blank_indexes = transform(
            lines, lambda line, index: when(_trim_line(line) == "", index)
        )
        indexes = concat(coalesce("indexes", array()), array_compact(blank_indexes))
        return when(lines.isNotNull(), let(sort_array(indexes), build_result))

    deduplicated = (
        pack_columns(docs, document=_document_key())
        .join(kept_indexes.hint("shuffle_hash"), "document", "left")
        .select("row", let(split("row.text", "\n"), filter_lines).alias("outcome"))
    )
    counts = {
        f"lines_{n}": coalesce(f"outcome.{n}", lit(0)) for n in ("kept", "removed")
    }
    return unpack_columns(deduplicated, text=col("outcome.text"), **counts)


def _indexes_by_document(lines: DataFrame) -> DataFrame:
    document_key = struct("line.doc_id", "line.content").alias("document")
    return (
        lines.select(document_key, "line.index")
        .repartition("document")
        .groupBy("document")
        .agg(collect_set("index").alias("indexes"))
    )


def _document_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("content"))


def _trim_line(line: Column) -> Column:
    """Trim whitespace. ``btrim`` scans the whole line, so it is applied only to padded lines."""
    is_padded = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in TRIM_CHARS)
    )
    return when(is_padded, btrim(line, lit(TRIM_CHARS))).otherwise(line)
