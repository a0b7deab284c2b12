"""Exact top-k Jaccard similarity search that avoids a self-join on frequent items.

An item with more than ``crowd`` owners is *frequent*. A set's nearest neighbors fall into two cases:

1. Sets that share an infrequent item with it. There are at most ``crowd`` per item, so a self-join
   finds them all, and their overlap on frequent items is looked up afterwards.
2. Sets that share only frequent items. These are in its top ``k`` even when only frequent items
   count toward the overlap, so :func:`find_top_overlaps` finds them.

There is no sampling or truncation: ``crowd`` only determines which strategy handles an item.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, inline, lit, struct, when

from shelfrank.functions.columns import sum_columns
from shelfrank.operators.joins import fan_out_join, lookup_join
from shelfrank.operators.overlap_search import PAIR_COLUMNS, find_top_overlaps
from shelfrank.operators.ranking import top_k
from shelfrank.operators.skew import split_by_group_size
from shelfrank.operators.unions import union_by_name
from shelfrank.plans.branches import run_concurrently
from shelfrank.plans.scratch import materialize

FREQUENT_ITEM_THRESHOLD = 64
ENTRIES_PER_BLOCK = 200_000

OTHER_SIDE_RENAMES = {"owner": "other", "size": "other_size", "length": "other_length"}


def nearest_sets(
    memberships: DataFrame, k: int, crowd: int = FREQUENT_ITEM_THRESHOLD
) -> DataFrame:
    """For each ``owner``, return the ``k`` most similar ``other`` owners sharing an ``item``.

    ``memberships`` must contain distinct, non-null (owner, item) rows and is read several times. The
    result includes ``shared``, ``similarity`` and ``position``; ties go to the smaller ``other``.
    """
    entries = materialize(_shared_entries(memberships))
    infrequent_df = entries.filter(col("owners") <= crowd)
    matches = infrequent_df.join(_rename_to_other_side(infrequent_df), "item")
    pairs = _count_shared(matches.filter(col("owner") < col("other")))
    frequent_df = entries.filter(col("owners") > crowd)
    candidates = (
        _symmetrize_pairs(pairs)
        if frequent_df.isEmpty()
        else _merge_frequent_item_pairs(pairs, frequent_df, k)
    )
    return _top_k_by_similarity(candidates, k).drop("size", "other_size")


def _merge_frequent_item_pairs(
    pairs: DataFrame, frequent_df: DataFrame, k: int
) -> DataFrame:
    candidate_dfs = run_concurrently(
        pairs.sparkSession,
        lambda: _top_k_by_similarity(
            _symmetrize_pairs(_add_overlap(pairs, frequent_df)), k
        ),
        lambda: _top_k_by_similarity(_search_frequent_items(frequent_df, k), k),
    )
    # Deduplicate with max: if both branches find a pair, only the first has its full overlap count.
    return (
        union_by_name(candidate_dfs)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.max("shared").alias("shared"))
    )


def _search_frequent_items(frequent_df: DataFrame, k: int) -> DataFrame:
    """Run the block-wise search, falling back to a join for the rare sets larger than a block."""
    regular_df, oversized_df = split_by_group_size(
        frequent_df, ["owner"], ENTRIES_PER_BLOCK
    )
    if oversized_df is None:
        return find_top_overlaps(frequent_df, k, ENTRIES_PER_BLOCK)
    matches = lookup_join(
        frequent_df, materialize(_rename_to_other_side(oversized_df)), ["item"]
    )
    oversized_pairs = _count_shared(matches.filter(col("owner") != col("other")))
    regular_pairs = find_top_overlaps(regular_df, k, ENTRIES_PER_BLOCK)
    return union_by_name([_symmetrize_pairs(oversized_pairs).distinct(), regular_pairs])


def _rename_to_other_side(entries: DataFrame) -> DataFrame:
    return entries.drop("owners").withColumnsRenamed(OTHER_SIDE_RENAMES)


def _count_shared(matches: DataFrame) -> DataFrame:
    return matches.groupBy(*PAIR_COLUMNS).agg(count("*").alias("shared"))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    swapped_cols = [
        col(source).alias(name)
        for source, name in zip(PAIR_COLUMNS[2:] + PAIR_COLUMNS[:2], PAIR_COLUMNS)
    ]
    return pairs.select(
        inline(array(struct(*PAIR_COLUMNS), struct(*swapped_cols))), "shared"
    )


def _top_k_by_similarity(pairs: DataFrame, k: int) -> DataFrame:
    similarity = col("shared") / (col("size") + col("other_size") - col("shared"))
    scored_df = pairs.select(*PAIR_COLUMNS, "shared", similarity.alias("similarity"))
    return top_k(scored_df, ["owner"], [desc("similarity"), "other"], k)


def _shared_entries(memberships: DataFrame) -> DataFrame:
    """Return rows whose item has multiple ``owners``, with the ``size`` of the owner's full set."""
    set_sizes = memberships.groupBy("owner").agg(count("*").alias("size"))
    shared_items = (
        memberships.groupBy("item")
        .agg(count("*").alias("owners"))
        .filter(col("owners") > 1)
    )
    return lookup_join(
        lookup_join(memberships, shared_items, ["item"]), set_sizes, ["owner"]
    )


def _add_overlap(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Add each pair's overlap in ``entries`` to ``shared``, probing from the side with fewer."""
    entry_counts = entries.groupBy("owner").agg(count("*").alias("length"))
    pairs = lookup_join(pairs, entry_counts, ["owner"], "left")
    pairs = materialize(
        lookup_join(pairs, _rename_to_other_side(entry_counts), ["other"], "left")
    )

    owner_is_shorter = col("length") <= col("other_length")
    oriented_pairs = pairs.dropna().select(
        *PAIR_COLUMNS,
        when(owner_is_shorter, col("owner")).otherwise(col("other")).alias("shorter"),
        when(owner_is_shorter, col("other")).otherwise(col("owner")).alias("longer"),
    )
    owner_items = entries.select("owner", "item")
    probes = fan_out_join(
        oriented_pairs, owner_items.withColumnRenamed("owner", "shorter"), ["shorter"]
    )
    matches = lookup_join(
        probes,
        owner_items.withColumnRenamed("owner", "longer"),
        ["longer", "item"],
        "left_semi",
    )
    return (
        union_by_name([pairs, matches.withColumn("shared", lit(1))])
        .groupBy(*PAIR_COLUMNS)
        .agg(*sum_columns("shared"))
    )
