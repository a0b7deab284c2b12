"""Block-wise top-k set similarity search over frequent items, avoiding a pairwise self-join.

Among owners with identical items, only the ``k + 1`` smallest sets can be a nearest neighbor. With
few frequent items, or many duplicate sets, this leaves only a few *candidates*. Candidates are
partitioned into blocks of bounded size, and each entry is routed to the blocks containing its item.
Each task counts overlaps against one block in arrays and emits only the top matches per query set.
It scans candidates in ascending size order and prunes those ruled out by size alone.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    xxhash64,
)

from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ranking import top_k
from shelfrank.operators.unions import union_tagged
from shelfrank.plans.scratch import materialize
from shelfrank.plans.shipping import runs_on_executors
from shelfrank.schemas import LONG, schema_of

PAIR_COLUMNS = ("owner", "size", "other", "other_size")

SETS_PER_BAND = 1_024
MEETINGS_AT_ONCE = 1 << 20


def find_top_overlaps(entries: DataFrame, k: int, entries_per_block: int) -> DataFrame:
    """Return a superset of each owner's top ``k`` pairs, with their ``shared`` item counts.

    Each entry has an ``owner``, the ``size`` of its full set, an ``item`` and that item's number of
    ``owners``. Pairs are ranked by Jaccard similarity, with ties broken by the smaller ``other``.
    """
    candidates = _assign_candidate_blocks(entries, k, entries_per_block)
    # Replicate blocks that receive many query entries, and split the owners across the replicas.
    query_entry_count = F.sum("owners").over(Window.partitionBy("block"))
    routes = materialize(
        candidates.select("item", "block")
        .distinct()
        .join(entries.select("item", "owners").distinct(), "item")
        .select(
            "item", "block", ceil(query_entry_count / entries_per_block).alias("copies")
        )
    )
    queries = lookup_join(entries.drop("owners"), routes, ["item"]).withColumn(
        "copy", pmod(xxhash64("owner"), "copies")
    )
    blocks = candidates.join(routes, ["item", "block"]).withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )
    owner_type = entries.schema["owner"].dataType
    pair_schema = schema_of(
        owner=owner_type, size=LONG, other=owner_type, other_size=LONG, shared=LONG
    )
    top_pairs = (
        union_tagged({"seeker": queries, "block": blocks}, "side")
        .groupBy("block", "copy")
        .applyInArrow(lambda rows: _search_block(rows, k + 1), pair_schema)
    )
    return top_pairs.filter(col("owner") != col("other"))


def _assign_candidate_blocks(
    entries: DataFrame, k: int, entries_per_block: int
) -> DataFrame:
    """Assign candidate entries to a ``block``, co-locating sets with a common item prefix."""
    sets = entries.groupBy("owner", "size").agg(
        sort_array(collect_list("item")).alias("items")
    )
    candidates = materialize(top_k(sets, ["items"], ["size", "owner"], k + 1))
    total_entries = candidates.agg(F.sum(size("items"))).first()[0] or 1
    partitioned_df = candidates.repartitionByRange(
        math.ceil(total_entries / entries_per_block), "items"
    )
    block = spark_partition_id().alias("block")
    return materialize(
        partitioned_df.select("owner", "size", explode("items").alias("item"), block)
    )


@runs_on_executors
def _search_block(rows: pa.Table, keep: int) -> pa.Table:
    query_rows, block_rows = (
        rows.filter(pc.equal(rows["side"], side)) for side in ("seeker", "block")
    )
    items = pc.unique(block_rows["item"])
    (queries, query_entries), (candidates, candidate_entries) = _encode_sets(
        query_rows, items
    ), _encode_sets(block_rows, items)
    query_sizes = queries["size"].to_numpy()
    candidate_sizes = candidates["size"].to_numpy()
    query_entry_counts = np.bincount(query_entries[0])
    candidate_entry_counts = np.bincount(candidate_entries[0])

    def compute_jaccard(
        query_idx: np.ndarray, candidate_idx: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        return overlap / (
            query_sizes[query_idx] + candidate_sizes[candidate_idx] - overlap
        )

    top_pairs = np.empty((3, 0), dtype=np.int64)
    thresholds = np.zeros(len(queries))
    size_order = np.argsort(candidate_sizes)
    for band in np.split(
        size_order, range(SETS_PER_BAND, len(size_order), SETS_PER_BAND)
    ):
        max_overlap = np.minimum(query_entry_counts, candidate_entry_counts[band].max())
        can_improve = (
            compute_jaccard(np.arange(len(queries)), band[0], max_overlap) >= thresholds
        )
        pair_batches = [top_pairs]
        for query_batch, overlaps in _iter_overlap_batches(
            query_entries[:, can_improve[query_entries[0]]],
            candidate_entries,
            band,
            len(items),
        ):
            scores = compute_jaccard(query_batch[:, None], band, overlaps)
            kth = max(len(band) - keep, 0)
            min_scores = np.maximum(
                thresholds[query_batch], np.partition(scores, kth)[:, kth]
            )
            row, column = np.nonzero((scores >= min_scores[:, None]) & (overlaps > 0))
            pair_batches.append(
                np.stack([query_batch[row], band[column], overlaps[row, column]])
            )
            pair_batches[-1] = _select_top_pairs(
                pair_batches[-1], scores[row, column], keep
            )[0]
        top_pairs = np.concatenate(pair_batches, axis=1)
        top_pairs, is_cutoff = _select_top_pairs(
            top_pairs, compute_jaccard(*top_pairs), keep
        )
        thresholds[top_pairs[0, is_cutoff]] = compute_jaccard(*top_pairs[:, is_cutoff])
    columns = [
        *queries.take(top_pairs[0]).columns,
        *candidates.take(top_pairs[1]).columns,
        top_pairs[2],
    ]
    return pa.table(columns, names=[*PAIR_COLUMNS, "shared"])


def _encode_sets(entries: pa.Table, items: pa.Array) -> tuple[pa.Table, np.ndarray]:
    """Return the sorted owners with their sizes, and the entries as (owner, item) index pairs."""
    owners = (
        entries.group_by(["owner", "size"], use_threads=False)
        .aggregate([])
        .sort_by("owner")
    )
    owner_idx = pc.index_in(entries["owner"], owners["owner"]).to_numpy()
    item_idx = pc.index_in(entries["item"], items).to_numpy()
    return (
        owners,
        np.stack([owner_idx, item_idx]).astype(np.int64)[:, np.argsort(owner_idx)],
    )


def _iter_overlap_batches(
    query_entries: np.ndarray,
    candidate_entries: np.ndarray,
    band: np.ndarray,
    num_items: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of query indices with their overlap matrix against a candidate band."""
    candidate_to_column = np.full(candidate_entries[0, -1] + 1, -1)
    candidate_to_column[band] = np.arange(len(band))
    candidate_idx, item_idx = candidate_entries[
        :, candidate_to_column[candidate_entries[0]] >= 0
    ]
    postings = candidate_to_column[candidate_idx[np.argsort(item_idx)]]
    posting_lengths = np.bincount(item_idx, minlength=num_items)
    posting_ends = np.cumsum(posting_lengths)

    query_idx, row = np.unique(query_entries[0], return_inverse=True)
    match_counts = posting_lengths[query_entries[1]]
    batch_ids = (
        np.cumsum(np.bincount(row, match_counts) + len(band)) // MEETINGS_AT_ONCE
    )[row]
    for entry_idx in filter(
        len, np.split(np.arange(len(row)), np.flatnonzero(np.diff(batch_ids)) + 1)
    ):
        counts = match_counts[entry_idx]
        start_row = row[entry_idx[0]]
        end_row = row[entry_idx[-1]] + 1
        offsets = posting_ends[query_entries[1, entry_idx]] - np.cumsum(counts)
        matched_columns = postings[np.repeat(offsets, counts) + np.arange(counts.sum())]
        flat_idx = (
            np.repeat((row[entry_idx] - start_row) * len(band), counts)
            + matched_columns
        )
        overlaps = np.bincount(flat_idx, minlength=(end_row - start_row) * len(band))
        yield query_idx[start_row:end_row], overlaps.reshape(-1, len(band))


def _select_top_pairs(
    pairs: np.ndarray, scores: np.ndarray, keep: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``keep`` pairs per query and a mask of those ranked exactly ``keep``.

    Ties are broken by the smaller candidate index.
    """
    pairs = pairs[:, np.lexsort((pairs[1], -scores, pairs[0]))]
    rank = np.arange(pairs.shape[1]) - np.searchsorted(pairs[0], pairs[0])
    return pairs[:, rank < keep], rank[rank < keep] == keep - 1
