"""Near-duplicate detection with SimHash, using an exact tiled comparison of fingerprints."""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from shelfrank.llm import union_find
from shelfrank.llm.batches import map_values
from shelfrank.llm.rows import pack_columns, unpack_columns
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ranking import top_k
from shelfrank.plans.scratch import materialize
from shelfrank.plans.shipping import runs_on_executors

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
RADIUS = 4

SHINGLES_PER_BATCH = 1 << 15
TILE_SIZE = 2048
TILE_ROWS_PER_BATCH = 32
MIN_GROUP_SIZE = 8192
MAX_MATCHING_BLOCKS = 4


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text, as a bigint.

    Text is split on ASCII whitespace, with A-Z lower-cased. A bit is set if it is set in the
    XXH64 of more than half of the word shingles, including duplicates. Text shorter than a shingle
    counts as one shingle; null text or text without words has the fingerprint 0.
    """
    fingerprint = partial(_fingerprint, shingle_words=shingle_words)
    return map_values(text.cast("binary"), fingerprint, pa.int64())


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return the ``doc_id``, hex ``fingerprint`` and ``component_id`` of each row.

    Documents are connected if their fingerprints are within Hamming distance ``radius``, and each
    component is labelled with its smallest id. Each id is assumed to map to one text, though
    duplicate rows are allowed. A row with a null id adds no edges: it gets the component of an
    identical fingerprint, or null if there is none.
    """
    fingerprint = simhash(col("text"), shingle_words).alias("bits")
    fingerprints = materialize(docs.select(col("doc_id").cast("long"), fingerprint))
    nodes = materialize(
        fingerprints.dropna().groupBy("bits").agg(F.min("doc_id").alias("node"))
    )
    forest = union_find.union(find_edges_within_radius(nodes, radius))
    components = union_find.find_roots(nodes, "node", forest, "component_id").drop(
        "node"
    )
    return lookup_join(fingerprints, components, ["bits"], "left").select(
        "doc_id",
        lpad(lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`near_duplicate_groups`.

    Rows with a null id are deduplicated by exact text.
    """
    groups = near_duplicate_groups(docs, shingle_words, radius)
    duplicate_ids = materialize(
        groups.filter("doc_id != component_id").select("doc_id").distinct()
    )
    text_hash = xxhash64("text")
    null_id_key = when(isnull("doc_id"), text_hash)
    packed = pack_columns(
        docs, doc_id=col("doc_id"), content=text_hash, unnamed=null_id_key
    )
    canonical_docs = packed.join(duplicate_ids, "doc_id", "left_anti")
    return unpack_columns(top_k(canonical_docs, ["doc_id", "unnamed"], ["content"], 1))


def find_edges_within_radius(
    fingerprints: DataFrame,
    radius: int,
    tile_size: int = TILE_SIZE,
    group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return edges ``a``, ``b`` connecting each ``node`` pair with ``bits`` within ``radius``.

    A tile holds about ``tile_size`` fingerprints with the same popcount. Tile pairs whose popcounts
    differ by more than ``radius`` cannot contain a match and are pruned. All other tile pairs in a
    group are compared exhaustively, and each emits only a spanning forest of its edges.
    """
    if not 0 <= radius <= BITS // 2:
        raise ValueError(f"the radius must be from 0 to {BITS // 2}, not {radius}")
    tiles = _build_tiles(
        fingerprints, _group_masks(fingerprints.count(), radius, group_size), tile_size
    )
    candidate_popcounts = explode(sequence("ones", col("ones") + radius))
    other_tiles = tiles.toDF(
        "mask", "key", "other_ones", "other_slice", "other_members"
    )
    pairs = (
        tiles.withColumn("other_ones", candidate_popcounts)
        .join(other_tiles, ["mask", "key", "other_ones"])
        .filter("ones < other_ones OR slice <= other_slice")
    )
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        pairs.repartition(
            num_partitions, "mask", "key", "ones", "slice", "other_ones", "other_slice"
        )
        .select("members", "other_members")
        .mapInArrow(partial(_compare_tiles, radius=radius), "a long, b long")
    )


def _group_masks(count: int, radius: int, group_size: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match under at least one.

    Of ``radius + n`` disjoint bit blocks, at least ``n`` must match exactly. Comparing only within
    groups that match on ``n`` blocks therefore misses no pairs, and keeps the work per fingerprint
    nearly constant. Uses the cheapest layout whose groups still hold at least ``group_size``
    fingerprints or half of the total, whichever is smaller.
    """
    layouts = [
        (
            comb(radius + num_matching, num_matching) * (count >> num_matching * width),
            num_matching,
            width,
        )
        for num_matching in range(1, MAX_MATCHING_BLOCKS + 1)
        for width in range(1, (BITS - 1) // (radius + num_matching) + 1)
        if count >> num_matching * width >= min(group_size, count // 2)
    ]
    _, num_matching, width = min(layouts)
    blocks = [
        ((1 << width) - 1) << index * width for index in range(radius + num_matching)
    ]
    return [sum(subset) for subset in combinations(blocks, num_matching)]


def _build_tiles(
    fingerprints: DataFrame, masks: list[int], tile_size: int
) -> DataFrame:
    bucket_keys = ["mask", "key", "ones"]
    entries = fingerprints.withColumn(
        "mask", explode(lit(masks).cast("array<long>"))
    ).withColumns(
        {"key": col("bits").bitwiseAND(col("mask")), "ones": bit_count("bits")}
    )
    bucket_sizes = materialize(entries.groupBy(*bucket_keys).count())
    num_tiles = ceil(col("count") / tile_size)
    return (
        lookup_join(entries, bucket_sizes, bucket_keys, sizes=bucket_sizes)
        .groupBy(*bucket_keys, pmod(xxhash64("bits"), num_tiles).alias("slice"))
        .agg(collect_list(struct("bits", "node")).alias("members"))
    )


@runs_on_executors
def _fingerprint(text: pa.Scalar, shingle_words: int) -> int:
    words = (text.as_py() or b"").lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), "<u8")):
        bits = np.unpackbits(chunk.view(np.uint8), bitorder="little").reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(chunk)
    return (
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").view("<i8").item()
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile, other_tile in zip(*batch.columns):
            bits, nodes = (field.to_numpy() for field in tile.values.flatten())
            other_bits, other_nodes = (
                field.to_numpy() for field in other_tile.values.flatten()
            )
            rows, columns = _find_close_pairs(
                bits.view(np.uint64), other_bits.view(np.uint64), radius
            )
            yield _spanning_edges(nodes[rows], other_nodes[columns])


def _find_close_pairs(
    bits: np.ndarray, other_bits: np.ndarray, radius: int
) -> tuple[np.ndarray, ...]:
    flat_indices = []
    for start in range(0, len(bits), TILE_ROWS_PER_BATCH):
        distances = np.bitwise_count(
            bits[start : start + TILE_ROWS_PER_BATCH, None] ^ other_bits
        )
        flat_indices.append(
            np.flatnonzero(distances <= radius) + start * len(other_bits)
        )
    return np.divmod(np.concatenate(flat_indices), len(other_bits))


def _spanning_edges(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.stack([a, b]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = nodes != nodes[roots]
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots][is_non_root]})
