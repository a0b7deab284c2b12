import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from shelfrank.llm import queries, simhash
from tests import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows


def fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def expected_components(fingerprints, radius=4):
    edges = [
        [a, b]
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= radius
    ]
    return brute_force.components([*([node] for node in fingerprints), *edges])


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_groups_match_brute_force(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    texts = collect_rows(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts}
    expected = [
        (n, f"{fingerprints[n]:016x}", min(group))
        for n, group in expected_components(fingerprints).items()
    ]
    assert_same_rows(queries.simhash_groups(spark, data_dir), expected)


def test_groups_edge_case_long_and_near_duplicate_texts(spark, large_plans):
    long_text = prose(random.Random(0), simhash.SHINGLES_PER_BATCH + 500)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d a b c d e",
        long_text,
        long_text + " Nearly.",
    ]
    fingerprints = dict(enumerate(map(fingerprint, texts)))
    expected = [
        (n, f"{fingerprints[n]:016x}", min(group))
        for n, group in expected_components(fingerprints).items()
    ]
    groups = simhash.near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, texts))
    )
    assert_same_rows(groups, expected)
    assert sorted(expected)[-1][2] == len(texts) - 2


@pytest.mark.parametrize(
    "radius, tile_size, group_size", [(4, 2048, 8192), (4, 5, 8), (0, 5, 1)]
)
def test_tiling_and_grouping_preserve_connected_components(
    spark, radius, tile_size, group_size
):
    rng = random.Random(1)
    values = [0, -1, 0b1111, -(2**63)]
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(63), rng.randrange(7)))
        random_value = rng.randrange(-(2**63), 2**63)
        values.append(
            rng.choice(values) ^ flip_mask if rng.random() < 0.8 else random_value
        )
    fingerprints = dict(enumerate(values))
    fingerprints_df = create_df(spark, "node long, bits long", fingerprints.items())
    edges = collect_rows(
        simhash.find_edges_within_radius(fingerprints_df, radius, tile_size, group_size)
    )
    actual = brute_force.components(
        [*([node] for node in fingerprints), *map(list, edges)]
    )
    assert actual == expected_components(fingerprints, radius)


@pytest.mark.parametrize("count", [10**6, 10**9, 10**12])
def test_group_masks_bound_comparisons_and_tolerate_four_bit_flips(count):
    masks = simhash._group_masks(count, 4, simhash.MIN_GROUP_SIZE)
    assert (
        sum(count >> mask.bit_count() for mask in masks) < 300 * simhash.MIN_GROUP_SIZE
    )
    for seed in range(300):
        flip_mask = sum(1 << bit for bit in random.Random(seed).sample(range(64), 4))
        assert any(not mask & flip_mask for mask in masks)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (7, "a b"),
        (3, "A  b"),
        (3, "A  b"),
        (4, None),
        (5, ""),
        (None, "x"),
        (None, "x"),
    ]
    docs = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    expected = create_df(spark, DOCUMENTS_SCHEMA, [(3, "A  b"), (4, None), (None, "x")])
    assert_same_rows(
        simhash.drop_near_duplicates(docs), with_conflicting_columns(expected)
    )
