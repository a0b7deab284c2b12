import random
from collections import Counter
from itertools import cycle

import pytest

from shelfrank.llm import mixing, queries
from tests import brute_force
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_rows

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_water_filling_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights, budget, targets = (
        dict(zip(sources, cycle([5, 2, 1]))),
        1.5 * sum(sizes.values()),
        {},
    )
    while True:
        shares = {
            source: budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            over_cap := [
                source
                for source in uncapped_weights
                if shares[source] > 2 * sizes[source]
            ]
        ):
            return targets | shares
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del uncapped_weights[source]


def assert_valid_mixing_plan(plan):
    by_source = brute_force.group_by_key((row.source, row) for row in plan)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in compute_water_filling_targets(sizes).items():
        rows = by_source[source]
        assert {(row.source_size, row.target) for row in rows} == {
            (sizes[source], rows[0].target)
        }
        assert rows[0].target == pytest.approx(target)
        sampled_size = sum(row.size * row.copies for row in rows)
        assert abs(sampled_size - target) <= max(row.size for row in rows) / 2
        copy_counts = {row.copies for row in rows}
        assert max(copy_counts) <= min(2, min(copy_counts) + 1)


def test_source_mix_meets_targets_on_sample_data(spark, sample_data):
    plan = queries.source_mix(spark, str(sample_data / "sf0.01")).collect()
    assert_valid_mixing_plan(plan)
    assert all(row.taken == row.size * row.copies for row in plan)


def test_plan_handles_skewed_and_edge_case_sources_regardless_of_partitioning(
    spark, large_plans
):
    rng = random.Random(0)
    sources = ["hot"] * 6 + [None, "", "é", "Z", "\N{GRINNING FACE}"]
    rows = [
        (n, rng.choice(sources), "w\xa0w\t" * rng.randrange(40)) for n in range(1_500)
    ]
    docs = create_df(
        spark,
        SOURCE_DOCUMENTS_SCHEMA,
        [*rows, (-1, "mute", None), (None, "long", "w " * 100_000)],
    )
    weights = mixing.assign_round_robin_weights(docs, [5, 2, 1])
    plan = mixing.plan_mix(docs, weights).collect()
    assert_valid_mixing_plan(plan)
    assert all(row.size == len((row.text or "").encode().split()) for row in plan)
    assert_same_rows(mixing.plan_mix(docs.repartition(3), weights), plan)


def test_mix_upsamples_full_rows_and_drops_unweighted_sources(spark):
    rows = [
        (1, "a", "w w"),
        (1, "a", "w w"),
        (2, "b", "w " * 10),
        (3, "c", "w"),
        (4, "d", "w"),
    ]
    docs = with_conflicting_columns(create_df(spark, SOURCE_DOCUMENTS_SCHEMA, rows))
    weights = create_df(
        spark, WEIGHTS_SCHEMA, [("a", 9.0), ("b", 1.0), ("c", None), ("absent", 5.0)]
    )
    mixed = mixing.mix_sources(docs, weights, epochs=18 / 16)
    assert mixed.columns == docs.columns
    assert Counter(collect_rows(mixed.select("doc_id", "size"))) == {
        (1, "extra"): 4,
        (2, "extra"): 1,
    }
