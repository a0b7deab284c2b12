import random
from itertools import pairwise

from shelfrank.llm.union_find import union
from tests import brute_force
from tests.support import assert_same_rows, create_df


def expected_forest(edges):
    components = brute_force.components(map(list, edges))
    return [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]


def test_root_is_min_node_for_chains_stars_self_loops_and_duplicate_edges(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *((200, n) for n in range(100, 150)),
        (300, 300),
        (-1, -2),
        (-2, -1),
    ]
    assert_same_rows(
        union(create_df(spark, "a long, b long", edges)), expected_forest(edges)
    )


def test_incremental_union_extends_forest_and_keeps_original_readable(
    spark, large_plans
):
    initial_edges = [(5, 6), (3, 4), (8, 9)]
    new_edges = [(6, 4), (1, 6), (8, 9)]
    forest = union(create_df(spark, "a long, b long", initial_edges))
    updated_forest = union(
        create_df(spark, "a long, b long", [*new_edges, (None, 1)]), forest
    )
    assert_same_rows(updated_forest, expected_forest(initial_edges + new_edges))
    assert_same_rows(forest, expected_forest(initial_edges))
