import math
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfrank.llm import annuli, queries
from shelfrank.llm.pivot_search import PivotIndex, quantize
from shelfrank.sql_checks import equivalent_sql
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_vectors, vectors, k):
    for query_id, query in query_vectors:
        scores = [
            (-sum(map(int.__mul__, query, x)), n) for n, x in vectors if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -score


def search(spark, vectors, query_vectors, k, **index_options):
    index = PivotIndex.build(
        with_conflicting_columns(create_df(spark, VECTORS_SCHEMA, vectors)),
        **index_options,
    )
    return index.search(
        create_df(spark, VECTORS_SCHEMA, query_vectors).toDF("query_id", "vector"),
        k,
        skip_own=True,
    )


def test_nearest_vectors_match_sql_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'")
        expected = conn.sql(equivalent_sql(queries.nearest_vectors)).fetchall()
    assert_same_rows(queries.nearest_vectors(spark, data_dir), expected)


def test_search_matches_brute_force_with_clusters_duplicates_and_ties(
    spark, large_plans
):
    rng = random.Random(0)
    centroids = [[rng.randint(-60, 60) for _ in range(3)] for _ in range(8)]
    points = [
        [x + rng.randint(-4, 4) for x in rng.choice(centroids)] for _ in range(600)
    ]
    vectors = list(
        enumerate(rng.sample([*points, *[centroids[0]] * 300], 900) + [[0, 0, 0]])
    )
    actual = search(
        spark, vectors, vectors[::9], 5, vectors_per_pivot=60, most_rows_per_shard=25
    )
    assert_same_rows(actual, brute_force_top_k(vectors[::9], vectors, 5))


def test_search_handles_edge_case_vectors_large_scores_and_fewer_than_k_results(spark):
    valid_vectors = [
        (1, [2**31 + 1, 1]),
        (2, [2**31 + 3]),
        (3, []),
        (4, [-5, 7]),
        (4, [-5, 7]),
    ]
    vectors = [*valid_vectors, (5, None), (6, [1, None]), (None, [1, 1])]
    assert_same_rows(
        search(spark, vectors, vectors, 9),
        brute_force_top_k(valid_vectors[:4], valid_vectors, 9),
    )


def test_search_prunes_annuli_outside_bounds(monkeypatch):
    angles = np.linspace(0, np.pi, 16 * annuli.ANNULUS_SIZE)
    circle = np.rint(1e6 * np.column_stack([np.cos(angles), np.sin(angles)])).astype(
        np.int64
    )
    shard = (np.linalg.norm(circle - circle[0], axis=1), np.arange(len(circle)), circle)
    query_block = (np.array([900]), np.array([annuli.NO_SCORE]), circle[900:901])
    inner_products, calls = annuli._inner_products, []
    monkeypatch.setattr(
        annuli,
        "_inner_products",
        lambda *args: calls.append(args) or inner_products(*args),
    )
    neighbors = annuli._search_annuli(
        circle[0].astype(float), query_block, shard, k=2, skip_own=True
    )
    assert sorted(neighbors["vec_id"].to_pylist()) == [899, 901] and len(calls) == 1


def test_quantize_floors_values_and_invalid_inputs_are_rejected(spark):
    rows = [[0.5, -0.001], [math.nan], [-math.inf], [1.0, None], None]
    vectors = create_df(spark, "embedding array<float>", [(row,) for row in rows])
    quantized = collect_rows(vectors.select(quantize(col("embedding"), 256)))
    assert quantized == [([128, -1],), *[(None,)] * 4]
    with pytest.raises(ValueError, match="at least one place"):
        search(spark, [], [], 0)
