from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from shelfrank.insights.queries import advertiser_groups
from shelfrank.rankings import models
from shelfrank.rankings.consensus import consensus_weights
from shelfrank.rankings.events import active_ad_counts, active_view_counts
from shelfrank.rankings.lists import read_history
from shelfrank.rankings.queries import (
    consensus_ranking,
    steady_recommendations,
    top_ctr_without_floods,
)
from tests import brute_force
from tests.support import (
    assert_same_rows,
    may_timestamp,
    may_date,
    collect_rows,
    select,
    write_tables,
)
from tests.worked_example import DEPTH

LIST_ENTRIES_SQL = """
    SELECT advertiser_id, model || date, product_id, score
    FROM published_lists WHERE score IS NOT NULL
"""


def collect_may_9_scores(ranking_df, score_col):
    may_9_df = ranking_df.filter(col("date") == may_date(9)).orderBy(
        "advertiser_id", "position"
    )
    return collect_rows(may_9_df.select("advertiser_id", "product_id", score_col))


def test_view_ranking_breaks_ties_by_lowest_product_id(example):
    ranking_df = models.rank_by_views(
        active_view_counts(example.views, example.advertisers), DEPTH
    )
    assert collect_may_9_scores(ranking_df, "count") == [
        ("A", "p1", 3),
        ("A", "p2", 2),
        ("B", "p1", 1),
    ]


def test_ctr_ranking_breaks_ties_by_first_seen_product(example):
    ranking_df = models.rank_by_ctr(
        active_ad_counts(example.ads, example.advertisers), DEPTH
    )
    expected = [
        ("A", "p3", 2.0),
        ("A", "p4", 0.5),
        ("B", "p1", 0.03125),
        ("B", "p2", 0.0),
    ]
    assert collect_may_9_scores(ranking_df, "ctr") == expected


def test_ctr_ranking_breaks_ties_by_lowest_product_id_without_seq_column(example):
    counts_df = active_ad_counts(example.ads.drop("seq"), example.advertisers)
    assert collect_may_9_scores(models.rank_by_ctr(counts_df, DEPTH), "ctr")[1] == (
        "A",
        "p1",
        0.5,
    )


def test_ctr_zero_ranking_ignores_clicks_without_impressions_and_other_event_types(
    example,
):
    ranking_df = models.rank_by_ctr_zero(
        active_ad_counts(example.ads, example.advertisers), DEPTH
    )
    assert collect_may_9_scores(ranking_df, "ctr") == [
        ("A", "p1", 0.5),
        ("A", "p4", 0.5),
        ("B", "p1", 0.03125),
    ]


def test_consensus_weights_match_brute_force_for_oversized_advertiser(
    spark, tmp_path, large_plans
):
    first_day = [
        ("BIG", product_id, may_date(1), score)
        for product_id, score in zip("abcd", (3.0, 2.0, 2.0, 1.0))
    ]
    second_day = [
        ("BIG", "b", may_date(2), float("nan")),
        ("BIG", "c", may_date(2), 9.0),
    ]
    ctr_rows = [
        *first_day,
        *second_day,
        ("BIG", "", may_date(3), 0.0),
        ("SMALL", "a", may_date(1), 0.0),
    ]
    data_dir = write_tables(tmp_path, top_ctr_df=ctr_rows)
    weights_df = consensus_weights(read_history(spark, data_dir), rows_per_task=3)
    assert_same_rows(
        weights_df, brute_force.consensus_weights(select(data_dir, LIST_ENTRIES_SQL))
    )


def test_solvers_agree_on_sample_and_clean_up_intermediate_checkpoints(
    spark, sample_data, large_plans
):
    history_df = read_history(spark, str(sample_data / "sf0.01"))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("shelfrank-*"))
    distributed_weights, local_weights = (
        {
            row[:3]: row[3]
            for row in collect_rows(consensus_weights(history_df, 1e-4, rows_per_task))
        }
        for rows_per_task in (1, 10**6)
    )
    assert distributed_weights.keys() == local_weights.keys()
    abs_diffs = brute_force.group_by_key(
        (key[0], abs(distributed_weights[key] - local_weights[key]))
        for key in local_weights
    )
    assert max(map(sum, abs_diffs.values())) < 2e-4
    assert len(set(checkpoint_dir.glob("shelfrank-*")) - checkpoints_before) < 12


def test_large_catalog_retains_precision_alongside_many_small_catalogs(spark, tmp_path):
    small_catalog_rows = [
        (f"A{n}", product_id, may_date(1), ord(product_id))
        for n in range(30_000)
        for product_id in "ab"
    ]
    large_catalog_rows = [
        ("LARGE", f"p{n}", may_date(1), n % 2) for n in range(100_000)
    ]
    data_dir = write_tables(
        tmp_path, top_product_df=small_catalog_rows + large_catalog_rows
    )
    weights_df = consensus_ranking(spark, data_dir).filter(
        col("advertiser_id") == "LARGE"
    )
    min_weight, max_weight, total_weight = weights_df.agg(
        F.min("weight"), F.max("weight"), F.sum("weight")
    ).first()
    assert (min_weight * 100_000, max_weight * 100_000, total_weight) == pytest.approx(
        (0.15, 1.85, 1), rel=1e-8
    )


def test_ctr_ranking_excludes_click_floods(spark, tmp_path):
    clicks = [("flooded", may_timestamp(1, 0, minute)) for minute in (0, 1, 2, 3, 4, 9)]
    clicks += [
        ("liked", may_timestamp(1, 0, minute, micros=minute)) for minute in range(5)
    ]
    ads = [
        (seq, "A", product_id, "click", "2024-05-01", time)
        for seq, (product_id, time) in enumerate(clicks)
    ]
    data_dir = write_tables(tmp_path, advertiser_ids=[("A",)], ads_views=ads)
    ranking_df = top_ctr_without_floods(spark, data_dir).select(
        "position", "product_id", "clicks"
    )
    assert_same_rows(ranking_df, [(1, "liked", 5), (2, "flooded", 1)])
