import json
import math

import pytest

from shelfrank.errors import UnknownAdvertiserError, UnknownModelError
from shelfrank.rankings.lists import union_models
from shelfrank.rankings.models import rank_both_models
from shelfrank.schemas import CTR_MODEL, VIEWS_MODEL
from shelfrank.serving import documents, stats
from shelfrank.serving.lookups import history_for, recommendations_for
from shelfrank.serving.queries import json_records
from shelfrank.sources.tables import Tables
from tests.support import assert_same_rows, may_date, collect_rows, select, write_tables
from tests.worked_example import DEPTH


@pytest.fixture
def rankings(example):
    return rank_both_models(
        example.views, example.ads, example.advertisers, depth=DEPTH
    )


def collect_product_ids(df):
    return [row[0] for row in collect_rows(df)]


def test_recommendations_return_previous_day_products_in_rank_order(example, rankings):
    recommendations_df = recommendations_for(
        rankings, example.advertisers, "A", VIEWS_MODEL, may_date(10)
    )
    assert json.loads(documents.answer_json(recommendations_df, VIEWS_MODEL)) == [
        {"product_id": "p1", "model": VIEWS_MODEL, "count": 3},
        {"product_id": "p2", "model": VIEWS_MODEL, "count": 2},
    ]
    assert recommendations_for(
        rankings, example.advertisers, "C", CTR_MODEL, may_date(10)
    ).isEmpty()


def test_history_has_seven_day_lookback_and_no_upper_bound(example, rankings):
    def get_history_product_ids(today):
        return collect_product_ids(
            history_for(rankings, example.advertisers, "A", VIEWS_MODEL, today)
        )

    assert get_history_product_ids(may_date(10)) == ["p1", "p2", "p4"]
    assert get_history_product_ids(may_date(3)) == ["p1", "p2", "p4", "p5"]


@pytest.mark.parametrize("lookup", [recommendations_for, history_for])
def test_model_is_validated_before_advertiser(example, rankings, lookup):
    with pytest.raises(UnknownModelError):
        lookup(rankings, example.advertisers, "Z", "top_product", may_date(10))
    # The SQL injection string is synthetic test data.
    for advertiser in ("Z", "a", "A' OR '1'='1", None):
        with pytest.raises(UnknownAdvertiserError):
            lookup(rankings, example.advertisers, advertiser, CTR_MODEL, may_date(10))


def test_null_scores_sort_first_and_quotes_are_treated_literally(spark, tmp_path):
    scores = [("b", 0.5), (None, None), ("a", 0.5), ("n", float("nan")), ("z", None)]
    ctr_rows = [
        ("O'NEIL", product_id, may_date(1), score) for product_id, score in scores
    ]
    tables = Tables(
        spark, write_tables(tmp_path, advertiser_ids=[("O'NEIL",)], top_ctr_df=ctr_rows)
    )
    recommendations_df = recommendations_for(
        tables.rankings, tables.advertisers, "O'NEIL", CTR_MODEL, may_date(2)
    )
    assert collect_product_ids(recommendations_df) == ["z", None, "n", "a", "b"]


def test_statistics_match_worked_example(rankings):
    history_df = union_models(rankings)
    views_variation = [("A", 3), ("B", 1)]
    ctr_variation = [("A", 3), ("B", 2)]
    expected = [(VIEWS_MODEL, *row) for row in views_variation] + [
        (CTR_MODEL, *row) for row in ctr_variation
    ]
    assert_same_rows(stats.variation(history_df, may_date(10)), expected)
    assert collect_rows(stats.stability(history_df)) == [("A", 6), ("B", 2)]
    document = json.loads(documents.statistics_json(history_df, may_date(10)))
    assert document["variation"][-1] == {
        "advertiser_id_top_ctr": "B",
        "scoring_iguales_top_ctr": 2,
    }
