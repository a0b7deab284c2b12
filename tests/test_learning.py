"""Tests for fitted models: holdout accuracy, temporal data leakage and edge-case input."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegressionModel

from shelfrank.defaults import LAST_WEEK, TRAINING_DAYS
from shelfrank.errors import InputError
from shelfrank.learning import (
    click_model,
    forecast,
    next_day_ranker,
    queries,
    suggestions,
)
from shelfrank.learning.ctr_prior import HIGHEST, LOWEST, fit_prior
from shelfrank.learning.model_folder import ModelFolder
from shelfrank.rankings.events import active_traffic
from shelfrank.schemas import CTR_MODEL, VIEWS_MODEL
from shelfrank.sources.tables import Tables
from tests import brute_force
from tests.support import (
    assert_same_rows,
    may_timestamp,
    create_df,
    may_date,
    collect_rows,
    select,
    write_tables,
)

TRAIN_DATE_FILTER = "date BETWEEN DATE '2024-05-01' AND DATE '2024-05-21'"
TEST_DATE_FILTER = "date BETWEEN DATE '2024-05-22' AND DATE '2024-05-28'"


@pytest.fixture
def sample_dir(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture
def train(spark, output):
    def train_and_evaluate(learner, data_dir):
        model_folder = ModelFolder(spark, output)
        predictions = learner.train_and_test(
            Tables(spark, data_dir), model_folder, TRAINING_DAYS, LAST_WEEK
        )
        return collect_rows(predictions), model_folder.report()

    return train_and_evaluate


def test_click_model_beats_global_ctr_baseline(train, sample_dir):
    rows, report = train(click_model, sample_dir)
    expected_counts = select(
        sample_dir,
        f"""SELECT advertiser_id, product_id,
                   sum(impressions)::BIGINT AS n, least(sum(clicks), n)::BIGINT
            FROM ad_counts WHERE {TEST_DATE_FILTER} GROUP BY advertiser_id, product_id HAVING n > 0""",
    )
    assert_same_rows([row[:4] for row in rows], expected_counts)
    global_ctr_sql = f"SELECT sum(clicks) / sum(impressions) FROM ad_counts WHERE {TRAIN_DATE_FILTER}"
    impressions, clicks, predicted = np.array([row[2:] for row in rows]).T

    def log_loss(prob):
        log_likelihood = clicks * np.log(prob) + (impressions - clicks) * np.log(
            1 - prob
        )
        return -log_likelihood.sum() / impressions.sum()

    assert report[1:] == pytest.approx(
        (log_loss(predicted), log_loss(select(sample_dir, global_ctr_sql)[0][0]))
    )
    assert report.model < 0.99 * report.baseline


def test_ranker_covers_more_views_than_trailing_week_baseline(train, sample_dir):
    rows, report = train(next_day_ranker, sample_dir)
    counts = select(
        sample_dir, "SELECT date, advertiser_id, product_id, views FROM view_counts"
    )
    views = Counter({row[:3]: row[3] for row in counts})
    baseline_rows = select(
        sample_dir,
        f"""FROM (SELECT date + shift::INT AS date, advertiser_id, product_id, sum(views) AS views
                  FROM view_counts, range(1, 8) AS shifts(shift) GROUP BY ALL)
            WHERE {TEST_DATE_FILTER} QUALIFY row_number() OVER (
                PARTITION BY date, advertiser_id ORDER BY views DESC, product_id) <= 20""",
    )
    assert report.model == sum(
        views[day, advertiser, product] for day, advertiser, _, product, _ in rows
    )
    assert (
        report.model > report.baseline == sum(views[row[:3]] for row in baseline_rows)
    )

    expected_lengths = select(
        sample_dir,
        """SELECT DATE '2024-05-22' + shift::INT AS day, advertiser_id,
                  least(count(DISTINCT product_id), 20)
           FROM usable_rows, range(7) AS shifts(shift)
           WHERE date >= DATE '2024-05-01' AND date < day GROUP BY ALL""",
    )
    assert Counter(row[:2] for row in rows) == {
        row[:2]: row[2] for row in expected_lengths
    }


def test_forecast_beats_seasonal_naive_baseline(train, sample_dir):
    rows, report = train(forecast, sample_dir)
    daily_views = select(
        sample_dir,
        "SELECT advertiser_id, date, sum(views)::BIGINT FROM view_counts GROUP BY ALL",
    )
    views = Counter({row[:2]: row[2] for row in daily_views})
    train_advertisers = {
        advertiser for advertiser, day in views if day in TRAINING_DAYS
    }
    expected = [
        (advertiser, day, views[advertiser, day])
        for advertiser in train_advertisers
        for day in LAST_WEEK
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert report.model == sum(
        abs(observed - predicted) for _, _, observed, predicted in rows
    )
    assert report.baseline == sum(
        abs(observed - views[advertiser, may_date(day.day - 7)])
        for advertiser, day, observed in expected
    )
    assert report.model < 0.9 * report.baseline


def test_suggestions_get_at_least_twice_the_hits_of_popularity_baseline(
    train, sample_dir
):
    rows, report = train(suggestions, sample_dir)
    pairs_sql = "SELECT DISTINCT advertiser_id, product_id FROM view_counts WHERE "
    train_pairs, test_pairs = (
        set(select(sample_dir, pairs_sql + date_filter))
        for date_filter in (TRAIN_DATE_FILTER, TEST_DATE_FILTER)
    )
    suggested = {(advertiser, product) for advertiser, _, product, _ in rows}
    assert not suggested & train_pairs
    assert Counter(advertiser for advertiser, _ in suggested) == {
        advertiser: 20 for advertiser, _ in train_pairs
    }

    advertiser_counts = Counter(product for _, product in train_pairs)
    popularity_ranking = sorted(
        advertiser_counts, key=lambda product: (-advertiser_counts[product], product)
    )
    baseline_pairs = set()
    for advertiser in {advertiser for advertiser, _ in train_pairs}:
        baseline_pairs.update(
            [
                (advertiser, product)
                for product in popularity_ranking
                if (advertiser, product) not in train_pairs
            ][:20]
        )
    assert report[1:] == (len(suggested & test_pairs), len(baseline_pairs & test_pairs))
    assert report.model >= 2 * report.baseline


def test_suggestions_include_least_viewed_product_of_large_catalog(spark):
    shared = [(advertiser, f"p{n:02d}", 9) for advertiser in "AB" for n in range(50)]
    unrelated = [
        (advertiser, f"q{n:02d}", 9) for advertiser in "CDE" for n in range(30)
    ]
    rows = [*shared, *unrelated, ("B", "x", 1)]
    catalogs = create_df(
        spark, "advertiser_id string, product_id string, views long", rows
    )
    suggested, _ = suggestions.suggest_products(catalogs)
    assert ("A", 1, "x") in collect_rows(suggested.drop("score"))


def test_ranker_trains_on_all_days_and_keeps_old_products_as_candidates(
    spark, tmp_path, output
):
    views = [("A", "old", "2023-01-01", may_timestamp(1))]
    views += [("A", "p", f"2024-05-{day}", may_timestamp(1)) for day in (1, 2, 2, 2, 3)]
    tables = Tables(
        spark, write_tables(tmp_path, advertiser_ids=[("A",)], product_views=views)
    )
    model_folder = ModelFolder(spark, output)
    traffic = active_traffic(
        tables.views, tables.ads, tables.advertisers, TRAINING_DAYS
    )
    next_day_ranker.train(traffic, TRAINING_DAYS, model_folder)

    # With an intercept, the weighted residuals sum to zero over the exact set of training rows.
    examples = next_day_ranker.build_candidates(traffic, TRAINING_DAYS)
    rows = np.array(collect_rows(examples.select(*next_day_ranker.FEATURES, "views")))
    weights = [*1 / (rows[:, :-1].mean(axis=1) + next_day_ranker.MIN_VARIANCE), 1, 1]
    rows = np.vstack([rows, np.zeros(5), np.ones(5)])
    model = LinearRegressionModel.load(model_folder.regression_path)
    residuals = (
        rows[:, :-1] @ model.coefficients.toArray() + model.intercept - rows[:, -1]
    )
    assert len(rows) == 22 and residuals @ weights == pytest.approx(0, abs=1e-9)

    rankings = next_day_ranker.rank_from_logs(tables, model_folder, LAST_WEEK)
    assert Counter(collect_rows(rankings.select("product_id"))) == {
        ("old",): 7,
        ("p",): 7,
    }


def test_trial_uplift_recovers_simulated_effects(spark, sample_data):
    true_effects = {
        VIEWS_MODEL: {"views": 0.9, "clicks": 0.15},
        CTR_MODEL: {"views": 0.5, "clicks": 0.35},
    }
    estimates = queries.trial_uplift(spark, str(sample_data / "sf0.1")).collect()
    assert len(estimates) == 4
    for row in estimates:
        assert row.uplift == pytest.approx(
            true_effects[row.model][row.outcome], rel=0.2
        )


@pytest.mark.parametrize("chart_head", [30, 500])
def test_suggests_remaining_products_for_nearly_complete_catalog(
    spark, either_plan, monkeypatch, chart_head
):
    monkeypatch.setattr(suggestions, "CHART_HEAD", chart_head)
    monkeypatch.setattr(suggestions, "PLACES_PER_BLOCK", 7)
    rows = [*(("BIG", f"p{n:02d}", 1) for n in range(60)), ("B", "z", 1), ("C", "", 1)]
    catalogs = create_df(
        spark, "advertiser_id string, product_id string, views long", rows
    )
    suggested, _ = suggestions.suggest_products(catalogs)
    by_advertiser = brute_force.group_by_key(
        (row[0], row[2]) for row in sorted(collect_rows(suggested))
    )
    assert by_advertiser["BIG"] == ["", "z"]
    assert by_advertiser["B"] == ["", *(f"p{n:02d}" for n in range(19))]


def test_rejects_overlapping_train_and_test_dates(spark, example, output):
    with pytest.raises(InputError, match="after the training days"):
        forecast.train_and_test(
            example, ModelFolder(spark, output), LAST_WEEK, LAST_WEEK
        )


def sample_counts_from_prior():
    rng = np.random.default_rng(3)
    impressions = rng.integers(1, 400, 1_500)
    clicks = rng.binomial(impressions, rng.beta(2, 18, 1_500))
    return list(zip(impressions.tolist(), clicks.tolist()))


@pytest.mark.parametrize(
    "counts",
    [
        pytest.param(sample_counts_from_prior(), id="drawn"),
        pytest.param([(50, 0)] * 3, id="no clicks"),
        pytest.param([(9, 9)], id="all clicked"),
        pytest.param([(100, 10)] * 5, id="one rate"),
        pytest.param([(7, 0), (7, 7)], id="all or nothing"),
        pytest.param([(1, 0), (1, 1)], id="single impressions"),
    ],
)
def test_fitted_prior_maximizes_likelihood(spark, counts):
    alpha, beta = fit_prior(create_df(spark, "impressions long, clicks long", counts))
    assert LOWEST <= min(alpha, beta) and max(alpha, beta) <= HIGHEST
    grid = np.geomspace(LOWEST, HIGHEST, 13)
    perturbations = (0.999, 1, 1.001)
    candidates = [(a, b) for a in grid for b in grid]
    candidates += [
        np.clip((alpha * a, beta * b), LOWEST, HIGHEST)
        for a in perturbations
        for b in perturbations
    ]
    max_log_likelihood = max(
        brute_force.beta_binomial_log_likelihood(counts, *candidate)
        for candidate in candidates
    )
    assert (
        brute_force.beta_binomial_log_likelihood(counts, alpha, beta)
        >= max_log_likelihood - 1e-7
    )


def test_uplift_recovers_simulated_effect_despite_confounding_by_traffic(
    spark, tmp_path
):
    rng = random.Random(4)
    advertisers = [f"A{n}" for n in range(150)]
    views, rankings, requests = [], [], []
    for advertiser in advertisers:
        base_views = rng.randint(1, 12)
        for day in range(1, 29):
            has_ranking = 2 <= day <= 9
            is_served = has_ranking and rng.random() < base_views / 14
            rankings += (
                [(advertiser, "p", may_date(day - 1), base_views)] * 2
                if has_ranking
                else []
            )
            if is_served:
                requests += [
                    (
                        len(requests),
                        may_timestamp(day, 8),
                        "recommendations",
                        advertiser,
                        VIEWS_MODEL,
                    )
                ] * 2
            view_count = (
                base_views + rng.randint(-1, 1) + 3 * is_served + 2 * has_ranking
            )
            views += [
                (advertiser, "p", may_date(day).isoformat(), may_timestamp(day))
            ] * view_count
    data_dir = write_tables(
        tmp_path,
        advertiser_ids=[(advertiser,) for advertiser in advertisers],
        product_views=views,
        top_product_df=rankings,
        top_ctr_df=[
            ("A0", "unserved", may_date(3), None),
            ("A0", None, may_date(3), None),
        ],
        api_requests=requests,
    )
    estimates = {
        row[:2]: row for row in queries.recommendation_uplift(spark, data_dir).collect()
    }
    views_estimate = estimates[VIEWS_MODEL, "views"]
    assert 2.8 < views_estimate.low < 3 < views_estimate.high < 3.2
    assert (views_estimate.served, views_estimate.unserved) == (
        len(requests) / 2,
        (len(rankings) - len(requests)) / 2,
    )
    assert estimates[VIEWS_MODEL, "clicks"].uplift == 0
    assert estimates[CTR_MODEL, "views"].uplift is None
