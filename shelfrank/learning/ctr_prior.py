"""Empirical Bayes smoothing of click-through rates with a beta prior.

The beta-binomial likelihood depends only on the histograms of clicks, non-clicks and impressions
per product. Spark aggregates the log into those three histograms. Counts that sum to at most N
have fewer than sqrt(2N) distinct positive values, so the histograms are small for any log, and
fitting the two parameters needs no further pass over the data.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, least, lit, posexplode

from shelfrank.plans.scratch import materialize
from shelfrank.rankings.events import active_ad_counts
from shelfrank.schemas import PRODUCT_KEY

LOWEST, HIGHEST = 0.01, 10_000.0
GRID_POINTS = 15
GRID_REFINEMENTS = 8
BISECTION_STEPS = 40


def compute_smoothed_rates(ads_df: DataFrame, advertisers_df: DataFrame) -> DataFrame:
    """Return the all-time CTR of each product with impressions, shrunk towards the fitted prior."""
    clicks = col("clicks")
    impressions = col("impressions")
    product_counts_df = materialize(
        active_ad_counts(ads_df, advertisers_df, keys=PRODUCT_KEY)
        .filter(impressions > 0)
        .select(*PRODUCT_KEY, impressions, least(clicks, impressions).alias("clicks"))
    )
    alpha, beta = fit_prior(product_counts_df)
    return product_counts_df.select(
        "*",
        lit(alpha).alias("alpha"),
        lit(beta).alias("beta"),
        ((clicks + alpha) / (impressions + alpha + beta)).alias("smoothed_ctr"),
    )


def fit_prior(product_counts_df: DataFrame) -> tuple[float, float]:
    """Return the maximum likelihood alpha and beta, bounded by ``LOWEST`` and ``HIGHEST``.

    For a fixed prior strength alpha + beta, the log-likelihood is concave in alpha, so bisection
    finds its maximum. The strength is found by a grid search refined around its best point.
    """
    click_hist, non_click_hist, impression_hist = _collect_histograms(product_counts_df)
    low, high = 2 * LOWEST, 2 * HIGHEST
    for _ in range(GRID_REFINEMENTS):
        strength = np.geomspace(low, high, GRID_POINTS)
        alpha = _solve_alpha(click_hist, non_click_hist, strength)
        log_likelihood = (
            _sum_differences(_log_gamma, click_hist, alpha)
            + _sum_differences(_log_gamma, non_click_hist, strength - alpha)
            - _sum_differences(_log_gamma, impression_hist, strength)
        )
        best_idx = int(log_likelihood.argmax())
        low = strength[max(best_idx - 1, 0)]
        high = strength[min(best_idx + 1, GRID_POINTS - 1)]
    return tuple(
        np.clip(
            [alpha[best_idx], strength[best_idx] - alpha[best_idx]], LOWEST, HIGHEST
        ).tolist()
    )


def _collect_histograms(product_counts_df: DataFrame) -> list[np.ndarray]:
    """Collect click, non-click and impression histograms as rows of (value, product count)."""
    counts = array("clicks", col("impressions") - col("clicks"), "impressions")
    histograms_df = (
        product_counts_df.select(posexplode(counts)).groupBy("pos", "col").count()
    )
    rows = np.array(sorted(histograms_df.collect()), dtype=float).reshape(-1, 3)
    return [rows[rows[:, 0] == pos, 1:] for pos in range(3)]


def _solve_alpha(
    click_hist: np.ndarray, non_click_hist: np.ndarray, strength: np.ndarray
) -> np.ndarray:
    low = np.maximum(LOWEST, strength - HIGHEST)
    high = np.minimum(HIGHEST, strength - LOWEST)
    for _ in range(BISECTION_STEPS):
        alpha = np.sqrt(low * high)
        is_increasing = _sum_differences(
            _digamma, click_hist, alpha
        ) > _sum_differences(_digamma, non_click_hist, strength - alpha)
        low = np.where(is_increasing, alpha, low)
        high = np.where(is_increasing, high, alpha)
    return np.sqrt(low * high)


def _sum_differences(
    func: Callable, histogram: np.ndarray, offset: np.ndarray
) -> np.ndarray:
    """Sum ``func(offset + value) - func(offset)`` over all products, for each offset."""
    values, frequencies = histogram.T
    return (func(offset[:, None] + values) - func(offset[:, None])) @ frequencies


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Compute log-gamma up to a constant by Stirling's series at x + 8 (accurate to 11 digits)."""
    y, r = x + 8, 1 / (x + 8) ** 2
    series = (
        (y - 0.5) * np.log(y)
        - y
        + (1 / 12 - r * (1 / 360 - r * (1 / 1260 - r / 1680))) / y
    )
    return series - sum(np.log(x + step) for step in range(8))


def _digamma(x: np.ndarray) -> np.ndarray:
    """Compute the derivative of :func:`_log_gamma`."""
    y, r = x + 8, 1 / (x + 8) ** 2
    series = (
        np.log(y) - 0.5 / y - r * (1 / 12 - r * (1 / 120 - r * (1 / 252 - r / 240)))
    )
    return series - sum(1 / (x + step) for step in range(8))
