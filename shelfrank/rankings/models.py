"""Recommendation models that rank each advertiser's top products per day.

The date is part of every key, so a daily run and a multi-year backfill use the same plan: count
with map-side aggregation, then take the top k per group. Ties at the cutoff never add extra rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from shelfrank.functions.dates import DayRange
from shelfrank.functions.rates import ctr_floor_one, ctr_or_zero
from shelfrank.operators.ranking import top_k
from shelfrank.rankings.events import active_ad_counts, active_view_counts
from shelfrank.schemas import CTR_MODEL, LIST_DEPTH, LIST_KEY, VIEWS_MODEL

RANKED_PRODUCT = ("advertiser_id", "product_id", "date")


def most_viewed(
    counts: DataFrame, depth: int = LIST_DEPTH, keys: Sequence[str] = LIST_KEY
) -> DataFrame:
    """Return the top ``depth`` rows by ``views`` per key, breaking ties by lowest product id."""
    return top_k(counts, keys, [desc("views"), "product_id"], depth)


def rank_by_views(counts: DataFrame, depth: int = LIST_DEPTH) -> DataFrame:
    """Rank products by daily view count."""
    ranked = most_viewed(counts, depth)
    return ranked.select(*RANKED_PRODUCT, col("views").alias("count"), "position")


def rank_by_ctr(
    counts: DataFrame, depth: int = LIST_DEPTH, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Rank products by click-through rate (CTR), computed from daily ad counts.

    Zero impressions are treated as one, so two clicks with no impressions score 2. Products that
    score 0 are eligible. Ties are broken by first appearance in the log, or by lowest product id
    if the log is unordered. ``extra_cols`` lists additional columns of ``counts`` to keep.
    """
    scored = counts.withColumn("ctr", ctr_floor_one(col("clicks"), col("impressions")))
    ranked = top_k(scored, LIST_KEY, [desc("ctr"), "first_seen", "product_id"], depth)
    return ranked.select(
        *RANKED_PRODUCT, "impressions", "clicks", "ctr", "position", *extra_cols
    )


def rank_by_ctr_zero(counts: DataFrame, depth: int = LIST_DEPTH) -> DataFrame:
    """Rank products by CTR from daily ad counts, using the file-only job's rules.

    Clicks without impressions score 0, products with neither are excluded, and ties are broken
    by lowest product id.
    """
    clicks = col("clicks")
    impressions = col("impressions")
    nonzero_counts = counts.filter(clicks + impressions > 0)
    scored = nonzero_counts.withColumn("ctr", ctr_or_zero(clicks, impressions))
    ranked = top_k(scored, LIST_KEY, [desc("ctr"), "product_id"], depth)
    return ranked.select(*RANKED_PRODUCT, "ctr", "position")


def rank_both_models(
    views: DataFrame,
    ads: DataFrame,
    advertisers: DataFrame,
    days: DayRange | None = None,
    depth: int = LIST_DEPTH,
) -> dict[str, DataFrame]:
    """Compute the rankings to publish for ``days`` directly from the logs, keyed by model."""
    return {
        VIEWS_MODEL: rank_by_views(active_view_counts(views, advertisers, days), depth),
        CTR_MODEL: rank_by_ctr(active_ad_counts(ads, advertisers, days), depth),
    }
