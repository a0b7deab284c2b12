"""Named queries for the rankings and their underlying event tables, run on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.defaults import LOGGED_DAYS
from shelfrank.functions.dates import DayRange
from shelfrank.rankings import events, models
from shelfrank.rankings.consensus import consensus_weights
from shelfrank.rankings.floods import drop_click_floods
from shelfrank.rankings.lists import read_history
from shelfrank.rankings.steady import steady_lists
from shelfrank.schemas import DAILY_PRODUCT_KEY
from shelfrank.sources.tables import Tables


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active advertiser's 20 most-viewed products per day."""
    tables = Tables(spark, data_dir)
    return models.rank_by_views(
        events.active_view_counts(tables.views, tables.advertisers)
    )


def top_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active advertiser's top 20 products by click-through rate (CTR) per day."""
    tables = Tables(spark, data_dir)
    return models.rank_by_ctr(events.active_ad_counts(tables.ads, tables.advertisers))


def top_ctr_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily CTR rankings, scoring clicks without impressions as zero."""
    tables = Tables(spark, data_dir)
    return models.rank_by_ctr_zero(
        events.active_ad_counts(tables.ads, tables.advertisers)
    )


def window_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active advertisers' ad events, each with its product's daily totals and CTR."""
    tables = Tables(spark, data_dir)
    parsed_ads = events.filter_days(tables.ads.drop("logged_at"))
    return events.filter_active(
        events.with_daily_totals(parsed_ads), tables.advertisers
    )


def align_clicks_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily clicks and impressions, including products that have only one of the two."""
    tables = Tables(spark, data_dir)
    return events.zero_counts_to_null(
        events.active_ad_counts(tables.ads, tables.advertisers)
    )


def dedupe_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ad event in log order per active advertiser, product and day."""
    tables = Tables(spark, data_dir)
    active_ads = events.filter_active(
        events.filter_days(tables.ads), tables.advertisers
    )
    return events.first_events(active_ads).select(
        *DAILY_PRODUCT_KEY, "seq", "type", "logged_at"
    )


def top_ctr_without_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily CTR rankings with click floods excluded."""
    tables = Tables(spark, data_dir)
    counts = events.active_ad_counts(drop_click_floods(tables.ads), tables.advertisers)
    return models.rank_by_ctr(counts)


def steady_recommendations(
    spark: SparkSession, data_dir: str, *, days: DayRange = LOGGED_DAYS
) -> DataFrame:
    """Return most-viewed rankings that boost the products ranked on the previous day."""
    tables = Tables(spark, data_dir)
    return steady_lists(tables.views, tables.advertisers, days)


def consensus_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a long-run weight per product from all of its advertiser's published rankings."""
    return consensus_weights(read_history(spark, data_dir))
