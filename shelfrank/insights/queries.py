"""Named analytical queries over the ranking and traffic tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfrank.defaults import LAST_WEEK, LOGGED_DAYS, TODAY
from shelfrank.functions.dates import DayRange
from shelfrank.insights import competitors, evaluation, sketches, traffic
from shelfrank.plans.scratch import materialize, new_scratch_path
from shelfrank.rankings.events import active_catalogs
from shelfrank.rankings.lists import read_history, filter_recent
from shelfrank.sources.tables import Tables


def next_day_backtest(
    spark: SparkSession, data_dir: str, *, days: DayRange = LOGGED_DAYS
) -> DataFrame:
    """Compute each model's coverage of next-day views and clicks within ``days``."""
    tables = Tables(spark, data_dir)
    return evaluation.backtest(
        tables.views, tables.ads, tables.advertisers, days.without_first(1)
    )


def ctr_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rankings produced by the two CTR rules."""
    tables = Tables(spark, data_dir)
    return evaluation.compare_ctr_rules(tables.ads, tables.advertisers)


def ranking_depth_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute view coverage and the number of ties at the cutoff for each list depth."""
    tables = Tables(spark, data_dir)
    return evaluation.compute_depth_coverage(tables.views, tables.advertisers)


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return impressions, clicks and views per product."""
    tables = Tables(spark, data_dir)
    return traffic.build_funnel(tables.views, tables.ads, tables.advertisers)


def advertiser_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ad performance by advertiser and week, with subtotals and a grand total."""
    return traffic.build_weekly_rollup(Tables(spark, data_dir).ads)


def trending_products(
    spark: SparkSession, data_dir: str, *, recent_days: DayRange = LAST_WEEK
) -> DataFrame:
    """Return each advertiser's products with the largest period-over-period gain in views."""
    tables = Tables(spark, data_dir)
    return traffic.find_trending_products(tables.views, tables.advertisers, recent_days)


def similar_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active advertiser's 20 nearest neighbours by overlap in viewed products."""
    tables = Tables(spark, data_dir)
    return competitors.find_similar_advertisers(
        materialize(active_catalogs(tables.views, tables.advertisers))
    )


def advertiser_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group advertisers that compete directly or transitively."""
    return competitors.find_competitor_groups(read_history(spark, data_dir))


def approx_weekly_distinct_products(
    spark: SparkSession, data_dir: str, *, days: DayRange = LOGGED_DAYS
) -> DataFrame:
    """Estimate rolling 7-day distinct viewed products within ``days`` from stored sketches."""
    tables = Tables(spark, data_dir)
    sketch_store = sketches.DailySketchStore(
        spark, new_scratch_path(spark, "summaries")
    )
    sketch_store.store(tables.views, tables.advertisers, days)
    return sketch_store.rolling(days.without_first(6))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each advertiser's top products: all with at least 2% of its views, none below 1%."""
    tables = Tables(spark, data_dir)
    return sketches.estimate_dominant_products(tables.views, tables.advertisers)


def approx_ctr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of CTR and impression counts."""
    tables = Tables(spark, data_dir)
    return sketches.estimate_daily_quantiles(tables.ads, tables.advertisers)


def approx_catalog_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many of each advertiser's viewed products are also advertised."""
    tables = Tables(spark, data_dir)
    return sketches.estimate_catalog_overlap(
        tables.views, tables.ads, tables.advertisers
    )
