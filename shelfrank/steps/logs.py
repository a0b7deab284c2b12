"""Intermediate steps from raw logs to daily rankings and reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfrank.defaults import RUN_DATE
from shelfrank.functions import dates, rates
from shelfrank.jobs import reports
from shelfrank.rankings import events, models
from shelfrank.schemas import DAILY_PRODUCT_KEY, PRODUCT_KEY, VIEWS_LOG
from shelfrank.sources.tables import Tables


def parse_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad event's raw date string and parsed ``day``."""
    ads = Tables(spark, data_dir).ads
    return ads.select("seq", "date", dates.event_day(col("date")).alias("day"))


def format_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date in the view log with its storage ``name``."""
    days = events.filter_days(Tables(spark, data_dir).views).select("date").distinct()
    return days.withColumn("name", dates.dated_name(lit(VIEWS_LOG), col("date")))


def filter_day(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Filter views to the run's processing date, before removing inactive advertisers."""
    return events.filter_days(
        Tables(spark, data_dir).views, dates.get_processing_range(run_date)
    )


def semi_join_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter views to active advertisers, across all dates."""
    tables = Tables(spark, data_dir)
    return events.filter_active(tables.views, tables.advertisers)


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop views with a null advertiser or product ID."""
    return events.drop_null_ids(Tables(spark, data_dir).views)


def filter_event_type(
    spark: SparkSession, data_dir: str, *, kind: str = rates.CLICK
) -> DataFrame:
    """Return ad events whose type exactly matches ``kind``."""
    return Tables(spark, data_dir).ads.filter(rates.is_event_type(kind))


def event_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 0/1 click and impression indicators for each ad event."""
    event_types = (rates.CLICK, rates.IMPRESSION)
    indicators = [
        rates.is_event_type(kind).cast("int").alias(kind) for kind in event_types
    ]
    return Tables(spark, data_dir).ads.select("seq", *indicators)


def count_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily view counts used by the most-viewed model."""
    tables = Tables(spark, data_dir)
    return events.active_view_counts(tables.views, tables.advertisers)


def stamp_date(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute one run's view counts, labeled with the processing date rather than the run date."""
    tables = Tables(spark, data_dir)
    return events.active_view_counts(
        tables.views, tables.advertisers, dates.get_processing_range(run_date)
    )


def count_clicks_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily click and impression counts used by the CTR models."""
    tables = Tables(spark, data_dir)
    return events.active_ad_counts(tables.ads, tables.advertisers)


def count_by_event_type(
    spark: SparkSession, data_dir: str, *, kind: str = rates.CLICK
) -> DataFrame:
    """Count events of one type per product and day, omitting products with none."""
    rankable_events = events.filter_rankable(
        filter_event_type(spark, data_dir, kind=kind)
    )
    return rankable_events.groupBy(*DAILY_PRODUCT_KEY).count()


def ctr_floor_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily CTR with the main formula, which treats zero impressions as one."""
    counts = count_clicks_impressions(spark, data_dir)
    return _select_ctr(counts, rates.ctr_floor_one(col("clicks"), col("impressions")))


def ctr_fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily CTR with the file-only job's formula: 0 unless both event types occur."""
    return _select_ctr(
        events.zero_counts_to_null(count_clicks_impressions(spark, data_dir)),
        col("ctr"),
    )


def top_k_by_count(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return one run's top products by view count, with their ranks."""
    return models.rank_by_views(stamp_date(spark, data_dir, run_date=run_date))


def top_k_by_ctr(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return one run's top products by CTR, with their counts and ranks."""
    tables = Tables(spark, data_dir)
    counts = events.active_ad_counts(
        tables.ads, tables.advertisers, dates.get_processing_range(run_date)
    )
    return models.rank_by_ctr(counts)


def count_daily_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily views for the visits report, including null keys and inactive advertisers."""
    return events.count_views(events.parse_log_date(Tables(spark, data_dir).views))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily view counts with the visits report's column names."""
    return reports.daily_visits(Tables(spark, data_dir).views)


def sort_report_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits report in output order."""
    return reports.sort_report(rename_columns(spark, data_dir))


def ctr_guard_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded rates for the CTR report, using 0 when there are no impressions."""
    counts = events.count_ad_events(events.parse_log_date(Tables(spark, data_dir).ads))
    return _select_ctr(counts, rates.ctr_or_zero(col("clicks"), col("impressions")))


def round_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CTR report's rates, rounded to four decimal places."""
    return reports.daily_ctr(Tables(spark, data_dir).ads)


def _select_ctr(counts: DataFrame, ctr_expr: Column) -> DataFrame:
    return counts.select(*PRODUCT_KEY, "date", ctr_expr.alias("ctr"))
