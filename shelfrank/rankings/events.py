"""Filtering and aggregation of the product view and ad event logs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, nullif, when

from shelfrank.functions.columns import with_pushdown_barrier
from shelfrank.functions.dates import DayRange, event_day
from shelfrank.functions.rates import (
    CLICK,
    IMPRESSION,
    ctr_floor_one,
    ctr_or_zero,
    is_event_type,
)
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ranking import top_k
from shelfrank.operators.totals import with_group_totals
from shelfrank.operators.unions import union_tagged
from shelfrank.schemas import ADS_LOG, DAILY_PRODUCT_KEY, DATE, PRODUCT_KEY, VIEWS_LOG


def parse_log_date(log: DataFrame) -> DataFrame:
    """Parse the ``date`` column to a date type; invalid values become null."""
    if log.schema["date"].dataType == DATE:
        return log
    return log.withColumn(
        "date", with_pushdown_barrier(event_day(col("date").cast("string")))
    )


def filter_days(log: DataFrame, days: DayRange | None = None) -> DataFrame:
    """Parse ``date`` and keep rows with a valid date, restricted to ``days`` if given."""
    if days is None:
        return parse_log_date(log).filter(col("date").isNotNull())
    if log.schema["date"].dataType != DATE:
        log = log.filter(days.may_cover(col("date").cast("string")))
    return parse_log_date(log).filter(days.covers(col("date")))


def find_invalid_dates(log: DataFrame) -> DataFrame:
    """Return raw log rows whose ``date`` is non-null but cannot be parsed."""
    return log.filter(col("date").isNotNull() & event_day(col("date")).isNull())


def drop_null_ids(log: DataFrame) -> DataFrame:
    """Drop rows with a null ``advertiser_id`` or ``product_id``."""
    return log.filter(col("advertiser_id").isNotNull() & col("product_id").isNotNull())


def filter_rankable(log: DataFrame, days: DayRange | None = None) -> DataFrame:
    """Keep rows with non-null ids and a valid date, restricted to ``days`` if given."""
    return filter_days(drop_null_ids(log), days)


def active_ids(advertisers: DataFrame) -> DataFrame:
    """Return the distinct non-null advertiser ids."""
    return advertisers.select("advertiser_id").dropna().distinct()


def filter_active(df: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Semi-join to the active advertisers. Null ids never match and duplicate ids add no rows.

    Apply this after aggregating. Spark pushes the join down to the scan when ``advertisers`` is
    broadcast; otherwise only the aggregated rows are shuffled for the join.
    """
    return lookup_join(
        df, advertisers.select("advertiser_id"), ["advertiser_id"], "left_semi"
    )


def with_active_flag(df: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Add an ``active`` column indicating whether the row's advertiser is in ``advertisers``."""
    active_flags = active_ids(advertisers).withColumn("active", lit(True))
    return lookup_join(df, active_flags, ["advertiser_id"], "left").fillna(
        {"active": False}
    )


def union_logs(views: DataFrame, ads: DataFrame) -> DataFrame:
    """Union both logs, tagged by source ``log``. View rows have null ``type`` and ``seq``."""
    return union_tagged({VIEWS_LOG: views, ADS_LOG: ads}, "log")


def type_counts() -> list[Column]:
    """Return aggregate expressions that count ``impressions`` and ``clicks``."""
    return [
        count_if(is_event_type(IMPRESSION)).alias("impressions"),
        count_if(is_event_type(CLICK)).alias("clicks"),
    ]


def traffic_counts() -> list[Column]:
    """Return the ``views``, ``impressions`` and ``clicks`` aggregates for the unioned logs."""
    return [count_if(col("log") == VIEWS_LOG).alias("views"), *type_counts()]


def count_views(views: DataFrame, keys: Sequence[str] = DAILY_PRODUCT_KEY) -> DataFrame:
    """Count ``views`` per key."""
    return views.groupBy(*keys).agg(count("*").alias("views"))


def count_ad_events(
    ads: DataFrame, keys: Sequence[str] = DAILY_PRODUCT_KEY
) -> DataFrame:
    """Count impressions and clicks per key; ``first_seen`` is the minimum ``seq``, if present."""
    log_order = col("seq") if "seq" in ads.columns else lit(None).cast("long")
    return ads.groupBy(*keys).agg(*type_counts(), F.min(log_order).alias("first_seen"))


def active_view_counts(
    views: DataFrame,
    advertisers: DataFrame,
    days: DayRange | None = None,
    keys: Sequence[str] = DAILY_PRODUCT_KEY,
) -> DataFrame:
    """Apply :func:`count_views` to the rankable rows of active advertisers."""
    return filter_active(count_views(filter_rankable(views, days), keys), advertisers)


def active_ad_counts(
    ads: DataFrame,
    advertisers: DataFrame,
    days: DayRange | None = None,
    keys: Sequence[str] = DAILY_PRODUCT_KEY,
) -> DataFrame:
    """Apply :func:`count_ad_events` to the rankable rows of active advertisers."""
    return filter_active(count_ad_events(filter_rankable(ads, days), keys), advertisers)


def active_traffic(
    views: DataFrame,
    ads: DataFrame,
    advertisers: DataFrame,
    days: DayRange | None = None,
    keys: Sequence[str] = DAILY_PRODUCT_KEY,
) -> DataFrame:
    """Aggregate both logs for active advertisers in one shuffle, without joining the logs."""
    events = filter_rankable(union_logs(views, ads), days)
    counts = events.groupBy(*keys).agg(
        *traffic_counts(), F.min("seq").alias("first_seen")
    )
    return filter_active(counts, advertisers)


def active_catalogs(views: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Return each active advertiser's distinct viewed products, regardless of date."""
    return filter_active(
        drop_null_ids(views).select(*PRODUCT_KEY).distinct(), advertisers
    )


def with_daily_totals(events: DataFrame) -> DataFrame:
    """Add the product's daily ``impressions``, ``clicks`` and ``ctr`` to each ad event.

    Expects parsed dates. All three columns are null for events with a null ``product_id``.
    """
    has_product = col("product_id").isNotNull()
    totals = {
        "impressions": F.sum(when(has_product, is_event_type(IMPRESSION).cast("long"))),
        "clicks": F.sum(when(has_product, is_event_type(CLICK).cast("long"))),
    }
    return with_group_totals(events, DAILY_PRODUCT_KEY, totals).withColumn(
        "ctr", ctr_floor_one(col("clicks"), col("impressions"))
    )


def first_events(events: DataFrame) -> DataFrame:
    """Deduplicate ad events by parsed date, advertiser and product, keeping the lowest ``seq``."""
    return top_k(events, DAILY_PRODUCT_KEY, ["seq"], 1).drop("position")


def zero_counts_to_null(counts: DataFrame) -> DataFrame:
    """Replace zero counts with null, matching a full outer join of clicks and impressions."""
    clicks = col("clicks")
    impressions = col("impressions")
    return counts.filter(clicks + impressions > 0).select(
        *DAILY_PRODUCT_KEY,
        nullif(clicks, lit(0)).alias("clicks"),
        nullif(impressions, lit(0)).alias("impressions"),
        ctr_or_zero(clicks, impressions).alias("ctr"),
    )
