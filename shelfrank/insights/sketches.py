"""Approximate metrics from mergeable sketches whose size is independent of traffic volume."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from shelfrank.functions.columns import sum_columns
from shelfrank.functions.dates import DayRange
from shelfrank.functions.rates import IMPRESSION, is_event_type
from shelfrank.operators.rolling import explode_rolling_windows
from shelfrank.rankings import events
from shelfrank.schemas import ADS_LOG, DATE, LIST_KEY, LONG, TEXT, VIEWS_LOG, schema_of
from shelfrank.sources.day_table import DayTable
from shelfrank.sources.tables import table_path

# Distinct counts use up to 2**14 buckets, for a standard error of 0.8%. Small sets stay exact.
SKETCH_BITS = 14
# This many counters keeps the error in a frequent item's count below 0.2% of all rows.
MAX_TRACKED_PRODUCTS = 1_500
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

DOMINANT_SHARE = 0.015
PERCENTS = (50, 90, 95, 99)

SUMMARY_SCHEMA = schema_of(
    date=DATE, advertiser_id=TEXT, views=LONG, sketch=BinaryType()
)


def _product_hash() -> Column:
    # Hash the id because sketches ignore empty strings, which are valid product ids here.
    return xxhash64("product_id")


class DailySketchStore:
    """Stores a HyperLogLog sketch of viewed products per advertiser and day under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = DayTable(
            spark, table_path(folder, "view_summaries"), SUMMARY_SCHEMA
        )

    def store(self, views: DataFrame, advertisers: DataFrame, days: DayRange) -> None:
        """Build sketches for ``days`` from the views log, overwriting those partitions."""
        sketch = hll_sketch_agg(_product_hash(), SKETCH_BITS)
        sketches = (
            events.filter_rankable(views, days)
            .groupBy(*LIST_KEY)
            .agg(count("*").alias("views"), sketch.alias("sketch"))
        )
        self.table.replace_days(events.filter_active(sketches, advertisers), days)

    def over(self, days: DayRange) -> DataFrame:
        """Return exact ``views`` and estimated distinct ``products`` per advertiser in ``days``."""
        return self._combine(self.table.read(days), ["advertiser_id"])

    def rolling(self, dates: DayRange, window_days: int = 7) -> DataFrame:
        """Return the same metrics as ``over`` for a rolling window ending on each of ``dates``."""
        sketches = self.table.read(dates.with_lead_in(window_days - 1))
        return self._combine(
            explode_rolling_windows(sketches, dates, window_days), LIST_KEY
        )

    @staticmethod
    def _combine(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
        product_count = hll_sketch_estimate(hll_union_agg("sketch"))
        return sketches.groupBy(*keys).agg(
            *sum_columns("views"), product_count.alias("products")
        )


def estimate_dominant_products(
    views: DataFrame, advertisers: DataFrame, min_share: float = DOMINANT_SHARE
) -> DataFrame:
    """Return products estimated to have at least ``min_share`` of their advertiser's views."""
    frequent_items = call_function(
        "approx_top_k",
        col("product_id"),
        lit(int(2 / min_share)),
        lit(MAX_TRACKED_PRODUCTS),
    )
    summaries = (
        events.filter_rankable(views)
        .groupBy("advertiser_id")
        .agg(frequent_items.alias("frequent"), count("*").alias("advertiser_views"))
    )
    products = inline("frequent").alias("product_id", "views")
    return (
        events.filter_active(summaries, advertisers)
        .select("advertiser_id", products, "advertiser_views")
        .filter(col("views") >= min_share * col("advertiser_views"))
    )


def estimate_daily_quantiles(
    ads: DataFrame, advertisers: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate daily percentiles of ``impressions`` and ``ctr`` for products with impressions."""
    impressions = col("impressions")
    measures = {
        "impressions": impressions.cast("double"),
        "ctr": col("clicks") / impressions,
    }
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = [
        percentile_approx(value, probabilities, QUANTILE_ACCURACY).alias(name)
        for name, value in measures.items()
    ]
    return (
        events.active_ad_counts(ads, advertisers)
        .filter(impressions > 0)
        .groupBy("date")
        .agg(count("*").alias("observations"), *quantiles)
        .unpivot(["date", "observations"], list(measures), "measure", "values")
        .select("*", posexplode("values").alias("offset", "value"))
        .withColumn("percent", lit(list(percentiles))[col("offset")])
        .select("date", "measure", "percent", "observations", "value")
    )


def estimate_catalog_overlap(
    views: DataFrame, ads: DataFrame, advertisers: DataFrame
) -> DataFrame:
    """Estimate distinct ``viewed``, ``advertised`` and ``shared`` product counts per advertiser."""
    sketches = [
        theta_sketch_agg(when(col("log") == log, _product_hash()), SKETCH_BITS).alias(
            log
        )
        for log in (VIEWS_LOG, ADS_LOG)
    ]
    logs = events.drop_null_ids(
        events.union_logs(views, ads.filter(is_event_type(IMPRESSION)))
    )
    viewed = theta_sketch_estimate(VIEWS_LOG)
    advertised = theta_sketch_estimate(ADS_LOG)
    shared = theta_sketch_estimate(theta_intersection(VIEWS_LOG, ADS_LOG))
    return events.filter_active(
        logs.groupBy("advertiser_id").agg(*sketches), advertisers
    ).select(
        "advertiser_id",
        viewed.alias("viewed"),
        advertised.alias("advertised"),
        least(shared, viewed, advertised).alias("shared"),
    )
