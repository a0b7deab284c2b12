"""Views and ad performance by product, advertiser and week."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lit,
    try_divide,
)

from shelfrank.functions.columns import sum_columns
from shelfrank.functions.dates import DayRange, day_literal, week_start
from shelfrank.functions.rates import ctr_floor_one, ctr_or_zero
from shelfrank.operators.ranking import top_k
from shelfrank.operators.totals import with_group_totals
from shelfrank.operators.unions import union_by_name
from shelfrank.plans.scratch import materialize_if_large
from shelfrank.rankings.events import (
    active_traffic,
    filter_active,
    filter_rankable,
    type_counts,
    parse_log_date,
)
from shelfrank.schemas import LIST_DEPTH, PRODUCT_KEY

# Rollup level names, indexed by grouping id.
ROLLUP_LEVELS = ("advertiser_week", "advertiser", "week", "total")


def build_funnel(views: DataFrame, ads: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Compute each product's view and ad metrics and its share of the advertiser's totals."""
    products = active_traffic(views, ads, advertisers, keys=PRODUCT_KEY).drop(
        "first_seen"
    )
    totals = {"all_views": F.sum("views"), "all_impressions": F.sum("impressions")}
    return with_group_totals(
        materialize_if_large(products), ["advertiser_id"], totals
    ).select(
        *products.columns,
        ctr_floor_one(col("clicks"), col("impressions")).alias("ctr"),
        try_divide("views", "all_views").alias("view_share"),
        try_divide("impressions", "all_impressions").alias("impression_share"),
    )


def build_weekly_rollup(ads: DataFrame) -> DataFrame:
    """Aggregate ad performance by advertiser and week, with subtotals for each and a grand total.

    The log is pre-aggregated by product and week because the cube quadruples its input rows.
    """
    level = lit(list(ROLLUP_LEVELS))[grouping_id().cast("int")]
    metrics = ("events", "impressions", "clicks")
    product_count = count_distinct("product_id")
    weekly = (
        parse_log_date(ads)
        .groupBy(*PRODUCT_KEY, week_start(col("date")).alias("week"))
        .agg(count("*").alias("events"), *type_counts())
    )
    # A cube over empty input has no grand total, so add a placeholder row with zero events.
    placeholder = ads.sparkSession.range(1, numPartitions=1).toDF("events")
    return (
        union_by_name([weekly, placeholder])
        .cube("advertiser_id", "week")
        .agg(
            level.alias("level"),
            *sum_columns(*metrics),
            product_count.alias("products"),
        )
        .filter((col("events") > 0) | (col("level") == "total"))
        .select("level", "advertiser_id", "week", *metrics, "products")
        .withColumn("ctr", ctr_or_zero(col("clicks"), col("impressions")))
    )


def find_trending_products(
    views: DataFrame,
    advertisers: DataFrame,
    recent_days: DayRange,
    depth: int = LIST_DEPTH,
) -> DataFrame:
    """Return each advertiser's top products by view gain over the prior period of equal length."""
    day = col("date")
    recent_views = count_if(recent_days.covers(day))
    previous_views = count_if(recent_days.shifted(-len(recent_days)).covers(day))
    trending = (
        filter_rankable(views)
        .groupBy(*PRODUCT_KEY)
        .agg(
            recent_views.alias("recent"),
            previous_views.alias("earlier"),
            (recent_views - previous_views).alias("gain"),
            (F.min(day) >= day_literal(recent_days.first)).alias("is_new"),
        )
        .filter(col("gain") > 0)
    )
    order_by = [desc("gain"), "product_id"]
    return top_k(
        filter_active(trending, advertisers), ["advertiser_id"], order_by, depth
    )
