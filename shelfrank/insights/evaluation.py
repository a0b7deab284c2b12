"""Offline evaluation of ranking models, CTR rules and list depths."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    count_if,
    date_add,
    explode,
    get,
    inline,
    lead,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from shelfrank.functions.columns import collect_in_order, sum_if, sum_columns
from shelfrank.functions.dates import DayRange
from shelfrank.functions.rates import ctr_floor_one, ctr_or_zero
from shelfrank.operators.ranking import top_k_by_rule
from shelfrank.operators.unions import union_by_name, union_tagged
from shelfrank.plans.scratch import materialize
from shelfrank.rankings.events import (
    active_ad_counts,
    active_traffic,
    active_view_counts,
)
from shelfrank.rankings.models import most_viewed, rank_by_ctr, rank_by_views
from shelfrank.schemas import (
    CTR_MODEL,
    DAILY_PRODUCT_KEY,
    LIST_DEPTH,
    LIST_KEY,
    PRODUCT_KEY,
    VIEWS_MODEL,
)

DEPTHS = (1, 5, 10, 20, 50, 100)


def backtest(
    views: DataFrame,
    ads: DataFrame,
    advertisers: DataFrame,
    dates: DayRange,
    depth: int = LIST_DEPTH,
) -> DataFrame:
    """Compute the views and clicks covered by the previous day's rankings, per model and date."""
    traffic = materialize(
        active_traffic(views, ads, advertisers, dates.with_lead_in(1))
    )
    rankings = {
        VIEWS_MODEL: rank_by_views(traffic.filter(col("views") > 0), depth),
        CTR_MODEL: rank_by_ctr(traffic.filter(col("first_seen").isNotNull()), depth),
    }
    served = union_tagged(rankings, "model").select(
        "model", date_add("date", 1).alias("date"), *PRODUCT_KEY
    )
    covered = served.join(traffic, list(DAILY_PRODUCT_KEY)).withColumnsRenamed(
        {"views": "covered_views", "clicks": "covered_clicks"}
    )
    totals = (
        union_by_name([traffic, dates.as_frame(traffic.sparkSession)])
        .groupBy("date")
        .agg(*sum_columns("views", "clicks"))
        .withColumn("model", explode(lit(list(rankings))))
    )
    return (
        union_by_name([totals, covered])
        .filter(dates.covers(col("date")))
        .groupBy("model", "date")
        .agg(*sum_columns("views", "covered_views", "clicks", "covered_clicks"))
        .withColumn("view_share", try_divide("covered_views", "views"))
        .withColumn("click_share", try_divide("covered_clicks", "clicks"))
    )


def compare_ctr_rules(
    ads: DataFrame, advertisers: DataFrame, depth: int = LIST_DEPTH
) -> DataFrame:
    """Compare the rankings produced by the floor and zero CTR rules, per day and advertiser.

    ``unshown`` counts the products in the floor ranking that have clicks but no impressions.
    """
    clicks = col("clicks")
    impressions = col("impressions")
    product = col("product_id")
    zero_rule_ctr = when(clicks + impressions > 0, ctr_or_zero(clicks, impressions))
    rules = {
        "floor": [-ctr_floor_one(clicks, impressions), col("first_seen"), product],
        "zero": [-zero_rule_ctr, lit(0).cast("long"), product],
    }
    ranking_aggs = [
        collect_in_order(when(col("rule") == rule, product), col("position")).alias(
            rule
        )
        for rule in rules
    ]
    is_click_only = (col("rule") == "floor") & (clicks > 0) & (impressions == 0)
    return (
        top_k_by_rule(active_ad_counts(ads, advertisers), LIST_KEY, rules, depth)
        .groupBy(*LIST_KEY)
        .agg(*ranking_aggs, count_if(is_click_only).alias("unshown"))
        .select(
            *LIST_KEY,
            size("floor").cast("long").alias("floor_size"),
            size("zero").cast("long").alias("zero_size"),
            size(array_intersect("floor", "zero")).cast("long").alias("shared"),
            "unshown",
            get("floor", 0).eqNullSafe(get("zero", 0)).alias("same_leader"),
        )
    )


def compute_depth_coverage(
    views: DataFrame, advertisers: DataFrame, depths: Sequence[int] = DEPTHS
) -> DataFrame:
    """Compute view coverage and count days with a tie at the cutoff, per advertiser and depth."""
    counts = active_view_counts(views, advertisers)
    position = col("position")
    view_count = col("views")
    rank_window = Window.partitionBy(*LIST_KEY).orderBy("position")
    depth_metrics = [
        struct(
            lit(depth).alias("depth"),
            sum_if(position <= depth, view_count).alias("covered_views"),
            count_if((position == depth) & col("ties_next")).alias("tied_cuts"),
        )
        for depth in depths
    ]
    coverage = (
        most_viewed(counts, max(depths) + 1)
        .withColumn("ties_next", view_count == lead(view_count).over(rank_window))
        .groupBy("advertiser_id")
        .agg(array(*depth_metrics).alias("figures"))
    )
    return (
        coverage.join(
            counts.groupBy("advertiser_id").agg(*sum_columns("views")), "advertiser_id"
        )
        .select("advertiser_id", "views", inline("figures"))
        .withColumn("share", col("covered_views") / view_count)
        .select(
            "advertiser_id", "depth", "views", "covered_views", "share", "tied_cuts"
        )
    )
