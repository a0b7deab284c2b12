"""Stable most-viewed rankings that reduce churn by boosting the previous day's products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    col,
    collect_list,
    date_sub,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from shelfrank.functions.dates import DayRange
from shelfrank.plans.scratch import materialize
from shelfrank.rankings.events import active_view_counts
from shelfrank.rankings.models import most_viewed
from shelfrank.schemas import LIST_DEPTH, LIST_KEY, PRODUCT_KEY

INCUMBENT_BONUS = 1.5

# The field order of the product struct defines the sort order within a ranking.
LISTS_TYPE = (
    "array<struct<date:date,"
    "products:array<struct<shortfall:double,newcomer:boolean,product_id:string,views:bigint>>>>"
)


def steady_lists(
    views: DataFrame,
    advertisers: DataFrame,
    days: DayRange,
    bonus: float = INCUMBENT_BONUS,
    depth: int = LIST_DEPTH,
) -> DataFrame:
    """Rank by daily views, multiplied by ``bonus`` for incumbents (ranked on the previous day).

    Ties favour incumbents, then the lowest product id. Each ranking depends on the previous one,
    but only within an advertiser, so all days are folded in one pass rather than a job per day.
    """
    if bonus < 1:
        raise ValueError(f"the bonus must be at least 1, not {bonus}")
    counts = materialize(active_view_counts(views, advertisers, days))
    timelines = (
        _filter_candidates(counts, depth)
        .groupBy(*LIST_KEY)
        .agg(collect_list(struct("product_id", "views")).alias("products"))
        .groupBy("advertiser_id")
        .agg(sort_array(collect_list(struct("date", "products"))).alias("days"))
    )
    rankings = aggregate(
        "days",
        array().cast(LISTS_TYPE),
        lambda acc, day: array_append(acc, _build_next_list(acc, day, bonus, depth)),
    )
    return (
        timelines.select("advertiser_id", inline(rankings))
        .select(*LIST_KEY, posexplode("products").alias("offset", "product"))
        .select(
            *LIST_KEY,
            "product.product_id",
            "product.views",
            (~col("product.newcomer")).alias("incumbent"),
            (col("offset") + 1).alias("position"),
        )
    )


def _filter_candidates(counts: DataFrame, depth: int) -> DataFrame:
    """Keep each product's counts from the first day it is in the top ``depth`` by raw views.

    A product first enters a ranking without the bonus, so it cannot be ranked before that day.
    Each day adds at most ``depth`` candidates, which bounds an advertiser's timeline regardless
    of catalog size.
    """
    entry_dates = (
        most_viewed(counts, depth)
        .groupBy(*PRODUCT_KEY)
        .agg(F.min("date").alias("entered"))
    )
    return counts.join(entry_dates, list(PRODUCT_KEY)).filter(
        col("date") >= col("entered")
    )


def _build_next_list(rankings: Column, day: Column, bonus: float, depth: int) -> Column:
    previous = try_element_at(rankings, lit(-1))
    is_consecutive_day = previous["date"].eqNullSafe(date_sub(day["date"], 1))

    def score_product(product: Column) -> Column:
        was_ranked = array_contains(
            previous["products"]["product_id"], product["product_id"]
        )
        incumbent = is_consecutive_day & was_ranked
        return struct(
            (-product["views"] * when(incumbent, float(bonus)).otherwise(1.0)).alias(
                "shortfall"
            ),
            (~incumbent).alias("newcomer"),
            product["product_id"].alias("product_id"),
            product["views"].alias("views"),
        )

    top_products = F.slice(
        sort_array(transform(day["products"], score_product)), 1, depth
    )
    return struct(day["date"].alias("date"), top_products.alias("products"))
