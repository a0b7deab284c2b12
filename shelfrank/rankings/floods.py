"""Filtering of click floods, which would inflate a product's click-through rate (CTR) ranking."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from shelfrank.functions.dates import time_bucket
from shelfrank.functions.rates import CLICK, is_event_type
from shelfrank.operators.intervals import events_to_intervals, merge_intervals
from shelfrank.operators.joins import lookup_join
from shelfrank.plans.scratch import materialize_if_large
from shelfrank.rankings.events import drop_null_ids
from shelfrank.schemas import PRODUCT_KEY

# A flood is at least this many clicks on one product, each within FLOOD_GAP of the previous click.
FLOOD_CLICKS = 5
FLOOD_GAP = timedelta(seconds=60)


def drop_click_floods(
    ads: DataFrame, gap: timedelta = FLOOD_GAP, min_clicks: int = FLOOD_CLICKS
) -> DataFrame:
    """Drop clicks that belong to a flood, using ``logged_at`` as the event time.

    A product's clicks within one time bucket of length ``gap`` all belong to the same session.
    Floods can therefore be detected from per-bucket counts, and their clicks removed with an
    equi-join on the bucket instead of a range join.
    """
    click_intervals = events_to_intervals(
        drop_null_ids(ads).filter(is_event_type(CLICK)), PRODUCT_KEY, "logged_at", gap
    )
    buckets = sequence(
        time_bucket(col("first_at"), gap), time_bucket(col("last_at"), gap)
    )
    flood_buckets = materialize_if_large(
        merge_intervals(click_intervals, PRODUCT_KEY, gap, add_up=["rows"])
        .filter(col("rows") >= min_clicks)
        .select(*PRODUCT_KEY, lit(CLICK).alias("type"), explode(buckets).alias("slot"))
    )
    bucketed_ads = ads.withColumn("slot", time_bucket(col("logged_at"), gap))
    return lookup_join(
        bucketed_ads, flood_buckets, flood_buckets.columns, "left_anti"
    ).drop("slot")
