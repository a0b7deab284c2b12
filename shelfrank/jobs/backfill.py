"""Publish multiple days at once for backfills, reruns and catch-up after an outage.

All days are ranked in a single pass over the logs, with the same result as one run per day.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from shelfrank.functions.columns import sum_columns
from shelfrank.functions.dates import DayRange, is_in_days
from shelfrank.jobs.screening import COPIES, REJECT, screened_days
from shelfrank.operators.unions import union_by_name, union_tagged
from shelfrank.plans.branches import run_concurrently
from shelfrank.rankings.events import filter_active, type_counts, drop_null_ids
from shelfrank.rankings.models import rank_by_ctr, rank_by_views
from shelfrank.schemas import (
    ADS_LOG,
    ADVERTISERS,
    CTR_MODEL,
    DAILY_PRODUCT_KEY,
    LIST_DEPTH,
    MODELS,
    VIEWS_LOG,
    VIEWS_MODEL,
)
from shelfrank.sources.history import History
from shelfrank.sources.tables import Tables


def publish_days(
    tables: Tables,
    output: str,
    days: Iterable[date],
    *,
    strict: bool = False,
    depth: int = LIST_DEPTH,
) -> History:
    """Overwrite ``days`` in the history under ``output`` with rankings computed from the logs.

    A day with no valid log rows is left empty. All other partitions are unchanged.
    """
    history = History(tables.spark, output)
    days = sorted(set(days))
    if days:
        history.publish(
            _build_validated_rankings(tables, output, days, strict, depth), days
        )
    return history


def backfill(
    tables: Tables,
    output: str,
    run_dates: DayRange,
    *,
    strict: bool = False,
    depth: int = LIST_DEPTH,
) -> History:
    """Publish rankings for the day before each of ``run_dates``, as the daily job would."""
    return publish_days(
        tables, output, run_dates.shifted(-1), strict=strict, depth=depth
    )


def catch_up(
    tables: Tables,
    output: str,
    due_days: DayRange,
    *,
    strict: bool = False,
    depth: int = LIST_DEPTH,
) -> list[date]:
    """Publish and return the ``due_days`` that are missing from either history table."""
    history = History(tables.spark, output)
    missing_days = sorted(set(due_days) - history.complete_days(due_days))
    if missing_days:
        rankings = _build_validated_rankings(
            tables, output, missing_days, strict, depth
        )
        # Clear first, or a failure between the two writes could make a half-stale day look complete.
        history.withdraw(missing_days)
        history.publish(rankings, missing_days)
    return missing_days


def build_catch_up_report(
    history: DataFrame, due_days: DayRange, published_days: Iterable[date]
) -> DataFrame:
    """Report the action (``kept`` or ``published``) and current totals per model and due day."""
    list_stats = (
        history.filter(due_days.covers(col("date")))
        .groupBy("model", "date", "advertiser_id")
        .agg(count("*").alias("row_count"), F.sum("score").alias("score_sum"))
        .withColumn("advertisers", lit(1))
    )
    date_spine = due_days.as_frame(history.sparkSession)
    was_published = is_in_days(col("date"), published_days)
    return (
        union_by_name(
            [list_stats, union_tagged(dict.fromkeys(MODELS, date_spine), "model")]
        )
        .withColumn("action", when(was_published, "published").otherwise("kept"))
        .groupBy("model", "date", "action")
        .agg(*sum_columns("row_count", "advertisers", "score_sum"))
    )


def _build_validated_rankings(
    tables: Tables, output: str, days: list[date], strict: bool, depth: int
) -> dict[str, DataFrame]:
    date_range = DayRange(days[0], days[-1])
    tables.require(ADVERTISERS)

    def aggregate_log(
        log: str, partial_aggs: list[Column], merge_aggs: list[Column]
    ) -> DataFrame:
        def pre_aggregate(df: DataFrame) -> DataFrame:
            grouped = df.groupBy(*DAILY_PRODUCT_KEY, REJECT)
            return grouped.agg(count("*").alias(COPIES), *partial_aggs)

        partial_counts = screened_days(
            tables, log, date_range, output, strict, pre_aggregate
        )
        counts = drop_null_ids(union_by_name(partial_counts))
        if len(days) < len(date_range):
            counts = counts.filter(is_in_days(col("date"), days))
        if len(partial_counts) > 1:
            counts = counts.groupBy(*DAILY_PRODUCT_KEY).agg(*merge_aggs)
        return filter_active(counts, tables.advertisers)

    ad_partial_aggs = [*type_counts(), F.min("seq").alias("first_seen")]
    ad_merge_aggs = [
        *sum_columns("impressions", "clicks"),
        F.min("first_seen").alias("first_seen"),
    ]
    views, ads = run_concurrently(
        tables.spark,
        lambda: aggregate_log(
            VIEWS_LOG, [count("*").alias("views")], sum_columns("views")
        ),
        lambda: aggregate_log(ADS_LOG, ad_partial_aggs, ad_merge_aggs),
    )
    return {
        VIEWS_MODEL: rank_by_views(views, depth),
        CTR_MODEL: rank_by_ctr(ads, depth),
    }
