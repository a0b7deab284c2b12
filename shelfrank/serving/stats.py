"""The service's three statistics. Despite their names, variation and stability are counts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, desc, sort_array

from shelfrank.operators.unions import union_by_name
from shelfrank.rankings.lists import filter_recent
from shelfrank.rankings.models import RANKED_PRODUCT
from shelfrank.schemas import MODELS

LEADERBOARD_SIZE = 20


def ranked_advertisers(history: DataFrame) -> DataFrame:
    """Return every advertiser that has ever been ranked, active or not."""
    return history.select("advertiser_id").distinct()


def recommendation_counts(history: DataFrame) -> DataFrame:
    """Count rows with a non-null product per model and advertiser, as ``score``."""
    return history.groupBy("model", "advertiser_id").agg(
        count("product_id").alias("score")
    )


def distinct_recommendations(history: DataFrame) -> DataFrame:
    """Return the distinct (advertiser, product, date) rows across both models."""
    return history.select(*RANKED_PRODUCT).distinct()


def distinct_recommendation_counts(history: DataFrame) -> DataFrame:
    """Count distinct (date, product) pairs per advertiser as ``score``, including nulls."""
    pairs = distinct_recommendations(history)
    return pairs.groupBy("advertiser_id").agg(count("*").alias("score"))


def top_advertisers(scores: DataFrame, limit: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``limit`` advertisers by ``score``, breaking ties by lowest id."""
    return scores.orderBy(desc("score"), "advertiser_id").limit(limit)


def variation(
    history: DataFrame, today: date, limit: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return each model's top advertisers by recommendation count in the lookback window.

    This does not compare days; see ``insights.dynamics.churn`` for day-over-day change.
    """
    recent = filter_recent(history, today)
    return union_by_name(
        top_advertisers(
            recommendation_counts(recent.filter(col("model") == model)), limit
        )
        for model in MODELS
    )


def stability(history: DataFrame, limit: int = LEADERBOARD_SIZE) -> DataFrame:
    """The advertisers with most distinct daily recommendations over both models and all time.

    Agreement between the models lowers this score; ``insights.dynamics.agreement`` measures it.
    """
    return top_advertisers(distinct_recommendation_counts(history), limit)


def product_sets(history: DataFrame) -> DataFrame:
    """Collect both models' ``products`` per advertiser and day; ``set_size`` also counts null."""
    return (
        distinct_recommendations(history)
        .groupBy("advertiser_id", "date")
        .agg(
            sort_array(collect_list("product_id")).alias("products"),
            count("*").alias("set_size"),
        )
    )
