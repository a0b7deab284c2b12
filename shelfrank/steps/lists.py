"""Intermediate steps from published rankings to lookup service responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from shelfrank.defaults import TODAY
from shelfrank.jobs.file_run import add_batch_index
from shelfrank.rankings.events import with_active_flag
from shelfrank.rankings.lists import read_history, filter_recent
from shelfrank.rankings.models import RANKED_PRODUCT
from shelfrank.schemas import MODEL_LIST_KEY, VIEWS_MODEL
from shelfrank.serving import calls, documents, lookups, stats
from shelfrank.sources.tables import Tables


def tag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both history tables, with ``model`` and ``score`` columns."""
    return read_history(spark, data_dir)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the history columns used by the statistics, omitting the score."""
    return read_history(spark, data_dir).select(*RANKED_PRODUCT)


def batch_row_index(
    spark: SparkSession, data_dir: str, *, model: str = VIEWS_MODEL
) -> DataFrame:
    """Return one model's history with the per-day row ``index`` used in the CSV history."""
    return add_batch_index(Tables(spark, data_dir).read(model), model)


def subtract_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lookup request's previous day (``yesterday``) and history start (``since``)."""
    return _lookup_calls(spark, data_dir).select("request_id", "yesterday", "since")


def advertiser_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each lookup request's advertiser is ``active``."""
    flagged = with_active_flag(
        _lookup_calls(spark, data_dir), Tables(spark, data_dir).advertisers
    )
    return flagged.select("request_id", "advertiser_id", "active")


def filter_advertiser_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history rows that match a recommendation request on advertiser, model and date."""
    requests = calls.lookup_calls(
        Tables(spark, data_dir).requests, calls.RECOMMENDATIONS
    )
    dated_requests = requests.withColumnRenamed("yesterday", "date")
    return calls.filter_requested_history(
        read_history(spark, data_dir), dated_requests, MODEL_LIST_KEY
    )


def filter_trailing_days(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Return history rows from the last seven days and any later dates."""
    return filter_recent(read_history(spark, data_dir), today)


def sort_by_score(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Every advertiser's current recommendations in the order in which they are served."""
    current = lookups.current_lists(read_history(spark, data_dir), today)
    return current.orderBy(*calls.CALL_KEY, *lookups.serving_order())


def sort_by_date_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advertiser's full history in serving order."""
    return read_history(spark, data_dir).orderBy(
        *calls.CALL_KEY, *lookups.history_order()
    )


def distinct_advertisers(
    spark: SparkSession, data_dir: str, *, model: str = VIEWS_MODEL
) -> DataFrame:
    """Return the distinct advertisers ranked by one model."""
    return stats.ranked_advertisers(Tables(spark, data_dir).read(model))


def union_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the advertisers from both models, with the number of ``models`` that ranked each."""
    by_advertiser = read_history(spark, data_dir).groupBy("advertiser_id")
    return by_advertiser.agg(count_distinct("model").alias("models"))


def sum_daily_counts(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Compute the variation score per advertiser and model, before top-N selection."""
    return stats.recommendation_counts(
        filter_recent(read_history(spark, data_dir), today)
    )


def top_n_advertisers(
    spark: SparkSession, data_dir: str, *, model: str = VIEWS_MODEL, today: date = TODAY
) -> DataFrame:
    """Return the top 20 advertisers by variation score for one model."""
    scores = sum_daily_counts(spark, data_dir, today=today)
    return stats.top_advertisers(scores.filter(col("model") == model).drop("model"))


def concat_model_scores(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Return each model's top advertisers by variation, using its statistics document keys."""
    top_advertisers = stats.variation(read_history(spark, data_dir), today)
    return top_advertisers.select(*documents.variation_fields())


def union_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' recommendations, deduplicated by advertiser, product and date."""
    return stats.distinct_recommendations(read_history(spark, data_dir))


def product_set_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's contribution to an advertiser's stability score."""
    return stats.product_sets(read_history(spark, data_dir)).drop("products")


def sum_set_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stability score per advertiser, before top-N selection."""
    return stats.distinct_recommendation_counts(read_history(spark, data_dir))


def _lookup_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = Tables(spark, data_dir).requests
    return calls.lookup_calls(requests, calls.RECOMMENDATIONS, calls.HISTORY)
