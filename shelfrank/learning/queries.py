"""Named queries that fit models to the input tables and save them in a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.defaults import LAST_WEEK, LOGGED_DAYS, TRAINING_DAYS, TRIAL_DAYS
from shelfrank.functions.dates import DayRange
from shelfrank.learning import click_model, forecast, next_day_ranker, suggestions
from shelfrank.learning.ctr_prior import compute_smoothed_rates
from shelfrank.learning.model_folder import ModelFolder
from shelfrank.learning.segments import segment_advertisers
from shelfrank.learning.uplift import estimate_uplift, aggregate_trial_traffic
from shelfrank.plans.scratch import new_scratch_path
from shelfrank.rankings.events import active_traffic
from shelfrank.rankings.lists import read_history
from shelfrank.schemas import TRIAL_EVENTS, TRIAL_HISTORY, TRIAL_REQUESTS
from shelfrank.sources.tables import Tables


def smoothed_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's click-through rate, shrunk towards a prior fitted to all products."""
    tables = Tables(spark, data_dir)
    return compute_smoothed_rates(tables.ads, tables.advertisers)


def click_probability_model(
    spark: SparkSession,
    data_dir: str,
    *,
    train: DayRange = TRAINING_DAYS,
    test: DayRange = LAST_WEEK,
) -> DataFrame:
    """Return predicted click probabilities and actual counts for the products shown in ``test``."""
    return click_model.train_and_test(
        Tables(spark, data_dir), _create_model_folder(spark), train, test
    )


def learned_top_products(
    spark: SparkSession,
    data_dir: str,
    *,
    train: DayRange = TRAINING_DAYS,
    test: DayRange = LAST_WEEK,
) -> DataFrame:
    """Return the top 20 products by predicted views per advertiser and day of ``test``."""
    return next_day_ranker.train_and_test(
        Tables(spark, data_dir), _create_model_folder(spark), train, test
    )


def view_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    train: DayRange = TRAINING_DAYS,
    test: DayRange = LAST_WEEK,
) -> DataFrame:
    """Return each advertiser's forecast and actual views for each day of ``test``."""
    return forecast.train_and_test(
        Tables(spark, data_dir), _create_model_folder(spark), train, test
    )


def catalog_suggestions(
    spark: SparkSession,
    data_dir: str,
    *,
    train: DayRange = TRAINING_DAYS,
    test: DayRange = LAST_WEEK,
) -> DataFrame:
    """Suggest 20 products from other advertisers' catalogs for each advertiser."""
    return suggestions.train_and_test(
        Tables(spark, data_dir), _create_model_folder(spark), train, test
    )


def advertiser_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster advertisers with at least 50 views into four segments by hourly view distribution."""
    tables = Tables(spark, data_dir)
    return segment_advertisers(
        tables.views, tables.advertisers, _create_model_folder(spark)
    )


def recommendation_uplift(
    spark: SparkSession, data_dir: str, *, days: DayRange = LOGGED_DAYS
) -> DataFrame:
    """Estimate per model the uplift in a product's daily views and clicks when it is served."""
    tables = Tables(spark, data_dir)
    traffic_df = active_traffic(tables.views, tables.ads, tables.advertisers, days)
    history_df = read_history(spark, data_dir)
    return estimate_uplift(
        traffic_df, history_df, tables.requests, tables.advertisers, days
    )


def trial_uplift(
    spark: SparkSession, data_dir: str, *, days: DayRange = TRIAL_DAYS
) -> DataFrame:
    """Per model, the extra daily views and clicks that served recommendations gave in the trial."""
    tables = Tables(spark, data_dir)
    traffic_df = aggregate_trial_traffic(tables.read(TRIAL_EVENTS), days)
    history_df = tables.read(TRIAL_HISTORY)
    requests_df = tables.read(TRIAL_REQUESTS)
    return estimate_uplift(
        traffic_df, history_df, requests_df, tables.advertisers, days
    )


def _create_model_folder(spark: SparkSession) -> ModelFolder:
    return ModelFolder(spark, new_scratch_path(spark, "model"))
