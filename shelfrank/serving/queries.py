"""Named queries for the lookup service's responses, run on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfrank.defaults import TODAY
from shelfrank.rankings.lists import read_history
from shelfrank.serving import calls, documents, stats
from shelfrank.sources.tables import Tables


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous day's ranking for each recommendation call's advertiser and model."""
    tables = Tables(spark, data_dir)
    history_df = read_history(spark, data_dir)
    return calls.answer_recommendations(tables.requests, tables.advertisers, history_df)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last seven days of rankings for each history call, newest first."""
    tables = Tables(spark, data_dir)
    history_df = read_history(spark, data_dir)
    return calls.answer_history(tables.requests, tables.advertisers, history_df)


def recommendations_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest prior ranking for each recommendation call, with its staleness in days."""
    tables = Tables(spark, data_dir)
    history_df = read_history(spark, data_dir)
    return calls.answer_with_fallback(tables.requests, tables.advertisers, history_df)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HTTP status and rejection reason, if any, for each lookup call."""
    tables = Tables(spark, data_dir)
    return calls.validate_calls(tables.requests, tables.advertisers)


def stats_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every advertiser that either model has ever ranked."""
    return stats.ranked_advertisers(read_history(spark, data_dir))


def stats_variation(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Return each model's top 20 advertisers by recommendation count in the last seven days."""
    return stats.variation(read_history(spark, data_dir), today)


def stats_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 advertisers with most distinct daily recommendations across both models."""
    return stats.stability(read_history(spark, data_dir))


def stats_document(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Return all three statistics as one nested row."""
    return documents.statistics_document(read_history(spark, data_dir), today)


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON response for every model, advertiser and day."""
    return documents.build_json_answers(Tables(spark, data_dir).rankings)


def daily_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the set of products recommended by either model, per advertiser and day."""
    return stats.product_sets(read_history(spark, data_dir))
