"""Named queries that audit the logs, uploads, history and requests in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.audits import logs, service, uploads
from shelfrank.defaults import LOGGED_DAYS, RECONCILED_DAYS
from shelfrank.functions.dates import DayRange
from shelfrank.rankings.events import filter_days
from shelfrank.rankings.lists import read_history, union_models
from shelfrank.rankings.models import rank_both_models
from shelfrank.sources.tables import Tables


def log_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the rankings drop, miss or double-count, per log and arrival date."""
    tables = Tables(spark, data_dir)
    return logs.profile_log_quality(tables.views, tables.ads, tables.advertisers)


def inactive_advertiser_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic dropped by the active-advertiser filter and identify likely id typos."""
    tables = Tables(spark, data_dir)
    return logs.summarize_discarded_traffic(
        tables.views, tables.ads, tables.advertisers
    )


def log_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure log completeness at several delays after midnight, to help schedule the daily run."""
    tables = Tables(spark, data_dir)
    return logs.compute_completeness(tables.views, tables.ads, tables.advertisers)


def late_event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late-arriving views affect the most-viewed rankings of a midnight run."""
    tables = Tables(spark, data_dir)
    return logs.measure_late_event_impact(tables.views, tables.advertisers)


def traffic_anomalies(
    spark: SparkSession, data_dir: str, *, days: DayRange = LOGGED_DAYS
) -> DataFrame:
    """Detect spikes and drops in advertiser views; the first seven ``days`` are baseline only."""
    tables = Tables(spark, data_dir)
    return logs.detect_view_anomalies(
        tables.views, tables.advertisers, days.without_first(7)
    )


def upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the malformed lines in each uploaded file and flag duplicate files."""
    return uploads.summarize_file_health(Tables(spark, data_dir).uploads)


def lookup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, answered and empty lookup calls per day and endpoint."""
    tables = Tables(spark, data_dir)
    return service.count_call_outcomes(
        tables.requests, tables.advertisers, read_history(spark, data_dir)
    )
