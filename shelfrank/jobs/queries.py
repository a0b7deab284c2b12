"""Named queries: each runs a job in a new scratch directory and returns the job's output."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfrank import defaults
from shelfrank.functions.dates import DayRange
from shelfrank.jobs import (
    advertiser_list,
    erasure,
    file_run,
    repair,
    reports,
)
from shelfrank.jobs import backfill as many_days
from shelfrank.jobs.compaction import import_history, compact
from shelfrank.jobs.daily_counts import DailyCounts
from shelfrank.jobs.log_store import store_by_day
from shelfrank.operators.unions import union_by_name, union_tagged
from shelfrank.plans.branches import run_for_each, run_concurrently
from shelfrank.plans.scratch import materialize, new_scratch_path
from shelfrank.rankings.lists import union_models
from shelfrank.rankings.models import RANKED_PRODUCT
from shelfrank.schemas import ADS_LOG, ADVERTISERS, CTR_MODEL, LOGS, SCHEMAS, VIEWS_LOG
from shelfrank.sources.tables import Tables, table_path


def run_daily_to_files(
    spark: SparkSession, data_dir: str, *, run_dates: DayRange = defaults.FILE_RUN_DATES
) -> DataFrame:
    """Run the file-only job for each of ``run_dates`` and return the CSV histories."""
    output_dir = new_scratch_path(spark, "file-run")
    for run_date in run_dates:
        file_run.run_to_files(Tables(spark, data_dir), output_dir, run_date)
    return file_run.read_file_history(spark, output_dir)


def backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    run_dates: DayRange = defaults.BACKFILL_RUN_DATES
) -> DataFrame:
    """Backfill ``run_dates`` into empty tables and return the resulting history."""
    output_dir = new_scratch_path(spark, "backfill")
    return union_models(
        many_days.backfill(Tables(spark, data_dir), output_dir, run_dates).read()
    )


def republish_days(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Iterable[date] = defaults.REPUBLISHED_DAYS
) -> DataFrame:
    """Return a copy of the history with ``days`` recomputed from the logs."""
    tables = Tables(spark, data_dir)
    return union_models(
        many_days.publish_days(tables, _copy_history(tables), days).read()
    )


def advertiser_list_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each advertiser was in the uploaded list."""
    return advertiser_list.build_activity_periods(Tables(spark, data_dir).uploads)


def ctr_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the daily click-through rate per advertiser and product."""
    report_df = reports.daily_ctr(Tables(spark, data_dir).as_stored(ADS_LOG))
    return reports.export_report(report_df, new_scratch_path(spark, "reports"), "ctr")


def visits_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the daily view count per advertiser and product."""
    report_df = reports.daily_visits(Tables(spark, data_dir).as_stored(VIEWS_LOG))
    return reports.export_report(
        report_df, new_scratch_path(spark, "reports"), "visits"
    )


def store_logs_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition both raw logs by day and return a summary per log and day."""
    return store_by_day(Tables(spark, data_dir), new_scratch_path(spark, "logs"))


def repair_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize ids and event types, deduplicate ad events and return both logs as written."""
    return repair.repair_logs(
        Tables(spark, data_dir), new_scratch_path(spark, "repaired")
    )


def merge_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every weekly batch of the logs and return the daily counts table."""
    daily_counts = DailyCounts(spark, new_scratch_path(spark, "counts"))
    daily_counts.merge_logs(Tables(spark, data_dir))
    return daily_counts.read()


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history and return the retained products."""
    return compact(Tables(spark, data_dir), new_scratch_path(spark, "compacted"))


def _copy_history(tables: Tables) -> str:
    output_dir = new_scratch_path(tables.spark, "history")
    import_history(tables, output_dir)
    return output_dir
