"""CLI commands that run the batch and streaming jobs."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc

from shelfrank.cli.options import STREAMS, Assignments
from shelfrank.errors import InputError
from shelfrank.functions.columns import sum_columns
from shelfrank.functions.dates import DayRange
from shelfrank.jobs import (
    advertiser_list,
    compaction,
    database_export,
    erasure,
    landed,
    repair,
)
from shelfrank.jobs import backfill as many_days
from shelfrank.jobs.daily import DailyRun
from shelfrank.jobs.daily_counts import DailyCounts
from shelfrank.jobs.file_run import run_to_files
from shelfrank.jobs.log_store import store_by_day
from shelfrank.schemas import ADVERTISERS, LIST_DEPTH, LOGS
from shelfrank.sources.database import Database
from shelfrank.sources.landing import folder_lines
from shelfrank.sources.tables import Tables


def daily(
    spark: SparkSession,
    data: str,
    output: str,
    run_date: date,
    location: Assignments = (),
    depth: int = LIST_DEPTH,
    strict: bool = False,
    resume: bool = False,
) -> None:
    """Stage yesterday's events, then compute and publish the rankings of both models."""
    tables = Tables(spark, data, dict(location))
    DailyRun(tables, output, run_date, strict=strict, resume=resume, depth=depth).run()


def daily_csv(
    spark: SparkSession,
    landing: str,
    output: str,
    run_date: date,
    location: Assignments = (),
    depth: int = LIST_DEPTH,
    strict: bool = False,
    resume: bool = False,
    to_database: bool = False,
) -> None:
    """Stage yesterday's landed CSV events, then compute and publish the rankings of both models."""
    read_lines = partial(
        _read_landing_lines, spark, landing, location, (*LOGS, ADVERTISERS)
    )
    options = {"strict": strict, "resume": resume, "depth": depth}
    daily_run = landed.LandedRun(spark, read_lines, output, run_date, **options)
    if to_database:
        daily_run.export(Database.from_environment(spark))
    else:
        daily_run.run()


def daily_files(
    spark: SparkSession,
    output: str,
    run_date: date,
    data: str | None = None,
    landing: str | None = None,
    location: Assignments = (),
    depth: int = LIST_DEPTH,
) -> None:
    """Run the file-only daily job: overwrite the CSV snapshots and append to the CSV histories."""
    if bool(data) == bool(landing):
        raise InputError("give either --data or --landing")
    if data:
        run_to_files(Tables(spark, data, dict(location)), output, run_date, depth=depth)
    else:
        lines = _read_landing_lines(spark, landing, location, (*LOGS, ADVERTISERS))
        landed.run_lines_to_files(lines, output, run_date, depth=depth)


def backfill(
    spark: SparkSession,
    data: str,
    output: str,
    run_dates: DayRange,
    location: Assignments = (),
    depth: int = LIST_DEPTH,
    strict: bool = False,
) -> None:
    """Backfill the rankings for a range of run dates in a single pass."""
    tables = Tables(spark, data, dict(location))
    many_days.backfill(tables, output, run_dates, strict=strict, depth=depth)


def backfill_csv(
    spark: SparkSession,
    landing: str,
    output: str,
    run_dates: DayRange,
    location: Assignments = (),
    depth: int = LIST_DEPTH,
    strict: bool = False,
) -> None:
    """Backfill the rankings for a range of run dates from landed CSV files."""
    lines = _read_landing_lines(spark, landing, location, (*LOGS, ADVERTISERS))
    landed.backfill_from_lines(lines, output, run_dates, strict=strict, depth=depth)


def catch_up(
    spark: SparkSession,
    data: str,
    output: str,
    due: DayRange,
    location: Assignments = (),
    depth: int = LIST_DEPTH,
    strict: bool = False,
) -> None:
    """Backfill the expected dates that are missing from the history and print them."""
    tables = Tables(spark, data, dict(location))
    print(*many_days.catch_up(tables, output, due, strict=strict, depth=depth))


def republish(
    spark: SparkSession,
    data: str,
    output: str,
    days: Sequence[DayRange],
    location: Assignments = (),
    depth: int = LIST_DEPTH,
    strict: bool = False,
) -> None:
    """Recompute the given dates from the logs and overwrite their published rankings."""
    tables = Tables(spark, data, dict(location))
    many_days.publish_days(tables, output, chain(*days), strict=strict, depth=depth)


def export_database(
    spark: SparkSession, staged: str, days: Sequence[DayRange] = ()
) -> None:
    """Append staged rankings to the database configured in the environment, in one transaction."""
    database = Database.from_environment(spark)
    database_export.export_rankings(database, staged, chain(*days) if days else None)


def ingest(
    spark: SparkSession,
    landing: str,
    output: str,
    location: Assignments = (),
    strict: bool = False,
) -> None:
    """Ingest landed CSV event files into typed tables and print line counts by status."""
    lines = _read_landing_lines(spark, landing, location, LOGS)
    landed.ingest_events(lines, output, strict=strict).groupBy(
        "dataset", "status"
    ).count().show()


def sync_advertisers(
    spark: SparkSession, landing: str, output: str, location: Assignments = ()
) -> None:
    """Sync the stored advertiser list with the landed list and print a summary of the changes."""
    lines = _read_landing_lines(spark, landing, location, [ADVERTISERS])
    changes = advertiser_list.sync_advertisers(lines, output)
    changes.groupBy("change").count().show()


def store_logs(
    spark: SparkSession, data: str, output: str, location: Assignments = ()
) -> None:
    """Store new files from both raw logs, partitioned by date, and print the latest dates."""
    store_by_day(Tables(spark, data, dict(location)), output).orderBy(
        desc("date"), "log"
    ).show()


def repair_logs(
    spark: SparkSession, data: str, output: str, location: Assignments = ()
) -> None:
    """Write both logs with corrected ids and types and deduplicated ad events; print a summary."""
    repaired_df = repair.repair_logs(Tables(spark, data, dict(location)), output)
    repaired_df.groupBy("log", "repaired").agg(
        count("*").alias("rows"), *sum_columns("copies")
    ).show()


def erase_departed(
    spark: SparkSession,
    data: str,
    landing: str,
    output: str,
    location: Assignments = (),
) -> None:
    """Delete stored data for listed advertisers that are no longer in the landed list."""
    old_advertisers = Tables(spark, data).advertisers
    new_advertisers = advertiser_list.extract_advertiser_records(
        _read_landing_lines(spark, landing, location, [ADVERTISERS])
    )
    summary = erasure.erase_advertisers(
        erasure.find_removed_advertisers(old_advertisers, new_advertisers), output
    )
    summary.groupBy("table_name").agg(*sum_columns("deleted", "kept")).show()


def merge_counts(
    spark: SparkSession, data: str, output: str, today: date, location: Assignments = ()
) -> None:
    """Merge the completed weeks that are missing from the daily counts table and print them."""
    print(
        *DailyCounts(spark, output).merge_logs(
            Tables(spark, data, dict(location)), today
        )
    )


def adopt_history(
    spark: SparkSession, data: str, output: str, location: Assignments = ()
) -> None:
    """Import existing history tables into the date-partitioned layout that the jobs write to."""
    compaction.import_history(Tables(spark, data, dict(location)), output)


def compact(
    spark: SparkSession, data: str, output: str, depth: int = LIST_DEPTH
) -> None:
    """Compact both history tables to one clean ranking per advertiser and day."""
    compaction.compact(Tables(spark, data), output, depth=depth)


def stream(
    spark: SparkSession,
    job: str,
    data: str,
    output: str,
    location: Assignments = (),
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    streaming_job = STREAMS[job](Tables(spark, data, dict(location)), output)
    streaming_job.start(every, files_per_batch).awaitTermination()


def _read_landing_lines(
    spark: SparkSession, landing: str, location: Assignments, datasets: Sequence[str]
) -> DataFrame:
    dataset_paths = {
        name: dict(location).get(name, f"{landing}/{name}") for name in datasets
    }
    return folder_lines(spark, dataset_paths)


COMMANDS = (
    daily,
    daily_csv,
    daily_files,
    backfill,
    backfill_csv,
    catch_up,
    republish,
    export_database,
    ingest,
    sync_advertisers,
    store_logs,
    repair_logs,
    erase_departed,
    merge_counts,
    adopt_history,
    compact,
    stream,
)
