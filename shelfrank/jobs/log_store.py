"""Store the raw logs partitioned by day, so that a run reads only the partition it needs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from shelfrank.functions.dates import dated_name, event_day
from shelfrank.jobs.quarantine import quarantine, quarantine_path
from shelfrank.operators.unions import union_by_name, union_tagged
from shelfrank.plans.branches import run_for_each, run_concurrently
from shelfrank.rankings.events import filter_days
from shelfrank.schemas import LOGS, LONG, SCHEMAS, dated_schema
from shelfrank.sources.day_table import BatchTable
from shelfrank.sources.intake import Intake
from shelfrank.sources.tables import Tables, table_path

UNDATED = "undated"


def undated_path(output_dir: str, log_name: str) -> str:
    """Return the quarantine path for log rows without a valid date."""
    return quarantine_path(output_dir, log_name, UNDATED)


def with_batch_field(schema: StructType) -> StructType:
    """Return a copy of ``schema`` with a ``batch`` field for the ingestion batch number."""
    return StructType([*schema]).add("batch", LONG)


def store_by_day(tables: Tables, output_dir: str) -> DataFrame:
    """Write both logs partitioned by day, and quarantine undated rows unchanged.

    Each run appends the log files not yet ingested as a new batch, so late-arriving rows land in
    the right partition and reruns are idempotent. A replaced file is ingested as a new file.
    ``output_dir`` can then be used as the input of any job. Returns a summary of all stored rows
    per log and day, with quarantined rows under a null date.
    """
    spark = tables.spark

    def ingest_log(log_name: str) -> DataFrame:
        tables.require(log_name)
        table = BatchTable(
            spark, table_path(output_dir, log_name), dated_schema(log_name)
        )
        intake = Intake(spark, tables.path(log_name), f"{table.path}.files")
        if intake.new:
            batch_df = intake.read(intake.new, SCHEMAS[log_name])
            undated_df = batch_df.filter(event_day(col("date")).isNull())
            run_concurrently(
                spark,
                lambda: quarantine(
                    undated_df, output_dir, log_name, f"{UNDATED}/batch={intake.batch}"
                ),
                lambda: table.add(filter_days(batch_df), intake.batch),
            )
            intake.commit()
        quarantined_df = spark.read.schema(with_batch_field(SCHEMAS[log_name])).parquet(
            undated_path(output_dir, log_name)
        )
        return union_by_name(
            [
                table.read().select("date", "logged_at"),
                quarantined_df.select("logged_at"),
            ]
        )

    return (
        union_tagged(run_for_each(spark, LOGS, ingest_log), "log")
        .groupBy("log", "date")
        .agg(
            dated_name(col("log"), col("date")).alias("name"),
            count("*").alias("row_count"),
            F.min("logged_at").alias("first_logged_at"),
            F.max("logged_at").alias("last_logged_at"),
        )
    )
