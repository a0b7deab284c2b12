"""Daily counts, updated in weekly batches so that late-arriving events correct earlier days."""

import logging
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, date_add, lit

from shelfrank.functions.columns import sum_columns
from shelfrank.functions.dates import day_literal, week_start
from shelfrank.plans.scratch import materialize
from shelfrank.rankings.events import union_logs, filter_rankable, traffic_counts
from shelfrank.schemas import (
    DAILY_PRODUCT_KEY,
    DATE,
    TIMESTAMP_NTZ,
    LOGS,
    LONG,
    TEXT,
    schema_of,
)
from shelfrank.sources import files
from shelfrank.sources.day_table import MergedTable
from shelfrank.sources.tables import Tables, table_path

logger = logging.getLogger(__name__)

COUNTS_SCHEMA = schema_of(
    date=DATE,
    advertiser_id=TEXT,
    product_id=TEXT,
    views=LONG,
    impressions=LONG,
    clicks=LONG,
    last_batch=DATE,
)


def not_logged_in(weeks: list[date]) -> Column:
    """Build a pushdown predicate on ``logged_at`` that excludes ``weeks`` (sorted Mondays)."""
    logged_at = col("logged_at")
    predicate = lit(True)
    for _, consecutive in groupby(
        enumerate(weeks), lambda week: week[1].toordinal() - 7 * week[0]
    ):
        mondays = [monday for _, monday in consecutive]
        start = day_literal(mondays[0])
        end = date_add(day_literal(mondays[-1]), 7)
        predicate &= (logged_at < start.cast(TIMESTAMP_NTZ)) | (
            logged_at >= end.cast(TIMESTAMP_NTZ)
        )
    return predicate


class DailyCounts:
    """Views, impressions and clicks per day, advertiser and product, stored under ``folder``.

    A batch contains the events logged in one calendar week and is identified by its Monday. Each
    batch is merged once, and only the date partitions it affects are rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.table = MergedTable(
            spark, table_path(folder, "daily_counts"), COUNTS_SCHEMA
        )
        self._merged_folder = f"{self.table.path}.merged"

    def read(self) -> DataFrame:
        """Return the current counts, with the ``last_batch`` that contributed to each row."""
        return self.table.read()

    def merged_batches(self) -> list[date]:
        """Return the batches already merged into the table."""
        return list(
            map(
                date.fromisoformat,
                files.list_child_names(self.spark, self._merged_folder),
            )
        )

    def merge_logs(self, tables: Tables, before: date | None = None) -> list[date]:
        """Merge pending log batches into the table in order and return their dates.

        If the logs are still being written, pass today as ``before`` to skip the incomplete week.
        """
        tables.require(*LOGS)
        pending = materialize(
            self._unmerged_counts(tables, before), partition_by="last_batch"
        )
        days_by_batch = dict(
            pending.groupBy("last_batch").agg(collect_set("date")).collect()
        )
        # Retry an interrupted batch first, while the journal still holds its pre-merge snapshot.
        interrupted = self.table.journal.latest_batch()
        batches = sorted(
            days_by_batch, key=lambda batch: (str(batch) != interrupted, batch)
        )
        for batch in batches:
            counts = pending.filter(col("last_batch") == day_literal(batch))
            self._merge(batch, counts, days_by_batch[batch])
        return batches

    def _unmerged_counts(self, tables: Tables, before: date | None) -> DataFrame:
        batch = week_start(col("logged_at").cast("date"))
        is_pending = not_logged_in(self.merged_batches())
        if before:
            is_pending &= col("logged_at") < week_start(day_literal(before)).cast(
                TIMESTAMP_NTZ
            )
        events = filter_rankable(
            union_logs(tables.views, tables.ads).filter(is_pending)
        )
        return events.groupBy(*DAILY_PRODUCT_KEY, batch.alias("last_batch")).agg(
            *traffic_counts()
        )

    def _merge(self, batch: date, counts: DataFrame, days: list[date]) -> None:
        totals = (
            self.table.read_before(batch, days)
            .unionByName(counts)
            .groupBy(*DAILY_PRODUCT_KEY)
            .agg(
                *sum_columns("views", "impressions", "clicks"),
                F.max("last_batch").alias("last_batch"),
            )
        )
        self.table.replace_days(totals, days)
        files.write_marker(self.spark, f"{self._merged_folder}/{batch}")
        logger.info("merged the week of %s into %d days", batch, len(days))
