"""Continuous staging of ad events."""

from pyspark.sql import DataFrame

from shelfrank.jobs.quarantine import quarantine_invalid_dates
from shelfrank.plans.branches import run_concurrently
from shelfrank.rankings.events import filter_active, filter_days
from shelfrank.schemas import ADS_LOG, dated_schema
from shelfrank.sources.tables import Tables
from shelfrank.streaming.job import StreamJob


class ActiveAdsStream(StreamJob):
    """Appends active advertisers' ad events to date partitions and quarantines invalid dates."""

    def __init__(self, tables: Tables, folder: str) -> None:
        super().__init__(tables, folder)
        self.events = self._batch_table(ADS_LOG, dated_schema(ADS_LOG))

    def source(self, files_per_batch: int | None) -> DataFrame:
        return self.tables.stream(ADS_LOG, files_per_batch)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        active_events = filter_active(filter_days(batch_df), self.tables.advertisers)
        run_concurrently(
            self.spark,
            lambda: self.events.add(active_events, batch_id),
            lambda: quarantine_invalid_dates(
                batch_df, self.folder, ADS_LOG, f"batch={batch_id}"
            ),
        )

    def read(self) -> DataFrame:
        return self.events.read()
