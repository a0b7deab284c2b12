"""Base class that manages output paths, checkpoints and triggers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfrank.plans.scratch import scratch_scope
from shelfrank.sources.day_table import BatchTable, DayTable, MergedTable
from shelfrank.sources.journal import Journal
from shelfrank.sources.tables import Tables, table_path


class StreamJob(ABC):
    """A streaming job that reads ``tables`` and writes its output and checkpoint under ``folder``.

    On restart, Spark replays the uncommitted micro-batch with the same batch ID, so
    :meth:`store` must be idempotent, even after a partially completed attempt.
    """

    def __init__(self, tables: Tables, folder: str) -> None:
        self.tables = tables
        self.spark = tables.spark
        self.folder = folder

    @abstractmethod
    def source(self, files_per_batch: int | None) -> DataFrame:
        """Return the streaming DataFrame to process."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current result."""

    def start(
        self, interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"10 minutes"``, or ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.source(files_per_batch)
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._store_and_tidy)
            .trigger(**trigger)
            .start()
        )

    def drain(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all files that arrived since the last run and return the result."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.read()

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.store(batch_df, batch_id)

    def _day_table(self, name: str, schema: StructType) -> DayTable:
        return DayTable(self.spark, table_path(self.folder, name), schema)

    def _batch_table(self, name: str, schema: StructType) -> BatchTable:
        return BatchTable(self.spark, table_path(self.folder, name), schema)

    def _merged_table(self, name: str, schema: StructType) -> MergedTable:
        return MergedTable(self.spark, table_path(self.folder, name), schema)

    def _journal(self, name: str) -> Journal:
        """Return a journal for rows that a batch derives from a table it later modifies."""
        return Journal(self.spark, f"{self.folder}/{name}.journal")

    def _hold(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for reuse within a batch; the next batch overwrites it."""
        path = f"{self.folder}/work/{name}"
        df.write.mode("overwrite").parquet(path)
        # Read with the job's session, since the micro-batch session may have AQE disabled.
        return self.spark.read.schema(df.schema).parquet(path)
