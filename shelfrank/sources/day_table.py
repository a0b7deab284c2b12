"""Date-partitioned Parquet tables with partition-level reads and overwrites."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shelfrank.errors import InputError
from shelfrank.plans.branches import run_for_each
from shelfrank.sources import files
from shelfrank.sources.journal import Journal
from shelfrank.sources.tables import empty_dataframe

DAY_FOLDER = "date="
DATA_FILES = "[^_.]*"


def collect_distinct_days(df: DataFrame, column: str = "date") -> list[date]:
    """Return a column's distinct non-null dates, sorted. Low cardinality makes collecting safe."""
    return sorted(day for (day,) in df.select(column).dropna().distinct().collect())


def require_partitioned(spark: SparkSession, path: str) -> None:
    """Raise if the table at ``path`` is unpartitioned, which prevents overwriting a single day."""
    if files.is_file(spark, path) or any(files.glob_paths(spark, f"{path}/*.parquet")):
        raise InputError(f"{path} holds a table that is not stored by day")


@dataclass(frozen=True)
class DayTable:
    """A table with one ``date=`` partition per day. ``schema`` includes the ``date`` column.

    Files are sorted by the ``sorted_by`` columns so that filters on them can skip most pages.
    """

    spark: SparkSession
    path: str
    schema: StructType
    sorted_by: tuple[str, ...] = ()

    def days(self) -> list[date]:
        """List the dates of all partitions, including empty ones."""
        names = files.list_child_names(self.spark, self.path, DAY_FOLDER)
        return [date.fromisoformat(name) for name in names]

    def days_since(self, start_date: date) -> list[date]:
        """List the partition dates on or after ``start_date``."""
        return [day for day in self.days() if day >= start_date]

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. A missing table is read as empty."""
        if days is None:
            paths = [self.path] if files.exists(self.spark, self.path) else []
        else:
            paths = [self._folder(day) for day in self._stored_among(days)]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def replace_days(self, df: DataFrame, days: Iterable[date]) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others listed in ``days``.

        New files become visible only after the whole write succeeds. Dynamic overwrite skips
        partitions with no new rows, which are detected by checking if an old file still exists.
        """
        old_files = {
            day: next(
                files.glob_paths(self.spark, f"{self._folder(day)}/{DATA_FILES}"), None
            )
            for day in self._stored_among(days)
        }
        self._overwrite_folders(df.select(*self.schema.names), "date")
        self.clear(
            day
            for day, path in old_files.items()
            if path and files.exists(self.spark, path)
        )

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.replace_days(df, self.days())

    def clear(self, days: Iterable[date]) -> None:
        """Truncate the partitions for the given days."""

        def truncate_partition(day: date) -> None:
            empty_df = empty_dataframe(self.spark, self.schema).drop("date")
            empty_df.write.mode("overwrite").parquet(self._folder(day))

        run_for_each(self.spark, self._stored_among(days), truncate_partition)

    def _overwrite_folders(self, df: DataFrame, *partition_cols: str) -> None:
        require_partitioned(self.spark, self.path)
        # Rebalance so that small partitions get one file and large ones are split across tasks.
        output_df = df.hint("rebalance", "date")
        if self.sorted_by:
            output_df = output_df.sortWithinPartitions(*partition_cols, *self.sorted_by)
        writer = output_df.write.partitionBy(*partition_cols).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def _stored_among(self, days: Iterable[date]) -> list[date]:
        requested_days = set(days)
        return (
            [day for day in self.days() if day in requested_days]
            if requested_days
            else []
        )

    def _folder(self, day: date) -> str:
        return f"{self.path}/{DAY_FOLDER}{day.isoformat()}"


@dataclass(frozen=True)
class BatchTable(DayTable):
    """An append-only table partitioned by date and then by batch ID."""

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch. Reusing a batch ID overwrites its partitions."""
        batch_df = df.select(*self.schema.names, lit(batch_id).alias("batch"))
        self._overwrite_folders(batch_df, "date", "batch")

    def days_of(self, batch_id: int) -> list[date]:
        """List the partition dates that the given batch wrote to."""
        paths = files.glob_paths(
            self.spark, f"{self.path}/{DAY_FOLDER}*/batch={batch_id}"
        )
        names = (path.split("/")[-2].removeprefix(DAY_FOLDER) for path in paths)
        return sorted(map(date.fromisoformat, names))

    def read_batches(self, batch_ids: range, days: Iterable[date]) -> DataFrame:
        """Read the rows that a contiguous range of batches wrote to ``days``."""
        table = DayTable(
            self.spark, self.path, StructType([*self.schema]).add("batch", "long")
        )
        in_batch_range = col("batch").between(batch_ids.start, batch_ids.stop - 1)
        return (
            table.read(days if batch_ids else ()).filter(in_batch_range).drop("batch")
        )


@dataclass(frozen=True)
class MergedTable(DayTable):
    """A date-partitioned table updated by merging each batch with its existing rows.

    A plain retry is unsafe because a failure may leave the table partially overwritten. Each
    batch therefore reads the partitions it will overwrite from a journal snapshot.
    """

    @property
    def journal(self) -> Journal:
        """The journal holding the previous contents of the latest batch's target partitions."""
        return Journal(self.spark, f"{self.path}.journal")

    def read_before(self, batch_id: object, days: Iterable[date]) -> DataFrame:
        """Read the given partitions as they were before the batch's first attempt."""
        existing_days = self._stored_among(days)
        return self.journal.keep(
            batch_id, self.read(existing_days), known_empty=not existing_days
        )
