"""Delete removed advertisers' data from the stored logs and history tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit, octet_length
from pyspark.sql.types import StructType

from shelfrank.functions.columns import sum_columns
from shelfrank.jobs.log_store import undated_path, with_batch_field
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.unions import union_by_name
from shelfrank.plans.branches import run_for_each
from shelfrank.plans.scratch import materialize
from shelfrank.rankings.events import active_ids
from shelfrank.schemas import LOGS, MODELS, SCHEMAS, dated_schema
from shelfrank.session import overriding
from shelfrank.sources import files
from shelfrank.sources.day_table import require_partitioned
from shelfrank.sources.journal import Journal
from shelfrank.sources.tables import empty_dataframe, table_path

# Broadcast the ids only if their hash table fits within this size.
MOST_BROADCAST_BYTES = 32 << 20
BYTES_PER_ENTRY = 64

# Let a task write up to this many partitions without a sort, which could spill to disk.
REWRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "40"}


def find_removed_advertisers(old_list: DataFrame, new_list: DataFrame) -> DataFrame:
    """Return ids found only in the old list, or none if the new list is empty (a failed upload)."""
    current_ids = materialize(active_ids(new_list))
    removed_ids = active_ids(old_list).join(current_ids, "advertiser_id", "left_anti")
    return current_ids if current_ids.isEmpty() else materialize(removed_ids)


def erase_advertisers(removed_ids: DataFrame, folder: str) -> DataFrame:
    """Delete all rows for ``removed_ids`` from the partitioned logs and histories in ``folder``.

    Only affected partitions are rewritten, including those with undated rows. Deletions are
    journaled per advertiser under ``folder/erasures``, and any interrupted run is completed first.
    Returns, per ``table_name`` and ``date``, the number of rows ``deleted`` by this run, the number
    of rows ``kept`` and the number of remaining ``advertisers``.
    """
    spark = removed_ids.sparkSession
    tables = _get_stored_tables(spark, folder)
    with overriding(spark, REWRITE_SETTINGS):
        counts_by_table = run_for_each(
            spark, tables, lambda name: tables[name].erase(removed_ids)
        )
    return (
        union_by_name(counts_by_table.values())
        .groupBy("table_name", "date")
        .agg(*sum_columns("deleted", "kept"), count("kept_id").alias("advertisers"))
    )


@dataclass(frozen=True)
class _StoredTable:
    spark: SparkSession
    name: str
    path: str
    schema: StructType
    partitions: tuple[str, ...]
    records: str

    def erase(self, removed_ids: DataFrame) -> DataFrame:
        """Erase the ids and return ``deleted`` and ``kept`` counts per partition and advertiser."""
        require_partitioned(self.spark, self.path)
        completed_runs = len(
            files.list_child_names(self.spark, f"{self.records}/_finished")
        )
        was_interrupted = self._record(completed_runs).latest_batch() is not None
        run_ids = range(completed_runs, completed_runs + 1 + was_interrupted)
        deleted_counts = [self._run(run_id, removed_ids) for run_id in run_ids]
        retained_counts = self._tally(self._read(), "kept").withColumnRenamed(
            "advertiser_id", "kept_id"
        )
        return union_by_name([*deleted_counts, retained_counts]).withColumn(
            "table_name", lit(self.name)
        )

    def _run(self, run_id: int, removed_ids: DataFrame) -> DataFrame:
        """Run one erasure, journaling deletions and retained rows first so it is safe to retry."""
        deleted_counts = self._record(run_id).keep(run_id, self._doomed(removed_ids))
        affected_partitions = deleted_counts.select(*self.partitions).distinct()
        if partition_values := affected_partitions.collect():
            rows = self._read().join(
                broadcast(affected_partitions), list(self.partitions)
            )
            retained_rows = self._without(rows, active_ids(deleted_counts))
            staged_rows = Journal(self.spark, f"{self.records}/_kept").keep(
                run_id, retained_rows
            )
            self._rewrite(staged_rows, partition_values)
        files.write_marker(self.spark, f"{self.records}/_finished/{run_id}")
        return deleted_counts

    def _doomed(self, removed_ids: DataFrame) -> DataFrame:
        if _can_broadcast(removed_ids):
            rows = self._read().join(
                broadcast(removed_ids), "advertiser_id", "left_semi"
            )
            return self._tally(rows, "deleted")
        row_counts = self._tally(self._read(), "deleted")
        return lookup_join(row_counts, removed_ids, ["advertiser_id"], "left_semi")

    def _without(self, rows: DataFrame, ids: DataFrame) -> DataFrame:
        """Anti-join ``rows`` with ``ids``, keeping the result clustered by table partition.

        A shuffle is needed only when ``ids`` is too large to broadcast.
        """
        if _can_broadcast(ids):
            return rows.join(broadcast(ids), "advertiser_id", "left_anti").select(
                rows.columns
            )
        retained_rows = lookup_join(rows, ids, ["advertiser_id"], "left_anti")
        rebalanced = retained_rows.hint("rebalance", *self.partitions)
        return rebalanced.sortWithinPartitions(*self.partitions, "advertiser_id")

    def _rewrite(self, rows: DataFrame, partition_values: list[Row]) -> None:
        def truncate_partition(folder: Row) -> None:
            path_segments = (
                f"{name}={value}" for name, value in folder.asDict().items()
            )
            empty_df = empty_dataframe(self.spark, self.schema).drop(*self.partitions)
            empty_df.write.parquet("/".join([self.path, *path_segments]), "overwrite")

        writer = rows.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, "overwrite", list(self.partitions))
        empty_partitions = set(partition_values) - set(
            rows.select(*self.partitions).distinct().collect()
        )
        run_for_each(self.spark, empty_partitions, truncate_partition)

    def _tally(self, rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*self.partitions, "advertiser_id").agg(
            count("*").alias(name)
        )

    def _record(self, run_id: int) -> Journal:
        return Journal(self.spark, f"{self.records}/{run_id}")

    def _read(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)


def _can_broadcast(ids: DataFrame) -> bool:
    """Check whether ``ids`` fits within the broadcast threshold.

    The size is measured because Spark estimates distinct ids to be as large as their source table.
    """
    (size_bytes,) = ids.agg(
        F.sum(octet_length("advertiser_id") + BYTES_PER_ENTRY)
    ).first()
    return (size_bytes or 0) <= MOST_BROADCAST_BYTES


def _get_stored_tables(spark: SparkSession, folder: str) -> dict[str, _StoredTable]:
    layouts = {
        name: (name, table_path(folder, name), SCHEMAS[name], ("date",))
        for name in MODELS
    }
    for log in LOGS:
        dated = with_batch_field(dated_schema(log))
        undated = with_batch_field(SCHEMAS[log])
        layouts[log] = (log, table_path(folder, log), dated, ("date", "batch"))
        layouts[f"{log}_undated"] = (
            log,
            undated_path(folder, log),
            undated,
            ("batch",),
        )
    return {
        name: _StoredTable(spark, *layout, records=f"{folder}/erasures/{name}")
        for name, layout in layouts.items()
    }
