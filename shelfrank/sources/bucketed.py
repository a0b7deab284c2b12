"""An appendable bucketed table that Spark can join on its keys without shuffling it."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfrank.sources import files
from shelfrank.sources.tables import empty_dataframe

GENERATIONS = ("even", "odd")
MOST_APPENDS = 8


@dataclass(frozen=True)
class BucketedSet:
    """A table bucketed by ``keys``. Readers must tolerate duplicate rows across appends.

    Every few appends, the table is deduplicated and compacted into a sibling directory with one
    bucket per core. A marker file then switches to the new generation, so an interruption at any
    point leaves a complete table. The table is registered in the catalog only while a statement
    is being planned.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if nothing has been written yet."""
        generation, num_buckets, _ = self._state()
        if not num_buckets:
            return empty_dataframe(self.spark, self.schema)
        with self._in_catalog(generation, num_buckets) as table_name:
            return self.spark.table(table_name)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``, compacting the table once the append limit is reached."""
        generation, num_buckets, appends = self._state()
        if appends >= MOST_APPENDS or not num_buckets:
            self.replace(self.read().union(rows.select(self.schema.names)))
        else:
            self._write(rows, generation, num_buckets, appends + 1)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with the deduplicated ``rows``."""
        generation = GENERATIONS[self._state()[0] == GENERATIONS[0]]
        self._write(
            rows, generation, self.spark.sparkContext.defaultParallelism, appends=0
        )

    def _write(
        self, rows: DataFrame, generation: str, num_buckets: int, appends: int
    ) -> None:
        deduped = (
            rows.select(self.schema.names)
            .distinct()
            .repartition(num_buckets, *self.keys)
        )
        with self._in_catalog(generation, num_buckets) as table_name:
            deduped.write.insertInto(table_name, overwrite=not appends)
        files.write_marker(
            self.spark, f"{self.path}/_state", f"{generation} {num_buckets} {appends}"
        )

    def _state(self) -> tuple[str, int, int]:
        state = files.read_marker(self.spark, f"{self.path}/_state") or "none 0 0"
        generation, num_buckets, appends = state.split()
        return generation, int(num_buckets), int(appends)

    @contextmanager
    def _in_catalog(self, generation: str, num_buckets: int) -> Iterator[str]:
        table_name = f"shelfrank_{uuid.uuid4().hex}"
        keys = ", ".join(self.keys)
        fs, table_path = files.resolve_path(self.spark, f"{self.path}/{generation}")
        fs.mkdirs(table_path)
        self.spark.sql(
            f"CREATE TABLE {table_name} ({self.schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {num_buckets} BUCKETS "
            f"LOCATION {fs.makeQualified(table_path).toString()!r}"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
