"""Snapshots of batch inputs, so that a failed batch can be retried safely."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources import files


@dataclass(frozen=True)
class Journal:
    """Stores the latest batch's snapshot at ``path`` until the next batch replaces it."""

    spark: SparkSession
    path: str

    def keep(
        self, batch_id: object, df: DataFrame, known_empty: bool = False
    ) -> DataFrame:
        """Snapshot ``df`` on a batch's first attempt and return that snapshot on every attempt.

        Set ``known_empty`` to skip the write job when ``df`` is known to have no rows.
        """
        data_marker = f"{batch_id} with rows"
        empty_marker = f"{batch_id} without rows"
        marker = files.read_marker(self.spark, self._note_path)
        if marker not in (data_marker, empty_marker):
            if not known_empty:
                df.write.mode("overwrite").parquet(self._rows_path)
            marker = empty_marker if known_empty else data_marker
            files.write_marker(self.spark, self._note_path, marker)
        if marker == empty_marker:
            return df.limit(0)
        return self.spark.read.schema(df.schema).parquet(self._rows_path)

    def latest_batch(self) -> str | None:
        """Return the ID of the last journaled batch, whether or not it completed."""
        marker = files.read_marker(self.spark, self._note_path)
        return marker.split()[0] if marker else None

    @property
    def _note_path(self) -> str:
        return f"{self.path}/batch.txt"

    @property
    def _rows_path(self) -> str:
        return f"{self.path}/rows"
