"""Lossless CSV reads and writes with headers, and a daily staging area built on them."""

import json
import logging
import uuid
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_json
from pyspark.sql.types import StructType

from shelfrank.functions.columns import quoted
from shelfrank.sources import files

logger = logging.getLogger(__name__)

# Multiline CSV files are not splittable on read, so cap the file size.
ROWS_PER_FILE = 2_000_000

DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` to a directory of CSV files with headers, overwriting by default.

    Nulls are written as empty fields and empty strings as ``""``.
    """
    df.write.mode(mode).options(**DIALECT, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on a header mismatch or malformed record."""
    # By default Spark also reads quoted empty strings as null; a unique nullValue prevents that.
    reader = spark.read.schema(schema).options(**DIALECT, nullValue=uuid.uuid4().hex)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")


def replace_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a CSV snapshot and return a DataFrame backed by the written files."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def staged_path(staging_dir: str, dataset: str, day: date) -> str:
    """Return the staging path for one day of a dataset."""
    return f"{staging_dir}/{dataset}/{day.isoformat()}"


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """Read one day of a staged dataset using its saved schema."""
    schema = json.loads(files.read_marker(spark, f"{path}/_schema"))
    return read_csv(spark, path, StructType.fromJson(schema))


def staged_days(spark: SparkSession, staging_dir: str, dataset: str) -> list[date]:
    """List the days for which a dataset is fully staged."""
    days = map(
        date.fromisoformat, files.list_child_names(spark, f"{staging_dir}/{dataset}")
    )
    return [
        day
        for day in days
        if files.exists(spark, f"{staged_path(staging_dir, dataset, day)}/_run")
    ]


class StagedDay:
    """Staging area for the CSV datasets of one run and day.

    Each completed dataset is marked with the run ID. A resumed run adopts the ID of the day's
    latest run, so it reuses that run's completed datasets but none from earlier runs.
    """

    def __init__(
        self, spark: SparkSession, folder: str, day: date, resume: bool = False
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.day = day
        latest_run_path = f"{folder}/_runs/{day.isoformat()}"
        self.run_id = files.read_marker(spark, latest_run_path) if resume else None
        if not self.run_id:
            self.run_id = uuid.uuid4().hex
            files.write_marker(spark, latest_run_path, self.run_id)

    def has(self, dataset: str) -> bool:
        """Return whether this run has finished staging ``dataset``."""
        return (
            files.read_marker(self.spark, f"{self._path(dataset)}/_run") == self.run_id
        )

    def stage(self, dataset: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Stage the result of ``build_df()`` unless this run already has, then read it back."""
        path = self._path(dataset)
        if not self.has(dataset):
            df = _encode_complex_columns(build_df())
            write_csv(df, path)
            files.write_marker(self.spark, f"{path}/_schema", df.schema.json())
            files.write_marker(self.spark, f"{path}/_run", self.run_id)
            logger.info("staged %s", path)
        return read_staged(self.spark, path)

    def _path(self, dataset: str) -> str:
        return staged_path(self.folder, dataset, self.day)


def _encode_complex_columns(df: DataFrame) -> DataFrame:
    """Encode nested columns as JSON and binary columns as hex, since CSV supports neither."""
    encoders = {"array": to_json, "map": to_json, "struct": to_json, "binary": F.hex}
    dtypes = {field.name: field.dataType.typeName() for field in df.schema}
    encoded = {
        name: encoders[dtype](quoted(name))
        for name, dtype in dtypes.items()
        if dtype in encoders
    }
    return df.withColumns(encoded) if encoded else df
