"""Readers for the service's input tables, using their declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shelfrank import schemas
from shelfrank.errors import MissingColumnsError
from shelfrank.plans.branches import run_for_each
from shelfrank.sources import files


@dataclass(frozen=True)
class Tables:
    """Parquet tables at ``folder/NAME.parquet``, each a single file or a directory.

    ``locations`` overrides the paths of individual tables.
    """

    spark: SparkSession
    folder: str
    locations: Mapping[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return self.locations.get(name, table_path(self.folder, name)).rstrip("/")

    def has(self, name: str) -> bool:
        """Return whether a table exists."""
        return files.exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a table in batch mode. Logs partitioned by ``date`` support partition pruning."""
        schema = schemas.SCHEMAS[name]
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*schema.names)
        )

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files."""
        return self.spark.read.parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(schemas.SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = self.path(name)
        if files.is_file(self.spark, path):
            # File streams require a directory or glob, so express a single file as a glob.
            parent, separator, file_name = path.rpartition("/")
            path = f"{parent}{separator}{{{file_name}}}"
        return reader.parquet(path)

    def require(self, *names: str) -> None:
        """Raise if a table is missing declared columns, which would otherwise be read as null."""
        for name, stored_df in run_for_each(self.spark, names, self.as_stored).items():
            require_columns(stored_df, schemas.SCHEMAS[name].names, name)

    @property
    def advertisers(self) -> DataFrame:
        """The list of active advertisers."""
        return self.read(schemas.ADVERTISERS)

    @property
    def views(self) -> DataFrame:
        """The raw log of product views."""
        return self.read(schemas.VIEWS_LOG)

    @property
    def ads(self) -> DataFrame:
        """The raw log of ad events."""
        return self.read(schemas.ADS_LOG)

    @property
    def requests(self) -> DataFrame:
        """The request log of the lookup service."""
        return self.read(schemas.REQUESTS)

    @property
    def uploads(self) -> DataFrame:
        """The uploaded CSV files, one row per file."""
        return self.read(schemas.UPLOADS)

    @property
    def rankings(self) -> dict[str, DataFrame]:
        """The published ranking history, keyed by model."""
        return {model: self.read(model) for model in schemas.MODELS}


def table_path(base_dir: str, name: str) -> str:
    """Build a table's path. Jobs write to the same layout, so outputs can serve as inputs."""
    return f"{base_dir}/{name}.parquet"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_cols = [
        lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(1).select(*null_cols).limit(0)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a job-owned table and return a DataFrame backed by the written files."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def require_columns(df: DataFrame, required_cols: list[str], description: str) -> None:
    """Raise :class:`MissingColumnsError` if ``df`` is missing any of ``required_cols``."""
    missing = [name for name in required_cols if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{description} lacks the columns {', '.join(missing)}"
        )
