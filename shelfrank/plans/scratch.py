"""Manage intermediate results on shared scratch storage that survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shelfrank.plans.sizing import is_small
from shelfrank.session import overriding
from shelfrank.sources import files

SINGLE_PROCESS_MASTER = re.compile(r"local(\[.*\])?")
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Scratch paths allocated by this process and not yet deleted. Cleanup only deletes these paths.
_allocated_paths: set[str] = set()
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope_paths: ContextVar[list[str]] = ContextVar("scope_paths")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a folder that ends with the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not SINGLE_PROCESS_MASTER.fullmatch(sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _process_folder().name


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Allocate a unique path under the scratch root."""
    path = f"{get_scratch_root(spark)}/shelfrank-{purpose}-{uuid.uuid4().hex}"
    _allocated_paths.add(path)
    _scope_paths.get([]).append(path)
    return path


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path, partitionBy=partition_by)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _table_paths[materialized_df] = path
    return materialized_df


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to make repeated reads cheap, or return it unchanged if it is small."""
    return df if is_small(df) else materialize(df)


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from :func:`materialize`. Ignore other DataFrames."""
    for df in dfs:
        if df in _table_paths:
            _remove(df.sparkSession, [_table_paths.pop(df)])


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """On exit, delete the scratch data written within the scope, such as a step or a batch.

    Materialized DataFrames appended to the yielded list are retained.
    """
    paths: list[str] = []
    retained_dfs: list[DataFrame] = []
    token = _scope_paths.set(paths)
    try:
        yield retained_dfs
    finally:
        _scope_paths.reset(token)
        retained_paths = {_table_paths.get(df) for df in retained_dfs}.intersection(
            paths
        )
        _scope_paths.get([]).extend(retained_paths)
        _remove(spark, set(paths) - retained_paths)


def releasing_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Clean up shuffle files after each query. Intended for blocks that write all their results."""
    return overriding(spark, {SHUFFLE_CLEANUP: "true"})


def discard_scratch(spark: SparkSession) -> None:
    """Delete all scratch data written by this process, invalidating DataFrames that read it."""
    _remove(spark, _allocated_paths)


def _remove(spark: SparkSession, locations: Iterable[str]) -> None:
    for location in _allocated_paths.intersection(locations):
        _allocated_paths.discard(location)
        fs, path = files.resolve_path(spark, location)
        fs.delete(path, True)


@cache
def _process_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="shelfrank-", ignore_cleanup_errors=True)
