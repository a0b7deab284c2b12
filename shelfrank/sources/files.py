"""Directory listing and marker file helpers for any Hadoop-compatible file system."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = resolve_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a single file."""
    fs, path = resolve_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def list_child_names(
    spark: SparkSession, directory: str, prefix: str = ""
) -> list[str]:
    """List the names in ``directory`` that start with ``prefix``, sorted and without the prefix."""
    fs, path = resolve_path(spark, directory)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(
        name.removeprefix(prefix) for name in names if name.startswith(prefix)
    )


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the paths that match a glob pattern."""
    fs, path = resolve_path(spark, pattern)
    return (status.getPath().toString() for status in fs.globStatus(path) or ())


def data_files(spark: SparkSession, location: str) -> dict[str, str]:
    """Map each of a table's data files to a version based on its size and modification time."""
    fs, path = resolve_path(spark, location)
    versions = {}
    for status in fs.listStatus(path):
        child_path = status.getPath().toString()
        if child_path.rpartition("/")[2].startswith(("_", ".")):
            continue
        if status.isDirectory():
            versions |= data_files(spark, child_path)
        else:
            versions[child_path] = (
                f"{status.getLen()} bytes at {status.getModificationTime()}"
            )
    return versions


def write_marker(spark: SparkSession, location: str, text: str = "") -> None:
    """Create or overwrite a marker file, creating parent directories as needed."""
    fs, path = resolve_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a marker file, or None if it does not exist."""
    fs, path = resolve_path(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
