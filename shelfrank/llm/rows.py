"""Helpers for passing input columns through an operator and for sampling rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod, transform, xxhash64

HASH_BUCKETS = 1 << 40
OVERSAMPLING = 1.2


def pack_columns(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct and add ``temp_cols``, avoiding name clashes."""
    aliased = [column.alias(name) for name, column in temp_cols.items()]
    return df.select(F.struct("*").alias("row"), *aliased)


def unpack_columns(packed: DataFrame, **results: Column) -> DataFrame:
    """Undo :func:`pack_columns`, adding ``results`` and replacing columns of the same name."""
    columns = {name: col("row")[name] for name in packed.schema["row"].dataType.names}
    retained = {
        n: c for n, c in columns.items() if n in results or n.lower() not in results
    }
    return packed.select(
        *(column.alias(name) for name, column in (retained | results).items())
    )


def with_fields(df: DataFrame, struct: Column, *names: str) -> DataFrame:
    """Add the named fields of ``struct`` as columns, evaluating it only once."""
    temp_col = names[0]
    return df.withColumn(temp_col, struct).withColumns(
        {n: col(temp_col)[n] for n in names}
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def in_sample(row_hash: Column, fraction: Column | float) -> Column:
    """Check whether ``row_hash`` falls into a sample of the given ``fraction``."""
    return pmod(row_hash, lit(HASH_BUCKETS)) < fraction * HASH_BUCKETS


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, ordered by content hash.

    Rows are filtered within their partitions, so little more than the sample reaches the sort.
    """
    row_hash = xxhash64(*df.columns)
    fraction = OVERSAMPLING * max_rows / max(df.count(), 1)
    return df.filter(in_sample(row_hash, fraction)).orderBy(row_hash).limit(max_rows)
