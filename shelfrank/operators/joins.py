"""Skew-aware joins that spread hot keys across tasks."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, count_if, greatest, lit, xxhash64

from shelfrank.functions.columns import quoted
from shelfrank.operators import skew
from shelfrank.operators.skew import (
    ROWS_PER_TASK,
    explode_salts,
    assign_salt,
    with_salt_counts,
)
from shelfrank.plans.sizing import is_small


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a smaller table; ``how`` is inner or one of the left joins.

    Spark broadcasts a small lookup table automatically. Otherwise, hot keys are detected by counting
    the rows of ``df`` per key, or from the ``count`` column of ``sizes`` if given. Keys too large for
    one task are salted, and only their lookup rows are replicated, once per salt value.
    """
    hot_keys = (
        None
        if is_small(lookup_df)
        else skew.find_oversized_groups(df, keys, rows_per_task, sizes)
    )
    if hot_keys is None:
        return _restore_column_order(df.join(lookup_df, list(keys), how), df)
    num_salts = col("_parts")
    salted_df = with_salt_counts(df, keys, hot_keys).withColumn(
        "_parts", assign_salt(df, num_salts)
    )
    replicated_df = with_salt_counts(
        lookup_df, _cast_keys_like(df, keys), hot_keys
    ).withColumn("_parts", explode_salts(num_salts))
    return _restore_column_order(
        salted_df.join(replicated_df, [*keys, "_parts"], how).drop("_parts"), df
    )


def fan_out_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Perform a many-to-many inner join in which either side may be skewed.

    A row fans out within the task that holds it, so even a broadcast join first repartitions ``df``
    to spread each key across the cluster. In a shuffle join, keys whose output is too large for one
    task are salted on both sides, and each pair of salt values is joined separately.
    """
    if is_small(lookup_df):
        repartitioned_df = df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns
        )
        return _restore_column_order(repartitioned_df.join(lookup_df, list(keys)), df)
    typed_keys = _cast_keys_like(df, keys)
    salt_cols = ["_row_parts", "_lookup_parts"]
    hot_keys = _find_high_fan_out_keys(df, lookup_df, typed_keys, rows_per_task)
    if hot_keys is None:
        return _restore_column_order(df.join(lookup_df, list(keys)), df)
    left, right = (
        with_salt_counts(side, typed_keys, hot_keys)
        .withColumn(salt_col, assign_salt(side, col(salt_col)))
        .withColumn(other_salt_col, explode_salts(col(other_salt_col)))
        for side, (salt_col, other_salt_col) in (
            (df, salt_cols),
            (lookup_df, salt_cols[::-1]),
        )
    )
    return _restore_column_order(
        left.join(right, [*keys, *salt_cols]).drop(*salt_cols), df
    )


def _find_high_fan_out_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[Column], rows_per_task: int
) -> DataFrame | None:
    def compute_salt_count(count_col: str, other_count_col: str) -> Column:
        rows_per_salt = greatest(
            lit(math.sqrt(rows_per_task)), rows_per_task / col(other_count_col)
        )
        return ceil(col(count_col) / rows_per_salt)

    key_hash = xxhash64(*keys).alias("_hash")
    return skew.materialize_groups(
        df.select(key_hash, lit(True).alias("is_row"))
        .union(lookup_df.select(key_hash, lit(False)))
        .groupBy("_hash")
        .agg(
            count_if("is_row").alias("rows"), count_if(~col("is_row")).alias("lookups")
        )
        .filter(col("rows").cast("double") * col("lookups") > rows_per_task)
        .select(
            "_hash",
            compute_salt_count("rows", "lookups").alias("_row_parts"),
            compute_salt_count("lookups", "rows").alias("_lookup_parts"),
        )
    )


def _cast_keys_like(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Cast the join keys to their types in ``df`` so that both sides hash identically."""
    return [col(key).try_cast(df.schema[key].dataType.simpleString()) for key in keys]


def _restore_column_order(joined_df: DataFrame, source_df: DataFrame) -> DataFrame:
    added_cols = [name for name in joined_df.columns if name not in source_df.columns]
    return joined_df.select(*map(quoted, [*source_df.columns, *added_cols]))
