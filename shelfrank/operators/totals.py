"""Add group-level aggregates to each row."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import struct

from shelfrank.operators.joins import lookup_join
from shelfrank.operators.skew import ROWS_PER_TASK, apply_by_group_size
from shelfrank.plans.scratch import materialize


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add a column for each of ``aggregates``, computed over all rows with the same ``keys``.

    Groups that fit in one task use a window function. Larger groups are aggregated and joined back.
    There are few of them, so their aggregates are broadcast and their rows are never shuffled.
    """

    def aggregate_with_window(regular_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys)
        return regular_df.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )

    def aggregate_and_join(oversized_df: DataFrame) -> DataFrame:
        # Wrap the keys in a struct for a null-safe join, matching window partitioning semantics.
        keyed_df = oversized_df.withColumn("_group", struct(*keys))
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        aggregated_df = materialize(keyed_df.groupBy("_group").agg(*agg_exprs))
        return lookup_join(keyed_df, aggregated_df, ["_group"]).drop("_group")

    return apply_by_group_size(
        df, keys, aggregate_with_window, aggregate_and_join, rows_per_task
    )
