"""Operators for building and merging time intervals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from shelfrank.functions.columns import sum_columns
from shelfrank.functions.dates import time_bucket


def events_to_intervals(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Pre-aggregate events into intervals with a ``rows`` count, for :func:`merge_intervals`.

    Events in the same time bucket of length ``gap`` would be merged anyway. Aggregating them before
    any shuffle leaves at most one row per key and bucket, regardless of the number of events.
    """
    return (
        events.groupBy(*keys, time_bucket(col(time_col), gap).alias("_slot"))
        .agg(
            F.min(time_col).alias("first_at"),
            F.max(time_col).alias("last_at"),
            count("*").alias("rows"),
        )
        .drop("_slot")
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    gap: timedelta = timedelta(0),
    add_up: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's ``first_at``..``last_at`` intervals that are at most ``gap`` apart.

    The ``add_up`` columns are summed. Merging is associative, so a hot key can be handled by
    merging subsets first, and stored results can be merged incrementally with new input.
    """
    window = Window.partitionBy(*keys).orderBy("first_at")
    prev_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("_starts_run", col("first_at") - lit(gap) > prev_max_end)
        .withColumn("_run", count_if("_starts_run").over(window))
        .groupBy(*keys, "_run")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *sum_columns(*add_up)
        )
        .drop("_run")
    )
