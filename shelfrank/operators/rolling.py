"""Rolling aggregations over a trailing window of days. Inputs must have a ``date`` column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
)

from shelfrank.functions.dates import DayRange, day_literal

DATES_PER_BLOCK = 28


def explode_rolling_windows(
    daily_df: DataFrame, dates: DayRange, window_days: int
) -> DataFrame:
    """Replicate each daily row for every date in ``dates`` whose trailing window includes it."""
    window_ends = sequence(col("date"), date_add("date", window_days - 1))
    return daily_df.withColumn("date", explode(window_ends)).filter(
        dates.covers(col("date"))
    )


def rolling_counts(
    df: DataFrame, keys: Sequence[str], dates: DayRange, window_days: int
) -> DataFrame:
    """Return the trailing-window row ``count`` per key and ``date``, omitting zero counts.

    Each row updates the counters for a whole block of dates instead of being replicated per window,
    so the shuffle carries one row per key and block rather than one per date.
    """
    block_size = min(len(dates), DATES_PER_BLOCK)
    day_offset = datediff("date", day_literal(dates.first))
    first_block = floor(greatest(day_offset, lit(0)) / block_size)
    last_block = floor(
        least(day_offset + window_days - 1, lit(len(dates) - 1)) / block_size
    )
    block_start = (col("_block") * block_size).cast("int")
    count_exprs = [
        expr(f"count_if(_day BETWEEN {end - window_days + 1} AND {end})")
        for end in range(block_size)
    ]
    window_end = date_add(day_literal(dates.first), block_start + col("_end"))
    return (
        df.filter(dates.with_lead_in(window_days - 1).covers(col("date")))
        .withColumn("_block", explode(sequence(first_block, last_block)))
        .withColumn("_day", day_offset - block_start)
        .groupBy(*keys, "_block")
        .agg(array(*count_exprs).alias("_counts"))
        .select(*keys, "_block", posexplode("_counts").alias("_end", "count"))
        .select(window_end.alias("date"), *keys, "count")
        .filter((col("count") > 0) & dates.covers(col("date")))
    )
