"""As-of join: match each row to the latest fact at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    last,
    lit,
    struct,
    when,
)

from shelfrank.operators.joins import lookup_join
from shelfrank.operators.skew import ROWS_PER_TASK, apply_by_group_size
from shelfrank.operators.unions import union_by_name
from shelfrank.plans.scratch import materialize


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    slot: Column | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add ``match`` to each probe: the latest fact with the same keys at or before its timestamp.

    ``match`` is a struct of the fact's ``time_col`` and ``value_col``, or null. Timestamp ties go
    to the highest value, and null join keys never match. To avoid a pairwise join, both sides are
    unioned and sorted by time within each key, and the latest fact is forward-filled.

    Unless every key is known to have few rows, pass ``slot``: an integer time bucket that increases
    with ``time_col``, such as the epoch minute. Keys too large for one task are split by bucket.
    """
    matches = facts.dropna(subset=list(keys)).select(
        *keys, time_col, struct(time_col, value_col).alias("match")
    )
    timelines = union_by_name([probes.withColumn("_probe", lit(True)), matches])

    def match_by_key(df: DataFrame) -> DataFrame:
        return _forward_fill_probes(df, keys, time_col)

    def match_by_bucket(df: DataFrame) -> DataFrame:
        probe_matches = materialize(
            _match_probes_by_bucket(df, keys, time_col, value_col, slot)
        )
        probe_rows = df.filter("_probe").drop("_probe", "match")
        return lookup_join(probe_rows, probe_matches, [*keys, time_col], "left")

    if slot is None:
        return match_by_key(timelines)
    return apply_by_group_size(
        timelines, keys, match_by_key, match_by_bucket, rows_per_task
    )


def _forward_fill_probes(
    timelines: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(time_col, asc_nulls_last("match"))
    latest = last("match", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return timelines.withColumn("match", latest).filter("_probe").drop("_probe")


def _match_probes_by_bucket(
    timelines: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    slot: Column,
) -> DataFrame:
    """Match each probe timestamp within its bucket, or else to the last fact of earlier buckets."""
    max_fact = struct(time_col, F.max(col("match")[value_col]).alias(value_col))
    by_timestamp = materialize(
        timelines.groupBy(*keys, time_col)
        .agg(
            when(count("match") > 0, max_fact).alias("match"),
            F.max("_probe").alias("_probe"),
        )
        .withColumn("_slot", slot)
    )
    bucket_keys = [*keys, "_slot"]
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_matches = (
        by_timestamp.groupBy(*bucket_keys)
        .agg(F.max("match").alias("match"))
        .select(
            *bucket_keys,
            last("match", ignorenulls=True).over(preceding).alias("_inherited")
        )
    )
    return (
        _forward_fill_probes(by_timestamp, bucket_keys, time_col)
        .join(prior_matches, bucket_keys)
        .select(*keys, time_col, coalesce("match", "_inherited").alias("match"))
    )
