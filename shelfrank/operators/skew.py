"""Data skew handling: detect groups too large for one task and process them separately."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from shelfrank.functions.columns import quoted
from shelfrank.plans.scratch import materialize
from shelfrank.plans.sizing import is_small

ROWS_PER_TASK = 250_000
MOST_NAMED_GROUPS = 1_000
GROUP_TABLE_COPIES = 256

Plan = Callable[[DataFrame], DataFrame]


def find_oversized_groups(
    rows: DataFrame,
    keys: Sequence[str],
    rows_per_task: int,
    sizes: DataFrame | None = None,
) -> DataFrame | None:
    """Return the groups above ``rows_per_task`` with their salt counts (``_parts``), or None.

    Small and streaming inputs are skipped. Otherwise, this runs one pre-aggregated count, or reads
    the per-key ``count`` from ``sizes``. Groups are identified by ``_hash``; a collision only causes
    a small group to be salted as well.
    """
    if rows.isStreaming or is_small(rows):
        return None
    key_hash = xxhash64(*keys).alias("_hash")
    sizes = (
        rows.groupBy(key_hash).count()
        if sizes is None
        else sizes.select(key_hash, "count")
    )
    num_salts = ceil(col("count") / rows_per_task).alias("_parts")
    return materialize_groups(
        sizes.filter(col("count") > rows_per_task).select("_hash", num_salts)
    )


def materialize_groups(groups: DataFrame) -> DataFrame | None:
    """Materialize ``groups`` as a local relation, or to storage if large. Return None if empty."""
    collected = groups.limit(MOST_NAMED_GROUPS + 1).toArrow()
    if len(collected) > MOST_NAMED_GROUPS:
        return materialize(groups)
    return groups.sparkSession.createDataFrame(collected) if len(collected) else None


def with_salt_counts(
    rows: DataFrame, keys: Sequence[Column | str], groups: DataFrame
) -> DataFrame:
    """Add each group's salt counts to its rows, defaulting to 1 for keys not in ``groups``."""
    hashed_df = rows.withColumn("_hash", xxhash64(*keys))
    if groups.isLocal() or is_small(groups):
        joined_df = hashed_df.join(broadcast(groups), "_hash", "left")
    else:
        # Salt this join too: every key in the group table is hot, and the table is relatively tiny.
        num_replicas = lit(GROUP_TABLE_COPIES)
        salted_df = hashed_df.withColumn("_copy", assign_salt(rows, num_replicas))
        replicated_df = groups.withColumn("_copy", explode_salts(num_replicas))
        joined_df = salted_df.join(replicated_df, ["_hash", "_copy"], "left")
    salt_counts = [
        coalesce(name, lit(1)).alias(name) for name in groups.columns if name != "_hash"
    ]
    return joined_df.select(*map(quoted, rows.columns), *salt_counts)


def assign_salt(rows: DataFrame, num_salts: Column) -> Column:
    """Return a salt in ``[0, num_salts)`` for each row.

    The salt depends on the row's content and partition ID, never on row order. Task retries
    therefore assign the same salts, and duplicate rows stay as widely distributed as they were in
    the input.
    """
    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return pmod(xxhash64(spark_partition_id(), *map(quoted, hashable_cols)), num_salts)


def explode_salts(num_salts: Column) -> Column:
    """Replicate each row once per salt value."""
    return explode(sequence(lit(0).cast("long"), num_salts - 1))


def split_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    rows_per_task: int,
    sizes: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into groups within ``rows_per_task`` and oversized groups (None if absent)."""
    oversized_groups = find_oversized_groups(rows, keys, rows_per_task, sizes)
    if oversized_groups is None:
        return rows, None
    annotated_df = with_salt_counts(rows, keys, oversized_groups)
    return annotated_df.filter("_parts = 1").drop("_parts"), annotated_df.filter(
        "_parts > 1"
    ).drop("_parts")


def apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    regular_plan: Plan,
    oversized_plan: Plan,
    rows_per_task: int = ROWS_PER_TASK,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Apply ``regular_plan`` to groups within ``rows_per_task`` and ``oversized_plan`` to the rest.

    Both plans must give the same result for any group. ``regular_plan`` may shuffle a whole group
    to one task, as a window does; ``oversized_plan`` must not, and may be more expensive. ``rows``
    is scanned up to three times, so it should be cheap to read. Pass ``sizes``, which may be
    estimates, to skip the count.
    """
    regular_df, oversized_df = split_by_group_size(rows, keys, rows_per_task, sizes)
    return (
        regular_plan(regular_df)
        if oversized_df is None
        else regular_plan(regular_df).unionByName(oversized_plan(oversized_df))
    )


def bin_pack_groups(
    rows: DataFrame, keys: Sequence[str], rows_per_pack: int
) -> DataFrame:
    """Return each group's ``count`` and its bin, identified by ``size_class`` and ``pack``.

    A bin holds either at most ``rows_per_pack`` rows or a single group. Groups in a size class share
    a power-of-two upper bound on row count, so a fixed number of groups per bin enforces the limit.
    """
    group_id = monotonically_increasing_id()
    groups_per_bin = f"greatest(shiftright({rows_per_pack}L, size_class), 1)"
    return materialize(
        rows.groupBy(*keys)
        .count()
        .withColumn("size_class", ceil(log2("count")).cast("int"))
        .sortWithinPartitions("size_class")
        .withColumn("pack", group_id)
        .withColumn("pack", expr(f"pack DIV {groups_per_bin}"))
    )
