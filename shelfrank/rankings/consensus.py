"""Aggregate an advertiser's daily ranked lists into one consensus weight per product.

The weight is the stationary probability of a random walk over the advertiser's products (after Dwork
et al., "Rank aggregation methods for the Web", 2001). With probability ``TELEPORT_PROBABILITY``, the
walk moves to a uniformly random product. Otherwise it moves to a product that outranked the current
one, in proportion to the number of lists in which it did. A product with no losses has a self-loop.

Weights are computed by power iteration from a uniform distribution. Product pairs are never
materialized: a product's inflow from one list is the sum of the weight per pairwise loss of that
list's lower-scored products, which is a prefix sum over the list.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from shelfrank.errors import ConvergenceError
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.skew import ROWS_PER_TASK, apply_by_group_size, bin_pack_groups
from shelfrank.plans.scratch import (
    materialize,
    release,
    materialize_if_large,
    scratch_scope,
)
from shelfrank.plans.shipping import runs_on_executors
from shelfrank.rankings.lists import deduplicate_products
from shelfrank.schemas import MODEL_LIST_KEY, PRODUCT_KEY

TELEPORT_PROBABILITY = 0.15
TOLERANCE = 1e-11
EXTRAPOLATION_STEPS = 6
# A task needs about 1 GB of memory to solve this many list entries.
ENTRIES_PER_TASK = 5_000_000
WEIGHTS_SCHEMA = "advertiser_id string, product_id string, lists bigint, weight double"

# Prefix sums use fixed-point arithmetic in this unit. With doubles, the tiny contributions in a
# large catalog would be lost to rounding when added to the total of the preceding lists.
FIXED_POINT_UNIT = 2.0**-62


def consensus_weights(
    history: DataFrame,
    tolerance: float = TOLERANCE,
    rows_per_task: int = ENTRIES_PER_TASK,
) -> DataFrame:
    """Return each ranked product's number of ``lists`` and its consensus ``weight``.

    Each advertiser's weights sum to 1, with an L1 error of at most about ``tolerance``. Advertisers
    with up to ``rows_per_task`` list entries are solved within a task: small ones are bin-packed and
    large ones solved individually. The rest use a distributed version of the same iteration, which
    raises :class:`ConvergenceError` if the weights do not converge.
    """
    entries = deduplicate_products(history.filter(col("score").isNotNull())).drop(
        "copies"
    )
    return apply_by_group_size(
        materialize_if_large(entries),
        ["advertiser_id"],
        lambda regular_df: _solve_in_tasks(
            regular_df, tolerance, min(rows_per_task, ROWS_PER_TASK)
        ),
        lambda oversized_df: _solve_distributed(oversized_df, tolerance),
        rows_per_task,
    )


def _max_iterations(tolerance: float) -> int:
    """Return the iteration limit, given a contraction factor of ``1 - TELEPORT_PROBABILITY``."""
    return math.ceil(math.log(tolerance / 2, 1 - TELEPORT_PROBABILITY))


def _convergence_threshold(tolerance: float) -> float:
    """Return the per-iteration change at which the remaining error is at most ``tolerance``."""
    return tolerance * TELEPORT_PROBABILITY / (1 - TELEPORT_PROBABILITY)


def _solve_in_tasks(
    entries: DataFrame, tolerance: float, rows_per_bin: int
) -> DataFrame:
    bins = bin_pack_groups(entries, ["advertiser_id"], rows_per_bin)
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        lookup_join(entries, bins.drop("count"), ["advertiser_id"], sizes=bins)
        .repartition(num_partitions, "size_class", "pack")
        .groupBy("size_class", "pack")
        .applyInArrow(lambda table: _solve_bin(table, tolerance), WEIGHTS_SCHEMA)
    )


@runs_on_executors
def _solve_bin(entries: pa.Table, tolerance: float) -> pa.Table:
    product_idx = _factorize(entries, *PRODUCT_KEY)
    first_entry_idx = np.unique(product_idx, return_index=True)[1]
    products = entries.select(list(PRODUCT_KEY)).take(first_entry_idx)
    advertiser_idx = _factorize(products, "advertiser_id")

    # Build a composite sort key that orders entries by list, then by ascending score.
    list_offset = _factorize(entries, *MODEL_LIST_KEY) * len(entries)
    sort_key = (
        list_offset + np.unique(entries["score"].to_numpy(), return_inverse=True)[1]
    )
    order = np.argsort(sort_key)
    sort_key = sort_key[order]
    list_offset = list_offset[order]
    product_idx = product_idx[order]
    list_start, tie_start = np.searchsorted(sort_key, [list_offset, sort_key])
    tie_end, list_end = np.searchsorted(
        sort_key, [sort_key + 1, list_offset + len(entries)]
    )
    loss_counts = np.bincount(product_idx, list_end - tie_end)

    uniform_weights = 1 / np.bincount(advertiser_idx)[advertiser_idx]
    units_per_loss = (loss_counts > 0) / np.maximum(loss_counts, 1) / FIXED_POINT_UNIT
    prefix_sums = np.zeros(len(entries) + 1, dtype=np.uint64)
    weights = uniform_weights
    for _ in range(_max_iterations(tolerance)):
        # The uint64 prefix sum may wrap around, but differences within a list remain exact.
        np.cumsum(
            np.rint(weights * units_per_loss).astype(np.uint64)[product_idx],
            out=prefix_sums[1:],
        )
        inflow = np.bincount(
            product_idx,
            (prefix_sums[tie_start] - prefix_sums[list_start]) * FIXED_POINT_UNIT,
        )
        previous_weights = weights
        weights = TELEPORT_PROBABILITY * uniform_weights + (
            1 - TELEPORT_PROBABILITY
        ) * (inflow + weights * (loss_counts == 0))
        if np.bincount(
            advertiser_idx, np.abs(weights - previous_weights)
        ).max() <= _convergence_threshold(tolerance):
            break
    return products.append_column("lists", [np.bincount(product_idx)]).append_column(
        "weight", [weights]
    )


def _factorize(table: pa.Table, *columns: str) -> np.ndarray:
    """Encode each distinct combination of ``columns`` as a 0-based integer ID."""
    group_ids = np.zeros(len(table), dtype=np.int64)
    for name in columns:
        codes = table[name].combine_chunks().dictionary_encode().indices.to_numpy()
        group_ids = np.unique(group_ids * len(table) + codes, return_inverse=True)[1]
    return group_ids


def _solve_distributed(entries: DataFrame, tolerance: float) -> DataFrame:
    """Run distributed power iteration over one row per product.

    Each row's ``places`` array holds the product's list entries, at most one per model and day.
    """
    list_entries = collect_list(struct("model", "date", "score")).alias("places")
    products = materialize(entries.groupBy(*PRODUCT_KEY).agg(list_entries))
    uniform_weights = products.groupBy("advertiser_id").agg(
        (1 / count("*")).alias("even")
    )
    products = _add_preceding_total(products, lit(1.0), desc("score"), "defeats")
    products = lookup_join(products, materialize(uniform_weights), ["advertiser_id"])
    products = checkpoint_df = materialize(products.withColumn("weight", col("even")))

    self_loop_weight = when(col("defeats") == 0, col("weight")).otherwise(0.0)
    next_weight = TELEPORT_PROBABILITY * col("even") + (1 - TELEPORT_PROBABILITY) * (
        col("inflow") + self_loop_weight
    )
    update_exprs = {"change": F.abs(next_weight - col("weight")), "weight": next_weight}
    weight_per_loss = try_divide("weight", "defeats")
    # Extrapolation can undo some progress, but the worst case needs under 3x the iterations.
    for iteration in range(1, 3 * _max_iterations(tolerance)):
        with scratch_scope(entries.sparkSession) as retained_dfs:
            inflow_df = _add_preceding_total(
                products, weight_per_loss, asc("score"), "inflow"
            )
            previous_df, checkpoint_df = checkpoint_df, materialize(
                inflow_df.withColumns(update_exprs).drop("inflow")
            )
            retained_dfs.append(checkpoint_df)
        release(previous_df)
        residuals = checkpoint_df.groupBy("advertiser_id").agg(
            F.sum("change").alias("change")
        )
        if residuals.filter(
            col("change") > _convergence_threshold(tolerance)
        ).isEmpty():
            list_count = size("places").cast("long").alias("lists")
            return checkpoint_df.select(*PRODUCT_KEY, list_count, "weight")
        products = _extrapolate_weights(checkpoint_df, iteration)
    raise ConvergenceError(
        f"the consensus weights did not settle to within {tolerance}"
    )


def _extrapolate_weights(products: DataFrame, iteration: int) -> DataFrame:
    """Periodically remove the slowest error components, which decay only through teleportation.

    This is power extrapolation (Haveliwala et al., 2003). It roughly halves the number of iterations
    needed for a large catalog.
    """
    if iteration % EXTRAPOLATION_STEPS:
        return products
    if iteration % (2 * EXTRAPOLATION_STEPS):
        return products.withColumn("earlier", col("weight"))
    decay = (1 - TELEPORT_PROBABILITY) ** EXTRAPOLATION_STEPS
    return products.withColumn(
        "weight", (col("weight") - decay * col("earlier")) / (1 - decay)
    )


def _add_preceding_total(
    products: DataFrame, amount: Column, order_by: Column, output_col: str
) -> DataFrame:
    """For each product, sum ``amount`` over the strictly preceding products in all of its lists."""
    score_keys = [*MODEL_LIST_KEY, "score"]
    entries = products.select(*PRODUCT_KEY, amount.alias("amount"), inline("places"))
    list_window = Window.partitionBy(*MODEL_LIST_KEY).orderBy(order_by)
    preceding_sum = F.sum("amount").over(
        list_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = materialize(
        entries.groupBy(*score_keys)
        .agg(F.sum("amount").alias("amount"))
        .select(*score_keys, coalesce(preceding_sum, lit(0.0)).alias("before"))
    )
    totals = (
        lookup_join(entries.drop("amount"), prefix_sums, score_keys)
        .groupBy(*PRODUCT_KEY)
        .agg(F.sum("before").alias(output_col))
    )
    return products.join(totals, list(PRODUCT_KEY))
