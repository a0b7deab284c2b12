"""Top-k selection and row numbering within groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from shelfrank.operators.skew import ROWS_PER_TASK, apply_by_group_size
from shelfrank.plans.scratch import materialize

Order = Sequence[Column | str]


def top_k(df: DataFrame, keys: Sequence[str], order_by: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``position``.

    Spark limits each group to ``k`` rows in every map task before the shuffle (for ``k`` below
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so no task receives a huge group in full.
    """
    if k < 1:
        raise ValueError(f"a list needs at least one place, not {k}")
    return _number_with_window(df, keys, order_by).filter(col("position") <= k)


def top_k_by_rule(
    df: DataFrame, keys: Sequence[str], rules: Mapping[str, Sequence[Column]], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group and ``rule`` in a single pass over ``df``.

    Each rule lists ascending sort expressions, whose types must match across rules. A row is
    excluded from a rule if that rule's first sort expression is null.
    """
    sort_cols = [f"_order_{index}" for index in range(max(map(len, rules.values())))]
    rule_structs = []
    for rule, sort_exprs in rules.items():
        aliased_exprs = [
            expr.alias(name) for expr, name in zip(sort_exprs, sort_cols, strict=True)
        ]
        rule_structs.append(struct(lit(rule).alias("rule"), *aliased_exprs))
    candidates = df.select("*", inline(array(*rule_structs))).filter(
        col(sort_cols[0]).isNotNull()
    )
    return top_k(candidates, [*keys, "rule"], sort_cols, k).drop(*sort_cols)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add a 1-based bigint ``position`` within each group. Keys must not be null.

    Groups that fit in one task use a window function. Larger groups are range-partitioned and
    sorted across the cluster, with each partition offset by the row count of the preceding ones.
    """
    numbered_df = apply_by_group_size(
        df,
        keys,
        lambda regular_df: _number_with_window(regular_df, keys, order_by),
        lambda oversized_df: _number_with_range_partitions(
            oversized_df, keys, order_by
        ),
        rows_per_task,
    )
    return numbered_df.withColumn("position", col("position").cast("long"))


def _number_with_window(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("position", row_number().over(window))


def _number_with_range_partitions(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    # Generated IDs and sampled range boundaries are nondeterministic, so materialize both before
    # anything depends on them. The IDs allow even identical rows to be split across partitions.
    df_with_ids = materialize(df.withColumn("_id", monotonically_increasing_id()))
    partitioned_df = materialize(
        df_with_ids.repartitionByRange(*keys, *order_by, "_id")
        .sortWithinPartitions(*keys, *order_by, "_id")
        .withColumns(
            {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("_slice")
    offsets = materialize(
        partitioned_df.groupBy(*keys, "_slice")
        .agg(F.max("_id").alias("_last_id"), count("*").alias("_rows"))
        .select(
            *keys,
            "_slice",
            (F.sum("_rows").over(cumulative_window) - col("_last_id")).alias("_shift"),
        )
    )
    position = (col("_id") + col("_shift")).alias("position")
    return partitioned_df.join(offsets, [*keys, "_slice"]).select(*df.columns, position)
