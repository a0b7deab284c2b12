"""Mix data sources to target weights, with a cap on the number of epochs per source."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfrank.functions.columns import sum_if
from shelfrank.llm.rows import pack_columns, unpack_columns
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ranking import number_rows
from shelfrank.plans.scratch import materialize, scratch_scope

EPOCHS = 1.5
MAX_EPOCHS = 2.0
SAMPLE_KEY_BITS = 63
BITS_PER_LEVEL = 8


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = materialize(docs.select("source", lit(0).alias("corpus")).distinct())
    numbered = number_rows(sources, ["corpus"], [asc_nulls_last("source")])
    weight_index = ((col("position") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", lit(list(map(float, weights)))[weight_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    epochs: float = EPOCHS,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Add each row's ``size`` and ``copies``, and its source's ``source_size`` and ``target``.

    A budget of ``epochs`` times the corpus size is split across sources by ``weights`` (``source``,
    ``weight``). Each target is capped at ``max_epochs`` times its source's size, and the excess is
    redistributed to the other sources. A source is repeated in full as many times as fits its
    target. For the remainder, its documents are sampled in a seeded order until adding another
    would increase the error, so each source ends within half a document of its target regardless
    of partitioning.

    ``size`` defaults to the word count; a null size counts as 0. A null source is treated like any
    other. A source with zero size or no positive weight gets no copies. Duplicate rows all count,
    and rows of a source with the same ``doc_id``, including null, are sampled together.
    """
    plan = _build_mix_plan(docs, weights, epochs, max_epochs, seed, size)
    return unpack_columns(
        plan, **{n: col(n) for n in ("size", "source_size", "target", "copies")}
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    epochs: float = EPOCHS,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Return each row unchanged, repeated the number of times computed by :func:`plan_mix`."""
    plan = _build_mix_plan(docs, weights, epochs, max_epochs, seed, size)
    return unpack_columns(plan.select("row", explode(array_repeat(lit(0), "copies"))))


def _build_mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    epochs: float,
    max_epochs: float,
    seed: int,
    size: Column | None,
) -> DataFrame:
    if epochs < 0 or max_epochs < 0:
        raise ValueError("numbers of epochs cannot be negative")
    size = (
        word_count(col("text")) if size is None else coalesce(size, lit(0)).cast("long")
    )
    sample_key = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - SAMPLE_KEY_BITS)
    packed = pack_columns(docs, origin=_source_join_key(), lot=sample_key, size=size)
    with scratch_scope(docs.sparkSession) as retained:
        doc_sizes = materialize(packed.drop("row"))
        sources = _compute_source_targets(doc_sizes, weights, epochs, max_epochs)
        sources = materialize(
            sources.join(_find_sampling_cutoffs(doc_sizes, sources), "origin", "left")
        )
        retained.append(sources)
    copies = col("whole") + when(col("lot") <= col("last_lot"), 1).otherwise(0)
    with_targets = lookup_join(packed, sources, ["origin"], sizes=sources)
    return with_targets.withColumn("copies", copies.cast("int"))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, epochs: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target``, full epochs (``whole``) and remaining size (``missing``)."""
    weights = weights.groupBy(_source_join_key().alias("origin")).agg(
        F.sum("weight").alias("weight")
    )
    sources = materialize(
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"), count("*").alias("count"))
        .join(weights, "origin", "left")
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
        .withColumn("cap", col("source_size") * float(max_epochs))
    )
    target = least("cap", col("weight") * _solve_size_per_weight(sources, epochs))
    full_epochs = coalesce(floor(try_divide(target, col("source_size"))), lit(0))
    remainder = target - full_epochs * col("source_size")
    return sources.withColumns(
        {"target": target, "whole": full_epochs, "missing": remainder}
    )


def _solve_size_per_weight(sources: DataFrame, epochs: float) -> float:
    """Find the size per unit of weight, increasing it until no more sources reach their cap."""
    size_per_weight = 0.0
    while True:
        is_capped = col("cap") <= col("weight") * size_per_weight
        budget, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size") * float(epochs),
            sum_if(is_capped, col("cap")),
            sum_if(~is_capped, col("weight")),
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_size) / uncapped_weight <= size_per_weight
        ):
            return size_per_weight
        size_per_weight = (budget - capped_size) / uncapped_weight


def _find_sampling_cutoffs(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the highest sample key (``lot``) to include for each source, without a full sort.

    Each level sums the sizes over 256 key ranges and narrows to the range where the running total
    crosses the remaining size, until few enough keys are left to check individually.
    """
    max_rows = sources.agg(F.max("count")).first()[0] or 1
    num_levels = max(math.ceil(math.log2(max_rows) / BITS_PER_LEVEL), 1)
    shifts = [SAMPLE_KEY_BITS - level * BITS_PER_LEVEL for level in range(num_levels)]
    window = Window.partitionBy("origin").orderBy("range")
    cutoff_ranges = sources.filter("missing > 0").withColumn(
        "range", lit(0).cast("long")
    )
    for coarse_shift, fine_shift in zip(shifts, [*shifts[1:], 0]):
        with_range = doc_sizes.withColumn("range", shiftright("lot", coarse_shift))
        cutoff_ranges = materialize(
            lookup_join(
                with_range,
                cutoff_ranges.select("origin", "range", "missing"),
                ["origin", "range"],
            )
            .groupBy("origin", "missing", shiftright("lot", fine_shift).alias("range"))
            .agg(F.sum("size").alias("size"))
            .withColumn(
                "missing", col("missing") - (F.sum("size").over(window) - col("size"))
            )
            .filter("0 <= missing AND missing < size")
        )
    return cutoff_ranges.selectExpr(
        "origin", "if(missing > size / 2, range, range - 1) AS last_lot"
    )


def _source_join_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return struct(col("source").cast("string").alias("source"))
