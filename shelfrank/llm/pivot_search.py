"""Exact top-k search by integer inner product, using a pivot-based distance index.

Vectors are keyed by their nearest pivot and their distance from it, as in iDistance (Jagadish et
al., 2005), then sorted by that key and split into shards of bounded size. Queries are batched into
blocks and joined to the shards.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfrank.functions.columns import with_pushdown_barrier
from shelfrank.llm import annuli
from shelfrank.llm.rows import bounded_sample
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ranking import top_k
from shelfrank.plans.scratch import materialize, release

MAX_PIVOTS = 1024
VECTORS_PER_PIVOT = 512
SAMPLE_PER_PIVOT = 16
VALUES_PER_SHARD = 1 << 18
MAX_ROWS_PER_SHARD = 4096

SHARD_KEY = ["pivot", "shard"]
QUERY_BLOCK_TYPE = "array<struct<query_id long, floor long, vector array<long>>>"


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


@dataclass(frozen=True)
class PivotIndex:
    """A sharded vector index.

    ``entries`` holds each vector with its key and shard; ``shards`` holds each shard's bounds.
    """

    pivots: np.ndarray
    entries: DataFrame
    shards: DataFrame
    shard_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        vectors_per_pivot: int = VECTORS_PER_PIVOT,
        most_rows_per_shard: int = MAX_ROWS_PER_SHARD,
    ) -> "PivotIndex":
        """Build an index from the ``vec_id`` and integer ``vector`` columns.

        Rows with a null id, vector or component are dropped, and shorter vectors are zero-padded.
        At most 1,024 pivots are fitted, on a sample of 16 vectors per pivot. Duplicate vectors are
        distributed across shards like any others, regardless of their count.
        """
        valid_vectors = materialize(_drop_incomplete_vectors(vectors, "vec_id"))
        count, dim = valid_vectors.agg(F.count("*"), F.max(size("vector"))).first()
        dim = dim or 1
        vectors = valid_vectors.withColumn("vector", _resize_vector(dim))
        pivots = _fit_pivots(
            vectors, min(math.ceil(count / vectors_per_pivot), MAX_PIVOTS), dim
        )
        shard_rows = min(math.ceil(VALUES_PER_SHARD / dim), most_rows_per_shard)

        # Generated ids and sampled range boundaries can change on retry, so materialize them before
        # anything depends on them. The ids let identical rows be split across range partitions.
        row_id = monotonically_increasing_id()
        keyed = materialize(_with_pivot_keys(vectors, pivots).withColumn("row", row_id))
        sort_cols = ["pivot", "distance", "row"]
        entries = materialize(
            keyed.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .withColumn("row", row_id)
            .withColumn("shard", expr(f"row DIV {shard_rows}"))
            .drop("row")
        )
        release(valid_vectors, keyed)
        shards = entries.groupBy(*SHARD_KEY).agg(
            F.min("distance").alias("inner"),
            F.max("distance").alias("outer"),
            F.max("length").alias("longest"),
        )
        return cls(pivots, entries, materialize(shards), shard_rows)

    def search(self, queries: DataFrame, k: int, skip_own: bool = False) -> DataFrame:
        """Return each query's top ``k`` matches as ``rank``, ``vec_id`` and ``score``.

        ``queries`` has ``query_id`` and ``vector``. Ties go to the smaller ``vec_id``, and all
        vectors are returned if there are fewer than ``k``. ``skip_own`` excludes vectors with the
        query's id. Duplicate vector rows are ranked separately; queries are deduplicated by id,
        keeping the smallest vector. Queries with nulls are dropped. Scores are clamped to the
        bigint range.

        Each query first searches its nearest shard. The k-th score there is a lower bound, used
        with the triangle inequality to prune annuli that cannot reach that score.
        """
        if k < 1:
            raise ValueError(f"a search needs at least one place, not {k}")
        resized = F.min(_resize_vector(self.pivots.shape[1])).alias("vector")
        deduped = (
            _drop_incomplete_vectors(queries, "query_id")
            .groupBy("query_id")
            .agg(resized)
        )
        queries = materialize(_with_pivot_keys(deduped, self.pivots))
        num_blocks = max(math.ceil(queries.count() / self.shard_rows), 1)
        queries = queries.withColumn(
            "block", pmod(xxhash64("query_id"), lit(num_blocks))
        )

        lower_bounds = (
            self._visit(self._home_visits(queries), k, skip_own)
            .groupBy("query_id")
            .agg(when(F.count("*") == k, F.min("score")).alias("floor"))
        )
        queries = materialize(queries.join(lower_bounds, "query_id", "left"))
        candidates = self._visit(self._visits_within_reach(queries), k, skip_own)
        top_matches = top_k(candidates, ["query_id"], [desc("score"), "vec_id"], k)
        return top_matches.select(
            "query_id", col("position").alias("rank"), "vec_id", "score"
        )

    def _home_visits(self, queries: DataFrame) -> DataFrame:
        gap = greatest(col("inner") - col("distance"), col("distance") - col("outer"))
        tiebreaker = xxhash64("query_id", "shard")
        nearest_shards = (
            lookup_join(
                queries.select("query_id", "pivot", "distance"), self.shards, ["pivot"]
            )
            .groupBy("query_id")
            .agg(F.min(struct(gap, tiebreaker, "shard"))["shard"].alias("shard"))
        )
        routed = queries.join(nearest_shards, "query_id").withColumn("floor", lit(None))
        return routed.groupBy(*SHARD_KEY, "block").agg(_collect_query_block())

    def _visits_within_reach(self, queries: DataFrame) -> DataFrame:
        extents = (
            self.shards.groupBy("pivot").agg(F.max("outer"), F.max("longest")).collect()
        )
        route = partial(
            annuli.route_blocks, pivots=self.pivots, extents=list(map(tuple, extents))
        )
        routed = (
            queries.groupBy("block")
            .agg(_collect_query_block())
            .mapInArrow(
                route,
                f"pivot long, nearest double, farthest double, queries {QUERY_BLOCK_TYPE}",
            )
        )
        overlaps = (col("outer") >= col("nearest")) & (col("inner") <= col("farthest"))
        return routed.join(self.shards, "pivot").filter(overlaps)

    def _visit(self, routed_queries: DataFrame, k: int, skip_own: bool) -> DataFrame:
        members = sort_array(collect_list(struct("distance", "vec_id", "vector")))
        shards = self.entries.groupBy(*SHARD_KEY).agg(members.alias("members"))
        search = partial(
            annuli.search_shards, pivots=self.pivots, k=k, skip_own=skip_own
        )
        return (
            routed_queries.select(*SHARD_KEY, "queries")
            .join(shards.hint("merge"), SHARD_KEY)
            .mapInArrow(search, "query_id long, vec_id long, score long")
        )


def _drop_incomplete_vectors(df: DataFrame, id_col: str) -> DataFrame:
    vector = with_pushdown_barrier(col("vector").cast("array<long>")).alias("vector")
    typed = df.select(col(id_col).cast("long"), vector)
    return typed.dropna().filter(forall("vector", isnotnull))


def _resize_vector(dim: int) -> Column:
    padding = array_repeat(lit(0).cast("long"), dim - size("vector"))
    return F.slice(concat("vector", padding), 1, dim)


def _fit_pivots(vectors: DataFrame, num_pivots: int, dim: int) -> np.ndarray:
    sample = bounded_sample(vectors, SAMPLE_PER_PIVOT * num_pivots).toArrow()["vector"]
    if not len(sample):
        return np.zeros((1, dim))
    return annuli.choose_pivots(
        annuli.as_matrix(sample.combine_chunks(), dim), num_pivots
    )


def _with_pivot_keys(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    compute_keys = partial(annuli.keys_of, pivots=pivots)

    @arrow_udf("pivot long, distance double, length double")
    def pivot_keys_udf(vectors: pa.Array) -> pa.Array:
        return compute_keys(vectors)

    return df.withColumn("keys", pivot_keys_udf("vector")).select(*df.columns, "keys.*")


def _collect_query_block() -> Column:
    lower_bound = coalesce("floor", lit(annuli.NO_SCORE)).alias("floor")
    return collect_list(struct("query_id", lower_bound, "vector")).alias("queries")
