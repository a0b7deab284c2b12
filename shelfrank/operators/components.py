"""Connected components for graphs of any size or topology."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from shelfrank.operators.joins import lookup_join
from shelfrank.plans.scratch import materialize
from shelfrank.plans.shipping import runs_on_executors

EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return a ``component`` label for each ``node`` that has an edge to another node.

    ``edges`` has the string columns ``a`` and ``b``. Each iteration contracts every node into its
    first neighbour under a new pseudo-random ordering. This shrinks any graph, including long
    chains, by a constant factor (Bögeholz et al., "In-database connected component
    analysis", 2020). Once at most ``edges_per_task`` edges remain, a single task runs union-find
    on them, and the labels are propagated back through the contractions.
    """
    edges = _deduplicate_edges(edges)
    contractions = []
    while edges.count() > edges_per_task:
        leaders = materialize(_choose_leaders(edges, seed=len(contractions)))
        edges = _deduplicate_edges(
            _relabel_endpoint(_relabel_endpoint(edges, "a", leaders), "b", leaders)
        )
        contractions.append(leaders)

    labels = materialize(
        edges.coalesce(1).mapInArrow(_union_find, "node string, component string")
    )
    for leaders in reversed(contractions):
        leader_labels = labels.withColumnRenamed("node", "leader")
        labelled = lookup_join(leaders, leader_labels, ["leader"], "left")
        component = coalesce("component", "leader").alias("component")
        labels = materialize(labelled.select("node", component))
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return materialize(edges.filter(col("a") != col("b")).select(*endpoints).distinct())


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidates = [
        struct(
            xxhash64(lit(seed), endpoint).alias("lot"), col(endpoint).alias("leader")
        )
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*candidates).alias("ticket")
        )
        .groupBy("node")
        .agg(F.min("ticket")["leader"].alias("leader"))
    )


def _relabel_endpoint(edges: DataFrame, endpoint: str, leaders: DataFrame) -> DataFrame:
    joined = lookup_join(edges, leaders.withColumnRenamed("node", endpoint), [endpoint])
    return joined.drop(endpoint).withColumnRenamed("leader", endpoint)


@runs_on_executors
def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[str, str] = {}

    def find(node: str) -> str:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parent[find(b)] = find(a)
    if parent:
        yield pa.record_batch(
            {"node": list(parent), "component": [find(node) for node in parent]}
        )
