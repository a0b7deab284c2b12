"""Union-find implemented with DataFrame operations only.

A forest has the columns ``node`` and ``root``, with one row per non-root node. The root of a set
is its smallest node. Nodes may be of any orderable type, including structs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from shelfrank.operators.joins import lookup_join
from shelfrank.plans.scratch import materialize, release


def union(edges: DataFrame, forest: DataFrame | None = None) -> DataFrame:
    """Return a forest in which the endpoints ``a`` and ``b`` of every edge share a root.

    Extends ``forest``, if given. Each iteration attaches every root to its smallest adjacent root
    and applies path compression. Any two iterations at least halve the number of sets that still
    have edges, so long chains converge in a logarithmic number of iterations.
    """
    edges = _edges_between_roots(edges, forest)
    merged = forest
    while not edges.isEmpty():
        parents = _compress_paths(
            edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("root"))
        )
        to_release = [edges] if merged is forest else [edges, merged]
        edges = _edges_between_roots(edges, parents)
        if merged is None:
            merged = parents
        else:
            merged = materialize(
                find_roots(merged, "root", parents).unionByName(parents)
            )
            to_release.append(parents)
        release(*to_release)
    return materialize(edges.toDF("node", "root")) if merged is None else merged


def find_roots(
    df: DataFrame, node_col: str, forest: DataFrame | None, output_col: str = "root"
) -> DataFrame:
    """Set ``output_col`` to the root of the node in ``node_col``."""
    if forest is None:
        return df.withColumn(output_col, col(node_col))
    joined = lookup_join(df, forest.toDF(node_col, "_root"), [node_col], "left")
    return joined.withColumn(output_col, coalesce("_root", node_col)).drop("_root")


def _edges_between_roots(edges: DataFrame, forest: DataFrame | None) -> DataFrame:
    """Return the distinct edges between different roots, oriented so that ``a`` > ``b``."""
    roots = find_roots(
        find_roots(edges.select("a", "b"), "a", forest, "a"), "b", forest, "b"
    )
    endpoints = [greatest("a", "b").alias("a"), least("a", "b").alias("b")]
    return materialize(roots.filter(col("a") != col("b")).select(*endpoints).distinct())


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node at its grandparent until all parents are roots."""
    forest = materialize(parents)
    while (
        not forest.select(col("root").alias("node"))
        .distinct()
        .join(forest, "node")
        .isEmpty()
    ):
        previous = forest
        forest = materialize(find_roots(forest, "root", forest))
        release(previous)
    return forest
