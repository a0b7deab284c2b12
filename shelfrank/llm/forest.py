"""A random forest that MLlib grows and that SQL functions evaluate."""

import json
import re
from collections.abc import Iterator
from dataclasses import asdict, dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    from_json,
    lit,
    sequence,
    when,
    zip_with,
)

NUM_TREES = 32
MAX_DEPTH = 9

NODES_SCHEMA = (
    "array<struct<feature int, threshold double, low int, high int, vote double>>"
)

# A split or a leaf in MLlib's description of a tree, which lists the nodes in preorder.
DEBUG_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class Node:
    """Leads to ``low`` if the feature is at most the threshold. A leaf leads to itself."""

    feature: int
    threshold: float
    low: int
    high: int
    vote: float = 0.0


@dataclass(frozen=True)
class Forest:
    """All trees' nodes in one table, so that the size of a plan does not grow with the forest."""

    nodes: tuple[Node, ...]
    roots: tuple[int, ...]
    depth: int

    @classmethod
    def constant(cls, vote: float) -> "Forest":
        """A forest of one leaf."""
        return cls((Node(0, 0.0, 0, 0, vote),), (0,), 1)

    def votes(self, features: Column) -> Column:
        """The share of the trees that give the label 1 to an array of features."""
        table = from_json(
            lit(json.dumps([asdict(node) for node in self.nodes])), NODES_SCHEMA
        )
        levels = sequence(lit(1), lit(self.depth))

        def count(nodes: Column, values: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                is_low = values[node["feature"]] <= node["threshold"]
                return nodes[when(is_low, node["low"]).otherwise(node["high"])]

            def add_tree(total: Column, root: Column) -> Column:
                return total + aggregate(levels, nodes[root], descend)["vote"]

            return aggregate(lit(list(self.roots)), lit(0.0), add_tree)

        return zip_with(array(table), array(features), count)[0] / len(self.roots)


def fit_forest(
    examples: DataFrame, trees: int = NUM_TREES, depth: int = MAX_DEPTH, seed: int = 0
) -> Forest:
    """Fit on an array column ``features`` and a ``label`` of 0 or 1; there must be some rows."""
    learner = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed)
    model = learner.fit(examples.withColumn("features", array_to_vector("features")))
    described = DEBUG_NODE_PATTERN.finditer(model.toDebugString)
    nodes: list[Node] = []
    roots = tuple(_parse_tree(described, nodes) for _ in range(trees))
    return Forest(tuple(nodes), roots, depth)


def _parse_tree(described: Iterator[re.Match], nodes: list[Node]) -> int:
    feature, threshold, vote = next(described).groups()
    if vote is None:
        low = _parse_tree(described, nodes)
        high = _parse_tree(described, nodes)
        nodes.append(Node(int(feature), float(threshold), low, high))
    else:
        nodes.append(Node(0, 0.0, len(nodes), len(nodes), float(vote)))
    return len(nodes) - 1
