"""Tree-ensemble scoring as Column expressions.

A stored ensemble is a node table (tree, node, feature, threshold, left_child,
right_child, value).  Small ensembles are compiled into one nested CASE
expression per tree and summed, so scoring runs in generated code with no
Python and no join.  ``ensemble_nodes`` reads the table once on the driver after
checking its size; larger ensembles are scored by ``revlens.operators.ranking``
in Arrow batches instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_COMPILED_NODES = 50_000


@dataclass(frozen=True)
class Node:
    tree: int
    node: int
    feature: str | None
    threshold: float | None
    left: int | None
    right: int | None
    value: float | None
    #: A split on a category sends only that code to the left.
    categorical: bool = False


def ensemble_nodes(nodes: DataFrame, max_nodes: int = MAX_COMPILED_NODES) -> dict[int, dict[int, Node]] | None:
    """The ensemble as nested dicts, or None when it has more than ``max_nodes`` nodes."""
    categorical = F.coalesce("categorical", F.lit(False)) if "categorical" in nodes.columns else F.lit(False)
    rows = (nodes.select("tree", "node", "feature", "threshold", "left_child", "right_child", "value",
                         categorical.alias("categorical")).distinct().limit(max_nodes + 1).collect())
    if len(rows) > max_nodes:
        return None
    trees: dict[int, dict[int, Node]] = {}
    for r in rows:
        trees.setdefault(r["tree"], {})[r["node"]] = Node(
            r["tree"], r["node"], r["feature"], r["threshold"], r["left_child"], r["right_child"], r["value"],
            r["categorical"])
    return trees


def tree_expression(tree: dict[int, Node], features: dict[str, Column] | None = None) -> Column:
    """CASE expression walking one tree from node 0 to a leaf value.

    A row goes left when its feature value is <= threshold, otherwise right
    (a NULL feature value therefore goes right)."""
    def col(name: str) -> Column:
        if features and name in features:
            return features[name]
        return F.col(name)

    def build(node_id: int, depth: int) -> Column:
        if depth > 10_000:
            raise ValueError("tree is not acyclic")
        n = tree[node_id]
        if n.feature is None or n.left is None or n.right is None:
            return F.lit(float(n.value if n.value is not None else 0.0))
        x, cut = col(n.feature).cast("double"), F.lit(float(n.threshold))
        return F.when(x == cut if n.categorical else x <= cut,
                      build(n.left, depth + 1)).otherwise(build(n.right, depth + 1))

    return build(0, 0)


def ensemble_expression(trees: dict[int, dict[int, Node]], features: dict[str, Column] | None = None) -> Column:
    """Sum over trees of the reached leaf's value."""
    exprs = [tree_expression(trees[t], features) for t in sorted(trees)]
    if not exprs:
        return F.lit(0.0)
    return sum(exprs[1:], exprs[0])
