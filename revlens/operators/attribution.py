"""Exact Shapley attributions of a tree ensemble's score, per row and feature.

For one tree with path-dependent expectations (the TreeSHAP definition of
Lundberg et al., 2018), the conditional expectation given a feature set S is a
sum over leaves of ``value * prod over the path's features j of (a_j if j in S
else b_j)``, where ``a_j`` is 1 when the row follows every split on j along
the path (else 0) and ``b_j`` is the product of the cover fractions of those
splits.  The Shapley value of feature i for such a product game has a closed
form through the polynomial ``prod_{j != i} (b_j + a_j z)``, which is
evaluated here with NumPy for a whole batch of rows at once.

The ensemble is a model (bounded size) and is shipped to every task; rows are
processed partition by partition with ``mapInPandas``, so the work is spread
over the cluster like any map stage.
"""

from __future__ import annotations

from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_NODES = 200_000


def _paths(tree: dict[int, tuple]):
    """Root-to-leaf paths as (leaf value, [(feature, threshold, goes_left, cover_fraction)])."""
    out = []

    def walk(node_id: int, path):
        node, feature, threshold, left, right, value, cover = tree[node_id]
        if feature is None:
            out.append((value, path))
            return
        lc, rc = tree[left][6], tree[right][6]
        total = (lc or 0.0) + (rc or 0.0)
        frac_l = (lc / total) if total > 0 else 0.5
        walk(left, path + [(feature, threshold, True, frac_l)])
        walk(right, path + [(feature, threshold, False, 1.0 - frac_l)])

    walk(0, [])
    return out


def _weights(m: int) -> np.ndarray:
    """w[k] = k! (m - k - 1)! / m! for coalitions of size k among m players."""
    return np.array([factorial(k) * factorial(m - k - 1) / factorial(m) for k in range(m)])


def shap_batch(x: dict[str, np.ndarray], paths_by_tree, features: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(contributions [rows x features], expected value [rows]) for a batch."""
    n = len(next(iter(x.values())))
    index = {f: i for i, f in enumerate(features)}
    phi = np.zeros((n, len(features)))
    base = np.zeros(n)
    for paths in paths_by_tree:
        for value, path in paths:
            feats = sorted({p[0] for p in path})
            a = {f: np.ones(n) for f in feats}
            b = {f: 1.0 for f in feats}
            for feature, threshold, goes_left, frac in path:
                xv = x[feature]
                follows = (xv <= threshold) if goes_left else ~(xv <= threshold)
                a[feature] = a[feature] * follows
                b[feature] = b[feature] * frac
            prod_b = float(np.prod([b[f] for f in feats])) if feats else 1.0
            base += value * prod_b
            m = len(feats)
            if m == 0:
                continue
            w = _weights(m)
            for i, fi in enumerate(feats):
                others = [f for f in feats if f != fi]
                # coefficients of prod_{j != i} (b_j + a_j z), per row
                coef = np.zeros((n, m))
                coef[:, 0] = 1.0
                for j, fj in enumerate(others):
                    nxt = coef * b[fj]
                    nxt[:, 1:] += coef[:, :-1] * a[fj][:, None]
                    coef = nxt
                phi[:, index[fi]] += value * (a[fi] - b[fi]) * (coef @ w)
    return phi, base


def tree_paths(nodes: DataFrame) -> list:
    rows = (nodes.select("tree", "node", "feature", "threshold", "left_child", "right_child", "value", "cover")
            .dropDuplicates(["tree", "node"]).limit(MAX_NODES + 1).collect())
    if len(rows) > MAX_NODES:
        raise ValueError("ensemble too large for attribution")
    trees: dict[int, dict[int, tuple]] = {}
    for r in rows:
        trees.setdefault(r["tree"], {})[r["node"]] = (r["node"], r["feature"], r["threshold"], r["left_child"],
                                                      r["right_child"], r["value"], r["cover"])
    return [_paths(trees[t]) for t in sorted(trees)]


def attributions(rows: DataFrame, nodes: DataFrame, features: list[str], keys: list[str]) -> DataFrame:
    """Long table (keys..., feature, contribution, expected_value, prediction)."""
    paths = tree_paths(nodes)
    used = sorted({p[0] for tree in paths for _, path in tree for p in path})
    feats = [f for f in features if f in used]

    def run(batches):
        for pdf in batches:
            x = {f: pdf[f].astype("float64").to_numpy() for f in feats}
            phi, base = shap_batch(x, paths, feats)
            pred = base + phi.sum(axis=1)
            out = []
            for i, f in enumerate(feats):
                part = pdf[keys].copy()
                part["feature"] = f
                part["contribution"] = phi[:, i]
                part["expected_value"] = base
                part["prediction"] = pred
                out.append(part)
            yield pd.concat(out, ignore_index=True) if out else pdf[keys].assign(
                feature=pd.Series(dtype=str), contribution=0.0, expected_value=0.0, prediction=0.0)

    key_types = ", ".join(f"{k} string" for k in keys)
    schema = f"{key_types}, feature string, contribution double, expected_value double, prediction double"
    return rows.select(*keys, *[F.col(f).cast("double").alias(f) for f in feats]).mapInPandas(run, schema)


def mean_abs_attribution(long: DataFrame) -> DataFrame:
    """(feature, mean_abs_contribution, rank) over all rows."""
    from pyspark.sql import Window
    per = long.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs_contribution"))
    # One row per feature.
    rank = F.row_number().over(Window.orderBy(F.col("mean_abs_contribution").desc(), F.col("feature")))
    return per.withColumn("rank", rank.cast("int"))
