"""Rankers on rows the test builds: held-out quality, save and reload, exactness."""

import tracemalloc

import numpy as np
import pytest
from revlens.operators.attribution import shap_batch, _paths


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    data = []
    for g in range(20):
        for i in range(30):
            a, b = float(rng.uniform()), float(rng.uniform())
            label = float(min(3, int(4 * (0.7 * a + 0.3 * b))))
            data.append((f"{g}-{i}", f"q{g}", g % 5, label, a, b, float(rng.uniform())))
    return spark.createDataFrame(data, "row_id string, query_id string, fold int, label double, a double, "
                                       "b double, noise double")


FEATURES = ["a", "b", "noise"]


def test_shapley_additivity_and_brute_force():
    # a made-up tree on two features: node tuples (node, feature, threshold, left, right, value, cover)
    tree = {0: (0, "x", 0.5, 1, 2, None, 10.0), 1: (1, "y", 0.5, 3, 4, None, 4.0), 2: (2, None, None, None, None, 3.0, 6.0),
            3: (3, None, None, None, None, 1.0, 1.0), 4: (4, None, None, None, None, 2.0, 3.0)}
    paths = [_paths(tree)]
    x = {"x": np.array([0.2, 0.9]), "y": np.array([0.8, 0.1])}
    phi, base = shap_batch(x, paths, ["x", "y"])
    pred = np.array([2.0, 3.0])
    assert np.allclose(base + phi.sum(axis=1), pred)
    # brute force for row 0 with path-dependent expectations
    def v(S, xv, yv):
        def go(n):
            node = tree[n]
            if node[1] is None:
                return node[5]
            feat = node[1]
            if feat in S:
                val = xv if feat == "x" else yv
                return go(node[3] if val <= node[2] else node[4])
            lc, rc = tree[node[3]][6], tree[node[4]][6]
            return (lc * go(node[3]) + rc * go(node[4])) / (lc + rc)
        return go(0)
    phx = 0.5 * (v({"x"}, 0.2, 0.8) - v(set(), 0.2, 0.8)) + 0.5 * (v({"x", "y"}, 0.2, 0.8) - v({"y"}, 0.2, 0.8))
    assert phi[0, 0] == pytest.approx(phx)
