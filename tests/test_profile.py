"""Reports without a SQL statement, checked against brute force on the same rows."""

import numpy as np
import pandas as pd

from revlens.plans import profile


def test_correlations_match_pairwise_numpy(spark, small):
    got = profile.numeric_correlations(spark, small).toPandas()
    m = profile._master(spark, small).select(*profile.CORRELATION_COLUMNS).toPandas().astype(float)
    assert len(got) == len(profile.CORRELATION_COLUMNS) ** 2
    for _, r in got.iterrows():
        cols = [r.col_a] if r.col_a == r.col_b else [r.col_a, r.col_b]
        sub = m[cols].dropna()
        assert len(sub) == r["n"]
        constant = any(sub[c].nunique() < 2 for c in cols)
        if len(sub) < 2 or constant:
            assert pd.isna(r["corr"])
        elif r.col_a == r.col_b:
            assert r["corr"] == 1.0
        else:
            assert abs(np.corrcoef(sub[r.col_a], sub[r.col_b])[0, 1] - r["corr"]) < 1e-9


def test_corr_symmetric(spark, small):
    got = {(r.col_a, r.col_b): r["corr"] for _, r in profile.numeric_correlations(spark, small).toPandas().iterrows()}
    for (a, b), v in got.items():
        w = got[(b, a)]
        assert (pd.isna(v) and pd.isna(w)) or v == w


def test_approximate_quantiles_within_rank_error(spark, small):
    approx = {r["rating_category"]: r for r in profile.approx_length_quartiles(spark, small).collect()}
    m = profile._master(spark, small).select("rating_category", "review_text_length").toPandas()
    for cat, grp in m.groupby("rating_category"):
        values = np.sort(grp["review_text_length"].to_numpy())
        n = len(values)
        for p, col in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            v = approx[cat][col]
            ranks = np.nonzero(values == v)[0]
            assert len(ranks) > 0
            assert min(abs(ranks - p * n)) <= 0.01 * n + 1


def test_seeded_sample_repeatable(spark, small):
    a = sorted(r[0] for r in profile.seeded_review_sample(spark, small).select("review_id").collect())
    b = sorted(r[0] for r in profile.seeded_review_sample(spark, small).select("review_id").collect())
    assert a == b and len(a) == len(set(a))
