"""Jobs without a SQL statement, checked against plain Python on the same rows."""

import math

import numpy as np
import pandas as pd
import pytest
from revlens.plans import features, mine, profile
from revlens.plans.common import table


def test_centroids_match_numpy(spark, small):
    got = {(r["product_id"], r["concern"]): (np.array(r["vector"], dtype=float), r["n_vectors"])
           for r in features.concern_centroids(spark, small).collect()}
    m = mine.mentions_frame(spark, small).select("product_id", "concern", "text_md5").toPandas()
    emb = table(spark, small, "text_embeddings").dropDuplicates(["text_md5"]).toPandas().set_index("text_md5")
    m = m[m["text_md5"].isin(emb.index) & m["product_id"].notna()]
    assert len(got) == m.groupby(["product_id", "concern"]).ngroups
    for (p, c), grp in m.groupby(["product_id", "concern"]):
        vecs = np.stack([np.array(emb.loc[h, "vector"], dtype=float) for h in grp["text_md5"]])
        mean = vecs.mean(axis=0)
        norm = np.linalg.norm(mean)
        want = mean / norm if norm > 0 else mean
        vec, n = got[(p, c)]
        assert n == len(grp)
        assert np.allclose(vec, want, atol=1e-6)


def test_approx_distinct_reviewers_within_bounds(spark, small):
    got = {r["brand_name_final"]: r for r in profile.approx_distinct_reviewers(spark, small).collect()}
    m = profile._master(spark, small).select("brand_name_final", "author_id").toPandas()
    m = m[m.brand_name_final.notna()]
    for brand, grp in m.groupby("brand_name_final"):
        exact = grp.author_id.dropna().nunique()
        est = got[brand]["reviewers"]
        assert got[brand]["reviews"] == len(grp)
        assert (abs(est - exact) <= 0.05 * exact) if exact >= 1000 else (abs(est - exact) <= 50)
        assert (est == 0) == (exact == 0)


def test_capped_histogram_matches_numpy(spark, small):
    got = features.mentions_per_product_histogram(spark, small).orderBy("bin").toPandas()
    n = mine.mentions_frame(spark, small).toPandas().groupby("product_id").size().to_numpy(dtype=float)
    cap = np.percentile(n, 95)
    capped = np.minimum(n, cap)
    lo, hi = capped.min(), capped.max()
    width = (hi - lo) / 40
    bins = np.zeros(40, dtype=int) if hi == lo else np.minimum(np.floor((capped - lo) / width), 39).astype(int)
    assert got["products"].tolist() == np.bincount(bins, minlength=40).tolist()
    assert got["lower"].iloc[0] == pytest.approx(lo) and not math.isnan(got["upper"].iloc[-1])
