"""Scores, labels, NDCG, normalisation and recommendation on hand-built rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from revlens.operators import scoring as S


def test_weighted_score_aggregate_and_label(spark):
    m = spark.createDataFrame(
        [("P", "acne", "oily", 5.0, "helped", 1.0), ("P", "acne", "oily", 3.0, "worsened", 1.0),
         ("P", "acne", "oily", 4.0, "unknown", 0.3)],
        "product_id string, concern string, skin_type string, rating double, effect_label string, "
        "concern_confidence double").withColumns({
            "product_name_final": F.lit("n"), "brand_name_final": F.lit("b"), "primary_category": F.lit("c"),
            "secondary_category": F.lit(None).cast("string")})
    agg = S.with_features(S.product_concern_aggregates(m)).first()
    assert agg["mean_weighted_score"] == pytest.approx(0.083333, abs=1e-6)
    assert agg["aggregate_score"] == pytest.approx(0.221963, abs=1e-6)
    assert agg["relevance_label"] == 0
    assert agg["review_count"] == 3 and agg["helped_count"] == 1 and agg["worsened_count"] == 1


def test_relevance_label_rules(spark):
    df = spark.createDataFrame([(0.09, 0.0, 5.0), (0.10, 0.30, 5.0), (0.35, 0.0, 5.0), (0.60, 0.0, 3.5),
                                (0.60, 0.0, 3.4)], "h double, w double, r double")
    got = [x[0] for x in df.select(S.relevance_label(F.col("h"), F.col("w"), F.col("r"))).collect()]
    assert got == [0, 1, 2, 3, 1]


def test_encoder_codes(spark):
    agg = spark.createDataFrame([("acne", "oily", None, None), ("acne", None, None, None),
                                 ("acne", "dry", None, None)],
                                "concern string, skin_type string, primary_category string, secondary_category string")
    vocab = S.collect_vocabulary(S.encoder_values(agg))
    assert vocab["skin_type"] == {"Unknown": 0, "dry": 1, "oily": 2}


def test_median_price_fill(spark):
    scoring = spark.createDataFrame([("A", "c1"), ("A", "c2"), ("A", "c3"), ("B", "c1"), ("C", "c1")],
                                    "product_id string, concern string")
    master = spark.createDataFrame([("A", 10.0), ("B", 50.0), ("C", None)], "product_id string, price_usd_final double")
    got = {(r["product_id"], r["concern"]): r["price_usd_final"] for r in S.attach_median_price(scoring, master).collect()}
    assert got[("C", "c1")] == 10.0 and got[("B", "c1")] == 50.0


def brute_ndcg(labels, scores, k):
    order = sorted(range(len(labels)), key=lambda i: -scores[i])
    gains = []
    i = 0
    while i < len(order):
        j = i
        while j < len(order) and scores[order[j]] == scores[order[i]]:
            j += 1
        mean = sum(labels[order[t]] for t in range(i, j)) / (j - i)
        gains += [mean] * (j - i)
        i = j
    dcg = sum(g / math.log2(p + 2) for p, g in enumerate(gains[:k]))
    ideal = sorted(labels, reverse=True)
    idcg = sum(g / math.log2(p + 2) for p, g in enumerate(ideal[:k]))
    return dcg / idcg if idcg > 0 else 0.0


def requests(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, requested_at timestamp_ntz, concern string, "
                                       "skin_type string, category string, min_price double, max_price double, top_n int")


def candidates(spark, rows):
    return spark.createDataFrame(rows, "product_id string, concern string, skin_type string, model_score double, "
                                       "semantic_score double, review_count bigint, price double").withColumns({
        "product_name": F.lit("n"), "brand_name": F.lit("b"), "primary_category": F.lit("p"),
        "secondary_category": F.lit("s"), "mean_rating": F.lit(4.0), "helped_ratio": F.lit(0.5)})


def test_group_folds_keep_groups_whole(spark):
    sc = spark.createDataFrame([(f"q{i % 13}", i) for i in range(100)], "query_id string, x int")
    folds = S.group_folds(sc, 5, 42).collect()
    sizes = {}
    for r in folds:
        sizes[r["fold"]] = sizes.get(r["fold"], 0) + 1
    assert len(folds) == 13 and sorted(sizes) == [0, 1, 2, 3, 4]
    assert [sizes[f] for f in range(5)] == sorted(sizes.values(), reverse=True)
    again = {r["query_id"]: r["fold"] for r in S.group_folds(sc.repartition(3), 5, 42).collect()}
    assert again == {r["query_id"]: r["fold"] for r in folds}
