"""Concern mining on hand-built texts with the stored lexicon."""

import pytest
from pyspark.sql import functions as F

from revlens.functions.vectors import hashed_embedding
from revlens.operators import mining as M
from revlens.sources.tables import read_table


@pytest.fixture(scope="module")
def labels(spark, small):
    lex = read_table(spark, small, "concern_lexicon")
    return {k: M.load_labels(lex, k) for k in ("concern", "effect", "area")}


def mine(spark, labels, texts):
    # made-up review texts
    df = spark.createDataFrame([(str(i), t, t) for i, t in enumerate(texts)],
                               "review_id string, raw_text string, review_text string")
    df = M.with_texts(df).withColumn("semantic", F.array().cast(M.SEMANTIC_TYPE))
    df = M.with_rule_matches(df, labels["concern"])
    rows = M.mention_rows(df, labels["effect"], labels["area"]).collect()
    return {(int(r["review_id"]), r["concern"]): (r["matched_phrase"], r["effect_label"], r["area"],
                                                   r["concern_confidence"]) for r in rows}


CASES = [
    ("This helped my acne.", "acne", ("acne", "helped", "unknown", 1.0)),
    ("It caused breakouts on my chin", "acne", ("breakout", "worsened", "chin", 1.0)),
    ("Nice packaging", "aging", ("aging", "unknown", "unknown", 0.8)),
    ("Clogged pores", "acne", ("clogged pores", "unknown", "unknown", 0.8)),
    ("Clogged pores", "pores", ("pores", "unknown", "unknown", 0.8)),
    ("helped one two three four five six acne", "acne", ("acne", "unknown", "unknown", 0.8)),
    ("helped one two three four five six pimples", "acne", ("pimple", "helped", "unknown", 1.0)),
    ("Never helped my redness", "redness", ("redness", "helped", "unknown", 1.0)),
    ("I have oily skin", "oiliness", ("oily", "target_only", "face", 1.0)),
    ("I've had acne", "acne", ("acne", "unknown", "unknown", 0.8)),
    ("Dull skin under eyes", "dullness", ("dull", "unknown", "face", 0.8)),
]


def test_hand_built_mentions(spark, labels):
    texts = list(dict.fromkeys(t for t, _, _ in CASES))
    got = mine(spark, labels, texts)
    for text, concern, expected in CASES:
        assert got[(texts.index(text), concern)] == expected, text


def test_two_concerns_from_one_phrase(spark, labels):
    got = mine(spark, labels, ["Clogged pores"])
    assert sorted(c for (_, c) in got) == ["acne", "pores"]


def test_no_match_no_rows(spark, labels):
    assert mine(spark, labels, ["Nothing relevant here", "12345"]) == {}


def test_local_context_window(spark):
    df = spark.createDataFrame([("a b c d e f g h acne i j k l m n o p", "acne"),
                                ("acne at start", "acne"), ("breakouts only", "breakout")],
                               "t string, p string")
    got = [r[0] for r in df.select(M.local_context(F.col("t"), F.col("p"))).collect()]
    assert got == ["c d e f g h acne i j k l m n", "acne at start", "breakouts only"]


def test_semantic_only_rows(spark, labels):
    df = spark.createDataFrame([("1", "nothing matches", "nothing matches")],
                               "review_id string, raw_text string, review_text string")
    sem = F.array(F.struct(F.lit("acne").alias("concern"), F.lit(0).alias("concern_order"),
                           F.lit(0.5).alias("score")))
    df = M.with_rule_matches(M.with_texts(df).withColumn("semantic", sem), labels["concern"])
    rows = M.mention_rows(df, labels["effect"], labels["area"]).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["concern"], r["matched_phrase"], r["effect_label"], r["area"], r["matched_by_rule_based"],
            r["semantic_hit"], r["concern_confidence"], r["local_context"]) == \
        ("acne", None, "unknown", "unknown", 0, 1, 0.3, "nothing matches")


def test_hashed_embedding_counts_each_token_once(spark):
    rows = spark.createDataFrame([("dry skin dry",), ("  ",), (None,), ("skin",)], "text string")
    made = rows.select("text", hashed_embedding(F.col("text"), 8).alias("v"))
    found = {r["text"]: r["v"] for r in made.collect()}
    place = {r["t"]: (r["p"], 1 - 2 * r["s"]) for r in spark.createDataFrame([("dry",), ("skin",)], "t string").select(
        "t", F.expr("pmod(xxhash64(42, t), 8)").alias("p"), F.expr("pmod(xxhash64(43, t), 2)").alias("s")).collect()}
    sums = [0.0] * 8
    for token in ("dry", "skin", "dry"):
        sums[place[token][0]] += place[token][1]
    assert found["dry skin dry"] == pytest.approx([x / sum(y * y for y in sums) ** 0.5 for x in sums])
    assert found["  "] == [0.0] * 8 and found[None] == [None] * 8 and abs(sum(found["skin"])) == 1
    # No loop over positions around the one over tokens.
    assert "sequence(" not in made._jdf.queryExecution().analyzed().toString()


def test_stored_mentions_hold_no_texts(spark, small):
    from revlens.plans import mine
    facts, full = mine.mention_facts_frame(spark, small), mine.mentions_frame(spark, small)
    assert not {"raw_text", "normalized_text", "clean_text", "local_context"} & set(facts.columns)
    assert facts.exceptAll(full.select(*facts.columns)).count() == 0 and facts.count() == full.count() > 0
