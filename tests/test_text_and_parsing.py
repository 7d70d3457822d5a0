"""Scalar builders on hand-built values (expectations worked out by hand)."""

import datetime

from pyspark.sql import functions as F

from revlens.functions.parsing import null_tokens, parse_flag, parse_number, parse_timestamp
from revlens.functions.text import WS_CHARACTERS, clean_text, normalize_text, raw_text, rating_category, strip_ws


def one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_null_tokens(spark):
    assert one(spark, null_tokens, ["", "NA", "n/a", "None", "nan", "ok", " NA", None]) == \
        [None, None, None, None, None, "ok", " NA", None]


def test_parse_number(spark):
    got = one(spark, parse_number, ["4", "4.0", "4,5", "five", "", "$25.00", "-1.5", "1e3", ".5", None])
    assert got == [4.0, 4.0, None, None, None, None, -1.5, 1000.0, 0.5, None]


def test_parse_flag(spark):
    assert one(spark, parse_flag, ["1", "0", "yes", None, "1.0", "abc"]) == [1, 0, 0, 0, 1, 0]


def test_parse_timestamp(spark):
    got = one(spark, parse_timestamp, ["2022-02-28", "2022-02-30", "0000-00-00", "2021-05-06 07:08:09",
                                       "unknown", "2021-05-06 25:00:00", None])
    assert got == [datetime.datetime(2022, 2, 28), None, None, datetime.datetime(2021, 5, 6, 7, 8, 9),
                   None, None, None]


def test_normalize_and_clean(spark):
    # made-up review texts with a URL, a word containing 'www', accents and Unicode spaces
    texts = ["See HTTP://a.b  NOW!", "Awwww cute", "Crème 2x", "  tab\there  ", ""]
    assert one(spark, normalize_text, texts) == ["see now!", "a cute", "crème 2x", "tab here", ""]
    assert one(spark, clean_text, texts) == ["see now", "a cute", "cr me x", "tab here", ""]


def test_normalisation_is_idempotent(spark):
    texts = ["See HTTP://a.b  NOW!", "Awwww cute wwwx", "Crème 2x 　 y", "a--b"]
    once = one(spark, normalize_text, texts)
    assert one(spark, normalize_text, once) == once
    once = one(spark, clean_text, texts)
    assert one(spark, clean_text, once) == once


def test_raw_text_and_strip(spark):
    df = spark.createDataFrame([(" ", " ok "), (None, "body"), ("Title ", "\tx\n")], "t string, b string")
    got = [r[0] for r in df.select(raw_text("t", "b")).collect()]
    assert got == ["ok", "body", "Title x"]
    assert one(spark, strip_ws, [" a b "]) == ["a b"]


def test_every_kind_of_white_space(spark):
    values = [f"{c}a{c}b {c}c{c} d{c}" for c in WS_CHARACTERS] + ["\u200ba\u200b"]  # a zero-width space is none
    assert one(spark, strip_ws, values) == [v.strip() for v in values]
    assert one(spark, normalize_text, values) == [" ".join(v.split()) for v in values]


def test_strip_looks_at_the_ends_only(spark):
    plan = spark.range(1).select(strip_ws(F.col("id").cast("string")))._jdf.queryExecution().analyzed().toString()
    assert "regexp_replace" not in plan


def test_rating_category(spark):
    assert one(spark, rating_category, [4.0, 3.5, 3.0, 2.0, 5.0], "double") == \
        ["positive", "negative", "neutral", "negative", "positive"]


def test_line_breaks_and_overflow_are_junk(spark):
    cells = spark.createDataFrame([("4",), ("4\n",), ("1e999",), ("-1e999",), ("2020-01-01\n",), ("2020-01-01",)], "x string")
    rows = cells.select(parse_number("x").alias("a"), parse_number(F.col("x")).alias("b"), parse_timestamp("x").isNotNull().alias("t")).collect()
    assert [row.a for row in rows] == [row.b for row in rows] == [4.0, None, None, None, None, None]
    assert [row.t for row in rows] == [False] * 5 + [True]
