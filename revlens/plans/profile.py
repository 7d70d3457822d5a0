"""Profiling and data-quality reports over the raw exports and the review master.

Every report is one or two aggregations.  Where a report ranks or shares over
its own result (top brands, shares of a handful of values), the window runs on
the grouped result, which has one row per distinct value, never on review rows.
Exact quantiles use the histogram method of ``revlens.operators.quantiles``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.config import NULL_TOKENS, SEED
from revlens.functions.parsing import null_tokens
from revlens.operators.joins import lookup_join
from revlens.operators.quantiles import equal_width_bins, quantiles_from_counts, value_counts
from revlens.plans.common import table
from revlens.plans.features import value_shares
from revlens.plans.prepare import review_master_frame
from revlens.sources.tables import REVIEW_COLUMNS

NUMERIC_SUMMARY_COLUMNS = ("rating", "helpfulness", "total_feedback_count", "review_text_length",
                           "raw_text_length", "price_usd_final", "loves_count")
CORRELATION_COLUMNS = (
    "rating", "is_recommended", "helpfulness", "total_feedback_count", "total_neg_feedback_count",
    "total_pos_feedback_count", "review_text_length", "raw_text_length", "has_title", "price_usd_final",
    "brand_id", "loves_count", "product_rating", "product_review_count", "limited_edition", "new",
    "online_only", "out_of_stock", "retailer_exclusive", "child_count", "child_max_price", "child_min_price",
)
TYPE_NAMES = {
    T.StringType: "STRING", T.DoubleType: "DOUBLE", T.IntegerType: "INT", T.LongType: "BIGINT",
    T.TimestampNTZType: "TIMESTAMP_NTZ", T.TimestampType: "TIMESTAMP", T.BooleanType: "BOOLEAN",
}


def _master(spark: SparkSession, root: str) -> DataFrame:
    return review_master_frame(spark, root)


# ---------------------------------------------------------------- data quality

def review_duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows, rows repeating an earlier row in all 19 columns, and in the 18
    columns other than source_file.  Two chained groupings, each partially
    aggregated, so a row copied many times never skews a task."""
    raw = table(spark, root, "product_reviews")
    full = raw.groupBy(*REVIEW_COLUMNS, "source_file").agg(F.count(F.lit(1)).alias("_n"))
    by_content = full.groupBy(*REVIEW_COLUMNS).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_full"))
    agg = by_content.agg(F.sum("_rows").alias("rows"), F.sum("_full").alias("d19"), F.count(F.lit(1)).alias("d18"))
    return agg.select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("rows") - F.col("d19"), F.lit(0)).cast("bigint").alias("exact_repeats"),
        F.coalesce(F.col("rows") - F.col("d18"), F.lit(0)).cast("bigint").alias("repeats_ignoring_file"),
    )


def orphan_review_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per export file: rows, rows naming a product missing from the catalogue,
    rows with no product, and the orphan share."""
    raw = table(spark, root, "product_reviews").select("source_file", null_tokens("product_id").alias("product_id"))
    known = table(spark, root, "product_catalog").select("product_id").distinct().withColumn("_known", F.lit(True))
    joined = lookup_join(raw, known, ["product_id"], "left")
    per = joined.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("product_id").isNotNull() & F.col("_known").isNull()).alias("orphan_rows"),
        F.count_if(F.col("product_id").isNull()).alias("null_product_rows"),
    )
    return per.select("source_file", F.col("rows").cast("bigint"), F.col("orphan_rows").cast("bigint"),
                      F.col("null_product_rows").cast("bigint"),
                      (F.col("orphan_rows") / F.col("rows")).alias("orphan_share"))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count and ratio per raw review column (missing-value spellings count), worst first."""
    raw = table(spark, root, "product_reviews")
    tokens = list(NULL_TOKENS)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull() | F.col(c).isin(tokens)).alias(c) for c in raw.columns]
    row = raw.agg(*aggs)
    items = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_count")) for c in raw.columns]
    long = row.select("_rows", F.inline(F.array(*items)))
    # One row per input column.
    rank = F.row_number().over(Window.orderBy(F.col("null_count").desc(), F.col("column_name")))
    return long.select("column_name", "null_count", F.try_divide(F.col("null_count").cast("double"), F.col("_rows"))
                       .alias("null_ratio"), rank.cast("int").alias("rank"))


def table_overview(spark: SparkSession, root: str) -> DataFrame:
    """Per review-master column (review_id aside): type, non-null and distinct counts, row count."""
    master = _master(spark, root)
    cols = [f for f in master.schema.fields if f.name != "review_id"]
    long = master.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("value")) for f in cols])))
    distinct = (long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
                .groupBy("column_name").agg(F.sum("_n").alias("non_null"), F.count(F.lit(1)).alias("distinct_count")))
    rows = master.count()
    types = spark.createDataFrame([(f.name, TYPE_NAMES.get(type(f.dataType), f.dataType.simpleString().upper()))
                                   for f in cols], "column_name string, data_type string")
    # ``types`` and ``distinct`` hold one row per column.
    out = types.join(F.broadcast(distinct), "column_name", "left")
    return out.select("column_name", "data_type", F.lit(rows).cast("bigint").alias("row_count"),
                      F.coalesce("non_null", F.lit(0)).cast("bigint").alias("non_null"),
                      F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"))


# ---------------------------------------------------------------- distributions

def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Reviews and share per star rating."""
    return value_shares(_master(spark, root), "rating", "reviews")


def skin_type_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Reviews and share per skin type, missing skin type as its own row."""
    return value_shares(_master(spark, root), "skin_type", "reviews")


def recommend_rate_by_rating(spark: SparkSession, root: str) -> DataFrame:
    """Share recommending per star rating, plus the overall mean rating."""
    per = _master(spark, root).groupBy("rating").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("is_recommended").alias("recommend_rate"),
        F.sum("rating").alias("_sum"))
    whole = Window.partitionBy()
    return per.select("rating", F.col("reviews").cast("bigint"), "recommend_rate",
                      (F.sum("_sum").over(whole) / F.sum("reviews").over(whole)).alias("overall_mean_rating"))


def skin_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per non-null skin type: mean rating, reviews, recommendation rate."""
    return (_master(spark, root).where(F.col("skin_type").isNotNull()).groupBy("skin_type")
            .agg(F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).cast("bigint").alias("reviews"),
                 F.avg("is_recommended").alias("recommend_rate")))


def product_summary_frame(spark: SparkSession, root: str) -> DataFrame:
    m = _master(spark, root).dropna(subset=["product_id", "product_name_final", "brand_name_final"])
    return m.groupBy("product_id", "product_name_final", "brand_name_final").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"), F.avg("rating").alias("mean_rating"),
        F.avg("price_usd_final").alias("mean_price"), F.avg("product_rating").alias("mean_product_rating"),
        F.avg("loves_count").alias("mean_loves"))


def product_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per (product, name, brand): reviews and mean rating, price, catalogue rating, loves."""
    return product_summary_frame(spark, root)


def _top(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank (a distributed top-n,
    then a window over the n kept rows)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def most_reviewed_products(spark: SparkSession, root: str) -> DataFrame:
    """Top ten product groups by number of reviews."""
    order = [F.col("reviews").desc(), "product_id", "product_name_final", "brand_name_final"]
    return _top(product_summary_frame(spark, root), order, 10).select(
        "rank", "product_id", "product_name_final", "brand_name_final", "reviews", "mean_rating")


def top_rated_products(spark: SparkSession, root: str) -> DataFrame:
    """Top ten product groups by mean rating, without and with a 30-review floor."""
    ps = product_summary_frame(spark, root)
    order = [F.col("mean_rating").desc(), F.col("reviews").desc(), "product_id", "product_name_final",
             "brand_name_final"]
    parts = []
    for floor in (1, 30):
        top = _top(ps.where(F.col("reviews") >= floor), order, 10)
        parts.append(top.select(F.lit(floor).alias("min_reviews"), "rank", "product_id", "product_name_final",
                                "brand_name_final", "reviews", "mean_rating"))
    return parts[0].unionByName(parts[1])


def brand_summary(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen brands with most reviews, with mean rating and recommendation rate."""
    per = (_master(spark, root).where(F.col("brand_name_final").isNotNull()).groupBy("brand_name_final")
           .agg(F.count(F.lit(1)).cast("bigint").alias("reviews"), F.avg("rating").alias("mean_rating"),
                F.avg("is_recommended").alias("recommend_rate")))
    return _top(per, [F.col("reviews").desc(), "brand_name_final"], 15).select(
        "rank", "brand_name_final", "reviews", "mean_rating", "recommend_rate")


def _top_values(df: DataFrame, column: str, n: int) -> list[str]:
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return [r[column] for r in counts.orderBy(F.col("_n").desc(), F.col(column)).limit(n).collect()]


def skin_type_category_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Reviews for the top five skin types by the top eight primary categories (0 when none)."""
    master = _master(spark, root)
    skins = _top_values(master, "skin_type", 5)
    cats = _top_values(master, "primary_category", 8)
    grid = spark.createDataFrame([(s, c) for s in skins for c in cats],
                                 "skin_type string, primary_category string")
    counts = (master.where(F.col("skin_type").isin(skins) & F.col("primary_category").isin(cats))
              .groupBy("skin_type", "primary_category").agg(F.count(F.lit(1)).alias("reviews")))
    # At most 5 x 8 rows on each side.
    return grid.join(F.broadcast(counts), ["skin_type", "primary_category"], "left").select(
        "skin_type", "primary_category", F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"))


# ---------------------------------------------------------------- numeric profiles

def length_by_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Body length per rating category: mean, exact quartiles, box-plot whiskers."""
    hist = value_counts(_master(spark, root).withColumn("x", F.col("review_text_length").cast("double")),
                        ["rating_category"], "x")
    q = quantiles_from_counts(hist, ["rating_category"], "x", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    # One row per rating category.
    with_q = hist.join(F.broadcast(q), "rating_category")
    iqr = F.col("q3") - F.col("q1")
    out = with_q.groupBy("rating_category", "n", "q1", "median", "q3").agg(
        (F.sum(F.col("x") * F.col("_count")) / F.sum("_count")).alias("mean_length"),
        F.min(F.when(F.col("x") >= F.col("q1") - 1.5 * iqr, F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= F.col("q3") + 1.5 * iqr, F.col("x"))).alias("upper_whisker"))
    return out.select("rating_category", F.col("n").alias("reviews"), "mean_length", "q1", "median", "q3",
                      "lower_whisker", "upper_whisker")


def numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of main numeric columns."""
    master = _master(spark, root)
    cols = NUMERIC_SUMMARY_COLUMNS
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__std"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    stats = master.agg(*aggs).select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"{c}__n").cast("bigint").alias("n"), F.col(f"{c}__mean").alias("mean"),
        F.col(f"{c}__std").alias("std"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
        for c in cols])))
    long = master.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                     F.col(c).cast("double").alias("x")) for c in cols])))
    q = quantiles_from_counts(value_counts(long, ["column_name"], "x"), ["column_name"], "x",
                              {"q25": 0.25, "q50": 0.5, "q75": 0.75}).drop("n")
    # Both sides hold one row per summarised column.
    out = stats.join(F.broadcast(q), "column_name", "left")
    return out.select("column_name", "n", "mean", "std", "min", "q25", "q50", "q75", "max")


def numeric_correlations(spark: SparkSession, root: str, max_patterns: int = 100_000) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric master columns on
    rows where both are present.

    Rows are grouped by which columns they have (their null pattern); per
    pattern one aggregation sums the values shifted by the column means, their
    cross-products, and keeps each column's minimum and maximum.  Every pair's
    statistics are the sums over the patterns holding both columns, so one pass
    over the data serves all 231 pairs.  Zero variance is detected exactly
    (minimum equals maximum), and correlation is then null."""
    master = _master(spark, root)
    cols = CORRELATION_COLUMNS
    d = len(cols)
    x = [F.col(c).cast("double") for c in cols]
    means = master.agg(*[F.avg(v) for v in x]).first()
    shift = [float(m) if m is not None else 0.0 for m in means]
    z = [F.coalesce(v - F.lit(m), F.lit(0.0)) for v, m in zip(x, shift)]
    pattern = sum((F.when(v.isNotNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, v in enumerate(x)),
                  F.lit(0)).cast("long")
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(z[i]).alias(f"s{i}") for i in range(d)]
    aggs += [F.sum(z[i] * z[j]).alias(f"p{i}_{j}") for i in range(d) for j in range(i, d)]
    aggs += [F.min(x[i]).alias(f"lo{i}") for i in range(d)] + [F.max(x[i]).alias(f"hi{i}") for i in range(d)]
    rows = master.groupBy(pattern.alias("pattern")).agg(*aggs).limit(max_patterns + 1).collect()
    if len(rows) > max_patterns:
        raise ValueError("too many distinct null patterns")
    out = []
    for i in range(d):
        for j in range(d):
            a, b = min(i, j), max(i, j)
            n = sa = sb = saa = sbb = sab = 0.0
            lo_a = lo_b = hi_a = hi_b = None
            for r in rows:
                if (r["pattern"] >> a) & 1 and (r["pattern"] >> b) & 1:
                    n += r["n"]
                    sa += r[f"s{a}"]
                    sb += r[f"s{b}"]
                    saa += r[f"p{a}_{a}"]
                    sbb += r[f"p{b}_{b}"]
                    sab += r[f"p{a}_{b}"]
                    lo_a = r[f"lo{a}"] if lo_a is None else min(lo_a, r[f"lo{a}"])
                    hi_a = r[f"hi{a}"] if hi_a is None else max(hi_a, r[f"hi{a}"])
                    lo_b = r[f"lo{b}"] if lo_b is None else min(lo_b, r[f"lo{b}"])
                    hi_b = r[f"hi{b}"] if hi_b is None else max(hi_b, r[f"hi{b}"])
            corr = None
            if n >= 2 and lo_a != hi_a and lo_b != hi_b:
                if a == b:
                    corr = 1.0
                else:
                    cov = sab - sa * sb / n
                    va, vb = saa - sa * sa / n, sbb - sb * sb / n
                    corr = cov / (va * vb) ** 0.5 if va > 0 and vb > 0 else None
            out.append((cols[i], cols[j], int(n), corr))
    return spark.createDataFrame(out, "col_a string, col_b string, n bigint, corr double")


def review_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Fifty equal-width bins of review body length."""
    return equal_width_bins(_master(spark, root), "review_text_length", 50, "reviews")


def price_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Fifty equal-width bins of the canonical price over review rows."""
    return equal_width_bins(_master(spark, root), "price_usd_final", 50, "reviews")


def seeded_review_sample(spark: SparkSession, root: str, n: int = 1000, seed: int = SEED) -> DataFrame:
    """A repeatable sample of ``n`` master rows: the rows with the smallest
    seeded hash of their review_id (a distributed top-n, independent of
    partitioning)."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("review_id")), 256)
    return (_master(spark, root).withColumn("_key", key).orderBy("_key", "review_id").limit(n)
            .select("review_id", "product_id", "rating", "skin_type", "raw_text"))


def approx_length_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of body length per rating category (rank error <= 1/10,000)."""
    q = F.percentile_approx(F.col("review_text_length").cast("double"), [0.25, 0.5, 0.75], 10_000)
    per = _master(spark, root).groupBy("rating_category").agg(F.count(F.lit(1)).cast("bigint").alias("reviews"),
                                                              q.alias("_q"))
    return per.select("rating_category", "reviews", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q3"))


def approx_distinct_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """Exact review count and approximate distinct reviewers per brand (HyperLogLog++, 1% error)."""
    return (_master(spark, root).where(F.col("brand_name_final").isNotNull()).groupBy("brand_name_final")
            .agg(F.count(F.lit(1)).cast("bigint").alias("reviews"),
                 F.approx_count_distinct("author_id", 0.01).cast("bigint").alias("reviewers")))
