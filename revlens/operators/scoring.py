"""Scoring: mention evidence per (product, concern, skin type) and model features.

All groupings here are algebraic (sums, counts, minimums), so Spark aggregates
them partially on the map side and a product holding a tenth of all mentions
reaches the shuffle as one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.config import EFFECT_WEIGHTS, N_FOLDS, SEED
from revlens.operators.joins import lookup_join
from revlens.operators.quantiles import exact_quantiles

UNKNOWN = "Unknown"
ENCODED_COLUMNS = ("concern", "skin_type", "primary_category", "secondary_category")
MAX_VOCABULARY = 1_000_000
AGGREGATE_COLUMNS = (
    "product_id", "concern", "skin_type", "product_name", "brand_name", "primary_category",
    "secondary_category", "mean_weighted_score", "mean_rating", "review_count", "helped_count",
    "worsened_count", "mean_confidence", "review_count_bonus", "helped_ratio", "worsened_ratio",
    "net_effect_ratio", "aggregate_score",
)


def effect_weight(effect: Column) -> Column:
    out = F.lit(0.0)
    for label, w in reversed(list(EFFECT_WEIGHTS.items())):
        out = F.when(effect == label, F.lit(w)).otherwise(out)
    return out


def weighted_score(rating: Column, effect: Column, confidence: Column) -> Column:
    """(rating - 1) / 4 * effect weight * confidence; a missing rating counts as 3."""
    r = F.coalesce(rating, F.lit(3.0))
    return (r - F.lit(1.0)) / F.lit(4.0) * effect_weight(effect) * confidence


def product_concern_aggregates(mentions: DataFrame) -> DataFrame:
    """Mention evidence per (product_id, concern, skin_type)."""
    rows = (mentions.where(F.col("product_id").isNotNull())
            .withColumn("skin_type", F.coalesce(F.col("skin_type"), F.lit(UNKNOWN)))
            .withColumn("_r", F.coalesce(F.col("rating"), F.lit(3.0)))
            .withColumn("_ws", weighted_score(F.col("rating"), F.col("effect_label"), F.col("concern_confidence"))))
    agg = rows.groupBy("product_id", "concern", "skin_type").agg(
        F.min("product_name_final").alias("product_name"),
        F.min("brand_name_final").alias("brand_name"),
        F.min("primary_category").alias("primary_category"),
        F.min("secondary_category").alias("secondary_category"),
        F.avg("_ws").alias("mean_weighted_score"),
        F.avg("_r").alias("mean_rating"),
        F.count(F.lit(1)).alias("review_count"),
        F.count_if(F.col("effect_label") == "helped").alias("helped_count"),
        F.count_if(F.col("effect_label") == "worsened").alias("worsened_count"),
        F.avg("concern_confidence").alias("mean_confidence"),
    )
    n = F.col("review_count").cast("double")
    agg = agg.withColumns({
        "review_count_bonus": F.log1p(n) / F.lit(10.0),
        "helped_ratio": F.col("helped_count") / F.greatest(n, F.lit(1.0)),
        "worsened_ratio": F.col("worsened_count") / F.greatest(n, F.lit(1.0)),
    }).withColumns({
        "net_effect_ratio": F.col("helped_ratio") - F.col("worsened_ratio"),
        "aggregate_score": F.col("mean_weighted_score") + F.col("review_count_bonus"),
    })
    return agg.select(*AGGREGATE_COLUMNS)


def relevance_label(helped: Column, worsened: Column, rating: Column) -> Column:
    """Graded relevance from effect ratios and mean rating; first rule wins."""
    return (F.when((worsened > 0.30) | (helped < 0.10), F.lit(0))
            .when(helped < 0.35, F.lit(1))
            .when(helped < 0.60, F.lit(2))
            .when(rating >= 3.5, F.lit(3))
            .otherwise(F.lit(1)))


def with_features(agg: DataFrame) -> DataFrame:
    """Relevance label and interaction features of the aggregates."""
    c = F.col
    out = agg.withColumns({
        "relevance_label": relevance_label(c("helped_ratio"), c("worsened_ratio"), c("mean_rating")),
        "log_review_count": F.log1p(c("review_count").cast("double")),
        "sqrt_review_count": F.sqrt(c("review_count").cast("double")),
        "rating_x_helped": c("mean_rating") * c("helped_ratio"),
        "rating_x_net": c("mean_rating") * c("net_effect_ratio"),
        "confidence_x_score": c("mean_confidence") * c("mean_weighted_score"),
        "helped_x_confidence": c("helped_ratio") * c("mean_confidence"),
        "helped_sq": c("helped_ratio") * c("helped_ratio"),
        "worsened_sq": c("worsened_ratio") * c("worsened_ratio"),
    })
    return out.withColumn("score_x_log_reviews", c("mean_weighted_score") * c("log_review_count"))


def encoder_values(agg: DataFrame) -> DataFrame:
    """(column_name, value, code) for the four categorical columns: null is
    'Unknown', values sorted in binary order, codes from 0.

    The vocabulary holds one row per distinct category value, so the window
    that numbers it works on a few rows per column."""
    long = agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(UNKNOWN)).alias("value"))
        for c in ENCODED_COLUMNS]))).distinct()
    code = F.row_number().over(Window.partitionBy("column_name").orderBy("value")) - 1
    return long.withColumn("code", code.cast("int"))


def collect_vocabulary(vocab: DataFrame) -> dict[str, dict[str, int]]:
    rows = vocab.limit(MAX_VOCABULARY + 1).collect()
    if len(rows) > MAX_VOCABULARY:
        raise ValueError("categorical vocabulary too large to encode in expressions")
    out: dict[str, dict[str, int]] = {}
    for r in rows:
        out.setdefault(r["column_name"], {})[r["value"]] = r["code"]
    return out


def _lookup(mapping: dict[str, int], key: Column) -> Column:
    if not mapping:
        return F.lit(None).cast("int")
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(int(v))]
    return F.try_element_at(F.create_map(*pairs), key).cast("int")


def query_id(concern_code: Column, skin_code: Column) -> Column:
    return F.concat(concern_code.cast("string"), F.lit("_"), skin_code.cast("string"))


def encode(agg: DataFrame, vocabulary: dict[str, dict[str, int]]) -> tuple[DataFrame, dict[str, int]]:
    """Add the four *_enc codes, query_id and its code; return the query vocabulary too."""
    enc = {f"{c}_enc": _lookup(vocabulary.get(c, {}), F.coalesce(F.col(c), F.lit(UNKNOWN)))
           for c in ENCODED_COLUMNS}
    out = agg.withColumns(enc).withColumn("query_id", query_id(F.col("concern_enc"), F.col("skin_type_enc")))
    ids = sorted({query_id_text(vocabulary["concern"][c], vocabulary["skin_type"][s])
                  for c, s in _pairs(agg)})
    q_vocab = {q: i for i, q in enumerate(ids)}
    return out.withColumn("query_id_enc", _lookup(q_vocab, F.col("query_id"))), q_vocab


def query_id_text(concern_code: int, skin_code: int) -> str:
    return f"{concern_code}_{skin_code}"


def _pairs(agg: DataFrame) -> list[tuple[str, str]]:
    rows = (agg.select(F.coalesce("concern", F.lit(UNKNOWN)).alias("c"),
                       F.coalesce("skin_type", F.lit(UNKNOWN)).alias("s"))
            .distinct().limit(MAX_VOCABULARY + 1).collect())
    if len(rows) > MAX_VOCABULARY:
        raise ValueError("too many query groups to encode in expressions")
    return [(r["c"], r["s"]) for r in rows]


def query_vocabulary_frame(spark, q_vocab: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([("query_id", k, v) for k, v in sorted(q_vocab.items(), key=lambda kv: kv[1])],
                                 "column_name string, value string, code int")


def group_folds(scoring: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED) -> DataFrame:
    """(query_id, fold, rows): whole query groups shuffled by a seeded hash and
    cut into ``n_folds`` consecutive folds, larger folds first.

    The window runs over distinct query groups only (one row per group)."""
    groups = scoring.groupBy("query_id").agg(F.count(F.lit(1)).alias("rows"))
    order = Window.orderBy(F.md5(F.concat(F.lit(f"{seed}:"), F.col("query_id"))), "query_id")
    return groups.select("query_id", (F.ntile(n_folds).over(order) - 1).cast("int").alias("fold"),
                         F.col("rows").cast("bigint"))


def concern_centroids(mentions: DataFrame, embeddings: DataFrame, dim: int) -> DataFrame:
    """Unit-length mean text vector per (product_id, concern) over its mentions.

    Mentions are first counted per (product, concern, text hash), which folds
    repeated bodies together, then joined to the vector cache and summed per
    position in one algebraic aggregation."""
    pairs = (mentions.where(F.col("product_id").isNotNull())
             .groupBy("product_id", "concern", "text_md5").agg(F.count(F.lit(1)).alias("_w")))
    vectors = embeddings.select("text_md5", "vector").dropDuplicates(["text_md5"])
    joined = lookup_join(pairs, vectors, ["text_md5"], "inner")
    sums = [F.sum(F.col("_w") * F.try_element_at("vector", F.lit(i + 1)).cast("double")).alias(f"_s{i}")
            for i in range(dim)]
    agg = joined.groupBy("product_id", "concern").agg(F.sum("_w").alias("n_vectors"), *sums)
    mean = [F.col(f"_s{i}") / F.col("n_vectors") for i in range(dim)]
    norm = F.sqrt(sum((m * m for m in mean[1:]), mean[0] * mean[0]))
    unit = [F.when(norm == 0, m).otherwise(m / norm).cast("float") for m in mean]
    return agg.select("product_id", "concern", F.array(*unit).alias("vector"),
                      F.col("n_vectors").cast("bigint"))


def product_median_price(master: DataFrame) -> DataFrame:
    """(product_id, price): median of the product's non-null prices over review rows."""
    q = exact_quantiles(master.select("product_id", "price_usd_final"), ["product_id"], "price_usd_final",
                        {"price": 0.5})
    return q.select("product_id", "price")


def attach_median_price(scoring: DataFrame, master: DataFrame) -> DataFrame:
    """Scoring rows with ``price_usd_final``: the product's median price, or where
    it has none, the median over priced scoring rows (each scoring row once)."""
    prices = product_median_price(master)
    priced = lookup_join(scoring, prices, ["product_id"], "left")
    fill = (exact_quantiles(priced.select("price").withColumn("_g", F.lit(0)), ["_g"], "price", {"m": 0.5})
            .first())
    fill_value = fill["m"] if fill is not None else None
    return priced.withColumn("price_usd_final",
                             F.coalesce(F.col("price"), F.lit(fill_value).cast("double"))).drop("price")


def backfill_skin_type(mentions: DataFrame, features: DataFrame) -> DataFrame:
    """Mentions with a skin type for every row.  Only when no mention row has a
    skin type is it looked up by (author_id, product_id) in the text features;
    remaining nulls become 'Unknown'."""
    has_any = mentions.where(F.col("skin_type").isNotNull()).limit(1).count() > 0
    if has_any:
        return mentions.withColumn("skin_type", F.coalesce(F.col("skin_type"), F.lit(UNKNOWN)))
    lookup = (features.where(F.col("skin_type").isNotNull())
              .groupBy("author_id", "product_id").agg(F.max("skin_type").alias("_st")))
    joined = lookup_join(mentions, lookup, ["author_id", "product_id"], "left")
    return joined.withColumn("skin_type", F.coalesce(F.col("_st"), F.lit(UNKNOWN))).drop("_st")


def facet_values(scoring: DataFrame) -> DataFrame:
    """(facet, value, position): sorted distinct concerns, skin types and
    secondary categories offered to callers."""
    long = scoring.select(F.inline(F.array(
        F.struct(F.lit("concern").alias("facet"), F.col("concern").alias("value")),
        F.struct(F.lit("skin_type").alias("facet"), F.col("skin_type").alias("value")),
        F.struct(F.lit("category").alias("facet"), F.col("secondary_category").alias("value")),
    ))).where(F.col("value").isNotNull()).distinct()
    pos = F.row_number().over(Window.partitionBy("facet").orderBy("value")) - 1
    return long.withColumn("position", pos.cast("int"))
