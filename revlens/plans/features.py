"""Feature jobs: mention aggregates, the model scoring table and what derives from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.config import MIN_REVIEWS, MODEL_FEATURES, N_FOLDS, SEED
from revlens.operators import scoring as S
from revlens.operators.quantiles import equal_width_bins, exact_quantiles
from revlens.plans.common import stage, table
from revlens.plans.mine import mention_facts_frame, prototypes, text_features_frame
from revlens.plans.prepare import review_master_frame
from revlens.session import output_root
from revlens.sources.io import new_version, write_version

SCORING_COLUMNS = S.AGGREGATE_COLUMNS + (
    "relevance_label", "log_review_count", "sqrt_review_count", "rating_x_helped", "rating_x_net",
    "confidence_x_score", "helped_x_confidence", "score_x_log_reviews", "helped_sq", "worsened_sq",
    "concern_enc", "skin_type_enc", "primary_category_enc", "secondary_category_enc", "query_id",
    "query_id_enc",
)


def aggregates_frame(spark: SparkSession, root: str) -> DataFrame:
    return stage(spark, root, "aggregates", lambda: S.product_concern_aggregates(mention_facts_frame(spark, root)))


def _encoded(spark: SparkSession, root: str):
    aggs = aggregates_frame(spark, root)
    vocab = S.encoder_values(aggs)
    vocabulary = S.collect_vocabulary(vocab)
    encoded, q_vocab = S.encode(S.with_features(aggs), vocabulary)
    return encoded.select(*SCORING_COLUMNS), vocab.unionByName(S.query_vocabulary_frame(spark, q_vocab))


def scoring_frame(spark: SparkSession, root: str) -> DataFrame:
    """The model scoring table (stage)."""
    return stage(spark, root, "scoring", lambda: _encoded(spark, root)[0])


def encoders_frame(spark: SparkSession, root: str) -> DataFrame:
    return stage(spark, root, "encoders", lambda: _encoded(spark, root)[1])


def centroids_frame(spark: SparkSession, root: str) -> DataFrame:
    def build() -> DataFrame:
        dim = len(prototypes(spark, root)[0].vector)
        return S.concern_centroids(mention_facts_frame(spark, root), table(spark, root, "text_embeddings"), dim)
    return stage(spark, root, "centroids", build)


def priced_scoring_frame(spark: SparkSession, root: str) -> DataFrame:
    """Scoring rows with the product's median price (stage)."""
    return stage(spark, root, "priced_scoring", lambda: S.attach_median_price(
        scoring_frame(spark, root), review_master_frame(spark, root)))


# ---------------------------------------------------------------- queries

def product_concern_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Mention evidence per product, concern and skin type."""
    return aggregates_frame(spark, root)


def build_scoring_table(spark: SparkSession, root: str) -> DataFrame:
    """Whole feature job: write the scoring table partitioned by concern and its
    encoder vocabularies next to it (one version folder for both)."""
    base = f"{output_root(spark)}/ml_scoring_table"
    version = new_version()
    write_version(encoders_frame(spark, root), f"{base}_encoders", version=version)
    written = write_version(scoring_frame(spark, root), base, partition_by=["concern"], version=version)
    return spark.read.parquet(written).select(*SCORING_COLUMNS)


def feature_encoders(spark: SparkSession, root: str) -> DataFrame:
    """Vocabularies mapping categorical values and query groups to 0-based codes."""
    return encoders_frame(spark, root)


def query_group_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Scoring rows per ranking query group."""
    return (scoring_frame(spark, root).groupBy("query_id", "query_id_enc", "concern", "skin_type")
            .agg(F.count(F.lit(1)).alias("rows")))


def query_group_folds(spark: SparkSession, root: str) -> DataFrame:
    """Whole query groups assigned to five seeded cross-validation folds."""
    return S.group_folds(scoring_frame(spark, root), N_FOLDS, SEED)


def concern_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Unit-length mean text vector per product and concern."""
    return centroids_frame(spark, root)


def attach_median_price(spark: SparkSession, root: str) -> DataFrame:
    """Every scoring row's product median price, gaps filled by the scoring-row median."""
    return priced_scoring_frame(spark, root).select("product_id", "concern", "skin_type", "price_usd_final")


def recommend_facets(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct concerns, skin types and secondary categories offered to callers."""
    return S.facet_values(scoring_frame(spark, root))


def backfill_skin_type(spark: SparkSession, root: str) -> DataFrame:
    """Every mention row with a skin type (looked up only if the column is empty)."""
    out = S.backfill_skin_type(mention_facts_frame(spark, root), text_features_frame(spark, root))
    return out.select("review_id", "concern", "author_id", "product_id", "skin_type")


def brand_concern_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    """Per brand and concern: mentions, reviews, helped and worsened shares, mean rating."""
    m = mention_facts_frame(spark, root).where(F.col("brand_name_final").isNotNull())
    return m.groupBy("brand_name_final", "concern").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("review_id").alias("reviews"),
        F.avg((F.col("effect_label") == "helped").cast("double")).alias("helped_ratio"),
        F.avg((F.col("effect_label") == "worsened").cast("double")).alias("worsened_ratio"),
        F.avg("rating").alias("mean_rating"),
    )


def value_shares(df: DataFrame, column: str, count_name: str) -> DataFrame:
    """Rows and share of all rows per value of ``column`` (null is its own value).

    The share's denominator is a window over the grouped result, which holds one
    row per distinct value."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy())
    return counts.withColumn("share", F.col(count_name) / total)


def effect_label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Mentions and share per detected effect."""
    return value_shares(mention_facts_frame(spark, root), "effect_label", "mentions")


def area_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Mentions and share per detected face area."""
    return value_shares(mention_facts_frame(spark, root), "area", "mentions")


def relevance_label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Scoring rows and share per relevance label."""
    return value_shares(scoring_frame(spark, root), "relevance_label", "rows")


def top_products_per_group(spark: SparkSession, root: str) -> DataFrame:
    """Ten best products by aggregate score per (concern, skin_type) with enough evidence."""
    w = Window.partitionBy("concern", "skin_type").orderBy(F.col("aggregate_score").desc(), F.col("product_id"))
    ranked = (scoring_frame(spark, root).where(F.col("review_count") >= MIN_REVIEWS)
              .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 10))
    return ranked.select("concern", "skin_type", F.col("rank").cast("int"), "product_id", "product_name",
                         "aggregate_score", "review_count", "helped_ratio")


def _mentions_per_product(spark: SparkSession, root: str) -> DataFrame:
    return (mention_facts_frame(spark, root).where(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("n")))


def mentions_per_product_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Mention rows per product, capped at the exact 95th percentile, in 40 bins."""
    per = _mentions_per_product(spark, root)
    cap_row = exact_quantiles(per.withColumn("_g", F.lit(0)), ["_g"], "n", {"p95": 0.95}).first()
    cap = cap_row["p95"] if cap_row is not None else None
    capped = per.select(F.least(F.col("n"), F.lit(cap)).alias("n")) if cap is not None else per
    return equal_width_bins(capped, "n", 40, "products")


def approx_mentions_per_product_p95(spark: SparkSession, root: str) -> DataFrame:
    """Number of products and an approximate 95th percentile of mentions per product."""
    per = _mentions_per_product(spark, root)
    return per.agg(F.count(F.lit(1)).cast("bigint").alias("products"),
                   F.percentile_approx("n", 0.95, 10_000).cast("double").alias("p95"))


def low_variance_features(spark: SparkSession, root: str, threshold: float = 0.001) -> DataFrame:
    """Population variance of every model feature, flagged below ``threshold``."""
    sc = scoring_frame(spark, root)
    row = sc.agg(*[F.var_pop(F.col(f).cast("double")).alias(f) for f in MODEL_FEATURES])
    items = [F.struct(F.lit(f).alias("feature"), F.col(f).alias("variance")) for f in MODEL_FEATURES]
    return (row.select(F.inline(F.array(*items)))
            .withColumn("flagged", F.coalesce(F.col("variance") < F.lit(threshold), F.lit(False))))
