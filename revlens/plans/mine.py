"""Mining jobs: tag each review with the concerns it mentions.

Rule labels come from the lexicon, semantic labels from cached text vectors
compared with concern prototypes.  The per-review stage (texts plus the rule and
semantic arrays) is computed once and shared by every mining report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import mining as M
from revlens.plans.common import stage, table
from revlens.plans.prepare import review_master_frame
from revlens.session import output_root
from revlens.sources.io import write_version

REVIEW_ATTRIBUTES = (
    "review_id", "author_id", "product_id", "product_name_final", "brand_name_final", "rating",
    "rating_category", "is_recommended", "skin_type", "primary_category", "secondary_category",
    "review_title", "review_text", "raw_text", "review_text_length", "raw_text_length", "has_title",
)
MENTION_COLUMNS = (
    "review_id", "author_id", "product_id", "product_name_final", "brand_name_final", "skin_type",
    "rating", "rating_category", "is_recommended", "primary_category", "secondary_category",
    "raw_text", "normalized_text", "clean_text", "concern", "matched_phrase", "local_context",
    "effect_label", "area", "matched_by_rule_based", "matched_by_semantic", "semantic_hit",
    "concern_confidence",
)
MENTION_TEXTS = ("raw_text", "normalized_text", "clean_text", "local_context")
TEXT_FEATURE_COLUMNS = (
    "review_id", "author_id", "product_id", "product_name_final", "brand_name_final", "rating",
    "rating_category", "is_recommended", "skin_type", "primary_category", "secondary_category",
    "review_title", "review_text", "raw_text", "normalized_text", "clean_text", "review_text_length",
    "raw_text_length", "has_title", "rule_based_concerns", "semantic_concerns", "final_concerns",
    "concern_count",
)


def lexicon_labels(spark: SparkSession, root: str) -> dict[str, list[M.Label]]:
    lexicon = table(spark, root, "concern_lexicon")
    return {kind: M.load_labels(lexicon, kind) for kind in ("concern", "effect", "area")}


def prototypes(spark: SparkSession, root: str) -> list[M.Prototype]:
    return M.load_prototypes(table(spark, root, "concern_prototypes"))


def text_frame(spark: SparkSession, root: str) -> DataFrame:
    """Master rows with non-empty raw text and their normalised and cleaned text."""
    master = review_master_frame(spark, root).select(*REVIEW_ATTRIBUTES)
    return M.with_texts(master)


def tagged_reviews_frame(spark: SparkSession, root: str) -> DataFrame:
    """Per review: texts, ``rule`` matches and ``semantic`` tags (stage)."""
    def build() -> DataFrame:
        labels = lexicon_labels(spark, root)
        texts = text_frame(spark, root)
        tags = M.semantic_tags_by_text(texts, table(spark, root, "text_embeddings"), prototypes(spark, root))
        return M.with_rule_matches(M.attach_semantic_tags(texts, tags), labels["concern"])
    return stage(spark, root, "tagged_reviews", build)


def mentions_frame(spark: SparkSession, root: str) -> DataFrame:
    """One row per (review, concern) mention, plus the body's ``text_md5``; read off the tagged reviews."""
    labels = lexicon_labels(spark, root)
    rows = M.mention_rows(tagged_reviews_frame(spark, root), labels["effect"], labels["area"])
    return rows.select(*MENTION_COLUMNS, "text_md5")


def mention_facts_frame(spark: SparkSession, root: str) -> DataFrame:
    """Mentions without their texts, which would take most of the space (stage)."""
    return stage(spark, root, "mention_facts", lambda: mentions_frame(spark, root).drop(*MENTION_TEXTS))


def text_features_frame(spark: SparkSession, root: str) -> DataFrame:
    return M.text_feature_labels(tagged_reviews_frame(spark, root)).select(*TEXT_FEATURE_COLUMNS)


# ---------------------------------------------------------------- queries

def normalize_review_text(spark: SparkSession, root: str) -> DataFrame:
    """Normalised text (for embedding) and letters-only text (for matching)."""
    return text_frame(spark, root).select("review_id", "raw_text", "normalized_text", "clean_text")


def rule_concern_matches(spark: SparkSession, root: str) -> DataFrame:
    """First lexicon phrase per (review, concern) found in the cleaned text."""
    return M.rule_match_rows(tagged_reviews_frame(spark, root)).select("review_id", "concern", "matched_phrase")


def mention_context_labels(spark: SparkSession, root: str) -> DataFrame:
    """Six-token context of each rule match and the effect and area it names."""
    labels = lexicon_labels(spark, root)
    rows = M.label_context(M.rule_match_rows(tagged_reviews_frame(spark, root)), labels["effect"], labels["area"])
    return rows.select("review_id", "concern", "matched_phrase", "local_context", "effect_label", "area")


def semantic_concern_tags(spark: SparkSession, root: str) -> DataFrame:
    """Concerns whose prototype is close to the review's cached text vector."""
    return (tagged_reviews_frame(spark, root).select("review_id", F.inline("semantic"))
            .select("review_id", "concern", "concern_order", "score"))


def embed_review_text(spark: SparkSession, root: str) -> DataFrame:
    """Encode each distinct normalised review text once into a unit-length vector
    (built-in hashed encoder; see ``revlens.operators.mining.embed_texts``)."""
    dim = len(prototypes(spark, root)[0].vector)
    return M.embed_texts(text_frame(spark, root), "normalized_text", dim=dim)


def build_review_text_features(spark: SparkSession, root: str) -> DataFrame:
    """Per review: texts plus rule, semantic and final label lists; written as a table."""
    df = text_features_frame(spark, root)
    target = f"{output_root(spark)}/review_text_features"
    return spark.read.parquet(write_version(df, target))


def coverage(features: DataFrame) -> DataFrame:
    """Shares of reviews with rule labels, any label, and semantic labels only."""
    has_rule = F.size("rule_based_concerns") > 0
    has_final = F.size("final_concerns") > 0
    sem_only = (F.size("semantic_concerns") > 0) & ~has_rule
    return features.agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(has_rule.cast("double")).alias("rule_coverage"),
        F.avg(has_final.cast("double")).alias("final_coverage"),
        F.avg(sem_only.cast("double")).alias("semantic_only_share"),
    ).withColumn("no_label_share", F.lit(1.0) - F.col("final_coverage"))


def concern_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of reviews with at least one rule label, any final label, semantic only."""
    return coverage(text_features_frame(spark, root))


def concern_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per concern by rule and by final labels, every prototype concern
    listed (zero counts included).  One aggregation pass, no join."""
    features = text_features_frame(spark, root)
    concerns = [p.concern for p in prototypes(spark, root)]
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(concerns):
        aggs.append(F.count_if(F.array_contains("rule_based_concerns", F.lit(c))).alias(f"r{i}"))
        aggs.append(F.count_if(F.array_contains("final_concerns", F.lit(c))).alias(f"f{i}"))
    counts = features.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("concern"), F.col(f"r{i}").cast("bigint").alias("rule_reviews"),
                     F.col(f"f{i}").cast("bigint").alias("final_reviews"),
                     F.try_divide(F.col(f"f{i}").cast("double"), F.col("n")).alias("final_share"))
            for i, c in enumerate(concerns)]
    return counts.select(F.inline(F.array(*rows)))


def mine_review_concerns(spark: SparkSession, root: str) -> DataFrame:
    """Whole mining job: write the mention table and the text-feature table, and
    return the mentions as read back (coverage is available from
    ``concern_coverage``)."""
    mentions = mentions_frame(spark, root).select(*MENTION_COLUMNS)
    base = output_root(spark)
    written = write_version(mentions, f"{base}/review_concern_level")
    write_version(text_features_frame(spark, root), f"{base}/review_text_features")
    return spark.read.parquet(written)
