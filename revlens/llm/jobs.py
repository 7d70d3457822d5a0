"""Corpus jobs over stored tables: each takes the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import bpe, chat, divergence, exact_dedup, filter_audit, fingerprints, mixing, near_dedup, perplexity, ppm, quality, sharding, toxicity

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def vocabulary(spark: SparkSession, folder: str | None = None) -> list[bytes]:
    """Tokens of the vocabulary in ``folder`` (default: TOKENIZER_DIR)."""
    return bpe.read_ranks(spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def _fold(folds: int):
    """Number from 0 to ``folds`` - 1 that the doc_id decides; documents with 0 are held out."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def labels(spark: SparkSession, root: str) -> DataFrame:
    """Labels to learn from: those of documents that are not held out."""
    return spark.read.parquet(f"{root.rstrip('/')}/labels.parquet").where(_fold(5) != 0)


def _scored(texts: DataFrame, score, threshold: float) -> DataFrame:
    return (texts.select("doc_id", (_fold(5) == 0).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is good, and whether it is kept."""
    texts = documents(spark, root)
    return _scored(texts, quality.score(quality.fit(texts, labels(spark, root)), "text"), quality.KEEP)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is toxic."""
    texts = documents(spark, root)
    return _scored(texts, toxicity.score(toxicity.fit(texts, labels(spark, root)), "text"), 0.5)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document a mix of the sources takes."""
    return mixing.mix(documents(spark, root))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.find_copies(documents(spark, root))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every text, encoded and decoded again."""
    return bpe.round_trip(documents(spark, root), vocabulary(spark))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Plain counts of every document and whether rules and perplexity keep it."""
    return perplexity.judge(documents(spark, root))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document; a tenth of them is not learned from."""
    held_out = _fold(10) == 0
    scores = ppm.score(documents(spark, root), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of near-duplicates."""
    return near_dedup.find_groups(documents(spark, root))


def even_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document."""
    return sharding.assign(documents(spark, root))


def chat_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Chat training rows for every speaker of every conversation."""
    return chat.perspectives(spark.read.parquet(f"{root.rstrip('/')}/conversations.parquet"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, before and after an edit, and how alike they are."""
    return fingerprints.compare(documents(spark, root))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five plain filters remove from each language, in every order they could run in."""
    marks = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    return filter_audit.audit(filter_audit.judge(documents(spark, root), marks))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How much the sources of each language differ in their terms, and which terms mark each source."""
    return divergence.audit(documents(spark, root))
