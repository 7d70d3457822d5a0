"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes the session, the documents that the stage before kept, and the
folder of the input tables.  All stages but the last return the columns of
``documents``.  Null and empty texts are documents like any other: they are scored,
copies of each other, and encoded as no tokens.  Repeated rows count as copies, an
empty table passes through, and long texts are handled whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.llm import bpe, exact_dedup, jobs, mixing, near_dedup, quality
from revlens.llm.store import Workspace, bound_batches


@bound_batches
def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    model = quality.fit(docs, jobs.labels(spark, sf_dir))
    return docs.where(quality.score(model, "text") >= quality.KEEP)


@bound_batches
def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


@bound_batches
def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near-duplicates."""
    return near_dedup.drop_copies(docs)


@bound_batches
def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for."""
    return mixing.apply_mix(docs)


@bound_batches
def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return docs.select("doc_id", "lang", "source", bpe.token_column(spark, jobs.vocabulary(spark), "text").alias("tokens"))


STAGES = [
    ("quality", good_documents),
    ("exact copies", distinct_documents),
    ("near copies", dissimilar_documents),
    ("mix", mixed_documents),
    ("encode", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each is stored before the next one reads it."""
    work = Workspace(spark, "corpus")
    docs = jobs.documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
