"""Preparation jobs: typed inputs, the review and product masters, rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.functions.parsing import null_tokens
from revlens.operators import prepare as P
from revlens.plans.common import stage, table
from revlens.session import output_root
from revlens.sources.io import write_version
from revlens.sources.tables import CATALOG_COLUMNS, REVIEW_COLUMNS, read_csv_exports

TYPED_REVIEW_COLUMNS = (
    "source_file", "author_id", "rating", "is_recommended", "helpfulness", "total_feedback_count",
    "total_neg_feedback_count", "total_pos_feedback_count", "submission_time", "review_text",
    "review_title", "skin_type", "product_id", "price_usd",
)
TYPED_CATALOG_COLUMNS = (
    "product_id", "product_name", "brand_id", "brand_name", "loves_count", "rating", "reviews",
    "price_usd", "value_price_usd", "sale_price_usd", "limited_edition", "new", "online_only",
    "out_of_stock", "retailer_exclusive", "primary_category", "secondary_category",
    "tertiary_category", "child_count", "child_max_price", "child_min_price",
)


def review_master_frame(spark: SparkSession, root: str) -> DataFrame:
    """The review master for the inputs under ``root`` (computed once per session)."""
    return stage(spark, root, "review_master", lambda: P.review_master(
        table(spark, root, "product_reviews"), table(spark, root, "product_catalog")))


def build_review_master(spark: SparkSession, root: str) -> DataFrame:
    """Whole preparation job: write the review master as a new table version
    (readers see the previous version until the write commits) and return the
    rows as read back."""
    df = review_master_frame(spark, root)
    target = f"{output_root(spark)}/review_master"
    return spark.read.parquet(write_version(df, target))


def build_product_master(spark: SparkSession, root: str) -> DataFrame:
    """Write the product master (catalogue text, renamed, with canonical copies)."""
    df = P.product_master(table(spark, root, "product_catalog"))
    target = f"{output_root(spark)}/product_master"
    return spark.read.parquet(write_version(df, target))


def typed_product_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue with numbers and flags parsed; repeats kept."""
    return P.typed_catalog(table(spark, root, "product_catalog")).select(*TYPED_CATALOG_COLUMNS)


def typed_review_rows(spark: SparkSession, root: str) -> DataFrame:
    """All review export rows as one typed table, repeats and source file kept."""
    return P.typed_reviews(table(spark, root, "product_reviews")).select(*TYPED_REVIEW_COLUMNS)


def rejected_review_rows(spark: SparkSession, root: str) -> DataFrame:
    """Review rows the master drops, with the reason, for data-quality follow-up."""
    return P.rejected_reviews(table(spark, root, "product_reviews"))


def land_csv_exports(spark: SparkSession, reviews: str, catalog: str) -> DataFrame:
    """Land the CSV exports below two folders as the tables ``landed_reviews`` and ``landed_catalog``; returns the reviews.

    Cells stay text; only missing-value spellings become null."""
    landed = {}
    for name, folder, columns in (("landed_reviews", reviews, REVIEW_COLUMNS), ("landed_catalog", catalog, CATALOG_COLUMNS)):
        rows = read_csv_exports(spark, folder, columns)
        cells = rows.select("source_file", *[null_tokens(column).alias(column) for column in columns])
        landed[name] = spark.read.parquet(write_version(cells if name == "landed_reviews" else cells.drop("source_file"), f"{output_root(spark)}/{name}"))
    return landed["landed_reviews"]
