"""Preparation: typed views of the raw exports and the two master tables.

The review master is built so that its only shuffle-heavy steps are keyed on
review content, never on product:

1. reviews are null-tokened and filtered (map only);
2. repeated reviews are removed with a grouping on all review columns, which is
   partially aggregated on the map side, so even a review copied millions of
   times reaches the shuffle once per task;
3. the deduplicated catalogue is joined by ``lookup_join`` (broadcast when its
   size is proven small, salted otherwise), so the product holding a tenth of
   all reviews never lands in one task.

Deduplicating both inputs before the join equals deduplicating the joined rows:
two joined rows are equal exactly when their review parts and their catalogue
parts are equal.  Parsing follows deduplication, so it runs on fewer rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.parsing import null_tokens, parse_flag, parse_number, parse_timestamp
from revlens.functions.text import raw_text, rating_category
from revlens.operators.joins import lookup_join
from revlens.sources.tables import CATALOG_COLUMNS, REVIEW_COLUMNS

REVIEW_NUMBERS = ("rating", "is_recommended", "helpfulness", "total_feedback_count",
                  "total_neg_feedback_count", "total_pos_feedback_count", "price_usd")
CATALOG_NUMBERS = ("brand_id", "loves_count", "rating", "reviews", "price_usd", "value_price_usd",
                   "sale_price_usd", "child_count", "child_max_price", "child_min_price")
CATALOG_FLAGS = ("limited_edition", "new", "online_only", "out_of_stock", "retailer_exclusive")

REVIEW_MASTER_COLUMNS = (
    "review_id", "author_id", "product_id", "product_name_final", "brand_name_final", "rating",
    "rating_category", "is_recommended", "helpfulness", "total_feedback_count",
    "total_neg_feedback_count", "total_pos_feedback_count", "submission_time", "review_title",
    "review_text", "raw_text", "review_text_length", "raw_text_length", "has_title", "skin_tone",
    "eye_color", "skin_type", "hair_color", "price_usd_final", "brand_id", "loves_count",
    "product_rating", "product_review_count", "size", "variation_type", "variation_value",
    "ingredients", "limited_edition", "new", "online_only", "out_of_stock", "retailer_exclusive",
    "highlights", "primary_category", "secondary_category", "tertiary_category", "child_count",
    "child_max_price", "child_min_price",
)


def typed_reviews(raw: DataFrame) -> DataFrame:
    """Every review row with missing-value spellings as NULL and numbers and
    dates parsed; text columns stay as exported.  Row count is unchanged."""
    cols = []
    for name in raw.columns:
        if name in REVIEW_NUMBERS:
            cols.append(parse_number(null_tokens(name)).alias(name))
        elif name == "submission_time":
            cols.append(parse_timestamp(null_tokens(name)).alias(name))
        elif name == "source_file":
            cols.append(F.col(name))
        else:
            cols.append(null_tokens(name).alias(name))
    return raw.select(cols)


def typed_catalog(raw: DataFrame) -> DataFrame:
    """Every catalogue row with numbers parsed and flags as 0/1 integers
    (0 when missing or unparsable, so 'yes' is 0)."""
    cols = []
    for name in raw.columns:
        if name in CATALOG_NUMBERS:
            cols.append(parse_number(null_tokens(name)).alias(name))
        elif name in CATALOG_FLAGS:
            cols.append(parse_flag(null_tokens(name)).alias(name))
        elif name not in CATALOG_COLUMNS:
            cols.append(F.col(name))
        else:
            cols.append(null_tokens(name).alias(name))
    return raw.select(cols)


def required_fields_missing(reviews: DataFrame) -> tuple:
    """Conditions, in check order, that drop a review from the master."""
    return (
        ("missing_product_id", null_tokens("product_id").isNull()),
        ("missing_review_text", null_tokens("review_text").isNull()),
        ("missing_rating", parse_number(null_tokens("rating")).isNull()),
    )


def rejected_reviews(raw: DataFrame) -> DataFrame:
    """Raw review rows the master drops, with the first failing check as reason."""
    checks = required_fields_missing(raw)
    reason = F.lit(None).cast("string")
    for label, cond in reversed(checks):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    return (raw.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("source_file", "author_id", "product_id", "rating", "review_text",
                    "submission_time", "reason"))


def content_cells(columns: list[str]) -> Column:
    """The row's text cells, each written as ``<length>:<text>`` or ``-`` for NULL
    and joined by ``|``: unambiguous, and the same on every run and in any engine
    that counts characters as code points."""
    parts = ", ".join(f"coalesce(concat(cast(length(`{c}`) AS STRING), ':', `{c}`), '-')" for c in columns)
    return F.expr(f"concat_ws('|', {parts})")


def catalog_details(catalog: DataFrame) -> DataFrame:
    """What a review takes from its catalogue row (cells named ``cat_...``), parsed once per product.

    ``cat_cells`` are the ``content_cells`` of the row without its ``product_id``."""
    parsed = {"product_rating": parse_number("cat_rating"), "product_review_count": parse_number("cat_reviews"),
              "cat_cells": content_cells([f"cat_{c}" for c in CATALOG_COLUMNS if c != "product_id"])}
    for c in ("brand_id", "loves_count", "child_count", "child_max_price", "child_min_price"):
        parsed[c] = parse_number(f"cat_{c}")
    for c in ("size", "variation_type", "variation_value", "ingredients", "highlights", "primary_category",
              "secondary_category", "tertiary_category"):
        parsed[c] = F.col(f"cat_{c}")
    for c in CATALOG_FLAGS:
        parsed[c] = parse_flag(f"cat_{c}")
    return catalog.select("product_id", "cat_product_name", "cat_brand_name", "cat_price_usd",
                          *[value.alias(name) for name, value in parsed.items()])


def review_master(raw_reviews: DataFrame, raw_catalog: DataFrame,
                  max_broadcast_rows: int | None = None) -> DataFrame:
    """Join reviews to the catalogue, filter, deduplicate, parse, derive text fields.

    Rows are compared on their cells after missing-value spellings become NULL;
    parsing happens after deduplication, on fewer rows.  ``review_id`` is the
    SHA-256 (hex) of the joined cells (the export file name aside), so the same
    content gets the same id on every run.
    """
    reviews = (raw_reviews.select(*[null_tokens(c).alias(c) for c in REVIEW_COLUMNS])
               .where(F.col("product_id").isNotNull() & F.col("review_text").isNotNull()
                      & parse_number("rating").isNotNull())
               .distinct())
    catalog = raw_catalog.select(*[null_tokens(c).alias(c if c == "product_id" else f"cat_{c}")
                                   for c in CATALOG_COLUMNS]).distinct()
    kwargs = {} if max_broadcast_rows is None else {"max_broadcast_rows": max_broadcast_rows}
    joined = lookup_join(reviews, catalog_details(catalog), ["product_id"], "left", **kwargs)

    no_product = "|".join("-" for c in CATALOG_COLUMNS if c != "product_id")
    identity = F.sha2(F.concat_ws("|", content_cells(list(REVIEW_COLUMNS)), F.coalesce("cat_cells", F.lit(no_product))), 256)
    title = F.coalesce(F.col("review_title"), F.lit(""))
    price_text = F.coalesce(F.col("cat_price_usd"), F.col("price_usd"))
    derived = {
        "review_id": identity,
        "product_name_final": F.coalesce("cat_product_name", "product_name"),
        "brand_name_final": F.coalesce("cat_brand_name", "brand_name"),
        "review_title": title,
        "raw_text": raw_text(title, "review_text"),
        "review_text_length": F.length("review_text").cast("int"),
        "has_title": (F.length(title) > 0).cast("int"),
        "price_usd_final": parse_number(price_text),
        "submission_time": parse_timestamp("submission_time"),
    }
    for c in ("rating", "is_recommended", "helpfulness", "total_feedback_count", "total_neg_feedback_count",
              "total_pos_feedback_count"):
        derived[c] = parse_number(c)
    for c in CATALOG_FLAGS:
        derived[c] = F.coalesce(c, F.lit(0).cast("bigint"))
    out = joined.withColumns(derived)
    out = out.withColumns({"rating_category": rating_category("rating"),
                           "raw_text_length": F.length("raw_text").cast("int")})
    return out.select(*REVIEW_MASTER_COLUMNS)


def product_master(raw_catalog: DataFrame) -> DataFrame:
    """The catalogue as stored, with conflicting columns renamed and canonical
    name, brand and price copies; no parsing, no deduplication."""
    renamed = raw_catalog.select(*CATALOG_COLUMNS).withColumnsRenamed({
        "product_name": "product_name_meta", "brand_name": "brand_name_meta",
        "price_usd": "price_usd_meta", "rating": "product_rating", "reviews": "product_review_count",
    })
    return renamed.withColumns({
        "product_name_final": F.col("product_name_meta"),
        "brand_name_final": F.col("brand_name_meta"),
        "price_usd_final": F.col("price_usd_meta"),
    })
