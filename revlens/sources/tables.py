"""Declared schemas and readers for the workload's input tables.

Review exports and the catalogue are landed as text (every column STRING), so
they are read with an all-string schema and parsed by ``revlens.functions``.
Readers fail when a declared column is missing instead of silently filling it.
"""

from __future__ import annotations

import csv
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REVIEW_COLUMNS = (
    "author_id", "rating", "is_recommended", "helpfulness", "total_feedback_count",
    "total_neg_feedback_count", "total_pos_feedback_count", "submission_time", "review_text",
    "review_title", "skin_tone", "eye_color", "skin_type", "hair_color", "product_id",
    "product_name", "brand_name", "price_usd",
)
CATALOG_COLUMNS = (
    "product_id", "product_name", "brand_id", "brand_name", "loves_count", "rating", "reviews",
    "size", "variation_type", "variation_value", "variation_desc", "ingredients", "price_usd",
    "value_price_usd", "sale_price_usd", "limited_edition", "new", "online_only", "out_of_stock",
    "retailer_exclusive", "highlights", "primary_category", "secondary_category",
    "tertiary_category", "child_count", "child_max_price", "child_min_price",
)


def _text_schema(names) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


VECTOR = T.ArrayType(T.FloatType())

SCHEMAS: dict[str, T.StructType] = {
    "product_reviews": _text_schema(REVIEW_COLUMNS + ("source_file",)),
    "product_catalog": _text_schema(CATALOG_COLUMNS),
    "concern_lexicon": T.StructType([
        T.StructField("kind", T.StringType()), T.StructField("label", T.StringType()),
        T.StructField("label_order", T.IntegerType()), T.StructField("phrase", T.StringType()),
        T.StructField("phrase_order", T.IntegerType()),
    ]),
    "concern_prototypes": T.StructType([
        T.StructField("concern", T.StringType()), T.StructField("concern_order", T.IntegerType()),
        T.StructField("text", T.StringType()), T.StructField("vector", VECTOR),
    ]),
    "text_embeddings": T.StructType([
        T.StructField("text_md5", T.StringType()), T.StructField("vector", VECTOR),
        T.StructField("encoded_at", T.TimestampNTZType()),
    ]),
    "ranker_nodes": T.StructType([
        T.StructField("tree", T.IntegerType()), T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.StringType()), T.StructField("threshold", T.DoubleType()),
        T.StructField("left_child", T.IntegerType()), T.StructField("right_child", T.IntegerType()),
        T.StructField("value", T.DoubleType()), T.StructField("gain", T.DoubleType()),
        T.StructField("cover", T.DoubleType()),
    ]),
    "recommend_requests": T.StructType([
        T.StructField("request_id", T.LongType()), T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("concern", T.StringType()), T.StructField("skin_type", T.StringType()),
        T.StructField("category", T.StringType()), T.StructField("min_price", T.DoubleType()),
        T.StructField("max_price", T.DoubleType()), T.StructField("top_n", T.IntegerType()),
    ]),
}


class MissingColumnError(ValueError):
    """A declared input column is absent from the stored table."""


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Project ``df`` onto ``schema``: fail on a missing column, cast the rest."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise MissingColumnError(f"{table} lacks required columns: {', '.join(missing)}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored input table with its declared schema."""
    return conform(spark.read.parquet(table_path(root, name)), SCHEMAS[name], name)


def export_headers(spark: SparkSession, folder: str) -> dict[tuple[str, ...], list[str]]:
    """Files below ``folder`` by their header; only first lines are read."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found, headers = root.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(root, True), {}
    while found.hasNext():
        path = found.next().getPath()
        if not path.getName().startswith(("_", ".")):
            line = spark.read.text(path.toString()).first()
            if line:
                header = next(csv.reader([line[0].removeprefix("\ufeff")]))
                headers.setdefault(tuple(header), []).append(path.toString())
    return headers


def read_csv_exports(spark: SparkSession, folder: str, columns=REVIEW_COLUMNS) -> DataFrame:
    """CSV exports below ``folder`` as text, with the name of each row's export in ``source_file``.

    An export is a file or a folder of files.  Each file has a header of its own: columns are
    matched by name, wherever they stand, and others, such as an unnamed row number, are left out.
    Cells are kept as they are, with their line breaks, quotes and white space; missing-value
    spellings stay text for ``null_tokens``.  Files of the same header are read together."""
    parts = []
    for header, paths in export_headers(spark, folder).items():
        missing = [name for name in columns if name not in header]
        if missing:
            raise MissingColumnError(f"{paths[0]} lacks required columns: {', '.join(missing)}")
        # A name that comes twice counts where it comes first.
        schema = _text_schema([name if name in columns and header.index(name) == i else f"_{i}" for i, name in enumerate(header)])
        rows = (spark.read.schema(schema).option("header", True).option("multiLine", True).option("lineSep", "\n")
                .option("escape", '"').csv(paths))
        parts.append(rows.select(*columns, F.input_file_name().alias("source_file")))
    if not parts:
        return spark.createDataFrame([], _text_schema([*columns, "source_file"]))
    below = re.escape(spark._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath())
    return reduce(DataFrame.unionByName, parts).withColumn("source_file", F.regexp_extract("source_file", f"{below}/+([^/]+)", 1))
