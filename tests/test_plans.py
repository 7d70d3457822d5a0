"""Physical plans: Python stays out of the hot path, scans are pruned, results
do not depend on partitioning."""

import re
import threading

from pyspark.sql import functions as F

from revlens.operators import prepare as P
from revlens.plans import prepare, profile
from revlens.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_master_scan_prunes_export_file_column(spark, small):
    df = P.review_master(read_table(spark, small, "product_reviews"), read_table(spark, small, "product_catalog"))
    plan = plan_of(df)
    scan = [line for line in plan.splitlines() if "product_reviews" in line][0]
    assert "source_file" not in scan.split("ReadSchema")[-1]


def test_master_parses_catalogue_cells_below_the_join(spark, small):
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
    df = P.review_master(read_table(spark, small, "product_reviews"), read_table(spark, small, "product_catalog"))
    per_review = df._jdf.queryExecution().optimizedPlan().toString().split("Join LeftOuter")[0]
    spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert "cat_cells" in per_review and "cat_child_count" not in per_review


def test_master_independent_of_partitioning(spark, small):
    reviews = read_table(spark, small, "product_reviews")
    catalog = read_table(spark, small, "product_catalog")
    a = P.review_master(reviews, catalog).select("review_id").collect()
    b = P.review_master(reviews.repartition(7, "rating"), catalog.repartition(3)).select("review_id").collect()
    assert sorted(r[0] for r in a) == sorted(r[0] for r in b)
    assert len({r[0] for r in a}) == len(a)


def test_salted_join_equals_plain_join(spark):
    from revlens.operators.joins import lookup_join
    probe = spark.createDataFrame([("hot", i) for i in range(300)] + [("cold", 1), (None, 2)], "k string, v int")
    lookup = spark.createDataFrame([("hot", "H"), ("cold", "C"), ("hot", "H2")], "k string, w string")
    salted = lookup_join(probe, lookup, ["k"], "left", max_broadcast_rows=1, buckets=4, hot_fraction=0.1)
    plain = probe.join(lookup, ["k"], "left")
    assert sorted(map(tuple, salted.select("k", "v", "w").collect()), key=str) == \
        sorted(map(tuple, plain.select("k", "v", "w").collect()), key=str)


def test_jobs_read_only_the_columns_they_need_of_a_stage(spark, small):
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan_of(profile.rating_distribution(spark, small)))
    assert set(schemas) == {"struct<rating:double>"}


def test_changed_inputs_are_noticed(spark, small, tmp_path):
    root = str(tmp_path)
    reviews, catalog = (spark.read.parquet(f"{small}/{name}.parquet") for name in ("product_reviews", "product_catalog"))
    catalog.write.parquet(f"{root}/product_catalog.parquet")
    counts = []
    for name in ("reviews_2021_h1.csv", "reviews_2021_h2.csv"):
        reviews.where(F.col("source_file") == name).write.mode("append").parquet(f"{root}/product_reviews.parquet")
        counts.append(prepare.review_master_frame(spark, root).count())
    assert counts[1] > counts[0] > 0
