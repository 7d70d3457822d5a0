"""Readers and writers: CSV exports, declared schemas, versioned tables."""

import csv
import os
import tempfile

import pytest

from revlens.sources.io import committed_versions, read_latest, write_version
from revlens.sources.tables import MissingColumnError, REVIEW_COLUMNS, conform, read_csv_exports, SCHEMAS


def test_csv_exports_keep_quoted_newlines_and_file_names(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    header = ",".join(REVIEW_COLUMNS)
    # made-up export rows: a body with a quoted line break and doubled quotes, and a missing-value spelling
    row1 = ["1", "5", "1.0", "", "0", "0", "0", "2021-01-02", '"Line one\nline ""two"""', "T", "", "", "dry", "",
            "P1", "Name", "Brand", "10"]
    row2 = ["2", "NA", "0.0", "", "0", "0", "0", "2021-01-03", "ok", "", "", "", "oily", "", "P2", "N2", "B2", "N/A"]
    for name, rows in (("reviews_2021_h1.csv", [row1]), ("reviews_2021_h2.csv", [row2])):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(header + "\n")
            for r in rows:
                fh.write(",".join(r) + "\n")
    df = read_csv_exports(spark, folder)
    got = {r["author_id"]: r for r in df.collect()}
    assert got["1"]["review_text"] == 'Line one\nline "two"'
    assert got["1"]["source_file"] == "reviews_2021_h1.csv"
    assert got["2"]["rating"] == "NA" and got["2"]["source_file"] == "reviews_2021_h2.csv"


def test_exports_are_matched_by_column_name(spark, tmp_path):
    """Files with a row number, another order of columns, one more column, or in several parts."""
    orders = {"a.csv": ["", *REVIEW_COLUMNS], "b.csv/part-0": ["note", *reversed(REVIEW_COLUMNS)], "b.csv/part-1": [*REVIEW_COLUMNS[5:], "", *REVIEW_COLUMNS[:5]]}
    texts = {"author_id": "007", "review_text": ' a "b",\r\n\\" c\\\n\n', "rating": " 5"}  # made-up cells that are hard to quote
    for name, order in orders.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        with open(tmp_path / name, "w", encoding="utf-8", newline="") as file:
            writer = csv.writer(file, lineterminator="\n")
            writer.writerow(order)
            writer.writerows([[texts.get(column, column) for column in order]] * 2)
    found = read_csv_exports(spark, str(tmp_path)).collect()
    assert sorted(row.source_file for row in found) == ["a.csv"] * 2 + ["b.csv"] * 4
    assert all(row[column] == texts.get(column, column) for row in found for column in REVIEW_COLUMNS)


def test_exports_without_a_needed_column_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("author_id,rating\n1,5\n")
    with pytest.raises(MissingColumnError):
        read_csv_exports(spark, str(tmp_path))


def test_conform_rejects_missing_columns(spark):
    df = spark.createDataFrame([("a",)], "author_id string")
    with pytest.raises(MissingColumnError):
        conform(df, SCHEMAS["product_reviews"], "product_reviews")


def test_versioned_writes_expose_latest_committed(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="tables-"), "t")
    write_version(spark.createDataFrame([(1,)], "x int"), folder, version="000000000000001-a")
    write_version(spark.createDataFrame([(2,)], "x int"), folder, version="000000000000002-b", commit=False)
    assert committed_versions(spark, folder) == ["000000000000001-a"]
    assert [r.x for r in read_latest(spark, folder).collect()] == [1]


def test_job_returns_its_own_version(spark, small, tmp_path, monkeypatch):
    """Another run may publish a newer version before this one reads."""
    from revlens.plans import prepare

    def write_then_lose_the_race(df, target, **options):
        written = write_version(df, target, **options)
        write_version(df.limit(1), target)
        return written

    monkeypatch.setattr(prepare, "write_version", write_then_lose_the_race)
    assert prepare.build_product_master(spark, small).count() > 1
