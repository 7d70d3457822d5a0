"""Versioned table storage: readers see either the previous or the new version.

A table is a folder holding one sub-folder per version (``v=<sortable id>``).
A version becomes visible only when its ``_COMMITTED`` marker exists, and the
marker is written after all data, so a reader that picks the newest committed
version never sees a half-written table.  Old versions are kept; retention is
left to whoever operates the storage.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def new_version() -> str:
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    fs, jpath = _fs(spark, table_dir)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix("/" + MARKER)):
            out.append(name[2:])
    return sorted(out)


def commit_marker(spark: SparkSession, version_dir: str) -> None:
    fs, jpath = _fs(spark, f"{version_dir}/{MARKER}")
    fs.create(jpath, True).close()


def write_version(df: DataFrame, table_dir: str, partition_by: list[str] | None = None,
                  version: str | None = None, commit: bool = True) -> str:
    """Write ``df`` as a new version of the table and return its folder."""
    version = version or new_version()
    target = f"{table_dir.rstrip('/')}/v={version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    if commit:
        commit_marker(df.sparkSession, target)
    return target


def latest_path(spark: SparkSession, table_dir: str) -> str:
    versions = committed_versions(spark, table_dir)
    if not versions:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return f"{table_dir.rstrip('/')}/v={versions[-1]}"


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the newest committed version of a versioned table."""
    return spark.read.parquet(latest_path(spark, table_dir))


def write_csv_report(df: DataFrame, path: str) -> str:
    """Write a small report as one header CSV file (one output partition)."""
    df.coalesce(1).write.mode("errorifexists").option("header", True).csv(path)
    return path
