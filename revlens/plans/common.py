"""Shared plumbing for the jobs: input tables and reusable stage results.

Jobs are written as functions of ``(spark, root)`` where ``root`` is the folder
holding the input tables.  Stages that several jobs consume (the review master,
the mined mentions, the scoring table) are computed once per session and state of
the inputs, and written as Parquet to the session's shared checkpoint folder.  So a
lost executor recomputes nothing upstream of them, and each later job reads only
the columns it needs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from revlens.session import checkpoint_dir
from revlens.sources.tables import read_table

_STAGES: dict[tuple, DataFrame] = {}
T = TypeVar("T")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _state(spark: SparkSession, root: str) -> int:
    """Changes whenever a file below ``root`` is added, removed or rewritten."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    files, found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True), set()
    while files.hasNext():
        file = files.next()
        found.add((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hash(frozenset(found))


def stage(spark: SparkSession, root: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Return the stage ``name`` for the inputs under ``root``, building and storing it once."""
    key = (id(spark._jsparkSession), root.rstrip("/"), name, _state(spark, root))
    if key not in _STAGES:
        _STAGES[key] = stored(build(), name)
    return _STAGES[key]


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the checkpoint folder and read back, cut from its lineage."""
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def forget_stages() -> None:
    """Drop all remembered stages (for example after the inputs changed)."""
    _STAGES.clear()


def together(spark: SparkSession, work: list[Callable[[], T]], at_once: int) -> list[T]:
    """Results of independent pieces of ``work``, ``at_once`` of them running at a time.

    Work made of many short jobs leaves cores idle between them; others fill these."""
    with ThreadPoolExecutor(max(1, at_once)) as pool:
        return list(pool.map(lambda piece: inheritable_thread_target(spark)(piece)(), work))
