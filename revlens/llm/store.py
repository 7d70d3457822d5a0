"""Intermediate tables of one run, kept in the session's shared checkpoint folder.

Writing a step as Parquet cuts its lineage, survives lost executors and lets
later steps read only the columns they need."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.session import checkpoint_dir

#: A table that takes at most this many bytes in storage is sent to every executor.  Rows in
#: memory take several times as much.
BROADCAST_BYTES = 12 << 20


#: Texts sent to a Python worker at once; a longer one goes alone.
BATCH_BYTES = 1 << 20


def bound_batches(stage: Callable) -> Callable:
    """Let ``stage``, a function of a session and more, send texts to Python in batches of bounded size.

    Otherwise a batch has a number of rows, however long they are, and an executor holds several
    copies of each.  A bound that the session has already stays."""
    @wraps(stage)
    def bounded(spark: SparkSession, *arguments) -> DataFrame:
        name = "spark.sql.execution.arrow.maxBytesPerBatch"
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, BATCH_BYTES)
        return stage(spark, *arguments)
    return bounded


class Workspace:
    """A fresh folder for the tables that one run writes and reads again."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"
        self._names: dict[int, str] = {}

    def _path(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return it as read from storage."""
        df.write.parquet(f"{self.root}/{name}")
        saved = self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")
        self._names[id(saved)] = name
        return saved

    def drop(self, saved: DataFrame) -> None:
        """Remove a table that this workspace wrote and nothing reads any more."""
        fs, path = self._path(self._names.pop(id(saved)))
        fs.delete(path, True)

    def small(self, saved: DataFrame) -> DataFrame:
        """``saved`` with a broadcast hint if its stored size is proven small.

        A larger table is joined by key; Spark then splits skewed partitions."""
        fs, path = self._path(self._names[id(saved)])
        return F.broadcast(saved) if fs.getContentSummary(path).getLength() <= BROADCAST_BYTES else saved


def free_name(documents: DataFrame, name: str) -> str:
    """``name``, with as many underscores as it takes to be no column of ``documents``."""
    taken = {column.lower() for column in documents.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keep_one(documents: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``documents`` with one row of each group of copies, all columns kept.

    ``find`` takes ``doc_id`` and ``text`` and returns ``doc_id`` and ``kept`` for every
    document.  It is given ids with a row number, as different texts may share an id or have none."""
    work = Workspace(documents.sparkSession, "keep-one")
    row = free_name(documents, "_row")
    numbered = work.save(documents.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = find(numbered.select(F.struct("doc_id", row).alias("doc_id"), "text"))
    copies = work.small(work.save(groups.where("not kept").select(F.col("doc_id")[row].alias(row)), "copies"))
    return numbered.join(copies, row, "left_anti").select(documents.columns)
