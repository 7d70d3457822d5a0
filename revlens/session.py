"""Spark session helpers and the shared storage location for job outputs."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.revlens.outputDir"


def build_session(app_name: str = "revlens", master: str | None = None, partitions: int = 8,
                  extra: dict[str, str] | None = None, driver_memory: str | None = "16g") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    AQE stays on so that shuffle partitions coalesce at runtime and skewed
    sort-merge joins are split; ANSI mode stays on (the code uses ``try_*``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if master and master.startswith("local") and driver_memory:
        conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session; only a local-mode session without one gets a fresh
    folder of its own, because a machine-local folder is wrong on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="revlens-ckpt-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables: ``spark.revlens.outputDir``, else a folder
    beside the checkpoints in the shared checkpoint location."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        ckpt = checkpoint_dir(spark)
        base = ckpt.rsplit("/", 1)[0] if ckpt else None
    root = f"{base.rstrip('/')}/revlens-tables"
    spark.conf.set(OUTPUT_DIR_CONF, root)
    return root
