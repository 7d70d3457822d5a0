"""Join strategies that stay safe when one key holds a large share of the rows.

``lookup_join`` broadcasts the lookup side only after proving that it has at
most ``max_broadcast_rows`` rows.  Beyond that bound it salts the keys that
hold more than ``hot_fraction`` of the probe side: probe rows of a hot key are
spread over ``buckets`` salts and the matching lookup rows are copied once per
salt, so no single task receives a hot key's rows.  Cold keys join unsalted.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def hot_keys(df: DataFrame, keys: list[str], hot_fraction: float = 0.01) -> DataFrame:
    """Keys holding more than ``hot_fraction`` of ``df``'s rows.

    At most ``1 / hot_fraction`` keys qualify, so the result is small by
    construction and safe to broadcast.  Counting is partially aggregated on
    the map side, so the hot keys themselves do not skew this step.
    """
    total = df.count()
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") > F.lit(total * hot_fraction)).select(*keys)


def lookup_join(probe: DataFrame, lookup: DataFrame, keys: list[str], how: str = "left",
                max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS, buckets: int | None = None,
                hot_fraction: float = 0.01) -> DataFrame:
    """Join a large ``probe`` side to a ``lookup`` side on equal ``keys``.

    The lookup side is persisted while its size is checked, so the rows counted
    are the rows broadcast (and not computed twice)."""
    lookup = lookup.persist(StorageLevel.MEMORY_AND_DISK)
    if has_at_most(lookup, max_broadcast_rows):
        return probe.join(F.broadcast(lookup), keys, how)
    if probe.isStreaming:
        # A stream cannot be counted up front; its micro-batches are joined by key.
        return probe.join(lookup, keys, how)
    spark = probe.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = probe.select(*keys).dropna(subset=keys)
    hot = hot_keys(keyed, keys, hot_fraction).withColumn("_hot", F.lit(True))
    # Bounded by 1 / hot_fraction rows, see hot_keys.
    hot = F.broadcast(hot)
    salt_of_row = F.pmod(F.xxhash64(*[F.col(c) for c in probe.columns]), F.lit(buckets))
    probe_salted = (probe.join(hot, keys, "left")
                    .withColumn("_salt", F.when(F.col("_hot"), salt_of_row).otherwise(F.lit(0)))
                    .drop("_hot"))
    lookup_salted = (lookup.join(hot, keys, "left")
                     .withColumn("_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1)))
                                                    .otherwise(F.array(F.lit(0)))))
                     .drop("_hot"))
    return probe_salted.join(lookup_salted, keys + ["_salt"], how).drop("_salt")
