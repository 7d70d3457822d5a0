"""Mixing sources to target weights by entropy balancing.

Every source is given a number of words to contribute.  Among all document rates
that meet those numbers, the mix takes the ones nearest to taking each document
once (least relative entropy).  They have the form ``exp(tilt * words)`` with one
tilt per source, cut at the most copies a document may have.  The tilts solve a
convex dual problem by Newton steps; each step is one Spark aggregate over how
many documents of each size a source has.  Rates are then rounded to whole copies
so that each source's words stay near its target.

Null texts have no words and are never taken.  A null source is a source of its
own, last in order.  Repeated rows are separate documents."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from revlens.llm.store import Workspace, free_name
from revlens.llm.text import count_words

WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix for each word of the corpus.
SHARE = 1.5
#: Most copies of a document, and so most words of a source for each one it has.
MOST = 2
#: Documents of a source that are rounded together.
BLOCK = 50_000
STEPS = 60


@F.arrow_udf(LongType())
def words(texts: pa.Array) -> pa.Array:
    """Number of words in each text, 0 for null."""
    return pa.array(count_words(texts))


def share_out(sizes: Sequence[float], weights: Sequence[float], total: float, most: float = MOST) -> np.ndarray:
    """Split ``total`` by weight; no part exceeds ``most`` times its size, and the excess goes to the others by weight."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    targets, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while open_.any():
        left = total - targets[~open_].sum()
        targets[open_] = left * weights[open_] / weights[open_].sum()
        over = open_ & (targets > most * sizes)
        if not over.any():
            break
        targets[over] = most * sizes[over]
        open_ &= ~over
    return targets


def _tilts(sizes: DataFrame, targets: pd.DataFrame, most: float) -> np.ndarray:
    """Tilt of each source, for which its documents' rates give its target.

    ``sizes`` has the number of documents (``n``) of each source and size."""
    spark = sizes.sparkSession
    longest = targets["longest"].to_numpy(float)
    goal, full = targets["target"].to_numpy(), most * targets["source_size"].to_numpy(float)
    tilt, low, high = np.zeros(len(targets)), np.full(len(targets), -np.inf), np.full(len(targets), np.inf)
    tilt[goal >= full] = np.inf
    for _ in range(STEPS):
        now = spark.createDataFrame(pd.DataFrame({"rank": targets["rank"], "tilt": tilt}))
        rate = F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(most)))
        sums = (sizes.join(F.broadcast(now), "rank").groupBy("rank")
                .agg(F.sum(F.col("n") * F.col("size") * rate).alias("taken"),
                     F.sum(F.when(rate < most, F.col("n") * F.col("size") * F.col("size") * rate).otherwise(0.0)).alias("slope"))
                .toPandas().set_index("rank").reindex(targets["rank"]).fillna(0.0))
        gap = goal - sums["taken"].to_numpy()
        moving = np.isfinite(tilt) & (np.abs(gap) > 1e-6 * np.maximum(goal, 1))
        if not moving.any():
            break
        low, high = np.where(gap > 0, tilt, low), np.where(gap < 0, tilt, high)
        with np.errstate(divide="ignore", invalid="ignore"):
            step = tilt + gap / sums["slope"].to_numpy()
            bounded = np.where(np.isfinite(low) & np.isfinite(high), (low + high) / 2, tilt + np.sign(gap) / longest)
        tilt = np.where(moving, np.where((step > low) & (step < high) & np.isfinite(step), step, bounded), tilt)
    return tilt


def _round(block: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for documents of one source, largest first.

    What one document takes too much or too little goes to the next; small
    documents come last and settle the rest."""
    block = block.sort_values(["size", "spread"], ascending=[False, True], kind="stable")
    copies, owed = [], 0.0
    for size, rate in zip(block["size"].tolist(), block["rate"].tolist()):
        owed += rate * size
        taken = min(MOST, max(0, round(owed / size))) if size else 0
        owed -= taken * size
        copies.append(taken)
    return block.assign(copies=copies).drop(columns="spread")


def mix(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, also: Sequence[str] = ()) -> DataFrame:
    """How much of each document the mix takes.

    Sources, by name and null last, weigh ``weights`` in turn and share ``share``
    times all words.  Returns one row per document: ``doc_id``, ``size`` (words),
    ``source_size``, ``target`` (words of its source in the mix), ``taken`` (words,
    repeats counted), ``copies`` and ``rate`` (copies before rounding), and the
    columns named in ``also``."""
    spark = documents.sparkSession
    work = Workspace(spark, "mixing")
    # Rows without an id of their own are told apart by their texts, so they spread over blocks too.
    sized = work.save(documents.select("doc_id", *also, "source", words("text").alias("size"), F.xxhash64("doc_id", "text").alias("spread")), "sizes")
    histogram = work.save(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "histogram")

    # One row per source: the names of sources are configuration, not data that grows with the corpus.
    sources = histogram.groupBy("source").agg(F.sum("n").alias("documents"), F.sum(F.col("size") * F.col("n")).alias("source_size"),
                                              F.max("size").alias("longest")).orderBy(F.col("source").asc_nulls_last()).toPandas()
    if sources.empty:
        return sized.selectExpr("doc_id", "size", "size source_size", "0D target", "size taken", "0L copies", "0D rate", *also)
    sources["rank"] = np.arange(len(sources))
    sources["target"] = share_out(sources["source_size"], [weights[i % len(weights)] for i in sources["rank"]], share * sources["source_size"].sum())
    sources["longest"] = sources["longest"].clip(lower=1)
    ranked = spark.createDataFrame(list(zip(sources["source"].where(sources["source"].notna(), None), sources["rank"].tolist())), "source string, rank int")
    sizes = histogram.withColumnRenamed("source", "of").join(F.broadcast(ranked), F.col("of").eqNullSafe(F.col("source"))).select("rank", "size", "n")
    sources["tilt"] = _tilts(sizes, sources, MOST)

    facts = spark.createDataFrame(
        [(None if pd.isna(r.source) else r.source, int(r.rank), int(r.source_size), float(r.target), float(r.tilt), int(-(-r.documents // BLOCK)))
         for r in sources.itertuples()], "of string, rank int, source_size bigint, target double, tilt double, blocks int")
    rates = (sized.join(F.broadcast(facts), F.col("source").eqNullSafe(F.col("of")))
             .withColumn("rate", F.when(F.col("size") == 0, 0.0).otherwise(F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(MOST)))))
             .withColumn("block", F.pmod("spread", "blocks"))
             .select("doc_id", "size", "source_size", "target", "rate", "spread", "rank", "block", *also))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    carried = "".join(f", {name} {documents.schema[name].dataType.simpleString()}" for name in also)
    rounded = rates.groupBy("rank", "block").applyInPandas(
        _round, f"doc_id {id_type}, size bigint, source_size bigint, target double, rate double, rank int, block bigint{carried}, copies bigint")
    return rounded.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "rate", *also)


def apply_mix(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``documents`` as the mix takes them: each row as often as it has copies."""
    work = Workspace(documents.sparkSession, "apply-mix")
    # Different texts may share a doc_id or have none, so rows are told apart by number.
    row, times = free_name(documents, "_row"), free_name(documents, "_copies")
    numbered = work.save(documents.withColumn(row, F.monotonically_increasing_id()), "numbered")
    plain = numbered.select("doc_id", "source", "text", F.col(row).alias("_row"))
    copies = mix(plain, weights, share, ["_row"]).where("copies > 0").select(F.col("_row").alias(row), F.col("copies").cast("int").alias(times))
    taken = numbered.join(work.small(work.save(copies, "copies")), row)
    return taken.withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times)))).select(documents.columns)
