"""Exact deduplication by distributed MSD radix partitioning.

Documents are split by their length and leading bytes, then by ever longer runs
of the bytes that follow, until a group holds one document or its text has
ended.  Documents that reach the end together are equal byte by byte; no digest
decides.  Each round moves only the next bytes of the documents still undecided.

Texts are compared after lower-casing A-Z.  A null text counts as empty, so null
and empty texts are copies of each other.  Repeated rows are copies too.  Of each
group the largest ``doc_id`` stays; among rows sharing it the choice shows no
difference.  A null ``doc_id`` stays only if its whole group has none."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from revlens.llm.store import Workspace, keep_one
from revlens.llm.text import as_binary, release

#: Bytes compared in the first round; each later round takes WIDER times as many.
FIRST = 48
WIDER = 16


def _lowered(texts: pa.Array) -> pa.Array:
    return as_binary(pc.ascii_lower(texts.cast(pa.large_string())))


def _heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length, leading bytes and digest (for the report) of each lowered text."""
    for batch in batches:
        lowered = _lowered(batch["text"])
        digests = [hashlib.sha256(text.as_buffer()).hexdigest() for text in lowered]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pc.binary_length(lowered).cast(pa.int64()), pc.binary_slice(lowered.cast(pa.binary()), 0, FIRST), pa.array(digests, pa.string())],
            ["doc_id", "length", "digit", "text_sha256"])
        del lowered, digests
        release()


@F.arrow_udf(BinaryType())
def _lowered_bytes(texts: pa.Array) -> pa.Array:
    return _lowered(texts).cast(pa.binary())


def _classes(state: DataFrame, keys: list[str]) -> DataFrame:
    """Documents that agree on ``keys``: which one would stay, how many they are, and a new class number."""
    return (state.groupBy(*keys).agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
            .withColumn("next_class", F.monotonically_increasing_id()))


def find_copies(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    ``keep_id`` is the document of the group that stays; ``text_sha256`` is the
    digest of the lowered text, reported but not compared."""
    work = Workspace(documents.sparkSession, "exact-dedup")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    documents = documents.select("doc_id", "text")
    result = ["doc_id", "keep_id", "group_size", "text_sha256"]

    # First digit: length and leading bytes.  Most documents are alone after it.
    first = ["length", "digit"]
    heads = work.save(documents.mapInArrow(_heads, f"doc_id {id_type}, length bigint, digit binary, text_sha256 string"), "heads")
    shared = work.small(work.save(_classes(heads, first).where("group_size > 1"), "classes"))
    found = heads.join(shared, first, "left")
    decided = [found.where("group_size is null").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), "text_sha256"),
               found.where(f"group_size is not null and length <= {FIRST}").select(result)]

    lowered = documents.select("doc_id", _lowered_bytes("text").alias("lowered"))
    state = work.save(
        lowered.select("doc_id", "lowered", F.length("lowered").cast("bigint").alias("length"), F.expr(f"substring(lowered, 1, {FIRST})").alias("digit"))
        .where(f"length > {FIRST}").join(shared, first)
        .select("doc_id", F.sha2("lowered", 256).alias("text_sha256"), F.col("next_class").alias("class"),
                F.expr(f"substring(lowered, {FIRST + 1})").alias("rest")), "open")

    # Later digits: only documents that share everything so far, and only what follows it.
    width, step = FIRST * WIDER, 0
    while not (left := state.where("rest is not null")).isEmpty():
        step += 1
        cut = left.select("doc_id", "text_sha256", "class", "rest", F.expr(f"substring(rest, 1, {width})").alias("digit"))
        classes = work.small(work.save(_classes(cut, ["class", "digit"]), f"classes-{step}"))
        ended = f"group_size = 1 or length(rest) <= {width}"
        split = work.save(cut.join(classes, ["class", "digit"]).select(
            *result, F.col("next_class").alias("class"), F.expr(f"if({ended}, null, substring(rest, {width + 1}))").alias("rest")), f"open-{step}")
        if step == 1:
            work.drop(state)  # later tables also hold decided documents
        decided.append(split.where("rest is null").select(result))
        state, width = split, width * WIDER
    return reduce(DataFrame.unionByName, decided).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of equal texts, all columns kept."""
    return keep_one(documents, find_copies)
