"""Near-duplicate groups by ProbMinHash, banding and verification.

A text is the set of its runs of five lower-case words, each weighted by how often
it occurs (damped).  Every run sends arrivals at a rate equal to its weight; each
arrival falls into one of a fixed number of registers, and a register keeps the
run that came first.  Two texts agree in a register with the probability Jaccard
similarity of their weighted runs.  Arrivals are drawn only until all registers
are taken.  Texts that agree in a band of registers are candidates; a candidate is
a near-duplicate if the exact Jaccard similarity of the sets is at least 0.8.
Groups are what such links connect.

Texts with the same words are handled once.  In a band that many texts share, those
that share a run few others have are compared.  Texts made up of common runs meet
the most typical ones of their band first, and then only texts outside their group,
until no pair is left that could still connect two groups.

Texts of fewer than five words have one run, the whole text.  Null texts count as
empty; all texts without words are copies of each other.  Repeated rows are copies."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType
from pyspark.sql.window import Window

from revlens.llm.store import Workspace, keep_one
from revlens.llm.text import Words, buffer, slices, split_words

RUN = 5
SIMILAR = 0.8
BANDS, ROWS = 20, 5
REGISTERS = BANDS * ROWS
#: Bands with at most so many texts compare all of them.
SMALL = 8
#: Texts of a crowded band that meet all others in one round, at most.
MOST_CENTRES = 1000
#: Text signed at once; its runs take about thirty times as much memory.
SLICE_BYTES = 2 << 20
_KEYS = ("words1", "words2")


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(words: pa.Array) -> np.ndarray:
    data, offsets = buffer(words.view(pa.large_binary()))
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * mix(place.astype(np.uint64) + np.uint64(7)))])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]])


def _runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of each text: text number, 32-bit hash and count; and two hashes of each whole text."""
    hashes = _word_hashes(words.distinct)[words.codes]
    lengths = np.diff(words.offsets)
    text = np.repeat(np.arange(len(lengths)), lengths)
    place = (np.arange(len(text)) - np.repeat(words.offsets[:-1], lengths)).astype(np.uint64)
    wholes = []
    for seed in (1, 2):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ mix(place * np.uint64(2) + np.uint64(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))))])
        wholes.append((sums[words.offsets[1:]] - sums[words.offsets[:-1]]).view(np.int64))
    starts = np.flatnonzero((place == 0) | (place + np.uint64(RUN) <= np.repeat(lengths, lengths).astype(np.uint64)))
    run = np.zeros(len(starts), np.uint64)
    padded, owner = np.append(hashes, np.zeros(RUN, np.uint64)), np.append(text, np.full(RUN, -1))
    for i in range(RUN):
        run = mix(run ^ np.where(owner[starts + i] == text[starts], padded[starts + i], np.uint64(i)))
    packed = np.sort(text[starts].astype(np.uint64) << np.uint64(32) | run >> np.uint64(32))
    first = np.flatnonzero(np.diff(packed, prepend=~packed[:1]))
    return (packed[first] >> np.uint64(32)).astype(np.int64), packed[first] & np.uint64(0xFFFFFFFF), np.diff(first, append=len(packed)), np.stack(wholes)


def registers(text: np.ndarray, run: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """The run that comes first in each register of each text (0 for texts without runs)."""
    found = np.zeros(texts * REGISTERS, np.uint64)
    rate = np.bincount(text, weight, texts)
    patience = np.full(texts, 3.0)
    while len(text):
        # By this time all registers of most texts are taken, so later arrivals need not be drawn.
        limit = REGISTERS * (np.log(REGISTERS) + patience) / np.maximum(rate, 1e-9)
        earliest = np.full(texts * REGISTERS, np.inf)
        owner, element, speed, time, draw = text, run, weight, np.zeros(len(text)), 0
        while len(owner):
            draw += 1
            bits = mix(element * np.uint64(0x9E3779B97F4A7C15) + np.uint64(draw))
            time = time - np.log(((bits >> np.uint64(16)) + np.uint64(1)).astype(float) / 2.0**48) / speed
            kept = time <= limit[owner]
            owner, element, speed, time = owner[kept], element[kept], speed[kept], time[kept]
            slot = owner * REGISTERS + ((bits[kept] & np.uint64(0xFFFF)) * np.uint64(REGISTERS) >> np.uint64(16)).astype(np.int64)
            np.minimum.at(earliest, slot, time)
            won = earliest[slot] == time
            found[slot[won]] = element[won]
        missing = np.isinf(earliest).reshape(texts, REGISTERS).any(1)
        again = missing[text]
        text, run, weight = text[again], run[again], weight[again]
        patience = patience * 2
    return found.reshape(texts, REGISTERS)


_SIGNED = StructType([StructField("words1", LongType()), StructField("words2", LongType()), StructField("bands", ArrayType(LongType())),
                      StructField("runs", ArrayType(IntegerType()))])


@F.arrow_udf(_SIGNED)
def _sign(texts: pa.Array) -> pa.Array:
    """Hashes of each text's words, of its bands, and its runs."""
    rows = [pa.array([], pa.struct([("words1", pa.int64()), ("words2", pa.int64()), ("bands", pa.list_(pa.int64())), ("runs", pa.list_(pa.int32()))]))]
    for part in slices(pc.ascii_lower(texts.cast(pa.large_string())), SLICE_BYTES):
        text, run, count, wholes = _runs(split_words(part))
        taken = registers(text, run, 1 + np.log(count), len(part)).reshape(len(part), BANDS, ROWS)
        band = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(part), 1))
        for i in range(ROWS):
            band = mix(band ^ taken[:, :, i] * np.uint64(0x9E3779B97F4A7C15))
        sizes = np.bincount(text, minlength=len(part))
        filled = sizes > 0
        ends = lambda n: pa.array(np.concatenate([[0], np.cumsum(n)]), pa.int32())
        rows.append(pa.StructArray.from_arrays(
            [*map(pa.array, wholes), pa.ListArray.from_arrays(ends(filled * BANDS), pa.array(band[filled].ravel().view(np.int64))),
             pa.ListArray.from_arrays(ends(sizes), pa.array(run.astype(np.uint32).view(np.int32)))], _SIGNED.names))
    return pa.concat_arrays(rows)


def _all_pairs(lists: DataFrame) -> DataFrame:
    """Every two members (``a`` < ``b``) of the short sorted lists ``all``."""
    return (lists.select("all").distinct().select(F.posexplode("all").alias("i", "a"), "all")
            .select("a", F.explode(F.expr("slice(all, i + 2, size(all))")).alias("b")))


def _similar(pairs: DataFrame, signed: DataFrame, similar: float, work: Workspace, name: str) -> DataFrame:
    """Those of the ``pairs`` (``a``, ``b``) whose runs have a Jaccard similarity of at least ``similar``."""
    pairs = work.save(pairs.distinct(), f"pairs-{name}")
    wanted = work.small(work.save(pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct(), f"wanted-{name}"))
    runs = work.save(signed.select("row", "runs").join(wanted, "row"), f"runs-{name}")
    compared = (pairs.join(runs.select(F.col("row").alias("a"), F.col("runs").alias("runs_a")), "a")
                .join(runs.select(F.col("row").alias("b"), F.col("runs").alias("runs_b")), "b")
                .withColumn("common", F.size(F.array_intersect("runs_a", "runs_b"))))
    links = compared.where(F.col("common") >= similar * (F.size("runs_a") + F.size("runs_b") - F.col("common"))).select("a", "b")
    links = work.save(links, f"links-{name}")
    work.drop(runs)
    return links


def _roots(banded: DataFrame, signed: DataFrame, similar: float, work: Workspace) -> DataFrame:
    """Group (``root``) of each ``text`` that has near-duplicates among those it shares a band with.

    ``banded`` has ``band`` and ``text``, ``signed`` the texts' runs (``row``, ``runs``)."""
    shared = work.save(banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared")
    met = banded.join(work.small(shared), "band")
    few = met.where(F.col("n") <= SMALL).groupBy("band").agg(F.sort_array(F.collect_list("text")).alias("all"))

    # Texts of crowded bands are compared if they share a run that few of them have.
    crowded = met.where(F.col("n") > SMALL).select("band", "text")
    crowd = work.small(work.save(crowded.select(F.col("text").alias("row")).distinct(), "crowd"))
    spread = signed.select("row", "runs").join(crowd, "row").select("row", F.size("runs").alias("size"), F.explode("runs").alias("run"))
    held = work.save(spread.groupBy("run").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1"), "held")
    rare = work.small(work.save(held.where(F.col("holders") <= SMALL).select("run"), "rare"))
    by_run = spread.join(rare, "run").groupBy("run").agg(F.sort_array(F.collect_list("row")).alias("all"))
    pairs = _all_pairs(few).unionByName(_all_pairs(by_run))

    # Near-duplicates without such a run share common ones only, which then make up most of either text.
    common = work.small(work.save(held.where(F.col("holders") > SMALL), "common"))
    plain = (spread.join(common, "run").groupBy(F.col("row").alias("text"))
             .agg(F.first("size").alias("size"), F.count(F.lit(1)).alias("common"), (F.sum("holders") / F.first("size")).alias("usual"))
             .where(F.col("common") >= similar * F.col("size")))
    members = work.save(crowded.join(work.small(work.save(plain, "plain")), "text"), "members")
    return _join_crowds(members, pairs, signed, similar, work)


def _join_crowds(members: DataFrame, first: DataFrame, signed: DataFrame, similar: float, work: Workspace) -> DataFrame:
    """Groups of texts, from the pairs of ``first`` and all that matter among the ``members`` of crowded bands.

    First each text meets one other, the text with the most usual runs in the largest of
    its bands, which puts most copies of a page into one group.  Then, in each round, some
    texts of a band, again the most usual ones first, meet all others that are not yet in
    their group.  A band is finished when the texts that have not had their turn are all
    in one group: every other pair was compared."""
    bands = members.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.max_by("text", F.struct("usual", "text")).alias("first"))
    met = members.select("band", "text").join(work.small(work.save(bands, "bands")), "band").groupBy("text").agg(F.max_by("first", F.struct("n", "band")).alias("first"))
    met = met.where("text != first").select(F.least("text", "first").alias("a"), F.greatest("text", "first").alias("b"))
    links = _similar(first.unionByName(met), signed, similar, work, "first")
    roots = components(links, Workspace(members.sparkSession, "near-groups"))
    left, step = members.join(roots, "text", "left").withColumn("root", F.coalesce("root", "text")), 1
    while True:
        groups = left.groupBy("band", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("band").agg(
            F.max_by("root", F.struct("n", "root")).alias("largest"), F.count(F.lit(1)).alias("groups"))
        groups = work.save(groups.where("groups > 1").drop("groups"), f"open-{step}")
        if groups.isEmpty():
            return roots
        # Texts outside the largest group of their band have turns of their own.
        outside = F.col("root") != F.col("largest")
        turn = F.row_number().over(Window.partitionBy("band", "outside").orderBy(F.desc("usual"), "text"))
        centres = (left.join(work.small(groups), "band").withColumn("outside", outside).withColumn("turn", turn)
                   .where(F.col("turn") <= min(32 ** step, MOST_CENTRES)).select("text").distinct())
        centres = work.small(work.save(centres, f"centres-{step}"))
        near = left.join(centres, "text").select("band", *(F.col(c).alias(f"{c}_") for c in ("text", "root", "size", "common")))
        near = work.small(work.save(near, f"near-{step}"))
        # Without a rare run in common, two texts share at most the common runs of either.
        enough = F.least("common", "common_") * (1 + similar) >= similar * (F.col("size") + F.col("size_"))
        pairs = left.join(near, "band").where((F.col("root") != F.col("root_")) & enough).select(F.least("text", "text_").alias("a"), F.greatest("text", "text_").alias("b"))
        found = _similar(pairs, signed, similar, work, str(step))
        if not found.isEmpty():
            links = links.unionByName(found)
            roots = components(links, Workspace(members.sparkSession, "near-groups"))
        step += 1
        left = left.drop("root").join(centres, "text", "left_anti").join(roots, "text", "left").withColumn("root", F.coalesce("root", "text"))
        left = work.save(left, f"left-{step}")


def components(links: DataFrame, work: Workspace) -> DataFrame:
    """Smallest member (``root``) of the group of each linked ``text``.

    Labels move along links and then jump to their label's label, so the rounds
    grow with the logarithm of the longest chain."""
    both = work.save(links.select("a", "b").unionByName(links.selectExpr("b a", "a b")), "links")
    labels, step = work.save(both.groupBy(F.col("a").alias("text")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "labels-0"), 0
    while True:
        step += 1
        near = both.join(labels, both["b"] == labels["text"]).groupBy(F.col("a").alias("text")).agg(F.min("root").alias("near"))
        moved = labels.join(near, "text").select("text", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        jump = labels.select(F.col("text").alias("root"), F.col("root").alias("far"))
        new = work.save(moved.join(jump, "root").select("text", F.least("root", "far").alias("root"), "old"), f"labels-{step}")
        labels = new.select("text", "root")
        if new.where("root != old").isEmpty():
            return labels


def find_groups(documents: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """One row per document: ``doc_id``, ``group_id`` (the document of its group that stays), ``group_size`` and ``kept``.

    The largest ``doc_id`` of a group stays."""
    work = Workspace(documents.sparkSession, "near-dedup")
    signed = work.save(documents.select("doc_id", F.monotonically_increasing_id().alias("row"), _sign("text").alias("s")).select("doc_id", "row", "s.*"), "signed")
    texts = work.save(signed.groupBy(*_KEYS).agg(F.min("row").alias("text"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("copies")), "texts")

    single = work.small(work.save(texts.select("text"), "single"))
    banded = signed.select(F.col("row").alias("text"), "bands").join(single, "text").select("text", F.explode("bands").alias("band"))
    roots = _roots(banded, signed, similar, work)

    grouped = texts.join(roots, "text", "left").withColumn("root", F.coalesce("root", "text"))
    sizes = grouped.groupBy("root").agg(F.max("last").alias("group_id"), F.sum("copies").alias("group_size")).where("group_size > 1")
    groups = work.small(work.save(grouped.join(sizes, "root").select(*_KEYS, "group_id", "group_size"), "groups"))
    return signed.select("doc_id", *_KEYS).join(groups, [*_KEYS], "left").select(
        "doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("group_id")).alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("group_id")))


def drop_copies(documents: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """``documents`` with one row of each group of near-duplicates, all columns kept."""
    return keep_one(documents, lambda texts: find_groups(texts, similar))
