"""Shards of even size that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked.  All start in a shard chosen by hash.  In
each round the documents of a group move towards the shard that already holds most
of it, as far as quotas allow: a shard takes in what it has room for and what leaves it
in the same round.  So fewer links are cut and no shard overflows.  Rounds end when
no group can move.  Documents without links then fill the shards up evenly.  A group
too large for a shard is split into parts that propagate separately; the few large
parts get their shards first, as no quota fits them.

Null texts count as empty and are linked to each other.  Repeated rows are linked
too and get slots of their own.  A very long text is a large document like any other,
and an empty table gives an empty result."""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revlens.llm.store import Workspace

SHARDS = 24
#: Bytes counted for a document besides its text.
OVERHEAD = 8
#: Share of a shard that linked documents may fill, unless they make up more of the table, and the largest part of a group.
LINKED, PART = 0.9, 0.2
#: What linked documents may exceed an even share by when they make up most of the table.
SLACK = 0.01
#: Parts and unlinked documents above this share of a shard are placed one by one.
LARGE = 0.01
#: Rows numbered together.
NUMBERED = 2_000


def _draw(*values: Column | str) -> Column:
    """A number from 0 to 1 that the values decide."""
    return F.pmod(F.xxhash64(*values), F.lit(1 << 30)) / float(1 << 30)


def _loads(state: DataFrame, shards: int) -> list[float]:
    found = {row["shard"]: row["bytes"] for row in state.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()}
    return [float(found.get(shard, 0)) for shard in range(shards)]


def _fill(loads: list[float], units: list[tuple[int, int]]) -> tuple[list[tuple[int, int]], list[float]]:
    """Put units (id, bytes), largest first, into the emptiest shard each; returns their shards and the new loads."""
    heap, placed = [(load, shard) for shard, load in enumerate(loads)], []
    heapq.heapify(heap)
    for unit, size in sorted(units, key=lambda x: (-x[1], x[0])):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        placed.append((unit, shard))
    return placed, [load for load, _ in sorted(heap, key=lambda x: x[1])]


def start(linked: DataFrame, shards: int, capacity: float) -> DataFrame:
    """First ``shard`` of linked documents (``row``, ``size``, ``part``): large parts whole, the others by hash into what those leave."""
    sizes = linked.groupBy("part").agg(F.sum("size").alias("bytes"))
    # At most shards / LARGE parts are that large.
    large = [tuple(row) for row in sizes.where(F.col("bytes") > LARGE * capacity).collect()]
    placed, loads = _fill([0.0] * shards, large)
    even = (linked.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]) / shards
    left = [max(0.0, even - load) for load in loads]
    bounds = [sum(left[:i]) / (sum(left) or 1.0) for i in range(1, shards)]
    drawn = sum((F.when(_draw("row", F.lit("start")) >= bound, 1).otherwise(0) for bound in bounds), F.lit(0))
    homes = F.broadcast(linked.sparkSession.createDataFrame(placed, "part bigint, home int"))
    return linked.join(homes, "part", "left").select("row", "size", "part", F.coalesce("home", drawn).cast("int").alias("shard"))


def quotas(free: list[float], flows: dict[tuple[int, int], float]) -> dict[int, float]:
    """Share of the bytes wanting into each shard that it can take.

    ``flows`` has the bytes that want from one shard to another.  What leaves a shard makes
    room there, but only as far as the shards it goes to let it in."""
    wanted = {home: sum(n for (_, to), n in flows.items() if to == home) for _, home in flows}
    share = dict.fromkeys(wanted, 1.0)
    for _ in range(200):
        leaving = {home: sum(n * share[to] for (shard, to), n in flows.items() if shard == home) for home in wanted}
        share = {home: max(0.0, min(1.0, (free[home] + leaving[home]) / n)) for home, n in wanted.items()}
    return share


def propagate(linked: DataFrame, shards: int, capacity: float, work: Workspace) -> DataFrame:
    """Move documents (``row``, ``size``, ``part``, ``shard``) to the shard that holds most of their part, until none can move."""
    spark = linked.sparkSession
    loads = _loads(linked, shards)
    most = max(LINKED * capacity, (1 + SLACK) * sum(loads) / shards)
    step = stalled = 0
    while stalled < 2:
        free = [most - load for load in loads]
        votes = linked.groupBy("part", "shard").agg(F.sum("size").alias("bytes"))
        # Every other round prefers shards with room, so that no part waits for a full one for ever.
        room = F.broadcast(spark.createDataFrame([(i, step % 2 == 1 and x > 0) for i, x in enumerate(free)], "shard int, room boolean"))
        homes = votes.join(room, "shard").groupBy("part").agg(
            F.max_by("shard", F.struct("room", "bytes", _draw("part", "shard", F.lit(step)))).alias("home"), F.sum("bytes").alias("all"), F.max("bytes").alias("most"))
        homes = work.save(homes.where("most < all"), f"homes-{step}")
        flows = {(row["shard"], row["home"]): float(row["bytes"]) for row in
                 votes.join(homes, "part").where("shard != home").groupBy("shard", "home").agg(F.sum("bytes").alias("bytes")).collect()}
        if not flows:
            break
        quota = F.broadcast(spark.createDataFrame(list(quotas(free, flows).items()), "home int, share double"))
        moves = work.small(work.save(homes.join(quota, "home").where(_draw("part", F.lit(step), F.lit("move")) < F.col("share")).select("part", "home"), f"moves-{step}"))
        moved = work.save(linked.join(moves, "part", "left").select("row", "size", "part", F.coalesce("home", "shard").alias("shard")), f"linked-{step}")
        work.drop(linked)
        linked, before, loads = moved, loads, _loads(moved, shards)
        stalled = stalled + 1 if loads == before else 0
        step += 1
    return linked


def assign(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``law`` ("bytes"), ``shard``, ``slot`` and ``grown_shard`` (null).

    Slots number the documents of a shard from 0 without gaps."""
    spark = documents.sparkSession
    work = Workspace(spark, "sharding")
    text = F.coalesce("text", F.lit(""))
    sized = work.save(documents.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), (F.octet_length(text) + OVERHEAD).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash")), "sized")
    rows, total = sized.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    capacity = max(1.0, total / shards)

    same = ["size", "text_crc32", "text_hash"]
    groups = sized.groupBy(*same).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = work.small(work.save(groups.withColumn("parts", F.ceil(F.col("n") * F.col("size") / (PART * capacity)).cast("bigint")), "groups"))
    known = sized.join(groups, same, "left")
    part = F.xxhash64("text_hash", "text_crc32", F.pmod(F.xxhash64("row"), "parts"))
    linked = work.save(known.where("n is not null").select("row", "size", part.alias("part")), "parts")
    linked = propagate(work.save(start(linked, shards, capacity), "linked"), shards, capacity, work)

    # Units of unlinked documents: at most shards / LARGE large ones and twice as many buckets, largest first to the emptiest shard.
    large = F.col("size") > LARGE * capacity
    buckets = int(2 * shards / LARGE)
    alone = known.where("n is null").select("row", "size", F.when(large, F.col("row")).otherwise(-1 - F.pmod(F.xxhash64("row"), F.lit(buckets))).alias("unit"))
    units = [tuple(row) for row in alone.groupBy("unit").agg(F.sum("size").alias("bytes")).collect()]
    placed, _ = _fill(_loads(linked, shards), units)
    filled = alone.join(F.broadcast(spark.createDataFrame(placed, "unit bigint, shard int")), "unit")

    blocks = max(1, rows // (shards * NUMBERED))
    placed = linked.select("row", "shard").unionByName(filled.select("row", "shard")).withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
    placed = work.save(sized.drop("text_hash").join(placed, "row"), "placed")
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n")).withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "row")) - 1
    return placed.withColumn("within", within).join(starts, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("start") + F.col("within")).cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
