"""How filters interact: what each would remove in every order they could run in.

A document fails some of the filters, which is its mask.  Documents with the same
mask (and part of the corpus) fare alike in every order, so they are counted first.
Each such cell is then folded over all orders at once with SQL's higher-order
functions, which gives one weighted record per order and step, and the records of a
part's cells are added up one by one.  A part has at most 32 cells, whatever its size.

Null texts count as empty.  A null ``doc_id`` is neither smaller nor larger than
another, and rows that share a ``doc_id`` don't count as copies of each other.  An
empty table has no parts, so no rows."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.store import Workspace

#: Each filter's letter stands for one bit of the mask, the first letter for the lowest.
FILTERS = "ABCDE"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
_RECORD = "struct<bit: int, " + ", ".join(f"{name}: bigint" for name in COUNTS) + ">"


def text_mask(text: Column) -> Column:
    """Bits of the filters that look at a text alone: few words (A), repetitive words (B), many capitals (C), odd signs (D)."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    fails = [F.size(words) < 100,
             F.size(F.array_distinct(words)) * F.lit(100).cast("bigint") < F.size(words) * F.lit(80).cast("bigint"),
             F.regexp_count(text, F.lit("[A-Z]")) * F.lit(100).cast("bigint") > F.length(text) * F.lit(10).cast("bigint"),
             text.rlike(r"[#$%&*|]")]
    return sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(fails)), F.lit(0))


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``mask``, ``good`` and ``toxic`` of every document."""
    work = Workspace(documents.sparkSession, "filter-audit")
    text = F.coalesce("text", F.lit(""))
    judged = work.save(documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_mask(text).alias("mask"),
                                        F.unhex(F.sha2(text, 256)).alias("digest")), "judged")
    # The last filter, E, removes copies of texts with a smaller doc_id.
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.lit(0).alias("copy"))
    copy = F.coalesce("copy", F.when(F.col("doc_id").isNull(), 0).otherwise(1 << FILTERS.index("E")))
    marks = labels.groupBy("doc_id").agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    return (judged.join(firsts, ["digest", "doc_id"], "left").join(work.small(work.save(marks, "marks")), "doc_id", "left")
            .select("part", F.col("mask").bitwiseOR(copy).alias("mask"), *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic"))))


def _fold(order: Column) -> Column:
    """Records of one cell (``mask``, ``n``, ``good``, ``toxic``) for each step of an order."""
    def step(state: Column, bit: Column) -> Column:
        fails, gone = F.col("mask").bitwiseAND(bit) != 0, state["gone"]
        count = lambda condition, n="n": F.when(condition, F.col(n)).otherwise(F.lit(0).cast("bigint"))
        record = F.struct(bit.alias("bit"), count(~gone & ~fails), count(~gone & fails), count(gone & fails), count(F.col("mask") == bit),
                          count(~gone & fails, "good"), count(~gone & fails, "toxic")).cast(_RECORD)
        return F.struct((gone | fails).alias("gone"), F.concat(state["steps"], F.array(record)).alias("steps"))

    start = F.struct(F.lit(False).alias("gone"), F.array().cast(f"array<{_RECORD}>").alias("steps"))
    return F.aggregate(order, start, step, lambda state: state["steps"])


def _add(a: Column, b: Column) -> Column:
    return F.struct(a["bit"].alias("bit"), *((a[name] + b[name]).alias(name) for name in COUNTS))


def audit(judged: DataFrame) -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step``: documents kept and removed there.

    ``redundant`` counts documents failing the step's filter that an earlier one
    removed, ``unique_fails`` those failing it alone, ``good_lost`` and ``toxic_lost``
    removed documents with that label.  ``shapley`` is what the filter removes, summed over all orders."""
    names = ["".join(order) for order in permutations(FILTERS)]
    orders = F.array(*[F.array(*[F.lit(1 << FILTERS.index(letter)) for letter in name]) for name in names])
    cells = judged.groupBy("part", "mask").agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    records = cells.select("part", F.flatten(F.transform(orders, _fold)).alias("records"))
    parts = records.groupBy("part").agg(F.collect_list("records").alias("cells"))
    total = F.aggregate(F.slice("cells", F.lit(2), F.greatest(F.size("cells") - 1, F.lit(0))), F.element_at("cells", 1), lambda a, b: F.zip_with(a, b, _add))
    share = lambda bit: F.aggregate("total", F.lit(0).cast("bigint"), lambda sum_, x: sum_ + F.when(x["bit"] == bit, x["removed"]).otherwise(0))
    shares = F.create_map(*[x for i in range(len(FILTERS)) for x in (F.lit(1 << i), share(1 << i))])
    rows = parts.select("part", total.alias("total")).select("part", shares.alias("shares"), F.posexplode("total").alias("place", "record"))
    order = F.element_at(F.array(*map(F.lit, names)), (F.floor(F.col("place") / len(FILTERS)) + 1).cast("int"))
    return rows.select("part", order.alias("filter_order"), (F.col("place") % len(FILTERS) + 1).alias("step"), *(F.col("record")[name].alias(name) for name in COUNTS),
                       F.col("shares")[F.col("record")["bit"]].alias("shapley"))
