"""How much the sources of a language differ in the terms they use.

A source's term counts are the leaves of a binary tree over the language's terms.
Equal subtrees are stored once (hash-consing), for all sources together, so most of
the tree of a small source is one node: "nothing here".  Two sources are compared by
walking both trees at once; a pair of nodes met again, wherever it stands, already has
its price.  Terms are dealt into blocks, and each block is a tree of its own, so no
task holds a whole vocabulary.

A term is a run of letters and characters beyond ASCII, with only A-Z lower-cased.
Terms found in fewer than three documents of a language don't count.  Null texts,
languages and sources count as empty; each repeated row counts again.  A source without
terms is compared too, and with no terms at all every difference is 0.  All arithmetic is exact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revlens.llm.store import Workspace
from revlens.llm.text import buffer, slices, split_words

#: Documents of a language that must hold a term.
SPREAD = 3
#: Terms listed for each source.
LISTED = 200
#: Rates are counted in parts of this number.
UNIT = 1_000_000_000
#: Terms times sources compared in one task.
CELLS = 1 << 19

_byte = np.arange(256, dtype=np.uint8)
_capital = (_byte >= 0x41) & (_byte <= 0x5A)
#: Terms in lower case, every other byte a space.
_TERM = np.where(_capital, _byte + 0x20, np.where((_byte >= 0x80) | ((_byte >= 0x61) & (_byte <= 0x7A)), _byte, 0x20)).astype(np.uint8)


def _tally(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Distinct keys, how often each occurs, and the sum of its weights."""
    order = np.argsort(keys, kind="stable") if weights is not None else None
    keys = np.sort(keys) if order is None else keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    times = np.diff(first, append=len(keys))
    if order is None:
        return keys[first], times
    return keys[first], times, np.add.reduceat(weights[order], first) if len(first) else weights[:0]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents with it, by ``lang`` and ``source``, for each slice of texts."""
    for batch in batches:
        start = 0
        langs, sources = (batch[name].dictionary_encode() for name in ("lang", "source"))
        group = langs.indices.to_numpy(zero_copy_only=False).astype(np.int64) * max(1, len(sources.dictionary)) + sources.indices.to_numpy(zero_copy_only=False)
        for part in slices(batch["text"]):
            data, offsets = buffer(part)
            words = split_words(pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(_TERM[data])]))
            width = max(1, len(words.distinct))
            text = np.repeat(np.arange(start, start + len(part)), np.diff(words.offsets))
            found, times = _tally(text * width + words.codes)
            keys, documents, n = _tally(group[found // width] * width + found % width, times)
            where, start = keys // width, start + len(part)
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(where // max(1, len(sources.dictionary)))), sources.dictionary.take(pa.array(where % max(1, len(sources.dictionary)))),
                 words.distinct.take(pa.array(keys % width)).cast(pa.string()), pa.array(n), pa.array(documents)], ["lang", "source", "term", "n", "documents"])


def rate(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(UNIT * (counts + 1) / totals), by long division in base 1000, so that no product overflows."""
    digits, rest = np.divmod(counts + 1, totals)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, totals)
        digits = digits * 1000 + digit
    return digits + 1


def grow(leaves: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Trees over the rows of ``leaves`` (numbers; as many as a power of two): each row's root, and each level's
    distinct nodes as left and right child, from the leaves up."""
    levels = []
    while leaves.shape[1] > 1:
        width = int(leaves.max()) + 1
        nodes, number = np.unique(leaves[:, ::2] * width + leaves[:, 1::2], return_inverse=True)
        levels.append(np.stack([nodes // width, nodes % width]))
        leaves = number.reshape(len(leaves), -1)
    return leaves[:, 0], levels


def differences(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """For each row of ``counts`` (source by term) its difference to every other row, summed over the terms."""
    sources, terms = counts.shape
    result = np.zeros((sources, sources), np.int64)
    if not terms:
        return result
    # Terms used alike stand together, so that more subtrees are equal; -1 fills the tree up.
    filled = np.full((sources, 1 << (terms - 1).bit_length()), -1, np.int64)
    filled[:, :terms] = counts[:, np.argsort(-counts.sum(0), kind="stable")]
    values, leaves = np.unique(filled, return_inverse=True)
    roots, levels = grow(leaves.reshape(filled.shape))
    for one in range(sources - 1):
        # Walk down the tree of ``one`` together with those of all later sources; each pair of nodes is met once.
        other, a, b, met = np.arange(one + 1, sources), np.full(sources - one - 1, roots[one]), roots[one + 1:], []
        for nodes in reversed(levels):
            width = int(nodes.max()) + 1
            pairs = np.concatenate([(other * width + nodes[side][a]) * width + nodes[side][b] for side in (0, 1)])
            pairs, place = np.unique(pairs, return_inverse=True)
            met.append(place.reshape(2, -1))
            other, a, b = pairs // width // width, pairs // width % width, pairs % width
        real = values[a] >= 0
        p, q = rate(np.maximum(values[a], 0), totals[one]), rate(np.maximum(values[b], 0), totals[other])
        prices = np.where(real, (p - q) ** 2 // np.stack([q, p]), 0)
        for place in reversed(met):
            prices = prices[:, place[0]] + prices[:, place[1]]
        result[one, one + 1:], result[one + 1:, one] = prices
    return result


def _compare_block(block: pa.Table) -> pa.Table:
    """Differences between all sources over one block of a language's terms.  A row without a term names a source."""
    block = block.combine_chunks()
    named = block.filter(pa.compute.is_null(block["term"])).sort_by("source")
    names, totals = named["source"].combine_chunks(), named["total"].to_numpy()
    used = block.filter(pa.compute.is_valid(block["term"]))
    terms = used["term"].combine_chunks().dictionary_encode()
    counts = np.zeros((len(names), len(terms.dictionary)), np.int64)
    counts[pa.compute.index_in(used["source"], names).to_numpy(), terms.indices.to_numpy(zero_copy_only=False)] = used["n"].to_numpy()
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table({"lang": pa.repeat(block["lang"][0], len(one)), "source": names.take(pa.array(one)), "item": names.take(pa.array(other)),
                     "value": differences(counts, totals)[one, other]})


def _rate(count: str, total: str) -> Column:
    """``rate`` of two columns."""
    return F.expr(f"1 + (cast({UNIT} as decimal(10,0)) * cast({count} + 1 as decimal(19,0))) div cast({total} as decimal(19,0))")


def audit(documents: DataFrame) -> DataFrame:
    """One row per ``lang``, ``source``, ``part`` and ``rank``: ``item`` and its ``value``.

    Part "pair" prices the difference to each other source, part "term" the terms that the source uses more than its language does."""
    work = Workspace(documents.sparkSession, "divergence")
    texts = documents.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counts = texts.mapInArrow(_count_terms, "lang string, source string, term string, n bigint, documents bigint")
    counts = work.save(counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "counts")
    terms = work.save(counts.groupBy("lang", "term").agg(F.sum("n").alias("all"), F.sum("documents").alias("documents")).where(F.col("documents") >= SPREAD).drop("documents"), "terms")
    used = work.save(counts.drop("documents").join(work.small(terms), ["lang", "term"]), "used")

    # ``total`` is what a rate is divided by: occurrences of kept terms, and one more for each term.
    langs = terms.groupBy("lang").agg(F.sum("all").alias("occurrences"), F.count(F.lit(1)).alias("terms"))
    sums = used.groupBy("lang", "source").agg(F.sum("n").alias("occurrences"))
    none = F.lit(0).cast("bigint")
    sources = work.save(texts.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(langs.drop("occurrences"), "lang", "left").select(
        "lang", "source", (F.coalesce("occurrences", none) + F.coalesce("terms", none)).alias("total"), F.coalesce("terms", none).alias("terms")), "sources")
    blocks = work.small(work.save(sources.groupBy("lang").agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) * F.first("terms") / CELLS)).cast("int").alias("blocks")), "blocks"))

    cells = used.join(blocks, "lang").select("lang", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), "source", "term", "n", none.alias("total"))
    names = sources.join(blocks, "lang").select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source",
                                                F.lit(None).cast("string").alias("term"), none.alias("n"), "total")
    pairs = cells.unionByName(names).groupBy("lang", "block").applyInArrow(_compare_block, "lang string, source string, item string, value bigint")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    rates = (used.join(work.small(sources), ["lang", "source"]).join(work.small(work.save(langs.select("lang", F.expr("occurrences + terms").alias("lang_total")), "langs")), "lang")
             .select("lang", "source", F.col("term").alias("item"), _rate("n", "total").alias("p"), _rate("all", "lang_total").alias("q")))
    typical = rates.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).withColumn("rank", rank).select(columns)
            .unionByName(typical.withColumn("part", F.lit("term")).withColumn("rank", rank).where(F.col("rank") <= LISTED).select(columns)))
