"""Byte n-grams within words: counting them with Spark and looking them up in sorted arrays.

A word is read as the space before it, its bytes and the space after it.  The
n-gram at a byte holds that byte and the ones before it, back to the word's
first space; missing places are zero.  Up to eight bytes fit one integer, which
serves as exact key.  What a model says of a word thus depends on the word alone,
so each distinct word needs scoring only once.

A model learns from every n-gram.  Tasks score the distinct n-grams, those with the
same last context bytes together.  The most frequent ones are then known to every
task with their scores, and the others are joined."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.text import buffer

#: So many n-grams at most are known to every task; the scores of the others are joined.
COMMON = 1 << 20
#: N-grams up to this length, 65,792 at most, are known to every task that scores n-grams.
SHORT = 2
#: N-grams scored together; those with the same last SHORT context bytes always are.
CHUNK = 1 << 20
#: Bytes of text whose words are handled together: the more, the rarer a new word.
SLICE_BYTES = 4 << 20


def keys(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Key of the n-gram at each byte of each word and at the space after it, and where each word starts."""
    data, offsets = buffer(words.view(pa.large_binary()))
    number, lengths = np.arange(len(words)), np.diff(offsets)
    starts = offsets[:-1] + number
    spaced = np.full(order + len(data) + len(words), 0x20, np.uint8)  # one space before, one after each word
    spaced[order + np.arange(len(data)) + np.repeat(number, lengths)] = data
    before = np.arange(len(data) + len(words)) - np.repeat(starts, lengths + 1) + 1
    key = spaced[order:].astype(np.int64)
    for i in range(1, order):
        key |= np.where(before >= i, spaced[order - i:len(spaced) - i].astype(np.int64) << (8 * i), 0)
    return key, starts


def count(words: pa.Array, times: np.ndarray, order: int) -> pa.RecordBatch:
    """Counts of the n-grams of ``words`` that occur so many ``times``.  A key may come more than once."""
    key, starts = keys(words, order)
    times = np.repeat(times, np.diff(starts, append=len(key)))
    bits, grams, counts = 63 - 8 * order, [], []
    shift = 0
    while len(key):
        # Key and count share an integer, which sorts fast; a count too large for its bits takes several turns.
        packed = np.sort(key << bits | times & ((1 << bits) - 1))
        found = packed >> bits
        first = np.flatnonzero(np.diff(found, prepend=-1))
        grams.append(found[first])
        counts.append(np.add.reduceat(packed & ((1 << bits) - 1), first) << shift)
        shift += bits
        times = times >> bits
        key, times = key[times > 0], times[times > 0]
    none = [np.zeros(0, np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(grams or none)), pa.array(np.concatenate(counts or none))], ["gram", "n"])


def tally(words: pa.Array, times: np.ndarray, learned: np.ndarray, order: int) -> Iterator[pa.RecordBatch]:
    """Counts of the n-grams of ``words``: ``gram``, ``times``, and ``n``, the occurrences in words to learn from."""
    for flag in (True, False):
        part = count(words.filter(pa.array(learned == flag)), times[learned == flag], order)
        yield pa.RecordBatch.from_arrays([part["gram"], part["n"], part["n"] if flag else pa.array(np.zeros(len(part), np.int64))], ["gram", "times", "n"])


@dataclass
class Level:
    """N-grams of one length, in order."""

    keys: np.ndarray
    counts: np.ndarray
    #: Different bytes found before each n-gram.
    contexts: np.ndarray
    #: How many n-grams of this length there are with 1 to 4 occurrences, and with 1 to 4 contexts.
    rare: np.ndarray
    rare_contexts: np.ndarray

    def __post_init__(self):
        """Number the contexts (an n-gram without its last byte): ``context_keys``, in order, and each n-gram's ``parent``."""
        self.context_keys, self.parent = np.unique(self.keys >> 8, return_inverse=True)


def levels(counts: DataFrame, order: int, longest: int | None = None) -> list[Level]:
    """From counts of n-grams of ``order`` bytes (``gram``, ``n``): the n-grams of each length from 1 to ``order``.

    Those with more than ``longest`` bytes stay out of the driver; their levels only tell how many are rare."""
    every = counts.groupBy("gram").agg(F.sum("n").alias("n")).select("n", F.explode(F.array(*[
        F.struct(F.lit(k).alias("length"), F.col("gram").bitwiseAND(F.lit((1 << 8 * k) - 1)).alias("gram"),
                 F.shiftright("gram", 8 * k).bitwiseAND(F.lit(255)).alias("before")) for k in range(1, order + 1)])).alias("x"))
    sums = (every.groupBy("x.length", "x.gram", "x.before").agg(F.sum("n").alias("n"))
            .groupBy("length", "gram").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("contexts"))).persist()
    tallies = {row["length"]: row for row in sums.groupBy("length").agg(
        *[F.count(F.when(F.col(c) == i, 1)).alias(f"{c}{i}") for c in ("n", "contexts") for i in range(1, 5)]).collect()}
    kept = sums.where(F.col("length") <= (longest or order)).toArrow().to_pandas().sort_values(["length", "gram"])
    sums.unpersist()
    found = []
    for k in range(1, order + 1):
        part = kept[kept["length"] == k]
        rare = np.array([[tallies[k][f"{c}{i}"] if k in tallies else 0 for i in range(1, 5)] for c in ("n", "contexts")], float)
        found.append(Level(part["gram"].to_numpy(np.int64), part["n"].to_numpy(float), part["contexts"].to_numpy(float), *rare))
    return found


def _with_longer(known: list[Level], keys: np.ndarray, counts: np.ndarray) -> list[Level]:
    """``known``, its levels above SHORT filled from all n-grams of full length with certain last context bytes."""
    order = np.argsort(keys)
    keys, counts, contexts, longer = keys[order], counts[order].astype(float), np.ones(len(keys)), []
    for length in range(len(known), SHORT, -1):
        if length < len(known):
            keys, place = np.unique(keys & ((1 << 8 * length) - 1), return_inverse=True)
            counts, contexts = np.bincount(place, counts, len(keys)), np.bincount(place, minlength=len(keys)).astype(float)
        longer.append(Level(keys, counts, contexts, known[length - 1].rare, known[length - 1].rare_contexts))
    return [*known[:SHORT], *longer[::-1]]


def _whole_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``context`` in tables of about CHUNK rows, each context whole in one of them."""
    held, rows, limit = [], 0, CHUNK
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= limit:
            table = pa.Table.from_batches(held)
            context = table["context"].to_numpy()
            cut = int(np.searchsorted(context, context[-1]))
            if cut:
                yield table.slice(0, cut)
            held, rows = table.slice(cut).to_batches(), rows - cut
            limit = max(CHUNK, 2 * rows)
    if rows:
        yield pa.Table.from_batches(held)


def scores(counts: DataFrame, order: int, model: Callable) -> DataFrame:
    """Log probability (``score``) of the last byte of each n-gram after those before it, and its ``times``.

    ``counts`` has each n-gram of ``order`` bytes once, as summed from ``tally``.  The model,
    made from levels, learns from all with ``n`` above 0."""
    known = counts.sparkSession.sparkContext.broadcast(levels(counts.where("n > 0"), order, SHORT))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_contexts(batches):
            keys, n = part["gram"].to_numpy(), part["n"].to_numpy()
            found = model(_with_longer(known.value, keys[n > 0], n[n > 0])).score(keys)
            yield from pa.table({"gram": part["gram"], "times": part["times"], "score": found}).to_batches()

    context = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * SHORT) - 1))
    return (counts.select("gram", "times", "n", context.alias("context")).repartition("context").sortWithinPartitions("context")
            .mapInArrow(scored, "gram bigint, times bigint, score double"))


@dataclass
class Common:
    """The most frequent n-grams, in order, and their log probabilities."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, scores: DataFrame) -> Common:
        """At most COMMON of ``scores``: all that occur at least 1, 2, 4, 8... times."""
        size = F.length(F.bin("times"))
        least, total = 65, 0
        for row in sorted(scores.groupBy(size.alias("size")).count().collect(), reverse=True):
            total += row["count"]
            if total > COMMON:
                break
            least = row["size"]
        found = scores.where(size >= least).select("gram", "score").toArrow().to_pandas().sort_values("gram")
        return cls(found["gram"].to_numpy(np.int64), found["score"].to_numpy(float))

    def score(self, words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log probability of each word without its other n-grams; these, in a row; and how many each word has."""
        key, starts = keys(words, order)
        if not len(starts):
            return np.zeros(0), key, np.zeros(0, np.int64)
        place = find(self.keys, key)
        return (np.add.reduceat(np.where(place >= 0, np.append(self.values, 0.0)[place], 0.0), starts),
                key[place < 0], np.add.reduceat((place < 0).astype(np.int64), starts))


def find(sorted_keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted key, or -1."""
    if not len(sorted_keys):
        return np.full(len(wanted), -1)
    place = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    return np.where(sorted_keys[place] == wanted, place, -1)
