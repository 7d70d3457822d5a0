"""Document fingerprints by locally consistent parsing.

A text is cut into short phrases, its phrases into longer ones, and so on.  Where a
phrase starts is decided by deterministic coin tossing: each symbol is compared with
the one before it and gets the place and value of the lowest bit that differs; after
a few rounds the labels are below six, and phrases start where a label is lowest.
That depends on a few neighbours only.  So a passage is cut alike wherever it stands,
except near its ends, and its phrases get the same names.

A fingerprint samples the names of phrases of about ten bytes: one register for each
part of the range of names holds the smallest one there.  The likeness of two
fingerprints estimates which share of their texts' phrases is common to both.

Null texts count as empty; two texts without phrases are alike.  A text shorter than one
phrase is one.  Repeated rows have equal fingerprints and follow each other.  Texts are
read whole, and a long one is handled alone."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revlens.llm.store import Workspace
from revlens.llm.text import buffer, slices

#: Times that phrases are joined to longer ones before their names are sampled.  Each time they get about three times as long.
LEVEL = 2
REGISTERS = 128
#: Text parsed at once; takes about a hundred times as much memory.
SLICE_BYTES = 1 << 20

_rng = np.random.default_rng(20)
#: Odd factors for the places within a phrase.  No phrase is longer than twice the number of final labels.
_FACTORS = _rng.integers(0, 1 << 63, 64, np.uint64) << np.uint64(1) | np.uint64(1)


def _toss(labels: int) -> np.ndarray:
    """New label for each pair of different labels (below ``labels``) of a symbol and the one before it."""
    own, before = np.meshgrid(np.arange(labels), np.arange(labels), indexing="ij")
    differing = own ^ before
    place = np.bitwise_count((differing & -differing) - (differing > 0))
    return (2 * place + (own >> place & 1)).astype(np.uint8).ravel()


#: Labels stay below 128, 14, 8 and 6 after each round.
_ROUNDS = [(size, _toss(size)) for size in (128, 16, 8)]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _merge_repeats(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One symbol for each run of equal ones, as neighbours must differ."""
    first = np.ones(len(symbols), bool)
    first[1:] = symbols[1:] != symbols[:-1]
    first[starts] = True
    place = np.flatnonzero(first)
    length = np.diff(place, append=len(symbols)).astype(np.uint64)
    merged = symbols[place]
    repeated = length > 1
    merged[repeated] = _mix(merged[repeated] + length[repeated] * np.uint64(0x9E3779B97F4A7C15))
    return merged, np.searchsorted(place, starts)


def parse(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of consecutive sequences, each of which ``starts`` somewhere and isn't empty."""
    symbols, starts = _merge_repeats(symbols, starts)
    # The first symbol of a sequence has none before it; it counts as differing in the lowest bit.
    differing = np.empty_like(symbols)
    differing[1:] = symbols[1:] ^ symbols[:-1]
    differing[starts] = 1
    # Neighbours are equal only if different runs got the same name, which is as good as impossible.
    lowest = np.bitwise_count((differing & (~differing + np.uint64(1))) - np.uint64(1)) & np.uint8(63)
    label = (lowest << np.uint8(1)) | (symbols >> lowest & np.uint64(1)).astype(np.uint8)
    for size, table in _ROUNDS:
        pair = label.astype(np.uint16) * np.uint16(size)
        pair[1:] += label[:-1]
        new = table[pair]
        new[starts] = label[starts] & 1
        label = new
    lower = label[1:] < label[:-1]
    opens = np.zeros(len(label), bool)
    opens[1:-1] = lower[:-1] & ~lower[1:]
    # A sequence's last symbol never opens a phrase, so there are fewer phrases than symbols.
    opens[starts[1:] - 1] = False
    opens[starts] = True
    place = np.flatnonzero(opens)
    inside = np.arange(len(symbols)) - np.repeat(place, np.diff(place, append=len(symbols)))
    return _mix(np.add.reduceat(symbols * _FACTORS[inside], place)), np.searchsorted(place, starts)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """Registers of each text; an empty one is 0."""
    found = [np.zeros((0, REGISTERS), np.uint16)]
    for part in slices(texts, SLICE_BYTES):
        data, offsets = buffer(part)
        filled = np.flatnonzero(np.diff(offsets))
        registers = np.full(len(part) * REGISTERS, 0xFFFF, np.uint16)
        if len(filled):
            names, starts = data.astype(np.uint64) + np.uint64(1), offsets[filled]
            for _ in range(LEVEL):
                names, starts = parse(names, starts)
            text = np.repeat(filled, np.diff(starts, append=len(names)))
            # The upper bits of a name choose its register, others are its rank there.
            place = text * REGISTERS + (names >> np.uint64(57)).astype(np.int64)
            np.minimum.at(registers, place, (names >> np.uint64(40) & np.uint64(0xFFFF)).astype(np.uint16) % np.uint16(0xFFFF))
        found.append((registers + np.uint16(1)).reshape(-1, REGISTERS))
    return np.concatenate(found)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of phrases that texts have in common, from 0 to 1, by their fingerprints."""
    used = ((a > 0) | (b > 0)).sum(1)
    same = ((a == b) & (a > 0)).sum(1)
    # From the share of all phrases that both have to the share of each text's own.
    return np.where(used > 0, 2 * same / np.maximum(used + same, 1), 1.0)


_RESULT = "doc_id {id}, n_chars bigint, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"
_DIGESTS = ("edited_sha256", "fingerprint", "edited_fingerprint")


def _edit(text: str, following: str) -> str:
    """``text`` with its last third replaced by the start of the ``following`` one."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def _describe(ids: pa.Array, texts: list[str], own: np.ndarray, following: list[str], next_: np.ndarray) -> list[pa.Array]:
    """Result columns for ``texts`` and their fingerprints, with those that follow each."""
    edited = [_edit(*pair).encode() for pair in zip(texts, following)]
    changed = fingerprints(pa.array(edited, pa.large_binary()))
    as_bytes = lambda registers: pa.array([row.tobytes() for row in registers.astype(">u2")], pa.binary())
    return [ids, pa.array(map(len, texts), pa.int64()), pa.array([hashlib.sha256(text).digest() for text in edited], pa.binary()),
            as_bytes(own), as_bytes(changed), pa.array(likeness(own, changed)), pa.array(likeness(own, next_))]


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Describe sorted documents, each with the next one.  The last one's next is in another task: it is
    given back with its text, and so is the first text, for the task before."""
    task, held = TaskContext.get().partitionId(), None
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "task", "edge", "edge_text"]

    def edge(ids: pa.Array, kind: str, text: str) -> pa.RecordBatch:
        none = [pa.nulls(1, type_) for type_ in (pa.int64(), *[pa.binary()] * 3, *[pa.float64()] * 2)]
        return pa.RecordBatch.from_arrays([ids, *none, pa.array([task], pa.int32()), pa.array([kind]), pa.array([text], pa.string())], names)

    for batch in batches:
        for start, part in _parts(batch):
            ids, texts = batch["doc_id"].slice(start, len(part)), part.cast(pa.large_string()).to_pylist()
            own = fingerprints(part)
            if held is None:
                yield edge(pa.nulls(1, ids.type), "first", texts[0])
            else:
                ids, texts, own = pa.concat_arrays([held[0], ids]), [held[1], *texts], np.concatenate([held[2], own])
            done = _describe(ids[:-1], texts[:-1], own[:-1], texts[1:], own[1:])
            yield pa.RecordBatch.from_arrays([*done, pa.nulls(len(ids) - 1, pa.int32()), *[pa.nulls(len(ids) - 1, pa.string())] * 2], names)
            held = ids[-1:], texts[-1], own[-1:]
    if held is not None:
        yield edge(held[0], "last", held[1])


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.Array]]:
    start = 0
    for part in slices(batch["text"]):
        yield start, part
        start += len(part)


def _describe_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, following = batch["text"], batch["following"]
        done = _describe(batch["doc_id"], texts.to_pylist(), fingerprints(texts), following.to_pylist(), fingerprints(following))
        yield pa.RecordBatch.from_arrays(done, ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def compare(documents: DataFrame) -> DataFrame:
    """Fingerprint of every document, and of the document after an edit that takes its end from the next one.

    Documents are in descending order of ``doc_id``, those without one at the end, and after the last comes the first.
    ``near_edited`` and ``near_next`` are the likeness to the edited text and to the next document."""
    work = Workspace(documents.sparkSession, "fingerprints")
    result = _RESULT.format(id=documents.schema["doc_id"].dataType.simpleString())
    order = [F.desc_nulls_last("doc_id"), F.asc("tie")]
    ordered = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    ordered = ordered.repartitionByRange(*order).sortWithinPartitions(*order).drop("tie")
    found = work.save(ordered.mapInArrow(_chain, f"{result}, task int, edge string, edge_text string"), "found")

    # At most two rows for each task are left to put together.
    edges = found.where("edge is not null").select("doc_id", "task", "edge", "edge_text")
    firsts = edges.where("edge = 'first'").select("task", F.col("edge_text").alias("following"))
    tasks = work.save(firsts.select("task", F.coalesce(F.lead("task").over(Window.orderBy("task")), F.min("task").over(Window.partitionBy())).alias("next")), "tasks")
    pairs = edges.where("edge = 'last'").withColumnRenamed("edge_text", "text").join(tasks, "task").join(firsts.withColumnRenamed("task", "next"), "next")
    columns = [field.split()[0] for field in result.split(", ")]
    whole = found.where("edge is null").select(columns).unionByName(pairs.select("doc_id", "text", "following").mapInArrow(_describe_pairs, result))
    return whole.withColumns({name: F.lower(F.hex(name)) for name in _DIGESTS})
