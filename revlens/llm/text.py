"""Whole texts in Arrow batches: bounded slices, byte buffers and words."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ASCII white space; what lies between it is a word.  ``bytes.split()`` splits at the same bytes.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Texts handled at once.  A longer text is handled alone, and whole.
SLICE_BYTES = 4 << 20


def as_binary(texts: pa.Array) -> pa.Array:
    """UTF-8 bytes of each text; a null counts as empty."""
    texts = texts.cast(pa.large_binary())
    return pc.fill_null(texts, b"") if texts.null_count else texts


def release() -> None:
    """Give memory that is free again back to the system.

    Spark keeps Python workers for later tasks, and several of them share an executor's memory."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of ``texts`` (as bytes) of about ``limit`` bytes, one text at least.

    What the work on them took is released after the last one."""
    texts = as_binary(texts)
    part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // limit
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts.slice(start, end - start)
    release()


def buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of binary ``texts`` in a row, and where each text starts (and the last one ends)."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if offsets else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def count_words(texts: pa.Array) -> np.ndarray:
    """Number of words in each text."""
    counts = [np.zeros(0, np.int64)]
    for part in slices(texts):
        data, offsets = buffer(part)
        inside = ~SPACE[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        starts = offsets[:-1][np.diff(offsets) > 0]
        first[starts] = inside[starts]
        total = np.concatenate([[0], np.cumsum(first, dtype=np.int64)])
        counts.append(total[offsets[1:]] - total[offsets[:-1]])
    return np.concatenate(counts)


@dataclass
class Words:
    """Words of consecutive texts: each distinct one once, and the texts as numbers of words."""

    distinct: pa.Array
    codes: np.ndarray
    #: Where each text starts in ``codes``, and where the last one ends.
    offsets: np.ndarray

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum over each text's words of the value of each distinct word."""
        sums = np.concatenate([[0.0], np.cumsum(values[self.codes])])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def split_words(texts: pa.Array) -> Words:
    """Words of binary ``texts``."""
    parts = pc.ascii_split_whitespace(texts.view(pa.large_string()))
    encoded = parts.flatten().dictionary_encode()
    codes, offsets = encoded.indices.to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False))])
    # White space at either end of a text leaves an empty part, which is no word.
    lengths = pc.binary_length(encoded.dictionary).to_numpy(zero_copy_only=False)
    if len(lengths) and lengths.min() == 0:
        empty = int(np.argmin(lengths))
        word = codes != empty
        offsets = np.concatenate([[0], np.cumsum(word)])[offsets]
        codes = codes[word] - (codes[word] > empty)
        return Words(encoded.dictionary.take(pa.array(np.delete(np.arange(len(lengths)), empty))), codes, offsets)
    return Words(encoded.dictionary, codes, offsets)
