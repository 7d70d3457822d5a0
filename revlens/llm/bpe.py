"""Byte-level BPE: texts to token ids and back, with the tokenizers library.

A rank file lists the vocabulary as bytes.  The library works on characters, so
each byte is written as one printable character and merges are derived from the
ranks.  Texts are cut by the vocabulary's split pattern; every distinct piece is
encoded once and remembered, since most pieces of a corpus recur.

Null texts count as empty and give no tokens.  Text that looks like a special
token is ordinary text.  Any UTF-8 text decodes to exactly its own bytes."""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from revlens.llm.text import release, slices

#: How texts are cut before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct pieces a worker remembers before it starts afresh, and where memory is shared with other work.
REMEMBERED = 150_000
FEWER_REMEMBERED = 50_000
#: Pieces encoded in one call, whose result also has offsets and masks.
TOGETHER = 5_000
#: Text cut into pieces at once.
SLICE_BYTES = 1 << 20


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """Tokens of a rank file in the order of their ids (lines of base64 token and rank)."""
    rows = spark.read.text(path if "://" in path else f"file://{path}").collect()  # a vocabulary: tens of thousands of lines
    ranks = {int(rank): base64.b64decode(token) for token, rank in (row.value.split() for row in rows if row.value)}
    return [ranks[i] for i in range(len(ranks))]


class Codec:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, tokens: Iterable[bytes], remembered: int = REMEMBERED):
        self.tokens, self.remembered = list(tokens), remembered
        letters = byte_characters()
        written = ["".join(letters[b] for b in token) for token in self.tokens]
        rank = {token: i for i, token in enumerate(written)}
        merges = [pair for token in written
                  for pair in sorted(((token[:i], token[i:]) for i in range(1, len(token)) if token[:i] in rank and token[i:] in rank),
                                     key=lambda pair: (rank[pair[0]], rank[pair[1]]))]
        self.library = Tokenizer(models.BPE(vocab=rank, merges=merges))
        self.library.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.pieces: dict[str, bytes] = {}
        self.cut = regex.compile(PATTERN).findall

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        cut = [self.cut(text) for text in texts]
        new = list(set().union(*cut) - self.pieces.keys())
        if len(self.pieces) + len(new) > self.remembered:
            self.pieces.clear()
            new = list(set().union(*cut))
        for i in range(0, len(new), TOGETHER):
            part = new[i:i + TOGETHER]
            encoded = self.library.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(encoded.ids, "<u4").tobytes()
            ends = (4 * np.searchsorted(encoded.word_ids, np.arange(len(part) + 1))).tolist()
            self.pieces.update((piece, ids[start:end]) for piece, start, end in zip(part, ends, ends[1:]))
        return [b"".join(map(self.pieces.__getitem__, pieces)) for pieces in cut]

    def decode(self, ids: bytes) -> bytes:
        """Bytes that the ids stand for; a character split over tokens comes back whole."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def offsets(self, ids: bytes) -> np.ndarray:
        """Character at which each token starts; parts of one character share its place."""
        tokens = [self.tokens[i] for i in np.frombuffer(ids, "<u4").tolist()]
        data = np.frombuffer(b"".join(tokens), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        starts = np.cumsum([0, *map(len, tokens[:-1])]) if tokens else np.zeros(0, np.int64)
        return character[starts].astype(np.int32)


def _read_codec(vocabulary: bytes, remembered: int = REMEMBERED) -> Codec:
    return Codec(map(base64.b64decode, vocabulary.split(b"\n")), remembered)


@functools.lru_cache(maxsize=2)
def _codec(vocabulary: bytes) -> Codec:
    return _read_codec(vocabulary)


def _shared(spark: SparkSession, tokens: list[bytes]):
    """The vocabulary for every worker: a fixed table that doesn't grow with the corpus."""
    return spark.sparkContext.broadcast(b"\n".join(map(base64.b64encode, tokens)))


def token_column(spark: SparkSession, tokens: list[bytes], text: Column | str, with_offsets: bool = False) -> Column:
    """Token ids of ``text`` as array<int>; with offsets, a struct of ``tokens`` and ``starts``."""
    shared = _shared(spark, tokens)

    def lists(values: list[np.ndarray]) -> pa.Array:
        sizes = np.cumsum([0, *map(len, values)])
        return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *values]), pa.int32()))

    kind = "struct<tokens:array<int>,starts:array<int>>" if with_offsets else "array<int>"
    numbers = pa.list_(pa.int32())
    kind_of_result = pa.struct([("tokens", numbers), ("starts", numbers)]) if with_offsets else numbers

    @F.arrow_udf(kind)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _read_codec(shared.value, FEWER_REMEMBERED)  # with all it remembers, it goes when the task ends
        for texts in batches:
            found = [pa.array([], kind_of_result)]
            for part in slices(texts, SLICE_BYTES):
                ids = codec.encode([t.decode() for t in part.to_pylist()])
                tokens = lists([np.frombuffer(x, "<i4") for x in ids])
                found.append(pa.StructArray.from_arrays([tokens, lists([codec.offsets(x) for x in ids])], ["tokens", "starts"]) if with_offsets else tokens)
            yield pa.concat_arrays(found)
        del codec
        release()

    return encode(text)


def text_column(spark: SparkSession, tokens: list[bytes], ids: Column | str) -> Column:
    """Text that an array of token ids stands for.

    A list that ends within a character gives U+FFFD there; null gives null."""
    shared = _shared(spark, tokens)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        codec = _codec(shared.value)
        return pa.array([None if row is None else codec.decode(np.array(row, "<u4").tobytes()).decode(errors="replace")
                         for row in rows.to_pylist()], pa.string())

    return decode(ids)


def round_trip(documents: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Encode every text, decode the ids again, and report both as digests.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded bytes)."""
    shared = _shared(documents.sparkSession, tokens)

    @F.arrow_udf("struct<n_tokens:bigint,ids:binary,decoded:binary>")
    def digests(texts: pa.Array) -> pa.Array:
        import hashlib

        codec = _codec(shared.value)
        rows = []
        for part in slices(texts, SLICE_BYTES):
            for ids in codec.encode([t.decode() for t in part.to_pylist()]):
                rows.append((len(ids) // 4, hashlib.sha256(ids).digest(), hashlib.sha256(codec.decode(ids)).digest()))
        counts, ids, decoded = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                                          ["n_tokens", "ids", "decoded"])

    found = documents.select("doc_id", digests("text").alias("found"))
    return found.select("doc_id", "found.n_tokens", F.lower(F.hex("found.ids")).alias("ids_sha256"),
                        F.lower(F.hex("found.decoded")).alias("decoded_sha256"))
