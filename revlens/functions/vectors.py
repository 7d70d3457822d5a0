"""Vector Column builders: unit normalisation, dot products, a hashed text encoder.

``hashed_embedding`` is the built-in text encoder: each whitespace token is
hashed to one of ``dim`` positions with a hashed sign, the counts are summed
and the vector scaled to unit length.
It is lexical (texts sharing words get close vectors); it is not a pretrained
sentence model, and its similarities are not on the scale of one.  A trained
encoder can be plugged into ``revlens.operators.mining.embed_texts`` instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Dot product of two numeric arrays, accumulated in double precision."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0),
                       lambda acc, v: acc + F.coalesce(v, F.lit(0.0)))


def unit(v: Column) -> Column:
    """``v`` divided by its Euclidean norm; a zero vector stays zero."""
    norm = F.sqrt(dot(v, v))
    return F.transform(v, lambda x: F.when(norm > 0, x / norm).otherwise(x.cast("double")))


def hashed_embedding(text: Column, dim: int = 24, seed: int = 42) -> Column:
    """Signed feature-hashing bag of words of a space-separated text, unit length.

    Each token is hashed once; the positions are counted in Arrow batches."""
    tokens = F.filter(F.split(text, " "), lambda t: F.length(t) > 0)
    position = lambda t: F.pmod(F.xxhash64(F.lit(seed), t), F.lit(dim))
    odd = lambda t: F.pmod(F.xxhash64(F.lit(seed + 1), t), F.lit(2))

    @F.arrow_udf("array<double>")
    def counted(places: pa.Array) -> pa.Array:
        place = places.flatten().to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(places)), pc.fill_null(pc.list_value_length(places), 0).to_numpy(zero_copy_only=False))
        sums = np.bincount(row * dim + place // 2, 1.0 - 2.0 * (place % 2), len(places) * dim).astype(float).reshape(-1, dim)
        norm = np.sqrt((sums * sums).sum(1, keepdims=True))
        unit_length = np.divide(sums, norm, out=sums, where=norm > 0)
        return pa.ListArray.from_arrays(np.arange(0, (len(places) + 1) * dim, dim, dtype=np.int32), unit_length.ravel())

    vector = counted(F.transform(tokens, lambda t: position(t) * 2 + odd(t)))
    return F.when(text.isNotNull(), vector).otherwise(F.array_repeat(F.lit(None).cast("double"), dim))
