"""Document quality by regularised quadratic discriminant analysis.

Each text is described by a few transformed statistics of its characters, words
and lines.  Good and bad documents get a normal distribution each, with class
covariances shrunk towards the pooled one and towards its diagonal.  The score is
the posterior probability of "good", from the difference of two log densities;
each density needs only its class's cached Cholesky factor.

Null and empty texts have all counts at zero and are scored like any other.
Rows without a label are scored but not learned from."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from revlens.llm.text import slices

#: Labelled documents that a model is fitted on, at most (in expectation; chosen by hash).
LABELLED = 60_000
#: Documents that score at least this are kept.
KEEP = 0.3
#: Share of the pooled covariance in each class's, and of the diagonal in the pooled one.
POOLED, DIAGONAL = 0.1, 0.05

_GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b"!?;:\"'()[]{}=+/\\@^_~`-", b".,", b" \t"]
STATISTICS = ("length", "capitals", "digits", "symbols", "marks", "stops", "blanks", "word_length", "distinct_words", "top_word",
              "words_per_line", "repeated_lines", "short_words")


def describe(text: bytes) -> list[float]:
    """Transformed statistics of one text: logs of sizes, log odds of shares."""
    size, words = len(text), text.split()
    n = len(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    odds = lambda part, whole: float(np.log((part + 0.5) / (whole - part + 0.5)))
    counts = Counter(words)
    return [float(np.log1p(size)),
            *(odds(size - len(text.translate(None, group)), size) for group in _GROUPS),
            float(np.log((size + 1) / (n + 1))), odds(len(counts), n), odds(max(counts.values(), default=0), n),
            float(np.log((n + 1) / (len(lines) + 1))), odds(len(lines) - len(set(lines)), len(lines)),
            odds(sum(map((4).__gt__, map(len, words))), n)]


@F.arrow_udf(ArrayType(DoubleType()))
def statistics(texts: pa.Array) -> pa.Array:
    """``describe`` for whole columns of texts."""
    return pa.array([describe(text) for part in slices(texts) for text in part.to_pylist()], pa.list_(pa.float64()))


@dataclass
class Discriminant:
    """Class means and inverse Cholesky factors of the class covariances (index 1: good)."""

    means: np.ndarray
    whiten: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_moments(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray) -> Discriminant:
        """Fit from each class's row count, sums and sums of products."""
        means = sums / counts[:, None]
        own = products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
        pooled = (own * (counts / counts.sum())[:, None, None]).sum(0)
        pooled = (1 - DIAGONAL) * pooled + DIAGONAL * np.diag(np.diag(pooled)) + 1e-6 * np.eye(len(pooled))
        factors = np.linalg.cholesky((1 - POOLED) * own + POOLED * pooled)
        return cls(means, np.linalg.inv(factors), np.log(counts / counts.sum()) - np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(1))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of statistics."""
        distance = np.stack([(((rows - mean) @ whiten.T) ** 2).sum(1) for mean, whiten in zip(self.means, self.whiten)])
        log_odds = (self.offsets[1] - distance[1] / 2) - (self.offsets[0] - distance[0] / 2)
        return 1 / (1 + np.exp(-np.clip(log_odds, -700, 700)))


def sample_labels(labels: DataFrame, label: str, most: int) -> DataFrame:
    """``doc_id`` and ``label`` of all labelled documents, or of about ``most`` chosen by hash."""
    labels = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    share = min(1.0, most / max(1, labels.count()))
    return labels.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < share * (1 << 30))


def fit(documents: DataFrame, labels: DataFrame, most: int = LABELLED) -> Discriminant:
    """Fit on the documents that ``labels`` (``doc_id``, ``quality`` 0 or 1) covers.

    Only sums and sums of products leave the executors.  Without documents of both
    classes all texts get the same score: 0 if there are only bad ones, else 1."""
    sample = F.broadcast(sample_labels(labels, "quality", most))  # at most ``most`` pairs of numbers
    found = documents.select("doc_id", "text").join(sample, "doc_id").select("label", statistics("text").alias("x"))
    width = len(STATISTICS)
    pairs = [(i, j) for i in range(width) for j in range(i + 1)]
    rows = {row["label"]: row for row in found.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.sum(F.col("x")[i]) for i in range(width)]).alias("s"),
        F.array(*[F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs]).alias("p")).collect()}
    if len(rows) < 2:
        only = 0.0 if 0 in rows else 1.0
        return Discriminant(np.zeros((2, width)), np.zeros((2, width, width)), np.array([0.0, 1e3 * (2 * only - 1)]))
    products = np.zeros((2, width, width))
    for label, row in rows.items():
        for (i, j), value in zip(pairs, row["p"]):
            products[label, i, j] = products[label, j, i] = value
    return Discriminant.from_moments(np.array([rows[k]["n"] for k in (0, 1)], float), np.array([rows[k]["s"] for k in (0, 1)]), products)


def score(model: Discriminant, text: Column | str) -> Column:
    """Quality of ``text`` from 0 to 1; higher means that a good label is likelier."""

    @F.arrow_udf(DoubleType())
    def scored(texts: pa.Array) -> pa.Array:
        rows = [describe(t) for part in slices(texts) for t in part.to_pylist()]
        return pa.array(model.score(np.array(rows).reshape(-1, len(STATISTICS))), pa.float64())

    return scored(text)
