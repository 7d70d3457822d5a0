"""Toxicity from two class-conditional Kneser-Ney models.

One model is learned from toxic documents and one from ordinary ones; each predicts
a word from the word before it.  As in Kneser-Ney smoothing a word counts by the
different words before it, and a pair of words by the different words before the
pair, so a text copied a thousand times teaches no more than one.  Each class
discounts from a count what the shared counts of both classes explain.  The mass
discounted from pairs goes to the class's single words, and what is discounted there
goes to the shared counts of single words.  Rare expressions, and ordinary ones, thus
have the same probability in both models; only words and pairs that one class clearly
prefers tell the classes apart.  A document's score comes from the difference of its
two log-likelihoods per word, beyond that of a text of shared words only.

Null and empty texts have no words; they get the score of a text without any
telling word.  Unlabelled rows are scored but not learned from.  Repeated rows all
get the same score, and long texts are scored whole."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DoubleType, StructField, StructType

from revlens.llm.text import slices

#: Labelled documents of each class that are counted, and documents that scores are fitted on, at most (in expectation).
COUNTED = 20_000
FITTED = 20_000
#: Standard errors by which a class must exceed the shared counts to keep mass of its own.
ERRORS = 3.0
#: A telling word per so many words is where the score starts to level off.
SPREAD = 200.0

_KEPT = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_FIELDS = [("word", pa.binary()), ("before", pa.binary()), ("earlier", pa.binary()), ("new_pair", pa.bool_()), ("new_word", pa.bool_())]
_CONTEXT = StructType([StructField(name, BooleanType() if kind == pa.bool_() else BinaryType()) for name, kind in _FIELDS])


def split(text: bytes) -> list[bytes]:
    """Lower-case words without punctuation."""
    return text.lower().translate(_KEPT).split()


@F.arrow_udf(ArrayType(_CONTEXT))
def _contexts(texts: pa.Array) -> pa.Array:
    """Each text's distinct runs of three words; marked are the first ones with their last two words, and with their last word."""
    found = []
    for part in slices(texts):
        for text in part.to_pylist():
            words, pairs, singles, rows = split(text), set(), set(), []
            for run in dict.fromkeys(zip(words, [b"", *words], [b"", b"", *words])):
                rows.append((*run, run[:2] not in pairs, run[0] not in singles))
                pairs.add(run[:2])
                singles.add(run[0])
            found.append([dict(zip(_CONTEXT.names, row)) for row in rows])
    return pa.array(found, pa.list_(pa.struct(_FIELDS)))


@dataclass
class Contrast:
    """Toxic less ordinary log-likelihood, and the fitted line from its mean to log odds.

    It is the sum of what a word, the word before it and the pair of both contribute;
    what isn't listed contributes nothing, as both models back off alike."""

    words: dict[bytes, float] = field(default_factory=dict)
    before: dict[bytes, float] = field(default_factory=dict)
    pairs: dict[tuple[bytes, bytes], float] = field(default_factory=dict)
    intercept: float = 0.0
    slope: float = 1.0

    def difference(self, words: list[bytes]) -> float:
        """Mean over the words of a text."""
        earlier = [b"", *words[:-1]]
        found = sum(filter(None, map(self.words.get, words))) + sum(filter(None, map(self.before.get, earlier)))
        return (found + sum(filter(None, map(self.pairs.get, zip(earlier, words))))) / max(len(words), 1)

    def rates(self, texts: pa.Array) -> np.ndarray:
        """Differences of whole texts, levelled off."""
        means = [self.difference(split(text)) for part in slices(texts) for text in part.to_pylist()]
        return np.log1p(SPREAD * np.maximum(np.array(means, float), 0.0))


def count_runs(texts: DataFrame) -> DataFrame:
    """Runs of three words in ``texts`` (``text``, ``toxic``): whether each class has them, and in how many
    of its texts they are the first with their last two words, and with their last word.

    They are spread by their last two words, so that counting pairs needs no second shuffle."""
    return texts.select("toxic", F.explode(_contexts("text")).alias("x")).select("toxic", "x.*").repartition("word", "before").groupBy("word", "before", "earlier").agg(
        *[F.count(F.when((F.col("toxic") == k) & F.col(name), 1)).alias(f"{name}{k}") for name in ("new_pair", "new_word") for k in (0, 1)],
        *[F.max(F.when(F.col("toxic") == k, 1).otherwise(0)).alias(f"seen{k}") for k in (0, 1)])


def _own(counts: DataFrame) -> pd.DataFrame:
    """Rows where a class keeps mass of its own: the share of its total (``all0``, ``all1``) that
    the shared counts don't explain (``own0``, ``own1``)."""
    both, every = F.col("n0") + F.col("n1"), F.col("all0") + F.col("all1")
    for k in (0, 1):
        explained = both * F.col(f"all{k}") / every
        kept = F.greatest(F.lit(0.0), F.col(f"n{k}") - explained - ERRORS * F.sqrt(explained + 1))
        counts = counts.withColumn(f"own{k}", F.when(F.col(f"all{k}") > 0, kept / F.col(f"all{k}")).otherwise(0.0))
    # A bounded number of documents was counted, and few of their words stand out.
    return counts.withColumn("shared", both / every).where("own0 > 0 or own1 > 0").toPandas()


def _contrast(runs: DataFrame) -> Contrast:
    """Both models from the runs of three words (``word``, ``before``, ``earlier``) of either class."""
    sums = [F.sum(f"{name}{k}").alias(f"{name}{k}") for name in ("new_pair", "new_word") for k in (0, 1)]
    pairs = runs.groupBy("word", "before").agg(*sums, *[F.sum(f"seen{k}").alias(f"contexts{k}") for k in (0, 1)]).select(
        "word", "before", "new_word0", "new_word1", *[F.least(f"new_pair{k}", f"contexts{k}").alias(f"n{k}") for k in (0, 1)]).persist()
    singles = pairs.groupBy("word").agg(*[
        F.least(F.sum(f"new_word{k}"), F.count(F.when(F.col(f"n{k}") > 0, 1))).alias(f"n{k}") for k in (0, 1)]).persist()
    total = singles.agg(*[F.coalesce(F.sum(f"n{k}"), F.lit(0)) for k in (0, 1)]).first()
    if not all(total):
        return Contrast()
    words = _own(singles.select("*", *[F.lit(total[k]).alias(f"all{k}") for k in (0, 1)]))
    contexts = pairs.groupBy("before").agg(*[F.sum(f"n{k}").alias(f"all{k}") for k in (0, 1)])
    # A smaller count can't exceed what is explained by so many standard errors.
    telling = _own(pairs.where(F.greatest("n0", "n1") > ERRORS).join(contexts, "before"))
    ends = [bytes(word) for word in telling["word"].unique()]
    usual = {bytes(row["word"]): (row["n0"] + row["n1"]) / sum(total) for row in singles.where(F.col("word").isin(ends)).collect()} if ends else {}
    pairs.unpersist()
    singles.unpersist()

    left = 1 - words[["own0", "own1"]].sum().to_numpy(float)
    own = {bytes(row.word): np.array([row.own0, row.own1]) for row in words.itertuples()}
    usual |= {bytes(row.word): row.shared for row in words.itertuples()}
    single = {word: own.get(word, 0.0) + left * share for word, share in usual.items()}
    shared = _ratio(left)
    model = Contrast({word: _ratio(single[word]) - shared for word in own})
    backoff = {bytes(before): 1 - part[["own0", "own1"]].sum().to_numpy(float) for before, part in telling.groupby(telling["before"].map(bytes))}
    model.before = {before: _ratio(part) for before, part in backoff.items()}
    for row in telling.itertuples():
        word, before = bytes(row.word), bytes(row.before)
        lower = backoff[before] * single[word]
        model.pairs[before, word] = _ratio(np.array([row.own0, row.own1]) + lower) - _ratio(lower)
    return model


def _ratio(likelihoods: np.ndarray) -> float:
    """Toxic less ordinary log-likelihood."""
    return float(np.log(likelihoods[1]) - np.log(likelihoods[0]))


def _line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression of ``y`` on ``x`` with a little ridge, by Newton steps."""
    rows, beta = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        beta += np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2), rows.T @ (y - p) - 1e-3 * beta)
    return float(beta[0]), float(beta[1])


def _sample(labels: DataFrame, most: int, part: str) -> DataFrame:
    """All of ``labels`` or about ``most`` of each class, by hash."""
    sizes = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, most / max(1, sizes.get(1, 1))).otherwise(most / max(1, sizes.get(0, 1)))
    return F.broadcast(labels.where(F.pmod(F.xxhash64("doc_id", F.lit(part)), F.lit(1 << 30)) < share * (1 << 30)))


def fit(documents: DataFrame, labels: DataFrame) -> Contrast:
    """Fit on the documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) covers.

    A quarter of them, by hash, is not counted but used to turn likelihoods into
    probabilities.  Both samples are bounded; see COUNTED and FITTED.  Without
    documents of both classes all texts get the same score."""
    labels = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    apart = F.pmod(F.xxhash64("doc_id", F.lit("apart")), F.lit(4)) == 0
    texts = documents.select("doc_id", "text")
    counted = texts.join(_sample(labels.where(~apart), COUNTED, "count"), "doc_id")
    model = _contrast(count_runs(counted))

    sizes = dict(labels.where(apart).groupBy("toxic").count().collect())
    share = min(1.0, FITTED / max(1, sum(sizes.values())))
    rest = F.broadcast(labels.where(apart & (F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1 << 30)) < share * (1 << 30))))
    found = texts.join(rest, "doc_id").select("toxic", _rate(model, "text").alias("rate")).toPandas()
    if len(found):
        model.intercept, model.slope = _line(found["rate"].to_numpy(float), found["toxic"].to_numpy(float))
    return model


def _rate(model: Contrast, text: Column | str) -> Column:
    return F.arrow_udf(lambda texts: pa.array(model.rates(texts), pa.float64()), DoubleType())(text)


def score(model: Contrast, text: Column | str) -> Column:
    """Toxicity of ``text`` from 0 to 1."""
    return 1 / (1 + F.exp(-(F.lit(model.intercept) + F.lit(model.slope) * _rate(model, text))))
