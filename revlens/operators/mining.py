"""Concern mining: lexicon matching, local context, effect and area, semantic tags.

The lexicon and the concern prototypes are configuration tables of fixed, small
size.  They are read once on the driver (after a size check) and compiled into
ordinary Column expressions, so matching runs inside whole-stage code
generation with no Python in the task and no join at all.  Mining is map-only
except for one lookup of cached text vectors, which is keyed on distinct text
hashes and uses ``lookup_join``.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.config import CONTEXT_WINDOW, SEMANTIC_THRESHOLD
from revlens.functions.text import clean_from_normalized, normalize_text
from revlens.operators.joins import lookup_join

MAX_LEXICON_ROWS = 100_000
MAX_PROTOTYPES = 10_000


@dataclass(frozen=True)
class Label:
    name: str
    order: int
    phrases: tuple[str, ...]


def load_labels(lexicon: DataFrame, kind: str) -> list[Label]:
    """Labels of one kind in priority order, each with its phrases in order."""
    rows = (lexicon.where(F.col("kind") == kind)
            .select("label", "label_order", F.lower(F.trim("phrase")).alias("phrase"), "phrase_order")
            .distinct().limit(MAX_LEXICON_ROWS + 1).collect())
    if len(rows) > MAX_LEXICON_ROWS:
        raise ValueError(f"lexicon kind {kind!r} exceeds {MAX_LEXICON_ROWS} phrases")
    by_label: dict[tuple[int, str], list[tuple[int, str]]] = {}
    for r in rows:
        by_label.setdefault((r["label_order"], r["label"]), []).append((r["phrase_order"], r["phrase"]))
    return [Label(name, order, tuple(p for _, p in sorted(v)))
            for (order, name), v in sorted(by_label.items())]


@dataclass(frozen=True)
class Prototype:
    concern: str
    order: int
    vector: tuple[float, ...]


def load_prototypes(prototypes: DataFrame) -> list[Prototype]:
    rows = prototypes.select("concern", "concern_order", "vector").limit(MAX_PROTOTYPES + 1).collect()
    if len(rows) > MAX_PROTOTYPES:
        raise ValueError(f"more than {MAX_PROTOTYPES} concern prototypes")
    return sorted((Prototype(r["concern"], r["concern_order"], tuple(float(x) for x in r["vector"]))
                   for r in rows), key=lambda p: (p.order, p.concern))


# ---------------------------------------------------------------- columns

def first_phrase(text: Column, phrases: tuple[str, ...]) -> Column:
    """The first phrase (in lexicon order) occurring as a substring of ``text``."""
    hits = [F.when(F.instr(text, p) > 0, F.lit(p)) for p in phrases if p]
    return F.coalesce(*hits) if hits else F.lit(None).cast("string")


def rule_matches(clean: Column, concerns: list[Label]) -> Column:
    """Array of (concern, matched_phrase) for every concern with a substring hit.

    Phrases with characters outside a-z and space can never occur in cleaned
    text and are skipped.
    """
    structs = []
    for label in concerns:
        usable = tuple(p for p in label.phrases if _matchable(p))
        structs.append(F.struct(F.lit(label.name).alias("concern"),
                                first_phrase(clean, usable).alias("matched_phrase")))
    if not structs:
        return F.array().cast("array<struct<concern:string,matched_phrase:string>>")
    return F.filter(F.array(*structs), lambda s: s["matched_phrase"].isNotNull())


def _matchable(phrase: str) -> bool:
    return bool(re.fullmatch(r"[a-z ]+", phrase))


def local_context(clean: Column, phrase: Column, window: int = CONTEXT_WINDOW) -> Column:
    """``window`` tokens either side of the first whole-token occurrence of
    ``phrase`` in single-spaced ``clean``; the whole text when there is none."""
    padded = F.concat(F.lit(" "), clean, F.lit(" "))
    pos = F.instr(padded, F.concat(F.lit(" "), phrase, F.lit(" ")))
    left = F.when(pos > 1, F.substring_index(clean.substr(F.lit(1), pos - 2), " ", -window))
    after = pos + F.length(phrase) + 1
    right = F.when(after <= F.length(clean), F.substring_index(clean.substr(after, F.length(clean)), " ", window))
    return F.when(pos == 0, clean).otherwise(F.concat_ws(" ", left, phrase, right))


def first_label(text: Column, labels: list[Label], default: str = "unknown") -> Column:
    """Name of the highest-priority label with any phrase as a substring of ``text``."""
    out = F.lit(default)
    for label in reversed(labels):
        phrases = [p for p in label.phrases if p]
        if not phrases:
            continue
        hit = F.lit(False)
        for p in phrases:
            hit = hit | (F.instr(text, p) > 0)
        out = F.when(hit, F.lit(label.name)).otherwise(out)
    return out


def _dot(vec: Column, proto: tuple[float, ...]) -> Column:
    terms = [F.try_element_at(vec, F.lit(i + 1)).cast("double") * F.lit(float(w)) for i, w in enumerate(proto)]
    return sum(terms[1:], terms[0])


def _norm(vec: Column, dim: int) -> Column:
    terms = [F.pow(F.try_element_at(vec, F.lit(i + 1)).cast("double"), 2) for i in range(dim)]
    return F.sqrt(sum(terms[1:], terms[0]))


def semantic_scores(vec: Column, prototypes: list[Prototype]) -> Column:
    """Array of (concern, concern_order, score): cosine of ``vec`` with every
    prototype, in prototype order, computed in double precision."""
    dim = len(prototypes[0].vector) if prototypes else 0
    vnorm = _norm(vec, dim)
    items = []
    for p in prototypes:
        pnorm = math.sqrt(sum(x * x for x in p.vector))
        score = F.try_divide(_dot(vec, p.vector), vnorm * F.lit(pnorm))
        items.append(F.struct(F.lit(p.concern).alias("concern"), F.lit(p.order).alias("concern_order"),
                              score.alias("score")))
    return F.array(*items)


# ---------------------------------------------------------------- operators

def with_texts(master: DataFrame) -> DataFrame:
    """Master rows with non-empty ``raw_text``, plus normalised and cleaned text."""
    return (master.where(F.length("raw_text") > 0)
            .withColumn("normalized_text", normalize_text("raw_text"))
            .withColumn("clean_text", clean_from_normalized("normalized_text")))


def text_hash(text: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes of the text (the vector cache key)."""
    return F.md5(text)


SEMANTIC_TYPE = T.ArrayType(T.StructType([
    T.StructField("concern", T.StringType()), T.StructField("concern_order", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
]))


def semantic_tags_by_text(reviews: DataFrame, embeddings: DataFrame, prototypes: list[Prototype],
                          threshold: float = SEMANTIC_THRESHOLD) -> DataFrame:
    """(text_md5, tags) for every distinct review body with a cached vector.

    Scores are computed once per distinct body.  Both sides are unique on the
    hash here, so the join cannot skew.
    """
    hashes = reviews.select(text_hash(F.col("review_text")).alias("text_md5")).distinct()
    vectors = embeddings.select("text_md5", "vector").dropDuplicates(["text_md5"])
    scored = hashes.join(vectors, "text_md5").select(
        "text_md5", semantic_scores(F.col("vector"), prototypes).alias("scores"))
    return scored.select("text_md5", F.filter("scores", lambda s: s["score"] >= F.lit(threshold)).alias("tags"))


def attach_semantic_tags(reviews: DataFrame, tags_by_text: DataFrame) -> DataFrame:
    """Add ``semantic`` (tags of the review's body, in prototype order; empty
    when the body has no cached vector) to every review row."""
    keyed = reviews.withColumn("text_md5", text_hash(F.col("review_text")))
    joined = lookup_join(keyed, tags_by_text, ["text_md5"], "left")
    return joined.withColumn("semantic", F.coalesce(F.col("tags"), F.array().cast(SEMANTIC_TYPE))).drop("tags")


def with_rule_matches(reviews: DataFrame, concerns: list[Label]) -> DataFrame:
    return reviews.withColumn("rule", rule_matches(F.col("clean_text"), concerns))


def rule_match_rows(reviews: DataFrame) -> DataFrame:
    """One row per (review, concern) with a lexicon hit."""
    return reviews.select("review_id", "clean_text", F.inline("rule"))


def label_context(matches: DataFrame, effects: list[Label], areas: list[Label]) -> DataFrame:
    """Add local_context, effect_label and area to rule-match rows."""
    ctx = matches.withColumn("local_context", local_context(F.col("clean_text"), F.col("matched_phrase")))
    return ctx.withColumns({
        "effect_label": first_label(F.col("local_context"), effects),
        "area": first_label(F.col("local_context"), areas),
    })


def mention_rows(reviews: DataFrame, effects: list[Label], areas: list[Label]) -> DataFrame:
    """Review rows (with ``rule`` and ``semantic`` arrays) to one row per
    (review, concern): every rule match, plus every semantic tag that no rule
    found.  Map-only: no shuffle."""
    sem_names = F.transform("semantic", lambda s: s["concern"])
    rule_names = F.transform("rule", lambda r: r["concern"])
    rule_rows = F.transform("rule", lambda r: F.struct(
        r["concern"].alias("concern"), r["matched_phrase"].alias("matched_phrase"),
        F.lit(1).alias("matched_by_rule_based"),
        F.array_contains(sem_names, r["concern"]).cast("int").alias("semantic_hit")))
    sem_rows = F.transform(
        F.filter("semantic", lambda s: ~F.array_contains(rule_names, s["concern"])),
        lambda s: F.struct(s["concern"].alias("concern"), F.lit(None).cast("string").alias("matched_phrase"),
                           F.lit(0).alias("matched_by_rule_based"), F.lit(1).alias("semantic_hit")))
    keep = [c for c in reviews.columns if c not in ("rule", "semantic")]
    rows = reviews.select(*keep, F.inline(F.concat(rule_rows, sem_rows)))
    by_rule = F.col("matched_by_rule_based") == 1
    ctx = F.when(by_rule, local_context(F.col("clean_text"), F.col("matched_phrase"))).otherwise(F.col("clean_text"))
    rows = rows.withColumn("local_context", ctx)
    rows = rows.withColumns({
        "effect_label": F.when(by_rule, first_label(F.col("local_context"), effects)).otherwise(F.lit("unknown")),
        "area": F.when(by_rule, first_label(F.col("local_context"), areas)).otherwise(F.lit("unknown")),
        "matched_by_semantic": F.lit(1),
    })
    return rows.withColumn("concern_confidence", mention_confidence(
        F.col("matched_by_rule_based"), F.col("effect_label"), F.col("matched_phrase")))


def mention_confidence(by_rule: Column, effect: Column, phrase: Column) -> Column:
    """0.6 for a rule match, else 0.3; +0.2 for a known effect; +0.2 when a
    phrase matched; at most 1."""
    conf = F.when(by_rule == 1, F.lit(0.6)).otherwise(F.lit(0.3))
    conf = F.when(effect != "unknown", conf + F.lit(0.2)).otherwise(conf)
    conf = F.when(phrase.isNotNull(), conf + F.lit(0.2)).otherwise(conf)
    return F.least(conf, F.lit(1.0))


def text_feature_labels(reviews: DataFrame) -> DataFrame:
    """Per review: sorted rule labels, semantic labels in prototype order, their
    sorted union and its size."""
    rule = F.array_sort(F.array_distinct(F.transform("rule", lambda r: r["concern"])))
    sem = F.transform("semantic", lambda s: s["concern"])
    return reviews.withColumns({
        "rule_based_concerns": rule,
        "semantic_concerns": sem,
    }).withColumn("final_concerns", F.array_sort(F.array_union("rule_based_concerns", "semantic_concerns"))
                  ).withColumn("concern_count", F.size("final_concerns").cast("int"))


def embed_texts(texts: DataFrame, text_col: str = "normalized_text", encoder=None, dim: int = 24) -> DataFrame:
    """(text_md5, text, vector) for every distinct non-empty text: each text is
    encoded once however many reviews share it.  ``encoder`` maps a text Column
    to a vector Column (for example a ``predict_batch_udf`` around a trained
    model); the default is the hashed bag of words of
    ``revlens.functions.vectors``."""
    from revlens.functions.vectors import hashed_embedding
    encode = encoder or (lambda c: hashed_embedding(c, dim))
    distinct = texts.select(F.col(text_col).alias("text")).where(F.length("text") > 0).distinct()
    return distinct.select(text_hash(F.col("text")).alias("text_md5"), "text",
                           encode(F.col("text")).cast("array<float>").alias("vector"))
