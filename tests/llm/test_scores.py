"""Classifiers on held-out rows, and language models against plain computations."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from revlens.llm import grams, quality, toxicity
from revlens.llm.text import count_words, split_words

ODD = [None, "", "   ", "one", "\x0b a\tb \r\n", "é ß x y"]


@pytest.fixture(scope="module")
def documents(spark):
    """Prose; every third text has debris, every fifth an insult (made up for the test)."""
    pick = random.Random(1)
    words = ["".join(pick.choices(["ka", "lo", "mi", "ter", "sun"], k=pick.randint(1, 3))) for _ in range(80)]
    rows = []
    for i in range(400):
        text = pick.choices(words, k=pick.randint(25, 120))
        text = [word + "$$" for word in text] if i % 3 == 0 else text
        text = [word if pick.random() > 0.08 else "blockhead" for word in text] if i % 5 == 0 else text
        rows.append((i, " ".join(text), "aa" if i % 2 else None, int(i % 3 != 0), int(i % 5 == 0)))
    rows += [(1000 + i, text, None, None, None) for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, quality int, toxic int").persist()


@pytest.mark.parametrize("label, module", [("quality", quality), ("toxic", toxicity)])
def test_classifiers_on_held_out_rows(documents, label, module):
    texts = documents.select("doc_id", "text")
    model = module.fit(texts, documents.where("doc_id % 4 != 0").select("doc_id", label))
    scores = documents.select("doc_id", label, module.score(model, "text").alias("score")).toPandas()
    assert scores["score"].between(0, 1).all() and len(scores) == 400 + len(ODD)
    tested = scores[(scores["doc_id"] % 4 == 0) & scores[label].notna()]
    assert ((tested["score"] >= 0.5) == (tested[label] == 1)).mean() > 0.95


def test_classifiers_without_labels(documents):
    none = documents.limit(0)
    for module, label in ((quality, "quality"), (toxicity, "toxic")):
        model = module.fit(documents.select("doc_id", "text"), none.select("doc_id", label))
        assert documents.select(module.score(model, "text").alias("s")).distinct().count() == 1


def _explained(own, both, mine, every):
    """What a class keeps of a count, by the plain formula."""
    expected = both * mine / every
    return max(0.0, own - expected - toxicity.ERRORS * (expected + 1) ** 0.5) / mine if mine else 0.0


def test_toxicity_by_word_order(spark):
    """Both classes have the same words; only "dark horse" against "horse dark" tells them apart (made up for the test)."""
    pick, rows = random.Random(3), []
    for i in range(600):
        words = pick.choices([f"w{j}" for j in range(60)], k=40)
        for _ in range(3):
            words[pick.randrange(len(words))] = "dark horse" if i % 2 else "horse dark"
        rows.append((i, " ".join(words), i % 2))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    labels = table.select("doc_id", "toxic")
    model = toxicity.fit(table, labels.where("doc_id % 10 > 1"))
    scores = table.where("doc_id % 10 < 2").select("toxic", toxicity.score(model, "text").alias("s")).toPandas()
    assert ((scores["s"] >= 0.5) == (scores["toxic"] == 1)).mean() > 0.95
    assert model.pairs[b"dark", b"horse"] > 1 > -1 > model.pairs[b"horse", b"dark"]


def test_toxicity_models_equal_plain_formulas(spark):
    pick, texts = random.Random(4), []
    for i in range(300):
        words = [*pick.choices([f"w{j}" for j in range(60)], k=12), "dark horse" if i % 2 else "horse dark", *["odd"] * (i % 2)]
        texts.append((i, " ".join(pick.sample(words, len(words))), i % 2))
    table = spark.createDataFrame(texts, "doc_id bigint, text string, toxic int")
    found = toxicity._contrast(toxicity.count_runs(table))
    runs, pair_texts, word_texts = [set(), set()], [Counter(), Counter()], [Counter(), Counter()]
    for _, text, k in texts:
        words = text.encode().split()
        runs[k].update(zip([b"", b"", *words], [b"", *words], words))
        pair_texts[k].update(set(zip([b"", *words], words)))
        word_texts[k].update(set(words))
    pairs = [{p: min(n, len({run for run in runs[k] if run[1:] == p})) for p, n in pair_texts[k].items()} for k in (0, 1)]
    singles = [{w: min(n, sum(p[1] == w for p in pairs[k])) for w, n in word_texts[k].items()} for k in (0, 1)]
    words, totals = set(singles[0]) | set(singles[1]), [sum(x.values()) for x in singles]

    def model(k):
        """Probability of a word after another in class ``k``."""
        share = {w: (singles[0].get(w, 0) + singles[1].get(w, 0)) for w in words}
        own = {w: _explained(singles[k].get(w, 0), share[w], totals[k], sum(totals)) for w in words}
        single = {w: own[w] + (1 - sum(own.values())) * share[w] / sum(totals) for w in words}
        assert sum(single.values()) == pytest.approx(1)

        def after(before):
            mine, other = (sum(n for p, n in pairs[j].items() if p[0] == before) for j in (k, 1 - k))
            kept = {w: _explained(pairs[k].get((before, w), 0), pairs[0].get((before, w), 0) + pairs[1].get((before, w), 0), mine, mine + other) for w in words}
            return {w: kept[w] + (1 - sum(kept.values())) * single[w] for w in words}
        return after, 1 - sum(own.values())

    (ordinary, left), (toxic, toxic_left) = model(0), model(1)
    assert found.pairs and found.words
    for before in [b"", *words]:
        for word in words:
            expected = np.log(toxic(before)[word] / ordinary(before)[word]) - np.log(toxic_left / left)
            assert found.words.get(word, 0) + found.before.get(before, 0) + found.pairs.get((before, word), 0) == pytest.approx(expected, abs=1e-9)


def test_words_and_grams():
    texts = pa.array([b"" if text is None else text.encode() for text in ODD], pa.large_binary())
    words = split_words(texts)
    split = [text.split() for text in texts.to_pylist()]
    assert [[words.distinct[i].as_py().encode() for i in words.codes[a:b]] for a, b in zip(words.offsets, words.offsets[1:])] == split
    assert count_words(texts).tolist() == [len(x) for x in split]
    for order in (1, 3, 6):
        expected = Counter()
        for word, times in ((b"the", 70_000), (b"then", 2), (b"\xc3\xa9", 1)):
            read = b" " + word + b" "
            for i in range(1, len(read)):
                expected[int.from_bytes(read[max(0, i - order + 1):i + 1], "big")] += times
        found = Counter()
        for key, n in grams.count(pa.array([b"the", b"then", b"\xc3\xa9"], pa.large_binary()), np.array([70_000, 2, 1]), order).to_pandas().itertuples(index=False):
            found[key] += n
        assert found == expected
