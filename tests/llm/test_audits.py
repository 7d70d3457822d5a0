"""Fingerprints, filter interactions and source divergence, against brute force on small rows."""

import hashlib
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from revlens.llm import divergence, filter_audit, fingerprints

SCHEMA = "doc_id bigint, text string, lang string, source string, task string, n bigint"  # the last two must not get in the way


def rows(spark, documents):
    return spark.createDataFrame([(*row, "t", 1) for row in documents], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def documents():
    pick = random.Random(8)
    words = [f"w{'abcdefghij'[i % 10]}{'klmnopq'[i // 10]}" for i in range(70)] + ["Ünit", "LOUD", "ÉTÉ", "x$y", "a|b"]
    made = []
    for i in range(120):
        size = pick.choice([0, 1, 5, 90, 100, 130, 400])
        made.append((i, " ".join(pick.choices(words, k=size)), pick.choice(["en", "fr", None]), pick.choice(["a", "b", "c", None])))
    made += [(200 + i, made[i][1], "en", "a") for i in range(0, 40, 2)]
    made += [(None, made[3][1], "en", "b"), (None, "no id", "fr", "b"), (300, None, "", "d"), (301, "", None, None), (302, "only here", "de", "a"),
             (303, "LOUD " * 5000, "en", "a"), (7, made[7][1], "en", "a")]
    return made


def test_orders_equal_brute_force(spark, documents):
    labels = [(i, i % 3 % 2, int(i % 5 == 0)) for i in range(0, 250, 2)] + [(None, 1, 1)]
    found = filter_audit.audit(filter_audit.judge(rows(spark, documents), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))).collect()
    marks = {i: (good, toxic) for i, good, toxic in labels if i is not None}

    def failed(i, text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = i is not None and any(j is not None and j < i and (other or "") == text for j, other, *_ in documents)
        return {name for name, fails in zip("ABCDE", [
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), re.search(r"[#$%&*|]", text), copy]) if fails}

    expected, shares = Counter(), Counter()
    parts = {lang or "" for _, _, lang, _ in documents}
    for i, text, lang, _ in documents:
        fails, part, (good, toxic) = failed(i, text), lang or "", marks.get(i, (0, 0))
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, name in enumerate(order, 1):
                key, out = (part, order, step), name in fails and not gone
                for what, true in (("kept", not gone and name not in fails), ("removed", out), ("redundant", gone and name in fails),
                                   ("unique_fails", fails == {name}), ("good_lost", out and good), ("toxic_lost", out and toxic)):
                    expected[key, what] += bool(true)
                shares[part, name] += out
                gone |= out
    assert len(found) == 600 * len(parts)
    for row in found:
        key = row.part, row.filter_order, row.step
        assert {name: row[name] for name in filter_audit.COUNTS} == {name: expected[key, name] for name in filter_audit.COUNTS}
        assert row.shapley == shares[row.part, row.filter_order[row.step - 1]]


def test_divergence_equals_brute_force(spark, documents, monkeypatch):
    monkeypatch.setattr(divergence, "CELLS", 64)  # several blocks of terms
    monkeypatch.setattr(divergence, "LISTED", 5)
    found = {tuple(row) for row in divergence.audit(rows(spark, documents)).collect()}
    counts, spread, groups = {}, {}, set()
    for _, text, lang, source in documents:
        terms = [re.sub("[A-Z]", lambda x: x[0].lower(), term) for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        group = lang or "", source or ""
        groups.add(group)
        counts.setdefault(group, Counter()).update(terms)
        spread.setdefault(group[0], Counter()).update(set(terms))
    expected = set()
    for lang in {lang for lang, _ in groups}:
        kept = [term for term, n in spread[lang].items() if n >= 3]
        own = {source: counts[lang, source] for other, source in groups if other == lang}
        own[None] = sum(own.values(), Counter())
        rates = {source: {term: 1 + 10**9 * (n[term] + 1) // (sum(n[x] for x in kept) + len(kept)) for term in kept} for source, n in own.items()}
        price = lambda p, q: (p - q) ** 2 // q
        for source in own.keys() - {None}:
            pairs = [(sum(price(rates[source][term], rates[other][term]) for term in kept), other) for other in own.keys() - {None, source}]
            terms = [(price(rates[source][term], rates[None][term]), term) for term in kept if own[source][term] and rates[source][term] > rates[None][term]]
            for part, items in (("pair", pairs), ("term", sorted(terms, key=lambda x: (-x[0], x[1].encode()))[:5])):
                expected |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(sorted(items, key=lambda x: (-x[0], x[1].encode())), 1)}
    assert found == expected


def test_rates_do_not_overflow():
    count, total = 3 * 10**14, 10**15
    assert divergence.rate(np.array([count]), np.array([total])).tolist() == [1 + 10**9 * (count + 1) // total]


def test_equal_subtrees_are_stored_once():
    leaves = np.zeros((3, 1024), np.int64)
    leaves[2, 5] = 1
    roots, levels = divergence.grow(leaves)
    assert roots[0] == roots[1] != roots[2]
    assert all(nodes.shape[1] == 2 for nodes in levels)


def test_edits_and_neighbours(spark, documents):
    found = fingerprints.compare(rows(spark, documents)).collect()
    assert len(found) == len(documents)
    order = sorted({i for i, *_ in documents if i is not None}, reverse=True)
    text = {i: t or "" for i, t, *_ in documents}
    by_id = {row.doc_id: row for row in found}
    for i, following in zip(order[:-1], order[1:]):
        if i == 7 or following == 7:  # stored twice
            continue
        third = len(text[i]) // 3
        edited = text[i][:len(text[i]) - third] + text[following][:third]
        assert by_id[i].n_chars == len(text[i])
        assert by_id[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert by_id[i].near_next == 1 or by_id[i].fingerprint != by_id[following].fingerprint
    assert by_id[302].edited_sha256 == hashlib.sha256("only h".encode()).hexdigest()  # the next one is empty
    same = {}
    for row in found:
        if row.doc_id is not None:
            assert same.setdefault(text[row.doc_id], row.fingerprint) == row.fingerprint


def test_likeness_follows_the_common_share():
    pick = random.Random(2)
    passage = lambda n: "".join(chr(pick.randrange(97, 123)) for _ in range(n))
    common = passage(6000)
    texts = [common + passage(3000), passage(17) + common + passage(2983), passage(9000)]
    prints = fingerprints.fingerprints(pa.array(texts))
    like = fingerprints.likeness(prints[[0, 0, 1]], prints[[1, 2, 2]])
    assert like[0] == pytest.approx(2 / 3, abs=0.12) and like[1:].max() < 0.05


def test_a_passage_is_parsed_alike_at_any_offset():
    pick = np.random.default_rng(4)
    passage = pick.integers(1, 255, 3000).astype(np.uint64)
    names = [fingerprints.parse(np.concatenate([pick.integers(1, 255, n).astype(np.uint64), passage]), np.array([0]))[0] for n in (0, 1, 500)]
    for other in names[1:]:
        assert len(np.setdiff1d(names[0], other)) <= 4


@pytest.mark.parametrize("text", [None, "", "a", "aaaaaaaa" * 1000, "é"])
def test_single_documents(spark, text):
    row, = fingerprints.compare(rows(spark, [(1, text, "en", "a")])).collect()
    third = (text or "")[:len(text or "") // 3]
    edited = (text or "")[:len(text or "") - len(third)] + third
    assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert row.near_next == 1


def test_empty_tables(spark):
    none = rows(spark, [])
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert fingerprints.compare(none).count() == divergence.audit(none).count() == filter_audit.audit(filter_audit.judge(none, labels)).count() == 0
