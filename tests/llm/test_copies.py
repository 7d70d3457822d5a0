"""Exact and near copies, against brute force on small rows."""

import random

import pytest

from revlens.llm import exact_dedup, near_dedup

SCHEMA = "doc_id bigint, text string, size string"  # the extra column must come through untouched


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(pick.choices(words, k=n)) for n in (3, 4, 5, 60, 200, 900, 5000)]
    edited = [" ".join([*text.split()[:-2], "new", "end"]) for text in base]
    return [*base, *edited, *[text.upper() for text in base], *base[:4], None, "", "é" * 40 + "a", "é" * 40 + "A", "x" * 47, "x" * 48, "x" * 49]


def lowered(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def rows(spark, texts):
    return spark.createDataFrame([*[(i, text, "s") for i, text in enumerate(texts)], (3, texts[3], "s"), (None, "no id", "s")], SCHEMA).repartition(3)


def test_exact_copies_equal_brute_force(spark, texts):
    documents = rows(spark, texts)
    stored = documents.collect()
    found = exact_dedup.find_copies(documents).collect()
    expected = []
    for row in stored:
        same = [other.doc_id for other in stored if lowered(other.text) == lowered(row.text)]
        keep = max((i for i in same if i is not None), default=None)
        expected.append((row.doc_id, keep, len(same), row.doc_id == keep))
    order = lambda row: tuple(-1 if x is None else x for x in row)
    assert sorted((tuple(row)[:4] for row in found), key=order) == sorted(expected, key=order)
    kept = exact_dedup.drop_copies(documents)
    assert kept.columns == documents.columns
    assert sorted(lowered(row.text) for row in kept.collect()) == sorted({lowered(row.text) for row in stored})


def test_near_copies_equal_brute_force(spark, texts):
    documents = rows(spark, texts)
    stored = [row for row in documents.collect() if row.doc_id is not None]
    runs = {}
    for row in stored:
        words = lowered(row.text).split()
        runs[row.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}
    found = {row.doc_id: row.group_id for row in near_dedup.find_groups(documents).collect()}
    group = {i: i for i in runs}
    for a in runs:
        for b in runs:
            if len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]):
                old, new = group[a], group[b]
                group = {i: new if g == old else g for i, g in group.items()}
    for a in runs:
        assert found[a] == max(i for i in runs if group[i] == group[a])
    assert near_dedup.drop_copies(documents).count() == len(set(group.values())) + 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.find_copies(none).count() == near_dedup.find_groups(none).count() == 0


def test_near_copies_within_a_crowd(spark):
    """Every text holds the same long passage, and each has one near copy."""
    pick = random.Random(11)
    word = lambda: f"w{pick.randrange(10**9)}"
    passage, rows = " ".join(word() for _ in range(150)), []
    for pair in range(400):
        own = [word() for _ in range(20)]
        rows += [(2 * pair, " ".join([passage, *own, *(word() for _ in range(19))]), "s"), (2 * pair + 1, " ".join([passage, *own, *(word() for _ in range(19))]), "s")]
    found = near_dedup.find_groups(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted((row.doc_id, row.group_id) for row in found) == [(i, i | 1) for i in range(800)]


def test_variants_of_one_page_stay_with_it(spark):
    """Each variant is near the page, though often not near the other variants."""
    pick = random.Random(3)
    page = [f"w{i}" for i in range(100)]
    rows = [(0, " ".join(page), "s")]
    for i in range(1, 301):
        variant = list(page)
        for place in pick.sample(range(100), 2):
            variant[place] = f"v{pick.randrange(10**9)}"
        rows.append((i, " ".join(variant), "s"))
    found = near_dedup.find_groups(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {row.group_id for row in found} == {300}


@pytest.mark.parametrize("module", [exact_dedup, near_dedup])
def test_texts_without_an_id_of_their_own_stay(spark, module):
    rows = [(5, "copied"), (None, "copied"), (None, "first"), (None, "second"), (None, "second"), (7, "third"), (7, "fourth"), (8, "fourth")]
    kept = module.drop_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(row.text for row in kept) == ["copied", "first", "fourth", "second", "third"]
    assert {row.text: row.doc_id for row in kept}["copied"] == 5
