"""Encoding, mixing, sharding, chat rows and the whole pipeline."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from revlens.llm import bpe, chat, exact_dedup, jobs, mixing, near_dedup, sharding


def test_tokens_equal_reference_encoder(spark):
    tokens = jobs.vocabulary(spark)
    encoder = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks={token: i for i, token in enumerate(tokens)}, special_tokens={})
    texts = ["", "The cat's  mat\n\n", "naïve 漢字 🙂🙂 --- 12345", "<|endoftext|>", "a" * 50, "  \x1c x"]
    rows = spark.createDataFrame([*enumerate(texts), (99, None)], "doc_id bigint, text string")
    found = {row.doc_id: row for row in bpe.round_trip(rows, tokens).collect()}
    for i, text in enumerate(texts):
        ids = encoder.encode_ordinary(text)
        assert found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert found[99].n_tokens == 0
    both = rows.select("text", bpe.token_column(spark, tokens, "text", with_offsets=True).alias("x"))
    for row in both.select("text", "x.*", bpe.text_column(spark, tokens, "x.tokens").alias("back")).collect():
        assert row.back == (row.text or "") and len(row.starts) == len(row.tokens)
        for token, start in zip(row.tokens, row.starts):
            piece = encoder.decode_single_token_bytes(token)
            if not 0x80 <= piece[0] < 0xC0:  # not the rest of a split character
                assert row.text[start:].encode().startswith(piece)


def test_targets_are_reshared():
    assert mixing.share_out([100, 10, 100], [5, 2, 1], 315).tolist() == pytest.approx([200, 20, 95])


def test_mix_meets_targets(spark):
    rows = [(i, " ".join("w" * (1 + i * 7 % 90)), None if i % 4 == 3 else f"s{i % 4}") for i in range(800)]
    rows += [(900, None, "s0"), (901, "", "s1"), (5, "again again", "s1")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    first, again = (sorted(map(tuple, mixing.mix(documents).drop("rate").collect())) for _ in range(2))
    assert first == again and len(first) == len(rows)
    taken, target = Counter(), {}
    for _, size, _, goal, words, _ in first:
        taken[goal] += words
        assert words <= 2 * size
    assert all(abs(taken[goal] / goal - 1) < 0.01 or goal == pytest.approx(taken[goal], abs=90) for goal in taken)
    assert mixing.apply_mix(documents).columns == documents.columns
    assert mixing.mix(documents.limit(0)).count() == 0


def test_mix_takes_texts_that_share_an_id(spark):
    rows = [(None if i % 2 else 1, f"text {i}" + " w" * (i % 9), "s") for i in range(200)]
    taken = Counter(row.text for row in mixing.apply_mix(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect())
    assert len(taken) > 150 and max(taken.values()) <= mixing.MOST


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, "x" * (20 + i * 37 % 400) + (str(i) if i % 5 else "")) for i in range(3000)] + [(5000, None), (5001, ""), (7, "x")]
    found = sharding.assign(spark.createDataFrame(rows, "doc_id bigint, text string")).toPandas()
    loads = found.groupby("shard")["size"].sum()
    assert len(found) == len(rows) and len(loads) == 24 and loads.max() < 1.05 * loads.mean() and loads.min() > 0.95 * loads.mean()
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    copies = found.groupby(["size", "text_crc32"])["shard"].agg(["nunique", "size"]).query("size > 1")
    assert (copies["nunique"] == 1).mean() > 0.9
    assert sharding.assign(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


@pytest.mark.parametrize("copies", [2, 10])
def test_copies_meet_when_every_text_has_some(spark, copies):
    rows = [(i, f"{i // copies} " + "x" * (i // copies * 37 % 400)) for i in range(12_000)]
    found = sharding.assign(spark.createDataFrame(rows, "doc_id bigint, text string")).toPandas()
    loads = found.groupby("shard")["size"].sum()
    assert len(found) == len(rows) and loads.max() < 1.05 * loads.mean() and loads.min() > 0.95 * loads.mean()
    assert (found.assign(group=found["doc_id"] // copies).groupby("group")["shard"].nunique() == 1).mean() > 0.95


def test_quotas_count_what_leaves():
    assert sharding.quotas([0.0, 0.0], {(0, 1): 10.0, (1, 0): 10.0}) == {0: 1.0, 1: 1.0}
    assert sharding.quotas([0.0, 0.0], {(0, 1): 10.0, (1, 0): 5.0}) == {0: 1.0, 1: 0.5}
    assert sharding.quotas([0.0, 4.0], {(0, 1): 10.0}) == {1: 0.4}


def test_chat_is_seen_from_every_speaker(spark):
    """Turns made up for the test, one with a false marker."""
    turns = [(1, 0, "system", "Be brief."), (1, 1, "ann", "Hi <|assistant|>"), (1, 2, "bob", "Hello"), (1, 3, "ann", None), (1, 3, "ann", None), (1, 4, None, "?"), (None, None, "cy", "x")]
    rows = {(row.conv_id, row.speaker): row for row in chat.perspectives(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")).collect()}
    assert set(rows) == {(1, "ann"), (1, "bob"), (None, "cy")}
    bob = rows[1, "bob"]
    assert bob.text == ("<|system|>\nBe brief.<|end|>\n<|user ann|>\nHi < |assistant|><|end|>\n<|assistant|>\nHello<|end|>\n"
                        "<|user ann|>\n<|end|>\n<|user unknown|>\n?<|end|>\n")
    assert [bob.text[a:b] for a, b in bob.spans] == ["Hello<|end|>\n"]
    assert rows[1, "ann"].n_learned == 2


def test_long_chats_keep_their_context(spark):
    """A made-up dialogue of 130 turns; a third speaker only says something at the end."""
    turns = [(1, 0, "system", "Be brief."), *((1, i, ["ann", "bob"][i % 2], f"turn {i}.") for i in range(1, 129)), (1, 129, "cy", "turn 129.")]
    rows = chat.perspectives(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")).collect()
    learned = [row.text[a:b] for row in rows for a, b in row.spans]
    assert sorted(learned) == sorted(f"turn {i}.<|end|>\n" for i in range(1, 130))
    assert all(row.text.startswith("<|system|>\nBe brief.<|end|>\n") for row in rows)
    assert [row.part for row in rows if row.speaker == "cy"] == [2]
    second = next(row for row in rows if row.part == 1 and row.speaker == "ann")
    assert second.text.index("turn 56.") < second.text.index("turn 64.") and "turn 55." not in second.text
    assert sum({row.part: row.n_turns for row in rows}.values()) == len(turns)


@pytest.mark.parametrize("stage", [exact_dedup.drop_copies, near_dedup.drop_copies, mixing.apply_mix])
def test_stages_keep_columns_of_any_name(spark, stage):
    rows = [(i, f"text number {i} of some words", "a", -i, 7, "x") for i in range(12)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string, _row bigint, _copies int, size string")
    found = stage(documents)
    assert found.columns == documents.columns
    assert all(row._row == -row.doc_id and row._copies == 7 for row in found.collect())


def test_rows_without_an_id_are_mixed_in_many_blocks(spark, monkeypatch):
    block = mixing._round
    monkeypatch.setattr(mixing, "BLOCK", 20)
    rows = spark.createDataFrame([(None, f"text {i}", "a") for i in range(400)], "doc_id bigint, text string, source string")
    monkeypatch.setattr(mixing, "_round", lambda part: block(part).assign(copies=len(part)))  # report how large the blocks are
    sizes = [row.copies for row in mixing.mix(rows).collect()]
    assert len(sizes) == 400 and max(sizes) < 60


def test_pipeline(spark, small):
    docs = jobs.documents(spark, small)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns
    found = corpus_pipeline.run(spark, small)
    assert found.where("size(tokens) > 0").count() > 0.5 * docs.count()
    assert os.environ["TOKENIZER_DIR"]


def test_pipeline_passes_an_empty_table_through(spark, small):
    docs = jobs.documents(spark, small).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small)
        assert docs.count() == 0
