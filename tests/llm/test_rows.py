"""Conversations, shards and versions: round trips and exact sizes."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_copies
from gridcast.llm.chat import format_conversations, read_learned, read_turns
from gridcast.llm.sharding import communication_matrix, shuffle_into_shards
from gridcast.llm.versions import compare_versions

#: Made up: turns that imitate the template's marks, repeated and null ones.
TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<|end|>a<\\|next|>"), (1, 2, "assistant", "<|role|>x\n<\\\\| \\n $1"), (1, 3, "assistant", ""),
    (None, 1, None, None), (None, 1, "a\\n\n<|end|>b\\", "\n"), (9, None, "assistant", "é<|"), (9, 2, "assistant", "|>"), (9, 2, "assistant", "|>"), (6, 1, "user", None),
]


def test_conversations_are_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit(1))
    rows = format_conversations(turns).select("conv_id", read_turns(F.col("formatted")).alias("read"), read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()
    want = defaultdict(list)
    for conv, turn, role, text in TURNS:
        want[conv].append((-1 if turn is None else turn, role or "", text or ""))
    assert len(rows) == len(want)
    for row in rows:
        expected = [x[1:] for x in sorted(want[row.conv_id])]
        assert [tuple(x) for x in row.read] == expected
        assert row.learned == "".join(text for role, text in expected if role == "assistant")


@pytest.mark.parametrize(("rows", "shards", "block"), [(1000, 7, 20), (3, 7, 20), (0, 3, 10), (500, 1, 1000)])
def test_shards_have_exact_sizes_and_gapless_slots(spark, rows, shards, block):
    df = spark.range(rows).select((F.col("id") % 400).alias("doc_id"), F.lit(None).cast("string").alias("text"), F.lit(5).alias("slot"))
    slots = defaultdict(list)
    for r in shuffle_into_shards(df, shards, 3, block).collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(map(len, slots.values()), reverse=True) == [n for k in range(shards) if (n := rows // shards + (k < rows % shards))]


def test_communication_matrix_sums():
    matrix = communication_matrix([10, 0, 7, 2_000_000_000], 4, 1)
    assert matrix.sum(1).tolist() == [10, 0, 7, 2_000_000_000]
    assert matrix.sum(0).max() - matrix.sum(0).min() <= 1


def test_versions_differ_in_the_right_paragraphs(spark):
    long = lambda a, b: "\n".join(map(str, range(a, b)))
    texts = spark.createDataFrame([(0, "a\nb\nc", "b\nc\nd"), (1, None, ""), (2, "a\na", "a"), (3, long(0, 500), long(300, 900))], "id int, old string, new string")
    rows = compare_versions(texts, "old", ["new"]).orderBy("id").select("new_likeness", F.size("new_removed"), F.size("new_added"), F.expr("old_fingerprint = new_fingerprint")).collect()
    assert [tuple(r) for r in rows] == [(0.5, 1, 1, False), (1.0, 0, 0, True), (1.0, 0, 0, True), (200 / 900, 300, 400, False)]


@pytest.mark.parametrize("texts", [("One is. He was. Who? it \"is.\" 5 are.", "One is. He was. Who? it \"is.\" New end."), ("一天。二天！三天？「四天。」五天。", "一天。二天！三天？「四天。」六天。"), ("Раз два. Три. Что? Где! Да.", "Раз два. Три. Что? Где! Нет.")])
def test_versions_share_whole_sentences_of_any_script(spark, texts):
    got = compare_versions(spark.createDataFrame([texts], "old string, new string"), "old", ["new"]).first()
    assert (got.new_likeness, len(got.new_removed), len(got.new_added)) == (4 / 6, 1, 1)


def test_versions_against_plain_set_differences(spark):
    draw = random.Random(5)
    text = lambda most: "\n".join(f"p{draw.randrange(400)}" for _ in range(draw.randrange(most)))
    pairs = [(k, text(most), text(other)) for k, (most, other) in enumerate([(2, 2), (6, 6), (40, 40), (900, 900), (900, 3)] * 60)]
    pairs += [(k + 300, old, old + "\nnew") for k, old, _ in pairs]
    texts = spark.createDataFrame(pairs, "row long, old string, new string").withColumn("new_added", F.lit("x"))
    lines = lambda text: {x for x in text.split("\n") if x}
    want = {k: (lines(old), lines(new)) for k, old, new in pairs}
    rows = compare_versions(texts, "old", ["new"]).collect()
    assert sorted(r.row for r in rows) == sorted(want)
    for r in rows:
        old, new = want[r.row]
        assert (len(r.new_removed), len(r.new_added)) == (len(old - new), len(new - old))
        assert r.new_likeness == pytest.approx(len(old & new) / len(old | new) if old | new else 1)
        assert (r.old_fingerprint == r.new_fingerprint) == (old == new)


def test_versions_of_an_empty_table(spark):
    assert compare_versions(spark.createDataFrame([], "old string, new string"), "old", ["new"]).collect() == []


def test_near_copies_are_dropped_by_group_and_not_by_id(spark):
    text = lambda start: " ".join(f"w{k}" for k in range(start, start + 60))
    rows = [(1, text(0)), (2, text(0) + " end"), (2, text(100)), (2, text(100)), (3, text(100)), (4, ""), (4, ""), (5, None), (None, text(0)), (None, text(0))]
    kept = drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, text(0)), (2, text(100)), (4, ""), (5, None), (None, text(0)), (None, text(0))], key=str)
