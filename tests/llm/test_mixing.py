"""Source mixing: permutations, targets, and where every taken word comes from. All rows are made up."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from gridcast.llm.mixing import mix_sources, permuted, targets_of

SCHEMA = "doc_id long, text string, source string"


def test_permutations_of_ranges_of_any_size():
    for size in (1, 2, 3, 8, 1000, 4097):
        for key in (0, 5, 2**40):
            found = permuted(np.arange(size), np.full(size, size), np.full(size, key))
            assert sorted(found) == list(range(size))
    many = np.array([permuted(np.arange(40), np.full(40, 40), np.full(40, key)) for key in range(4000)])
    counts = np.array([np.bincount(column, minlength=40) for column in many.T])
    assert np.abs(counts - 100).max() < 60  # six standard deviations


def test_targets_stop_at_three_times_a_source():
    sizes = np.array([10, 1000, 1000, 0, 90])
    found = targets_of(sizes, np.array([5.0, 2, 1, 5, 2]))
    assert np.allclose(found, [30, 1200, 600, 0, 270]) and np.isclose(found.sum(), sizes.sum())


def documents(spark):
    rows = [(k, " ".join(f"w{k}-{j}" for j in range(k * 13 % 400)), f"s{k % 7 % 4}") for k in range(600)]
    odd = [(1000, "x " * 5000, None), (1001, None, "s0"), (1002, " \t\n", "s1"), (3, "twice", "s3"), (3, "twice", "s3"), (None, "no id", "s2")]
    return spark.createDataFrame(rows + odd, SCHEMA).withColumns({c: F.lit("other") for c in ("size", "start", "total", "block", "taken")})


def test_sources_meet_their_targets_and_spans_fit_their_documents(spark):
    docs = documents(spark)
    mixed = mix_sources(docs, block_words=32)
    found = mixed.documents.toPandas()
    assert len(found) == docs.count()
    assert (found.taken <= 3 * found["size"]).all()
    by_source = found.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"), own=("size", "sum"), all=("source_size", "first"))
    assert (by_source.own == by_source["all"]).all() and np.isclose(by_source.target.sum(), found["size"].sum())
    assert ((by_source.taken - by_source.target).abs() <= 16).all()

    spans = mixed.spans.toPandas()
    slots = spans.groupby(["shard", "slot"]).words.sum()
    assert slots.max() == 32 and (slots < 32).sum() <= 3 * len(by_source)
    assert sorted(slots.loc[0].index) == list(range(len(slots.loc[0])))
    once = spans[spans.doc_id == 1000].drop_duplicates("first_word").sort_values("first_word")
    assert (once.first_word + once.words).iloc[:-1].tolist() == once.first_word.iloc[1:].tolist() and once.words.sum() == 5000


def test_mixes_repeat_and_empty_tables_give_nothing(spark):
    docs = documents(spark)
    first, second = (sorted(map(str, mix_sources(d).documents.collect())) for d in (docs, docs.repartition(7)))
    assert first == second
    empty = mix_sources(docs.limit(0))
    assert empty.documents.count() == empty.spans.count() == 0
    assert [r.taken for r in mix_sources(docs.where("doc_id = 1002")).documents.collect()] == [0]


def test_slots_are_never_sent_whole_to_every_task(spark, capsys):
    mix_sources(documents(spark)).spans.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "source_key" in line and "block" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
