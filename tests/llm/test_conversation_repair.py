"""Repairs against a search over all edits of one conversation. All turns are made up."""

from __future__ import annotations

import heapq
import random

from pyspark.sql import functions as F

from gridcast.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def plain_repair(rows: list[tuple]) -> tuple:
    """(blank, duplicate, truncated, cost, audit, repaired) of rows (turn, role, text), by cheapest-first search."""
    faults, seen = [], set()
    for _, role, text in rows:
        body = text.strip(" \t\n\r\x0b\x0c")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, k, state, out = heapq.heappop(heap)
        if k == len(rows) and state in ("", "a"):
            return *[faults.count(f) for f in ("blank", "duplicate", "truncated")], cost, audit, list(out)
        if (k, state) in done:
            continue
        done.add((k, state))
        given = FOLLOWS[state][-1]
        heapq.heappush(heap, (cost + 3, audit + "I", k, given, (*out, (ROLES[given], ""))))
        if k == len(rows):
            continue
        _, role, text = rows[k]
        heapq.heappush(heap, (cost + 4, audit + "D", k + 1, state, out))
        if faults[k] in ("", "truncated"):
            more = 3 if faults[k] else 0
            heapq.heappush(heap, (cost + 3 + more, audit + "R", k + 1, given, (*out, (ROLES[given], text))))
            if role and role[0] in FOLLOWS[state]:
                heapq.heappush(heap, (cost + more, audit + "K", k + 1, role[0], (*out, (role, text))))


def test_repairs_are_the_cheapest_and_least(spark):
    rng = random.Random(3)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", ""], ["Yes.", "No!", "Well? \n", "cut of", " \t", "", "é ", "a. "]
    talks = {c: [(t, rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"Line {t}.") for t in range(rng.randrange(1, 12))] for c in range(300)}
    rows = [(c, *turn) for c, turns in talks.items() for turn in turns]
    rng.shuffle(rows)
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    got = {r.conv_id: (r.blank, r.duplicate, r.truncated, r.cost, r.audit, [tuple(t) for t in r.repaired]) for r in found}
    assert got == {c: plain_repair(turns) for c, turns in talks.items()}


def test_gaps_illegal_neighbours_and_turns_without_number(spark):
    rows = [(1, 3, "user", "Hi."), (1, 7, "assistant", "Hi."), (1, 7, "assistant", "Hi."), (1, None, "system", "Be brief."), (2, None, "user", "Alone."), (None, 0, "user", "Who?"), (None, 1, None, None)]
    extra = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("other") for c in ("turns", "conversation", "seen", "digest", "rows")})
    found = {r.conv_id: r for r in repair_conversations(extra).collect()}
    assert [(found[c].gaps, found[c].illegal, found[c].audit) for c in (1, 2, None)] == [(3, 1, "KKKD"), (0, 0, "KI"), (0, 1, "KDI")]


def test_named_conversations_without_turns_and_empty_tables(spark):
    none, names = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(5,), (5,)], "conv_id long")
    assert repair_conversations(none).count() == 0
    only = repair_conversations(none, names).collect()
    assert [(r.conv_id, r.cost, r.audit, r.repaired) for r in only] == [(5, 0, "", [])]


def test_a_very_long_conversation(spark):
    turns = spark.range(30_000).select(F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat("id", F.lit(".")).alias("text"))
    found = repair_conversations(turns.where("turn != 15000")).select("gaps", "cost", "illegal", F.length("audit").alias("edits"), F.size("repaired").alias("n")).first()
    assert tuple(found) == (1, 3, 1, 30_000, 30_000)
