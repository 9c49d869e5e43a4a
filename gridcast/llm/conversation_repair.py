"""Find faulty turns in conversations and repair each conversation with the cheapest edits.

A conversation is reduced to a signature, one letter per turn for its role and fault. Signatures that end alike need the
same edits there, so they are read from the end as an automaton whose nodes are shared endings: sorted by their
reversed text, all signatures with a common ending follow each other, and the cost to go and the best edit of a node are
computed once for each grammar state. Texts are moved once, when the edits are applied.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.storage import stored

SPACES = " \t\n\x0b\x0c\r"
#: What an edit costs; a truncated turn that stays costs as much as an inserted one besides.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
#: Grammar of a repaired conversation: an optional system turn, then user and assistant in turn, or nothing at all.
#: For each state the role that an edit may give and the state behind it.
EXPECTED = {"start": ("user", "user"), "system": ("user", "user"), "user": ("assistant", "assistant"), "assistant": ("user", "user")}
FINAL = ("start", "assistant")
#: A turn that has to go, whatever its role.
GONE = "x"


class Step(NamedTuple):
    """The cheapest way on from a node in a grammar state: its cost, first edit, and the node and state behind it."""

    cost: float
    edit: str
    node: dict | None
    state: str


def _kept_state(state: str, initial: str) -> str | None:
    """The state behind a turn that stays, or None where the grammar has no place for its role."""
    if state == "start" and initial == "s":
        return "system"
    return EXPECTED[state][1] if initial == EXPECTED[state][0][0] else None


def automaton_node(letter: str, behind: dict | None) -> dict[str, Step]:
    """The node for ``letter`` in front of the ending ``behind``; without both, the node at the end of all conversations.

    Edits that may follow a node have different initials, so among equal costs the least initial gives the least audit.
    """
    node = {}
    for state, (_, given) in EXPECTED.items():
        if behind is None:
            node[state] = Step(0 if state in FINAL else float("inf"), "", None, state)
            continue
        ways = [Step(DELETE + behind[state].cost, "D", behind, state)]
        if letter != GONE:
            extra = TRUNCATED if letter.isupper() else 0
            ways.append(Step(REROLE + extra + behind[given].cost, "R", behind, given))
            kept = _kept_state(state, letter.lower())
            if kept:
                ways.append(Step(KEEP + extra + behind[kept].cost, "K", behind, kept))
        node[state] = min(ways, key=lambda s: s[:2])
    for _ in EXPECTED:
        for state, (_, given) in EXPECTED.items():
            node[state] = min(node[state], Step(INSERT + node[given].cost, "I", node, given), key=lambda s: s[:2])
    return node


def edits_of(node: dict[str, Step]) -> tuple[str, list[int], list[str | None]]:
    """The audit from a conversation's first node, and for each repaired turn the row it comes from (-1: none) and its new role."""
    state, row, audit, rows, roles = "start", 0, [], [], []
    while (step := node[state]).edit:
        audit.append(step.edit)
        if step.edit != "D":
            rows.append(-1 if step.edit == "I" else row)
            roles.append(None if step.edit == "K" else EXPECTED[state][0])
        row += step.edit != "I"
        node, state = step.node, step.state
    return "".join(audit), rows, roles


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Audits for rows sorted by ``ending``, the reversed signature. Only the nodes of the last signature are kept."""
    path, last, found = [automaton_node("", None)], None, None
    for batch in batches:
        out = []
        for ending in batch["ending"].to_pylist():
            if ending != last:
                shared = len(os.path.commonprefix([ending, last or ""]))
                del path[shared + 1 :]
                for letter in ending[shared:]:
                    path.append(automaton_node(letter, path[-1]))
                last, found = ending, (int(path[-1]["start"].cost), *edits_of(path[-1]))
            out.append(found)
        cost, audit, rows, roles = zip(*out) if out else ((), (), (), ())
        arrays = [batch["conversation"], pa.array(cost, pa.int64()), pa.array(audit, pa.string()), pa.array(rows, pa.list_(pa.int32())), pa.array(roles, pa.list_(pa.string()))]
        yield pa.RecordBatch.from_arrays(arrays, names=["conversation", "cost", "audit", "rows", "roles"])


def _letter(turn: Column) -> Column:
    initial = F.substring(turn["role"], 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise(F.lit("o"))
    return F.when(turn["blank"] | turn["seen"], F.lit(GONE)).when(turn["cut"], F.upper(known)).otherwise(known)


def find_faults(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and its turns as ``signature``. See :func:`repair_conversations`."""
    text = F.coalesce("text", F.lit(""))
    end = F.rtrim(text, F.lit(SPACES))
    slim = turns.select(
        F.col("conv_id").alias("conversation"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.unhex(F.sha2(text, 256)).alias("digest"),
        (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("cut"),
    ).repartition("conversation")
    seen = F.row_number().over(Window.partitionBy("conversation", "role", "digest").orderBy("turn")) > 1
    listed = slim.withColumn("seen", seen).groupBy("conversation").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "digest", "seen", "blank", "cut"))).alias("turns")
    )
    listed = listed.withColumn("numbers", F.array_distinct(F.filter("turns.turn", lambda t: t.isNotNull())))
    initials = F.transform("turns.role", lambda role: F.substring(role, 1, 1))
    pairs = F.zip_with(F.slice(initials, 1, F.size(initials) - 1), F.slice(initials, 2, F.size(initials)), lambda a, b: F.concat(a, b))

    def count(fault) -> Column:
        return F.size(F.filter("turns", fault)).cast("long")

    return listed.select(
        "conversation",
        F.coalesce(F.array_max("numbers") - F.array_min("numbers") + 1 - F.size("numbers"), F.lit(0)).cast("long").alias("gaps"),
        count(lambda t: t["blank"]).alias("blank"),
        count(lambda t: ~t["blank"] & t["seen"]).alias("duplicate"),
        count(lambda t: ~t["blank"] & ~t["seen"] & t["cut"]).alias("truncated"),
        F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        F.array_join(F.transform("turns", _letter), "").alias("signature"),
    )


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation of ``turns`` (conv_id, turn, role, text).

    Turns are taken by ``turn``, null first, then by role and text. A turn is ``blank`` (no text but spaces), else
    ``duplicate`` (role and text occurred earlier), else ``truncated`` (its text doesn't end with ``.``, ``!`` or ``?``).
    ``gaps`` counts missing turn numbers, ``illegal`` adjacent roles that don't follow each other. ``audit`` has one
    letter per edit: Keep, Rerole, Delete, Insert an empty turn; ``cost`` is their least cost, and ``repaired`` the resulting
    turns (role, text). Roles count by their initial. Null texts and roles are empty ones, rows with a null ``conv_id`` form
    one conversation, other columns are ignored. ``conversations`` (conv_id) may name more conversations, which have no
    turns, faults or edits. A conversation has to fit into a task.
    """
    faults = stored(find_faults(turns), "conversation-faults")
    endings = faults.select("conversation", F.reverse("signature").alias("ending"))
    ranged = endings.repartitionByRange("ending", "conversation").sortWithinPartitions("ending")
    kind = faults.schema["conversation"].dataType.simpleString()
    audits = ranged.mapInArrow(_audits, f"conversation {kind}, cost long, audit string, rows array<int>, roles array<string>")

    text = F.coalesce("text", F.lit(""))
    whole = turns.groupBy(F.col("conv_id").alias("known")).agg(
        F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text")))).alias("turns")
    )
    found = faults.withColumnRenamed("conversation", "checked").join(audits, F.col("checked").eqNullSafe(F.col("conversation"))).drop("checked")
    found = found.join(whole, F.col("conversation").eqNullSafe(F.col("known"))).drop("known")

    def line(row: Column, role: Column) -> Column:
        old = F.get("turns", row)
        return F.struct(F.coalesce(role, old["role"]).alias("role"), F.coalesce(old["text"], F.lit("")).alias("text"))

    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = found.select("conversation", *numbers, "audit", F.zip_with("rows", "roles", line).alias("repaired"))
    if conversations is None:
        return found.withColumnRenamed("conversation", "conv_id")
    named = conversations.select("conv_id").distinct().join(found, F.col("conv_id").eqNullSafe(F.col("conversation")), "left")
    nothing = F.array().cast("array<struct<role: string, text: string>>")
    return named.select("conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers], F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired", nothing).alias("repaired"))
