"""Conversations as single training strings, written and read back with Spark expressions only.

A block holds the adjacent turns of one role: ``<|role|>``, the role, a line feed, the texts with ``<|next|>``
between them, and ``<|end|>``. A text can't imitate these marks: a backslash is put into every ``<|`` that it
holds, behind those already there, and taken out again on reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|role|>", "<|next|>", "<|end|>"
#: The role whose texts a model is trained to write.
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escaped_role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _role(escaped: Column) -> Column:
    halves = F.transform(F.split(escaped, r"\\\\"), lambda part: F.replace(part, F.lit("\\n"), F.lit("\n")))
    return unescape(F.array_join(halves, "\\"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): ``conv_id``, ``formatted``, ``loss_spans``.

    Turns are sorted by ``turn`` (null first), then role and text, so repeated turns have a fixed order and all
    stay. A null text or role counts as an empty one, and rows with a null ``conv_id`` form one conversation.
    Adjacent turns of the same role share a block. ``loss_spans`` lists start and length, in characters of
    ``formatted``, of every text that the assistant wrote, as it stands there. Other columns are ignored. A
    conversation is one string and so has to fit into a task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_ = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def piece(x: Column, i: Column) -> Column:
        role, before, after = x["role"], F.get("turns", i - 1)["role"], F.get("turns", i + 1)["role"]
        opening = F.when((i > 0) & (before == role), F.lit(NEXT)).otherwise(F.concat(F.lit(START), _escaped_role(role), F.lit("\n")))
        closing = F.when(after == role, F.lit("")).otherwise(F.lit(END))
        return F.struct(opening.alias("opening"), escape(x["text"]).alias("text"), closing.alias("closing"), (role == LEARNED_ROLE).alias("learned"))

    pieces = sorted_.select("conv_id", F.transform("turns", piece).alias("pieces"))
    formatted = F.array_join(F.transform("pieces", lambda p: F.concat(p["opening"], p["text"], p["closing"])), "")
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans"))

    def add(state: Column, p: Column) -> Column:
        start, length = state["at"] + F.char_length(p["opening"]), F.char_length(p["text"])
        spans = F.when(p["learned"], F.concat(state["spans"], F.array(F.struct(start.alias("start"), length.alias("length"))))).otherwise(state["spans"])
        return F.struct((start + length + F.char_length(p["closing"])).alias("at"), spans.alias("spans"))

    return pieces.select("conv_id", formatted.alias("formatted"), F.aggregate("pieces", nothing, add, lambda s: s["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted conversation, as an array of (role, text)."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = F.substring_index(F.substr(block, F.lit(len(START) + 1)), "\n", 1)
        body = F.substr(block, F.lit(len(START) + 2) + F.char_length(role))
        return F.transform(F.split(body, r"<\|next\|>"), lambda t: F.struct(_role(role).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as the assistant wrote it."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")
