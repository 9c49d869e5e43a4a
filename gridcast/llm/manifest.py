"""Merkle manifests: one root digest for a dataset, and for every row the siblings that prove it belongs to that root.

Rows are the leaves of one tree per group, and the roots of these trees are the leaves of one more. A parent is the
SHA-256 of the lowercase hexadecimal digests of up to ``FANOUT`` consecutive nodes, a last one alone included.

A node of a higher level lives on the row of its first leaf, so the siblings of a node lie a fixed number of rows before
and behind it, and lag and lead columns read them. Windows hold up to ``FANOUT ** LEVELS`` rows; their topmost nodes go on as
the leaves of the next, much smaller round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.ordering import group_key, with_running_total

FANOUT = 8
#: Levels that one window covers at most.
LEVELS = 4


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as ``-`` where it is null, else as its length in UTF-8 bytes, a colon and its text."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def root_of(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``proof``."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def proof_text(proof: Column) -> Column:
    """The digests of all siblings of a proof, from the leaf up and from left to right."""
    return F.array_join(F.transform(proof, lambda beside: F.concat(beside["left"], beside["right"])), "")


def _climb(nodes: DataFrame, largest: int) -> DataFrame:
    """Add ``proof`` and ``top`` (the root of its tree) to nodes (tree, position, size, node, ...); ``size`` counts a tree's nodes."""
    levels = next((k for k in range(1, LEVELS) if FANOUT**k >= largest), LEVELS)
    reach = FANOUT**levels
    inside = Window.partitionBy("tree", "block").orderBy("position")
    latest = inside.rowsBetween(Window.unboundedPreceding, 0)
    rows = nodes.withColumn("block", F.floor(F.col("position") / reach)).withColumn("node0", F.col("node"))
    for level in range(levels):
        step, node, position = FANOUT**level, f"node{level}", F.col("position")
        count = F.ceil(F.col("size") / step)
        place = F.floor(position / step)
        slot = place % FANOUT
        run = F.least(F.lit(FANOUT), count - place + slot)
        left = F.concat_ws("", *[F.when(slot >= k, F.lag(node, k * step).over(inside)) for k in range(FANOUT - 1, 0, -1)])
        right = F.concat_ws("", *[F.when(slot + k < run, F.lead(node, k * step).over(inside)) for k in range(1, FANOUT)])
        here = (position % step == 0) & (count > 1)
        rows = rows.select("*", F.when(here, F.struct(left.alias("left"), right.alias("right"))).alias(f"beside{level}"))
        parent = F.when(count > 1, F.sha2(F.concat(node, f"beside{level}.right"), 256)).otherwise(F.col(node))
        rows = rows.withColumn(f"node{level + 1}", F.when(position % (FANOUT * step) == 0, parent))
    top = F.last(f"node{levels}", ignorenulls=True).over(latest)
    found = [F.last(f"beside{k}", ignorenulls=True).over(latest) for k in range(levels)]
    out = rows.select(*nodes.columns, "block", F.array_compact(F.array(*found)).alias("proof"), top.alias("top"))
    if largest <= reach:
        return out.drop("block")
    firsts = rows.where(F.col("position") % reach == 0)
    above = firsts.select("tree", F.col("block").alias("position"), F.ceil(F.col("size") / reach).alias("size"), F.col(f"node{levels}").alias("node"))
    above = _climb(above, -(-largest // reach)).select("tree", F.col("position").alias("block"), F.col("proof").alias("higher"), F.col("top").alias("highest"))
    joined = out.join(above, ["tree", "block"])
    return joined.select(*nodes.columns, F.concat("proof", "higher").alias("proof"), F.col("highest").alias("top"))


def _trees(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Leaves (tree, node, ...) in their order, with the proof and the top of each one's tree."""
    placed = with_running_total(leaves, "tree", order).withColumnsRenamed({"start": "position", "total": "size"})
    return _climb(placed, placed.agg(F.max("size")).first()[0] or 0)


def build_manifest(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """``rows`` with the columns ``subroot`` (root of the row's group), ``root`` and ``proof`` added.

    ``leaf`` names the column with a row's digest (see :func:`row_digest`). The leaves of a group ascend by ``order``, null
    first, then by digest; groups ascend by the code points of ``group``, null first, which is a group of its own. Repeated
    rows are leaves of their own. ``proof`` lists, from the leaf up, the digests ``left`` and ``right`` of a node, each as
    one text. Other columns are kept, except ones with the names of those added, which are replaced. An empty table gives none.
    """
    kept = rows.drop("subroot", "root", "proof")
    leaves = kept.select(F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("row"), group_key(F.col(group)).alias("tree"), F.col(leaf).alias("node"), F.col(order).alias("place"))
    grown = _trees(leaves, ["place", "node"])
    tops = grown.where("position = 0").select(F.lit("all").alias("tree"), F.col("tree").alias("place"), F.col("top").alias("node"))
    whole = _trees(tops, ["place"]).select(F.col("place").alias("tree"), F.col("proof").alias("last"), F.col("top").alias("root"))
    joined = grown.join(whole, "tree")
    return joined.select("row.*", F.col("top").alias("subroot"), "root", F.concat("proof", "last").alias("proof"))
