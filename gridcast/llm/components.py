"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.storage import stored


def _to_smallest(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Tie the neighbours of every node ``u`` to the smallest of them; edges are rows (u, v).

    The smallest neighbour is a plain aggregate, so a node with very many edges costs a task no more
    than others, and its edges are then joined to that one row.
    """
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    tied = edges.join(smallest, "u")
    if keep_larger:
        out = tied.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = tied.select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e")).select("e.*")
    return out.where("u != v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, root): the smallest node id that each node of ``edges`` (a, b) is connected with.

    Alternates large-star and small-star steps until every node points at its root. Nodes without an
    edge to another node have no row.
    """
    ends = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    ends, before = stored(ends, "edges"), None
    while True:
        now = ends.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return ends.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
        both = ends.union(ends.select("v", "u"))
        ends = stored(_to_smallest(_to_smallest(both, True), False), "edges")
