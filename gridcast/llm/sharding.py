"""Shuffle rows uniformly into shards of exactly known sizes.

A uniform shuffle sends random numbers of rows from every block of the input to every shard. These numbers are
drawn first, from the hypergeometric distribution that such a shuffle has. Each block then puts its rows in
random order and deals them out by these numbers, and every shard puts what it receives in random order.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block that is ordered at once, and the most blocks that counts are drawn for.
BLOCK_ROWS, MOST_BLOCKS = 10_000, 4096


def _drawn(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` rows drawn from ``good`` + ``bad`` are good ones."""
    total = good + bad
    if total < 1_000_000_000:
        return int(rng.hypergeometric(good, bad, n)) if total else 0
    mean = n * good / total  # beyond the generator's range, a rounded normal draw has the same law within 1e-4
    spread = (mean * (bad / total) * ((total - n) / (total - 1))) ** 0.5
    return int(min(max(round(rng.normal(mean, spread)), n - bad, 0), good, n))


def communication_matrix(sizes: list[int], n_shards: int, seed: int) -> np.ndarray:
    """Rows that each block sends to each shard in a uniform shuffle; shard sizes differ by one at most."""
    rng, total = np.random.default_rng(seed), sum(sizes)
    room = [total // n_shards + (k < total % n_shards) for k in range(n_shards)]
    out = np.zeros((len(sizes), n_shards), np.int64)
    for b, left in enumerate(sizes):
        others = sum(room)
        for k in range(n_shards):
            others -= room[k]
            out[b, k] = _drawn(rng, room[k], others, left)
            left -= int(out[b, k])
            room[k] -= int(out[b, k])
    return out


def _columns(df: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in df.columns]


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``df`` with ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (0, 1, ... in each shard without gaps).

    Shard sizes are at most one apart, whatever the rows hold: nulls, equal rows and empty tables included.
    With fewer rows than shards, the last shards are empty. The same rows, columns and seed give the same
    result. Columns of ``df`` named ``shard`` or ``slot`` are replaced. Columns of type map can't be hashed
    and are refused by Spark.
    """
    df = df.drop("shard", "slot")
    total = df.count()
    n_blocks = max(1, min(MOST_BLOCKS, -(-total // block_rows)))
    names = df.columns
    key = F.xxhash64(F.lit(seed), *_columns(df))
    rows = df.select(F.struct(*_columns(df)).alias("row"), key.alias("key")).withColumn("block", F.pmod("key", F.lit(n_blocks)))
    sizes = dict(df.select(F.pmod(key, F.lit(n_blocks)).alias("block")).groupBy("block").count().collect())
    blocks = sorted(sizes)
    ends = communication_matrix([sizes[b] for b in blocks], n_shards, seed).cumsum(1)
    plan = json.dumps([{"block": b, "ends": e} for b, e in zip(blocks, ends.tolist(), strict=True)])
    dealt = df.sparkSession.range(1).select(F.inline(F.from_json(F.lit(plan), "array<struct<block: long, ends: array<long>>>")))

    in_block = Window.partitionBy("block").orderBy(F.xxhash64("key", F.lit(1)), "key")
    placed = rows.withColumn("at", F.row_number().over(in_block) - 1).join(dealt, "block")
    placed = placed.select("row", "key", F.size(F.filter("ends", lambda end: end <= F.col("at"))).alias("shard"))
    parts = max(1, -(-total // (n_shards * block_rows)))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("key", F.lit(2)), F.lit(parts)))
    in_part = Window.partitionBy("shard", "part").orderBy(F.xxhash64("key", F.lit(3)), "key")
    placed = placed.withColumn("slot", (F.row_number().over(in_part) - 1).cast("long"))
    if parts > 1:
        counts = placed.groupBy("shard", "part").count()
        before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        begins = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begin"))
        placed = placed.join(begins, ["shard", "part"]).withColumn("slot", F.col("slot") + F.col("begin"))
    return placed.select(*(F.col("row")[n].alias(n) for n in names), "shard", "slot")
