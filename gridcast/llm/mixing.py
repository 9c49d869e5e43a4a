"""Mix sources to target weights by drawing fixed-length blocks of their words.

The words of a source, document after document, are cut into blocks. Every output shard draws how many of its slots go to
each source; the slots of a source, numbered over all shards, are mapped to its blocks through pseudorandom permutations,
so each block is used equally often, give or take one. Blocks are joined by source and index, never moved as text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.ordering import NO_GROUP, group_key, with_running_total
from gridcast.llm.storage import stored

BLOCK_WORDS = 128
SHARD_SLOTS = 4096
#: A source is repeated this often at most.
MOST_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"
#: Odd constants that spread the bits of a product.
MULTIPLIERS = np.array([0x94D049BB133111EB, 0xBF58476D1CE4E5B9], np.uint64)
ROUND_SALTS = np.arange(1, 5, dtype=np.uint64) << np.uint64(56)


@dataclass
class Plan:
    """What the mix takes of each source: ``whole`` slots of full blocks and ``rest`` of its last, shorter one."""

    sources: list[str]
    sizes: np.ndarray
    targets: np.ndarray
    whole: np.ndarray
    rest: np.ndarray
    block_words: int

    @property
    def slots(self) -> np.ndarray:
        return self.whole + self.rest


def targets_of(sizes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Shares of all sizes by weight, none above ``MOST_REPEATS`` times its source; the excess goes to the others by weight."""
    targets, capped = np.zeros(len(sizes)), sizes == 0
    most = MOST_REPEATS * sizes.astype(float)
    while not capped.all():
        left = sizes.sum() - most[capped].sum()
        targets = np.where(capped, most, left * weights / weights[~capped].sum())
        above = ~capped & (targets > most)
        if not above.any():
            break
        capped |= above
    return np.minimum(targets, most)


def plan_mix(sources: list[str], sizes: list[int], weights: list[float], block_words: int = BLOCK_WORDS) -> Plan:
    """Slots of every source, so that the words taken miss its target by half a block at most."""
    size = np.array(sizes, np.int64)
    targets = targets_of(size, np.array(weights, float))
    blocks, short = size // block_words, size % block_words
    rest = np.where(short > 0, np.rint(targets / np.maximum(size, 1)), 0).astype(np.int64)
    whole = np.clip(np.rint((targets - rest * short) / block_words), 0, MOST_REPEATS * blocks).astype(np.int64)
    return Plan(sources, size, targets, whole, rest, block_words)


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """The image of each ``index`` in [0, size) under the pseudorandom permutation of that range named by ``key``.

    Four rounds of a Feistel network over an even number of bits; images outside the range are mapped again.
    """
    bits = np.ceil(np.log2(size + 1.0)).astype(np.uint64)
    half = np.maximum((bits + np.uint64(1)) // np.uint64(2), np.uint64(1))
    out, limit, key = index.astype(np.uint64), size.astype(np.uint64), key.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        h, k = half[todo], key[todo]
        mask = (np.uint64(1) << h) - np.uint64(1)
        left, right = out[todo] >> h, out[todo] & mask
        for salt in ROUND_SALTS:
            mixed = (right + k * MULTIPLIERS[0] + salt) * MULTIPLIERS[1]
            mixed = (mixed ^ (mixed >> np.uint64(29))) * MULTIPLIERS[0]
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= limit[todo]]
    return out.astype(np.int64)


def settled(source: np.ndarray, number: np.ndarray, plan: Plan, drawn: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Give the slots that a source drew beyond its plan to sources that drew too few; slots are (source, number).

    A permutation of all slots drawn for a source decides which ones it gives away, so these are spread over all shards.
    """
    number = permuted(number, drawn[source], source * 7919 + seed)
    over, under = np.maximum(drawn - plan.slots, 0), np.maximum(plan.slots - drawn, 0)
    given = number >= plan.slots[source]
    place = (np.cumsum(over) - over - plan.slots)[source[given]] + number[given]
    ends = np.cumsum(under)
    taker = np.searchsorted(ends, place, "right")
    source = source.copy()
    source[given], number[given] = taker, (drawn - ends + under)[taker] + place
    return source, number


def block_of(source: np.ndarray, number: np.ndarray, plan: Plan, seed: int) -> np.ndarray:
    """The block for slot ``number`` of a source: its full blocks in permuted passes, then the short one behind them."""
    blocks = (plan.sizes // plan.block_words)[source]
    some = np.maximum(blocks, 1)
    full = permuted(number % some, some, (source * 7919 + number // some) * 104729 + seed)
    return np.where(number < plan.whole[source], full, blocks)


def draw_slots(spark: SparkSession, plan: Plan, shard_slots: int = SHARD_SLOTS, seed: int = 1) -> DataFrame:
    """Rows (shard, slot, source_key, block): what every slot of every output shard takes."""
    n_slots = int(plan.slots.sum())
    shared = spark.sparkContext.broadcast(plan)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shares = shared.value.slots / n_slots
        for batch in batches:
            for shard in batch["id"].to_pylist():
                size = min(shard_slots, n_slots - shard * shard_slots)
                drawn = np.random.default_rng([seed, shard]).multinomial(size, shares)
                used = np.flatnonzero(drawn)
                yield pa.RecordBatch.from_pydict({"shard": np.full(len(used), shard), "source": used, "n": drawn[used]})

    draws = spark.range(-(-n_slots // shard_slots)).mapInArrow(draw, "shard long, source long, n long")
    numbered = with_running_total(draws, "source", ["shard"], "n")
    drawn = np.zeros(len(plan.sources), np.int64)
    for row in numbered.select("source", "total").distinct().collect():  # one row per source
        drawn[row.source] = row.total

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        names = pa.array(plan.sources, pa.string())
        for batch in batches:
            for shard, draws in zip(batch["shard"].to_pylist(), batch["draws"].to_pylist()):
                source, start, n = np.array(draws).T
                inside = np.arange(n.sum()) - np.repeat(n.cumsum() - n, n)
                source, number = settled(np.repeat(source, n), np.repeat(start, n) + inside, plan, drawn, seed)
                slot = permuted(np.arange(n.sum()), np.full(n.sum(), n.sum()), np.full(n.sum(), shard + seed))
                columns = [np.full(n.sum(), shard), slot, names.take(pa.array(source)), block_of(source, number, plan, seed)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["shard", "slot", "source_key", "block"])

    by_shard = numbered.groupBy("shard").agg(F.sort_array(F.collect_list(F.array("source", "start", "n"))).alias("draws"))
    return by_shard.mapInArrow(fill, "shard long, slot long, source_key string, block long")


@dataclass
class Mixture:
    """``documents``: each input row with ``size``, ``source_size``, ``target`` and ``taken``; ``spans``: the words in every slot."""

    documents: DataFrame
    spans: DataFrame


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), block_words: int = BLOCK_WORDS, seed: int = 1) -> Mixture:
    """Mix ``docs`` (doc_id, text, source) to as many words as they hold, with sources in proportion to their weights.

    Sources in code point order, null last, take the ``weights`` in turn. No target exceeds ``MOST_REPEATS`` times its
    source, and the excess is shared by the others. ``spans`` has the rows (shard, slot, source, doc_id, first_word, words):
    the slots of a shard follow each other, and so do the spans of a slot by ``place``. Null texts and texts without
    words are never taken. Repeated rows and ids are documents of their own; other columns are ignored. The same input,
    weights and seed give the same mix. One number per source is held on the driver and in each task.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", group_key(F.col("source")).alias("source_key"), size.alias("size"))
    placed = stored(with_running_total(sized, "source_key", ["doc_id", "size"], "size"), "placed-documents")
    totals = {r.source_key: r.total for r in placed.select("source_key", "total").distinct().collect()}  # one row per source
    names = sorted(totals, key=lambda key: (key == NO_GROUP, key))
    plan = plan_mix(names, [totals[n] for n in names], [weights[k % len(weights)] for k in range(len(names))], block_words)

    ends = F.col("start") + F.col("size")
    pieces = placed.where("size > 0").withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((ends - 1) / block_words))))
    low, high = F.greatest("start", F.col("block") * block_words), F.least(ends, (F.col("block") + 1) * block_words)
    pieces = pieces.select("source_key", "source", "block", "doc_id", F.col("start").alias("place"), (low - F.col("start")).alias("first_word"), (high - low).alias("words"))
    # Both sides grow with the words, but Spark estimates them by the few rows they unfold from and would send one to every task.
    spans = draw_slots(spark, plan, seed=seed).hint("merge").join(pieces, ["source_key", "block"])

    taken = spans.groupBy("source_key", F.col("place").alias("start")).agg(F.sum("words").alias("taken"))
    targets = spark.createDataFrame(list(zip(names, map(float, plan.targets))), "source_key string, target double")
    full = placed.where("size > 0").join(taken, ["source_key", "start"], "left").unionByName(placed.where("size = 0").withColumn("taken", F.lit(0).cast("long")))
    documents = full.join(targets, "source_key").select(
        "doc_id", "source", "size", F.col("total").alias("source_size"), "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )
    return Mixture(documents, spans.drop("source_key", "block"))
