"""Find passages of benchmark items in texts, in Spark expressions only.

Texts that share a telling shingle with an item are found by an equality join. Windows as long as the item are cut
from them where they share its shingles, and summed up in 64-bit SimHash fingerprints. Fingerprints within the search radius agree in at least one of a few blocks of bits, which an equality join finds. The weighted
similarity of the five-word shingles then decides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.expressions import let
from gridcast.llm.storage import stored

SHINGLE_WORDS = 5
#: Bits in which the fingerprints of a window and an item may differ, and the similarity that counts as a leak. Of windows
#: just above that similarity, 17 bits keep 99 %, whatever the item's length.
RADIUS, LEAST_SIMILARITY = 17, 0.8
#: Most bytes of the table that spares most shingles the join with those of the benchmark.
_TABLE_BYTES = 1 << 20
_PROBES = 2
_GAP = r"[^\p{L}\p{N}]+"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _GAP), lambda w: w != "")


def _shingles(words: Column) -> Column:
    """Hash of the five words that begin at each place."""

    def hashes(ws: Column) -> Column:
        places = F.when(F.size(ws) >= SHINGLE_WORDS, F.sequence(F.lit(0), F.size(ws) - SHINGLE_WORDS)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.xxhash64(*(F.get(ws, i + k) for k in range(SHINGLE_WORDS))))

    return let(words, hashes)


def _slot(shingle: Column, probe: int, size: int) -> Column:
    return F.pmod(F.shiftright(shingle, 24 * probe), F.lit(size)).cast("int")


def simhash(words: Column) -> Column:
    """64 bits: each is set if more than half of the words have it set in their hash."""
    no, one = F.lit(0).cast("long"), F.lit(1).cast("long")

    def summed(hashes: Column) -> Column:
        votes = lambda k: F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, k).cast("int"))
        voted = lambda k: F.when(2 * votes(k) > F.size(hashes), F.call_function("shiftleft", one, k)).otherwise(no)
        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), no, lambda bits, k: bits.bitwiseOR(voted(k)))

    return let(F.transform(words, lambda w: F.xxhash64(w)), summed)


def _blocks(fingerprint: Column, radius: int) -> Column:
    """The fingerprint in ``radius`` + 1 blocks: with that many different bits, one block stays the same."""
    cuts = [round(k * 64 / (radius + 1)) for k in range(radius + 2)]
    part = lambda k: F.shiftrightunsigned(fingerprint, cuts[k]).bitwiseAND(F.lit((1 << (cuts[k + 1] - cuts[k])) - 1))
    return F.array(*(F.struct(F.lit(k).alias("block"), part(k).alias("bits")) for k in range(radius + 1)))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, radius: int = RADIUS, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Rows (doc_id, item_id, similarity, start, words): the best match of each item in each text that holds it.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``. Words are runs of letters and
    digits, lower-cased. A similar window shares at least one of the rarest shingles of its item, which an exact join
    finds, and then lies where the text goes on like the item, or where a run of shared shingles begins or ends.
    A table of bounded size only keeps most shingles out of that join. A shingle weighs more the fewer items have it. ``start`` and ``words``
    say where the window lies, in words. Null and empty texts match nothing; items of fewer than five words are
    too short to tell a leak and are not searched. Rows with the same id count as one text.
    """
    items = benchmark.select("item_id", _words(F.col("text")).alias("words")).withColumn("shingles", F.array_distinct(_shingles(F.col("words")))).where(F.size("shingles") > 0)
    common = items.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("items"))
    n_items, n_shingles = items.count(), common.count()
    weight = F.log(F.lit(1.0 + n_items) / F.col("items")) + 1
    weights = common.select("shingle", weight.alias("weight"))

    # Similar windows share at least ``least`` of an item's weight: at least one of the rarest shingles that make up the rest.
    known = items.select(F.xxhash64("words").alias("item"), F.size("words").alias("size"), _shingles(F.col("words")).alias("sought")).dropDuplicates(["item"])
    own = Window.partitionBy("item")
    rarer = own.orderBy(F.desc("weight"), "shingle").rowsBetween(Window.unboundedPreceding, -1)
    ranked = known.select("item", F.explode(F.array_distinct("sought")).alias("shingle")).join(weights, "shingle")
    ranked = ranked.select("item", "shingle", F.coalesce(F.sum("weight").over(rarer), F.lit(0.0)).alias("before"), F.sum("weight").over(own).alias("all"))
    ranked = stored(ranked, "benchmark-shingles")
    telling = stored(ranked.where(F.col("before") <= (1 - least) * F.col("all") + 1e-6).select("shingle", "item"), "telling-shingles")
    fewest = ranked.groupBy("item").agg(F.count_if(F.col("before") < least * F.col("all") - 1e-6).alias("fewest"))
    known = stored(known.join(fewest, "item"), "benchmark-items")

    size = min(_TABLE_BYTES, 1 << max(10, math.ceil(math.log2(12 * _PROBES * n_shingles + 1))))
    table = bytearray(size)
    for row in telling.select(F.explode(F.array(*(_slot(F.col("shingle"), p, size) for p in range(_PROBES)))).alias("slot")).distinct().toLocalIterator():
        table[row["slot"]] = 1
    marked = F.lit(table)
    hit = lambda s: (F.substring(marked, _slot(s, 0, size) + 1, F.lit(1)) == F.lit(b"\x01")) & (F.substring(marked, _slot(s, 1, size) + 1, F.lit(1)) == F.lit(b"\x01"))

    key = F.xxhash64("text").alias("key")
    hits = docs.select(key, F.explode(F.array_distinct(F.filter(_shingles(_words(F.col("text"))), hit))).alias("shingle"))
    pairs = stored(hits.join(telling, "shingle").select("key", "item").distinct(), "texts-with-items")
    found = docs.select("doc_id", "text", key).join(pairs, "key").join(known, "item").select("doc_id", "item", "size", "sought", "fewest", _words(F.col("text")).alias("words"))
    found = found.withColumn("at", F.filter(F.transform(_shingles(F.col("words")), lambda s, i: F.when(F.array_contains("sought", s), F.struct(i.alias("i"), (i + 1 - F.array_position("sought", s)).cast("int").alias("start")))), lambda h: h.isNotNull()))
    found = found.withColumns({"starts": F.array_distinct("at.start"), "at": F.col("at.i")})
    begins = F.filter("at", lambda i: ~F.array_contains("at", i - 1))
    ends = F.transform(F.filter("at", lambda i: ~F.array_contains("at", i + 1)), lambda i: i + SHINGLE_WORDS - F.col("size"))
    starts = F.array_distinct(F.transform(F.concat("starts", begins, ends), lambda i: F.greatest(i, F.lit(0))))
    inside = lambda start: F.size(F.filter("at", lambda i: i.between(start, start + F.col("size") - SHINGLE_WORDS)))
    likely = F.filter(starts, lambda start: inside(start) >= F.col("fewest"))
    cut = found.select("doc_id", "item", "words", "size", F.explode(likely).alias("start")).select("doc_id", "item", "start", "size", F.slice("words", F.col("start") + 1, F.col("size")).alias("words"))
    cut = stored(cut.withColumn("window", F.xxhash64("words")), "windows")

    # A passage that many texts share is compared once, with the item that its text shares telling shingles with.
    distinct = cut.groupBy("window", "size", "item").agg(F.first("words").alias("words"))
    distinct = distinct.select("window", "size", "item", F.array_distinct(_shingles(F.col("words"))).alias("shingles"), simhash(F.col("words")).alias("own"))
    distinct = stored(distinct, "fingerprints")
    sought = items.select("item_id", F.xxhash64("words").alias("item"), F.col("shingles").alias("sought"), simhash(F.col("words")).alias("print")).dropDuplicates(["item_id", "item"])
    blocks = lambda df, fingerprint: df.select("*", F.inline(_blocks(F.col(fingerprint), radius)))
    near = blocks(distinct.select("window", "item", "own"), "own").join(blocks(sought.select("item_id", "item", "print"), "print"), ["item", "block", "bits"])
    near = near.where(F.bit_count(F.col("own").bitwiseXOR(F.col("print"))) <= radius).select("window", "item", "item_id").distinct()
    near = near.join(distinct.drop("own"), ["window", "item"]).join(sought.drop("print"), ["item_id", "item"])

    either = near.select("window", "item", "item_id", F.explode(F.array_union("shingles", "sought")).alias("shingle"), F.col("shingles").alias("x"), F.col("sought").alias("y"))
    shared = F.array_contains("x", F.col("shingle")) & F.array_contains("y", F.col("shingle"))
    weighed = either.select("window", "item", "item_id", "shingle", shared.alias("shared")).join(weights, "shingle", "left")
    w = F.coalesce("weight", F.lit(math.log(1.0 + n_items) + 1))
    similar = weighed.groupBy("window", "item", "item_id").agg((F.sum(F.when(F.col("shared"), w).otherwise(0.0)) / F.sum(w)).alias("similarity"))
    leaks = cut.select("doc_id", "start", "size", "window", "item").join(similar.where(F.col("similarity") >= least - 1e-9), ["window", "item"])
    best = F.max(F.struct("similarity", (-F.col("start")).alias("start"), F.col("size").alias("words"))).alias("best")
    return leaks.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.similarity", (-F.col("best.start")).alias("start"), "best.words")
