"""Documents whose sets of word shingles are similar, found exactly with parity sketches.

Every shingle of a document is XORed into one cell of a sketch, so two sketches differ in at most as
many cells as the sets have shingles apart. A Jaccard similarity bounds that number for documents of a
size band; with more cells than that, similar documents agree in at least the cells beyond it. So each
document can leave out one cell less than those, the ones that most others share, and still meets every similar
one in its rarest common cell. An equality join on cells therefore finds every similar pair, and the exact
similarity decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.components import connected_components
from gridcast.llm.storage import stored
from gridcast.llm.words import hashed_words, mix

#: Bits of the filter that keeps the shingle sets of unneeded documents from being shuffled (1 MB).
FILTER_BITS = 1 << 23
#: Members of a cell's group that the others may first be compared with.
CENTRES = 8
#: Pairs for each set that are compared in full at a time.
PAIRS_PER_SET = 1
#: Cells of a band beyond those in which similar sets can differ, at most: a passage that many texts share fills so many alone.
SPARE_CELLS = 16
_BAND_RATIO = 1.5
#: Low bits of a cell key that hold its band.
_BAND_BITS = 7
_PARITY = ("p0", "p1", "p2", "p3")
_LONG = pa.int64()


def _bands() -> np.ndarray:
    """Smallest set size of each band."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, int(edges[-1] * _BAND_RATIO)))
    return np.array(edges)


def _most_apart(a, b, percent: int):
    """Shingles that sets of ``a`` and ``b`` members may be apart at that similarity."""
    return (100 - percent) * (a + b) // (100 + percent)


def shingle_sets(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and the offsets that part them.

    A text with fewer words than ``width`` has one shingle, all its words.
    """
    n_words = np.diff(first)
    whole = np.full(len(words), np.uint64(width), np.uint64)
    for k in range(width - 1, -1, -1):
        shifted = np.zeros(len(words), np.uint64)
        shifted[: max(len(words) - k, 0)] = words[k:]
        whole = mix(whole + shifted)
    text = np.repeat(np.arange(len(n_words)), n_words)
    keep = np.arange(len(words)) + width <= first[1:][text]
    shingles, text = whole[keep], text[keep]
    short = np.flatnonzero((n_words > 0) & (n_words < width))
    if len(short):
        hashes = [mix(np.cumsum(mix(words[first[i] : first[i + 1]] + np.arange(n_words[i], dtype=np.uint64)))[-1:])[0] for i in short]
        shingles, text = np.append(shingles, np.array(hashes, np.uint64)), np.append(text, short)
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(n_words) + 1))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def _digests(shingles: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """128 bits that stand for a whole set."""
    return tuple(mix(_sums(mix(shingles ^ np.uint64(salt)), first)).view(np.int64) for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F))


def _cells(shingles: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cell keys of each set for every band in which it can have a partner, and their offsets; each set's highest band,
    and how many cells it can do without in that band and those below.

    There are more cells than similar sets can differ in. A set with fewer empty cells than that surplus shares a
    filled one with every partner, so its empty cells, which unrelated sets share too, are left out. Other empty
    cells have negative keys.
    """
    edges, size = _bands(), np.diff(first)
    band = lambda n: np.searchsorted(edges, n, side="right") - 1
    most = edges[1:] - 1
    apart = np.append(_most_apart(most, 100 * most // percent, percent), 0)
    n_cells = np.where(apart > 0, apart + 2 + apart // 12 + np.minimum(apart, SPARE_CELLS), 0)  # sets that can't be apart are similar only if equal
    highest, lowest = band(np.maximum(size, 1)), band(np.maximum(-(-percent * size // 100), 1))
    keys, owners, spare = [], [], []
    for down in range(int((highest - lowest).max(initial=0)) + 1):
        own = highest - down
        cells = np.where((own >= lowest) & (size > 0), n_cells[own], 0)
        start = np.concatenate(([0], np.cumsum(cells)))
        text = np.repeat(np.arange(len(size)), size)
        used = cells[text] > 0
        text, values = text[used], shingles[used]
        sketch = np.zeros(start[-1], np.uint64)
        np.bitwise_xor.at(sketch, start[text] + (mix(values) % cells[text].astype(np.uint64)).astype(np.int64), values)
        owner = np.repeat(np.arange(len(size)), cells)
        place = (np.arange(start[-1]) - start[owner] + (own[owner] << 40)).astype(np.uint64)
        empty = sketch == 0
        needed = np.bincount(owner[empty], minlength=len(size)) >= cells - apart[own]
        keep = ~empty | needed[owner]
        key = mix(sketch ^ mix(place)) >> np.uint64(16) << np.uint64(_BAND_BITS)  # 48 bits; a chance match only costs a comparison
        keys.append((key | own[owner].astype(np.uint64) | (empty.astype(np.uint64) << np.uint64(63)))[keep])
        owners.append(owner[keep])
        spare.append(np.maximum(np.bincount(owner[keep], minlength=len(size)) - apart[own] - 1, 0))
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(keys)[order].view(np.int64), np.searchsorted(owners[order], np.arange(len(size) + 1)), highest, np.stack(spare, axis=1)


def _parities(shingles: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """256 parity bits of each set; each shingle flips one."""
    out = np.zeros((len(_PARITY), len(first) - 1), np.uint64)
    text, bit = np.repeat(np.arange(len(first) - 1), np.diff(first)), mix(~shingles)
    np.bitwise_xor.at(out, ((bit >> np.uint64(6)) % np.uint64(len(_PARITY)), text), np.uint64(1) << (bit & np.uint64(63)))
    return list(out.view(np.int64))


def _digester(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, words, first in hashed_words(batch["text"]):
                shingles, first = shingle_sets(words, first, width)
                yield pa.record_batch([batch["doc_id"][a:b], pa.array(np.diff(first), _LONG), *map(pa.array, _digests(shingles, first))], names=["doc_id", "n", "d1", "d2"])

    return run


def _sketcher(width: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, words, first in hashed_words(batch["text"]):
                shingles, first = shingle_sets(words, first, width)
                cells, starts, band, spare = _cells(shingles, first, percent)
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(cells))
                spares = pa.ListArray.from_arrays(pa.array(np.arange(b - a + 1) * spare.shape[1], pa.int32()), pa.array(spare.ravel(), pa.int32()))
                columns = [*_digests(shingles, first), *_parities(shingles, first), band]
                yield pa.record_batch(
                    [batch["row"][a:b], batch["doc_id"][a:b], pa.array(np.diff(first), _LONG), *map(pa.array, columns), lists, spares],
                    names=["row", "doc_id", "n", "d1", "d2", *_PARITY, "band", "cells", "spare"],
                )

    return run


def _set_maker(width: int, wanted: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Shingle sets of the texts whose digest may be wanted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(wanted, np.uint64)
        for batch in batches:
            for _, _, words, first in hashed_words(batch["text"]):
                shingles, first = shingle_sets(words, first, width)
                d1, d2 = _digests(shingles, first)
                slot = d1.view(np.uint64) % np.uint64(FILTER_BITS)
                keep = ((bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1)).astype(bool) & (np.diff(first) > 0)
                members = np.repeat(keep, np.diff(first))
                starts = np.concatenate(([0], np.cumsum(np.diff(first)[keep])))
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(shingles[members].view(np.int64)))
                yield pa.record_batch([pa.array(d1[keep]), pa.array(d2[keep]), lists], names=["d1", "d2", "shingles"])

    return run


def _filter_of(nodes: DataFrame) -> bytes:
    """A bit for each digest; its size doesn't depend on how many there are."""
    slot = F.pmod(F.conv(F.hex("d1"), 16, 10).cast("decimal(20,0)"), F.lit(FILTER_BITS)).cast("long")
    words = nodes.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")).toPandas()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return bits.tobytes()


def _flipped(x: str, y: str) -> Column:
    """Parity bits in which two sets differ: about as many as the shingles in only one of them, and never more."""
    return sum((F.bit_count(F.col(f"{x}.{p}").bitwiseXOR(F.col(f"{y}.{p}"))) for p in _PARITY), F.lit(0))


def _may_link(x: str, y: str, percent: int) -> Column:
    """Whether sizes and parity bits allow the similarity. No similar pair is refused."""
    a, b = F.col(f"{x}.n"), F.col(f"{y}.n")
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & ((100 + percent) * _flipped(x, y) <= (100 - percent) * (a + b))


def _pair(x: str, y: str) -> list[Column]:
    return [F.least(f"{x}.node", f"{y}.node").alias("a"), F.greatest(f"{x}.node", f"{y}.node").alias("b")]


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The stored pairs whose exact similarity is high enough.

    Each pair takes a whole set along. So they are checked in parts of as many pairs as there are sets, and what is on its way at a time
    stays in proportion to the sets, however many pairs there are.
    """
    of = lambda end: sets.select(F.col("node").alias(end), F.col("shingles").alias(f"s{end}"))
    both = F.size(F.array_intersect("sa", "sb"))
    parts = max(1, -(-pairs.count() // max(1, PAIRS_PER_SET * sets.count())))
    found = []
    for part in range(parts):
        some = pairs.where(F.pmod(F.xxhash64("a", "b"), F.lit(parts)) == part)
        alike = some.join(of("a"), "a").join(of("b"), "b").where(100 * both >= percent * (F.size("sa") + F.size("sb") - both))
        found.append(stored(alike.select("a", "b"), "links", last_use=True))
    return reduce(DataFrame.union, found)


def link_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Words are runs of
    non-space bytes with ``A-Z`` lower-cased; a document's set holds its distinct shingles of ``width``
    words, or all its words as one if it has fewer. Returns a row for each row of ``docs``: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over links, itself included) and
    ``copies`` (rows with the same set). Null and empty texts have no shingles and no links, so their
    component is their own id. Rows with a null ``doc_id`` take part but never name a component.

    Equal sets count as one node throughout. In the groups of its sketch cells, each node is first compared with the
    lowest and the nearest of a few centres; then only pairs of different components remain, so a group of thousands of near
    copies is never expanded to all its pairs. No pair is left out: a pair not compared is already connected.
    """
    texts = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    longs = ", ".join(f"{c} long" for c in ("row", "doc_id", "n", "d1", "d2", *_PARITY, "band"))
    texts = texts.withColumn("doc_id", F.col("doc_id").cast("long"))
    sketches = texts.mapInArrow(_sketcher(width, percent), f"{longs}, cells array<long>, spare array<int>")

    same = [F.first(c).alias(c) for c in ("n", *_PARITY, "band", "cells", "spare")]  # equal in all rows of a set
    nodes = sketches.where("n > 0").groupBy("d1", "d2").agg(F.min("row").alias("node"), F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), *same)
    nodes = stored(nodes, "sets", last_use=True)
    keys = nodes.select("node", F.explode("cells").alias("key")).repartition("key")  # moved once, for the count and the join
    shared = keys.groupBy("key").agg(F.count("node").alias("uses")).where("uses > 1")
    members = keys.join(shared, "key").join(nodes.select("node", "n", *_PARITY, "band", "spare"), "node")
    own_band = F.col("key").bitwiseAND(F.lit((1 << _BAND_BITS) - 1))
    commonest = Window.partitionBy("node", own_band).orderBy(F.col("key") >= 0, F.desc("uses"), "key")
    members = members.withColumn("rank", F.row_number().over(commonest)).where(F.col("rank") > F.get("spare", (F.col("band") - own_band).cast("int")))
    members = stored(members.select("node", "key", "n", *_PARITY), "members", last_use=True)

    needed = nodes.join(members.select("node").distinct(), "node", "left_semi").select("node", "d1", "d2")
    sets = texts.select("text").mapInArrow(_set_maker(width, _filter_of(needed)), "d1 long, d2 long, shingles array<long>")
    sets = stored(sets.groupBy("d1", "d2").agg(F.first("shingles").alias("shingles")).join(needed, ["d1", "d2"]).select("node", "shingles"), "shingles", last_use=True)

    whole = F.struct("node", "n", *_PARITY)
    centres = members.groupBy("key", F.pmod(F.xxhash64("node"), F.lit(CENTRES)).alias("lane")).agg(F.min(whole).alias("c")).select("key", "c.*")
    near = members.alias("x").join(centres.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.node") != F.col("y.node")) & _may_link("x", "y", percent))
    # Of its centres, a node is compared with the lowest one, which it shares with most of its group, and the nearest one.
    partners = near.select(*_pair("x", "y"), _flipped("x", "y").alias("flipped")).groupBy("b").agg(F.min("a").alias("lowest"), F.min_by("a", "flipped").alias("nearest"))
    tested = stored(partners.select(F.explode(F.array_distinct(F.array("lowest", "nearest"))).alias("a"), "b"), "pairs", last_use=True)
    links = _verified(tested, sets, percent)
    found = connected_components(links)

    labelled = members.join(found, "node", "left").withColumn("root", F.coalesce("root", "node"))
    per_root = labelled.groupBy("key", "root").agg(F.count("*").alias("size"))
    split = per_root.groupBy("key").agg(F.max_by("root", "size").alias("main"), F.count("*").alias("roots")).where("roots > 1").select("key", "main")
    open_ = stored(labelled.join(split, "key"), "open", last_use=True)
    apart = (F.col("x.key") == F.col("y.key")) & (F.col("x.root") != F.col("y.root")) & ((F.col("y.root") == F.col("y.main")) | (F.col("x.node") < F.col("y.node")))
    rest = open_.where("root != main").alias("x").join(open_.alias("y"), apart & _may_link("x", "y", percent))
    rest = rest.select(*_pair("x", "y")).distinct().join(tested, ["a", "b"], "left_anti")
    more = _verified(stored(rest, "pairs", last_use=True), sets, percent)
    if not more.isEmpty():
        found = connected_components(links.union(more))

    groups = nodes.select("d1", "d2", "node", "first_id", "copies").join(found, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = groups.join(names, "root").select("d1", "d2", "component_id", "copies")
    rows = texts.select("doc_id", "text").mapInArrow(_digester(width), "doc_id long, n long, d1 long, d2 long")
    out = rows.join(named, ["d1", "d2"], "left")
    return out.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), F.coalesce("copies", F.lit(1)).alias("copies"))
