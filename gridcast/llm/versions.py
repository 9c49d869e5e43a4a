"""Fingerprints of texts from which the paragraphs that two versions don't share can be recovered.

A fingerprint is an invertible Bloom lookup table: each paragraph's digest goes into one cell in each of three
parts, and a cell keeps the number of digests and two XOR sums. Subtracting the cells of two versions leaves
those of the differing paragraphs. Cells with a single digest give it away; taking it out of its other cells
frees further ones. Pairs of versions for which some remain are compared again with larger tables.

A cell is a row while tables are filled and peeled. Rows of the same text stay in one partition throughout, so
each step is a plain aggregate without an exchange.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gridcast.llm.storage import stored

#: Each part has at least 2 to the power of this many cells.
LEAST_BITS = 3
#: Steps in which a table is peeled, one part at a time.
STEPS = 6
#: A further attempt has 2 to the power of this many times the cells, or more. Empty cells take no room while tables are
#: peeled, and the fewer digests share a cell, the fewer steps it takes.
MORE_BITS = 3
#: Digests whose cells one task fills and peels, about.
TASK_DIGESTS = 500_000
_PARTS = 3
#: A sentence ends at a mark, closed or not. The marks of most scripts are only looked at beyond the Latin letters.
_SENTENCE = r"([.!?[\u0589-\uFF61&&[…։؟۔।॥።။។。！？｡]]][\"'”’»)\]」』）]?)[ \t\u00A0]*"


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's lines and sentences; none for null and blank texts."""
    parts = F.split(F.regexp_replace(F.coalesce(text, F.lit("")), _SENTENCE, "$1\n"), "\n")
    return F.array_distinct(F.transform(F.filter(parts, lambda p: F.trim(p) != ""), lambda p: F.xxhash64(p)))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest).bitwiseAND(F.lit(0xFFFFFFFF))


def _slot(digest: Column, part: int, cells: Column, attempt: int) -> Column:
    """Where a digest goes in a part of ``cells`` cells, a power of two: a smaller table has the low bits of a larger one."""
    return F.xxhash64(digest, F.lit(attempt * _PARTS + part)).bitwiseAND(cells - 1) + F.lit(part << 40)


def _part_cells(digests: Column) -> Column:
    """Cells in each part of a text's fingerprint: more than half as many as it has digests."""
    bits = F.greatest(F.length(F.bin(F.size(digests))) - 1, F.lit(LEAST_BITS))
    return F.call_function("shiftleft", F.lit(1).cast("long"), bits)


def _filled(digests: DataFrame, keys: list[str], attempt: int) -> DataFrame:
    """The tables of rows (``keys``, cells, digest, sign)."""
    slots = F.explode(F.array(*(_slot(F.col("digest"), part, F.col("cells"), attempt) for part in range(_PARTS))))
    placed = digests.select(*keys, "cells", "digest", "sign", slots.alias("slot"))
    sums = F.sum("sign").alias("n"), F.bit_xor("digest").alias("digests"), F.bit_xor(_check(F.col("digest"))).alias("checks")
    return placed.groupBy(*keys, "cells", "slot").agg(*sums)


def _peeled(tables: DataFrame, attempt: int) -> DataFrame:
    """Recovered digests of each pair of versions, and whether cells remain that can't be resolved.

    Each step takes the digests that are alone in a cell of one part out of the other parts. As a digest has one cell in
    each part, none is taken out twice.
    """
    left = F.col("found").isNotNull() | (F.col("n") != 0) | (F.col("digests") != 0) | (F.col("checks") != 0)
    cells = tables.withColumn("found", F.lit(None).cast("long")).where(left)
    row = lambda slot, found, n: F.struct(slot.alias("slot"), found.alias("found"), n.alias("n"), F.col("digests"), F.col("checks"))
    for step in range(STEPS):
        part = step % _PARTS
        alone = F.col("found").isNull() & (F.shiftright("slot", 40) == part) & (F.abs("n") == 1) & (_check(F.col("digests")) == F.col("checks"))
        others = [_slot(F.col("digests"), p, F.col("cells"), attempt) for p in range(_PARTS) if p != part]
        taken = F.array(row(F.lit(-1).cast("long"), F.col("digests"), F.col("n")), *(row(slot, F.lit(None).cast("long"), -F.col("n")) for slot in others))
        moved = cells.select("row", "version", "cells", F.inline(F.when(alone, taken).otherwise(F.array(row(F.col("slot"), F.col("found"), F.col("n"))))))
        sums = F.sum("n").alias("n"), F.bit_xor("digests").alias("digests"), F.bit_xor("checks").alias("checks")
        cells = moved.groupBy("row", "version", "cells", "slot", "found").agg(*sums).where(left)
    of = lambda sign: F.array_sort(F.collect_list(F.when(F.col("n") == sign, F.col("found"))))
    return cells.groupBy("row", "version").agg(F.bool_or(F.col("found").isNull()).alias("failed"), of(1).alias("removed"), of(-1).alias("added"))


def _fingerprints(sets: DataFrame) -> DataFrame:
    """For each row, the cells of every version's fingerprint that hold a digest, in order."""
    versions = sets.select("row", F.posexplode("sets").alias("version", "digests"))
    digests = versions.select("row", "version", _part_cells(F.col("digests")).alias("cells"), F.explode("digests").alias("digest"), F.lit(1).alias("sign"))
    cell = F.struct("slot", "n", "digests", "checks")
    return _filled(digests, ["row", "version"], 0).groupBy("row", "version").agg(F.first("cells").alias("cells"), F.array_sort(F.collect_list(cell)).alias("table"))


def _subtracted(prints: DataFrame, versions: int) -> DataFrame:
    """The first version's fingerprint minus that of each other; the larger of two is folded onto the smaller."""
    tables = prints.groupBy("row").agg(*(F.first(F.when(F.col("version") == k, F.struct("cells", "table")), True).alias(f"v{k}") for k in range(versions)))
    side = lambda k, sign: F.struct(F.lit(sign).alias("sign"), F.col(f"v{k}.table").alias("table"))
    pair = lambda k: F.struct(F.lit(k).alias("version"), F.least("v0.cells", f"v{k}.cells").alias("cells"), F.array(side(0, 1), side(k, -1)).alias("sides"))
    pairs = tables.select("row", F.inline(F.array(*map(pair, range(1, versions))))).select("row", "version", "cells", F.inline("sides"))
    cells = pairs.select("row", "version", "cells", "sign", F.inline("table"))
    slot = F.col("slot").bitwiseAND(F.col("cells") - 1 + F.lit(_PARTS << 40))
    sums = F.sum(F.col("n") * F.col("sign")).alias("n"), F.bit_xor("digests").alias("digests"), F.bit_xor("checks").alias("checks")
    return cells.withColumn("slot", slot).groupBy("row", "version", "cells", "slot").agg(*sums)


def _differences(sets: DataFrame, prints: DataFrame, versions: int, tasks: int) -> DataFrame:
    """``removed`` and ``added`` digests of every version that differs from the first.

    The fingerprints themselves are compared first. Pairs that they can't resolve get larger tables, with other places for each
    digest, until none is left.
    """
    peeled = stored(_peeled(_subtracted(prints.repartition(tasks, "row"), versions), 0), "peeled", last_use=True)
    done, attempt = [peeled.where("not failed")], 1
    while not (failed := peeled.where("failed").select("row", "version")).isEmpty():
        both = sets.join(failed, "row").select("row", "version", F.get("sets", F.lit(0)).alias("old"), F.get("sets", "version").alias("new"))
        cells = F.call_function("shiftleft", F.greatest(_part_cells(F.col("old")), _part_cells(F.col("new"))), F.lit(MORE_BITS + attempt - 1))
        side = lambda name, sign: F.struct(F.lit(sign).alias("sign"), F.col(name).alias("digests"))
        sides = both.repartition(tasks, "row").select("row", "version", cells.alias("cells"), F.inline(F.array(side("old", 1), side("new", -1))))
        digests = sides.select("row", "version", "cells", "sign", F.explode("digests").alias("digest"))
        peeled = stored(_peeled(_filled(digests, ["row", "version"], attempt), attempt), "peeled", last_use=True)
        done.append(peeled.where("not failed"))
        attempt += 1
    return reduce(DataFrame.union, done)


def _shown(table: Column) -> Column:
    """A fingerprint as a string."""
    cell = lambda c: F.concat_ws(".", F.hex(F.shiftright(c["slot"], 40)), F.hex(c["slot"].bitwiseAND(F.lit((1 << 40) - 1))), F.hex(c["n"]), F.hex(c["digests"]), F.hex(c["checks"]))
    return F.array_join(F.transform(table, cell), "-")


def compare_versions(texts: DataFrame, base: str, others: list[str]) -> DataFrame:
    """Fingerprints of text columns, and how those of ``others`` differ from that of ``base``.

    A column may also hold ``paragraph_digests`` taken before. These columns are replaced, all others stay. For each column c of ``others`` come ``c_fingerprint``, ``c_removed``
    and ``c_added`` (digests of paragraphs that only ``base`` or only c holds, by value) and ``c_likeness``, the share of
    common paragraphs among all of both, which is 1 for two texts without any; ``base`` gets its fingerprint. Repeated
    paragraphs count once, and null texts are empty. Existing columns of these names are replaced. Equal texts have equal
    fingerprints, and a text without paragraphs has an empty one.
    """
    names = [base, *others]
    new = {f"{n}_fingerprint" for n in names} | {f"{n}_{what}" for n in others for what in ("removed", "added", "likeness")}
    kept = [c for c in texts.columns if c not in new and c not in names]
    digests = lambda n: F.col(f"`{n}`") if isinstance(texts.schema[n].dataType, ArrayType) else paragraph_digests(F.col(f"`{n}`"))
    whole = texts.select(
        F.monotonically_increasing_id().alias("row"),
        F.array(*map(digests, names)).alias("sets"),
        F.struct(F.lit(0).alias("-"), *(F.col(f"`{c}`") for c in kept)).alias("kept"),
    )
    whole = stored(whole, "paragraphs", last_use=True)
    sets = whole.select("row", "sets")
    total = sets.agg(F.sum(F.size(F.flatten("sets")))).first()[0] or 0
    tasks = 1 + total // TASK_DIGESTS
    prints = stored(_fingerprints(sets.repartition(tasks, "row")), "fingerprints", last_use=True)
    apart = _differences(sets, prints, len(names), tasks)

    of = lambda k, column: F.first(F.when(F.col("version") == k, F.col(column)), True)
    shown = prints.withColumn("shown", _shown(F.col("table"))).groupBy("row").agg(*(of(k, "shown").alias(f"f{k}") for k in range(len(names))))
    sides = apart.groupBy("row").agg(*(of(k, side).alias(f"{side}{k}") for k in range(1, len(names)) for side in ("removed", "added")))
    found = whole.join(shown, "row", "left").join(sides, "row", "left")
    none = F.array().cast("array<long>")
    out = [F.col("kept")[c].alias(c) for c in kept] + [F.coalesce("f0", F.lit("")).alias(f"{base}_fingerprint")]
    for k, name in enumerate(others, 1):
        removed, added = F.coalesce(f"removed{k}", none), F.coalesce(f"added{k}", none)
        both, differing = F.size(F.get("sets", F.lit(0))) + F.size(F.get("sets", F.lit(k))), F.size(removed) + F.size(added)
        like = F.when(both == 0, F.lit(1.0)).otherwise((both - differing) / (both + differing))
        out += [F.coalesce(f"f{k}", F.lit("")).alias(f"{name}_fingerprint"), removed.alias(f"{name}_removed"), added.alias(f"{name}_added"), like.alias(f"{name}_likeness")]
    return found.select(*out)
