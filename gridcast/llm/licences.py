"""Find licence notices in texts by the word pairs they share with templates, in Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.expressions import let

#: Licence notices by SPDX id, as they are commonly worded.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
]
#: Dice coefficient from which a passage counts as a notice.
LEAST_DICE = 0.8


def _words(text: Column) -> Column:
    """Lower-cased letters and digits; everything else parts words."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    """Distinct hashes of neighbouring words."""
    firsts = lambda ws: F.slice(ws, 1, F.greatest(F.size(ws) - 1, F.lit(0)))
    return let(words, lambda ws: F.array_distinct(F.transform(firsts(ws), lambda w, i: F.xxhash64(w, F.get(ws, i + 1)))))


def scan_licences(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least_dice: float = LEAST_DICE) -> DataFrame:
    """Licence notices in ``docs`` (doc_id, text): each line, and each text as a whole, against each template.

    Case, punctuation and spacing don't count. Two sets of word pairs of sizes m and n have a Dice coefficient
    of 2 * min(m, n) / (m + n) at most, so only templates of a fitting size are compared, and lines that fit
    none are dropped before their words are looked at closely. A passage counts for the licence it resembles most. Returns ``doc_id``, ``licence``, ``dice`` (the best
    of all passages and wordings) and ``passages`` (those that hold the notice) for every licence found in a
    document. Null and empty texts, and lines of fewer than two words, hold none. Rows of the same ``doc_id``
    count as one document. Equal similarities of different licences are all reported.
    """
    ratio = (2 - least_dice) / least_dice
    given = docs.sparkSession.range(1).select(F.explode(F.array(*(F.struct(F.lit(k).alias("licence"), F.lit(t).alias("wording")) for k, t in templates))).alias("t"))
    known = [r.asDict() for r in given.select("t.licence", _pairs(_words(F.col("t.wording"))).alias("pairs")).collect()]
    known = [k for k in known if k["pairs"]]
    if not known:
        return docs.select("doc_id", F.lit("").alias("licence"), F.lit(0.0).alias("dice"), F.lit(0).cast("long").alias("passages")).limit(0)
    literal = F.array(*(F.struct(F.lit(k["licence"]).alias("licence"), F.array(*map(F.lit, k["pairs"])).alias("pairs")) for k in known))
    sizes = [len(k["pairs"]) for k in known]

    # A line of n characters has no more than n / 2 words, and repeated pairs only make its set smaller.
    lines = F.filter(F.split("text", "\n"), lambda x: F.char_length(x) > 2 * min(sizes) / ratio)
    passages = F.when(F.size(lines) > 1, F.concat(lines, F.array("text"))).otherwise(F.array("text"))
    read = docs.select("doc_id", F.explode(passages).alias("passage")).select("doc_id", _pairs(_words(F.col("passage"))).alias("pairs"))
    fitting = read.where(F.size("pairs").between(min(sizes) / ratio, max(sizes) * ratio))
    n = F.size("pairs")

    def dice(t: Column) -> Column:
        fits = (F.size(t["pairs"]) <= n * ratio) & (n <= F.size(t["pairs"]) * ratio)
        shared = F.when(fits, F.size(F.array_intersect("pairs", t["pairs"]))).otherwise(0)
        return F.struct(t["licence"].alias("licence"), (2 * shared / (n + F.size(t["pairs"]))).alias("dice"))

    best = let(F.transform(literal, dice), lambda all_: F.filter(all_, lambda s: (s["dice"] >= least_dice) & (s["dice"] == F.array_max(F.transform(all_, lambda o: o["dice"])))))
    scored = fitting.select("doc_id", F.explode(F.array_distinct(best)).alias("s"))
    return scored.groupBy("doc_id", "s.licence").agg(F.max("s.dice").alias("dice"), F.count("*").alias("passages"))
