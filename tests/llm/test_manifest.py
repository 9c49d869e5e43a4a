"""Dataset manifests against a plain tree built in Python. All rows are made up."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from gridcast.llm.manifest import build_manifest, proof_text, root_of, row_digest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a tree, and the siblings left and right of each leaf's ancestors."""
    proofs, members = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        parents, below = [], []
        for start in range(0, len(nodes), 8):
            run = nodes[start : start + 8]
            for k, leaves in enumerate(members[start : start + 8]):
                for leaf in leaves:
                    proofs[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
            parents.append(digest(*run))
            below.append(sum(members[start : start + 8], []))
        nodes, members = parents, below
    return nodes[0], proofs


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    """(id, subroot, root, proof) of rows (group, id, leaf)."""
    trees: dict = {}
    for group, key, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1] is not None, r[1] or 0, r[2])):
        trees.setdefault(group, []).append((key, leaf))
    grown = [(leaves, *climb([leaf for _, leaf in leaves])) for leaves in trees.values()]
    root, above = climb([top for _, top, _ in grown])
    return [(key, top, root, proof + last) for (leaves, top, proofs), last in zip(grown, above) for (key, _), proof in zip(leaves, proofs)]


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 9, "a": 64, "é": 65, "b": 8}, {"a": 4200, "b": 3}, {f"g{k}": 2 for k in range(11)}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    """Trees of one leaf, of full and short runs, and of more leaves than one window holds."""
    rows = [(g, k * 7 % n, digest(f"{g}{k}")) for g, n in sizes.items() for k in range(n)]
    data = spark.createDataFrame(rows, "lang string, doc_id long, leaf string").repartition(3)
    found = build_manifest(data, "leaf", "lang", "doc_id").withColumn("again", root_of(F.col("leaf"), F.col("proof")))
    got = sorted((r.doc_id, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found.collect())
    assert got == sorted(plain_manifest(rows))
    assert found.where("again != root").count() == 0


def test_repeated_null_and_clashing_rows_and_empty_tables(spark):
    rows = [(None, None, "x"), ("a", 1, "x"), ("a", 1, "x"), ("a", 1, "y"), ("a", None, None)]
    data = spark.createDataFrame(rows, "lang string, doc_id long, text string").withColumn("leaf", row_digest(F.col("doc_id"), F.col("text")))
    crowded = data.select("*", *[F.lit("other").alias(c) for c in ("root", "proof", "tree", "node", "start", "total", "size", "position", "_tie")])
    found = build_manifest(crowded, "leaf", "lang", "doc_id").collect()
    want = plain_manifest([(r.lang, r.doc_id, r.leaf) for r in data.collect()])
    assert sorted(str((r.doc_id, r.subroot, r.root)) for r in found) == sorted(str(w[:3]) for w in want)
    assert {r.tree for r in found} == {"other"}
    assert build_manifest(data.limit(0), "leaf", "lang", "doc_id").count() == 0


def test_row_digest_tells_null_empty_and_shifted_values_apart(spark):
    rows = [(None, ""), ("", None), ("a", "bc"), ("ab", "c"), ("é", "-")]
    data = spark.createDataFrame(rows, "a string, b string").select("*", row_digest(F.col("a"), F.col("b")).alias("digest"))
    want = [digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in r]) for r in rows]
    assert [r.digest for r in data.collect()] == want and len(set(want)) == len(rows)


def test_a_changed_row_leads_to_another_root(spark):
    data = spark.range(100).select("id", F.lit("g").alias("g"), row_digest(F.col("id")).alias("leaf"))
    found = build_manifest(data, "leaf", "g", "id")
    forged = found.select((root_of(row_digest(F.col("id") + 1), F.col("proof")) == F.col("root")).alias("same"), F.length(proof_text(F.col("proof"))).alias("n"))
    assert forged.where("same").count() == 0
    assert forged.agg(F.max("n")).first()[0] == 64 * (7 + 7 + 1)
