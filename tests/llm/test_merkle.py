"""Merkle manifests against a plain tree built in memory."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from rewardlens.llm.merkle import build_manifest, fold, row_digest, siblings


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes: list[str], fanout: int) -> tuple[str, list[str]]:
    """The top digest of a list, and the siblings of each of its nodes joined in order."""
    proofs, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[k:k + fanout] for k in range(0, len(nodes), fanout)]
        for leaf, place in enumerate(at):
            run, slot = runs[place // fanout], place % fanout
            proofs[leaf] += "".join(run[:slot] + run[slot + 1:])
            at[leaf] = place // fanout
        nodes = ["".join(run) for run in runs]
        nodes = [sha(run) for run in nodes]
    return nodes[0], proofs


def leaf_of(row) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row.doc_id, row.source, row.text)))


def expected(rows, fanout):
    parts = {}
    for row in rows:
        parts.setdefault(row.source, []).append(row)
    order = sorted(parts, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaf for _, leaf in sorted(((r.doc_id is not None, r.doc_id or 0), leaf_of(r)) for r in parts[s])], fanout)
             for s in order}
    root, upper = climb([trees[s][0] for s in order], fanout)
    found = []
    for s, above in zip(order, upper):
        leaves = sorted(((r.doc_id is not None, r.doc_id or 0), leaf_of(r), r.doc_id) for r in parts[s])
        found += [(key, leaf, trees[s][0], root, proof + above) for (_, leaf, key), proof in zip(leaves, trees[s][1])]
    return found


@pytest.mark.parametrize("fanout", [2, 3, 16])
@pytest.mark.parametrize("table", ["documents", "awkward"])
def test_manifest(request, table, fanout):
    rows = request.getfixturevalue(table)
    digest = row_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    manifest = build_manifest(rows, digest, "source", "doc_id", {"shard": F.col("size")}, fanout).select(
        "doc_id", "leaf", "subroot", "root", siblings(F.col("path")).alias("proof"), fold(F.col("leaf"), F.col("path")).alias("folded"),
        fold(F.sha2(F.lit("other"), 256), F.col("path")).alias("changed"), "shard").collect()
    assert all(r.folded == r.root != r.changed and r.shard == 1 for r in manifest)
    assert sorted((tuple(r)[:5] for r in manifest), key=str) == sorted(expected(rows.collect(), fanout), key=str)


def test_small_manifests(spark, no_documents):
    digest = row_digest(F.col("text"))
    assert build_manifest(no_documents, digest, "source", "doc_id").collect() == []
    one = spark.createDataFrame([(5, None, None)], "doc_id long, text string, source string")
    row = build_manifest(one, digest, "source", "doc_id").first()
    assert row.leaf == row.subroot == row.root == sha("-") and row.path == []


def test_large_part_over_several_ranges(spark):
    rows = spark.range(700).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"),
                                   F.when(F.col("id") % 5 > 0, "hot").otherwise(F.col("id").cast("string")).alias("source"))
    manifest = build_manifest(rows, row_digest(F.col("doc_id"), F.col("source"), F.col("text")), "source", "doc_id").select(
        "doc_id", "leaf", "subroot", "root", siblings(F.col("path")))
    assert sorted(map(tuple, manifest.collect())) == sorted(expected(rows.collect(), 16))
