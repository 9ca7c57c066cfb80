"""The Merkle manifest against a plain recursive version. All rows are made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from epiwatch.llm import merkle

COLUMNS = ["doc_id", "text", "n"]


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row: tuple) -> str:
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(digests: list[str]) -> tuple[str, list[list[tuple[str | None, bool]]]]:
    """The root, and for each leaf its siblings with their side."""
    ways, at, level = [[] for _ in digests], list(range(len(digests))), digests
    while len(level) > 1:
        for way, i in zip(ways, at, strict=True):
            way.append((level[i ^ 1] if i ^ 1 < len(level) else None, i % 2 == 1))
        at = [i // 2 for i in at]
        level = [_hash(*level[i : i + 2]) for i in range(0, len(level), 2)]
    return level[0], ways


def _expected(rows: list[tuple], received: dict) -> list[tuple]:
    groups = {}
    for lang, *row in rows:
        groups.setdefault(lang, []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for g in order:
        leaves = sorted(((r[0] is not None, r[0] or 0), _leaf(r), r[0]) for r in groups[g])
        trees[g] = leaves, *_tree([digest for _, digest, _ in leaves])
    root, tops = _tree([trees[g][1] for g in order])
    out = []
    for g, top in zip(order, tops, strict=True):
        leaves, subroot, ways = trees[g]
        for (_, digest, doc_id), way in zip(leaves, ways, strict=True):
            folded = received.get(doc_id, digest)
            for sibling, left in way + top:
                folded = _hash(sibling or "", folded) if left else _hash(folded, sibling or "")
            out.append((doc_id, digest, subroot, root, _hash(*(s or "" for s, _ in way + top)), folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("depth", [1, 2, 12])
def test_proofs_equal_a_plain_tree(spark, scratch, monkeypatch, depth):
    monkeypatch.setattr(merkle, "DEPTH", depth)
    monkeypatch.setattr(merkle, "RUN", 1 << depth)
    monkeypatch.setattr(merkle, "SHARE", 4)
    monkeypatch.setattr(merkle, "CLIMB_SQL", merkle.CLIMB_SQL.replace(f"div {1 << 16}", "div 4"))
    sizes = {"en": 23, "de": 16, None: 5, "": 1, "é": 2, "zz": 9}
    rows = [(lang, 1000 * k + i, f"tëxt {i % 3}", i) for k, (lang, size) in enumerate(sizes.items()) for i in range(size)]
    rows += [("en", 3, None, None), ("en", 3, None, None), ("en", 4, "", 1), ("de", None, "x" * 30000, 2)]
    changed = {r[1]: _leaf((r[1], r[2], r[3] + 1)) for r in rows[:56:7]}
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, doc_id long, text string, n long, digest string")
    hit = F.when(F.col("doc_id").isin(list(changed)), 1).otherwise(0)
    received = merkle.row_digest(COLUMNS, {"n": F.col("n") + hit})
    merkle.build_manifest(docs, scratch, COLUMNS, "lang", "doc_id", received)
    out = merkle.prove(spark, scratch).withColumn("proof", merkle.proof_digest(F.col("proof")))
    got = sorted((tuple(r[c] for c in ("id", "leaf", "subroot", "root", "proof", "folded", "verified")) for r in out.collect()), key=str)
    want = _expected(rows, changed)
    assert got == want
    assert sum(not r[-1] for r in got) == len(changed)


def test_one_row_and_no_rows(spark, scratch):
    one = spark.createDataFrame([(None, None, "a", None)], "lang string, doc_id long, text string, n long")
    merkle.build_manifest(one, f"{scratch}/one", COLUMNS, "lang", "doc_id")
    row = merkle.prove(spark, f"{scratch}/one").first()
    assert row.leaf == row.subroot == row.root == row.folded == _leaf((None, "a", None)) and row.verified and row.proof == []
    merkle.build_manifest(one.limit(0), f"{scratch}/none", COLUMNS, "lang", "doc_id")
    assert merkle.prove(spark, f"{scratch}/none").count() == 0
