"""Near-duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from epiwatch.llm import minhash


def _expected(rows: list[tuple], size: int) -> dict[int, tuple]:
    sets = {}
    for i, text in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


@pytest.mark.parametrize("block", [6, 512])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK_SETS", block)
    monkeypatch.setattr(minhash, "ANCHORS", 2)
    pick = random.Random(block)
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "ONE"), (5, "two"), (6, "a b"), (7, "b a")]
    for family in range(12):
        words = [str(pick.randrange(10**6)) for _ in range(60)]
        for _ in range(pick.choice([1, 3, 40])):
            copy = [w if pick.random() > pick.choice([0, 0.02, 0.05, 0.08]) else "x" + w for w in words]
            rows.append((100 + len(rows), " ".join(copy)))
    pick.shuffle(rows)
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, node int").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in minhash.near_duplicates(docs, size=2).collect()}
    assert got == _expected(rows, 2)


def test_odd_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (5, "a b c"), (4, "a b c"), (5, "a b c"), (7, "x " * 50000)], "doc_id long, text string")
    rows = sorted((str(r.doc_id), r.component_id, r.kept) for r in minhash.near_duplicates(docs).collect())
    assert rows == [("4", 4, True), ("5", 4, False), ("5", 4, False), ("7", 7, True), ("None", None, True)]
    assert minhash.near_duplicates(docs.limit(0)).count() == 0
