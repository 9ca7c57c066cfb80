"""Fingerprints against plain sets of pieces. All texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from epiwatch.llm.sketches import CELLS, Tables, _sealed, compare_versions, differences, pieces
from epiwatch.llm.words import WHITE_SPACE, WordReader


def _digests(text: str | None) -> set[int]:
    return set(pieces(pa.array([text]), WordReader(WHITE_SPACE, lower=False))[0].view(np.int64).tolist())


def _texts(pick: random.Random, n: int) -> list[tuple]:
    words = [f"wörd{i}" for i in range(400)]
    rows = [("", None), (None, ""), ("a", "a"), ("a", "b"), (" \n", " "), ("x\nx\nx", "x\nx"), ("one two", "one two ")]
    for _ in range(n):
        old = [pick.choice(words) for _ in range(pick.choice([5, 60, 900]))]
        new = list(old)
        for _ in range(pick.choice([0, 1, 3, 40])):
            at = pick.randrange(len(new) + 1)
            new[at : at + pick.randrange(4)] = [pick.choice(words) for _ in range(pick.randrange(4))]
        rows.append((" ".join(old), pick.choice([" ".join(new), " ".join(pick.sample(words, 30))])))
    return rows


def test_differences_and_likeness_equal_plain_sets(spark):
    rows = [(i, old, new, "x") for i, (old, new) in enumerate(_texts(random.Random(3), 150))]
    docs = spark.createDataFrame([*rows, (None, "a", "a", "y"), rows[5]], "doc_id long, text string, new string, c0 string")
    out = compare_versions(docs, "text", ["new"], pieces_too=True).collect()
    assert len(out) == len(rows) + 2
    for r in out:
        old, new = rows[2][1:3] if r.doc_id is None else rows[r.doc_id][1:3]
        a, b = _digests(old), _digests(new)
        assert (set(r.new_removed), set(r.new_added)) == (a - b, b - a)
        assert len(r.new_removed) == len(a - b) and len(r.new_added) == len(b - a)
        assert r.new_likeness == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
        assert (r.text_fingerprint == r.new_fingerprint) == ((old or "") == (new or ""))


def test_an_edit_changes_only_the_pieces_it_touches():
    pick = random.Random(4)
    words = [str(pick.randrange(10**6)) for _ in range(2000)]
    old = _digests(" ".join(words))
    words[1000:1001] = ["a", "changed", "place"]
    new = _digests(" ".join(words))
    assert len(old) > 300 and len(old ^ new) < 10


def test_a_small_table_fails_and_a_larger_one_recovers():
    n = 500
    old = _sealed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    whole, none = (old, np.array([0, n])), (old[:0], np.array([0, 0]))
    small = Tables(1, CELLS)
    small.add(np.zeros(n, np.int64), old)
    assert not small.peel()[3].any()
    row, digest, sign = differences(whole, none)
    assert Counter(digest.tolist()) == Counter(old.tolist()) and set(sign) == {1} and set(row) == {0}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, new string")
    assert compare_versions(docs, "text", ["new"]).count() == 0
