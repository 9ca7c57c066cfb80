"""Exact search against brute force, with ties and unusable vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from epiwatch.llm import search


def _expected(rows: list[tuple], k: int) -> set[tuple]:
    usable = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for q, a in usable:
        if q % 20 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b, strict=False)), i) for i, b in usable if i != q)
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("batch", [7, 1000])
def test_equals_brute_force(spark, monkeypatch, batch):
    monkeypatch.setattr(search, "QUERY_BATCH", batch)
    monkeypatch.setattr(search, "BLOCK", 64)
    random = np.random.default_rng(1)
    rows = [(i, random.normal(0, 0.3, 6).round(1 + i % 2).tolist()) for i in range(500)]
    rows += [(1000 + i, [0.5] * 6) for i in range(60)]  # one vector many times
    rows += [(2000, None), (2020, [math.nan] * 6), (2040, [None, *[1.0] * 5]), (2060, [math.inf] * 6), (2080, [-1.0] * 6)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, score int").repartition(4)
    rows = [(i, v and [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    got = search.exact_search(vectors, F.col("vec_id") % 20 == 0, 20).collect()
    assert {tuple(r) for r in got} == _expected(rows, 20) and len(got) == len(_expected(rows, 20))


def test_few_vectors_and_empty_table(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (None, [3.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in search.exact_search(vectors, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 64 * 128)]
    assert search.exact_search(vectors.limit(0), F.col("vec_id") == 0).count() == 0


def test_very_large_components(spark):
    vectors = spark.createDataFrame([(0, [4e7, 1.0]), (1, [1.0, 0.0]), (2, [0.0, 5.0])], "vec_id long, embedding array<double>")
    found = [tuple(r) for r in search.exact_search(vectors, F.col("vec_id") == 0).orderBy("rank").collect()]
    assert found == [(0, 1, 1, 64 * 64 * 40_000_000), (0, 2, 2, 64 * 320)]
