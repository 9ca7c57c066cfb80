"""The factorisation machine: its identity, held-out accuracy and odd rows."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa

from epiwatch.llm import quality
from epiwatch.llm.words import WHITE_SPACE, WordReader


def test_logits_equal_the_sum_over_all_pairs():
    random = np.random.default_rng(1)
    fm = quality.FactorisationMachine(0.5, random.normal(size=quality.FEATURES), random.normal(size=(quality.FEATURES, 3)))
    bounds, index, value = quality.features(pa.array(["a b c a", None, "THE end!"]), WordReader(WHITE_SPACE))
    for k, got in enumerate(fm.logits(bounds, index, value)):
        i, x = index[bounds[k] : bounds[k + 1]], value[bounds[k] : bounds[k + 1]]
        pairs = sum(fm.factors[i[a]] @ fm.factors[i[b]] * x[a] * x[b] for a, b in itertools.combinations(range(len(i)), 2))
        assert np.isclose(got, 0.5 + fm.linear[i] @ x + pairs)


def test_held_out_accuracy(spark, sf001):
    rows = quality.quality_report(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.9
    assert all(r.predicted == (r.score >= 0.3) for r in rows)


def test_the_sample_is_bounded_and_the_same_in_any_order(spark, monkeypatch):
    sizes = []
    fit = quality.fit
    monkeypatch.setattr(quality, "fit", lambda bounds, index, value, labels: sizes.append(len(labels)) or fit(bounds, index, value, labels))
    docs = spark.createDataFrame([(i % 300, f"text {i % 7} of {i}") for i in range(900)], "doc_id long, text string")
    labels = spark.createDataFrame([(i % 300, i % 2) for i in range(600)], "doc_id long, quality int")
    models = [quality.fit_quality(docs.repartition(n), labels.repartition(n), 100) for n in (1, 5)]
    assert sizes == [100, 100]
    assert np.array_equal(models[0].linear, models[1].linear) and np.array_equal(models[0].factors, models[1].factors)


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (2, "", 0), (None, "x " * 30000, 1)], "doc_id long, text string, quality int")
    none = spark.createDataFrame([], "doc_id long, quality int")
    out = quality.score_quality(docs, quality.fit_quality(docs, none)).collect()
    assert len(out) == 4 and all(0 <= r.score <= 1 for r in out)
    assert quality.score_quality(docs.limit(0), quality.fit_quality(docs, none)).count() == 0
