"""Licence scans against a brute-force count of phrases."""

from __future__ import annotations

import random
import re

from epiwatch.llm.licenses import MENTION_SCORE, NAMES, scan_licenses
from epiwatch.llm.notices import MIT, NOTICES


def _expected(text: str | None) -> tuple:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    starts = [(i, label) for p, label in NAMES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    at = [i for i, _ in starts]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in starts}))


def test_names_equal_brute_force(spark):
    pick = random.Random(3)
    parts = ["MIT", "License", "license.", "Apache-", "general", "Public", "GNU", "É", " ", "\n", "licenseé", "x1", "("]
    texts = [None, "", "MIT", "mit license", "license mit", "General Public License MIT License", "mit\x00license apache\x7flicense"]
    texts += [" ".join(pick.choice(parts) for _ in range(pick.randrange(60))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double").repartition(3)
    got = {r.doc_id: tuple(r)[1:6] for r in scan_licenses(docs).collect()}
    assert got == {i: _expected(t) for i, t in enumerate(texts)}


def test_notices_add_labels(spark):
    rows = [(i, f"words before {wording} and after") for i, (_, _, wording) in enumerate(NOTICES)]
    rows += [(100, "Licensed under CC BY-NC 4.0."), (101, "permission to use software, free of charge"), (102, "MIT"), (102, "MIT")]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, (label, _, _) in enumerate(NOTICES):
        assert label in got[i].labels.split(",") and got[i].score == 1
    assert got[100].labels == "cc-by-nc" and got[100].score == MENTION_SCORE
    assert got[101].labels == got[102].labels == ""


def test_altered_notices_score_less(spark):
    """The changes to the notice are made up for the test."""
    words = MIT.split()
    texts = {
        "whole": words,
        "one word changed": [*words[:60], "rent", *words[61:]],
        "one word added": [*words[:60], "rent", *words[60:]],
        "five words left out": words[:60] + words[65:],
        "first sentence": words[:61],
        "no key phrase": words[10:],
        "other words after the key phrase": [*words[:7], *["word"] * 150],
        "key phrase repeated before the whole": words[:7] * 3 + words,
    }
    rows = [(i, "Notice. " + " ".join(text)) for i, text in enumerate(texts.values())]
    got = {name: scores for name, scores in zip(texts, sorted(tuple(r) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "labels", "score").collect()), strict=True)}
    score = {name: row[2] for name, row in got.items()}
    n = len(re.findall("[a-z0-9]+", MIT.lower()))
    assert score["whole"] == score["key phrase repeated before the whole"] == 1
    assert score["one word changed"] == (n - 1) / n
    for name in ("one word added", "five words left out"):
        assert 1 - 20 / n < score[name] < 1
    assert 0.3 < score["first sentence"] < 0.5 and got["first sentence"][1] == "mit"
    assert score["no key phrase"] == score["other words after the key phrase"] == 0 and got["no key phrase"][1] == ""


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
