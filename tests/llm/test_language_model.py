"""The class-based language model against plain counting, and as a distribution."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from epiwatch.llm import language_model as lm


def _tokens(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), "\n"]


def test_report_equals_plain_counting(spark, sf001):
    texts = {r.doc_id: _tokens(r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(t for i, x in texts.items() if not held[i] for t in x)
    total = sum(counts.values())
    rows = lm.language_model_report(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        x = texts[r.doc_id]
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in x)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(x), sum(t in counts for t in x), total)
        assert r.base_score == pytest.approx(base)
    base, score = (sum(getattr(r, c) for r in rows if r.held_out) for c in ("base_score", "score"))
    assert score > base  # the classes predict unseen texts better than single words


def test_next_token_probabilities_sum_to_one(spark):
    training = spark.createDataFrame([("a b a c.",), ("b a, b",), (None,)], "text string")
    counts = lm.token_counts(training).checkpoint()
    model = lm.fit_classes(counts, training, classes=2, clustered=2, frequent=3)
    words = ["a", "b", "c.", "a,", "new", "unseen", "un.", "é", "", "longer-word", "much-longer-word", "n" * 9, "longer.", "much-longer.", "n" * 15 + ".", "longeré", "much-longé", "n" * 15 + "é"]
    docs = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "doc_id long, text string")
    score = {words[r.doc_id]: r.score for r in lm.score_texts(docs, counts, model).collect()}
    # A text of one word is that word and the end, whose probability is taken out again.
    total = 10 ** score[""]
    end = len(model.totals) - 1
    reader = lm.WordReader(lm.WHITE_SPACE)
    for w in words:
        if w:
            value, form, _ = lm._tokens(reader.read(lm.pa.array([w])))
            at = lm._find(model.words, value[:1])[0]
            state = model.state[at] if at >= 0 and model.state[at] >= 0 else len(model.totals) - 1 - lm.OPEN_CLASSES + form[0]
            total += 10 ** (score[w] - model.transitions[state, end])
    assert total == pytest.approx(1)


def test_exchange_separates_two_languages():
    random = np.random.default_rng(1)
    left = random.integers(0, 20, 4000)
    right = random.integers(0, 10, 4000) + 10 * (left >= 10)
    member = lm.exchange_clusters(left, right, np.ones(4000), np.full(20, -1), 2)
    assert len(set(member[:10])) == len(set(member[10:])) == 1 and member[0] != member[10]


def test_every_word_but_the_rarest_gets_a_class(spark):
    random = np.random.default_rng(3)
    texts = [(" ".join(f"{'xy'[i % 2]}{k}" for k in random.integers(0, 30, 40)),) for i in range(200)] + [("seldom",)]
    training = spark.createDataFrame(texts, "text string")
    counts = lm.token_counts(training).checkpoint()
    model = lm.fit_classes(counts, training, classes=4, clustered=8)
    reader = lm.WordReader(lm.WHITE_SPACE)
    state = {w: model.state[lm._find(model.words, lm._tokens(reader.read(lm.pa.array([w])))[0][:1])[0]] for w in ["seldom", *(f"{c}{k}" for c in "xy" for k in range(30))]}
    assert state.pop("seldom") == -1
    assert all(0 <= s < 4 for s in state.values())
    assert not {s for w, s in state.items() if w[0] == "x"} & {s for w, s in state.items() if w[0] == "y"}


@pytest.mark.parametrize("classes", [3, 200])
def test_neighbours_of_a_word_travel_in_one_row(spark, classes):
    random = np.random.default_rng(5)
    words, end, total = 40, 7, classes + 1
    member = np.append(random.integers(0, classes, words), classes)
    member[end] = classes
    free = np.arange(words + 1) < words
    free[end] = False
    texts = [[*random.integers(8, words + 1, 300).tolist(), *[0, 1] * 400, *[2] * 700, end] for _ in range(5)]
    expected = Counter()
    for text in texts:
        for left, right in zip([end, *text], text, strict=False):
            if free[left]:
                expected[left, 2 * total if left == right else int(member[right])] += 1
            if free[right] and left != right:
                expected[right, total + int(member[left])] += 1
    numbered = spark.createDataFrame([(np.array(t, np.int32).tobytes(),) for t in texts], "states binary").coalesce(1)
    rows = lm.word_neighbours(numbered, member, free, total, end).collect()
    found = Counter()
    for r in rows:
        for code, n in np.frombuffer(r.near, lm.small_numbers(total)).reshape(-1, 2).tolist():
            found[r.word, code] += n
    assert found == expected and max(found.values()) > 255
    assert len(rows) == len({word for word, _ in expected}) < len(expected) / 3


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (2, "", 5), (None, "x " * 30000, 5)], "doc_id long, text string, n_tokens int")
    for training in (docs, docs.limit(0)):
        counts = lm.token_counts(training).checkpoint()
        rows = lm.score_texts(docs, counts, lm.fit_classes(counts, training)).collect()
        assert sorted(r.n_tokens for r in rows) == [1, 1, 1, 30001] and all(r.score < 1e-9 for r in rows)
