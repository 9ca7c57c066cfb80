"""Periodic runs against trying every period. All texts are made up for the test."""

from __future__ import annotations

import random
import re

from epiwatch.llm.periodic import find_runs, periodic_runs


def _every_run(words: list) -> list[tuple[int, int, int]]:
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        at = 0
        while at + period < n:
            end = at
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end - at >= period:
                found.setdefault((at, end + period), period)  # the smallest period comes first
            at = max(end, at + 1) if end > at else at + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_equal_trying_every_period():
    pick = random.Random(1)
    for _ in range(1500):
        letters = pick.choice([1, 2, 2, 3])
        words = [pick.randrange(letters) for _ in range(pick.randrange(45))]
        assert find_runs(words) == _every_run(words), words


def test_texts_equal_brute_force(spark):
    pick = random.Random(2)
    words = lambda n, kinds: [pick.choice(kinds) for _ in range(n)]
    texts = [None, "", " \n\t ", "one", "a " * 11, "a " * 12, "é\r\n" * 30, "\x0b".join(["x", "y"] * 9), "a a " * 15, "A a " * 6]
    texts += [" ".join(words(pick.randrange(60), ["a", "b"])) for _ in range(80)]
    for _ in range(80):
        passage = words(pick.randrange(1, 15), list("abcdefghij"))
        around = words(8, ["s", "t", "u", "ü"])
        texts.append(pick.choice([" ", "\n", "  "]).join(around + passage * pick.randrange(1, 5) + passage[:3] + around))
    rows = [(i, t, i) for i, t in enumerate([*texts, texts[-1]])]
    docs = spark.createDataFrame([*rows, (None, texts[-1], 0), (5, texts[5], 5)], "doc_id long, text string, runs long").coalesce(2)
    out = periodic_runs(docs).collect()
    assert len(out) == len(rows) + 2
    for r in out:
        plain = re.findall(r"[^\x20\x09-\x0D]+", (texts[-1] if r.doc_id in (None, len(texts)) else texts[r.doc_id]) or "")
        runs = [run for run in _every_run(plain) if run[1] >= 12]
        assert (r.n_words, [tuple(run) for run in r.runs], r.collapsed) == (len(plain), runs, _collapsed(plain, runs))


def test_a_very_long_text_and_an_empty_table(spark):
    pick = random.Random(3)
    start = [str(pick.randrange(900)) for _ in range(150_000)]
    docs = spark.createDataFrame([(1, " ".join([*start, *["again"] * 100_000]))], "doc_id long, text string")
    row = periodic_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(150_000, 100_000, 1)] and row.collapsed.count(" ") == 150_000
    assert periodic_runs(docs.limit(0)).count() == 0
