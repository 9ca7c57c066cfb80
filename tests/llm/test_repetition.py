"""Repetition rules against a brute-force version on small texts."""

from __future__ import annotations

import random
import re

from epiwatch.llm.repetition import repetition_rules, repetition_statistics


def _expected(text: str | None, least: int) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]

    def inside(size: int) -> int:
        windows = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        seen = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(size)}
        return len(seen)

    longest = next((k for k in range(len(words), 0, -1) if inside(k)), 0)
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)), inside(3), inside(least), longest,
    )


def test_counts_equal_brute_force(spark):
    pick = random.Random(5)
    texts = [None, "", " \n\n ", "one", "a\na\n\na ", "é é é é", "\n", "a b c\r\na b c\r\n", "x" * 5000, "# $ % | é#"]
    texts += ["".join(pick.choice(["a", "b", "cé", "\n", " ", " ", "\t"]) + pick.choice(["", " "]) for _ in range(pick.randrange(90))) for _ in range(60)]
    texts += [" ".join(["the same long line of words"] * 9)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    got = {r["doc_id"]: tuple(r)[1:] for r in repetition_statistics(docs, min_repeat=5).collect()}
    assert got == {i: _expected(t, 5) for i, t, _ in rows}


def test_rules_keep_varied_text_and_reject_repetition(spark):
    pick = random.Random(6)
    clean = " ".join(str(pick.randrange(10**6)) for _ in range(300))
    passage = " ".join(str(pick.randrange(10**6)) for _ in range(60))
    rows = [(1, clean), (2, " ".join([passage] * 4)), (3, "too short"), (4, None), (1, clean), (None, clean)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = repetition_rules(repetition_statistics(docs)).collect()
    assert sorted((str(r.doc_id), r.kept) for r in out) == [("1", True), ("1", True), ("2", False), ("3", False), ("4", False), ("None", True)]


def test_each_limit_rejects_a_text_that_passes_the_base_rule(spark):
    pick = random.Random(7)
    words = lambda n: [str(pick.randrange(10**6)) for _ in range(n)]
    passages = [words(13) for _ in range(3)]
    covered = sum((p + words(20) for p in passages + passages), words(10))
    passage = words(35)
    long = words(400) + passage + words(400) + passage
    docs = spark.createDataFrame([(1, " ".join(covered)), (2, " ".join(long)), (3, " ".join(words(800)))], "doc_id long, text string")
    rows = {r.doc_id: r for r in repetition_rules(repetition_statistics(docs)).collect()}
    assert not any(r.base_failed for r in rows.values())
    assert [rows[i].kept for i in (1, 2, 3)] == [False, False, True]
    assert rows[1].longest_repeat == 13 and rows[2].n_covered_words == 70


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repetition_rules(repetition_statistics(docs)).count() == 0
