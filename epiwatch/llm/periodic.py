"""Periodic runs within a text: stretches of words that repeat themselves at once, again and again.

A suffix automaton holds all word sequences of a stretch; its suffix links
form a tree, on which the words appended so far colour each sequence with the
place where it last ended. Appending a word recolours the path from its state to
the root. The path meets few colours, and each tells the longest sequence that
ended both here and there: if it is at least as long as the two ends are apart,
the words between them repeat, which makes a square. Squares with the same
start and period are one run, extended word by word. A link-cut tree keeps the
stretches of one colour together, so a word costs logarithmic time on average
even in a text that repeats one word forever.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiwatch.llm.words import WHITE_SPACE, WordReader, Words, blocks, mixed


class SuffixLinks:
    """The tree of suffix links of ``words``: each state's ``link``, ``length`` and the state of each prefix."""

    def __init__(self, words: list[int]):
        self.link, self.length, self.prefix = [-1], [0], []
        link, length, after, last = self.link, self.length, [{}], 0
        for word in words:
            new = len(link)
            link.append(0)
            length.append(length[last] + 1)
            after.append({})
            at = last
            while at >= 0 and word not in after[at]:
                after[at][word] = new
                at = link[at]
            if at >= 0:
                target = after[at][word]
                if length[target] != length[at] + 1:
                    copy = len(link)
                    link.append(link[target])
                    length.append(length[at] + 1)
                    after.append(after[target].copy())
                    link[target] = copy
                    while at >= 0 and after[at].get(word) == target:
                        after[at][word] = copy
                        at = link[at]
                    target = copy
                link[new] = target
            self.prefix.append(new)
            last = new


class ColouredPaths:
    """A link-cut tree in which a whole path to the root takes one colour at a time.

    Each splay tree holds the nodes of one colour on one path, those near the
    root to the left; the colour is kept at its top.
    """

    def __init__(self, parents: list[int]):
        self.up = list(parents)
        self.left, self.right, self.colour = ([-1] * len(parents) for _ in range(3))

    def splay(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        p = up[x]
        if p < 0 or (left[p] != x and right[p] != x):
            return
        while True:
            p = up[x]
            g = up[p]
            top = g < 0 or (left[g] != p and right[g] != p)
            turns = (x, x) if top or (left[g] == p) != (left[p] == x) else (p, x)
            for y in turns[top:]:  # one turn below the top, else two
                q = up[y]
                r = up[q]
                if left[q] == y:
                    child = left[q] = right[y]
                    right[y] = q
                else:
                    child = right[q] = left[y]
                    left[y] = q
                if child >= 0:
                    up[child] = q
                up[q], up[y] = y, r
                if r >= 0:
                    if left[r] == q:
                        left[r] = y
                    elif right[r] == q:
                        right[r] = y
            if top:
                self.colour[x] = self.colour[p]
                return
            r = up[x]
            if r < 0 or (left[r] != x and right[r] != x):
                self.colour[x] = self.colour[g]
                return

    def access(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Colour the path from ``node`` to the root; returns each colour met with its deepest node there."""
        up, right, colours = self.up, self.right, self.colour
        met, below, x = [], -1, node
        while x >= 0:
            self.splay(x)
            old, deeper = colours[x], right[x]
            if old >= 0:
                met.append((old, x))
            if deeper >= 0:
                colours[deeper] = old
            right[x] = below
            below, x = x, up[x]
        self.splay(node)
        colours[node] = colour
        return met


def find_runs(words: list[int]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of at least two periods, by start and period.

    The period is the smallest one, and no neighbouring word extends the run.
    """
    tree = SuffixLinks(words)
    paths, length, ends = ColouredPaths(tree.link), tree.length, {}
    for i, state in enumerate(tree.prefix):
        for before, node in paths.access(state, i):
            period, common = i - before, length[node]
            if common >= period:
                ends[before - common + 1, period] = i
    return sorted((start, end - start + 1, period) for (start, period), end in ends.items())


def repeated_stretches(w: Words, least: int) -> list[tuple[int, int]]:
    """Stretches of the block's words, as start and end, that hold every run of ``least`` words or more.

    All words of such a run lie in sequences of half that length that their
    text holds twice. Everything else is left out; most texts have nothing.
    """
    n, size = len(w.starts), (least + 1) // 2
    start = np.flatnonzero(np.arange(n) + size <= w.word_bounds[1:][w.text]) if n else np.zeros(0, np.int64)
    value = mixed(w.text[start].astype(np.uint64))
    for k in range(size):
        value = mixed(value * np.uint64(3) + w.hashes[start + k])
    order = np.argsort(value)
    same = value[order[1:]] == value[order[:-1]]
    twice = np.zeros(len(start), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    depth = np.bincount(start[twice], minlength=n + 1) - np.bincount(start[twice] + size, minlength=n + 1)
    inside = np.cumsum(depth)[:n] > 0
    new_text = np.zeros(n + 1, bool)
    new_text[w.word_bounds] = True
    inside = np.append(inside, False)
    before = np.concatenate([[False], inside[:-1]])
    edges = inside & (~before | new_text)
    stops = before & (~inside | new_text)
    spans = np.stack([np.flatnonzero(edges), np.flatnonzero(stops)], 1)
    return [tuple(s) for s in spans[spans[:, 1] - spans[:, 0] >= least].tolist()]


def _joined(w: Words, kept: np.ndarray) -> pa.Array:
    """Each text's ``kept`` words, joined by one space."""
    data, starts, ends, text = w.data.copy(), w.starts[kept], w.ends[kept], w.text[kept]
    depth = np.bincount(starts, minlength=len(data) + 1) - np.bincount(ends, minlength=len(data) + 1)
    stays = np.cumsum(depth)[: len(data)] > 0
    gap = starts[1:][text[1:] == text[:-1]] - 1  # between two words there is always a byte to take
    data[gap] = 0x20
    stays[gap] = True
    offsets = np.concatenate([[0], np.cumsum(stays)])[w.bounds].astype(np.int32)
    return pa.StringArray.from_buffers(len(w.bounds) - 1, pa.py_buffer(offsets), pa.py_buffer(data[stays]))


def periodic_runs(docs: DataFrame, least: int = 12, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The periodic runs of every whole text, and the text with each run reduced to its first period.

    Words are what white space separates. ``runs`` lists ``start``, ``length``
    and ``period`` of every run of at least ``least`` words and two periods, by
    start and period; ``collapsed`` joins the words left by single spaces. A
    NULL or empty text has no words and an empty ``collapsed``; repeated rows
    and NULL ids are kept as they are.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(WHITE_SPACE, lower=False)
        for block in blocks(batches):
            w = reader.read(block["text"])
            found, dropped = [], np.zeros(len(w.starts) + 1, np.int64)
            for low, high in repeated_stretches(w, least):
                words = np.unique(w.hashes[low:high], return_inverse=True)[1].tolist()
                for start, length, period in find_runs(words):
                    if length >= least:
                        found.append((low + start, length, period))
                        dropped[low + start + period] += 1
                        dropped[low + start + length] -= 1
            start, length, period = np.array(found, np.int64).reshape(-1, 3).T
            bounds = np.searchsorted(start, w.word_bounds)
            start = start - w.word_bounds[w.text[start]] if len(start) else start
            runs = pa.StructArray.from_arrays([pa.array(v) for v in (start, length, period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [
                    block["id"], pa.array(np.diff(w.word_bounds)),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), runs),
                    _joined(w, np.cumsum(dropped)[:-1] == 0),
                ],
                ["id", "n_words", "runs", "collapsed"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(run, schema)
    return rows.withColumnRenamed("id", id_column)
