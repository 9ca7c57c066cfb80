"""Byte-pair tokens of whole texts, encoded for a block of texts at a time.

A tokenizer's JSON file gives the vocabulary and the merges. A text is split
into words; each distinct word of a block is encoded once, first by looking it
up in a lexicon of frequent words, where there is one, and else by its merges,
which run over all such words at once.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import unicodedata
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epiwatch.llm.words import WordReader, byte_set, text_bytes

SPACE, LETTER, NUMBER, OTHER = range(4)
WHITE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
NEVER = np.int64(1 << 40)
MEMORY = 1 << 19  # words after which an encoder starts its memory afresh


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _character_classes() -> np.ndarray:
    table = np.full(0x110000, OTHER, np.uint8)
    for c in range(0x110000):
        kind = unicodedata.category(chr(c))[0]
        if kind in "LN":
            table[c] = LETTER if kind == "L" else NUMBER
    table[WHITE] = SPACE
    return table


@dataclass
class Lexicon:
    """A minimal acyclic automaton over the bytes of sorted words, with each word's ids as output.

    States with equal futures are shared. Every edge carries how many words
    come before those behind it, so the sum along a path is a word's number.
    """

    edges: np.ndarray  # state * 256 + byte, sorted
    target: np.ndarray
    skip: np.ndarray
    final: np.ndarray  # of the states
    ids: np.ndarray  # of all words in order
    bounds: np.ndarray

    @staticmethod
    def build(words: list[bytes], ids: np.ndarray, bounds: np.ndarray) -> Lexicon:
        """``words`` ascend without repeats; ``ids`` and ``bounds`` hold their tokens in that order."""
        known: dict[tuple, int] = {}
        states: list[tuple[bool, list[tuple[int, int]], int]] = []

        def settle(final: bool, edges: list[tuple[int, int]]) -> int:
            key = (final, *edges)
            if key not in known:
                known[key] = len(states)
                states.append((final, edges, final + sum(states[t][2] for _, t in edges)))
            return known[key]

        path: list[list] = [[False, []]]  # open states along the last word
        last = b""
        for word in [*words, b""]:
            common = 0
            while common < min(len(word), len(last)) and word[common] == last[common]:
                common += 1
            for depth in range(len(last), common, -1):
                state = settle(*path.pop())
                path[-1][1].append((last[depth - 1], state))
            path += [[False, []] for _ in word[common:]]
            if word:
                path[-1][0] = True
            last = word
        root = settle(*path[0])
        rows = []
        for state, (final, edges, _) in enumerate(states):
            before = int(final)
            for byte, target in edges:
                rows.append(((root - state) * 256 + byte, root - target, before))  # the root is state 0
                before += states[target][2]
        table = np.array(sorted(rows), np.int64).reshape(-1, 3)
        return Lexicon(table[:, 0].copy(), table[:, 1].copy(), table[:, 2].copy(), np.array([s[0] for s in reversed(states)]), ids, bounds)

    def packed(self) -> bytes:
        """All arrays in one piece, for ``mapped``."""
        arrays = [np.asarray(a, np.int64) for a in (self.edges, self.target, self.skip, self.final, self.ids, self.bounds)]
        return np.array([len(a) for a in arrays]).tobytes() + b"".join(a.tobytes() for a in arrays)

    @staticmethod
    def mapped(packed: bytes) -> Lexicon:
        """The arrays as views of a memory-mapped file that goes when they do."""
        with tempfile.TemporaryFile() as file:
            file.write(packed)
            file.flush()
            whole = np.memmap(file, np.int64, "r")
        edges, target, skip, final, ids, bounds = np.split(whole[6:], np.cumsum(whole[:5]))
        return Lexicon(edges, target, skip, final, ids, bounds)

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each word ``data[start:end]``, or -1."""
        number, state = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        at, step = np.arange(len(starts)), 0
        found = np.full(len(starts), -1)
        while len(at):
            done = ends[at] - starts[at] == step
            stop = at[done]
            found[stop] = np.where(self.final[state[stop]] > 0, number[stop], -1)
            at = at[~done]
            if len(self.edges) == 0 or not len(at):
                break
            key = state[at] * 256 + data[starts[at] + step]
            edge = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            on = self.edges[edge] == key
            at, edge = at[on], edge[on]
            state[at] = self.target[edge]
            number[at] += self.skip[edge]
            step += 1
        return found


@dataclass
class Encoder:
    """Encodes texts as the tokenizer of a JSON file does, without special tokens added."""

    first: np.ndarray  # id of each single byte
    last: np.ndarray  # the same at the end of a word
    pairs: np.ndarray  # sorted keys of the merges
    ranks: np.ndarray
    merged: np.ndarray
    pieces: np.ndarray  # bytes of all tokens
    piece_bounds: np.ndarray
    classes: np.ndarray
    special: dict[str, int]
    folded: bool  # lower-cased words without white space, instead of exact text
    lexicon: Lexicon | None = None
    reader: WordReader = field(default_factory=lambda: WordReader(byte_set(), lower=False))

    def __post_init__(self):
        self._forget()

    @staticmethod
    def load(path: str) -> Encoder:
        """Read a byte-level BPE tokenizer of either common word pattern."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, letters = spec["model"], _byte_letters()
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        first, last = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for letter, byte in letters.items():
            first[byte], last[byte] = vocabulary[letter], vocabulary[letter + suffix]
        rows = []
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            rows.append(((vocabulary[a] << 20) + vocabulary[b], rank, vocabulary[a + b]))
        table = np.array(sorted(rows), np.int64)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        contents = {i: t.removesuffix(suffix) if suffix and t not in special else t for t, i in vocabulary.items()} | {i: t for t, i in special.items()}
        pieces = [bytes(letters[c] for c in contents.get(i, "")) for i in range(max(contents) + 1)]
        bounds = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
        return Encoder(
            first, last, table[:, 0].copy(), table[:, 1].copy(), table[:, 2].copy(), np.frombuffer(b"".join(pieces), np.uint8), bounds,
            _character_classes(), special, spec["normalizer"] is not None,
        )

    def _classes(self, data: np.ndarray) -> np.ndarray:
        """The class of each byte's character."""
        found = self.classes[data]
        for lead, size in ((0xC0, 2), (0xE0, 3), (0xF0, 4)):
            at = np.flatnonzero((data >= lead) & (data < (0xE0, 0xF0, 0xF8)[size - 2]))
            code = (data[at] & (0x7F >> size)).astype(np.int64)
            for k in range(1, size):
                code = code << 6 | (data[at + k] & 0x3F)
            kind = self.classes[code]
            for k in range(size):
                found[at + k] = kind
        return found

    def split(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the words between which no merge passes."""
        n = len(data)
        kind = self._classes(data)
        mark = np.zeros(n + 4, bool)
        mark[1:n] = kind[1:] != kind[:-1]
        mark[bounds] = True
        edge = np.zeros(n + 4, bool)
        edge[bounds] = True
        if self.folded:
            mark[:n] |= (kind == NUMBER) & ((data & 0xC0) != 0x80)
        else:
            # The last white space before a word joins it if it is a plain space, and else stands alone.
            at = np.flatnonzero(mark[1:n] & ~edge[1:n] & (kind[1:] != SPACE) & (kind[:-1] == SPACE)) + 1
            plain = data[at - 1] == 32
            mark[at[plain]] = False
            before = at - 1
            for _ in range(3):
                before = before - ((data[before] & 0xC0) == 0x80)
            mark[before] = True
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        at = np.flatnonzero((data == 39) & mark[:n])
        at = at[~edge[at + 1]]
        one, two = padded[at + 1], padded[at + 2]
        short = np.isin(one, list(b"stmd"))
        long = ~edge[at + 2] & (((one == 114) | (one == 118)) & (two == 101) | (one == 108) & (two == 108))
        for ends, size in ((at[short], 2), (at[long], 3)):  # 's, 't, 'm, 'd and 're, 've, 'll
            mark[ends + 1] = False
            mark[ends + size] = True
        starts = np.flatnonzero(mark[:n])
        ends = np.append(starts[1:], n)
        if self.folded:
            keep = kind[starts] != SPACE if n else slice(0)
            starts, ends = starts[keep], ends[keep]
        return starts, ends

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = (a << 20) + b
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, at, -1)

    def merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words ``data[start:end]`` by their merges, and bounds per word.

        Every round merges all places of each word's first-ranking pair. No
        merge makes a token that an earlier one could have joined, so this
        equals merging one place at a time.
        """
        sizes, word = ends - starts, np.arange(len(starts))
        flat = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        ids, stop = self.first[data[flat]], np.zeros(len(flat), bool)
        stop[np.cumsum(sizes) - 1] = True
        ids[stop] = self.last[data[flat[stop]]]

        def ranks(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            follow = np.minimum(at + 1, len(ids) - 1)
            pair = np.where(stop[at], -1, self._rank(ids[at], ids[follow]))
            return np.where(pair >= 0, self.ranks[pair], NEVER), self.merged[pair]

        rank, result = ranks(np.arange(len(ids))) if len(ids) else (flat, flat)
        done_ids, done_words, done_sizes = [], [], []
        while len(word):
            begin = np.cumsum(sizes) - sizes
            least = np.minimum.reduceat(rank, begin)
            over = least == NEVER
            if over.any():
                inside = np.repeat(over, sizes)
                done_ids.append(ids[inside])
                done_words.append(word[over])
                done_sizes.append(sizes[over])
                ids, stop, rank, result = ids[~inside], stop[~inside], rank[~inside], result[~inside]
                word, sizes, least = word[~over], sizes[~over], least[~over]
                if not len(word):
                    break
            at = np.flatnonzero(rank == np.repeat(least, sizes))
            fresh = np.append(True, np.diff(at) != 1)
            if not fresh.all():  # in a run of equal tokens only every second place can merge
                run = np.maximum.accumulate(np.where(fresh, at, 0))
                at = at[(at - run) % 2 == 0]
            ids[at] = result[at]
            stop[at] = stop[at + 1]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            owner = np.repeat(np.arange(len(word)), sizes)
            sizes = sizes - np.bincount(owner[at], minlength=len(word))
            ids, stop, rank, result = ids[keep], stop[keep], rank[keep], result[keep]
            at = at - np.arange(len(at))
            at = np.concatenate([at, np.maximum(at - 1, 0)])
            rank[at], result[at] = ranks(at)
        if not done_ids:
            return np.empty(0, np.int64), np.zeros(1, np.int64)
        ids, word, sizes = map(np.concatenate, (done_ids, done_words, done_sizes))
        order = np.argsort(word)
        bounds = np.concatenate([[0], np.cumsum(sizes[order])])
        return ids[_stretches((np.cumsum(sizes) - sizes)[order], sizes[order])], bounds

    def _learn(self, values: np.ndarray, data: np.ndarray, first: np.ndarray, last: np.ndarray) -> None:
        """Encode new words and remember them for the blocks to come."""
        number = self.lexicon.find(data, first, last) if self.lexicon else np.full(len(values), -1)
        rare, common = np.flatnonzero(number < 0), np.flatnonzero(number >= 0)
        ids, cuts = self.merge(data, first[rare], last[rare])
        begin, size = np.empty(len(values), np.int64), np.empty(len(values), np.int64)
        begin[rare], size[rare] = cuts[:-1], np.diff(cuts)
        if len(common):
            begin[common] = self.lexicon.bounds[number[common]] + len(ids)
            size[common] = np.diff(self.lexicon.bounds)[number[common]]
            ids = np.concatenate([ids, self.lexicon.ids])
        ids = ids[_stretches(begin, size)].astype(np.uint32)
        begin = np.cumsum(size) - size + len(self.seen_ids)
        order = np.argsort(np.concatenate([self.seen, values]), kind="stable")
        self.seen = np.concatenate([self.seen, values])[order]
        self.seen_begin = np.concatenate([self.seen_begin, begin])[order]
        self.seen_size = np.concatenate([self.seen_size, size])[order]
        self.seen_ids = np.concatenate([self.seen_ids, ids])

    def _forget(self) -> None:
        self.seen, self.seen_ids = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self.seen_begin = self.seen_size = np.empty(0, np.int64)

    def _folded(self, column: pa.Array) -> pa.Array:
        """Composed and lower-cased letter by letter."""
        return pa.array([unicodedata.normalize("NFC", t).replace("Σ", "σ").lower() for t in column.to_pylist()], pa.large_string())

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and each text's bounds in them; NULL is an empty text."""
        column = pc.fill_null(column.cast(pa.large_string()), "")
        pattern = "|".join(map(re.escape, self.special))
        if self.special and pc.any(pc.match_substring_regex(column, pattern)).as_py():
            return self._around_special(column.to_pylist(), re.compile(f"({pattern})"))
        if len(self.seen) > MEMORY:
            self._forget()
        data, bounds = text_bytes(self._folded(column) if self.folded else column)
        starts, ends = self.split(data, bounds)
        values, place, back = np.unique(self.reader.spans(self.reader.sums(data), starts, ends), return_index=True, return_inverse=True)
        first, last = starts[place], ends[place]
        at = np.searchsorted(self.seen, values)
        new = np.flatnonzero(np.append(self.seen, 0)[at] != values) if len(self.seen) else np.arange(len(values))
        if len(new):
            self._learn(values[new], data, first[new], last[new])
            at = np.searchsorted(self.seen, values)
        begin, size, ids = self.seen_begin[at], self.seen_size[at], self.seen_ids
        sizes = size[back]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return ids[_stretches(begin[back], sizes)], total[np.searchsorted(starts, bounds)]

    def _around_special(self, texts: list[str], pattern: re.Pattern) -> tuple[np.ndarray, np.ndarray]:
        parts = [pattern.split(t) for t in texts]  # every second part is a special token
        ids, bounds = self.encode(pa.array([p for row in parts for p in row[::2]], pa.large_string()))
        out, sizes, at = [], [], 0
        for row in parts:
            own = []
            for k, part in enumerate(row):
                if k % 2:
                    own.append(np.array([self.special[part]], np.uint32))
                else:
                    own.append(ids[bounds[at] : bounds[at + 1]])
                    at += 1
            out += own
            sizes.append(sum(map(len, own)))
        return np.concatenate(out), np.concatenate([[0], np.cumsum(sizes)])

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that the ids stand for, and each text's bounds in them."""
        sizes = np.diff(self.piece_bounds)[ids]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return self.pieces[_stretches(self.piece_bounds[ids], sizes)], total[bounds]


def _stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
