"""Licence notices in texts, by a positional index of rare words.

The index holds the places of all words in the wordings of known notices. Each
notice has a key phrase that no copy lacks. In every text, the word of that
phrase that is rarest there (then in all texts) is looked up; each hit fixes
where the phrase would start, and it must then stand word for word. The rest of
the wording is compared around it, a stretch at a time, and the share found is
the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from epiwatch.llm.notices import NOTICES
from epiwatch.llm.words import WordReader, blocks, byte_set

#: Everything of ASCII but digits and lower-case letters separates words.
SEPARATORS = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

#: Phrases whose places are counted, with their labels.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Other ways to name a licence: label, phrase.
MENTIONS = [
    ("gpl", "gnu gpl"),
    ("lgpl", "lesser general public license"),
    ("agpl", "affero general public license"),
    ("bsd", "bsd license"),
    ("mpl", "mozilla public license"),
    ("cc0", "cc0 1 0"),
    ("cc-by", "cc by 4 0"),
    ("cc-by", "creative commons attribution"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-nd", "cc by nd"),
]

#: The score of a text that only names a licence.
MENTION_SCORE = 0.5

STRETCH = 16  # words of a notice that are compared at once
DRIFT = np.array(sorted(range(-8, 9), key=abs))  # by how many words a stretch may stand off the one before


@dataclass
class Template:
    label: str
    words: np.ndarray  # numbers of its words in the index
    key: slice  # where its key phrase stands
    counted: bool = False  # its places are counted
    notice: bool = False  # more than its key phrase


def _split(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def build_index(
    names: dict[str, str] = NAMES, mentions: list[tuple[str, str]] = MENTIONS, notices: list[tuple[str, str, str]] = NOTICES
) -> tuple[list[str], list[Template]]:
    """The distinct words of all templates, and the templates as numbers of those words."""
    wordings = [(label, phrase, phrase, True, False) for phrase, label in names.items()]
    wordings += [(label, phrase, phrase, False, False) for label, phrase in mentions]
    wordings += [(*n, False, True) for n in notices]
    words = sorted({w for _, _, wording, _, _ in wordings for w in _split(wording)})
    number, templates = {w: i for i, w in enumerate(words)}, []
    for label, key, wording, counted, notice in wordings:
        whole, part = _split(wording), _split(key)
        at = next(i for i in range(len(whole)) if whole[i : i + len(part)] == part)
        templates.append(Template(label, np.array([number[w] for w in whole]), slice(at, at + len(part)), counted, notice))
    return words, templates


class _Lexicon:
    """Numbers of the index's words for the words of a block, -1 for all others."""

    def __init__(self, words: list[str]):
        self.reader = WordReader(SEPARATORS)
        hashes = self.reader.read(pa.array(words)).hashes
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    def read(self, column: pa.Array):
        w = self.reader.read(column)
        at = np.minimum(np.searchsorted(self.hashes, w.hashes), len(self.hashes) - 1)
        return w, np.where(self.hashes[at] == w.hashes, self.order[at], -1)


def document_frequencies(docs: DataFrame, words: list[str]) -> np.ndarray:
    """How many texts hold each of the words, over all texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, total = _Lexicon(words), np.zeros(len(words), np.int64)
        for block in blocks(batches):
            w, found = lexicon.read(block["text"])
            hit = found >= 0
            total += np.bincount(np.unique(w.text[hit] * len(words) + found[hit]) % len(words), minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(words)), pa.int32()), pa.array(total)], ["word", "n"])

    counts = np.zeros(len(words), np.int64)
    for row in docs.select("text").mapInArrow(run, "word int, n long").groupBy("word").sum("n").collect():  # a row per word of the index
        counts[row[0]] = row[1]
    return counts


class _Postings:
    """Where the index's words stand in a block of texts."""

    def __init__(self, found: np.ndarray, text: np.ndarray, texts: int, words: int):
        self.found, self.text, self.texts = found, text, texts
        hits = np.flatnonzero(found >= 0)
        self.hits = hits[np.argsort(found[hits], kind="stable")]
        self.bounds = np.searchsorted(found[self.hits], np.arange(words + 1))

    def of(self, word: int) -> np.ndarray:
        return self.hits[self.bounds[word] : self.bounds[word + 1]]

    def phrases(self, phrase: np.ndarray, rarity: np.ndarray) -> np.ndarray:
        """All places at which ``phrase`` starts, found from the word that is rarest in each text."""
        words, offsets = np.unique(phrase, return_index=True)
        order = np.argsort(rarity[words], kind="stable")  # among equals, the word that fewest texts hold
        words, offsets = words[order], offsets[order]
        if any(len(self.of(w)) == 0 for w in words):
            return np.empty(0, np.int64)
        counts = np.stack([np.bincount(self.text[self.of(w)], minlength=self.texts) for w in words])
        rarest = np.where(counts.min(0) > 0, counts.argmin(0), -1)
        start = np.concatenate([at[rarest[self.text[at]] == i] - offsets[i] for i, at in enumerate(map(self.of, words))])
        start = np.sort(start[(start >= 0) & (start + len(phrase) <= len(self.found))])
        for k, word in enumerate(phrase):
            start = start[self.found[start + k] == word]
        return start[self.text[start] == self.text[start + len(phrase) - 1]]

    def share(self, template: Template, start: np.ndarray, word_bounds: np.ndarray) -> np.ndarray:
        """The share of the template's words that stand around each start of its key phrase.

        Stretches are compared from the key phrase outwards. Words added or
        left out before a stretch move it; each costs as much as a word missed.
        """
        size, key = len(template.words), template.key.start
        if len(start) > 4096:  # bounds the memory for texts that repeat a notice
            return np.concatenate([self.share(template, start[i : i + 4096], word_bounds) for i in range(0, len(start), 4096)])
        low, high = (word_bounds[self.text[start] + i][:, None, None] for i in (0, 1))
        after = [np.arange(a, min(a + STRETCH, size)) for a in range(key, size, STRETCH)]
        before = [np.arange(max(b - STRETCH, 0), b) for b in range(key, 0, -STRETCH)]
        total = np.zeros(len(start), np.int64)
        for stretches in (after, before):
            origin = start - key
            for k in stretches:
                at = origin[:, None, None] + DRIFT[:, None] + k
                same = (at >= low) & (at < high) & (self.found[np.clip(at, 0, len(self.found) - 1)] == template.words[k])
                gain = same.sum(2) - np.abs(DRIFT)
                best = gain.argmax(1)
                total += gain[np.arange(len(start)), best]
                origin = origin + DRIFT[best]
        return total / size


def scan_licenses(docs: DataFrame, min_share: float = 0.2) -> DataFrame:
    """Licence names and notices of every whole text.

    ``n_base``, ``first_word`` and ``last_word`` describe the places of the
    licence names, ``base_labels`` their labels. ``labels`` adds those of other
    mentions, and of notices of which at least ``min_share`` (about the first
    sentence) stands around the key phrase. ``score`` is the greatest share
    found: 1 for a notice without any change, ``MENTION_SCORE`` at least for a
    licence that is named, 0 without any label. NULL counts as an empty text: zero
    places, no labels. Rows with repeated or NULL ids are kept as they are.
    """
    words, templates = build_index()
    rarity = document_frequencies(docs, words)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = _Lexicon(words)
        for block in blocks(batches):
            w, found = lexicon.read(block["text"])
            n = block.num_rows
            places, first, last, score = np.zeros(n, np.int64), np.full(n, 1 << 62), np.full(n, -1), np.zeros(n)
            base, labels = [set() for _ in range(n)], [set() for _ in range(n)]
            postings = _Postings(found, w.text, n, len(words))
            for t in templates:
                starts = postings.phrases(t.words[t.key], rarity)
                share = np.full(len(starts), MENTION_SCORE)
                if t.notice:
                    share = postings.share(t, starts, w.word_bounds)
                    starts, share = starts[share >= min_share], share[share >= min_share]
                owner = w.text[starts]
                np.maximum.at(score, owner, share)
                for i in set(owner.tolist()):
                    labels[i].add(t.label)
                    if t.counted:
                        base[i].add(t.label)
                if t.counted:
                    own = starts - w.word_bounds[owner]
                    places += np.bincount(owner, minlength=n)
                    np.minimum.at(first, owner, own)
                    np.maximum.at(last, owner, own)
            joined = lambda sets: pa.array([",".join(sorted(x)) for x in sets], pa.string())
            yield pa.RecordBatch.from_arrays(
                [
                    block["doc_id"], pa.array(np.diff(w.word_bounds)), pa.array(places), pa.array(first, mask=places == 0),
                    pa.array(last, mask=places == 0), joined(base), joined(labels), pa.array(score),
                ],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run,
        f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in every document."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
