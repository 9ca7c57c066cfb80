"""Quality rules on repetition within a document, from suffix arrays over words.

The suffixes of every document of a block are sorted together by prefix
doubling; neighbours in that order give the longest common prefixes, whose
intervals are the maximal repeated word sequences. The union of their spans
tells how much of a text is repetition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwatch.llm.words import WHITE_SPACE, WordReader, blocks, byte_set, mixed, per_text

SYMBOLS = byte_set(*((ord(c), ord(c)) for c in "#*$%&|<>"))

COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_covered_words long, longest_repeat long"
)


def longest_repeats(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest sequence from it that its text holds twice.

    ``words`` are integers, ``text`` the ascending index of each word's text.
    """
    n = len(words)
    if n == 0:
        return np.zeros(0, np.int64)
    last = np.searchsorted(text, text, "right")  # end of each word's text
    order = np.lexsort((words, text))
    new = np.ones(n, bool)
    new[1:] = (words[order[1:]] != words[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
    rank = np.empty(n + 1, np.int64)  # the place of a suffix's group in the order
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank[n] = -1
    step = 1
    alone = new & np.append(new[1:], True)
    active = order[~alone]
    while len(active):
        follow = active + step
        second = np.where(follow < last[active], rank[np.minimum(follow, n)], -1)
        by = np.lexsort((second, rank[active]))
        active, first, second = active[by], rank[active[by]], second[by]
        start = np.ones(len(active), bool)
        start[1:] = first[1:] != first[:-1]
        new = start.copy()
        new[1:] |= second[1:] != second[:-1]
        place = np.arange(len(active))
        rank[active] = first + np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(start, place, 0))
        alone = new & np.append(new[1:], True)
        active = active[~alone]
        step *= 2
    order = np.empty(n, np.int64)
    order[rank[:n]] = np.arange(n)
    left, right = order[:-1], order[1:]
    common = np.zeros(n - 1, np.int64)
    # Doubling steps back down find how far neighbours agree; running sums give the value of any stretch of words.
    base = 0x9E3779B97F4A7C15
    powers, inverses = (np.cumprod(np.append(np.uint64(1), np.full(n, b, np.uint64)), dtype=np.uint64) for b in (base, pow(base, -1, 1 << 64)))
    sums = np.append(np.uint64(0), np.cumsum(mixed(words.astype(np.uint64) + np.uint64(1)) * powers[:n], dtype=np.uint64))
    room = np.where(text[left] == text[right], last[left] - np.maximum(left, right), 0)
    while step:
        at = np.flatnonzero(common + step <= room)
        a, b = left[at] + common[at], right[at] + common[at]
        same = (sums[a + step] - sums[a]) * inverses[a] == (sums[b + step] - sums[b]) * inverses[b]
        common[at[same]] += step
        step //= 2
    best = np.zeros(n, np.int64)
    best[left] = common
    best[right] = np.maximum(best[right], common)
    return best


def covered(repeats: np.ndarray, least: int) -> np.ndarray:
    """Marks the words inside any repeated sequence of at least ``least`` words."""
    at = np.flatnonzero(repeats >= least)
    n = len(repeats)
    depth = np.bincount(at, minlength=n + 1) - np.bincount(at + repeats[at], minlength=n + 1)
    return np.cumsum(depth)[:n] > 0


def _statistics(column: pa.Array, reader: WordReader, min_repeat: int) -> list[np.ndarray]:
    w = reader.read(column)
    n = len(w.bounds) - 1
    characters = np.concatenate([[0], np.cumsum((w.data & 0xC0) != 0x80)])
    in_words = np.concatenate([[0], np.cumsum(characters[w.ends] - characters[w.starts])])

    # A line runs from a text's start or a line feed to the next one or the text's end.
    breaks = np.flatnonzero(w.data == 10)
    starts = np.unique(np.concatenate([w.bounds[:-1], breaks + 1]))
    owner = np.minimum(np.searchsorted(w.bounds, starts, "right") - 1, n - 1)
    stops = np.minimum(np.append(breaks, len(w.data))[np.searchsorted(breaks, starts)], w.bounds[owner + 1])
    stops = np.maximum(stops, starts)
    holds = np.searchsorted(w.starts, stops) > np.searchsorted(w.starts, starts)
    starts, stops, owner = starts[holds], stops[holds], owner[holds]
    lines = reader.spans(reader.sums(w.data), starts, stops)
    by = np.lexsort((lines, owner))
    same = (lines[by[1:]] == lines[by[:-1]]) & (owner[by[1:]] == owner[by[:-1]])
    repeated_lines = np.bincount(owner[by[1:]][same], minlength=n)

    repeats = longest_repeats(np.unique(w.hashes, return_inverse=True)[1], w.text)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, w.text, repeats)
    return [
        np.diff(w.word_bounds),
        np.diff(in_words[w.word_bounds]),
        per_text(SYMBOLS[w.data], w.bounds),
        repeated_lines,
        per_text(covered(repeats, 3), w.word_bounds),
        per_text(covered(repeats, min_repeat), w.word_bounds),
        longest,
    ]


def repetition_statistics(docs: DataFrame, min_repeat: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Word, symbol, line and repetition counts of every whole text.

    ``n_covered_words`` counts the words inside sequences of at least
    ``min_repeat`` words that the text holds more than once, and
    ``longest_repeat`` is the longest such sequence of any length. A NULL or
    empty text has zeros; repeated rows and NULL ids are kept as they are.
    """
    names = [c.split()[0] for c in COLUMNS.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(WHITE_SPACE, lower=False)
        for block in blocks(batches):
            values = _statistics(block["text"], reader, min_repeat)
            yield pa.RecordBatch.from_arrays([block["id"], *(pa.array(v, pa.int64()) for v in values)], ["id", *names])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(run, f"id {kind}, {COLUMNS}")
    return rows.withColumnRenamed("id", id_column)


def repetition_rules(statistics: DataFrame, max_covered: float = 0.3, max_longest: int = 30) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the rows of ``repetition_statistics``.

    The base rule rejects texts under 50 words and those of which more than
    half the words lie in repeated three-word windows. Beyond it a text is
    rejected if long repeats cover more than ``max_covered`` of its words, or
    if it repeats a passage of more than ``max_longest`` words.
    """
    n = F.col("n_words")
    failed = (n < 50) | (100 * F.col("n_repeat_words") > 50 * n)
    repetitive = (F.col("n_covered_words") > max_covered * n) | (F.col("longest_repeat") > max_longest)
    return statistics.withColumn("base_failed", failed).withColumn("kept", ~failed & ~repetitive)


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts and the verdict of the rules for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return repetition_rules(repetition_statistics(docs))
