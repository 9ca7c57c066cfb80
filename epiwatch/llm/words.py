"""Words of whole texts as flat numpy arrays, a block of documents at a time.

Splitting, lower-casing and hashing run over the bytes of a block at once, so
a task spends nanoseconds per byte and its memory is bounded by the block size
(or by one document, where that is longer).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 2 << 20


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that marks the bytes in the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


WHITE_SPACE = byte_set((0x09, 0x0D), (0x20, 0x20))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's bounds in them; NULL is empty."""
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        bounds = text_bytes(batch[column])[1]
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive bounds."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


@dataclass
class Words:
    data: np.ndarray  # bytes of the block, lower-cased if asked
    bounds: np.ndarray  # of the texts in data
    starts: np.ndarray  # of the words in data
    ends: np.ndarray
    text: np.ndarray  # index of each word's text
    hashes: np.ndarray  # 64-bit value of each word; equal words have equal values everywhere
    word_bounds: np.ndarray  # of the texts in the list of words


class WordReader:
    """Reads the words of string columns; ``separators`` marks the bytes between words."""

    def __init__(self, separators: np.ndarray = WHITE_SPACE, lower: bool = True):
        self.inside = ~separators
        self.letters = np.arange(256, dtype=np.uint8)
        if lower:
            self.letters[65:91] += 32
        self.values = mixed(np.arange(1, 257, dtype=np.uint64))
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        base = 0x9E3779B97F4A7C15
        with np.errstate(over="ignore"):
            powers = [np.full(n, b, np.uint64) for b in (base, pow(base, -1, 1 << 64))]
            for p in powers:
                p[0] = 1
            self.powers, self.inverses = (np.cumprod(p, dtype=np.uint64) for p in powers)

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums from which ``spans`` takes the value of any stretch of bytes."""
        if len(data) + 1 > len(self.powers):
            self._grow(max(len(data) + 1, BLOCK_BYTES))
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[: len(data)], out=out[1:])
        return out

    def spans(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((sums[ends] - sums[starts]) * self.inverses[starts])

    def read(self, column: pa.Array) -> Words:
        data, bounds = text_bytes(column)
        data = self.letters[data]
        inside = self.inside[data]
        edge = np.zeros(len(data) + 1, bool)  # a text's first byte never continues a word
        edge[bounds] = True
        before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
        starts = np.flatnonzero(inside & (edge[:-1] | ~before))
        after = np.concatenate([inside[1:], [False]]) if len(data) else inside
        ends = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
        word_bounds = np.searchsorted(starts, bounds)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(word_bounds))
        return Words(data, bounds, starts, ends, text, self.spans(self.sums(data), starts, ends), word_bounds)


def most_frequent(counts: DataFrame, column: str, size: int) -> DataFrame:
    """At most ``size`` rows of ``counts``, those with the greatest ``column``.

    A histogram of magnitudes gives the least count to keep, so no sort is
    needed; rows of equal magnitude stay or go together.
    """
    magnitude = F.floor(16 * F.log2(column)).cast("int")
    histogram = counts.groupBy(magnitude.alias("m")).count().collect()  # at most 16 rows per doubling
    total, least = 0, None
    for m, n in sorted(histogram, reverse=True):
        total += n
        if total > size:
            break
        least = m
    return counts.where(magnitude >= least) if least is not None else counts.limit(0)
