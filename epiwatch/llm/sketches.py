"""Document fingerprints that tell how versions of a text differ: invertible Bloom lookup sketches.

A text is cut into paragraphs, and long ones further at words that its own
content chooses, so an edit changes the pieces it touches and no others. Every
piece is added to three cells of a small table. Subtracting the tables of two
versions cancels what they share; what is left is peeled off cell by cell and
names the pieces that differ. If too many differ for the table, larger ones
are tried until everything is recovered.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiwatch.llm.words import WHITE_SPACE, WordReader, blocks, mixed

#: A piece enters one cell in each of three parts of the table; the fingerprint's parts have this many cells.
PARTS, CELLS = 3, 4
#: Pieces end after one word in this many, on average, and never hold more than twice as many.
PIECE_WORDS = 3

_PRINT = np.dtype([("text", "<u8"), ("digests", "<u8", PARTS * CELLS), ("counts", "<i4", PARTS * CELLS)])
_SEAL = np.uint64(20)


def _sealed(values: np.ndarray) -> np.ndarray:
    """Digests whose last bits follow from the others, so that a mixture of several is recognised."""
    high = values >> _SEAL
    return (high << _SEAL) | (mixed(high) >> np.uint64(64 - int(_SEAL)))


def pieces(column: pa.Array, reader: WordReader) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digests of all pieces, the texts' bounds in them, and one digest of each whole text.

    A piece that a text repeats has another digest each time, so the digests
    of a text are distinct. An empty text has none.
    """
    w = reader.read(column)
    n, sums = len(w.bounds) - 1, reader.sums(w.data)
    breaks = np.concatenate([[0], np.cumsum(w.data == 10)])
    cut = np.zeros(len(w.starts), bool)
    cut[1:] = (w.hashes[:-1] % np.uint64(PIECE_WORDS) == 0) | (breaks[w.starts[1:]] > breaks[w.ends[:-1]])
    first = w.word_bounds[:-1][np.diff(w.word_bounds) > 0]
    cut[first] = True
    place = np.arange(len(cut))
    cut |= (place - np.maximum.accumulate(np.where(cut, place, 0))) % (2 * PIECE_WORDS) == 0
    cut[first] = False  # a text's first piece starts where the text does
    full = np.diff(w.bounds) > 0
    starts = np.sort(np.concatenate([w.bounds[:-1][full], w.starts[cut]]))
    digests = reader.spans(sums, starts, np.append(starts[1:], len(w.data)).astype(np.int64))
    bounds = np.searchsorted(starts, w.bounds)
    text = np.repeat(np.arange(n), np.diff(bounds))
    order = np.lexsort((digests, text))
    new = np.ones(len(order), bool)
    new[1:] = (digests[order[1:]] != digests[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
    place = np.arange(len(order))
    times = place - np.maximum.accumulate(np.where(new, place, 0))
    digests[order] = _sealed(mixed(digests[order] + times.astype(np.uint64)))
    return digests, bounds, reader.spans(sums, w.bounds[:-1], w.bounds[1:])


class Tables:
    """One table of ``PARTS * cells`` cells for each of ``n`` texts: how many pieces a cell holds, and their digests' XOR."""

    def __init__(self, n: int, cells: int):
        self.n, self.cells = n, cells
        self.counts = np.zeros(n * PARTS * cells, np.int32)
        self.digests = np.zeros(n * PARTS * cells, np.uint64)

    def places(self, row: np.ndarray, digests: np.ndarray) -> np.ndarray:
        """The cells of each digest in its row's table, one line for each part."""
        parts = np.arange(PARTS)[:, None]
        own = mixed(digests + np.arange(1, PARTS + 1, dtype=np.uint64)[:, None]) % np.uint64(self.cells)
        return (row * PARTS + parts) * self.cells + own.astype(np.int64)

    def add(self, row: np.ndarray, digests: np.ndarray, sign: int | np.ndarray = 1) -> np.ndarray:
        cells = self.places(row, digests)
        np.add.at(self.counts, cells.ravel(), np.broadcast_to(np.asarray(sign, np.int32), cells.shape).ravel())
        np.bitwise_xor.at(self.digests, cells.ravel(), np.broadcast_to(digests, cells.shape).ravel())
        return cells

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Take out all pieces that can be told apart.

        Returns the row, digest and sign of each, and which rows are empty
        after it, that is, recovered in full.
        """
        found, cell = [_NOTHING], np.arange(len(self.counts))
        while len(cell):
            cell = cell[(np.abs(self.counts[cell]) == 1)]
            digest = self.digests[cell]
            pure = _sealed(digest) == digest
            cell, digest = cell[pure], digest[pure]
            row, sign = cell // (PARTS * self.cells), self.counts[cell]
            # A piece alone in several of its cells is taken from the first of them.
            held = self.digests[self.places(row, digest)] == digest
            held &= np.abs(self.counts[self.places(row, digest)]) == 1
            first = held.argmax(0) == cell // self.cells % PARTS
            row, digest, sign = row[first], digest[first], sign[first]
            found.append((row, digest, sign))
            cell = np.unique(self.add(row, digest, -sign))
        left = (self.counts != 0) | (self.digests != 0)
        row, digest, sign = (np.concatenate(v) for v in zip(*found, strict=True))
        return row, digest, sign, ~left.reshape(self.n, -1).any(1)


_NOTHING = (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int32))


def differences(old: tuple[np.ndarray, np.ndarray], new: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, digest and sign (1: only old, -1: only new) of all pieces that two versions of each text do not share.

    Each version is given as digests and bounds. What the fingerprint's small
    tables cannot hold is tried again with tables large enough for texts
    without anything in common, and with larger ones if need be.
    """
    n = len(old[1]) - 1
    versions = [(np.repeat(np.arange(n), np.diff(bounds)), digests, sign) for (digests, bounds), sign in ((old, 1), (new, -1))]
    most = np.maximum(np.diff(old[1]) + np.diff(new[1]), CELLS)
    size, found = np.full(n, CELLS), [_NOTHING]
    while (size > 0).any():
        for cells in np.unique(size[size > 0]).tolist():
            rows = np.flatnonzero(size == cells)
            number = np.full(n, -1)
            number[rows] = np.arange(len(rows))
            tables = Tables(len(rows), cells)
            for text, digests, sign in versions:
                here = number[text] >= 0
                tables.add(number[text[here]], digests[here], sign)
            row, digest, sign, whole = tables.peel()
            kept = whole[row]
            found.append((rows[row[kept]], digest[kept], sign[kept]))
            enough = 2 ** np.ceil(np.log2(most[rows] * 0.6)).astype(np.int64)
            size[rows] = np.where(whole, 0, np.maximum(enough, 2 * cells))
    return tuple(np.concatenate(v) for v in zip(*found, strict=True))


def compare_versions(rows: DataFrame, text: str, versions: Sequence[str], id_column: str = "doc_id", pieces_too: bool = False) -> DataFrame:
    """Fingerprints of ``text`` and of its ``versions`` in the same row, and how alike they are.

    For every column ``c`` of these there is a binary ``c_fingerprint``; equal
    texts have equal ones. For each version there is also ``c_likeness``: the
    pieces that it shares with ``text``, as a part of all pieces of both (0 to
    1, and 1 for two empty texts). With ``pieces_too``, ``c_removed`` and
    ``c_added`` list the digests of the pieces that only ``text`` or only the
    version has. NULL is an empty text; repeated rows and NULL ids stay.
    """
    columns = [text, *versions]
    fields = [f"{c}_fingerprint binary" for c in columns] + [f"{c}_likeness double" for c in versions]
    if pieces_too:
        fields += [f"{c}_{side} array<long>" for c in versions for side in ("removed", "added")]

    def fingerprints(found: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.Array:
        prints = np.empty(len(found[2]), _PRINT)
        tables = Tables(len(prints), CELLS)
        tables.add(np.repeat(np.arange(len(prints)), np.diff(found[1])), found[0])
        prints["text"] = found[2]
        prints["digests"], prints["counts"] = (v.reshape(-1, PARTS * CELLS) for v in (tables.digests, tables.counts))
        kind = pa.binary(_PRINT.itemsize)
        return pa.FixedSizeBinaryArray.from_buffers(kind, len(prints), [None, pa.py_buffer(prints.tobytes())]).cast(pa.binary())

    def lists(row: np.ndarray, digest: np.ndarray, n: int) -> pa.Array:
        order = np.lexsort((digest.view(np.int64), row))
        bounds = np.searchsorted(row[order], np.arange(n + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(digest[order].view(np.int64)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(WHITE_SPACE, lower=False)
        for block in blocks(batches, "c0"):
            found = [pieces(block[f"c{i}"], reader) for i in range(len(columns))]
            own, n = found[0], block.num_rows
            likeness, changed = [], []
            for other in found[1:]:
                row, digest, sign = differences(own[:2], other[:2])
                apart, total = np.bincount(row, minlength=n), np.diff(own[1]) + np.diff(other[1])
                likeness.append(pa.array((total - apart) / np.maximum(total + apart, 1) + (total == 0)))
                if pieces_too:
                    changed += [lists(row[sign == s], digest[sign == s], n) for s in (1, -1)]
            yield pa.RecordBatch.from_arrays([block["id"], *map(fingerprints, found), *likeness, *changed], ["id", *(f.split()[0] for f in fields)])

    kind = rows.schema[id_column].dataType.simpleString()
    texts = [F.col(c).alias(f"c{i}") for i, c in enumerate(columns)]
    return rows.select(F.col(id_column).alias("id"), *texts).mapInArrow(run, ", ".join([f"id {kind}", *fields])).withColumnRenamed("id", id_column)
