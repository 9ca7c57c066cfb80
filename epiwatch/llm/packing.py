"""Packing documents into training sequences of balanced cost.

The cost of a piece is linear in its length, plus a quadratic part for
attention within the piece. Each task packs its own documents: whole sequences
are cut from long ones, and the rest, longest first, goes to the sequence of
least cost that has room. What fits nowhere whole is cut to fill the gaps, so
only a task's last few tokens form short sequences, whose lengths are powers
of two and need no padding.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwatch.llm.tokens import Encoder, tokenizer_path
from epiwatch.llm.words import blocks

SEQUENCE = 2048
#: Length at which attention costs as much as everything that is linear.
EVEN_COST = 6144


@dataclass
class Piece:
    doc: int  # place of its document in the block
    start: int
    length: int


def cost(length: int) -> float:
    return length + length * length / EVEN_COST


def pack(pieces: list[Piece], size: int = SEQUENCE) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences of ``size`` tokens, and the pieces left over, which are fewer tokens."""
    full, rest = [], []
    for p in pieces:
        whole = p.length // size * size
        full += [[Piece(p.doc, p.start + k, size)] for k in range(0, whole, size)]
        if p.length > whole:
            rest.append(Piece(p.doc, p.start + whole, p.length - whole))
    rest.sort(key=lambda p: -p.length)
    sequences: list[list[Piece]] = [[] for _ in range(sum(p.length for p in rest) // size)]
    room = [size] * len(sequences)
    open_ = [(0.0, k) for k in range(len(sequences))]

    def place(p: Piece) -> None:
        spent, k = heapq.heappop(open_)
        sequences[k].append(p)
        room[k] -= p.length
        if room[k]:
            heapq.heappush(open_, (spent + cost(p.length), k))

    large = []
    for p in rest:
        if open_ and p.length <= room[open_[0][1]]:
            place(p)
        else:
            large.append(p)
    left = []
    for p in large:
        while p.length and open_:
            part = min(p.length, room[open_[0][1]])
            place(Piece(p.doc, p.start, part))
            p = Piece(p.doc, p.start + part, p.length - part)
        if p.length:
            left.append(p)
    return full + sequences, left


def pack_rest(pieces: list[Piece]) -> list[list[Piece]]:
    """Sequences whose lengths are powers of two, for the last tokens."""
    total, sequences = sum(p.length for p in pieces), []
    pieces = pieces[::-1]
    while total:
        room = 1 << (total.bit_length() - 1)
        total -= room
        sequences.append([])
        while room:
            p = pieces.pop()
            part = min(p.length, room)
            sequences[-1].append(Piece(p.doc, p.start, part))
            room -= part
            if part < p.length:
                pieces.append(Piece(p.doc, p.start + part, p.length - part))
    return sequences


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """All documents' tokens, each followed by ``end_id``, cut into pieces of packed sequences.

    One row per piece: ``ids`` (little-endian 32-bit numbers), ``start`` and
    ``length`` in its document, ``doc_tokens`` of that document, and
    ``offset`` in the sequence ``sequence_id``. A NULL or empty text is its
    end token alone; repeated rows are packed as often as they occur.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Encoder.load(tokenizer))  # bounded by the vocabulary
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        left: list[Piece] = []
        held: list[tuple] = []  # id, tokens and all token ids of the documents that pieces name

        def rows(sequences: list[list[Piece]], type_: pa.DataType) -> pa.RecordBatch:
            nonlocal sequence
            out: list[tuple] = []
            for pieces in sequences:
                offset = 0
                for p in pieces:
                    doc, ids = held[p.doc]
                    out.append((doc, p.start, p.length, len(ids), sequence, offset, ids[p.start : p.start + p.length].tobytes()))
                    offset += p.length
                sequence += 1
            columns = zip(*out, strict=True) if out else [[]] * 7
            types = [type_, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names)

        type_ = None
        for block in blocks(batches, size=4 << 20):
            type_ = block["doc_id"].type
            ids, bounds = shared.value.encode(block["text"])
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            bounds = bounds + np.arange(len(bounds))
            kept = sorted({p.doc for p in left})
            number = {d: i for i, d in enumerate(kept)}
            left = [Piece(number[p.doc], p.start, p.length) for p in left]
            held = [held[d] for d in kept]
            for doc, a, b in zip(block["doc_id"].to_pylist(), bounds.tolist(), bounds[1:].tolist(), strict=False):
                left.append(Piece(len(held), 0, b - a))
                held.append((doc, ids[a:b]))
            sequences, left = pack(left)
            yield rows(sequences, type_)
        if left:
            yield rows(pack_rest(left), type_)

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )


def packing_report(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of all documents in their sequences, with a checksum of each piece's tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json", tokenizer_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
