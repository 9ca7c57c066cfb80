"""Text quality by a factorisation machine.

A text's features are its hashed words and coarse bins of its structure and
size. Every pair of features interacts through the inner product of two
low-rank vectors; the sum over all pairs is taken in linear time as half of
(square of the sum - sum of the squares) in each factor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwatch.llm.words import WHITE_SPACE, WordReader, blocks, byte_set, per_text

WORD_BUCKETS = 1 << 14
BINS = 12
CAPITALS, DIGITS = byte_set((65, 90)), byte_set((48, 57))
STOPS = byte_set(*((ord(c), ord(c)) for c in ".,;:?"))
MARKS = byte_set((33, 33), (35, 38), (42, 43), (60, 62), (64, 64), (91, 96), (123, 126))
STRUCTURE = 9
FEATURES = WORD_BUCKETS + STRUCTURE * BINS


def features(column: pa.Array, reader: WordReader) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of each text: bounds per text, feature indices and values."""
    w = reader.read(column)
    n = len(w.bounds) - 1
    words = np.maximum(np.diff(w.word_bounds), 1)
    lowered = np.array([97 <= b <= 122 for b in range(256)])
    buckets = (w.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
    pairs = np.unique(w.text * WORD_BUCKETS + buckets)
    text, bucket = pairs // WORD_BUCKETS, pairs % WORD_BUCKETS
    distinct = np.bincount(text, minlength=n)

    size = np.maximum(np.diff(w.bounds), 1)
    capitals = per_text(CAPITALS[w.data], w.bounds)
    letters = np.maximum(per_text(lowered[w.data], w.bounds) + capitals, 1)
    shares = [
        capitals / letters,
        per_text(DIGITS[w.data], w.bounds) / size * 5,
        per_text(MARKS[w.data], w.bounds) / words,
        per_text(STOPS[w.data], w.bounds) / words * 2,
        distinct / words,
        per_text(w.data == 10, w.bounds) / words * 5,
        (size / words - 2) / 12,
        np.log2(words) / 14,
        np.log2(size) / 17,
    ]
    bins = [WORD_BUCKETS + k * BINS + np.clip(np.ceil(np.sqrt(np.maximum(s, 0)) * (BINS - 1)), 0, BINS - 1).astype(np.int64) for k, s in enumerate(shares)]
    index = np.concatenate([bucket, *bins])
    value = np.concatenate([1 / np.sqrt(distinct[text]), np.ones(STRUCTURE * n)])
    owner = np.concatenate([text, *[np.arange(n)] * STRUCTURE])
    order = np.argsort(owner, kind="stable")
    return np.searchsorted(owner[order], np.arange(n + 1)), index[order], value[order].astype(np.float32)


@dataclass
class FactorisationMachine:
    bias: float
    linear: np.ndarray
    factors: np.ndarray  # features x rank

    def logits(self, bounds: np.ndarray, index: np.ndarray, value: np.ndarray) -> np.ndarray:
        scaled = self.factors[index] * value[:, None]
        linear = np.add.reduceat(self.linear[index] * value, bounds[:-1])
        total = np.add.reduceat(scaled, bounds[:-1])
        squares = np.add.reduceat((scaled * scaled).sum(1), bounds[:-1])
        return self.bias + linear + 0.5 * ((total * total).sum(1) - squares)


def fit(bounds, index, value, labels, rank=8, epochs=5, rate=0.1, penalty=1e-4, seed=7) -> FactorisationMachine:
    """Fit by adaptive stochastic gradient steps on small batches of texts, with logistic loss."""
    random = np.random.default_rng(seed)
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    fm = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(FEATURES, np.float32), random.normal(0, 0.05, (FEATURES, rank)).astype(np.float32))
    seen_linear, seen_factors = np.full(FEATURES, 1e-3, np.float32), np.full((FEATURES, rank), 1e-3, np.float32)
    for _ in range(epochs if len(labels) else 0):
        for batch in np.array_split(random.permutation(len(labels)), max(1, len(labels) // 64)):
            sizes = np.diff(bounds)[batch]
            starts = np.concatenate([[0], np.cumsum(sizes)])
            at = np.arange(starts[-1]) + np.repeat(bounds[batch] - starts[:-1], sizes)
            i, x = index[at], value[at]
            error = 1 / (1 + np.exp(-fm.logits(starts, i, x))) - labels[batch]
            error = np.repeat(error / len(batch), sizes).astype(np.float32)
            scaled = fm.factors[i] * x[:, None]
            total = np.repeat(np.add.reduceat(scaled, starts[:-1]), sizes, axis=0)
            distinct, back = np.unique(i, return_inverse=True)
            order = np.argsort(back, kind="stable")
            first = np.searchsorted(back[order], np.arange(len(distinct)))
            for weights, seen, step in (
                (fm.linear, seen_linear, error * x),
                (fm.factors, seen_factors, (error * x)[:, None] * (total - scaled)),
            ):
                gradient = np.add.reduceat(step[order], first) + penalty * weights[distinct]
                seen[distinct] += gradient * gradient
                weights[distinct] -= rate * gradient / np.sqrt(seen[distinct])
    return fm


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 8192) -> FactorisationMachine:
    """Fit on at most ``sample`` labelled texts, those with the least hashes of their id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; NULL is left out). Of
    documents that share an id, one is learned from. Without any labelled text
    every text scores the same.
    """
    marked = labels.select("doc_id", "quality").where("quality is not null and doc_id is not null")
    marked = marked.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = 1.2 * sample / max(marked.count(), 1)
    if share < 1:  # spares the sort below all rows that cannot be among the least
        marked = marked.where(F.xxhash64("doc_id") < int((2 * share - 1) * 2**63))
    marked = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(WHITE_SPACE)
        for block in blocks(batches):
            bounds, index, value = features(block["text"], reader)
            cut = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [block["place"], block["quality"], cut(index.astype(np.int32)), cut(value)], ["place", "quality", "features", "amounts"]
            )

    rows = (
        docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id")  # at most ``sample`` short rows
        .select(F.xxhash64("doc_id").alias("place"), F.col("quality").cast("int"), "text")
        .mapInArrow(run, "place long, quality int, features binary, amounts binary")
        .groupBy("place").agg(F.min(F.struct("quality", "features", "amounts")).alias("row"))
        .select("place", "row.*").toArrow().to_pandas().sort_values("place")  # the same order, and model, on every run
    )
    index = [np.frombuffer(x, np.int32) for x in rows["features"]]
    value = [np.frombuffer(x, np.float32) for x in rows["amounts"]]
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in index], dtype=np.int64)]).astype(np.int64)
    flat = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
    return fit(bounds, flat(index, np.int32), flat(value, np.float32), rows["quality"].to_numpy(float))


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; NULL counts as empty, repeated rows stay."""
    shared = docs.sparkSession.sparkContext.broadcast((model.bias, model.linear, model.factors))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, fm = WordReader(WHITE_SPACE), FactorisationMachine(*shared.value)
        for block in blocks(batches):
            logits = fm.logits(*features(block["text"], reader)).astype(float)
            yield pa.RecordBatch.from_arrays([block["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(logits, -500, 500))))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and prediction for every document.

    A fifth of the documents, by a checksum of their id, never serves for
    learning, so their scores measure the model.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
