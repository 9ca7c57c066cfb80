"""Exact nearest vectors by inner product, through a vector-approximation file.

Each task reduces its vectors to coarse cells. A scan of the cells bounds each
score from both sides; exact products are then computed from the highest bound
down, until no vector left could still enter a query's result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CELL = 4  # integers per cell
BLOCK = 4096  # vectors whose bounds are held at once
QUERY_BATCH = 1 << 14


def integer_vectors(column: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``floor(64 * x)`` of each usable vector, and which rows those are.

    Rows that are NULL or hold a NULL or non-finite component are left out.
    Vectors are cut or filled with zeros to ``width``, by default the longest.
    """
    column = column.cast(pa.list_(pa.float64()))
    offsets = column.offsets.to_numpy().astype(np.int64)
    values = column.values.to_numpy(zero_copy_only=False).astype(float)  # NULL becomes NaN
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
    rows = np.flatnonzero(~np.asarray(column.is_null()) & (bad[offsets[1:]] == bad[offsets[:-1]]))
    sizes = (offsets[1:] - offsets[:-1])[rows]
    width = int(sizes.max(initial=0)) if width is None else width
    at = offsets[:-1][rows, None] + np.arange(width)
    inside = np.arange(width) < sizes[:, None]
    return np.where(inside, np.floor(64 * values[np.minimum(at, max(len(values) - 1, 0))]) if len(values) else 0.0, 0.0), rows


def best_scores(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query places, vector places and scores that may belong to the ``k`` best of each query.

    ``floor`` is the score that a query's result needs at least; scores equal
    to it are kept, as ties may go to smaller ids.
    """
    cells = np.floor(vectors / CELL) * CELL + (CELL - 1) / 2
    about = queries.astype(np.float32) @ cells.T.astype(np.float32)
    slack = np.abs(queries).sum(1) * (CELL - 1) / 2 + 1 + 1e-5 * np.abs(queries).sum(1) * np.abs(cells).max(initial=0)
    own = query_ids[:, None] == ids[None, :]
    about[own] = -np.inf

    def exact(q: np.ndarray, v: np.ndarray) -> np.ndarray:
        return np.concatenate([np.einsum("ij,ij->i", queries[q[s : s + 65536]], vectors[v[s : s + 65536]]) for s in range(0, max(len(q), 1), 65536)])

    if vectors.shape[0] > k:  # the highest bounds first: their kth score rules out most others
        first = np.argpartition(-about, k - 1, axis=1)[:, :k]
        q = np.repeat(np.arange(len(queries)), k)
        sure = exact(q, first.ravel()).reshape(-1, k)
        sure[np.take_along_axis(own, first, 1)] = -np.inf
        floor = np.maximum(floor, sure.min(1))
    q, v = np.nonzero((about + slack[:, None] >= floor[:, None]) & ~own)
    scores = exact(q, v)
    keep = scores >= floor[q]
    return q[keep], v[keep], scores[keep]


def _nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` best vectors for one batch of queries within each partition of ``vectors``."""
    kind = np.int32 if np.abs(queries).max(initial=0) < 1 << 31 else np.int64
    shared = vectors.sparkSession.sparkContext.broadcast((queries.astype(kind), query_ids))  # at most QUERY_BATCH rows

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, query_ids = shared.value
        queries = queries.astype(float)
        n = len(queries)
        query, vec, score, floor = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.full(n, -np.inf)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                block, rows = integer_vectors(part["embedding"], queries.shape[1])
                ids = part["vec_id"].to_numpy(zero_copy_only=False)[rows].astype(np.int64)
                for a in range(0, n, 1024):
                    q, v, s = best_scores(queries[a : a + 1024], query_ids[a : a + 1024], block, ids, k, floor[a : a + 1024])
                    query, vec, score = np.append(query, q + a), np.append(vec, ids[v]), np.append(score, s)
                order = np.lexsort((vec, -score, query))
                query, vec, score = query[order], vec[order], score[order]
                rank = np.arange(len(query)) - np.searchsorted(query, query)
                query, vec, score, rank = query[rank < k], vec[rank < k], score[rank < k], rank[rank < k]
                floor[query[rank == k - 1]] = score[rank == k - 1]
        yield pa.RecordBatch.from_arrays([pa.array(query_ids[query]), pa.array(vec), pa.array(score.astype(np.int64))], ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(run, "query_id long, vec_id long, score long")


def exact_search(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` highest integer inner products of each query with all other vectors.

    Queries are the rows of ``vectors`` (``vec_id``, ``embedding``) for which
    ``is_query`` holds; they travel to the executors in batches of bounded
    size, each of which reads the vectors once. Ties go to the smaller id.
    Rows without an id or a usable vector take no part, and a query is never
    its own neighbour. A repeated row counts once for each copy as a
    neighbour, and once as a query.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding").where("vec_id is not null and embedding is not null")
    queries, last, found = vectors.where(is_query).dropDuplicates(["vec_id"]), None, []
    while True:
        rest = queries if last is None else queries.where(F.col("vec_id") > last)
        batch = rest.orderBy("vec_id").limit(QUERY_BATCH).toArrow().combine_chunks()
        if batch.num_rows == 0:
            break
        ids = batch["vec_id"].to_numpy()
        last = int(ids[-1])
        usable, rows = integer_vectors(batch["embedding"].combine_chunks())
        if len(rows):
            found.append(_nearest(usable, ids[rows], vectors, k))
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return every.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbour_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return exact_search(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
