"""Epidemics that ran alike: the nearest case curve of every place under time warping.

Warping lets a curve run somewhat earlier, later, faster or slower. Comparing
two curves that way is dear, but a cheap bound tells for most pairs that they
cannot be nearest. Curves are kept in blocks of similar ones: the nearest curve
in the own block gives each place a first bound, and only blocks whose outlines
come close enough are compared further. The result is exact.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiwatch.functions.names import standardize
from epiwatch.session import ensure_checkpoint_dir

# The Python functions this module runs inside tasks are shipped to the
# executors by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Curves in a block, rows of a block that are bounded at once, and pairs of curves that are warped at once.
BLOCK, ROWS, CHUNK = 2048, 32, 1 << 13


def case_curves(panel: DataFrame) -> DataFrame:
    """``(entity, curve)``: each place's new cases by week, in thousandths of its greatest week.

    Weeks end on the panel's latest day and every 7 days before; all curves
    have the same number of them. Levels are the greatest counts reported so
    far. Places without cases have no curve.
    """
    rows = standardize(panel.select("entity", "date", "confirmed")).where("date is not null")
    first, latest = rows.agg(F.min("date"), F.max("date")).first()
    weeks = 0 if latest is None else ((latest - first).days + 1) // 7
    back = F.least(F.floor(F.datediff(F.lit(latest), "date") / 7), F.lit(weeks)).cast("int")
    levels = rows.groupBy("entity", back.alias("back")).agg(F.max("confirmed").alias("level"))
    known = levels.groupBy("entity").agg(F.collect_list(F.struct("back", "level")).alias("known"))
    level = "coalesce(array_max(transform(filter(known, x -> x.back >= {k}), x -> x.level)), 0)"
    cases = f"transform(array_repeat(0, {weeks}), (_, i) -> {level.format(k=f'{weeks} - 1 - i')} - {level.format(k=f'{weeks} - i')})"
    peaks = known.select("entity", F.expr(cases).alias("cases")).withColumn("peak", F.array_max("cases")).where("peak > 0")
    return peaks.select("entity", F.expr("transform(cases, c -> cast(1000 * c div peak AS INT))").alias("curve"))


def warped_distance(a: np.ndarray, b: np.ndarray, band: int) -> np.ndarray:
    """The least sum of differences between the curves in each row of ``a`` and ``b``.

    The curves are aligned from their first to their last weeks; paired weeks
    lie at most ``band`` apart.
    """
    n, weeks = a.shape
    a, b = (np.ascontiguousarray(x.T, np.int32) for x in (a, b))
    far = np.iinfo(np.int32).max // 2
    above = np.full((weeks + 1, n), far, np.int32)
    above[0] = 0
    for i in range(weeks):
        row = np.full((weeks + 1, n), far, np.int32)
        for j in range(max(0, i - band), min(weeks, i + band + 1)):
            cell = np.minimum(above[j], above[j + 1], out=row[j + 1])
            np.minimum(cell, row[j], out=cell)
            step = a[i] - b[j]
            cell += np.abs(step, out=step)
        above = row
    return above[weeks].astype(np.int64)


def outlines(curves: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest value of each curve within ``band`` weeks of every week."""
    weeks = curves.shape[1]
    near = [curves[:, max(0, i - band) : i + band + 1] for i in range(weeks)]
    near[0], near[-1] = curves[:, :1], curves[:, -1:]  # first weeks are always paired, and so are last ones
    return np.stack([x.min(1) for x in near], 1), np.stack([x.max(1) for x in near], 1)


def bounds(a: np.ndarray, b: np.ndarray, band: int) -> np.ndarray:
    """How far each curve of ``a`` and each of ``b`` leave each other's outline: never more than their distance."""
    kind = np.int16 if 1000 * a.shape[1] <= np.iinfo(np.int16).max else np.int32  # small numbers are compared faster
    (a, a_low, a_high), (b, b_low, b_high) = (
        [np.ascontiguousarray(x.T, kind) for x in (curves, *outlines(curves, band))] for curves in (a, b)
    )
    found = np.empty((a.shape[1], b.shape[1]), kind)
    for at in range(0, len(found), ROWS):
        rows = slice(at, at + ROWS)
        one, other, over, under, none = (np.zeros_like(found[rows]) for _ in range(5))
        for week in range(len(a)):
            for total, high, low in (
                (one, (a[week, rows, None], b_high[week]), (b_low[week], a[week, rows, None])),
                (other, (b[week], a_high[week, rows, None]), (a_low[week, rows, None], b[week])),
            ):
                np.maximum(np.subtract(*high, out=over), np.subtract(*low, out=under), out=over)
                total += np.maximum(over, none, out=over)
        np.maximum(one, other, out=found[rows])
    return found


def nearest(
    queries: np.ndarray, curves: np.ndarray, own: np.ndarray, best: np.ndarray, band: int, bound: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest of ``curves`` to each query, as far as it can compete with the distance ``best``.

    ``own`` is each query's own place among the curves, or -1; of equal ones
    the first wins. ``bound`` holds their ``bounds`` if known. Returns the
    distances, the places (-1: none) and how many pairs were warped.
    """
    bound = bounds(queries, curves, band) if bound is None else bound
    best, place, warped = best.copy(), np.full(len(queries), -1), 0

    def warp(q: np.ndarray, c: np.ndarray) -> None:
        nonlocal warped
        rival = (bound[q, c] <= best[q]) & (c != own[q])
        q, c = q[rival], c[rival]
        if not len(q):
            return
        warped += len(q)
        distance = np.concatenate([
            warped_distance(queries[q[at : at + CHUNK]], curves[c[at : at + CHUNK]], band) for at in range(0, len(q), CHUNK)
        ])
        order = np.lexsort((c, distance, q))
        order = order[np.diff(q[order], prepend=-1) > 0]  # the best of each query
        q, c, distance = q[order], c[order], distance[order]
        won = (distance < best[q]) | ((distance == best[q]) & ((place[q] < 0) | (c < place[q])))
        best[q[won]], place[q[won]] = distance[won], c[won]

    # The most promising curves first: they rule out most others.
    some = min(4, len(curves))
    first = np.argpartition(bound, some - 1, axis=1)[:, :some]
    warp(np.repeat(np.arange(len(queries)), some), first.ravel())
    rival = bound <= best[:, None]
    np.put_along_axis(rival, first, False, 1)
    q, c = np.nonzero(rival)
    order = np.argsort(q * (1 << 32) + bound[q, c])
    q, c = q[order], c[order]
    rank = np.arange(len(q)) - np.searchsorted(q, np.arange(len(queries)))[q]
    for least, most in ((0, 8), (8, 40), (40, len(curves))):
        turn = (rank >= least) & (rank < most)
        warp(q[turn], c[turn])
    return best, place, warped


def similar_case_curves(panel: DataFrame, band: int = 4) -> DataFrame:
    """For each place the one whose epidemic ran most alike.

    ``distance`` is that of ``warped_distance`` between their ``case_curves``;
    of equally near places the least name wins. Both are NULL if there is no
    other place. Places with the same curve are compared with others once.
    """
    ensure_checkpoint_dir(panel.sparkSession)
    alike = Window.partitionBy("curve").orderBy(F.asc_nulls_last("entity"))
    first, following = F.first("entity").over(alike), F.lead("entity").over(alike)
    places = case_curves(panel).select("entity", "curve", first.alias("first"), following.alias("following"))
    twin = F.when(F.col("entity").eqNullSafe(F.col("first")), F.col("following")).otherwise(F.col("first"))
    places = places.select("entity", "curve", "first", twin.alias("twin")).checkpoint()
    curves = places.where("entity <=> first").select("entity", "curve", F.col("twin").isNotNull().alias("shared"))
    number = max(1, -(-curves.count() // BLOCK))
    # Similar curves share a block: those that reach half of their cases, and then a quarter, at the same time.
    done = "size(filter(transform(curve, (_, i) -> aggregate(slice(curve, 1, i + 1), 0, (s, c) -> s + c)), s -> {n} * s < aggregate(curve, 0, (s, c) -> s + c)))"
    dealt = curves.repartitionByRange(number, F.expr(done.format(n=2)), F.expr(done.format(n=4)), "entity").withColumn("part", F.spark_partition_id())

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, count = None, 0
        for frame in frames:
            held = frame if held is None else pd.concat([held, frame])
            while len(held) >= BLOCK:
                yield packed(held[:BLOCK], count)
                held, count = held[BLOCK:], count + 1
        if held is not None and len(held):
            yield packed(held, count)

    def packed(rows: pd.DataFrame, count: int) -> pd.DataFrame:
        rows = rows.sort_values("entity")
        values = np.stack(rows["curve"].to_numpy()).astype(np.int64)
        start = np.where(rows["shared"], 0, np.iinfo(np.int64).max // 4)  # places that share a curve are 0 apart
        best, place, _ = nearest(values, values, np.arange(len(values)), start, band)
        names = rows["entity"].tolist()
        low, high = outlines(values, band)
        return pd.DataFrame({
            "block": [f"{rows['part'].iloc[0]}/{count}"], "names": [names], "curves": [values.astype(np.int16).tobytes()],
            "best": [best], "found": [[names[p] if p >= 0 else None for p in place]],
            "low": [values.min(0)], "high": [values.max(0)], "low_near": [low.min(0)], "high_near": [high.max(0)],
        })

    schema = ("block string, names array<string>, curves binary, best array<long>, found array<string>, "
              "low array<long>, high array<long>, low_near array<long>, high_near array<long>")
    blocks = dealt.mapInPandas(fill, schema).checkpoint()
    # Outlines alone tell which blocks may hold a nearer curve.
    outline = ["block", "low", "high", "low_near", "high_near", F.array_max("best").alias("worst")]
    a, b = (blocks.select(*outline).toDF(*[f"{c}_{side}" for c in ("block", "low", "high", "low_near", "high_near", "worst")]) for side in "ab")
    apart = "aggregate(transform(low_{0}, (v, i) -> greatest(v - high_near_{1}[i], low_near_{1}[i] - high_{0}[i], 0L)), 0L, (s, d) -> s + d)"
    near = f"greatest({apart.format('a', 'b')}, {apart.format('b', 'a')}) <= greatest(worst_a, worst_b)"
    pairs = a.join(b, F.expr(f"block_a < block_b AND {near}")).select("block_a", "block_b")
    sides = [blocks.select(*[F.col(c).alias(f"{c}_{side}") for c in ("block", "names", "curves", "best")]) for side in "ab"]

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                a, b = (
                    (np.asarray(names, object), np.frombuffer(data, np.int16).reshape(len(names), -1).astype(np.int64), np.asarray(best))
                    for names, data, best in ((row.names_a, row.curves_a, row.best_a), (row.names_b, row.curves_b, row.best_b))
                )
                bound = bounds(a[1], b[1], band)
                for (names, mine, known), (others, theirs, _), least in ((a, b, bound), (b, a, np.ascontiguousarray(bound.T))):
                    best, place, _ = nearest(mine, theirs, np.full(len(mine), -1), known, band, least)
                    hit = np.flatnonzero(place >= 0)
                    if len(hit):
                        yield pd.DataFrame({"entity": names[hit], "similar_entity": others[place[hit]], "distance": best[hit]})

    found = "entity string, similar_entity string, distance long"
    # Comparing takes far longer than moving, so the pairs are dealt over many tasks.
    both = pairs.join(sides[0], "block_a").join(sides[1], "block_b").repartition(8 * number, "block_a", "block_b")
    across = both.drop("block_a", "block_b").mapInPandas(compare, found)
    within = blocks.select(F.inline(F.arrays_zip("names", "found", "best"))).toDF("entity", "similar_entity", "distance")
    best = F.min(F.when(F.col("similar_entity").isNotNull(), F.struct("distance", "similar_entity")))
    others = across.unionByName(within).groupBy(F.col("entity").alias("leader")).agg(best.alias("other"))
    same = F.when(F.col("twin").isNotNull(), F.struct(F.lit(0).cast("long").alias("distance"), F.col("twin").alias("similar_entity")))
    nearer = places.join(others, F.col("first").eqNullSafe(F.col("leader")))
    return nearer.select("entity", F.least("other", same).alias("best")).select("entity", "best.similar_entity", "best.distance")
