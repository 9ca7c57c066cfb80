"""How fast cases spread: reproduction numbers, outliers in growth, phases, similar curves.

All of these read a place's level: the greatest cumulative count reported on
or before a day. Repeated rows do not change it, missing days carry it on and
downward corrections fake no fall. Repeats are combined before the shuffle, so
a place's series is bounded by the calendar whatever the input volume.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiwatch.functions.names import standardize

# The Python functions this module runs inside tasks are shipped to the
# executors by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Share of the cases that one case causes 1, 2, ... days later.
INFECTIVITY = tuple(w / 16 for w in (1, 2, 3, 4, 3, 2, 1))

# Reference SQL (DuckDB): each place's level on every day from its first to its last.
LEVELS_CTE = """
renamed AS (
    SELECT CASE entity WHEN 'US' THEN 'USA' WHEN 'Korea' THEN 'South Korea' ELSE entity END AS entity,
           date, confirmed, region
    FROM country_daily
),
days AS (
    SELECT entity, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM renamed GROUP BY entity
),
reports AS (SELECT entity, date, max(confirmed) AS confirmed FROM renamed GROUP BY entity, date),
levels AS (
    SELECT d.entity, d.date, max(r.confirmed) OVER (PARTITION BY d.entity ORDER BY d.date) AS level,
           min(d.date) OVER (PARTITION BY d.entity) AS first_date,
           max(d.date) OVER (PARTITION BY d.entity) AS last_date
    FROM days d LEFT JOIN reports r ON r.entity = d.entity AND r.date = d.date
)"""

REPRODUCTION_NUMBER_SQL = f"""
WITH {LEVELS_CTE.strip()},
cases AS (
    SELECT entity, date, first_date, level - lag(level) OVER (PARTITION BY entity ORDER BY date) AS cases FROM levels
),
pressures AS (
    SELECT *, (1 * lag(cases, 1) OVER p + 2 * lag(cases, 2) OVER p + 3 * lag(cases, 3) OVER p + 4 * lag(cases, 4) OVER p
               + 3 * lag(cases, 5) OVER p + 2 * lag(cases, 6) OVER p + 1 * lag(cases, 7) OVER p) / 16 AS pressure
    FROM cases WINDOW p AS (PARTITION BY entity ORDER BY date)
),
weekly AS (
    SELECT entity, date, first_date, CAST(sum(cases) OVER w AS BIGINT) AS cases_7d, sum(pressure) OVER w AS pressure
    FROM pressures WINDOW w AS (PARTITION BY entity ORDER BY date ROWS 6 PRECEDING)
)
SELECT entity, date, cases_7d, cases_7d / nullif(pressure, 0) AS reproduction_number
FROM weekly WHERE date >= first_date + 14"""

PLACE_GROWTH_OUTLIERS_SQL = f"""
WITH {LEVELS_CTE.strip()},
growth AS (
    SELECT entity, last_date AS latest_date,
           (max(level) - max(level) FILTER (WHERE date <= last_date - 7))
           / nullif(max(level) FILTER (WHERE date <= last_date - 7)
                    - max(level) FILTER (WHERE date <= last_date - 14), 0) AS growth
    FROM levels GROUP BY entity, last_date
),
placed AS (
    SELECT g.*, (SELECT max(region) FROM renamed r WHERE r.entity = g.entity AND r.date = g.latest_date) AS region
    FROM growth g WHERE growth IS NOT NULL
)
SELECT entity, region, latest_date, growth, region_median
FROM (SELECT *, median(growth) OVER (PARTITION BY region) AS region_median FROM placed)
WHERE growth > 2 * region_median"""


def daily_levels(panel: DataFrame) -> DataFrame:
    """``(entity, date, level, first_date, last_date)`` for every day of each renamed place's series."""
    place = Window.partitionBy("entity")
    by_day = place.orderBy("date")
    reports = standardize(panel.select("entity", "date", "confirmed")).where("date is not null")
    levels = reports.groupBy("entity", "date").agg(F.max("confirmed").alias("level")).select(
        "entity",
        F.max("level").over(by_day).alias("level"),
        F.min("date").over(place).alias("first_date"),
        F.max("date").over(place).alias("last_date"),
        F.sequence("date", F.coalesce(F.date_sub(F.lead("date").over(by_day), 1), "date")).alias("days"),
    )
    return levels.select("entity", F.explode("days").alias("date"), "level", "first_date", "last_date")


def reproduction_number(panel: DataFrame, infectivity: Sequence[float] = INFECTIVITY) -> DataFrame:
    """How many further cases each case causes, per place and day.

    ``infectivity`` holds the share of those cases that appear 1, 2, ... days
    later. A day's pressure is the earlier cases weighted by it;
    ``reproduction_number`` divides the cases of the 7 days ending on the day
    by their summed pressure, so a steady number of cases gives 1. It is NULL
    if there was no pressure. A place's first days, whose pressure would
    reach back before its series, have no row.
    """
    by_day = Window.partitionBy("entity").orderBy("date")
    # The cases of any 7 days are one difference of levels, so no day is summed twice.
    week = lambda back: F.lag("level", back).over(by_day) - F.lag("level", back + 7).over(by_day)
    pressure = sum((week(s) * F.lit(float(share)) for s, share in enumerate(infectivity, start=1)), F.lit(0.0))
    rows = daily_levels(panel).select("entity", "date", "first_date", week(0).alias("cases_7d"), pressure.alias("pressure"))
    ratio = F.when(F.col("pressure") != 0, F.col("cases_7d") / F.col("pressure"))
    return rows.where(F.datediff("date", "first_date") >= 7 + len(infectivity)).select(
        "entity", "date", "cases_7d", ratio.alias("reproduction_number")
    )


def exact_medians(rows: DataFrame, by: str, value: str) -> DataFrame:
    """``(by, median)``: the exact median of ``value`` in each group, NULLs left out.

    An even number of values gives the mean of the middle two. No task ever
    holds a whole group: equal values are counted first, a fine histogram of
    those counts finds the bins with the middle ranks, and only the distinct
    values of these bins are put in order.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(by, value).agg(F.count("*").alias("n"))
    sign = F.when(F.col(value) < 0, -1).otherwise(1)
    counts = counts.withColumn("bin", F.floor(sign * F.log2(1 + F.abs(value)) * 65536))
    bins = counts.groupBy(by, "bin").agg(F.sum("n").alias("in_bin"))
    group = Window.partitionBy(by)
    bins = bins.select(
        F.col(by).alias("_by"), F.col("bin").alias("_bin"), "in_bin",
        (F.sum("in_bin").over(group.orderBy("bin")) - F.col("in_bin")).alias("before"),
        F.sum("in_bin").over(group).alias("total"),
    )
    middle = [F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)]  # ranks from 0
    holds = lambda rank, size: (rank >= F.col("before")) & (rank < F.col("before") + F.col(size))
    chosen = bins.where(holds(middle[0], "in_bin") | holds(middle[1], "in_bin"))
    near = counts.join(chosen, counts[by].eqNullSafe(F.col("_by")) & (F.col("bin") == F.col("_bin")))
    earlier = F.sum("n").over(Window.partitionBy(by, "bin").orderBy(value)) - F.col("n")
    ranked = near.withColumn("before", F.col("before") + earlier)
    low, high = (F.max(F.when(holds(rank, "n"), F.col(value))) for rank in middle)
    return ranked.groupBy(by).agg(((low + high) / 2).alias("median"))


def place_growth_outliers(panel: DataFrame, factor: float = 2.0) -> DataFrame:
    """Places whose latest week grew more than ``factor`` times as fast as their region's median place.

    ``growth`` compares the new cases of the 7 days up to a place's latest
    report with those of the 7 days before; 1 means no change. Places with a
    shorter history or without cases in the earlier week are left out. The
    region is that of the latest day (the greatest name if copies differ);
    places without one form a group of their own.
    """
    latest = F.max("date").over(Window.partitionBy("entity"))
    reports = standardize(panel.select("entity", "date", "confirmed", "region")).groupBy("entity", "date").agg(
        F.max("confirmed").alias("confirmed"), F.max("region").alias("region")
    )
    level = lambda back: F.max(F.when(F.datediff("latest_date", "date") >= back, F.col("confirmed")))
    per_place = reports.withColumn("latest_date", latest).groupBy("entity", "latest_date").agg(
        F.max(F.when(F.col("date") == F.col("latest_date"), F.col("region"))).alias("region"),
        level(0).alias("now"), level(7).alias("week"), level(14).alias("fortnight"),
    )
    grown = per_place.where(F.col("week") > F.col("fortnight")).select(
        "entity", "region", "latest_date",
        ((F.col("now") - F.col("week")) / (F.col("week") - F.col("fortnight"))).alias("growth"),
    )
    medians = exact_medians(grown, "region", "growth").toDF("of", "region_median")
    return (
        grown.join(medians, F.col("region").eqNullSafe(F.col("of")))
        .where(F.col("growth") > factor * F.col("region_median"))
        .select("entity", "region", "latest_date", "growth", "region_median")
    )


def steady_phases(growth: np.ndarray, penalty: float) -> list[int]:
    """Where each phase ends if ``growth`` is cut into runs of steady values.

    The cuts make the squared differences from each run's mean, plus
    ``penalty`` per run, sum to the least. Of sums within 1e-9 the fewest runs
    win, then the earliest cuts.
    """
    n = len(growth)
    # spread[i, j]: squared differences within growth[i:j] from its mean.
    ends, total, squares = np.arange(n + 1), np.append(0, np.cumsum(growth)), np.append(0, np.cumsum(growth**2))
    size = np.maximum(ends - ends[:n, None], 1)
    spread = squares - squares[:n, None] - (total - total[:n, None]) ** 2 / size
    spread = np.where(ends > ends[:n, None], np.maximum(spread, 0), np.inf)
    # rest[k][i]: the least spread of growth[i:] in exactly k runs.
    rest, sums = [np.append(np.full(n, np.inf), 0)], [np.inf]
    while len(rest) <= n and penalty * len(rest) <= min(sums) + 1e-9:  # more runs could still win
        rest.append(np.append((spread + rest[-1]).min(1), np.inf))
        sums.append(rest[-1][0] + penalty * (len(rest) - 1))
    runs = next(k for k, value in enumerate(sums) if value <= min(sums) + 1e-9)
    cuts, at, left = [], 0, min(sums) + 1e-9 - penalty * runs
    for k in range(runs, 0, -1):
        end = int(np.flatnonzero(spread[at] + rest[k - 1] <= left)[0])
        left -= spread[at, end]
        cuts.append(end)
        at = end
    return cuts


def place_wave_breaks(panel: DataFrame, penalty: float = 0.5) -> DataFrame:
    """Each place's epidemic divided into phases of steady growth or decline.

    Weeks are counted back from a place's latest day. A week's growth is the
    logarithm of its new cases (plus one) over those of the week before;
    ``steady_phases`` cuts the series, and a greater ``penalty`` gives fewer,
    longer phases. ``growth_factor`` is a phase's mean weekly factor: 1 is no
    change. Places with less than two weeks of history are left out. A place
    is one row of weekly values, so its work is bounded by the calendar.
    """
    by_day = Window.partitionBy("entity").orderBy("date")
    ends = daily_levels(panel).where(F.datediff("last_date", "date") % 7 == 0)
    weeks = ends.withColumn("cases", F.col("level") - F.lag("level").over(by_day))
    growth = F.log((F.col("cases") + 1) / (F.lag("cases").over(by_day) + 1))
    series = (
        weeks.select("entity", "date", growth.alias("growth"), "first_date")
        .where(F.datediff("date", "first_date") >= 14)
        .groupBy("entity")
        .agg(F.min("date").alias("first_end"), F.sort_array(F.collect_list(F.struct("date", "growth")))["growth"].alias("growth"))
    )

    def phases(frames):
        for frame in frames:
            rows = []
            for entity, first_end, values in zip(frame["entity"], frame["first_end"], frame["growth"], strict=True):
                start = 0
                for end in steady_phases(np.asarray(values, float), penalty):
                    rows.append((entity, first_end, start, end, math.exp(float(np.mean(values[start:end])))))
                    start = end
            yield pd.DataFrame(rows, columns=["entity", "first_end", "start", "end", "growth_factor"])

    schema = "entity string, first_end date, start int, end int, growth_factor double"
    return series.mapInPandas(phases, schema).select(
        "entity",
        F.date_add("first_end", 7 * F.col("start") - 6).alias("start_date"),
        F.date_add("first_end", 7 * F.col("end") - 7).alias("end_date"),
        "growth_factor",
    )
