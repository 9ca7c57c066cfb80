"""Counties near each other: new cases around a county, and outbreaks across counties.

Nearby positions are found without comparing all of them: each is a point on
the unit sphere, the sphere lies in a lattice of cubes whose edge is the
search radius, and only points in neighbouring cubes are compared. Cubes have
no seams, so the poles and the date line need no special care. Counties that
share a position are merged before the comparison. Outbreaks need no pairs of
counties at all: in cubes so small that all their points lie within the radius
of each other, the cubes are linked instead.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiwatch.operators.graph import connected_components
from epiwatch.operators.summaries import WEEK_ORIGIN
from epiwatch.session import ensure_checkpoint_dir

EARTH_RADIUS_KM = 6371.0

# Reference SQL (DuckDB): each county's position and the great-circle distance of two of them.
_POSITION_CTE = """
position AS (
    SELECT uid, lat, lon FROM county_daily
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY date DESC, lat DESC NULLS LAST, lon DESC NULLS LAST) = 1
),
located AS (SELECT * FROM position WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)),
near AS (
    SELECT a.uid, b.uid AS other FROM located a, located b
    WHERE 2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(a.lat - b.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)))) <= 100
)"""

COUNTY_SURROUNDING_CASES_SQL = f"""
WITH {_POSITION_CTE.strip()},
weekly AS (
    SELECT uid, max(confirmed) - coalesce(max(confirmed) FILTER (
        WHERE date <= (SELECT max(date) FROM county_daily) - INTERVAL 7 DAY), 0) AS week_cases
    FROM county_daily GROUP BY uid
)
SELECT w.uid, any_value(w.week_cases) AS week_cases,
       count(*) FILTER (WHERE n.other <> w.uid) AS neighbour_count,
       CAST(coalesce(sum(o.week_cases) FILTER (WHERE n.other <> w.uid), 0) AS BIGINT) AS neighbour_week_cases
FROM weekly w JOIN near n ON n.uid = w.uid JOIN weekly o ON o.uid = n.other
GROUP BY w.uid"""

COUNTY_OUTBREAKS_SQL = f"""
WITH RECURSIVE {_POSITION_CTE.strip()},
weeks AS (
    SELECT uid, CAST(floor((date - DATE '2023-03-01') / 7) AS INTEGER) AS week, max(confirmed) AS level
    FROM county_daily GROUP BY 1, 2
),
calendar AS (SELECT uid, unnest(generate_series(min(week), max(week)))::INTEGER AS week FROM weeks GROUP BY uid),
levels AS (
    SELECT c.uid, c.week, max(w.level) OVER (PARTITION BY c.uid ORDER BY c.week) AS level
    FROM calendar c LEFT JOIN weeks w ON w.uid = c.uid AND w.week = c.week
),
cases AS (
    SELECT uid, week, level - lag(level) OVER u AS cases,
           lag(level) OVER u - coalesce(lag(level, 2) OVER u, 0) AS before
    FROM levels WINDOW u AS (PARTITION BY uid ORDER BY week)
),
surge AS (SELECT c.* FROM cases c JOIN located USING (uid) WHERE cases >= 10 AND cases >= 1.5 * before),
link AS (
    SELECT a.uid, a.week, b.uid AS uid2, b.week AS week2 FROM surge a JOIN surge b
    ON (a.uid = b.uid AND abs(a.week - b.week) <= 1)
       OR (a.week = b.week AND EXISTS (SELECT 1 FROM near n WHERE n.uid = a.uid AND n.other = b.uid))
),
reach AS (
    SELECT uid, week, uid AS root_uid, week AS root_week FROM surge
    UNION
    SELECT l.uid2, l.week2, r.root_uid, r.root_week FROM reach r JOIN link l ON l.uid = r.uid AND l.week = r.week
),
member AS (SELECT uid, week, min((root_week, root_uid)) AS root FROM reach GROUP BY uid, week)
SELECT DATE '2023-03-01' + 7 * min(m.week) AS first_week, arg_min(m.uid, (m.week, m.uid)) AS first_uid,
       DATE '2023-03-01' + 7 * max(m.week) AS last_week, count(DISTINCT m.uid) AS county_count,
       CAST(sum(s.cases) AS BIGINT) AS cases
FROM member m JOIN surge s USING (uid, week)
GROUP BY m.root"""


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two positions in degrees (haversine, exact for short distances)."""
    half = lambda a, b: F.sin((F.radians(a) - F.radians(b)) / 2)
    across = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    chord = half(lat1, lat2) * half(lat1, lat2) + across * half(lon1, lon2) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))


def cubes(edge: float) -> dict[str, Column]:
    """The cube of edge ``edge`` (Earth's radius is 1) that holds the position ``lat``, ``lon``, by axis."""
    phi, lam = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(phi) * F.cos(lam), "y": F.cos(phi) * F.sin(lam), "z": F.sin(phi)}
    return {k: F.floor(v / edge) for k, v in axes.items()}


def chord(radius_km: float) -> float:
    """The straight line through the sphere between points ``radius_km`` apart (Earth's radius is 1)."""
    return 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)


def pairs_within(points: DataFrame, radius_km: float) -> DataFrame:
    """``(id, other)`` for all points at most ``radius_km`` apart, each with itself too.

    ``points`` has unique ``id`` and ``lat``, ``lon`` in degrees; its further
    columns come along for the other point, so that they can be summed
    without moving the pairs. Two points that close differ by no more than
    one cube along each axis.
    """
    # A little more than the straight line, so that rounding never loses a pair.
    axes = cubes(chord(radius_km) * (1 + 1e-9) + 1e-12)
    more = [c for c in points.columns if c not in ("id", "lat", "lon")]
    placed = points.select("id", "lat", "lon", *more, *[v.alias(k) for k, v in axes.items()])
    around = placed.drop(*more)
    for axis in axes:
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    others = placed.select(F.col("id").alias("other"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), *more, *axes)
    near = distance_km(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2")) <= radius_km
    return around.join(others, [*axes]).where(near).select("id", "other", *more)


def linked_cubes(surges: DataFrame, radius_km: float) -> DataFrame:
    """``(a, b)``: cubes of one week of which some points lie at most ``radius_km`` apart.

    ``surges`` has ``node``, a week and a cube, and ``lat``, ``lon``. Cubes
    are those of ``county_outbreaks``, so linked ones are at most two apart
    along each axis.
    """
    point = F.struct("lat", "lon")
    held = surges.groupBy("node").agg(F.collect_set(point).alias("points"))
    around = held.select(F.col("node").alias("a"), "node.*")
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 2, F.col(axis) + 2)))
    pairs = around.select("a", F.struct("week", "x", "y", "z").alias("b")).where("a < b")
    pairs = pairs.join(held.select(F.col("node").alias("b"), F.col("points").alias("theirs")), "b")
    pairs = pairs.join(held.select(F.col("node").alias("a"), F.col("points").alias("mine")), "a")
    near = lambda p, q: distance_km(p["lat"], p["lon"], q["lat"], q["lon"]) <= radius_km
    return pairs.where(F.exists("mine", lambda p: F.exists("theirs", lambda q: near(p, q)))).select("a", "b")


def county_positions(counties: DataFrame) -> DataFrame:
    """``(uid, lat, lon)`` of all counties with a position.

    The position is that of the county's latest report, the greatest where
    several differ. NULL or 0/0 coordinates stand for none.
    """
    # A county has few positions: their latest days are found by hash, without sorting all reports.
    days = counties.groupBy("uid", "lat", "lon").agg(F.max("date").alias("date"))
    at = days.groupBy("uid").agg(F.max(F.struct("date", "lat", "lon")).alias("at")).select("uid", "at.lat", "at.lon")
    return at.where("lat is not null and lon is not null and not (lat = 0 and lon = 0)")


def county_surrounding_cases(counties: DataFrame, radius_km: float = 100.0, days: int = 7) -> DataFrame:
    """New cases of the last ``days`` days in each county and in the counties around it.

    New cases are the rise of a county's greatest cumulative count over the
    one known ``days`` days before the feed's latest day, so repeats and
    downward corrections do not count. Neighbours of any state count if they
    lie at most ``radius_km`` away; a county without neighbours has 0 cases
    around it, one without a position is left out.
    """
    before = F.date_sub(counties.select(F.max("date")).scalar(), days)
    earlier = F.coalesce(F.max(F.when(F.col("date") <= before, F.col("confirmed"))), F.lit(0))
    cases = counties.groupBy("uid").agg((F.max("confirmed") - earlier).alias("week_cases"))
    located = county_positions(counties)
    # Counties that share a position have the same site, the least of them.
    sites = located.groupBy("lat", "lon").agg(F.min("uid").alias("site"))
    placed = located.join(sites, ["lat", "lon"]).join(cases, "uid")
    sites = placed.groupBy(F.col("site").alias("id")).agg(
        F.first("lat").alias("lat"), F.first("lon").alias("lon"),
        F.count(F.lit(1)).alias("counties"), F.sum("week_cases").alias("cases"),
    )
    around = (
        pairs_within(sites, radius_km)
        .groupBy(F.col("id").alias("site"))
        .agg(F.sum("counties").alias("counties"), F.sum("cases").alias("cases"))
    )
    return placed.join(around, "site").select(
        "uid",
        "week_cases",
        (F.col("counties") - 1).alias("neighbour_count"),
        (F.col("cases") - F.col("week_cases")).alias("neighbour_week_cases"),
    )


def county_surges(
    counties: DataFrame, min_cases: int = 10, min_growth: float = 1.5, origin: dt.date = WEEK_ORIGIN
) -> DataFrame:
    """``(uid, week, cases)`` of all weeks in which a county's new cases surged.

    Weeks are numbered from ``origin``. A surge is a week with at least
    ``min_cases`` new cases and ``min_growth`` times those of the week
    before. The week of a county's first report never is one, since its cases
    may have come up over any time before.
    """
    week = F.floor(F.datediff("date", F.lit(origin)) / 7).cast("int").alias("week")
    ordered = Window.partitionBy("uid").orderBy("week")
    levels = counties.groupBy("uid", week).agg(F.max("confirmed").alias("level"))
    levels = levels.withColumn("level", F.max("level").over(ordered))
    # A week without reports has no new cases, so only the weeks with reports need a row.
    last, known = F.lag("week").over(ordered), F.lag("level").over(ordered)
    rises = levels.select("uid", "week", (F.col("level") - known).alias("cases"), last.alias("last"),
                          (known - F.coalesce(F.lag("level", 2).over(ordered), F.lit(0))).alias("before"))
    before = F.when(F.col("last") == F.col("week") - 1, F.col("before")).otherwise(0)
    return rises.where((F.col("cases") >= min_cases) & (F.col("cases") >= min_growth * before)).select("uid", "week", "cases")


def county_outbreaks(
    counties: DataFrame,
    radius_km: float = 100.0,
    min_cases: int = 10,
    min_growth: float = 1.5,
    origin: dt.date = WEEK_ORIGIN,
) -> DataFrame:
    """Surging counties joined into outbreaks over neighbouring counties and weeks.

    Two surges belong together if they are of one county in consecutive
    weeks, or of counties at most ``radius_km`` apart in the same week; an
    outbreak is everything joined directly or through others. One row per
    outbreak, with its first and last week, the least county of its first
    week, its counties and their new cases. Counties without a position take
    no part.
    """
    ensure_checkpoint_dir(counties.sparkSession)
    # All points of a cube this small lie within the radius of each other, so surges in one cube and week are one node.
    cube = cubes(chord(radius_km) * (1 - 1e-9) / math.sqrt(3))
    places = county_positions(counties).select("uid", "lat", "lon", *[v.alias(k) for k, v in cube.items()])
    surges = county_surges(counties, min_cases, min_growth, origin).join(places, "uid")
    surges = surges.select("uid", "week", "cases", "lat", "lon", F.struct("week", *cube).alias("node")).checkpoint()
    later = F.lead("node").over(Window.partitionBy("uid").orderBy("week"))
    next_week = surges.select(F.col("node").alias("a"), later.alias("b")).where("b.week = a.week + 1").distinct()
    alone = surges.select(F.col("node").alias("a"), F.col("node").alias("b")).distinct()
    found = connected_components(linked_cubes(surges, radius_km).union(next_week).union(alone))
    start = lambda week: F.date_add(F.lit(origin), 7 * week)
    return (
        surges.join(found, "node")
        .groupBy("root")
        .agg(
            F.min(F.struct("week", "uid")).alias("first"),
            F.max("week").alias("last"),
            F.countDistinct("uid").alias("county_count"),
            F.sum("cases").alias("cases"),
        )
        .select(
            start(F.col("first.week")).alias("first_week"), F.col("first.uid").alias("first_uid"),
            start(F.col("last")).alias("last_week"), "county_count", "cases",
        )
    )
