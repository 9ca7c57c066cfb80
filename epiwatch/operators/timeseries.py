"""Time-series operators: series, day-on-day changes, rolling means, peaks.

Per-place windows partition by place and order by date. They run on the
cleaned panel, which has one row per place and day, so a window partition
holds at most one row per reporting day whatever the input volume: raw
duplicates (however hot) are collapsed by the partial aggregation of the
cleaning step before any window sees them.

The window's shuffle by place comes after the cleaning shuffle by (place,
day) on purpose. Deduplicating inside the place window would save that
shuffle but send every copy of a hot key to one task; the grouped
deduplication combines copies before they move.

Unpartitioned windows appear only on the world series, which has one row
per day and does not grow with the number of places.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiwatch.functions.rates import growth_ratio
from epiwatch.operators.cleaning import (
    CLEAN_COUNTY_CTE,
    CLEAN_PANEL_CTE,
    dedupe_counties,
    with_ctes,
)
from epiwatch.operators.ranking import latest_by
from epiwatch.operators.summaries import WEEK_ORIGIN, week_start

ENTITY_SERIES_SQL = with_ctes(
    CLEAN_PANEL_CTE, body="SELECT * FROM clean_panel WHERE entity = 'USA' ORDER BY date"
)

DAILY_SERIES_SQL = "SELECT * FROM world_daily ORDER BY date"

DEATH_GROWTH_SQL = """
SELECT date, new_deaths, prev_deaths,
       CASE WHEN prev_deaths IS NULL OR prev_deaths = 0 THEN 0.0
            ELSE new_deaths / prev_deaths * 100 END AS death_growth
FROM (SELECT date, new_deaths, lag(new_deaths) OVER (ORDER BY date) AS prev_deaths FROM world_daily)
ORDER BY date"""

DEATH_GROWTH_BY_ENTITY_SQL = with_ctes(
    CLEAN_PANEL_CTE,
    body="""SELECT entity, date, new_deaths, prev_deaths,
       CASE WHEN prev_deaths IS NULL OR prev_deaths = 0 THEN 0.0
            ELSE new_deaths / prev_deaths * 100 END AS death_growth
FROM (SELECT entity, date, new_deaths,
             lag(new_deaths) OVER (PARTITION BY entity ORDER BY date) AS prev_deaths
      FROM clean_panel)""",
)

DAILY_INCREASE_SQL = with_ctes(
    CLEAN_PANEL_CTE,
    body="""SELECT *, confirmed - lag(confirmed) OVER (PARTITION BY entity ORDER BY date) AS daily_increase
FROM clean_panel WHERE entity = 'USA' ORDER BY date""",
)

DAILY_INCREASE_ALL_SQL = with_ctes(
    CLEAN_PANEL_CTE,
    body="""SELECT entity, date, confirmed,
       confirmed - lag(confirmed) OVER (PARTITION BY entity ORDER BY date) AS daily_increase
FROM clean_panel""",
)

ROLLING_NEW_CASES_7D_SQL = with_ctes(
    CLEAN_PANEL_CTE,
    body="""SELECT entity, date,
       count(*) OVER w AS days_present,
       avg(new_cases) OVER w AS avg_new_cases
FROM clean_panel
WINDOW w AS (PARTITION BY entity ORDER BY date
             RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)""",
)

CUMULATIVE_REGRESSIONS_SQL = with_ctes(
    CLEAN_PANEL_CTE,
    body="""SELECT entity, date, confirmed, prev_confirmed, prev_confirmed - confirmed AS "drop"
FROM (SELECT entity, date, confirmed,
             lag(confirmed) OVER (PARTITION BY entity ORDER BY date) AS prev_confirmed
      FROM clean_panel)
WHERE confirmed < prev_confirmed""",
)

ENTITY_PEAK_DATES_SQL = with_ctes(
    CLEAN_PANEL_CTE,
    body="""SELECT entity, date AS peak_date, new_cases AS peak_new_cases FROM clean_panel
WHERE new_cases IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entity ORDER BY new_cases DESC, date) = 1""",
)

PEAK_VALUES_SQL = "SELECT max(new_cases) AS max_cases, max(new_deaths) AS max_deaths FROM world_daily"

PEAK_DATES_SQL = """
SELECT * FROM world_daily
WHERE new_cases = (SELECT max(new_cases) FROM world_daily)
   OR new_deaths = (SELECT max(new_deaths) FROM world_daily)"""

PEAK_MARKERS_SQL = """
SELECT date, new_cases,
       coalesce(new_cases = (SELECT max(new_cases) FROM world_daily)
                OR new_deaths = (SELECT max(new_deaths) FROM world_daily), false) AS is_peak
FROM world_daily"""

CASES_PEAK_DATE_SQL = """
SELECT date, new_cases FROM world_daily WHERE new_cases IS NOT NULL
ORDER BY new_cases DESC, date LIMIT 1"""

DEATHS_PEAK_DATE_SQL = """
SELECT date, new_deaths FROM world_daily WHERE new_deaths IS NOT NULL
ORDER BY new_deaths DESC, date LIMIT 1"""

COUNTY_DAILY_NEW_CASES_SQL = with_ctes(
    CLEAN_COUNTY_CTE,
    body="""SELECT uid, date, confirmed, deaths,
       confirmed - lag(confirmed) OVER (PARTITION BY uid ORDER BY date) AS new_cases,
       deaths - lag(deaths) OVER (PARTITION BY uid ORDER BY date) AS new_deaths
FROM clean_county""",
)

DOUBLING_TIME_SQL = with_ctes(
    CLEAN_PANEL_CTE,
    body="""SELECT l.entity, l.date AS latest_date, l.confirmed AS latest_confirmed, h.half_date,
       CAST(l.date - h.half_date AS INTEGER) AS doubling_days
FROM (SELECT entity, date, confirmed FROM clean_panel WHERE confirmed IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY entity ORDER BY date DESC) = 1) l
LEFT JOIN (SELECT p.entity, max(p.date) AS half_date
           FROM clean_panel p
           JOIN (SELECT entity, confirmed FROM clean_panel WHERE confirmed IS NOT NULL
                 QUALIFY row_number() OVER (PARTITION BY entity ORDER BY date DESC) = 1) t
             ON p.entity = t.entity
           WHERE 2 * p.confirmed <= t.confirmed AND t.confirmed > 0
           GROUP BY p.entity) h
  ON l.entity = h.entity""",
)

COUNTY_HOTSPOTS_SQL = with_ctes(
    CLEAN_COUNTY_CTE,
    body="""SELECT state, uid, admin2, latest_date, recent_mean, state_mean, recent_mean / state_mean AS ratio
FROM (
    SELECT c.*, avg(recent_mean) OVER (PARTITION BY state) AS state_mean
    FROM (
        SELECT uid, max(date) AS latest_date, avg(new_cases) AS recent_mean,
               min(state) FILTER (WHERE date = latest_date) AS state,
               min(admin2) FILTER (WHERE date = latest_date) AS admin2
        FROM (
            SELECT uid, state, admin2, date, max(date) OVER (PARTITION BY uid) AS latest_date,
                   confirmed - lag(confirmed) OVER (PARTITION BY uid ORDER BY date) AS new_cases
            FROM clean_county)
        WHERE date > latest_date - INTERVAL 7 DAY
        GROUP BY uid) c)
WHERE recent_mean > 0 AND recent_mean > 3.0 * state_mean""",
)

RECOVERY_LAG_SQL = with_ctes(
    CLEAN_PANEL_CTE,
    body="""SELECT c.entity, c.date AS cases_peak_date, r.date AS recoveries_peak_date,
       CAST(r.date - c.date AS INTEGER) AS lag_days
FROM (SELECT entity, date FROM clean_panel WHERE new_cases IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY entity ORDER BY new_cases DESC, date) = 1) c
LEFT JOIN (SELECT entity, date FROM clean_panel WHERE new_recovered IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY entity ORDER BY new_recovered DESC, date) = 1) r
  ON c.entity = r.entity""",
)

COUNTY_REPORTING_GAPS_SQL = """
WITH reported AS (SELECT DISTINCT uid, date FROM county_daily),
span AS (
    SELECT uid, min(date) AS first_date, max(date) AS last_date,
           arg_max(state, (date, state)) AS state
    FROM county_daily GROUP BY uid),
calendar AS (
    SELECT uid, state, CAST(unnest(generate_series(first_date, last_date, INTERVAL 1 DAY)) AS DATE) AS date
    FROM span),
missing AS (
    SELECT c.* FROM calendar c ANTI JOIN reported r ON c.uid = r.uid AND c.date = r.date)
SELECT state,
       DATE '2023-03-01' + CAST(7 * floor((date - DATE '2023-03-01') / 7) AS INTEGER) AS week_start,
       count(*) AS missing_days, count(DISTINCT uid) AS counties
FROM missing GROUP BY 1, 2"""

COUNTY_CORRECTION_DAYS_SQL = with_ctes(
    CLEAN_COUNTY_CTE,
    body="""SELECT state, year(date) AS year, month(date) AS month,
       count(*) AS correction_days, count(DISTINCT uid) AS counties
FROM (SELECT uid, state, date,
             confirmed - lag(confirmed) OVER (PARTITION BY uid ORDER BY date) AS new_cases
      FROM clean_county)
WHERE new_cases < 0
GROUP BY 1, 2, 3""",
)

COUNTY_COMPLETE_SERIES_SQL = """
WITH days AS (
    SELECT uid, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM county_daily GROUP BY uid
),
reports AS (
    SELECT uid, date, max(confirmed) AS confirmed, max(deaths) AS deaths, true AS reported
    FROM county_daily GROUP BY uid, date
),
levels AS (
    SELECT d.uid, d.date, max(r.confirmed) OVER w AS confirmed, max(r.deaths) OVER w AS deaths,
           coalesce(r.reported, false) AS reported
    FROM days d LEFT JOIN reports r ON r.uid IS NOT DISTINCT FROM d.uid AND r.date = d.date
    WINDOW w AS (PARTITION BY d.uid ORDER BY d.date)
)
SELECT uid, date, confirmed, deaths,
       confirmed - lag(confirmed) OVER (PARTITION BY uid ORDER BY date) AS new_cases, reported
FROM levels"""

PROVINCE_LATEST_SQL = """
SELECT entity, province, date, lat, lon, confirmed, deaths, recovered, active, last_update
FROM province_daily
QUALIFY row_number() OVER (PARTITION BY entity, province
                           ORDER BY date DESC, last_update DESC, confirmed DESC,
                                    lat DESC NULLS LAST, lon DESC NULLS LAST, deaths DESC,
                                    recovered DESC, active DESC) = 1"""


def entity_series(panel: DataFrame, entity: str = "USA") -> DataFrame:
    """Rows of one place, in date order."""
    return panel.where(F.col("entity") == entity).orderBy("date")


def daily_series(daily: DataFrame) -> DataFrame:
    """The world series in date order."""
    return daily.orderBy("date")


def death_growth(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Adds ``prev_deaths`` (previous row's new deaths) and ``death_growth``.

    Growth is the ratio ``new / previous * 100``: no change gives 100, and
    0 stands for an unusable previous value (NULL or 0). With ``by`` empty the
    window is global, which suits the world series only.
    """
    w = Window.partitionBy(*by).orderBy("date")
    return daily.withColumn("prev_deaths", F.lag("new_deaths").over(w)).withColumn(
        "death_growth", growth_ratio("new_deaths", "prev_deaths")
    )


def daily_increase(panel: DataFrame, entity: str | None = "USA") -> DataFrame:
    """Adds ``daily_increase``: confirmed minus the previous row's (any date gap).

    The first row of a place is NULL and negative changes (corrections)
    stay. ``entity=None`` covers every place.
    """
    rows = panel if entity is None else panel.where(F.col("entity") == entity)
    w = Window.partitionBy("entity").orderBy("date")
    return rows.withColumn("daily_increase", F.col("confirmed") - F.lag("confirmed").over(w))


def rolling_mean(
    panel: DataFrame, column: str = "new_cases", days: int = 7, by: str = "entity"
) -> DataFrame:
    """``days_present`` and the mean of ``column`` over the trailing ``days`` calendar days.

    The frame is by date value, so a gap shortens it instead of reaching
    further back. NULL values are left out of the mean.
    """
    w = Window.partitionBy(by).orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return panel.select(
        by,
        "date",
        F.count(F.lit(1)).over(w).alias("days_present"),
        F.avg(column).over(w).alias(f"avg_{column}"),
    )


def cumulative_regressions(panel: DataFrame) -> DataFrame:
    """Days on which a place's cumulative confirmed count fell below its previous report."""
    w = Window.partitionBy("entity").orderBy("date")
    return (
        panel.select("entity", "date", "confirmed", F.lag("confirmed").over(w).alias("prev_confirmed"))
        .where(F.col("confirmed") < F.col("prev_confirmed"))
        .withColumn("drop", F.col("prev_confirmed") - F.col("confirmed"))
    )


def entity_peak_dates(panel: DataFrame) -> DataFrame:
    """Each place's day of most new cases (earliest on ties).

    A grouped min over ``(-new_cases, date)``: partial aggregation keeps one
    candidate per place and partition before the shuffle.
    """
    best = F.min(F.struct((-F.col("new_cases")).alias("neg"), F.col("date").alias("date")))
    return (
        panel.where(F.col("new_cases").isNotNull())
        .groupBy("entity")
        .agg(best.alias("_peak"))
        .select("entity", F.col("_peak.date").alias("peak_date"), (-F.col("_peak.neg")).alias("peak_new_cases"))
    )


def peak_values(daily: DataFrame) -> DataFrame:
    """One row: the greatest new cases and new deaths (NULLs ignored)."""
    return daily.agg(F.max("new_cases").alias("max_cases"), F.max("new_deaths").alias("max_deaths"))


def _peak_condition(daily: DataFrame):
    max_cases = daily.select(F.max("new_cases")).scalar()
    max_deaths = daily.select(F.max("new_deaths")).scalar()
    return (F.col("new_cases") == max_cases) | (F.col("new_deaths") == max_deaths)


def peak_dates(daily: DataFrame) -> DataFrame:
    """All columns of every day at the maximum of new cases or of new deaths.

    The maxima are scalar subqueries (a single small aggregate each), not a
    join; ties are all kept and a day with both peaks appears once.
    """
    return daily.where(_peak_condition(daily))


def peak_markers(daily: DataFrame) -> DataFrame:
    """``(date, new_cases, is_peak)`` for every day; a deaths-only peak is marked too."""
    return daily.select(
        "date", "new_cases", F.coalesce(_peak_condition(daily), F.lit(False)).alias("is_peak")
    )


def peak_date(daily: DataFrame, column: str) -> DataFrame:
    """``(date, column)`` of the day with the greatest ``column``; earliest on ties."""
    return (
        daily.where(F.col(column).isNotNull())
        .orderBy(F.col(column).desc(), F.col("date").asc())
        .limit(1)
        .select("date", column)
    )


def cases_peak_date(daily: DataFrame) -> DataFrame:
    return peak_date(daily, "new_cases")


def deaths_peak_date(daily: DataFrame) -> DataFrame:
    return peak_date(daily, "new_deaths")


def county_new_cases(counties: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each county's daily new cases and deaths from its deduplicated cumulative counts.

    ``keep`` carries further county columns (such as ``state``) from the
    surviving row; other columns stay out of the scan.
    """
    rows = dedupe_counties(counties, ["confirmed", "deaths", *keep])
    w = Window.partitionBy("uid").orderBy("date")
    return rows.select(
        "uid",
        *keep,
        "date",
        "confirmed",
        "deaths",
        (F.col("confirmed") - F.lag("confirmed").over(w)).alias("new_cases"),
        (F.col("deaths") - F.lag("deaths").over(w)).alias("new_deaths"),
    )


def doubling_time(panel: DataFrame) -> DataFrame:
    """Days each place's cumulative confirmed count took to double, back from its latest report.

    ``half_date`` is the last day on which the count was at most half the
    latest count; ``doubling_days`` is the distance from it to the latest
    day. NULL when the count never was that low (or the latest count is not
    positive). One window pass per place finds the latest report; the
    grouped step that follows reuses the window's partitioning.
    """
    rows = panel.where(F.col("confirmed").isNotNull()).select(
        "entity",
        "date",
        "confirmed",
        F.max(F.struct("date", "confirmed")).over(Window.partitionBy("entity")).alias("latest"),
    )
    at_half = (F.lit(2) * F.col("confirmed") <= F.col("latest.confirmed")) & (F.col("latest.confirmed") > 0)
    per_place = rows.groupBy("entity").agg(
        F.max("latest").alias("latest"), F.max(F.when(at_half, F.col("date"))).alias("half_date")
    )
    return per_place.select(
        "entity",
        F.col("latest.date").alias("latest_date"),
        F.col("latest.confirmed").alias("latest_confirmed"),
        "half_date",
        F.datediff(F.col("latest.date"), F.col("half_date")).alias("doubling_days"),
    )


def county_hotspots(counties: DataFrame, factor: float = 3.0, days: int = 7) -> DataFrame:
    """Counties whose recent daily new cases stand out against their state.

    For each county: ``recent_mean``, the mean of its non-NULL daily new
    cases over the ``days`` calendar days ending on its latest report, which
    also gives its state and name. For each state: ``state_mean``, the mean of
    its counties' recent means. A county is a hotspot when its recent mean is
    positive and above ``factor`` times its state's. The windows run per
    county, bounded by the calendar; the state means are grouped sums.
    """
    daily = county_new_cases(counties, keep=("state", "admin2"))
    latest = F.max("date").over(Window.partitionBy("uid"))
    recent = daily.withColumn("latest_date", latest).where(
        F.col("date") > F.date_sub(F.col("latest_date"), days)
    )
    per_county = recent.groupBy("uid").agg(
        F.max("date").alias("latest_date"),
        F.max_by(F.struct("state", "admin2"), "date").alias("labels"),
        F.avg("new_cases").alias("recent_mean"),
    ).select("uid", "latest_date", "labels.*", "recent_mean")
    state_means = per_county.groupBy("state").agg(F.avg("recent_mean").alias("state_mean"))
    return (
        per_county.join(state_means, "state")
        .withColumn("ratio", F.try_divide(F.col("recent_mean"), F.col("state_mean")))
        .where((F.col("recent_mean") > 0) & (F.col("recent_mean") > F.lit(factor) * F.col("state_mean")))
        .select("state", "uid", "admin2", "latest_date", "recent_mean", "state_mean", "ratio")
    )


def recovery_lag(panel: DataFrame) -> DataFrame:
    """Days from each place's day of most new cases to its day of most new recoveries.

    Both peaks are the earliest day with the greatest value (NULLs skipped),
    found in one grouped pass over the cleaned panel; a place without any
    non-NULL new recoveries gets NULL for that peak and the lag.
    """
    def earliest_peak(column: str):
        return F.min(
            F.when(F.col(column).isNotNull(), F.struct((-F.col(column)).alias("neg"), F.col("date").alias("date")))
        )

    peaks = panel.groupBy("entity").agg(
        earliest_peak("new_cases").alias("cases"), earliest_peak("new_recovered").alias("recoveries")
    )
    return peaks.where(F.col("cases").isNotNull()).select(
        "entity",
        F.col("cases.date").alias("cases_peak_date"),
        F.col("recoveries.date").alias("recoveries_peak_date"),
        F.datediff(F.col("recoveries.date"), F.col("cases.date")).alias("lag_days"),
    )


def county_reporting_gaps(counties: DataFrame, origin: dt.date = WEEK_ORIGIN) -> DataFrame:
    """County-days missing between each county's first and last report, per state and week.

    Each report day is compared with the county's next one, and only the days
    between them are generated. A county's state is taken from its latest
    report.
    """
    reported = counties.groupBy("uid", "date").agg(F.max("state").alias("state"))
    county = Window.partitionBy("uid")
    gaps = reported.select(
        "uid",
        "date",
        F.lead("date").over(county.orderBy("date")).alias("next_date"),
        F.max(F.struct("date", "state")).over(county)["state"].alias("state"),
    ).where(F.datediff("next_date", "date") > 1)
    missing = gaps.select(
        "uid",
        "state",
        F.explode(F.sequence(F.date_add("date", 1), F.date_sub("next_date", 1))).alias("date"),
    )
    return missing.groupBy("state", week_start("date", origin).alias("week_start")).agg(
        F.count(F.lit(1)).alias("missing_days"), F.countDistinct("uid").alias("counties")
    )


def county_complete_series(counties: DataFrame) -> DataFrame:
    """Gap-free daily series per county whose cumulative counts never fall.

    A day's level is the greatest count reported on or before it, so missing
    days carry the last level on and downward corrections are levelled out.
    ``new_cases`` is the rise over the day before (NULL on the first day) and
    ``reported`` tells real report days from filled ones. Repeated rows are
    combined before the shuffle; each report day then generates the missing
    days up to the next one.
    """
    by_day = Window.partitionBy("uid").orderBy("date")
    levels = (
        counties.where(F.col("date").isNotNull())
        .groupBy("uid", "date")
        .agg(F.max("confirmed").alias("confirmed"), F.max("deaths").alias("deaths"))
        .select(
            "uid",
            F.col("date").alias("report_date"),
            F.max("confirmed").over(by_day).alias("confirmed"),
            F.max("deaths").over(by_day).alias("deaths"),
            F.coalesce(F.date_sub(F.lead("date").over(by_day), 1), F.col("date")).alias("last_day"),
        )
    )
    before = F.lag("confirmed").over(Window.partitionBy("uid").orderBy("report_date"))
    days = levels.withColumn("before", before).withColumn("date", F.explode(F.sequence("report_date", "last_day")))
    reported = F.col("date") == F.col("report_date")
    return days.select(
        "uid",
        "date",
        "confirmed",
        "deaths",
        (F.col("confirmed") - F.when(reported, F.col("before")).otherwise(F.col("confirmed"))).alias("new_cases"),
        reported.alias("reported"),
    )


def county_correction_days(counties: DataFrame) -> DataFrame:
    """County-days whose cumulative confirmed count fell below the county's previous report.

    Counted per state (from the surviving copy) and calendar month of the
    day, with the number of distinct counties correcting.
    """
    drops = county_new_cases(counties, keep=("state",)).where(F.col("new_cases") < 0)
    return drops.groupBy("state", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("correction_days"), F.countDistinct("uid").alias("counties")
    )


def province_latest(locations: DataFrame) -> DataFrame:
    """Each (entity, province) group's most recent report with its position.

    Latest date first, then latest publish time, then greatest confirmed. A
    NULL province is its own group.
    """
    cols = ["entity", "province", "date", "lat", "lon", "confirmed", "deaths", "recovered", "active", "last_update"]
    return latest_by(
        locations.select(*cols), ["entity", "province"], ["date", "last_update", "confirmed"]
    )
