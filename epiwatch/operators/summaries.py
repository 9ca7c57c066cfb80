"""Grouped summaries: regions, months, weeks, states, continents, classes.

Every aggregate here is algebraic (sum, count, max), so Spark runs it as a
partial aggregate before the shuffle and a final one after: a hot group
(one state holding a third of the county rows) sends one partial row per
input partition, never its raw rows. Shares and week-on-week comparisons
are computed on the already aggregated rows, whose count is bounded by the
number of groups (regions, classes, weeks), not by the input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiwatch.functions.rates import hundred_times_ratio, per_100_rounded
from epiwatch.functions.severity import SEVERITY_BOUNDS
from epiwatch.operators.cleaning import (
    CLEAN_COUNTY_CTE,
    CLEAN_PANEL_CTE,
    dedupe_counties,
    with_ctes,
)
from epiwatch.operators.metrics import SEVERITY_CASE, with_severity

# First day of the reporting calendar; weeks run for 7 days from it.
WEEK_ORIGIN = dt.date(2023, 3, 1)

REGION_SUMMARY_SQL = with_ctes(
    CLEAN_PANEL_CTE,
    body="""SELECT region, sum(confirmed) AS total_cases, sum(deaths) AS total_deaths,
       sum(recovered) AS total_recovered
FROM clean_panel GROUP BY region""",
)

MONTHLY_TOTALS_SQL = with_ctes(
    CLEAN_PANEL_CTE,
    body="""SELECT month(date) AS month, sum(confirmed) AS monthly_cases
FROM clean_panel GROUP BY 1 ORDER BY 1""",
)

MONTHLY_TOTALS_BY_YEAR_SQL = with_ctes(
    CLEAN_PANEL_CTE,
    body="""SELECT year(date) AS year, month(date) AS month, sum(confirmed) AS monthly_cases
FROM clean_panel GROUP BY 1, 2 ORDER BY 1, 2""",
)

STATE_COUNTS_SQL = """
SELECT state, count(*) AS row_count FROM county_daily
GROUP BY state ORDER BY row_count DESC, state LIMIT 20"""

SEVERITY_COUNTS_SQL = f"""
SELECT {SEVERITY_CASE} AS severity, count(*) AS row_count FROM country_latest GROUP BY 1"""

SEVERITY_SHARE_SQL = f"""
SELECT severity, row_count, 100 * row_count / sum(row_count) OVER () AS share_pct
FROM (SELECT {SEVERITY_CASE} AS severity, count(*) AS row_count FROM country_latest GROUP BY 1)"""

REGION_SHARE_SQL = with_ctes(
    CLEAN_PANEL_CTE,
    body="""SELECT region, total_cases,
       CASE WHEN sum(total_cases) OVER () = 0 THEN NULL
            ELSE 100 * total_cases / sum(total_cases) OVER () END AS share_pct
FROM (SELECT region, sum(confirmed) AS total_cases FROM clean_panel GROUP BY region)""",
)

REGION_TESTING_COVERAGE_SQL = """
SELECT region, count(*) AS place_count, count(*) - count(total_tests) AS untested_places,
       1e6 * sum(total_tests) FILTER (population > 0)
           / sum(population) FILTER (population > 0 AND total_tests IS NOT NULL) AS tests_per_million,
       sum(total_tests)::DOUBLE
           / nullif(sum(total_cases) FILTER (total_tests IS NOT NULL), 0) AS tests_per_case
FROM country_census GROUP BY region"""

CONTINENT_SUMMARY_SQL = """
SELECT continent, count(*) AS place_count, sum(population) AS population,
       sum(total_cases) AS total_cases, sum(total_deaths) AS total_deaths,
       1e6 * sum(total_cases) FILTER (WHERE population > 0)
           / nullif(sum(population) FILTER (WHERE population > 0), 0) AS cases_per_million
FROM country_census GROUP BY continent"""

REGION_RECOVERY_RATE_SQL = """
SELECT region, count(*) AS place_count, sum(confirmed) AS confirmed,
       sum(recovered) AS recovered, 100 * sum(recovered) / sum(confirmed) AS recovery_rate
FROM country_latest WHERE confirmed > 1000 GROUP BY region"""

DISTINCT_COUNTIES_PER_STATE_SQL = """
SELECT state, count(DISTINCT uid) AS county_count, count(*) AS row_count
FROM county_daily GROUP BY state ORDER BY county_count DESC, state"""

STATE_DAILY_TOTALS_SQL = with_ctes(
    CLEAN_COUNTY_CTE,
    body="""SELECT state, date, sum(confirmed) AS confirmed, sum(deaths) AS deaths,
       count(DISTINCT uid) AS county_count
FROM clean_county GROUP BY state, date""",
)

REGION_MONTHLY_NEW_CASES_SQL = with_ctes(
    CLEAN_PANEL_CTE,
    body="""SELECT region, year(date) AS year, month(date) AS month,
       sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths
FROM clean_panel GROUP BY 1, 2, 3""",
)

WEEKLY_NEW_CASES_CTE = """
weekly AS (
    SELECT region,
           DATE '2023-03-01' + CAST(7 * floor((date - DATE '2023-03-01') / 7) AS INTEGER) AS week_start,
           sum(new_cases) AS new_cases
    FROM clean_panel GROUP BY 1, 2
)"""

REGION_WEEKLY_GROWTH_SQL = with_ctes(
    CLEAN_PANEL_CTE,
    WEEKLY_NEW_CASES_CTE,
    body="""SELECT w.region, w.week_start, w.new_cases, p.new_cases AS prev_new_cases,
       100 * (w.new_cases - p.new_cases) / nullif(p.new_cases, 0) AS growth_pct
FROM weekly w LEFT JOIN weekly p
  ON w.region IS NOT DISTINCT FROM p.region AND p.week_start = w.week_start - INTERVAL 7 DAY""",
)

WORLD_DAILY_ROLLUP_SQL = with_ctes(
    CLEAN_PANEL_CTE,
    body="""SELECT date, confirmed, deaths, recovered, active, new_cases, new_deaths, new_recovered,
    {d100c} AS deaths_per_100_cases, {r100c} AS recovered_per_100_cases,
    {d100r} AS deaths_per_100_recovered, entity_count
FROM (SELECT date, sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths,
             sum(recovered)::BIGINT AS recovered, sum(active)::BIGINT AS active,
             sum(new_cases)::BIGINT AS new_cases, sum(new_deaths)::BIGINT AS new_deaths,
             sum(new_recovered)::BIGINT AS new_recovered, count(DISTINCT entity) AS entity_count
      FROM clean_panel GROUP BY date)""",
)


def rounded_ratio_sql(x: str, y: str) -> str:
    """DuckDB text of ``100 * x / y`` rounded half away from zero, exact in integers."""
    return (
        f"CASE WHEN {x} IS NULL OR {y} IS NULL THEN NULL "
        f"WHEN {y} = 0 THEN CASE WHEN {x} > 0 THEN 'Infinity'::DOUBLE "
        f"WHEN {x} < 0 THEN '-Infinity'::DOUBLE ELSE 0.0 END "
        f"ELSE sign({x}) * sign({y}) * ((20000 * abs({x}) + abs({y})) // (2 * abs({y}))) / 100.0 END"
    )


WORLD_DAILY_ROLLUP_SQL = WORLD_DAILY_ROLLUP_SQL.format(
    d100c=rounded_ratio_sql("deaths", "confirmed"),
    r100c=rounded_ratio_sql("recovered", "confirmed"),
    d100r=rounded_ratio_sql("deaths", "recovered"),
)

STATE_WEEKLY_CTE = """
county_new AS (
    SELECT state, date, confirmed - lag(confirmed) OVER (PARTITION BY uid ORDER BY date) AS new_cases
    FROM clean_county
),
weekly AS (
    SELECT state,
           DATE '2023-03-01' + CAST(7 * floor((date - DATE '2023-03-01') / 7) AS INTEGER) AS week_start,
           sum(new_cases) AS new_cases
    FROM county_new GROUP BY 1, 2
)"""

STATE_WEEKLY_GROWTH_SQL = with_ctes(
    CLEAN_COUNTY_CTE,
    STATE_WEEKLY_CTE,
    body="""SELECT w.state, w.week_start, w.new_cases, p.new_cases AS prev_new_cases,
       100 * (w.new_cases - p.new_cases) / nullif(p.new_cases, 0) AS growth_pct
FROM weekly w LEFT JOIN weekly p
  ON w.state IS NOT DISTINCT FROM p.state AND p.week_start = w.week_start - INTERVAL 7 DAY""",
)

REGION_WEEKLY_FATALITY_SQL = with_ctes(
    CLEAN_PANEL_CTE,
    body="""SELECT region, week_start, new_cases, new_deaths,
       100 * new_deaths / nullif(new_cases, 0) AS fatality_pct
FROM (SELECT region,
             DATE '2023-03-01' + CAST(7 * floor((date - DATE '2023-03-01') / 7) AS INTEGER) AS week_start,
             sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths
      FROM clean_panel GROUP BY 1, 2)""",
)

LATE_REPORT_SHARE_SQL = """
SELECT region, week_start, reports, late_reports, 100 * late_reports / reports AS late_pct
FROM (SELECT region,
             DATE '2023-03-01' + CAST(7 * floor((date - DATE '2023-03-01') / 7) AS INTEGER) AS week_start,
             count(*) AS reports,
             count(*) FILTER (WHERE CAST(timezone('UTC', last_update) AS DATE) - date >= 8) AS late_reports
      FROM province_daily GROUP BY 1, 2)"""

REPORTING_LAG_SQL = """
SELECT region, lag_days, reports, 100 * reports / sum(reports) OVER (PARTITION BY region) AS share_pct
FROM (SELECT region, CAST(CAST(timezone('UTC', last_update) AS DATE) - date AS INTEGER) AS lag_days,
             count(*) AS reports
      FROM province_daily GROUP BY 1, 2)"""

GEO_DENSITY_GRID_SQL = """
SELECT CAST(floor(lat) AS INTEGER) AS cell_lat, CAST(floor(lon) AS INTEGER) AS cell_lon,
       count(*) AS point_count, sum(confirmed) AS confirmed
FROM province_daily
WHERE date = (SELECT max(date) FROM province_daily)
  AND lat IS NOT NULL AND lon IS NOT NULL AND confirmed > 0
GROUP BY 1, 2"""

CASE_TOTALS_ALL_LEVELS_SQL = with_ctes(
    CLEAN_PANEL_CTE,
    """
periods AS (
    SELECT entity, region, new_cases, new_deaths, 'week' AS period,
           DATE '2023-03-01' + CAST(7 * floor((date - DATE '2023-03-01') / 7) AS INTEGER) AS period_start
    FROM clean_panel
    UNION ALL
    SELECT entity, region, new_cases, new_deaths, 'month', CAST(date_trunc('month', date) AS DATE) FROM clean_panel
),
levels AS (
    SELECT 'place' AS level, entity AS name, * FROM periods
    UNION ALL SELECT 'region', region, * FROM periods
    UNION ALL SELECT 'world', NULL, * FROM periods
)""",
    body="""SELECT level, name, period, period_start, CAST(sum(new_cases) AS BIGINT) AS new_cases,
       CAST(sum(new_deaths) AS BIGINT) AS new_deaths,
       count(DISTINCT entity) FILTER (WHERE new_cases > 0) AS affected_places
FROM levels GROUP BY level, name, period, period_start""",
)


def _share(df: DataFrame, count_col: str, share_col: str = "share_pct") -> DataFrame:
    """Add each row's percentage of the column total.

    Applied to aggregated rows only (one per group), so the unpartitioned
    window over them holds a handful of rows, not the input.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return df.withColumn(share_col, hundred_times_ratio(count_col, total))


def region_summary(panel: DataFrame) -> DataFrame:
    """``(region, total_cases, total_deaths, total_recovered)`` summed over all days.

    These sum cumulative counts across days: they are case-days, not case
    totals. For totals pass a snapshot (one row per place) instead.
    """
    return panel.groupBy("region").agg(
        F.sum("confirmed").alias("total_cases"),
        F.sum("deaths").alias("total_deaths"),
        F.sum("recovered").alias("total_recovered"),
    )


def monthly_totals(panel: DataFrame, by_year: bool = False, measure: str = "confirmed") -> DataFrame:
    """Sum of ``measure`` per calendar month, ascending.

    Without ``by_year`` the same month of different years merges.
    """
    keys = [F.month("date").alias("month")]
    if by_year:
        keys.insert(0, F.year("date").alias("year"))
    names = ["year", "month"] if by_year else ["month"]
    return panel.groupBy(*keys).agg(F.sum(measure).alias("monthly_cases")).orderBy(*names)


def state_counts(counties: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` states with the most rows (rows, not distinct counties)."""
    counts = counties.groupBy("state").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.orderBy(F.col("row_count").desc(), F.col("state").asc()).limit(k)


def severity_counts(snapshot: DataFrame, bounds: tuple[int, int, int] = SEVERITY_BOUNDS) -> DataFrame:
    """``(severity, row_count)``; empty classes are absent."""
    return (
        with_severity(snapshot, bounds)
        .groupBy("severity")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def severity_share(snapshot: DataFrame, bounds: tuple[int, int, int] = SEVERITY_BOUNDS) -> DataFrame:
    """Each class's percentage of snapshot places."""
    return _share(severity_counts(snapshot, bounds), "row_count")


def region_share(panel: DataFrame) -> DataFrame:
    """Each region's percentage of all summed cases (case-days)."""
    totals = panel.groupBy("region").agg(F.sum("confirmed").alias("total_cases"))
    return _share(totals, "total_cases")


def continent_summary(census: DataFrame) -> DataFrame:
    """Places, population, cases and deaths per continent, plus pooled cases per million.

    The pooled rate uses only rows with a positive population, on both sides
    of the division.
    """
    positive = F.col("population") > 0
    return census.groupBy("continent").agg(
        F.count(F.lit(1)).alias("place_count"),
        F.sum("population").alias("population"),
        F.sum("total_cases").alias("total_cases"),
        F.sum("total_deaths").alias("total_deaths"),
        F.try_divide(
            F.lit(1e6) * F.sum(F.when(positive, F.col("total_cases"))),
            F.sum(F.when(positive, F.col("population"))),
        ).alias("cases_per_million"),
    )


def region_testing_coverage(census: DataFrame) -> DataFrame:
    """Tests per million people and per confirmed case per region, and places without test counts.

    Both ratios are pooled over the places with a test count (for the first,
    also a positive population), so small places do not dominate.
    """
    tested = F.col("total_tests").isNotNull()
    peopled = tested & (F.col("population") > 0)
    return census.groupBy("region").agg(
        F.count(F.lit(1)).alias("place_count"),
        F.count(F.when(~tested, F.lit(1))).alias("untested_places"),
        F.try_divide(
            F.lit(1e6) * F.sum(F.when(peopled, F.col("total_tests"))),
            F.sum(F.when(peopled, F.col("population"))),
        ).alias("tests_per_million"),
        F.try_divide(F.sum("total_tests"), F.sum(F.when(tested, F.col("total_cases")))).alias("tests_per_case"),
    )


def region_recovery_rate(snapshot: DataFrame, above: int = 1000) -> DataFrame:
    """Pooled recovery percentage per region over places with ``confirmed > above``."""
    return (
        snapshot.where(F.col("confirmed") > above)
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("place_count"),
            F.sum("confirmed").alias("confirmed"),
            F.sum("recovered").alias("recovered"),
        )
        .withColumn("recovery_rate", hundred_times_ratio("recovered", "confirmed"))
    )


def distinct_counties_per_state(counties: DataFrame) -> DataFrame:
    """Distinct counties and rows per state, most counties first.

    The distinct count is planned as an aggregate on (state, uid) first, so
    a large state's rows spread over many tasks by county.
    """
    return (
        counties.groupBy("state")
        .agg(F.countDistinct("uid").alias("county_count"), F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.col("county_count").desc(), F.col("state").asc())
    )


def state_daily_totals(counties: DataFrame) -> DataFrame:
    """State totals per day over the deduplicated county feed.

    After deduplication a county has one row per day, so the row count of a
    (state, date) group is its number of distinct counties.
    """
    return (
        dedupe_counties(counties, ["state", "confirmed", "deaths"])
        .groupBy("state", "date")
        .agg(
            F.sum("confirmed").alias("confirmed"),
            F.sum("deaths").alias("deaths"),
            F.count(F.lit(1)).alias("county_count"),
        )
    )


def region_monthly_new_cases(panel: DataFrame) -> DataFrame:
    """New cases and deaths per region and calendar month (year kept)."""
    return panel.groupBy(
        "region", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"))


def week_start(date_col: str = "date", origin: dt.date = WEEK_ORIGIN) -> Column:
    """First day of the 7-day week holding ``date_col``, weeks counted from ``origin``."""
    offset = F.datediff(F.col(date_col), F.lit(origin))
    return F.date_add(F.lit(origin), (F.floor(offset / 7) * 7).cast("int"))


def weekly_growth(
    df: DataFrame, by: str, value: str = "new_cases", origin: dt.date = WEEK_ORIGIN
) -> DataFrame:
    """Weekly sums of ``value`` per ``by`` and the change on the week before, in percent.

    The previous week is looked up by calendar (exactly 7 days earlier), so a
    group missing a week gets NULL rather than an older week's value. The
    window runs over the weekly rows (one per group and week), not the input.
    """
    weekly = df.groupBy(by, week_start("date", origin).alias("week_start")).agg(
        F.sum(value).alias(value)
    )
    seven_days_back = Window.partitionBy(by).orderBy(F.unix_date("week_start")).rangeBetween(-7, -7)
    prev = f"prev_{value}"
    return weekly.withColumn(prev, F.max(value).over(seven_days_back)).withColumn(
        "growth_pct",
        F.try_divide(F.lit(100.0) * (F.col(value) - F.col(prev)), F.col(prev)),
    )


def region_weekly_growth(panel: DataFrame, origin: dt.date = WEEK_ORIGIN) -> DataFrame:
    """Weekly new cases per region of the cleaned panel, compared with the week before."""
    return weekly_growth(panel, "region", "new_cases", origin)


def state_weekly_growth(county_new_cases: DataFrame, origin: dt.date = WEEK_ORIGIN) -> DataFrame:
    """Weekly new cases per state from per-county daily new cases, compared with the week before.

    Takes the output of ``timeseries.county_new_cases`` joined to its state
    (columns state, date, new_cases).
    """
    return weekly_growth(county_new_cases, "state", "new_cases", origin)


def region_weekly_fatality(panel: DataFrame, origin: dt.date = WEEK_ORIGIN) -> DataFrame:
    """New deaths per 100 new cases per region and week of the cleaned panel.

    Sums of the daily increments (NULLs skipped) per region and week;
    ``fatality_pct`` is NULL when the week has no new cases.
    """
    weekly = panel.groupBy("region", week_start("date", origin).alias("week_start")).agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths")
    )
    return weekly.withColumn("fatality_pct", hundred_times_ratio("new_deaths", "new_cases"))


def reporting_lag(locations: DataFrame) -> DataFrame:
    """How long reports take to publish: rows per region and whole days of delay.

    ``lag_days`` is the UTC calendar day of ``last_update`` minus the report
    day; ``share_pct`` is the share of the region's rows with that delay. The
    result has one row per region and delay (about a month of values), so
    the share window runs over a handful of rows per region.
    """
    utc_day = F.floor(F.unix_seconds(F.col("last_update")) / 86400)
    lag = (utc_day - F.unix_date(F.col("date"))).cast("int")
    counts = locations.groupBy("region", lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("reports"))
    region_total = F.sum("reports").over(Window.partitionBy("region"))
    return counts.withColumn("share_pct", hundred_times_ratio("reports", region_total))


def late_report_share(
    locations: DataFrame, late_after_days: int = 8, origin: dt.date = WEEK_ORIGIN
) -> DataFrame:
    """Weekly share of province reports published late, per region.

    A report is late when published (UTC) ``late_after_days`` or more whole
    days after its report day, the rule the province stream uses. One row
    per region and week of the report day: reports, late_reports and
    late_pct.
    """
    utc_day = F.floor(F.unix_seconds(F.col("last_update")) / 86400)
    late = (utc_day - F.unix_date(F.col("date"))) >= late_after_days
    weekly = locations.groupBy("region", week_start("date", origin).alias("week_start")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(late, F.lit(1))).alias("late_reports"),
    )
    return weekly.withColumn("late_pct", hundred_times_ratio("late_reports", "reports"))


def world_daily_rollup(panel: DataFrame) -> DataFrame:
    """The world series rebuilt from a cleaned panel (one row per place and day)."""
    counts = ["confirmed", "deaths", "recovered", "active", "new_cases", "new_deaths", "new_recovered"]
    daily = panel.groupBy("date").agg(
        *[F.sum(c).alias(c) for c in counts], F.count(F.lit(1)).alias("entity_count")
    )
    return daily.select(
        "date",
        *counts,
        per_100_rounded("deaths", "confirmed").alias("deaths_per_100_cases"),
        per_100_rounded("recovered", "confirmed").alias("recovered_per_100_cases"),
        per_100_rounded("deaths", "recovered").alias("deaths_per_100_recovered"),
        "entity_count",
    )


def geo_density_grid(locations: DataFrame, on_date: dt.date | None = None) -> DataFrame:
    """Located case points of one day counted and summed per one-degree cell.

    ``on_date`` defaults to the last report day of the table, found by a
    scalar subquery (one small aggregate job, no join).
    """
    day = F.lit(on_date) if on_date is not None else locations.select(F.max("date")).scalar()
    points = locations.where(
        (F.col("date") == day)
        & F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
        & (F.col("confirmed") > 0)
    )
    return points.groupBy(
        F.floor("lat").cast("int").alias("cell_lat"), F.floor("lon").cast("int").alias("cell_lon")
    ).agg(F.count(F.lit(1)).alias("point_count"), F.sum("confirmed").alias("confirmed"))


def case_totals_all_levels(panel: DataFrame, origin: dt.date = WEEK_ORIGIN) -> DataFrame:
    """New cases and deaths of places, regions and the world, by week and by month, in one table.

    ``level`` is ``place``, ``region`` or ``world`` and ``name`` the place or
    region (NULL for the world and for rows without a region). A row belongs
    to the region it names, also if its place has changed region.
    ``affected_places`` counts the distinct places with a day of new cases.
    The panel is read once: its days are first summed into cells that lie in
    one week and one month, and grouping sets add up the cells.
    """
    month = F.trunc("date", "month")
    cells = panel.groupBy("entity", "region", week_start("date", origin).alias("week"), month.alias("month")).agg(
        F.sum("new_cases").alias("new_cases"),
        F.sum("new_deaths").alias("new_deaths"),
        F.max(F.when(F.col("new_cases") > 0, F.col("entity"))).alias("affected"),
    )
    period = lambda name: F.struct(F.lit(name).alias("period"), F.col(name).alias("period_start"))
    rows = cells.select("*", F.inline(F.array(period("week"), period("month"))))
    time = [F.col("period"), F.col("period_start")]
    place, region = F.col("entity"), F.col("region")
    totals = rows.groupingSets([[*time, place], [*time, region], time], *time, place, region).agg(
        F.grouping("entity").alias("no_place"),
        F.grouping("region").alias("no_region"),
        F.sum("new_cases").alias("new_cases"),
        F.sum("new_deaths").alias("new_deaths"),
        F.countDistinct("affected").alias("affected_places"),
    )
    level = F.when(F.col("no_place") == 0, "place").when(F.col("no_region") == 0, "region").otherwise("world")
    name = F.when(F.col("no_place") == 0, place).when(F.col("no_region") == 0, region)
    return totals.select(
        level.alias("level"), name.alias("name"), "period", "period_start", "new_cases", "new_deaths", "affected_places"
    )
