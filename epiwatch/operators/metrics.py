"""Row-level metrics and filters on the snapshot, second source and locations.

Every operator here is a projection and filter: no shuffle, and the filters
reach the Parquet scan as pushed predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiwatch.functions.rates import percent_of
from epiwatch.functions.severity import SEVERITY_BOUNDS, severity_class
from epiwatch.operators.cleaning import CLEAN_SNAPSHOT_CTE, with_ctes

GEO_POINTS_SQL = """
SELECT lat, lon, confirmed FROM province_daily
WHERE lat IS NOT NULL AND lon IS NOT NULL AND confirmed > 0"""

GEO_BUBBLES_SQL = """
SELECT lat, lon, confirmed, confirmed / 10000 AS size FROM province_daily
WHERE lat IS NOT NULL AND lon IS NOT NULL AND confirmed > 0"""

HIGH_RISK_SQL = with_ctes(
    CLEAN_SNAPSHOT_CTE,
    body="SELECT entity, active, recovered FROM clean_snapshot WHERE active > recovered",
)

INFECTION_RATE_SQL = with_ctes(
    CLEAN_SNAPSHOT_CTE,
    body="""SELECT *, total_cases / population * 100 AS infection_rate
FROM clean_census WHERE population > 0""",
)

RECOVERY_RATE_SQL = with_ctes(
    CLEAN_SNAPSHOT_CTE,
    body="""SELECT *, recovered / confirmed * 100 AS recovery_rate
FROM clean_snapshot WHERE confirmed > 1000""",
)

SEVERITY_CASE = """CASE WHEN confirmed < 10000 THEN 'Low'
     WHEN confirmed <= 100000 THEN 'Medium'
     WHEN confirmed <= 1000000 THEN 'High'
     ELSE 'Critical' END"""

CLASSIFY_SEVERITY_SQL = with_ctes(
    CLEAN_SNAPSHOT_CTE,
    body=f"SELECT entity, confirmed, {SEVERITY_CASE} AS severity FROM clean_snapshot",
)

SNAPSHOT_INFECTION_RATE_SQL = with_ctes(
    CLEAN_SNAPSHOT_CTE,
    body="""SELECT s.entity, s.confirmed, c.population,
       s.confirmed / c.population * 100000 AS cases_per_100k
FROM clean_snapshot s JOIN clean_census c ON s.entity = c.entity
WHERE c.population > 0""",
)

COORDINATE_DRIFT_SQL = """
SELECT entity, province, positions, f.d AS first_date, f.a AS first_lat, f.o AS first_lon,
       l.d AS last_date, l.a AS last_lat, l.o AS last_lon
FROM (SELECT entity, province, count(DISTINCT (lat, lon)) AS positions,
             min(struct_pack(d := date, u := last_update, a := lat, o := lon)) AS f,
             max(struct_pack(d := date, u := last_update, a := lat, o := lon)) AS l
      FROM province_daily WHERE lat IS NOT NULL AND lon IS NOT NULL
      GROUP BY entity, province)
WHERE positions > 1"""

CENSUS_RATE_CHECK_SQL = """
SELECT * FROM (
    SELECT entity, 'active' AS "check", active AS stored,
           CAST(total_cases - coalesce(total_deaths, 0) - total_recovered AS DOUBLE) AS expected
    FROM country_census
    WHERE active IS NOT NULL AND total_recovered IS NOT NULL
      AND active <> total_cases - coalesce(total_deaths, 0) - total_recovered
    UNION ALL
    SELECT entity, 'cases_per_million', cases_per_million,
           1e6 * total_cases / population
    FROM country_census
    WHERE cases_per_million IS NOT NULL AND population > 0
      AND abs(cases_per_million - 1e6 * total_cases / population) > 1
    UNION ALL
    SELECT entity, 'tests_per_million', tests_per_million,
           1e6 * total_tests / population
    FROM country_census
    WHERE tests_per_million IS NOT NULL AND population > 0 AND total_tests IS NOT NULL
      AND abs(tests_per_million - 1e6 * total_tests / population) > 1)"""


def coordinate_drift(locations: DataFrame) -> DataFrame:
    """Provinces whose reported position changes between reports.

    One row per (entity, province) group, NULL province its own, with more
    than one distinct non-NULL (lat, lon): ``positions`` and the position
    of its first and of its last report (by date, then publish time). One
    grouped pass: the distinct count is aggregated on the positions first,
    and first and last reports are a grouped min and max.
    """
    located = locations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    report = F.struct("date", "last_update", "lat", "lon")
    per_province = located.groupBy("entity", "province").agg(
        F.countDistinct("lat", "lon").alias("positions"),
        F.min(report).alias("first"),
        F.max(report).alias("last"),
    )
    return per_province.where(F.col("positions") > 1).select(
        "entity",
        "province",
        "positions",
        F.col("first.date").alias("first_date"),
        F.col("first.lat").alias("first_lat"),
        F.col("first.lon").alias("first_lon"),
        F.col("last.date").alias("last_date"),
        F.col("last.lat").alias("last_lat"),
        F.col("last.lon").alias("last_lon"),
    )


def geo_points(locations: DataFrame) -> DataFrame:
    """``(lat, lon, confirmed)`` of located rows with at least one case.

    A point list, not a clustering: repeated rows and coordinates are kept.
    """
    return locations.where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("confirmed") > 0)
    ).select("lat", "lon", "confirmed")


def geo_bubbles(locations: DataFrame, divisor: float = 10_000) -> DataFrame:
    """``geo_points`` plus a bubble ``size = confirmed / divisor``."""
    return geo_points(locations).withColumn(
        "size", F.try_divide(F.col("confirmed"), F.lit(float(divisor)))
    )


def high_risk(snapshot: DataFrame) -> DataFrame:
    """Places with more active cases than recoveries (strictly), any size."""
    return snapshot.where(F.col("active") > F.col("recovered")).select(
        "entity", "active", "recovered"
    )


def infection_rate(census: DataFrame) -> DataFrame:
    """Rows with positive population plus ``infection_rate`` in percent (may exceed 100)."""
    return census.where(F.col("population") > 0).withColumn(
        "infection_rate", percent_of("total_cases", "population")
    )


def recovery_rate(snapshot: DataFrame, above: int = 1000) -> DataFrame:
    """Rows with ``confirmed > above`` plus the unrounded ``recovery_rate`` in percent."""
    return snapshot.where(F.col("confirmed") > above).withColumn(
        "recovery_rate", percent_of("recovered", "confirmed")
    )


def with_severity(
    snapshot: DataFrame, bounds: tuple[int, int, int] = SEVERITY_BOUNDS, column: str = "severity"
) -> DataFrame:
    """All columns plus the severity class of ``confirmed``."""
    return snapshot.withColumn(column, severity_class("confirmed", bounds))


def classify_severity(snapshot: DataFrame, bounds: tuple[int, int, int] = SEVERITY_BOUNDS) -> DataFrame:
    """``(entity, confirmed, severity)`` for every snapshot row."""
    return with_severity(snapshot, bounds).select("entity", "confirmed", "severity")


def snapshot_infection_rate(snapshot: DataFrame, census: DataFrame) -> DataFrame:
    """Cases per 100,000 people: snapshot counts over second-source population.

    Places pair on exactly equal names; both sides grow with the number of
    places, so the join strategy is left to Spark (broadcast only when the
    measured side is small).
    """
    population = census.where(F.col("population") > 0).select("entity", "population")
    return snapshot.select("entity", "confirmed").join(population, "entity", "inner").select(
        "entity",
        "confirmed",
        "population",
        (F.try_divide(F.col("confirmed"), F.col("population")) * F.lit(100000.0)).alias(
            "cases_per_100k"
        ),
    )


def census_rate_check(census: DataFrame) -> DataFrame:
    """Stored figures of the second source that disagree with its own totals.

    One pass over the table: each row yields its three candidate checks as
    an array, and only failing ones survive the explode.
    """
    active_from_totals = (
        F.col("total_cases") - F.coalesce(F.col("total_deaths"), F.lit(0)) - F.col("total_recovered")
    )
    cpm = F.try_divide(F.lit(1e6) * F.col("total_cases"), F.col("population"))
    tpm = F.try_divide(F.lit(1e6) * F.col("total_tests"), F.col("population"))
    positive_pop = F.col("population") > 0
    checks = F.array(
        F.struct(
            F.lit("active").alias("check"),
            F.col("active").alias("stored"),
            active_from_totals.cast("double").alias("expected"),
            (
                F.col("active").isNotNull()
                & F.col("total_recovered").isNotNull()
                & (F.col("active") != active_from_totals)
            ).alias("failed"),
        ),
        F.struct(
            F.lit("cases_per_million").alias("check"),
            F.col("cases_per_million").alias("stored"),
            cpm.alias("expected"),
            (
                F.col("cases_per_million").isNotNull()
                & positive_pop
                & (F.abs(F.col("cases_per_million") - cpm) > 1)
            ).alias("failed"),
        ),
        F.struct(
            F.lit("tests_per_million").alias("check"),
            F.col("tests_per_million").alias("stored"),
            tpm.alias("expected"),
            (
                F.col("tests_per_million").isNotNull()
                & positive_pop
                & (F.abs(F.col("tests_per_million") - tpm) > 1)
            ).alias("failed"),
        ),
    )
    return (
        census.select("entity", F.inline(checks))
        .where(F.coalesce(F.col("failed"), F.lit(False)))
        .drop("failed")
    )
