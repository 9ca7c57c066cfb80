"""Declared schemas of the six surveillance sources.

Column names are snake_case and types are fixed, so every job binds to the
same names and types, and a source with a missing or retyped column fails at the
scan instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*columns: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in columns])


S, L, D, DT, TS = StringType(), LongType(), DoubleType(), DateType(), TimestampType()

# Country per day, cumulative counts plus daily increments (the "panel").
COUNTRY_DAILY = _schema(
    ("entity", S), ("date", DT), ("confirmed", L), ("deaths", L), ("recovered", L),
    ("active", L), ("new_cases", L), ("new_deaths", L), ("new_recovered", L), ("region", S),
)

# Province (or whole place) per day with coordinates and publish time.
PROVINCE_DAILY = _schema(
    ("entity", S), ("province", S), ("lat", D), ("lon", D), ("date", DT), ("confirmed", L),
    ("deaths", L), ("recovered", L), ("active", L), ("region", S), ("last_update", TS),
)

# County of the federal country per day.
COUNTY_DAILY = _schema(
    ("uid", L), ("iso2", S), ("iso3", S), ("code3", L), ("fips", L), ("admin2", S),
    ("state", S), ("country", S), ("lat", D), ("lon", D), ("combined_key", S),
    ("date", DT), ("confirmed", L), ("deaths", L),
)

# Country on the last day, with stored ratios and weekly change (the "snapshot").
COUNTRY_LATEST = _schema(
    ("entity", S), ("confirmed", L), ("deaths", L), ("recovered", L), ("active", L),
    ("new_cases", L), ("new_deaths", L), ("new_recovered", L),
    ("deaths_per_100_cases", D), ("recovered_per_100_cases", D),
    ("deaths_per_100_recovered", D), ("confirmed_last_week", L), ("week_change", L),
    ("week_pct_increase", D), ("region", S),
)

# Second source with population and tests (the "census").
COUNTRY_CENSUS = _schema(
    ("entity", S), ("continent", S), ("population", L), ("total_cases", L), ("new_cases", L),
    ("total_deaths", L), ("new_deaths", L), ("total_recovered", L), ("new_recovered", L),
    ("active", L), ("serious_critical", L), ("cases_per_million", L),
    ("deaths_per_million", D), ("total_tests", L), ("tests_per_million", L), ("region", S),
)

# The whole world per day, an independent feed.
WORLD_DAILY = _schema(
    ("date", DT), ("confirmed", L), ("deaths", L), ("recovered", L), ("active", L),
    ("new_cases", L), ("new_deaths", L), ("new_recovered", L),
    ("deaths_per_100_cases", D), ("recovered_per_100_cases", D),
    ("deaths_per_100_recovered", D), ("entity_count", L),
)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "country_daily": COUNTRY_DAILY,
    "province_daily": PROVINCE_DAILY,
    "county_daily": COUNTY_DAILY,
    "country_latest": COUNTRY_LATEST,
    "country_census": COUNTRY_CENSUS,
    "world_daily": WORLD_DAILY,
}

SOURCE_NAMES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)
