"""Small inputs with answers worked out by hand, NULLs, repeats and ties included.

All rows here, place names included, are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from epiwatch.operators import metrics, summaries, timeseries
from epiwatch.sources.schemas import COUNTRY_CENSUS, COUNTRY_DAILY, COUNTRY_LATEST, COUNTY_DAILY, PROVINCE_DAILY


def day(n: int) -> dt.date:
    """The n-th day of the first reporting week (1 March 2023 is day 1)."""
    return dt.date(2023, 3, 1) + dt.timedelta(days=n - 1)


def published(n: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime.combine(day(n), dt.time(hour, minute), dt.UTC)


def table(spark, schema, columns: str, *rows):
    """Rows that give only the named columns; all others are NULL."""
    given = columns.split()
    return spark.createDataFrame(
        [tuple(dict(zip(given, row, strict=True)).get(name) for name in schema.fieldNames()) for row in rows], schema
    )


def result(df, columns: str) -> list[tuple]:
    rows = [tuple(row[c] for c in columns.split()) for row in df.collect()]
    return sorted(rows, key=lambda row: [(v is not None, v) for v in row])


def test_continent_summary_pools_only_places_with_a_population(spark):
    census = table(
        spark, COUNTRY_CENSUS, "entity continent population total_cases total_deaths",
        ("A", "X", 1000, 10, 1), ("B", "X", 0, 5, None), ("C", "X", 3000, None, 2), ("D", None, None, 7, None),
    )
    got = result(summaries.continent_summary(census), "continent place_count population total_cases total_deaths cases_per_million")
    assert got == [(None, 1, None, 7, None, None), ("X", 3, 4000, 15, 3, 2500.0)]


def test_region_recovery_rate_threshold_is_strict(spark):
    snapshot = table(
        spark, COUNTRY_LATEST, "entity region confirmed recovered",
        ("A", "R1", 2000, 500), ("B", "R1", 1000, 1000), ("C", "R1", 2000, None), ("D", "R2", 3000, None),
    )
    got = result(summaries.region_recovery_rate(snapshot, above=1000), "region place_count confirmed recovered recovery_rate")
    assert got == [("R1", 2, 4000, 500, 12.5), ("R2", 1, 3000, None, None)]


def test_snapshot_infection_rate_pairs_exact_names(spark):
    snapshot = table(spark, COUNTRY_LATEST, "entity confirmed", ("A", 50), ("B", 5), ("C", 9), (None, 1))
    census = table(spark, COUNTRY_CENSUS, "entity population", ("A", 1000), ("B", 0), ("c", 10), (None, 10))
    got = result(metrics.snapshot_infection_rate(snapshot, census), "entity confirmed population cases_per_100k")
    assert got == [("A", 50, 1000, pytest.approx(5000.0))]


def test_geo_density_grid_floors_negative_positions(spark):
    points = table(
        spark, PROVINCE_DAILY, "date lat lon confirmed",
        (day(1), 1.5, 2.5, 90), (day(2), 1.5, 2.9, 3), (day(2), 1.0, 2.0, 4), (day(2), -0.5, -0.1, 1),
        (day(2), None, 2.0, 8), (day(2), 1.5, 2.5, 0),
    )
    got = result(summaries.geo_density_grid(points), "cell_lat cell_lon point_count confirmed")
    assert got == [(-1, -1, 1, 1), (1, 2, 2, 7)]


def test_distinct_counties_order_ties_by_state(spark):
    counties = table(spark, COUNTY_DAILY, "uid state", (5, "U"), (3, "T"), (4, "T"), (1, "S"), (1, "S"), (2, "S"))
    got = [tuple(r) for r in summaries.distinct_counties_per_state(counties).collect()]
    assert got == [("S", 2, 3), ("T", 2, 2), ("U", 1, 1)]


def test_region_monthly_new_cases_keep_years_apart(spark):
    panel = table(
        spark, COUNTRY_DAILY, "region date new_cases new_deaths",
        ("R1", day(1), 1, 0), ("R1", day(2), None, 1), ("R1", day(31), 2, 0), ("R1", dt.date(2024, 3, 1), 5, 0), ("R2", day(1), None, 0),
    )
    got = result(summaries.region_monthly_new_cases(panel), "region year month new_cases new_deaths")
    assert got == [("R1", 2023, 3, 3, 1), ("R1", 2024, 3, 5, 0), ("R2", 2023, 3, None, 0)]


def test_state_daily_totals_count_a_revised_county_once(spark):
    counties = table(
        spark, COUNTY_DAILY, "uid state date confirmed deaths",
        (1, "S", day(1), 5, 0), (1, "S", day(1), 7, 1), (1, "S", day(1), 7, 1), (2, "S", day(1), 3, None), (1, "S", day(2), 8, 1),
    )
    got = result(summaries.state_daily_totals(counties), "state date confirmed deaths county_count")
    assert got == [("S", day(1), 10, 1, 2), ("S", day(2), 8, 1, 1)]


def test_county_new_cases_follow_the_previous_report(spark):
    counties = table(
        spark, COUNTY_DAILY, "uid date confirmed deaths",
        (1, day(1), 5, 0), (1, day(1), 7, 0), (1, day(3), 10, 2), (1, day(4), 8, 2), (2, day(4), 1, 0),
    )
    got = result(timeseries.county_new_cases(counties), "uid date confirmed new_cases new_deaths")
    assert got == [(1, day(1), 7, None, None), (1, day(3), 10, 3, 2), (1, day(4), 8, -2, 0), (2, day(4), 1, None, None)]


def test_state_weekly_growth_compares_with_the_week_before(spark):
    counties = table(
        spark, COUNTY_DAILY, "uid state date confirmed deaths",
        (1, "S", day(1), 0, 0), (1, "S", day(2), 10, 0), (1, "S", day(9), 25, 0), (2, "S", day(1), 0, 0), (2, "S", day(8), 5, 0),
        (3, "T", day(1), 0, 0), (3, "T", day(2), 4, 0), (3, "T", day(16), 6, 0),
    )
    growth = summaries.state_weekly_growth(timeseries.county_new_cases(counties, keep=("state",)))
    got = result(growth, "state week_start new_cases prev_new_cases growth_pct")
    assert got == [
        ("S", day(1), 10, None, None), ("S", day(8), 20, 10, 100.0), ("T", day(1), 4, None, None), ("T", day(15), 2, None, None),
    ]


def test_county_correction_days_count_every_fall(spark):
    falls = [(1, "S", day(n), 6 - n, 0) for n in (1, 2, 3)]
    counties = table(
        spark, COUNTY_DAILY, "uid state date confirmed deaths",
        *falls, (2, "S", day(1), 5, 0), (2, "S", day(2), 5, 0), (2, "S", day(3), 4, 0), (3, "T", day(1), 1, 0), (3, "T", day(2), 2, 0),
    )
    assert result(timeseries.county_correction_days(counties), "state year month correction_days counties") == [("S", 2023, 3, 3, 2)]


def test_doubling_time_looks_back_from_the_latest_report(spark):
    panel = table(
        spark, COUNTRY_DAILY, "entity date confirmed",
        ("A", day(1), 10), ("A", day(2), 40), ("A", day(3), 50), ("A", day(5), 100), ("A", day(6), None),
        ("B", day(1), 0), ("C", day(1), 7), ("C", day(2), 8),
    )
    got = result(timeseries.doubling_time(panel), "entity latest_date latest_confirmed half_date doubling_days")
    assert got == [("A", day(5), 100, day(3), 2), ("B", day(1), 0, None, None), ("C", day(2), 8, None, None)]


def test_reporting_lag_counts_whole_utc_days(spark):
    reports = table(
        spark, PROVINCE_DAILY, "region date last_update",
        ("R1", day(1), published(2, 0)), ("R1", day(1), published(2, 23, 59)), ("R1", day(2), published(4, 5)),
        ("R1", day(2), published(4, 5)), ("R2", day(1), None),
    )
    got = result(summaries.reporting_lag(reports), "region lag_days reports share_pct")
    assert got == [("R1", 1, 2, 50.0), ("R1", 2, 2, 50.0), ("R2", None, 1, 100.0)]


def test_late_report_share_starts_at_eight_whole_days(spark):
    reports = table(
        spark, PROVINCE_DAILY, "region date last_update",
        ("R1", day(1), published(9, 0)), ("R1", day(1), published(8, 23, 59)), ("R1", day(8), None),
    )
    got = result(summaries.late_report_share(reports), "region week_start reports late_reports late_pct")
    assert got == [("R1", day(1), 2, 1, 50.0), ("R1", day(8), 1, 0, 0.0)]


def test_coordinate_drift_gives_first_and_last_position(spark):
    reports = table(
        spark, PROVINCE_DAILY, "entity province date lat lon",
        ("E", "P", day(3), 2.0, 1.0), ("E", "P", day(1), 1.0, 1.0), ("E", "P", day(2), 1.0, 1.0),
        ("E", "Q", day(1), 3.0, 3.0), ("E", "Q", day(2), 3.0, 3.0), ("E", None, day(1), None, 5.0), ("E", None, day(2), 5.0, 5.0),
    )
    got = [tuple(r) for r in metrics.coordinate_drift(reports).collect()]
    assert got == [("E", "P", 2, day(1), 1.0, 1.0, day(3), 2.0, 1.0)]


def test_region_weekly_fatality_without_new_cases_is_null(spark):
    panel = table(
        spark, COUNTRY_DAILY, "region date new_cases new_deaths",
        ("R1", day(1), 10, 1), ("R1", day(7), None, None), ("R1", day(8), 0, 1),
    )
    got = result(summaries.region_weekly_fatality(panel), "region week_start new_cases new_deaths fatality_pct")
    assert got == [("R1", day(1), 10, 1, 10.0), ("R1", day(8), 0, 1, None)]
