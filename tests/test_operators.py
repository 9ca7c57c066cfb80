"""Hand-made edge cases for the operators.

All rows here, place names included, are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from epiwatch.functions.names import raw_names_for, standard_name
from epiwatch.functions.rates import per_100_rounded
from epiwatch.operators import (
    cleaning,
    metrics,
    ranking,
    reconcile,
    snapshot,
    summaries,
    timeseries,
)
from epiwatch.sources.schemas import (
    COUNTRY_CENSUS,
    COUNTRY_DAILY,
    COUNTRY_LATEST,
    COUNTY_DAILY,
    PROVINCE_DAILY,
    WORLD_DAILY,
)

D0 = dt.date(2023, 3, 1)


def day(n: int) -> dt.date:
    return D0 + dt.timedelta(days=n - 1)


def rows_of(schema, *dicts):
    names = schema.fieldNames()
    return [tuple(d.get(n) for n in names) for d in dicts]


def frame(spark, schema, *dicts):
    return spark.createDataFrame(rows_of(schema, *dicts), schema)


def panel_row(entity, date, confirmed, deaths=0, recovered=0, **extra):
    row = dict(entity=entity, date=date, confirmed=confirmed, deaths=deaths, recovered=recovered,
               active=None, new_cases=0, new_deaths=0, new_recovered=0, region="R1")
    row.update(extra)
    return row


def snapshot_row(entity, confirmed, **extra):
    row = dict(entity=entity, confirmed=confirmed, deaths=0, recovered=0, active=0, new_cases=0,
               new_deaths=0, new_recovered=0, deaths_per_100_cases=0.0,
               recovered_per_100_cases=0.0, deaths_per_100_recovered=0.0,
               confirmed_last_week=0, week_change=0, week_pct_increase=0.0, region="R1")
    row.update(extra)
    return row


def world_row(n, new_cases, new_deaths):
    return dict(date=day(n), confirmed=0, deaths=0, recovered=0, active=0, new_cases=new_cases,
                new_deaths=new_deaths, new_recovered=0, deaths_per_100_cases=0.0,
                recovered_per_100_cases=0.0, deaths_per_100_recovered=0.0, entity_count=1)


def collect(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


# --- cleaning -------------------------------------------------------------


def test_null_audit_then_fill(spark):
    locs = frame(
        spark, PROVINCE_DAILY,
        dict(entity="a", province=None, date=day(1), confirmed=1),
        dict(entity="a", province=None, date=day(1), confirmed=1),
        dict(entity="b", province="x", date=day(1), confirmed=1),
        dict(entity="c", province="", date=day(1), confirmed=1),
    )
    assert collect(cleaning.null_audit(locs), "entity", "null_count") == [("a", 2)]
    filled = cleaning.fill_missing(locs)
    assert cleaning.null_audit(filled).count() == 0
    assert sorted(collect(filled, "province")) == [("",), ("Unknown",), ("Unknown",), ("x",)]
    assert sorted(collect(cleaning.fill_missing(filled), "province")) == sorted(collect(filled, "province"))


def test_standard_name_is_whole_value_and_case_sensitive(spark):
    names = ["US", "us", "USSR", "Korea", "South Korea", None, "US "]
    df = spark.createDataFrame([(n,) for n in names], "entity string")
    got = [r[0] for r in df.select(standard_name("entity")).collect()]
    assert got == ["USA", "us", "USSR", "South Korea", "South Korea", None, "US "]


def test_raw_names_for():
    assert sorted(raw_names_for("USA")) == ["US", "USA"]
    assert raw_names_for("US") == []
    assert raw_names_for("Elsewhere") == ["Elsewhere"]


def test_aliases_merge_in_the_cleaned_panel(spark):
    panel = frame(
        spark, COUNTRY_DAILY,
        panel_row("US", day(1), 10),
        panel_row("USA", day(1), 12),
        panel_row("USA", day(1), 12, deaths=3),
        panel_row("USA", day(2), 15, recovered=None),
        panel_row("USA", day(2), 15, recovered=1),
    )
    clean = cleaning.clean_panel(panel)
    got = sorted(collect(clean, "entity", "date", "confirmed", "deaths", "recovered"))
    assert got == [("USA", day(1), 12, 3, 0), ("USA", day(2), 15, 0, 1)]
    assert sorted(collect(cleaning.clean_panel(clean), "date", "confirmed")) == sorted(
        collect(clean, "date", "confirmed")
    )


def test_county_dedupe_prefers_highest_revision(spark):
    counties = frame(
        spark, COUNTY_DAILY,
        dict(uid=1, state="S", date=day(1), confirmed=5, deaths=1),
        dict(uid=1, state="S", date=day(1), confirmed=7, deaths=0),
        dict(uid=1, state="S", date=day(1), confirmed=7, deaths=2),
        dict(uid=2, state="S", date=day(1), confirmed=1, deaths=0),
    )
    got = sorted(collect(cleaning.dedupe_counties(counties), "uid", "confirmed", "deaths"))
    assert got == [(1, 7, 2), (2, 1, 0)]


def test_quarantine_first_failing_rule_wins(spark):
    panel = frame(
        spark, COUNTRY_DAILY,
        panel_row("a", day(1), 10, deaths=20, new_deaths=-1),
        panel_row("b", day(1), 10, deaths=20),
        panel_row("c", day(1), 10, deaths=1, recovered=2, active=3),
        panel_row("d", day(1), 10, deaths=1, recovered=None, active=3),
        panel_row("e", day(1), 10, deaths=1, recovered=2, active=7),
    )
    valid, quarantined = cleaning.split_valid(panel)
    assert sorted(collect(quarantined, "entity", "reason")) == [
        ("a", "negative_count"), ("b", "deaths_exceed_confirmed"), ("c", "active_mismatch"),
    ]
    assert sorted(collect(valid, "entity")) == [("d",), ("e",)]


# --- metrics --------------------------------------------------------------


def test_geo_points_need_position_and_cases(spark):
    locs = frame(
        spark, PROVINCE_DAILY,
        dict(entity="a", lat=0.0, lon=0.0, confirmed=1),
        dict(entity="a", lat=None, lon=1.0, confirmed=5),
        dict(entity="a", lat=1.0, lon=None, confirmed=5),
        dict(entity="a", lat=1.0, lon=1.0, confirmed=0),
        dict(entity="a", lat=0.0, lon=0.0, confirmed=1),
    )
    assert collect(metrics.geo_points(locs), "lat", "lon", "confirmed") == [(0.0, 0.0, 1), (0.0, 0.0, 1)]
    assert collect(metrics.geo_bubbles(locs, divisor=4), "size") == [(0.25,), (0.25,)]


def test_high_risk_is_strict(spark):
    snap = frame(
        spark, COUNTRY_LATEST,
        snapshot_row("a", 20, active=6, recovered=5),
        snapshot_row("b", 20, active=5, recovered=5),
        snapshot_row("c", 20, active=5, recovered=None),
    )
    assert collect(metrics.high_risk(snap), "entity") == [("a",)]


def test_infection_rate_drops_non_positive_population(spark):
    census = frame(
        spark, COUNTRY_CENSUS,
        dict(entity="a", total_cases=50, population=200),
        dict(entity="b", total_cases=50, population=0),
        dict(entity="c", total_cases=50, population=None),
        dict(entity="d", total_cases=50, population=-3),
    )
    assert collect(metrics.infection_rate(census), "entity", "infection_rate") == [("a", 25.0)]


def test_recovery_rate_threshold_is_strict(spark):
    snap = frame(spark, COUNTRY_LATEST, snapshot_row("a", 1000, recovered=10), snapshot_row("b", 1001, recovered=1001))
    assert collect(metrics.recovery_rate(snap), "entity", "recovery_rate") == [("b", 100.0)]


def test_severity_boundaries(spark):
    values = [9_999, 10_000, 100_000, 100_001, 1_000_000, 1_000_001, None]
    snap = frame(spark, COUNTRY_LATEST, *[snapshot_row(f"p{i}", v) for i, v in enumerate(values)])
    got = [r["severity"] for r in metrics.classify_severity(snap).orderBy("entity").collect()]
    assert got == ["Low", "Medium", "Medium", "High", "High", "Critical", "Critical"]


def test_census_rate_check(spark):
    census = frame(
        spark, COUNTRY_CENSUS,
        dict(entity="ok", total_cases=100, total_deaths=None, total_recovered=40, active=60,
             population=1_000_000, cases_per_million=100, total_tests=10, tests_per_million=10),
        dict(entity="bad", total_cases=100, total_deaths=10, total_recovered=40, active=60,
             population=1_000_000, cases_per_million=102, total_tests=10, tests_per_million=12),
        dict(entity="nulls", total_cases=100, total_deaths=10, total_recovered=None, active=1,
             population=None, cases_per_million=5),
    )
    got = sorted(collect(metrics.census_rate_check(census), "entity", "check", "stored", "expected"))
    assert got == [
        ("bad", "active", 60, 50.0),
        ("bad", "cases_per_million", 102, 100.0),
        ("bad", "tests_per_million", 12, 10.0),
    ]


# --- joins and reconciliation ----------------------------------------------


def test_reconcile_and_large_mismatches(spark):
    snap = frame(
        spark, COUNTRY_LATEST,
        snapshot_row("a", 20_000, deaths=1, recovered=5),
        snapshot_row("b", 20_001, deaths=1, recovered=5),
        snapshot_row("c", 1, deaths=1, recovered=5),
        snapshot_row("only_snap", 5),
    )
    census = frame(
        spark, COUNTRY_CENSUS,
        dict(entity="a", total_cases=10_000, total_deaths=2, total_recovered=None),
        dict(entity="b", total_cases=10_000, total_deaths=None, total_recovered=5),
        dict(entity="c", total_cases=10_002, total_deaths=1, total_recovered=5),
        dict(entity="only_census", total_cases=1),
    )
    full = sorted(collect(reconcile.reconcile(snap, census), "entity", "confirmed_diff", "death_diff", "recovery_diff"))
    assert full == [("a", 10_000, 1, None), ("b", 10_001, None, 0), ("c", 10_001, 0, 0)]
    big = sorted(collect(reconcile.large_mismatches(snap, census), "entity"))
    assert big == [("b",), ("c",)]
    sides = sorted(collect(reconcile.unmatched_entities(snap, census), "entity", "side"))
    assert sides == [("only_census", "census_only"), ("only_snap", "snapshot_only")]


def test_name_match_candidates_use_full_case_folding(spark):
    snap = frame(spark, COUNTRY_LATEST, snapshot_row("Straße", 1), snapshot_row("Ålby", 1),
                 snapshot_row("Norr", 1), snapshot_row("Same", 1))
    census = frame(
        spark, COUNTRY_CENSUS,
        dict(entity="STRASSE", total_cases=1),
        dict(entity="ålby ", total_cases=1),
        dict(entity="Nor", total_cases=1),
        dict(entity="Same", total_cases=1),
    )
    got = sorted(collect(reconcile.name_match_candidates(snap, census), "snapshot_entity", "census_entity", "normalised"))
    assert got == [("Straße", "STRASSE", "strasse"), ("Ålby", "ålby ", "ålby")]


def test_snapshot_panel_consistency(spark):
    snap = frame(spark, COUNTRY_LATEST, snapshot_row("a", 10), snapshot_row("b", 12), snapshot_row("s", 1))
    panel = frame(
        spark, COUNTRY_DAILY,
        panel_row("a", day(1), 5), panel_row("a", day(2), 10),
        panel_row("b", day(1), 11), panel_row("p", day(3), 4),
    )
    got = sorted(collect(reconcile.snapshot_panel_consistency(snap, panel),
                         "entity", "snapshot_confirmed", "panel_confirmed", "panel_date"))
    assert got == [("b", 12, 11, day(1)), ("p", None, 4, day(3)), ("s", 1, None, None)]


# --- peaks ----------------------------------------------------------------


def test_peak_dates_markers_and_first_peaks(spark):
    daily = frame(spark, WORLD_DAILY, world_row(1, 9, 1), world_row(2, 9, 0), world_row(3, 1, 5), world_row(4, 2, 2))
    assert sorted(collect(timeseries.peak_dates(daily), "date")) == [(day(1),), (day(2),), (day(3),)]
    marks = dict(collect(timeseries.peak_markers(daily), "date", "is_peak"))
    assert marks == {day(1): True, day(2): True, day(3): True, day(4): False}
    assert collect(timeseries.cases_peak_date(daily), "date") == [(day(1),)]
    assert collect(timeseries.deaths_peak_date(daily), "date") == [(day(3),)]


def test_peaks_of_an_empty_table(spark):
    empty = spark.createDataFrame([], WORLD_DAILY)
    assert collect(timeseries.peak_values(empty), "max_cases", "max_deaths") == [(None, None)]
    assert timeseries.peak_dates(empty).count() == 0
    assert timeseries.cases_peak_date(empty).count() == 0


# --- aggregations ---------------------------------------------------------


def test_region_summary_sums_case_days(spark):
    panel = frame(spark, COUNTRY_DAILY, *[panel_row("a", day(i + 1), c) for i, c in enumerate([10, 20, 30])])
    assert collect(summaries.region_summary(panel), "region", "total_cases") == [("R1", 60)]


def test_monthly_totals_merge_years_unless_asked(spark):
    panel = frame(spark, COUNTRY_DAILY, panel_row("a", dt.date(2020, 1, 5), 5), panel_row("a", dt.date(2021, 1, 5), 7))
    assert collect(summaries.monthly_totals(panel), "month", "monthly_cases") == [(1, 12)]
    by_year = collect(summaries.monthly_totals(panel, by_year=True), "year", "month", "monthly_cases")
    assert by_year == [(2020, 1, 5), (2021, 1, 7)]


def test_state_counts_count_rows(spark):
    counties = frame(spark, COUNTY_DAILY, *[dict(uid=1, state="S", date=day(i)) for i in (1, 2, 3)])
    assert collect(summaries.state_counts(counties), "state", "row_count") == [("S", 3)]


def test_shares(spark):
    panel = frame(spark, COUNTRY_DAILY, panel_row("a", day(1), 1, region="X"), panel_row("b", day(1), 3, region="Y"))
    shares = dict(collect(summaries.region_share(panel), "region", "share_pct"))
    assert shares == {"X": 25.0, "Y": 75.0}
    zero = frame(spark, COUNTRY_DAILY, panel_row("a", day(1), 0, region="X"))
    assert collect(summaries.region_share(zero), "share_pct") == [(None,)]


def test_region_weekly_growth_looks_back_by_calendar(spark):
    panel = frame(
        spark, COUNTRY_DAILY,
        panel_row("a", day(1), 0, new_cases=10),
        panel_row("a", day(8), 0, new_cases=15),
        panel_row("a", day(22), 0, new_cases=5),
        panel_row("a", day(29), 0, new_cases=0),
        panel_row("a", day(36), 0, new_cases=4),
    )
    got = collect(summaries.region_weekly_growth(panel).orderBy("week_start"),
                  "week_start", "new_cases", "prev_new_cases", "growth_pct")
    assert got == [
        (day(1), 10, None, None), (day(8), 15, 10, 50.0), (day(22), 5, None, None),
        (day(29), 0, 5, -100.0), (day(36), 4, 0, None),
    ]


def test_world_daily_rollup_ratios(spark):
    panel = frame(
        spark, COUNTRY_DAILY,
        panel_row("a", day(1), 100, deaths=1, recovered=0),
        panel_row("b", day(1), 100, deaths=0, recovered=0),
        panel_row("a", day(2), 0, deaths=0, recovered=0),
    )
    got = dict((r["date"], r) for r in summaries.world_daily_rollup(panel).collect())
    assert got[day(1)]["deaths_per_100_cases"] == 0.5
    assert got[day(1)]["deaths_per_100_recovered"] == float("inf")
    assert got[day(1)]["entity_count"] == 2
    assert got[day(2)]["deaths_per_100_cases"] == 0.0


# --- windows --------------------------------------------------------------


def test_death_growth_is_a_ratio(spark):
    deaths = [0, 4, 4, 2, None, 3]
    daily = frame(spark, WORLD_DAILY, *[world_row(i + 1, 0, d) for i, d in enumerate(deaths)])
    got = [r["death_growth"] for r in timeseries.death_growth(daily).orderBy("date").collect()]
    assert got == [0.0, 0.0, 100.0, 50.0, None, 0.0]


def test_daily_increase_ignores_gaps(spark):
    panel = frame(spark, COUNTRY_DAILY, panel_row("USA", day(1), 10), panel_row("USA", day(2), 15), panel_row("USA", day(5), 12))
    got = [r["daily_increase"] for r in timeseries.daily_increase(panel).orderBy("date").collect()]
    assert got == [None, 5, -3]


def test_rolling_mean_frame_is_calendar_days(spark):
    panel = frame(
        spark, COUNTRY_DAILY,
        panel_row("a", day(1), 0, new_cases=7),
        panel_row("a", day(7), 0, new_cases=1),
        panel_row("a", day(8), 0, new_cases=None),
        panel_row("a", day(9), 0, new_cases=3),
    )
    got = collect(timeseries.rolling_mean(panel).orderBy("date"), "date", "days_present", "avg_new_cases")
    assert got == [(day(1), 1, 7.0), (day(7), 2, 4.0), (day(8), 2, 1.0), (day(9), 3, 2.0)]


def test_cumulative_regressions_and_peak_days(spark):
    panel = frame(
        spark, COUNTRY_DAILY,
        panel_row("a", day(1), 10, new_cases=4),
        panel_row("a", day(2), 8, new_cases=9),
        panel_row("a", day(3), 12, new_cases=9),
    )
    assert collect(timeseries.cumulative_regressions(panel), "date", "prev_confirmed", "drop") == [(day(2), 10, 2)]
    assert collect(timeseries.entity_peak_dates(panel), "peak_date", "peak_new_cases") == [(day(2), 9)]


def test_top_per_region_dense_rank_keeps_ties(spark):
    counts = [9, 9, 8, 7, 6, 5, 4]
    snap = frame(spark, COUNTRY_LATEST, *[snapshot_row(f"p{i}", c) for i, c in enumerate(counts)])
    ranks = sorted(r["rank"] for r in ranking.top_per_region(snap).collect())
    assert ranks == [1, 1, 2, 3, 4, 5]


def test_worst_recovery_puts_null_first_then_name(spark):
    snap = frame(
        spark, COUNTRY_LATEST,
        snapshot_row("b", 2000, recovered=0),
        snapshot_row("a", 2000, recovered=0),
        snapshot_row("c", 2000, recovered=None),
        snapshot_row("d", 2000, recovered=2000),
    )
    assert collect(ranking.worst_recovery(snap, k=2), "entity") == [("c",), ("a",)]


def test_state_top_counties_use_latest_day_and_uid_ties(spark):
    counties = frame(
        spark, COUNTY_DAILY,
        dict(uid=3, state="S", admin2="c3", date=day(1), confirmed=100, deaths=0),
        dict(uid=3, state="S", admin2="c3", date=day(2), confirmed=5, deaths=0),
        dict(uid=1, state="S", admin2="c1", date=day(2), confirmed=9, deaths=0),
        dict(uid=2, state="S", admin2="c2", date=day(2), confirmed=9, deaths=0),
        dict(uid=4, state="S", admin2="c4", date=day(2), confirmed=1, deaths=0),
    )
    got = collect(ranking.state_top_counties(counties).orderBy("position"), "position", "uid", "confirmed")
    assert got == [(1, 1, 9), (2, 2, 9), (3, 3, 5)]


def test_province_latest_keeps_null_province_group(spark):
    ts = dt.datetime(2023, 3, 2, tzinfo=dt.timezone.utc)
    locs = frame(
        spark, PROVINCE_DAILY,
        dict(entity="a", province=None, date=day(1), confirmed=1, last_update=ts),
        dict(entity="a", province=None, date=day(2), confirmed=2, last_update=ts),
        dict(entity="a", province="p", date=day(1), confirmed=3, last_update=ts),
    )
    got = sorted(collect(timeseries.province_latest(locs), "province", "date", "confirmed"), key=str)
    assert got == [("p", day(1), 3), (None, day(2), 2)]


# --- snapshot from the panel ------------------------------------------------


def test_build_latest_snapshot_week_change_and_ratios(spark):
    panel = frame(
        spark, COUNTRY_DAILY,
        panel_row("a", day(1), 100),
        panel_row("a", day(8), 201, deaths=2, recovered=0),
        panel_row("b", day(8), 10),
    )
    got = {r["entity"]: r for r in snapshot.build_latest_snapshot(panel).collect()}
    assert got["a"]["confirmed_last_week"] == 100
    assert got["a"]["week_change"] == 101
    assert got["a"]["week_pct_increase"] == 101.0
    assert got["a"]["deaths_per_100_cases"] == 1.0
    assert got["a"]["deaths_per_100_recovered"] == float("inf")
    assert got["b"]["confirmed_last_week"] is None


@pytest.mark.parametrize(
    "x, y, expected",
    [(201, 20000, 1.01), (1, 3, 33.33), (2, 3, 66.67), (-1, 8, -12.5), (5, 0, float("inf")), (0, 0, 0.0), (None, 4, None)],
)
def test_per_100_rounded_is_exact_half_away_from_zero(spark, x, y, expected):
    df = spark.createDataFrame([(x, y)], "x bigint, y bigint")
    assert df.select(per_100_rounded("x", "y")).first()[0] == expected


def test_writes_to_an_unwritable_path_raise(spark, scratch):
    from epiwatch.sources.files import write_csv, write_parquet

    blocker = f"{scratch}/a_file"
    with open(blocker, "w") as handle:
        handle.write("not a folder")
    df = spark.range(3)
    with pytest.raises(Exception):
        write_parquet(df, f"{blocker}/out")
    with pytest.raises(Exception):
        write_csv(df, f"{blocker}/out")



def test_recovery_lag_with_and_without_recoveries(spark):
    panel = frame(
        spark, COUNTRY_DAILY,
        panel_row("a", day(1), 1, new_cases=5, new_recovered=1),
        panel_row("a", day(2), 2, new_cases=9, new_recovered=2),
        panel_row("a", day(5), 3, new_cases=9, new_recovered=7),
        panel_row("b", day(1), 1, new_cases=3, new_recovered=None),
    )
    got = {r["entity"]: (r["cases_peak_date"], r["recoveries_peak_date"], r["lag_days"])
           for r in timeseries.recovery_lag(panel).collect()}
    assert got == {"a": (day(2), day(5), 3), "b": (day(1), None, None)}


def test_county_reporting_gaps_count_missing_days(spark):
    counties = frame(
        spark, COUNTY_DAILY,
        dict(uid=1, state="S", date=day(1), confirmed=1, deaths=0),
        dict(uid=1, state="S", date=day(4), confirmed=2, deaths=0),
        dict(uid=1, state="S", date=day(4), confirmed=2, deaths=0),
        dict(uid=2, state="S", date=day(1), confirmed=1, deaths=0),
        dict(uid=2, state="S", date=day(2), confirmed=1, deaths=0),
        dict(uid=3, state="Old", date=day(8), confirmed=1, deaths=0),
        dict(uid=3, state="New", date=day(10), confirmed=1, deaths=0),
    )
    got = sorted(tuple(r) for r in timeseries.county_reporting_gaps(counties).collect())
    # county 1 misses days 2-3 (week 1); county 3 misses day 9 (week 2), under its latest state
    assert got == [("New", day(8), 1, 1), ("S", day(1), 2, 1)]


def test_county_hotspots_takes_labels_from_the_latest_report(spark):
    import datetime as dt

    from epiwatch.operators import timeseries

    def series(uid, rise, state="S", name="n"):
        return [(uid, state, name, dt.date(2023, 3, 1 + d), rise * d, 0) for d in range(9)]

    renamed = [(1, "old" if d < 5 else "S", "before" if d < 7 else "now", dt.date(2023, 3, 1 + d), 100 * d, 0) for d in range(9)]
    rows = renamed + [r for uid in range(2, 9) for r in series(uid, 1)]
    counties = spark.createDataFrame(rows, "uid long, state string, admin2 string, date date, confirmed long, deaths long")
    got = timeseries.county_hotspots(counties).collect()
    assert [tuple(r) for r in got] == [("S", 1, "now", dt.date(2023, 3, 9), 100.0, 107 / 8, 800 / 107)]
