"""Physical plan checks: work stays in the JVM, filters reach the scan, top-k is cut early."""

from __future__ import annotations

import re

import pytest

from epiwatch.plans import reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

# Queries whose work is all Spark expressions.
JVM_ONLY = [
    "null_audit", "fill_missing", "standardize_names", "dedupe_by_key", "entity_series", "geo_points",
    "high_risk", "infection_rate", "recovery_rate", "classify_severity", "geo_bubbles",
    "distinct_counties_per_state", "province_latest", "snapshot_panel_consistency",
    "unmatched_entities", "rolling_new_cases_7d", "region_monthly_new_cases", "entity_peak_dates",
    "continent_summary", "census_rate_check", "cumulative_regressions", "state_top_counties",
    "case_forecast", "geo_density_grid", "region_weekly_growth", "snapshot_infection_rate",
    "region_recovery_rate", "build_latest_snapshot", "reconcile", "large_mismatches", "peak_dates",
    "peak_markers", "region_summary", "monthly_totals", "monthly_totals_by_year", "state_counts",
    "severity_counts", "peak_values", "region_share", "severity_share", "mortality_report",
    "highest_death_rate", "most_recovered_region", "cases_peak_date", "deaths_peak_date",
    "best_recovery_entity", "world_daily_rollup", "death_growth_by_entity", "state_daily_totals",
    "county_daily_new_cases", "approx_distinct_counties", "approx_recovery_rate_quantiles",
    "approx_heavy_states", "approx_entity_count_by_region", "death_growth", "daily_increase",
    "top_per_region", "daily_series", "top_confirmed", "top_death_rate", "top_infection_rate",
    "best_recovery", "worst_recovery", "daily_increase_all", "province_coordinate_drift",
    "county_hotspots", "doubling_time", "reporting_lag", "state_weekly_growth", "region_weekly_fatality",
    "recovery_lag", "county_reporting_gaps", "late_report_share", "county_correction_days",
    "reproduction_number", "place_growth_outliers", "region_totals_as_published", "county_surrounding_cases",
    "case_totals_all_levels",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_the_plan(spark, sf001, name):
    text = plan_text(getattr(reports, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), text


@pytest.mark.parametrize("name", [*JVM_ONLY, "name_match_candidates", "growth_curve_fit", "case_clusters"])
def test_no_cartesian_joins(spark, sf001, name):
    text = plan_text(getattr(reports, name)(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_one_place_filter_reaches_the_scan(spark, sf001):
    text = plan_text(reports.entity_series(spark, sf001, "USA"))
    assert "PushedFilters: [In(entity, [US,USA])" in text or "PushedFilters: [In(entity, [USA,US])" in text


def test_point_filters_reach_the_scan(spark, sf001):
    text = plan_text(reports.geo_points(spark, sf001))
    for pushed in ("IsNotNull(lat)", "IsNotNull(lon)", "GreaterThan(confirmed,0)"):
        assert pushed in text
    assert "ReadSchema: struct<lat:double,lon:double,confirmed:bigint>" in text


@pytest.mark.parametrize("name", ["top_per_region", "state_top_counties"])
def test_group_top_k_is_limited_before_the_shuffle(spark, sf001, name):
    text = plan_text(getattr(reports, name)(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("name", ["top_confirmed", "best_recovery", "worst_recovery", "state_counts"])
def test_top_k_needs_no_full_sort(spark, sf001, name):
    assert "TakeOrderedAndProject" in plan_text(getattr(reports, name)(spark, sf001))


def test_peaks_use_scalar_subqueries_not_joins(spark, sf001):
    text = plan_text(reports.peak_dates(spark, sf001))
    assert "Subquery" in text and "Join" not in text


def test_latest_snapshot_scans_the_panel_once(spark, sf001):
    text = plan_text(reports.build_latest_snapshot(spark, sf001))
    assert text.count("FileScan parquet") == 1


def test_name_folding_runs_once_on_unmatched_names(spark, sf001):
    # The unmatched names are folded once and checkpointed; the pairing
    # reads that small table, with no further scan or Python evaluation.
    text = plan_text(reports.name_match_candidates(spark, sf001))
    assert "FileScan" not in text
    assert not any(node in text for node in PYTHON_NODES)


def test_dedupe_combines_copies_before_the_shuffle(spark, sf001):
    text = plan_text(reports.dedupe_by_key(spark, sf001))
    exchange = text.index("Exchange hashpartitioning")
    assert "partial_max" in text[exchange:]


def test_hot_key_holding_a_third_of_rows(spark, sf001):
    """A stuck feed repeats one place-day many times; the result is unchanged
    and the repeated key leaves each input partition as one partial row.

    The repeated copies are made up for the test.
    """
    from pyspark.sql import functions as F

    from epiwatch.operators.cleaning import clean_panel
    from epiwatch.sources.catalog import read_source

    raw = read_source(spark, sf001, "country_daily")
    n = raw.count()
    hot = raw.where(F.col("entity") == "US").first()
    copies = spark.range(n // 2).select(
        *[F.lit(hot[c]).cast(raw.schema[c].dataType).alias(c) for c in raw.columns]
    )
    skewed = raw.unionByName(copies).repartition(8)
    assert copies.count() >= n // 2
    cleaned = clean_panel(skewed)
    assert sorted(map(tuple, cleaned.collect())) == sorted(map(tuple, clean_panel(raw).collect()))
    cleaned.write.format("noop").mode("overwrite").save()
    stage_rows = cleaned._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in stage_rows


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("monthly_totals", {"entity", "date", "confirmed"}),
        ("daily_increase_all", {"entity", "date", "confirmed"}),
        ("snapshot_panel_consistency", {"entity", "date", "confirmed"}),
        ("region_summary", {"entity", "date", "confirmed", "deaths", "recovered", "region"}),
        ("state_daily_totals", {"uid", "date", "confirmed", "deaths", "state"}),
        ("state_weekly_growth", {"uid", "date", "confirmed", "deaths", "state"}),
        ("county_reporting_gaps", {"uid", "date", "state"}),
    ],
)
def test_only_needed_columns_are_read(spark, sf001, name, columns):
    text = plan_text(getattr(reports, name)(spark, sf001))
    read = [set(re.findall(r"(\w+):", schema)) for schema in re.findall(r"ReadSchema: struct<([^>]*)>", text)]
    assert columns in read and all(r <= columns for r in read)


def test_reporting_gaps_need_one_scan_and_no_join(spark, sf001):
    text = plan_text(reports.county_reporting_gaps(spark, sf001))
    assert text.count("FileScan parquet") == 1 and "Join" not in text


def test_fewer_columns_keep_the_same_copy(spark, sf001):
    """Leaving columns out of the comparison changes no value of those that stay."""
    whole = reports.cleaned_panel(spark, sf001)
    for columns in (["confirmed"], ["region"], ["new_cases", "region"], ["new_recovered"]):
        few = reports.cleaned_panel(spark, sf001, columns=columns)
        assert few.columns == ["entity", "date", *columns]
        assert few.exceptAll(whole.select(few.columns)).isEmpty()
        assert few.count() == whole.count()
