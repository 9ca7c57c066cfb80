"""Every query with a fixed answer against its reference SQL, on three data folders.

``odd`` holds NULLs, repeated rows and repeated keys; the ordered queries
are also compared row by row in order.
"""

from __future__ import annotations

import pytest

from epiwatch import streaming
from epiwatch.operators import (
    approx,
    cleaning,
    directory,
    metrics,
    nearby,
    ranking,
    reconcile,
    revisions,
    snapshot,
    spread,
    summaries,
    timeseries,
)
from epiwatch.plans import reports, stages
from epiwatch.streaming import jobs as stream_jobs
from epiwatch.streaming import silence
from tests.oracle import assert_same, duck

# (job, reference SQL, result order is part of the answer)
CASES = {
    "null_audit": (reports.null_audit, cleaning.NULL_AUDIT_SQL, False),
    "fill_missing": (reports.fill_missing, cleaning.FILL_MISSING_SQL, False),
    "standardize_names": (reports.standardize_names, cleaning.STANDARDIZE_NAMES_SQL, False),
    "dedupe_by_key": (reports.dedupe_by_key, cleaning.DEDUPE_BY_KEY_SQL, False),
    "entity_series": (reports.entity_series, timeseries.ENTITY_SERIES_SQL, True),
    "geo_points": (reports.geo_points, metrics.GEO_POINTS_SQL, False),
    "high_risk": (reports.high_risk, metrics.HIGH_RISK_SQL, False),
    "infection_rate": (reports.infection_rate, metrics.INFECTION_RATE_SQL, False),
    "recovery_rate": (reports.recovery_rate, metrics.RECOVERY_RATE_SQL, False),
    "classify_severity": (reports.classify_severity, metrics.CLASSIFY_SEVERITY_SQL, False),
    "geo_bubbles": (reports.geo_bubbles, metrics.GEO_BUBBLES_SQL, False),
    "distinct_counties_per_state": (
        reports.distinct_counties_per_state, summaries.DISTINCT_COUNTIES_PER_STATE_SQL, True),
    "province_latest": (reports.province_latest, timeseries.PROVINCE_LATEST_SQL, False),
    "snapshot_panel_consistency": (
        reports.snapshot_panel_consistency, reconcile.SNAPSHOT_PANEL_CONSISTENCY_SQL, False),
    "unmatched_entities": (reports.unmatched_entities, reconcile.UNMATCHED_ENTITIES_SQL, False),
    "rolling_new_cases_7d": (reports.rolling_new_cases_7d, timeseries.ROLLING_NEW_CASES_7D_SQL, False),
    "region_monthly_new_cases": (
        reports.region_monthly_new_cases, summaries.REGION_MONTHLY_NEW_CASES_SQL, False),
    "entity_peak_dates": (reports.entity_peak_dates, timeseries.ENTITY_PEAK_DATES_SQL, False),
    "continent_summary": (reports.continent_summary, summaries.CONTINENT_SUMMARY_SQL, False),
    "census_rate_check": (reports.census_rate_check, metrics.CENSUS_RATE_CHECK_SQL, False),
    "cumulative_regressions": (reports.cumulative_regressions, timeseries.CUMULATIVE_REGRESSIONS_SQL, False),
    "state_top_counties": (reports.state_top_counties, ranking.STATE_TOP_COUNTIES_SQL, False),
    "geo_density_grid": (reports.geo_density_grid, summaries.GEO_DENSITY_GRID_SQL, False),
    "region_weekly_growth": (reports.region_weekly_growth, summaries.REGION_WEEKLY_GROWTH_SQL, False),
    "snapshot_infection_rate": (reports.snapshot_infection_rate, metrics.SNAPSHOT_INFECTION_RATE_SQL, False),
    "region_recovery_rate": (reports.region_recovery_rate, summaries.REGION_RECOVERY_RATE_SQL, False),
    "ingest_sources": (stages.ingest_sources, stages.INGEST_SOURCES_SQL, False),
    "row_counts": (stages.row_counts, stages.ROW_COUNTS_SQL, False),
    "clean_sources": (stages.clean_sources, stages.CLEAN_SOURCES_SQL, False),
    "severity_export": (stages.severity_export, stages.SEVERITY_EXPORT_SQL, False),
    "region_summary_export": (stages.region_summary_export, summaries.REGION_SUMMARY_SQL, False),
    "mortality_report_export": (stages.mortality_report_export, ranking.MORTALITY_REPORT_SQL, True),
    "final_report": (stages.final_report, stages.FINAL_REPORT_SQL, False),
    "build_latest_snapshot": (reports.build_latest_snapshot, snapshot.BUILD_LATEST_SNAPSHOT_SQL, False),
    "quarantine_invalid_rows": (stages.quarantine_invalid_rows, cleaning.QUARANTINE_INVALID_ROWS_SQL, False),
    "reconcile": (reports.reconcile, reconcile.RECONCILE_SQL, False),
    "large_mismatches": (reports.large_mismatches, reconcile.LARGE_MISMATCHES_SQL, False),
    "peak_dates": (reports.peak_dates, timeseries.PEAK_DATES_SQL, False),
    "peak_markers": (reports.peak_markers, timeseries.PEAK_MARKERS_SQL, False),
    "region_summary": (reports.region_summary, summaries.REGION_SUMMARY_SQL, False),
    "monthly_totals": (reports.monthly_totals, summaries.MONTHLY_TOTALS_SQL, True),
    "monthly_totals_by_year": (reports.monthly_totals_by_year, summaries.MONTHLY_TOTALS_BY_YEAR_SQL, True),
    "state_counts": (reports.state_counts, summaries.STATE_COUNTS_SQL, True),
    "severity_counts": (reports.severity_counts, summaries.SEVERITY_COUNTS_SQL, False),
    "peak_values": (reports.peak_values, timeseries.PEAK_VALUES_SQL, False),
    "region_share": (reports.region_share, summaries.REGION_SHARE_SQL, False),
    "severity_share": (reports.severity_share, summaries.SEVERITY_SHARE_SQL, False),
    "mortality_report": (reports.mortality_report, ranking.MORTALITY_REPORT_SQL, True),
    "highest_death_rate": (reports.highest_death_rate, ranking.HIGHEST_DEATH_RATE_SQL, False),
    "most_recovered_region": (reports.most_recovered_region, ranking.MOST_RECOVERED_REGION_SQL, False),
    "cases_peak_date": (reports.cases_peak_date, timeseries.CASES_PEAK_DATE_SQL, False),
    "deaths_peak_date": (reports.deaths_peak_date, timeseries.DEATHS_PEAK_DATE_SQL, False),
    "best_recovery_entity": (reports.best_recovery_entity, ranking.BEST_RECOVERY_ENTITY_SQL, False),
    "world_daily_rollup": (reports.world_daily_rollup, summaries.WORLD_DAILY_ROLLUP_SQL, False),
    "death_growth_by_entity": (reports.death_growth_by_entity, timeseries.DEATH_GROWTH_BY_ENTITY_SQL, False),
    "state_daily_totals": (reports.state_daily_totals, summaries.STATE_DAILY_TOTALS_SQL, False),
    "county_daily_new_cases": (reports.county_daily_new_cases, timeseries.COUNTY_DAILY_NEW_CASES_SQL, False),
    "stream_region_totals": (streaming.stream_region_totals, stream_jobs.STREAM_REGION_TOTALS_SQL, False),
    "stream_panel_upsert": (streaming.stream_panel_upsert, stream_jobs.STREAM_PANEL_UPSERT_SQL, False),
    "stream_late_province_reports": (
        streaming.stream_late_province_reports, stream_jobs.STREAM_LATE_PROVINCE_REPORTS_SQL, False),
    "stream_state_weekly_counts": (
        streaming.stream_state_weekly_counts, stream_jobs.STREAM_STATE_WEEKLY_COUNTS_SQL, False),
    "stream_latest_per_place": (
        streaming.stream_latest_per_place, stream_jobs.STREAM_LATEST_PER_PLACE_SQL, False),
    "stream_silent_places": (streaming.stream_silent_places, silence.STREAM_SILENT_PLACES_SQL, False),
    "approx_heavy_states": (reports.approx_heavy_states, approx.APPROX_HEAVY_STATES_SQL, False),
    "death_growth": (reports.death_growth, timeseries.DEATH_GROWTH_SQL, True),
    "daily_increase": (reports.daily_increase, timeseries.DAILY_INCREASE_SQL, True),
    "top_per_region": (reports.top_per_region, ranking.TOP_PER_REGION_SQL, False),
    "daily_series": (reports.daily_series, timeseries.DAILY_SERIES_SQL, True),
    "top_confirmed": (reports.top_confirmed, ranking.TOP_CONFIRMED_SQL, True),
    "top_death_rate": (reports.top_death_rate, ranking.TOP_DEATH_RATE_SQL, True),
    "top_infection_rate": (reports.top_infection_rate, ranking.TOP_INFECTION_RATE_SQL, True),
    "best_recovery": (reports.best_recovery, ranking.BEST_RECOVERY_SQL, True),
    "worst_recovery": (reports.worst_recovery, ranking.WORST_RECOVERY_SQL, True),
    "daily_increase_all": (reports.daily_increase_all, timeseries.DAILY_INCREASE_ALL_SQL, False),
    "state_weekly_growth": (reports.state_weekly_growth, summaries.STATE_WEEKLY_GROWTH_SQL, False),
    "doubling_time": (reports.doubling_time, timeseries.DOUBLING_TIME_SQL, False),
    "reporting_lag": (reports.reporting_lag, summaries.REPORTING_LAG_SQL, False),
    "county_hotspots": (reports.county_hotspots, timeseries.COUNTY_HOTSPOTS_SQL, False),
    "province_coordinate_drift": (reports.province_coordinate_drift, metrics.COORDINATE_DRIFT_SQL, False),
    "region_weekly_fatality": (reports.region_weekly_fatality, summaries.REGION_WEEKLY_FATALITY_SQL, False),
    "recovery_lag": (reports.recovery_lag, timeseries.RECOVERY_LAG_SQL, False),
    "county_reporting_gaps": (reports.county_reporting_gaps, timeseries.COUNTY_REPORTING_GAPS_SQL, False),
    "late_report_share": (reports.late_report_share, summaries.LATE_REPORT_SHARE_SQL, False),
    "region_testing_coverage": (reports.region_testing_coverage, summaries.REGION_TESTING_COVERAGE_SQL, False),
    "county_complete_series": (reports.county_complete_series, timeseries.COUNTY_COMPLETE_SERIES_SQL, False),
    "county_correction_days": (reports.county_correction_days, timeseries.COUNTY_CORRECTION_DAYS_SQL, False),
    "reproduction_number": (reports.reproduction_number, spread.REPRODUCTION_NUMBER_SQL, False),
    "place_growth_outliers": (reports.place_growth_outliers, spread.PLACE_GROWTH_OUTLIERS_SQL, False),
    "region_totals_as_published": (
        reports.region_totals_as_published, revisions.REGION_TOTALS_AS_PUBLISHED_SQL, False),
    "county_surrounding_cases": (reports.county_surrounding_cases, nearby.COUNTY_SURROUNDING_CASES_SQL, False),
    "county_outbreaks": (reports.county_outbreaks, nearby.COUNTY_OUTBREAKS_SQL, False),
    "place_directory": (stages.place_directory, directory.PLACE_DIRECTORY_SQL, False),
    "case_totals_all_levels": (reports.case_totals_all_levels, summaries.CASE_TOTALS_ALL_LEVELS_SQL, False),
}

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections(root):
    return {name: duck(f"{root}/{name}") for name in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, root, connections, folder, name):
    job, sql, ordered = CASES[name]
    assert_same(job(spark, f"{root}/{folder}"), connections[folder], sql, ordered)
