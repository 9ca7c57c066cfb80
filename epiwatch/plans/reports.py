"""Report jobs over a folder of source tables.

Each function takes a session and the folder holding the six sources
(``{folder}/{name}.parquet``), applies the standard cleaning its question
needs and returns a lazy DataFrame. Nothing is collected; the caller (or a
sink) runs the plan.

Cleaning conventions shared by the jobs:

* snapshot and second source: aliases renamed (``US`` -> ``USA``,
  ``Korea`` -> ``South Korea``);
* panel: aliases renamed, then one row per (place, day), highest revised
  counts kept;
* county feed: one row per (county, day) where a job asks for it;
* province feed: used as stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwatch.functions.names import DEFAULT_ALIASES, raw_names_for, standardize
from epiwatch.operators import (
    approx,
    cleaning,
    curves,
    geo,
    metrics,
    models,
    nearby,
    ranking,
    reconcile as rec,
    revisions,
    snapshot as snap,
    spread,
    summaries,
    timeseries,
)
from epiwatch.sources.catalog import read_source


def raw_panel(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "country_daily")


def cleaned_panel(
    spark: SparkSession, folder: str, entity: str | None = None, columns: Sequence[str] | None = None
) -> DataFrame:
    """The cleaned panel; with ``entity``, only that place's raw rows are scanned.

    With ``columns``, only the place, the day and these are returned.
    """
    raw = raw_panel(spark, folder)
    if entity is not None:
        raw = raw.where(F.col("entity").isin(raw_names_for(entity, DEFAULT_ALIASES)))
    return cleaning.clean_panel(raw, columns=columns)


def cleaned_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return standardize(read_source(spark, folder, "country_latest"))


def cleaned_census(spark: SparkSession, folder: str) -> DataFrame:
    return standardize(read_source(spark, folder, "country_census"))


def locations(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "province_daily")


def counties(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "county_daily")


def world(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "world_daily")


# --- cleaning -----------------------------------------------------------


def null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Province rows with a missing province name, counted per place."""
    return cleaning.null_audit(locations(spark, folder))


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Province feed with missing province names set to 'Unknown'."""
    return cleaning.fill_missing(locations(spark, folder))


def standardize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Raw place name -> standard name over the panel, snapshot and second source."""
    tables = [read_source(spark, folder, n) for n in ("country_daily", "country_latest", "country_census")]
    return cleaning.name_mapping(tables)


def dedupe_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """County feed with one row per (county, day), highest revised counts kept."""
    return cleaning.dedupe_counties(counties(spark, folder))


def quarantine_split(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined) raw panel rows."""
    return cleaning.split_valid(raw_panel(spark, folder))


# --- metrics and filters --------------------------------------------------


def entity_series(spark: SparkSession, folder: str, entity: str = "USA") -> DataFrame:
    """One place's cleaned daily series in date order."""
    return timeseries.entity_series(cleaned_panel(spark, folder, entity), entity)


def geo_points(spark: SparkSession, folder: str) -> DataFrame:
    """Located case points: coordinates and confirmed counts of province rows with a position and at least one case."""
    return metrics.geo_points(locations(spark, folder))


def geo_bubbles(spark: SparkSession, folder: str, divisor: float = 10_000) -> DataFrame:
    """Located case points with a bubble size proportional to confirmed cases."""
    return metrics.geo_bubbles(locations(spark, folder), divisor)


def high_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Places whose active cases exceed their recoveries in the cleaned snapshot."""
    return metrics.high_risk(cleaned_snapshot(spark, folder))


def infection_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Second-source places with a positive population and their share of population infected, in percent."""
    return metrics.infection_rate(cleaned_census(spark, folder))


def recovery_rate(spark: SparkSession, folder: str, above: int = 1000) -> DataFrame:
    """Snapshot places above a case threshold with their recovery percentage."""
    return metrics.recovery_rate(cleaned_snapshot(spark, folder), above)


def classify_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Each snapshot place's severity class from its confirmed cases."""
    return metrics.classify_severity(cleaned_snapshot(spark, folder))


def snapshot_infection_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Cases per 100,000 people: snapshot counts over second-source population, per paired place."""
    return metrics.snapshot_infection_rate(cleaned_snapshot(spark, folder), cleaned_census(spark, folder))


def province_coordinate_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Provinces whose reported position changes between reports, with first and last position."""
    return metrics.coordinate_drift(locations(spark, folder))


def census_rate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored active and per-million figures of the second source that disagree with its own totals."""
    return metrics.census_rate_check(read_source(spark, folder, "country_census"))


# --- summaries ------------------------------------------------------------


def region_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative cases, deaths and recoveries of the cleaned panel summed per region over all days (case-days)."""
    return summaries.region_summary(cleaned_panel(spark, folder, columns=["region", "confirmed", "deaths", "recovered"]))


def monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative confirmed counts of the cleaned panel summed per calendar month, years merged."""
    return summaries.monthly_totals(cleaned_panel(spark, folder, columns=["confirmed"]))


def monthly_totals_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative confirmed counts of the cleaned panel summed per year and month."""
    return summaries.monthly_totals(cleaned_panel(spark, folder, columns=["confirmed"]), by_year=True)


def state_counts(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The states with the most county-feed rows."""
    return summaries.state_counts(counties(spark, folder), k)


def severity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot places per severity class."""
    return summaries.severity_counts(read_source(spark, folder, "country_latest"))


def severity_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each severity class's percentage of snapshot places."""
    return summaries.severity_share(read_source(spark, folder, "country_latest"))


def region_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's percentage of all summed cleaned-panel cases."""
    return summaries.region_share(cleaned_panel(spark, folder, columns=["region", "confirmed"]))


def continent_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Places, population, cases, deaths and pooled cases per million per continent of the second source."""
    return summaries.continent_summary(read_source(spark, folder, "country_census"))


def region_testing_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Tests per million people and per case per region of the second source, with untested places."""
    return summaries.region_testing_coverage(read_source(spark, folder, "country_census"))


def region_recovery_rate(spark: SparkSession, folder: str, above: int = 1000) -> DataFrame:
    """Pooled recovery percentage per region over snapshot places above a case threshold."""
    return summaries.region_recovery_rate(read_source(spark, folder, "country_latest"), above)


def distinct_counties_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct counties and rows per state of the county feed, most counties first."""
    return summaries.distinct_counties_per_state(counties(spark, folder))


def state_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """State totals per day of the deduplicated county feed, with the number of reporting counties."""
    return summaries.state_daily_totals(counties(spark, folder))


def region_monthly_new_cases(spark: SparkSession, folder: str) -> DataFrame:
    """New cases and deaths per region and calendar month of the cleaned panel."""
    return summaries.region_monthly_new_cases(cleaned_panel(spark, folder, columns=["region", "new_cases", "new_deaths"]))


def case_totals_all_levels(spark: SparkSession, folder: str) -> DataFrame:
    """New cases and deaths of places, regions and the world, by week and by month, in one table."""
    return summaries.case_totals_all_levels(cleaned_panel(spark, folder, columns=["region", "new_cases", "new_deaths"]))


def region_weekly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly new cases per region of the cleaned panel, compared with the week before in percent."""
    return summaries.region_weekly_growth(cleaned_panel(spark, folder, columns=["region", "new_cases"]))


def region_weekly_fatality(spark: SparkSession, folder: str) -> DataFrame:
    """New deaths per 100 new cases per region and week of the cleaned panel."""
    return summaries.region_weekly_fatality(cleaned_panel(spark, folder, columns=["region", "new_cases", "new_deaths"]))


def world_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The world series rebuilt by summing the cleaned panel over places per day."""
    return summaries.world_daily_rollup(cleaned_panel(spark, folder))


def state_weekly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly new cases per state from the county feed, compared with the week before."""
    new_cases = timeseries.county_new_cases(counties(spark, folder), keep=("state",))
    return summaries.state_weekly_growth(new_cases)


def late_report_share(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly share of province reports published 8 or more days after their day, per region."""
    return summaries.late_report_share(locations(spark, folder))


def reporting_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Province reports per region and whole days of publish delay, with shares."""
    return summaries.reporting_lag(locations(spark, folder))


def geo_density_grid(spark: SparkSession, folder: str, on_date: dt.date | None = None) -> DataFrame:
    """Located case points of the last report day counted and summed per one-degree cell."""
    return summaries.geo_density_grid(locations(spark, folder), on_date)


# --- rankings -------------------------------------------------------------


def top_confirmed(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The places with the most confirmed cases in the cleaned snapshot."""
    return ranking.top_confirmed(cleaned_snapshot(spark, folder), k)


def top_death_rate(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The places with the highest stored deaths per 100 cases in the cleaned snapshot."""
    return ranking.top_death_rate(cleaned_snapshot(spark, folder), k)


def top_infection_rate(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Second-source places with the highest share of population infected."""
    return ranking.top_infection_rate(cleaned_census(spark, folder), k)


def best_recovery(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Snapshot places above a case threshold with the highest recovery percentage."""
    return ranking.best_recovery(cleaned_snapshot(spark, folder), k)


def worst_recovery(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Snapshot places above a case threshold with the lowest recovery percentage."""
    return ranking.worst_recovery(cleaned_snapshot(spark, folder), k)


def mortality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every place's confirmed cases, deaths and stored death ratio, highest ratio first."""
    return ranking.mortality_report(cleaned_snapshot(spark, folder))


def top_per_region(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Snapshot places ranked by confirmed within region, top ``k`` dense ranks."""
    return ranking.top_per_region(cleaned_snapshot(spark, folder), k)


def region_pivot(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The per-region top places as a place x region matrix of confirmed cases."""
    return ranking.region_pivot(ranking.top_per_region(cleaned_snapshot(spark, folder), k))


def highest_death_rate(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot place with the highest stored deaths per 100 cases."""
    return ranking.highest_death_rate(cleaned_snapshot(spark, folder))


def best_recovery_entity(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot place above 1000 cases with the highest recovery percentage."""
    return ranking.best_recovery_entity(cleaned_snapshot(spark, folder))


def most_recovered_region(spark: SparkSession, folder: str) -> DataFrame:
    """The region with the largest summed recoveries in the cleaned panel (a count, not a rate)."""
    return ranking.most_recovered_region(cleaned_panel(spark, folder, columns=["region", "confirmed", "deaths", "recovered"]))


def state_top_counties(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The counties with the most confirmed cases on their latest day, per state."""
    return ranking.state_top_counties(counties(spark, folder), k)


# --- time series ----------------------------------------------------------


def daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """The world daily series in date order."""
    return timeseries.daily_series(world(spark, folder))


def death_growth(spark: SparkSession, folder: str) -> DataFrame:
    """World death growth ratio, in date order."""
    daily = world(spark, folder).select("date", "new_deaths")
    return timeseries.death_growth(daily).orderBy("date")


def death_growth_by_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day death growth ratio of every place of the cleaned panel."""
    panel = cleaned_panel(spark, folder, columns=["new_deaths"])
    return timeseries.death_growth(panel, by=("entity",))


def daily_increase(spark: SparkSession, folder: str, entity: str = "USA") -> DataFrame:
    """One place's day-to-day rise in cumulative confirmed cases, in date order."""
    rows = timeseries.daily_increase(cleaned_panel(spark, folder, entity), entity)
    return rows.orderBy("date")


def daily_increase_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every place's day-to-day rise in cumulative confirmed cases."""
    panel = cleaned_panel(spark, folder, columns=["confirmed"])
    return timeseries.daily_increase(panel, entity=None)


def rolling_new_cases_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Each place's seven-day mean of new cases over calendar days."""
    return timeseries.rolling_mean(cleaned_panel(spark, folder, columns=["new_cases"]), "new_cases", 7)


def cumulative_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a place's cumulative confirmed count fell below its previous report."""
    return timeseries.cumulative_regressions(cleaned_panel(spark, folder, columns=["confirmed"]))


def entity_peak_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each place's day of most new cases (earliest on ties)."""
    return timeseries.entity_peak_dates(cleaned_panel(spark, folder, columns=["new_cases"]))


def peak_values(spark: SparkSession, folder: str) -> DataFrame:
    """The largest world daily new cases and new deaths, as one row."""
    return timeseries.peak_values(world(spark, folder))


def peak_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The world days on which new cases or new deaths reached their maximum."""
    return timeseries.peak_dates(world(spark, folder))


def peak_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Every world day marked with whether it is a peak day of new cases or new deaths."""
    return timeseries.peak_markers(world(spark, folder))


def cases_peak_date(spark: SparkSession, folder: str) -> DataFrame:
    """The world day with the most new cases."""
    return timeseries.cases_peak_date(world(spark, folder))


def deaths_peak_date(spark: SparkSession, folder: str) -> DataFrame:
    """The world day with the most new deaths."""
    return timeseries.deaths_peak_date(world(spark, folder))


def county_daily_new_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Each county's daily new cases and deaths from its deduplicated cumulative counts."""
    return timeseries.county_new_cases(counties(spark, folder))


def doubling_time(spark: SparkSession, folder: str) -> DataFrame:
    """Days each place's cumulative confirmed count took to double, back from its latest report."""
    return timeseries.doubling_time(cleaned_panel(spark, folder, columns=["confirmed"]))


def county_hotspots(spark: SparkSession, folder: str, factor: float = 3.0) -> DataFrame:
    """Counties whose mean daily new cases over their latest week exceed a multiple of their state's."""
    return timeseries.county_hotspots(counties(spark, folder), factor)


def recovery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Days from each place's day of most new cases to its day of most new recoveries."""
    return timeseries.recovery_lag(cleaned_panel(spark, folder, columns=["new_cases", "new_recovered"]))


def county_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """County-days missing between each county's first and last report, per state and week."""
    return timeseries.county_reporting_gaps(counties(spark, folder))


def county_complete_series(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free daily series per county whose cumulative counts never fall."""
    return timeseries.county_complete_series(counties(spark, folder))


def county_correction_days(spark: SparkSession, folder: str) -> DataFrame:
    """County-days whose cumulative count fell below the previous report, per state and month."""
    return timeseries.county_correction_days(counties(spark, folder))


def reproduction_number(spark: SparkSession, folder: str) -> DataFrame:
    """How many further cases each case causes, for every place and day."""
    return spread.reproduction_number(raw_panel(spark, folder))


def place_growth_outliers(spark: SparkSession, folder: str, factor: float = 2.0) -> DataFrame:
    """Places whose latest week grew far faster than is usual in their region."""
    return spread.place_growth_outliers(raw_panel(spark, folder), factor)


def place_wave_breaks(spark: SparkSession, folder: str, penalty: float = 0.5) -> DataFrame:
    """Each place's phases of steady growth or decline, with the days they turn."""
    return spread.place_wave_breaks(raw_panel(spark, folder), penalty)


def similar_case_curves(spark: SparkSession, folder: str, band: int = 4) -> DataFrame:
    """For each place the one whose epidemic ran most alike, even if earlier, later, faster or slower."""
    return curves.similar_case_curves(raw_panel(spark, folder), band)


def region_totals_as_published(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's total cases as they were known on every publication day."""
    return revisions.region_totals_as_published(locations(spark, folder))


def province_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Each province's most recent report with its position."""
    return timeseries.province_latest(locations(spark, folder))


def build_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each place's latest-day snapshot, with ratios and weekly change, derived from the cleaned panel."""
    return snap.build_latest_snapshot(cleaned_panel(spark, folder))


# --- reconciliation -------------------------------------------------------


def reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute differences of cases, deaths and recoveries per place paired between the snapshot and the second source."""
    return rec.reconcile(cleaned_snapshot(spark, folder), cleaned_census(spark, folder))


def large_mismatches(spark: SparkSession, folder: str, above: int = 10_000) -> DataFrame:
    """Paired places whose confirmed counts differ between the two sources by more than a threshold."""
    return rec.large_mismatches(cleaned_snapshot(spark, folder), cleaned_census(spark, folder), above)


def unmatched_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Place names present in only one of the snapshot and the second source."""
    return rec.unmatched_entities(cleaned_snapshot(spark, folder), cleaned_census(spark, folder))


def name_match_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Pairings of unmatched names that differ only in letter case or surrounding spaces."""
    return rec.name_match_candidates(cleaned_snapshot(spark, folder), cleaned_census(spark, folder))


def snapshot_panel_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Places whose snapshot count disagrees with, or is missing from, the cleaned panel's latest day."""
    # The greatest (day, count) of a place is the same with or without its repeated rows.
    return rec.snapshot_panel_consistency(cleaned_snapshot(spark, folder), standardize(raw_panel(spark, folder)))


# --- approximate ----------------------------------------------------------


def approx_distinct_counties(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct counties per state (HyperLogLog++, within a few percent)."""
    return approx.approx_distinct_counties(counties(spark, folder))


def approx_recovery_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile of recovery percentage per region."""
    return approx.approx_recovery_rate_quantiles(read_source(spark, folder, "country_latest"))


def approx_heavy_states(spark: SparkSession, folder: str, min_share: float = 0.05) -> DataFrame:
    """States holding at least a given share of county-feed rows, with their row counts."""
    return approx.heavy_states(counties(spark, folder), min_share)


def approx_entity_count_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reporting places per region of the raw panel."""
    return approx.approx_entity_count_by_region(raw_panel(spark, folder))


# --- geography and models -------------------------------------------------


def case_clusters(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """Weighted geographic clusters of located case points (k-means on the sphere)."""
    return geo.case_clusters(locations(spark, folder), k=k)


def growth_curve_fit(spark: SparkSession, folder: str) -> DataFrame:
    """A logistic growth curve fitted to each place's cumulative cases: final size, rate and midpoint."""
    return models.growth_curve_fit(cleaned_panel(spark, folder, columns=["confirmed"]))


def case_forecast(spark: SparkSession, folder: str, horizon: int = 7) -> DataFrame:
    """Each place's new cases for the next days from a linear trend over its recent history."""
    return models.case_forecast(cleaned_panel(spark, folder, columns=["new_cases"]), horizon)


def county_surrounding_cases(spark: SparkSession, folder: str, radius_km: float = 100.0) -> DataFrame:
    """The latest week's new cases in each county and in the counties around it."""
    return nearby.county_surrounding_cases(counties(spark, folder), radius_km)


def county_outbreaks(spark: SparkSession, folder: str, radius_km: float = 100.0) -> DataFrame:
    """Surging counties joined into outbreaks, with their start, duration and extent."""
    return nearby.county_outbreaks(counties(spark, folder), radius_km)
