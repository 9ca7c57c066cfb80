"""Laws the results must keep on real test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from epiwatch.operators import approx, cleaning, summaries, timeseries
from epiwatch.plans import reports
from epiwatch.sources.catalog import read_source
from tests.oracle import duck, spark_rows


def test_cleaning_is_idempotent_and_keeps_one_row_per_key(spark, root):
    folder = f"{root}/odd"
    panel = reports.cleaned_panel(spark, folder)
    assert spark_rows(cleaning.clean_panel(panel)) == spark_rows(panel)
    assert panel.count() == panel.select("entity", "date").distinct().count()


def test_results_survive_repartitioning(spark, root):
    folder = f"{root}/odd"
    raw = read_source(spark, folder, "country_daily")
    shuffled = raw.repartition(7, F.rand(11))
    assert spark_rows(cleaning.clean_panel(shuffled)) == spark_rows(cleaning.clean_panel(raw))
    counties = read_source(spark, folder, "county_daily")
    assert spark_rows(cleaning.dedupe_counties(counties.repartition(5, F.rand(3)))) == spark_rows(
        cleaning.dedupe_counties(counties)
    )


def test_shares_add_up_to_100(spark, sf001):
    total = reports.region_share(spark, sf001).agg(F.sum("share_pct")).first()[0]
    assert abs(total - 100.0) < 1e-9
    total = reports.severity_share(spark, sf001).agg(F.sum("share_pct")).first()[0]
    assert abs(total - 100.0) < 1e-9


def test_region_totals_add_up_to_the_panel(spark, sf001):
    panel = reports.cleaned_panel(spark, sf001)
    by_region = summaries.region_summary(panel).agg(F.sum("total_cases")).first()[0]
    assert by_region == panel.agg(F.sum("confirmed")).first()[0]


def test_daily_increases_add_up_to_last_minus_first(spark, sf001):
    rows = reports.daily_increase_all(spark, sf001)
    per_place = rows.groupBy("entity").agg(
        F.sum("daily_increase").alias("total"),
        F.max_by("confirmed", "date").alias("last"),
        F.min_by("confirmed", "date").alias("first"),
    )
    assert per_place.where(F.col("total") != F.col("last") - F.col("first")).count() == 0


def test_fill_missing_keeps_row_count(spark, sf001):
    assert reports.fill_missing(spark, sf001).count() == read_source(spark, sf001, "province_daily").count()


def test_quarantine_partitions_the_input(spark, root):
    folder = f"{root}/odd"
    valid, quarantined = reports.quarantine_split(spark, folder)
    assert valid.count() + quarantined.count() == read_source(spark, folder, "country_daily").count()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_approximate_distinct_counts_within_five_percent(spark, root, scale):
    folder = f"{root}/{scale}"
    con = duck(folder)
    exact = dict(con.execute(approx.APPROX_DISTINCT_COUNTIES_SQL).fetchall())
    for state, estimate in reports.approx_distinct_counties(spark, folder).collect():
        assert abs(estimate - exact[state]) <= 0.05 * exact[state]
    exact = dict(con.execute(approx.APPROX_ENTITY_COUNT_BY_REGION_SQL).fetchall())
    got = dict(reports.approx_entity_count_by_region(spark, folder).collect())
    assert got.keys() == exact.keys()
    for region, estimate in got.items():
        assert abs(estimate - exact[region]) <= 0.05 * exact[region]


def test_approximate_quantiles_within_rank_error(spark, root):
    folder = f"{root}/sf0.1"
    rates = (
        read_source(spark, folder, "country_latest")
        .where(F.col("confirmed") > 1000)
        .select("region", (F.col("recovered") / F.col("confirmed") * 100).alias("rate"))
    )
    values: dict = {}
    for region, rate in rates.collect():
        values.setdefault(region, []).append(rate)
    for row in reports.approx_recovery_rate_quantiles(spark, folder).collect():
        ordered = sorted(values[row["region"]])
        n = len(ordered)
        assert row["place_count"] == n
        tolerance = max(1, int(0.01 * n))
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = q * n
            positions = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= tolerance + 1


def test_heavy_states_meet_the_share_bounds(spark, root):
    folder = f"{root}/sf0.1"
    counts = dict(
        read_source(spark, folder, "county_daily").groupBy("state").count().collect()
    )
    total = sum(counts.values())
    got = dict(reports.approx_heavy_states(spark, folder).collect())
    for state, n in counts.items():
        if n / total >= 0.05:
            assert state in got
        if n / total < 0.04:
            assert state not in got
    for state, est in got.items():
        assert abs(est - counts[state]) <= 0.01 * total


def test_peak_markers_agree_with_peak_dates(spark, sf001):
    marked = {r["date"] for r in reports.peak_markers(spark, sf001).where("is_peak").collect()}
    peaks = {r["date"] for r in timeseries.peak_dates(read_source(spark, sf001, "world_daily")).collect()}
    assert marked == peaks
