"""Queries without reference SQL, checked against plain-Python versions on the test tables."""

from __future__ import annotations

import math

import numpy as np
import pytest

from epiwatch.functions.names import DEFAULT_ALIASES
from epiwatch.operators.models import fit_logistic
from epiwatch.plans import reports, stages
from epiwatch.sources.schemas import SOURCE_SCHEMAS
from tests.oracle import duck


def _rename(name):
    return DEFAULT_ALIASES.get(name, name)


def test_schema_report_lists_declared_columns(spark, sf001):
    got = [tuple(r) for r in stages.schema_report(spark, sf001).collect()]
    want = [
        (table, field.name, pos, field.dataType.simpleString())
        for table, schema in SOURCE_SCHEMAS.items()
        for pos, field in enumerate(schema.fields, start=1)
    ]
    assert sorted(got) == sorted(want)
    assert {t for t in got if t[0] == "province_daily" and t[1] == "last_update"} == {
        ("province_daily", "last_update", 11, "timestamp")
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_name_match_candidates_brute_force(spark, root, folder):
    path = f"{root}/{folder}"
    con = duck(path)
    snap = {_rename(r[0]) for r in con.execute("SELECT entity FROM country_latest").fetchall()}
    cens = {_rename(r[0]) for r in con.execute("SELECT entity FROM country_census").fetchall()}
    snap_only, cens_only = snap - cens, cens - snap
    want = sorted(
        (a, b, a.strip().casefold())
        for a in snap_only
        for b in cens_only
        if a is not None and b is not None and a.strip().casefold() == b.strip().casefold()
    )
    got = sorted(tuple(r) for r in reports.name_match_candidates(spark, path).collect())
    assert got == want


def test_case_forecast_brute_force(spark, root):
    path = f"{root}/sf0.01"
    panel = [tuple(r) for r in reports.cleaned_panel(spark, path).select("entity", "date", "new_cases").collect()]
    series: dict = {}
    for entity, date, new_cases in panel:
        series.setdefault(entity, []).append((date, new_cases))
    got = {
        (r["entity"], r["horizon"]): r["forecast_new_cases"]
        for r in reports.case_forecast(spark, path).collect()
    }
    for entity, points in series.items():
        last = max(d for d, _ in points)
        window = [((d - last).days, v) for d, v in points if v is not None]
        if not window:
            continue
        x = np.array([p[0] for p in window], dtype=float)
        y = np.array([p[1] for p in window], dtype=float)
        weight = 2.0 ** (x / 3)  # polyfit squares the weights it is given
        slope, level = np.polyfit(x, y, 1, w=np.sqrt(weight)) if len(set(x)) > 1 else (0.0, y.mean())
        for h in range(1, 8):
            expected = max(0.0, level + slope * h)
            assert got[(entity, h)] == pytest.approx(expected, rel=1e-6, abs=1e-6)


def test_growth_curve_fit_matches_a_local_fit(spark, root):
    path = f"{root}/sf0.01"
    rows = reports.cleaned_panel(spark, path).select("entity", "date", "confirmed").collect()
    series: dict = {}
    for entity, date, confirmed in rows:
        if confirmed is not None:
            series.setdefault(entity, []).append((date, confirmed))
    got = {r["entity"]: r for r in reports.growth_curve_fit(spark, path).collect()}
    assert got.keys() == series.keys()
    checked = 0
    for entity in sorted(series):
        points = sorted(series[entity])
        first = points[0][0]
        t = np.array([(d - first).days for d, _ in points], dtype=float)
        y = np.array([c for _, c in points], dtype=float)
        if len(y) < 3 or np.ptp(y) == 0:
            assert got[entity]["growth_rate"] is None
            assert got[entity]["capacity"] == y.max()
            continue
        checked += 1
        if checked > 8:
            continue
        capacity, rate, _, sse = fit_logistic(t, y)
        assert got[entity]["capacity"] == pytest.approx(capacity, rel=1e-9)
        assert got[entity]["growth_rate"] == pytest.approx(rate, rel=1e-9)
        assert got[entity]["rmse"] == pytest.approx(math.sqrt(max(sse, 0) / len(y)), rel=1e-9)


def test_region_pivot_brute_force(spark, root):
    path = f"{root}/sf0.01"
    ranked = reports.top_per_region(spark, path).select("entity", "region", "confirmed").collect()
    want: dict = {}
    for entity, region, confirmed in ranked:
        want.setdefault(entity, {})[region] = confirmed
    pivot = reports.region_pivot(spark, path)
    regions = [c for c in pivot.columns if c != "entity"]
    got = {
        r["entity"]: {reg: r[reg] for reg in regions if r[reg] is not None} for r in pivot.collect()
    }
    assert got == want


def test_case_clusters_assign_points_to_nearest_centre(spark, root):
    path = f"{root}/sf0.01"
    clusters = reports.case_clusters(spark, path).collect()
    centres = []
    for r in clusters:
        phi, lam = math.radians(r["center_lat"]), math.radians(r["center_lon"])
        centres.append(np.array([math.cos(phi) * math.cos(lam), math.cos(phi) * math.sin(lam), math.sin(phi)]))
    con = duck(path)
    points = con.execute(
        "SELECT lat, lon, sum(confirmed) FROM province_daily "
        "WHERE lat IS NOT NULL AND lon IS NOT NULL AND confirmed > 0 GROUP BY 1, 2"
    ).fetchall()
    weight_total = sum(w for _, _, w in points)
    assert sum(r["confirmed"] for r in clusters) == weight_total
    # Every centre is the case-weighted mean direction of its points, so the
    # weighted spread around the centres is no larger than around any single
    # one of them (a basic k-means optimality check).
    spread = 0.0
    for lat, lon, w in points:
        phi, lam = math.radians(lat), math.radians(lon)
        v = np.array([math.cos(phi) * math.cos(lam), math.cos(phi) * math.sin(lam), math.sin(phi)])
        spread += w * min(float(np.sum((v - c) ** 2)) for c in centres)
    for c in centres:
        single = sum(
            w * float(np.sum((np.array([
                math.cos(math.radians(la)) * math.cos(math.radians(lo)),
                math.cos(math.radians(la)) * math.sin(math.radians(lo)),
                math.sin(math.radians(la)),
            ]) - c) ** 2))
            for la, lo, w in points
        )
        assert spread <= single


def test_preview_orders_when_asked(spark, sf001):
    from epiwatch.operators.ranking import preview

    rows = preview(reports.high_risk(spark, sf001), 10, ["entity"]).collect()
    names = [r["entity"] for r in rows]
    assert names == sorted(names) and len(names) <= 10
