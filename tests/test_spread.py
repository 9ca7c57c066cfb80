"""Reproduction numbers, medians, phases, neighbours, outbreaks and publication days on small inputs.

All rows here, place names included, are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from itertools import combinations

import numpy as np
import pytest

from epiwatch.operators import directory, graph, nearby, revisions, spread
from epiwatch.plans import reports, stages
from epiwatch.sources.schemas import COUNTRY_DAILY, COUNTY_DAILY, PROVINCE_DAILY
from tests.test_worked_examples import day, published, result, table


def test_equal_cases_every_day_give_one(spark):
    rows = [("Avaria", day(n), 100 * n) for n in range(1, 31) if n % 5 or n == 30]  # missing days are spread by the level
    steady = [("Bostia", day(n), 100 * n) for n in range(1, 31)]
    flat = [("Celoria", day(n), 7) for n in range(1, 20)]
    panel = table(spark, COUNTRY_DAILY, "entity date confirmed", *rows, *steady, *flat, *steady)
    out = {(r.entity, r.date): r for r in spread.reproduction_number(panel).collect()}
    assert {r.reproduction_number for r in out.values() if r.entity == "Bostia"} == {1.0}
    assert min(d for e, d in out if e == "Bostia") == day(15)
    assert {(r.cases_7d, r.reproduction_number) for r in out.values() if r.entity == "Celoria"} == {(0, None)}


@pytest.mark.parametrize("size", [1, 2, 3, 50, 51])
def test_exact_medians_equal_the_plain_median(spark, size):
    pick = random.Random(size)
    groups = {"north": [pick.uniform(-2, 5) for _ in range(size)], None: [float(pick.randrange(3)) for _ in range(size)]}
    groups["ties"] = [1.0] * size + [2.0] * size
    rows = [(g, v) for g, values in groups.items() for v in [*values, None]]
    out = spread.exact_medians(spark.createDataFrame(rows, "region string, growth double"), "region", "growth")
    assert {r.region: r.median for r in out.collect()} == pytest.approx({g: statistics.median(v) for g, v in groups.items()})


def _best_cuts(growth: list[float], penalty: float) -> list[int]:
    n, options = len(growth), []
    for k in range(n):
        for inner in combinations(range(1, n), k):
            cuts = [*inner, n]
            parts = [growth[a:b] for a, b in zip([0, *inner], cuts, strict=True)]
            cost = sum(sum((v - np.mean(p)) ** 2 for v in p) for p in parts) + penalty * len(parts)
            options.append((cost, len(cuts), cuts))
    least = min(cost for cost, _, _ in options)
    return min((size, cuts) for cost, size, cuts in options if cost <= least + 1e-9)[1]


def test_phases_equal_trying_every_cut():
    pick = random.Random(4)
    for n in range(1, 10):
        for levels in (2, 3, 100):
            growth = [pick.randrange(levels) / 2 for _ in range(n)]
            for penalty in (0.1, 0.5, 2.0):
                assert spread.steady_phases(np.array(growth, float), penalty) == _best_cuts(growth, penalty)


def test_a_turning_point_is_dated(spark):
    level, rows = 0, []
    for week in range(10):  # cases double for five weeks, then halve
        new = 64 * 2 ** min(week, 9 - week)
        for n in range(7):
            level += new
            rows.append(("Avaria", day(7 * week + n + 1), level))
    panel = table(spark, COUNTRY_DAILY, "entity date confirmed", *rows, ("Bostia", day(1), 5))
    out = sorted(spread.place_wave_breaks(panel).collect(), key=lambda r: r.start_date)
    assert all(r.entity == "Avaria" for r in out)
    assert out[-1].end_date == day(70) and out[0].growth_factor > 1.5 and out[-1].growth_factor < 0.7
    for before, after in zip(out, out[1:], strict=False):
        assert after.start_date == before.end_date + dt.timedelta(days=1)


def test_phases_of_the_panel_equal_a_plain_loop(spark, root):
    folder = f"{root}/odd"
    levels = {}
    for r in spread.daily_levels(reports.raw_panel(spark, folder)).collect():
        levels.setdefault(r.entity, {})[r.date] = r.level
    want = {}
    for entity, known in levels.items():
        first, last, one = min(known), max(known), dt.timedelta(days=1)
        ends = [last - 7 * k * one for k in range((last - first).days // 7 + 1)][::-1]
        cases = {e: known[e] - known[e - 7 * one] for e in ends if e - 7 * one >= first}
        growth = [(e, math.log((cases[e] + 1) / (cases[e - 7 * one] + 1))) for e in ends if (e - first).days >= 14]
        start = 0
        for end in spread.steady_phases(np.array([g for _, g in growth]), 0.5) if growth else []:
            mean = np.mean([g for _, g in growth[start:end]])
            want[entity, growth[start][0] - 6 * one] = (growth[end - 1][0], pytest.approx(math.exp(mean)))
            start = end
    got = {(r.entity, r.start_date): (r.end_date, r.growth_factor) for r in reports.place_wave_breaks(spark, folder).collect()}
    assert got == want


def test_neighbours_across_the_pole_and_the_date_line(spark):
    at = {1: (89.9, 0.0), 2: (89.9, 180.0), 3: (10.0, 179.9), 4: (10.0, -179.9), 5: (10.0, -179.9), 6: (0.0, 0.0), 7: (-45.0, 3.0)}
    rows = [(uid, lat, lon, day(n), uid * n) for uid, (lat, lon) in at.items() for n in (1, 10)]
    out = nearby.county_surrounding_cases(table(spark, COUNTY_DAILY, "uid lat lon date confirmed", *rows, *rows))
    assert result(out, "uid week_cases neighbour_count neighbour_week_cases") == [
        (1, 9, 1, 18), (2, 18, 1, 9), (3, 27, 2, 81), (4, 36, 2, 72), (5, 45, 2, 63), (7, 63, 0, 0),
    ]


@pytest.mark.parametrize("radius", [30.0, 800.0, 9000.0, 20100.0])
def test_pairs_within_equal_all_pairs(spark, radius):
    pick = random.Random(int(radius))
    points = [(i, math.degrees(math.asin(pick.uniform(-1, 1))), pick.uniform(-180, 180)) for i in range(120)]
    points += [(200 + i, points[i][1] + 0.1, points[i][2]) for i in range(20)]

    def apart(a, b):
        (_, p, x), (_, q, y) = a, b
        p, x, q, y = map(math.radians, (p, x, q, y))
        chord = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((x - y) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(chord)))

    want = {(a[0], b[0]) for a in points for b in points if apart(a, b) <= radius}
    rows = nearby.pairs_within(spark.createDataFrame(points, "id long, lat double, lon double"), radius).collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(200, 200), (301, 300), (300, 301)]
    found = graph.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = {n: 1 for n in range(1, 41)} | {n: 100 for n in range(100, 130)} | {200: 200, 300: 300, 301: 300}
    assert len(found) == len(want) and {r.node: r.root for r in found} == want
    assert graph.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_late_report_for_an_older_day_changes_nothing(spark):
    rows = [
        ("Avaria", None, "North", day(1), 10, published(2, 5)),
        ("Avaria", None, "North", day(3), 30, published(4, 23, 59)),
        ("Avaria", None, "North", day(2), 99, published(6, 1)),  # late, older day
        ("Bostia", "Upper", "South", day(4), 7, published(5, 0)),
        ("Avaria", None, "South", day(5), 40, published(7, 3)),  # moved to another region
    ]
    out = revisions.region_totals_as_published(table(spark, PROVINCE_DAILY, "entity province region date confirmed last_update", *rows, *rows))
    assert result(out, "region published_on series_count confirmed") == [
        ("North", day(2), 1, 10), ("North", day(3), 1, 10), ("North", day(4), 1, 30), ("North", day(5), 1, 30), ("North", day(6), 1, 30),
        ("South", day(5), 1, 7), ("South", day(6), 1, 7), ("South", day(7), 2, 47),
    ]


def test_place_keys_unite_spellings(spark):
    names = ["US", " us\t", "USA", "Rep. of Korea", "KOREA\n", "south korea", "Rep. of  Korea", "ÉLIA", "élia", "Elia", "", None]
    keys = spark.createDataFrame([(n,) for n in names], "n string").select(directory.place_key("n")).collect()
    assert [r[0] for r in keys] == [
        "usa", "usa", "usa", "south korea", "south korea", "south korea", " korea", "élia", "élia", "elia", "", None,
    ]


def test_the_stored_crosswalk_has_each_raw_name_once(spark, root, scratch):
    folder = f"{root}/odd"
    places = stages.place_directory(spark, folder, f"{scratch}/directory")
    crosswalk = spark.read.parquet(f"{scratch}/directory/place_crosswalk")
    assert crosswalk.count() == crosswalk.select("raw_entity").distinct().count()
    assert {r[0] for r in crosswalk.select("place_key").collect()} == {r[0] for r in places.select("place_key").collect()}
    total = places.agg({"panel_rows": "sum", "census_rows": "sum"}).first().asDict()
    assert total["sum(panel_rows)"] == reports.raw_panel(spark, folder).count()
    assert total["sum(census_rows)"] == reports.cleaned_census(spark, folder).count()


def test_crowded_counties_need_few_links(spark, monkeypatch):
    links = []

    def counted(edges):
        links.append(edges.count())
        return graph.connected_components(edges)

    monkeypatch.setattr(nearby, "connected_components", counted)
    crowd = [(k, 40 + k % 20 / 50, -90 + k // 20 / 50) for k in range(1, 201)]
    # One county 90 km north of the crowd, and one 150 km further.
    places = [*crowd, (201, 40.38 + 0.81, -90.0), (202, 42.6, -90.0)]
    rows = [(uid, lat, lon, day(n), cases) for uid, lat, lon in places for n, cases in ((1, 0), (8, 20))]
    out = nearby.county_outbreaks(table(spark, COUNTY_DAILY, "uid lat lon date confirmed", *rows))
    assert sorted(tuple(r) for r in out.collect()) == [(day(8), 1, day(8), 201, 4020), (day(8), 202, day(8), 1, 20)]
    assert links[0] < 50
