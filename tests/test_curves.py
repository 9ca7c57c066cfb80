"""Nearest case curves against warping every pair."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from epiwatch.functions.names import DEFAULT_ALIASES
from epiwatch.operators import curves
from epiwatch.plans import reports
from epiwatch.sources.schemas import COUNTRY_DAILY
from tests.test_worked_examples import day, table


def _distance(a: list[int], b: list[int], band: int = 4) -> int:
    best = {(-1, -1): 0}
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            if abs(i - j) <= band:
                before = [best[k] for k in ((i - 1, j), (i, j - 1), (i - 1, j - 1)) if k in best]
                if before:
                    best[i, j] = abs(x - y) + min(before)
    return best[len(a) - 1, len(b) - 1]


def _plain_curves(rows: list[tuple]) -> dict[str, list[int]]:
    first, latest = min(d for _, d, _ in rows), max(d for _, d, _ in rows)
    weeks = ((latest - first).days + 1) // 7
    places = {}
    for entity, date, confirmed in rows:
        places.setdefault(DEFAULT_ALIASES.get(entity, entity), []).append((date, confirmed))
    out = {}
    for entity, known in places.items():
        levels = [max([c for d, c in known if d <= latest - dt.timedelta(days=7 * k)], default=0) for k in range(weeks, -1, -1)]
        cases = [after - before for before, after in zip(levels, levels[1:], strict=False)]
        if max(cases, default=0) > 0:
            out[entity] = [1000 * c // max(cases) for c in cases]
    return out


@pytest.mark.parametrize("folder, block", [("sf0.001", 1024), ("sf0.01", 1024), ("odd", 7)])
def test_nearest_curves_equal_warping_every_pair(spark, root, monkeypatch, folder, block):
    monkeypatch.setattr(curves, "BLOCK", block)
    path = f"{root}/{folder}"
    plain = _plain_curves([tuple(r) for r in reports.raw_panel(spark, path).select("entity", "date", "confirmed").collect()])
    want = {}
    for entity, curve in plain.items():
        distance, other = min(((_distance(curve, c), e) for e, c in plain.items() if e != entity), default=(None, None))
        want[entity] = (other, distance)
    got = {r.entity: (r.similar_entity, r.distance) for r in reports.similar_case_curves(spark, path).collect()}
    assert got == want


def test_a_later_epidemic_is_similar_and_ties_take_the_least_name(spark):
    # Place names and counts are made up for the test.
    def epidemic(name: str, start: int, sizes: list[int]) -> list[tuple]:
        total = np.cumsum([0] * start + sizes + [0] * (15 - start - len(sizes)))
        return [(name, day(7 * k + 7), int(c)) for k, c in enumerate(total)]

    rows = epidemic("Avaria", 2, [10, 40, 90, 30]) + epidemic("Bostia", 5, [20, 80, 180, 60]) + epidemic("Celoria", 5, [2, 8, 18, 6])
    rows += epidemic("Dovia", 0, [50] * 15) + [("Empty", day(3), 0), ("Dovia", day(1), 0)]
    out = curves.similar_case_curves(table(spark, COUNTRY_DAILY, "entity date confirmed", *rows)).collect()
    found = {r.entity: (r.similar_entity, r.distance) for r in out}
    assert found["Avaria"] == ("Bostia", 0) and found["Bostia"] == ("Avaria", 0) and found["Celoria"] == ("Avaria", 0)
    assert set(found) == {"Avaria", "Bostia", "Celoria", "Dovia"}
    alone = table(spark, COUNTRY_DAILY, "entity date confirmed", *epidemic("Avaria", 2, [10, 40]))
    assert [tuple(r) for r in curves.similar_case_curves(alone).collect()] == [("Avaria", None, None)]
    assert curves.similar_case_curves(alone.limit(0)).count() == 0


def test_bounds_rule_out_most_pairs():
    pick = np.random.default_rng(5)
    weeks = np.arange(28)
    peaks, widths = pick.uniform(3, 25, 600), pick.uniform(1, 5, 600)
    shapes = (1000 * np.exp(-(((weeks - peaks[:, None]) / widths[:, None]) ** 2))).astype(np.int64)
    warped = curves.nearest(shapes, shapes, np.arange(600), np.full(600, 10**9), 4)[2]
    assert warped < 0.25 * 600 * 599


def test_places_that_share_a_curve_are_compared_with_others_once(spark, monkeypatch):
    # Place names and counts are made up for the test.
    plain = curves.nearest

    def once(queries, others, *more):
        assert len(np.unique(others, axis=0)) == len(others)
        return plain(queries, others, *more)

    monkeypatch.setattr(curves, "nearest", once)
    shapes = {"Avaria": [5, 50, 20], "Bostia": [10, 100, 40], "Celoria": [1, 10, 4], "Dovia": [30, 20, 10], "Edonia": [40, 10, 10]}
    rows = [(name, day(7 * k + 7), sum(cases[: k])) for name, cases in shapes.items() for k in range(4)]
    out = curves.similar_case_curves(table(spark, COUNTRY_DAILY, "entity date confirmed", *rows), band=0).collect()
    assert {r.entity: (r.similar_entity, r.distance) for r in out} == {
        "Avaria": ("Bostia", 0), "Bostia": ("Avaria", 0), "Celoria": ("Avaria", 0), "Dovia": ("Edonia", 499), "Edonia": ("Dovia", 499),
    }


def test_bounds_never_exceed_distances():
    pick = np.random.default_rng(3)
    for weeks in (1, 9, 40):
        a, b = (pick.integers(0, 1001, (50, weeks)) * pick.integers(0, 2, (50, weeks)) for _ in range(2))
        bound = curves.bounds(a, b, 4)
        for k in range(50):
            assert (bound[k] <= curves.warped_distance(np.repeat(a[k : k + 1], 50, 0), b, 4)).all()
