"""Clustering, growth fits and forecasts on series with known answers.

The series and points below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from epiwatch.operators import geo, models
from epiwatch.operators.models import fit_logistic
from epiwatch.plans import reports
from epiwatch.sources.schemas import COUNTRY_DAILY, PROVINCE_DAILY

D0 = dt.date(2023, 3, 1)


def panel_rows(entity, confirmed, new_cases=None):
    out = []
    for i, c in enumerate(confirmed):
        nc = None if new_cases is None else new_cases[i]
        out.append((entity, D0 + dt.timedelta(days=i), c, 0, 0, c, nc, 0, 0, "R1"))
    return out


def test_fit_logistic_recovers_a_clean_curve():
    t = np.arange(120.0)
    y = 5000.0 / (1.0 + np.exp(-0.08 * (t - 60.0)))
    capacity, rate, midpoint, sse = fit_logistic(t, y)
    assert abs(capacity - 5000.0) / 5000.0 < 0.01
    assert abs(rate - 0.08) < 0.005
    assert abs(midpoint - 60.0) < 1.0
    assert sse < 1e-3 * float(y @ y)


def test_growth_curve_fit_per_place(spark):
    t = np.arange(90)
    fast = [int(round(1000 / (1 + math.exp(-0.2 * (i - 30))))) for i in t]
    rows = panel_rows("fast", fast) + panel_rows("flat", [7] * 10) + panel_rows("short", [1, 2])
    panel = spark.createDataFrame(rows, COUNTRY_DAILY)
    got = {r["entity"]: r for r in models.growth_curve_fit(panel).collect()}
    assert abs(got["fast"]["capacity"] - 1000) < 20
    assert abs(got["fast"]["growth_rate"] - 0.2) < 0.03
    assert abs((got["fast"]["midpoint_date"] - D0).days - 30) <= 1
    assert got["fast"]["r_squared"] > 0.99
    assert got["flat"]["growth_rate"] is None and got["flat"]["capacity"] == 7
    assert got["short"]["points"] == 2


def test_forecast_continues_a_linear_trend(spark):
    rows = panel_rows("lin", list(range(20)), new_cases=[10 + 2 * i for i in range(20)])
    rows += panel_rows("down", list(range(20)), new_cases=[100 - 10 * i for i in range(20)])
    panel = spark.createDataFrame(rows, COUNTRY_DAILY)
    got = {(r["entity"], r["horizon"]): r for r in models.case_forecast(panel, horizon=7).collect()}
    assert len(got) == 14
    assert abs(got[("lin", 1)]["forecast_new_cases"] - 50.0) < 1e-9
    assert abs(got[("lin", 7)]["forecast_new_cases"] - 62.0) < 1e-9
    assert got[("lin", 1)]["forecast_date"] == D0 + dt.timedelta(days=20)
    assert got[("down", 1)]["forecast_new_cases"] == 0.0


def test_case_clusters_separate_far_groups(spark):
    rows = []
    for i in range(6):
        rows.append(("a", None, 10.0 + 0.1 * i, 20.0, D0, 100))
        rows.append(("b", None, -40.0, 179.9 - 0.1 * i, D0, 50))
        rows.append(("b", None, -40.0, -179.9 + 0.1 * i, D0, 50))
    locs = spark.createDataFrame(
        [(e, p, la, lo, d, c, 0, 0, 0, "R1", None) for e, p, la, lo, d, c in rows], PROVINCE_DAILY
    )
    clusters = geo.case_clusters(locs, k=2).collect()
    assert len(clusters) == 2
    by_size = sorted(clusters, key=lambda r: r["confirmed"])
    assert by_size[0]["point_count"] == 6 and by_size[0]["confirmed"] == 600
    assert by_size[1]["point_count"] == 12 and by_size[1]["confirmed"] == 600
    # The antimeridian group is one cluster centred near lon 180.
    antimeridian = [r for r in clusters if abs(r["center_lat"] + 40.0) < 1.0]
    assert antimeridian and abs(abs(antimeridian[0]["center_lon"]) - 180.0) < 1.0
    assert sum(r["point_count"] for r in clusters) == 18


def test_case_clusters_cover_every_located_point(spark, sf001):
    from epiwatch.operators.metrics import geo_points
    from epiwatch.sources.catalog import read_source

    total = geo_points(read_source(spark, sf001, "province_daily")).count()
    clusters = reports.case_clusters(spark, sf001).collect()
    assert sum(r["point_count"] for r in clusters) == total


def test_case_clusters_of_no_points(spark):
    empty = spark.createDataFrame([], PROVINCE_DAILY)
    result = geo.case_clusters(empty)
    assert result.count() == 0
    assert [f.name for f in result.schema.fields][:3] == ["cluster", "center_lat", "center_lon"]


def test_forecast_beats_persistence_on_held_out_days(spark, root):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    panel = reports.cleaned_panel(spark, f"{root}/sf0.1")
    last = F.max("date").over(Window.partitionBy("entity"))
    marked = panel.withColumn("last", last)
    train = marked.where(F.col("date") <= F.date_sub("last", 7)).drop("last")
    held_out = marked.where(F.col("date") > F.date_sub("last", 7)).select(
        "entity", F.col("date").alias("forecast_date"), F.col("new_cases").alias("actual")
    )
    forecast = models.case_forecast(train).join(held_out, ["entity", "forecast_date"])
    trend_error = forecast.agg(F.avg(F.abs(F.col("forecast_new_cases") - F.col("actual")))).first()[0]
    train_last = F.max("date").over(Window.partitionBy("entity"))
    persistence = (
        train.withColumn("train_last", train_last)
        .where(F.col("date") == F.col("train_last"))
        .select("entity", F.col("new_cases").alias("last_value"))
    )
    naive = held_out.join(persistence, "entity")
    naive_error = naive.agg(F.avg(F.abs(F.col("last_value") - F.col("actual")))).first()[0]
    assert trend_error < naive_error


def test_forecast_uses_days_older_than_two_weeks(spark):
    recent = [(D0 + dt.timedelta(days=d), 10) for d in range(40, 50)]
    older = [(D0 + dt.timedelta(days=d), 500) for d in range(5)]
    rows = [("short", *r) for r in recent] + [("long", *r) for r in older + recent]
    panel = spark.createDataFrame(rows, "entity string, date date, new_cases long")
    got = {r["entity"]: r for r in models.case_forecast(panel, horizon=1).collect()}
    assert got["short"]["history_days"] == 10 and got["long"]["history_days"] == 15
    assert abs(got["short"]["forecast_new_cases"] - 10) < 1e-9 and got["long"]["forecast_new_cases"] < 9.99
