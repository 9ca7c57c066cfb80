"""Per-place models: saturating growth curves and short-term forecasts.

``growth_curve_fit`` groups the cleaned panel by place and fits each
series in a vectorised pandas function; one group holds one place's days
(bounded by the length of the reporting calendar, not by the data volume),
and the groups spread over the cluster like any grouped shuffle.

``case_forecast`` needs no Python at all: a least-squares trend over each
place's trailing window is a handful of sums, computed as an ordinary
grouped aggregate.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROWTH_FIT_SCHEMA = (
    "entity string, points bigint, first_date date, last_confirmed bigint, "
    "capacity double, growth_rate double, midpoint_date date, rmse double, r_squared double"
)
GROWTH_FIT_COLUMNS = [c.split()[0] for c in GROWTH_FIT_SCHEMA.split(", ")]

# The Python functions this module runs inside tasks are shipped to the
# executors by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _logistic_sse(t: np.ndarray, y: np.ndarray, rates: np.ndarray, mids: np.ndarray):
    """Best capacity and squared error of K / (1 + exp(-r (t - m))) on a grid.

    For fixed (r, m) the capacity K enters linearly, so its least-squares
    value is closed-form; only (r, m) are searched.
    """
    with np.errstate(over="ignore", under="ignore", invalid="ignore", divide="ignore"):
        g = 1.0 / (1.0 + np.exp(-rates[:, None, None] * (t[None, None, :] - mids[None, :, None])))
        gy = g @ y
        gg = np.einsum("rmn,rmn->rm", g, g)
        cap = np.where(gg > 0, gy / gg, 0.0)
        sse = float(y @ y) - np.where(gg > 0, gy * gy / gg, 0.0)
    return cap, sse


def fit_logistic(t: np.ndarray, y: np.ndarray) -> tuple[float, float, float, float]:
    """Least-squares logistic fit; returns (capacity, rate, midpoint, sse).

    A coarse grid over rate (log-spaced) and midpoint, then two finer grids
    around the best cell.
    """
    span = max(float(t.max() - t.min()), 1.0)
    rates = np.geomspace(1e-3, 2.0, 48)
    mids = np.linspace(t.min() - span, t.max() + 2 * span, 97)
    best = None
    for _ in range(3):
        cap, sse = _logistic_sse(t, y, rates, mids)
        i, j = np.unravel_index(np.nanargmin(sse), sse.shape)
        best = (float(cap[i, j]), float(rates[i]), float(mids[j]), float(sse[i, j]))
        r_step = rates[1] / rates[0] if len(rates) > 1 else 2.0
        m_step = mids[1] - mids[0] if len(mids) > 1 else span
        rates = np.geomspace(rates[i] / r_step, rates[i] * r_step, 25)
        mids = np.linspace(mids[j] - m_step, mids[j] + m_step, 25)
    return best


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.dropna(subset=["confirmed"]).sort_values("date")
    if pdf.empty:
        return pd.DataFrame(columns=GROWTH_FIT_COLUMNS)
    first = pd.Timestamp(pdf["date"].iloc[0])
    t = ((pd.to_datetime(pdf["date"]) - first).dt.days).to_numpy(dtype=float)
    y = pdf["confirmed"].to_numpy(dtype=float)
    n = len(y)
    if n >= 3 and float(np.ptp(y)) > 0:
        cap, rate, mid, sse = fit_logistic(t, y)
        rmse = float(np.sqrt(max(sse, 0.0) / n))
        total = float(((y - y.mean()) ** 2).sum())
        r2 = 1.0 - max(sse, 0.0) / total if total > 0 else None
        midpoint = (first + pd.Timedelta(days=int(round(mid)))).date()
    else:
        cap, rate, midpoint, rmse, r2 = float(y.max()), None, None, None, None
    return pd.DataFrame(
        [{
            "entity": pdf["entity"].iloc[0],
            "points": n,
            "first_date": first.date(),
            "last_confirmed": int(y[-1]),
            "capacity": cap,
            "growth_rate": rate,
            "midpoint_date": midpoint,
            "rmse": rmse,
            "r_squared": r2,
        }],
        columns=GROWTH_FIT_COLUMNS,
    )


def growth_curve_fit(panel: DataFrame) -> DataFrame:
    """A logistic curve ``K / (1 + exp(-r (t - m)))`` fitted to each place's cumulative cases.

    ``capacity`` is the fitted final size K, ``growth_rate`` r is per day and
    ``midpoint_date`` is the inflection day m. Places with fewer than three
    observations or a flat series get their last count as capacity and no
    rate or midpoint.
    """
    series = panel.select("entity", "date", "confirmed").where(F.col("confirmed").isNotNull())
    # The fits are CPU-bound Python work on small inputs: spread places over
    # a fixed number of partitions (adaptive execution would otherwise merge
    # the small shuffle into one task). The grouped map reuses this
    # partitioning, so it adds no shuffle of its own.
    partitions = int(panel.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = series.repartition(partitions, "entity")
    return spread.groupBy("entity").applyInPandas(_fit_group, GROWTH_FIT_SCHEMA)


def case_forecast(panel: DataFrame, horizon: int = 7, half_life: float = 3.0) -> DataFrame:
    """New cases for the next ``horizon`` days from a linear trend per place.

    The trend is the weighted least-squares line through all of a place's
    non-NULL new cases; a day's weight halves with every ``half_life`` days
    before the place's last report. Forecasts are clipped at zero. One row per
    place and horizon day; ``history_days`` counts the days used.
    """
    last = F.max("date").over(Window.partitionBy("entity"))
    history = (
        panel.select("entity", "date", "new_cases", last.alias("last_date"))
        .where(F.col("new_cases").isNotNull())
        .withColumn("x", F.datediff(F.col("date"), F.col("last_date")).cast("double"))
        .withColumn("y", F.col("new_cases").cast("double"))
        .withColumn("w", F.pow(F.lit(2.0), F.col("x") / half_life))
    )
    total = lambda value: F.sum(F.col("w") * value)
    x, y = F.col("x"), F.col("y")
    stats = history.groupBy("entity", "last_date").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("w").alias("n"),
        total(x).alias("sx"),
        total(y).alias("sy"),
        total(x * x).alias("sxx"),
        total(x * y).alias("sxy"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(F.col("days") > 1, F.try_divide(F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy"), denom))
    slope = F.coalesce(slope, F.lit(0.0))
    fitted = stats.withColumn("trend_per_day", slope).withColumn(
        "level", (F.col("sy") - F.col("trend_per_day") * F.col("sx")) / F.col("n")
    )
    return fitted.select(
        "entity",
        "last_date",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"),
        "level",
        "trend_per_day",
        F.col("days").alias("history_days"),
    ).select(
        "entity",
        F.date_add(F.col("last_date"), F.col("horizon")).alias("forecast_date"),
        "horizon",
        F.greatest(F.lit(0.0), F.col("level") + F.col("trend_per_day") * F.col("horizon")).alias(
            "forecast_new_cases"
        ),
        "trend_per_day",
        "history_days",
    )
