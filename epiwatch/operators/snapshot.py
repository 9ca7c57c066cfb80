"""Deriving the latest-day snapshot from the cleaned daily panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiwatch.functions.rates import per_100_rounded
from epiwatch.operators.cleaning import CLEAN_PANEL_CTE, with_ctes
from epiwatch.operators.summaries import rounded_ratio_sql

SNAPSHOT_COUNTS = ("confirmed", "deaths", "recovered", "active", "new_cases", "new_deaths", "new_recovered")

BUILD_LATEST_SNAPSHOT_SQL = with_ctes(
    CLEAN_PANEL_CTE,
    body=f"""SELECT l.entity, l.confirmed, l.deaths, l.recovered, l.active, l.new_cases,
       l.new_deaths, l.new_recovered,
       {rounded_ratio_sql("l.deaths", "l.confirmed")} AS deaths_per_100_cases,
       {rounded_ratio_sql("l.recovered", "l.confirmed")} AS recovered_per_100_cases,
       {rounded_ratio_sql("l.deaths", "l.recovered")} AS deaths_per_100_recovered,
       w.confirmed AS confirmed_last_week,
       l.confirmed - w.confirmed AS week_change,
       {rounded_ratio_sql("(l.confirmed - w.confirmed)", "w.confirmed")} AS week_pct_increase,
       l.region
FROM (SELECT * FROM clean_panel QUALIFY row_number() OVER (PARTITION BY entity ORDER BY date DESC) = 1) l
LEFT JOIN clean_panel w ON w.entity = l.entity AND w.date = l.date - INTERVAL 7 DAY""",
)


def build_latest_snapshot(panel: DataFrame) -> DataFrame:
    """One row per place from its latest day, with ratios and the weekly change.

    One pass over the cleaned panel: a window per place (ordered by day)
    gives both the place's last day and the count exactly 7 calendar days
    before each row, and only the last-day rows are kept. A place holds one
    row per day, so a window partition is bounded by the calendar length.
    """
    by_day = Window.partitionBy("entity").orderBy(F.unix_date("date"))
    whole = by_day.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    week_before = by_day.rangeBetween(-7, -7)
    latest = (
        panel.select(
            "entity",
            "date",
            *SNAPSHOT_COUNTS,
            "region",
            F.max("date").over(whole).alias("_last_date"),
            F.max("confirmed").over(week_before).alias("confirmed_last_week"),
        )
        .where(F.col("date") == F.col("_last_date"))
    )
    week_change = F.col("confirmed") - F.col("confirmed_last_week")
    return latest.select(
        "entity",
        *SNAPSHOT_COUNTS,
        per_100_rounded("deaths", "confirmed").alias("deaths_per_100_cases"),
        per_100_rounded("recovered", "confirmed").alias("recovered_per_100_cases"),
        per_100_rounded("deaths", "recovered").alias("deaths_per_100_recovered"),
        "confirmed_last_week",
        week_change.alias("week_change"),
        per_100_rounded(week_change, F.col("confirmed_last_week")).alias("week_pct_increase"),
        "region",
    )
