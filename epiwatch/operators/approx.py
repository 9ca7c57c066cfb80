"""Approximate aggregates with stated error bounds.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for
quantiles) merge partially before the shuffle, so their cost per group is a
fixed-size buffer whatever the group's size. Heavy hitters over a column
with few values (states) are counted exactly: a grouped count is already a
fixed-size partial per partition, and exact counts meet any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiwatch.operators.metrics import recovery_rate

# Reference SQL gives the exact values the estimates are held against.
APPROX_DISTINCT_COUNTIES_SQL = """
SELECT state, count(DISTINCT uid) AS county_count FROM county_daily GROUP BY state"""

APPROX_HEAVY_STATES_SQL = """
SELECT state, count(*) AS est_rows FROM county_daily GROUP BY state
HAVING count(*) / (SELECT count(*) FROM county_daily) >= 0.05"""

APPROX_ENTITY_COUNT_BY_REGION_SQL = """
SELECT region, count(DISTINCT entity) AS entity_count FROM country_daily GROUP BY region"""


def approx_distinct(df: DataFrame, by: str, column: str, alias: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``column`` per ``by``.

    ``rsd`` is the relative standard deviation; 0.01 keeps every estimate
    well inside a 5% error (small groups are counted near-exactly).
    """
    return df.groupBy(by).agg(F.approx_count_distinct(column, rsd=rsd).alias(alias))


def approx_distinct_counties(counties: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct counties (uid) per state."""
    return approx_distinct(counties, "state", "uid", "county_count", rsd)


def approx_entity_count_by_region(panel: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reporting places per region of the raw panel."""
    return approx_distinct(panel, "region", "entity", "entity_count", rsd)


def approx_recovery_rate_quantiles(
    snapshot: DataFrame, above: int = 1000, accuracy: int = 10_000
) -> DataFrame:
    """Median and 90th percentile of recovery percentage per region.

    ``percentile_approx`` returns values of the group whose rank is within
    ``1 / accuracy`` of the requested rank.
    """
    rates = recovery_rate(snapshot, above)
    quantiles = F.percentile_approx("recovery_rate", [0.5, 0.9], accuracy)
    return (
        rates.groupBy("region")
        .agg(F.count(F.lit(1)).alias("place_count"), quantiles.alias("_q"))
        .select("region", "place_count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def heavy_states(counties: DataFrame, min_share: float = 0.05) -> DataFrame:
    """States holding at least ``min_share`` of all rows, with their row counts.

    The counts are exact (error 0); the share is taken over the aggregated
    rows, one per state.
    """
    counts = counties.groupBy("state").agg(F.count(F.lit(1)).alias("est_rows"))
    total = F.sum("est_rows").over(Window.partitionBy())
    return (
        counts.withColumn("_share", F.col("est_rows") / total)
        .where(F.col("_share") >= min_share)
        .drop("_share")
    )
