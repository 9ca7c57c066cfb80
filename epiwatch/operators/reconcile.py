"""Comparing sources: snapshot against second source, snapshot against panel.

Pairing is on exactly equal (renamed) names. Where every name of both
sides has to be classified (paired, one side only) the sides are tagged,
unioned and grouped by name: one shuffle with partial aggregation instead
of a full outer join that shuffles both sides and cannot broadcast.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from epiwatch.operators.cleaning import CLEAN_PANEL_CTE, CLEAN_SNAPSHOT_CTE, with_ctes
from epiwatch.session import ensure_checkpoint_dir

RECONCILE_SQL = with_ctes(
    CLEAN_SNAPSHOT_CTE,
    body="""SELECT s.entity, abs(s.confirmed - c.total_cases) AS confirmed_diff,
       abs(s.deaths - c.total_deaths) AS death_diff,
       abs(s.recovered - c.total_recovered) AS recovery_diff
FROM clean_snapshot s JOIN clean_census c ON s.entity = c.entity""",
)

LARGE_MISMATCHES_SQL = f"SELECT * FROM ({RECONCILE_SQL}) WHERE confirmed_diff > 10000"

# The Python functions this module runs inside tasks are shipped to the
# executors by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNMATCHED_ENTITIES_SQL = with_ctes(
    CLEAN_SNAPSHOT_CTE,
    body="""SELECT entity, 'snapshot_only' AS side FROM clean_snapshot
WHERE entity NOT IN (SELECT entity FROM clean_census)
UNION
SELECT entity, 'census_only' FROM clean_census
WHERE entity NOT IN (SELECT entity FROM clean_snapshot)""",
)

SNAPSHOT_PANEL_CONSISTENCY_SQL = with_ctes(
    CLEAN_PANEL_CTE,
    CLEAN_SNAPSHOT_CTE,
    body="""SELECT coalesce(s.entity, p.entity) AS entity, s.confirmed AS snapshot_confirmed,
       p.confirmed AS panel_confirmed, p.date AS panel_date
FROM clean_snapshot s
FULL JOIN (SELECT entity, date, confirmed FROM clean_panel
           QUALIFY row_number() OVER (PARTITION BY entity ORDER BY date DESC) = 1) p
  ON s.entity = p.entity
WHERE s.entity IS NULL OR p.entity IS NULL OR s.confirmed IS DISTINCT FROM p.confirmed""",
)


def reconcile(snapshot: DataFrame, census: DataFrame, on: str = "entity") -> DataFrame:
    """Absolute differences of cases, deaths and recoveries per paired place.

    Inner join: unpaired places on either side drop out (see
    ``unmatched_entities``). A NULL on either side gives NULL, never 0.
    """
    s = snapshot.select(on, "confirmed", "deaths", "recovered")
    c = census.select(on, "total_cases", "total_deaths", "total_recovered")
    return s.join(c, on, "inner").select(
        on,
        F.abs(F.col("confirmed") - F.col("total_cases")).alias("confirmed_diff"),
        F.abs(F.col("deaths") - F.col("total_deaths")).alias("death_diff"),
        F.abs(F.col("recovered") - F.col("total_recovered")).alias("recovery_diff"),
    )


def large_mismatches(snapshot: DataFrame, census: DataFrame, above: int = 10_000) -> DataFrame:
    """``reconcile`` rows whose confirmed difference exceeds ``above``."""
    return reconcile(snapshot, census).where(F.col("confirmed_diff") > above)


def unmatched_entities(snapshot: DataFrame, census: DataFrame) -> DataFrame:
    """Names present in only one of the two sources, with the side holding them."""
    tagged = snapshot.select("entity", F.lit(1).alias("side_id")).unionByName(
        census.select("entity", F.lit(2).alias("side_id"))
    )
    sides = tagged.groupBy("entity").agg(
        F.min("side_id").alias("lo"), F.max("side_id").alias("hi")
    )
    return sides.where(F.col("lo") == F.col("hi")).select(
        "entity", F.when(F.col("lo") == 1, "snapshot_only").otherwise("census_only").alias("side")
    )


@F.pandas_udf(StringType())
def casefold_trim(names: pd.Series) -> pd.Series:
    """Strip surrounding white space and apply full Unicode case folding."""
    return names.map(lambda s: None if s is None else s.strip().casefold())


def name_match_candidates(snapshot: DataFrame, census: DataFrame) -> DataFrame:
    """Pairs of unmatched names that differ only in letter case or surrounding spaces.

    Only the unmatched names (a small fraction of places) pass through the
    vectorised folding UDF; Spark's ``lower`` is not full case folding
    (``ß`` stays ``ß``), hence the Python step. The pairing is a null-safe
    equi-join on the folded form: a plain equality would let the optimizer
    infer ``normalised IS NOT NULL`` and push that UDF call below the
    grouping, onto every scanned row (the checkpoint now also fences it). A
    NULL name cannot be unmatched on both sides (both copies would group
    together), so null-safety pairs nothing extra.
    """
    ensure_checkpoint_dir(snapshot.sparkSession)
    # The unmatched names feed both sides of the pairing: checkpointing them
    # (a small table) computes the grouping and the folding once.
    unmatched = (
        unmatched_entities(snapshot, census)
        .withColumn("normalised", casefold_trim(F.col("entity")))
        .checkpoint()
    )
    snap = unmatched.where(F.col("side") == "snapshot_only").select(
        F.col("entity").alias("snapshot_entity"), F.col("normalised").alias("snap_key")
    )
    cens = unmatched.where(F.col("side") == "census_only").select(
        F.col("entity").alias("census_entity"), F.col("normalised").alias("normalised")
    )
    return snap.join(cens, snap["snap_key"].eqNullSafe(cens["normalised"]), "inner").select(
        "snapshot_entity", "census_entity", "normalised"
    )


def snapshot_panel_consistency(snapshot: DataFrame, panel: DataFrame) -> DataFrame:
    """Places whose snapshot count disagrees with, or is missing from, the panel's latest day.

    Both sides are tagged and grouped by place in one aggregation; the
    panel's latest row per place is a grouped max over ``(date, confirmed)``.
    """
    snap_rows = snapshot.select(
        "entity",
        F.col("confirmed").alias("snapshot_confirmed"),
        F.lit(True).alias("in_snapshot"),
        F.lit(None).cast("struct<date:date,confirmed:bigint>").alias("latest"),
    )
    panel_rows = panel.select(
        "entity",
        F.lit(None).cast("bigint").alias("snapshot_confirmed"),
        F.lit(False).alias("in_snapshot"),
        F.struct("date", "confirmed").alias("latest"),
    )
    merged = snap_rows.unionByName(panel_rows).groupBy("entity").agg(
        F.max("snapshot_confirmed").alias("snapshot_confirmed"),
        F.max("in_snapshot").alias("in_snapshot"),
        F.max("latest").alias("latest"),
    )
    result = merged.select(
        "entity",
        "snapshot_confirmed",
        F.col("latest.confirmed").alias("panel_confirmed"),
        F.col("latest.date").alias("panel_date"),
        "in_snapshot",
        F.col("latest").isNotNull().alias("in_panel"),
    )
    differs = ~F.col("snapshot_confirmed").eqNullSafe(F.col("panel_confirmed"))
    return result.where(~F.col("in_snapshot") | ~F.col("in_panel") | differs).drop(
        "in_snapshot", "in_panel"
    )
