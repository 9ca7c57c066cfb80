"""Rankings, top-k lists and single-answer lookups.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each partition
keeps its own k best rows and only those meet in the final task, so no full
sort of the input happens. Per-group rankings filter directly on the rank,
which Spark turns into a ``WindowGroupLimit`` on both sides of the shuffle,
so a large group is cut to its top rows before it moves.

Ties are broken by name ascending (code-point order) unless an operator
says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiwatch.operators.cleaning import (
    CLEAN_COUNTY_CTE,
    CLEAN_PANEL_CTE,
    CLEAN_SNAPSHOT_CTE,
    with_ctes,
)
from epiwatch.operators.metrics import infection_rate, recovery_rate
from epiwatch.operators.summaries import region_summary

TOP_CONFIRMED_SQL = with_ctes(
    CLEAN_SNAPSHOT_CTE,
    body="""SELECT entity, confirmed FROM clean_snapshot
ORDER BY confirmed DESC, entity LIMIT 10""",
)

TOP_DEATH_RATE_SQL = with_ctes(
    CLEAN_SNAPSHOT_CTE,
    body="""SELECT entity, deaths_per_100_cases FROM clean_snapshot
ORDER BY deaths_per_100_cases DESC, entity LIMIT 10""",
)

TOP_INFECTION_RATE_SQL = with_ctes(
    CLEAN_SNAPSHOT_CTE,
    body="""SELECT *, total_cases / population * 100 AS infection_rate FROM clean_census
WHERE population > 0 ORDER BY infection_rate DESC, entity LIMIT 20""",
)

BEST_RECOVERY_SQL = with_ctes(
    CLEAN_SNAPSHOT_CTE,
    body="""SELECT *, recovered / confirmed * 100 AS recovery_rate FROM clean_snapshot
WHERE confirmed > 1000 ORDER BY recovery_rate DESC NULLS LAST, entity LIMIT 10""",
)

WORST_RECOVERY_SQL = with_ctes(
    CLEAN_SNAPSHOT_CTE,
    body="""SELECT *, recovered / confirmed * 100 AS recovery_rate FROM clean_snapshot
WHERE confirmed > 1000 ORDER BY recovery_rate ASC NULLS FIRST, entity LIMIT 10""",
)

MORTALITY_REPORT_SQL = with_ctes(
    CLEAN_SNAPSHOT_CTE,
    body="""SELECT entity, confirmed, deaths, deaths_per_100_cases FROM clean_snapshot
ORDER BY deaths_per_100_cases DESC, entity""",
)

TOP_PER_REGION_SQL = with_ctes(
    CLEAN_SNAPSHOT_CTE,
    body="""SELECT * FROM (
    SELECT *, dense_rank() OVER (PARTITION BY region ORDER BY confirmed DESC) AS rank
    FROM clean_snapshot) WHERE rank <= 5""",
)

HIGHEST_DEATH_RATE_SQL = with_ctes(
    CLEAN_SNAPSHOT_CTE,
    body="""SELECT entity, deaths_per_100_cases FROM clean_snapshot
ORDER BY deaths_per_100_cases DESC, entity LIMIT 1""",
)

BEST_RECOVERY_ENTITY_SQL = with_ctes(
    CLEAN_SNAPSHOT_CTE,
    body="""SELECT entity, recovered / confirmed * 100 AS recovery_rate FROM clean_snapshot
WHERE confirmed > 1000 ORDER BY recovery_rate DESC NULLS LAST, entity LIMIT 1""",
)

MOST_RECOVERED_REGION_SQL = with_ctes(
    CLEAN_PANEL_CTE,
    body="""SELECT region, sum(recovered) AS total_recovered FROM clean_panel
GROUP BY region ORDER BY total_recovered DESC NULLS LAST, region ASC NULLS LAST LIMIT 1""",
)

STATE_TOP_COUNTIES_SQL = with_ctes(
    CLEAN_COUNTY_CTE,
    body="""SELECT state, position, uid, admin2, confirmed, date FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY confirmed DESC, uid) AS INTEGER)
              AS position
    FROM (SELECT * FROM clean_county
          QUALIFY row_number() OVER (PARTITION BY uid ORDER BY date DESC) = 1))
WHERE position <= 3""",
)


def top_k(
    df: DataFrame,
    by: str,
    k: int,
    ascending: bool = False,
    tie_break: Sequence[str] = ("entity",),
    nulls_first: bool | None = None,
) -> DataFrame:
    """The ``k`` rows first by ``by``, ties broken by ``tie_break`` ascending.

    NULL sorts last by default in either direction; ``nulls_first`` overrides.
    """
    col = F.col(by)
    if ascending:
        primary = col.asc_nulls_first() if nulls_first else col.asc_nulls_last()
    else:
        primary = col.desc_nulls_first() if nulls_first else col.desc_nulls_last()
    return df.orderBy(primary, *[F.col(c).asc() for c in tie_break]).limit(k)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given (otherwise any ``n`` rows).

    For display only; with ``order_by`` it is a top-k and plans without a
    full sort.
    """
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def top_confirmed(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """``(entity, confirmed)`` of the ``k`` largest, largest first."""
    return top_k(snapshot.select("entity", "confirmed"), "confirmed", k)


def top_death_rate(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """``(entity, deaths_per_100_cases)`` by the stored, rounded ratio; +Infinity ranks first."""
    return top_k(snapshot.select("entity", "deaths_per_100_cases"), "deaths_per_100_cases", k)


def top_infection_rate(census: DataFrame, k: int = 20) -> DataFrame:
    """Second-source rows with the highest share of population infected."""
    return top_k(infection_rate(census), "infection_rate", k)


def best_recovery(snapshot: DataFrame, k: int = 10, above: int = 1000) -> DataFrame:
    """Places above ``above`` cases with the highest recovery percentage."""
    return top_k(recovery_rate(snapshot, above), "recovery_rate", k)


def worst_recovery(snapshot: DataFrame, k: int = 10, above: int = 1000) -> DataFrame:
    """Places above ``above`` cases with the lowest recovery percentage; NULL first."""
    return top_k(recovery_rate(snapshot, above), "recovery_rate", k, ascending=True, nulls_first=True)


def mortality_report(snapshot: DataFrame) -> DataFrame:
    """Every place's cases, deaths and stored death ratio, highest ratio first."""
    return snapshot.select("entity", "confirmed", "deaths", "deaths_per_100_cases").orderBy(
        F.col("deaths_per_100_cases").desc(), F.col("entity").asc()
    )


def top_per_region(snapshot: DataFrame, k: int = 5) -> DataFrame:
    """All columns plus a dense ``rank`` of confirmed within region; ranks ``<= k``.

    Equal counts share a rank and no tie-breaker is added, so a region can
    return more than ``k`` rows.
    """
    by_region = Window.partitionBy("region").orderBy(F.col("confirmed").desc())
    return snapshot.withColumn("rank", F.dense_rank().over(by_region)).where(F.col("rank") <= k)


def region_pivot(ranked: DataFrame, regions: Sequence[str] | None = None) -> DataFrame:
    """Places by region as a matrix of ``confirmed`` (other cells NULL).

    Pass ``regions`` to skip the extra job that discovers the pivot values.
    """
    return ranked.groupBy("entity").pivot("region", list(regions) if regions else None).agg(
        F.max("confirmed")
    )


def highest_death_rate(snapshot: DataFrame) -> DataFrame:
    """The place with the greatest stored deaths per 100 cases (no size minimum)."""
    return top_death_rate(snapshot, k=1)


def best_recovery_entity(snapshot: DataFrame, above: int = 1000) -> DataFrame:
    """The place above ``above`` cases with the highest recovery percentage."""
    return best_recovery(snapshot, k=1, above=above).select("entity", "recovery_rate")


def most_recovered_region(panel: DataFrame) -> DataFrame:
    """The region with the largest summed recoveries (a count, not a rate)."""
    totals = region_summary(panel).select("region", "total_recovered")
    return totals.orderBy(
        F.col("total_recovered").desc_nulls_last(), F.col("region").asc_nulls_last()
    ).limit(1)


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``keys``: the row greatest on ``order`` (NULL lowest), all columns."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    names = [f"_o{i}" for i in range(len(order_cols))]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[c.alias(n) for c, n in zip(order_cols, names)], *[F.col(c) for c in rest])
    return df.groupBy(*keys).agg(F.max(packed).alias("_best")).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in rest]
    ).select(*df.columns)


def state_top_counties(counties: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` counties with most confirmed cases on their latest day, per state.

    A county's latest row is its latest date, the highest revised copy of
    that date winning (compared as in the deduplicated feed):
    one grouped max per county covers both the deduplication and the
    latest-day pick in a single shuffle, and the partial aggregate leaves
    one row per county and input partition.
    """
    reports = counties.select("uid", "date", "confirmed", "deaths", "state", "admin2")
    latest = latest_by(reports, ["uid"], ["date", "confirmed", "deaths"])
    by_state = Window.partitionBy("state").orderBy(F.col("confirmed").desc(), F.col("uid").asc())
    return (
        latest.withColumn("position", F.row_number().over(by_state))
        .where(F.col("position") <= k)
        .select("state", "position", "uid", "admin2", "confirmed", "date")
    )

