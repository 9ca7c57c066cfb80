"""Cleaning: audit and fill missing provinces, unify aliases, deduplicate.

Deduplication keeps, per key, the row that is greatest on a list of
preference columns (NULL lowest), comparing the remaining columns after
them so the survivor is deterministic. A caller that needs few columns names
them: the comparison ends at the last one needed, which changes no answer and
keeps the others out of the scan and the shuffle. It is written as one grouped
``max(struct(...))``: Spark combines copies inside each input partition
before the shuffle, so a key repeated millions of times (a stuck feed, one
place holding a third of all rows) costs one row per partition in the
exchange, not millions of rows in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiwatch.functions.names import DEFAULT_ALIASES, standard_name, standardize

PANEL_KEYS = ("entity", "date")
# The preferred counts first, then the columns that break their ties, those needed most often foremost.
PANEL_PREFERENCE = ("confirmed", "deaths", "recovered", "region", "new_cases", "new_deaths", "new_recovered", "active")
COUNTY_KEYS = ("uid", "date")
COUNTY_PREFERENCE = ("confirmed", "deaths", "state", "admin2")
PANEL_COUNTS = ("confirmed", "deaths", "recovered", "active", "new_cases", "new_deaths", "new_recovered")

# Reference SQL (DuckDB) for the cleaned panel: aliases renamed, then per
# (entity, date) the row greatest on confirmed, deaths, recovered, the other
# columns breaking remaining ties.
CLEAN_PANEL_CTE = """
renamed_panel AS (
    SELECT * REPLACE (CASE entity WHEN 'US' THEN 'USA' WHEN 'Korea' THEN 'South Korea'
                      ELSE entity END AS entity)
    FROM country_daily
),
clean_panel AS (
    SELECT * FROM renamed_panel
    QUALIFY row_number() OVER (
        PARTITION BY entity, date
        ORDER BY confirmed DESC NULLS LAST, deaths DESC NULLS LAST, recovered DESC NULLS LAST,
                 region DESC NULLS LAST, new_cases DESC NULLS LAST, new_deaths DESC NULLS LAST,
                 new_recovered DESC NULLS LAST, active DESC NULLS LAST) = 1
)"""

# Reference SQL for renamed snapshot and second source.
CLEAN_SNAPSHOT_CTE = """
clean_snapshot AS (
    SELECT * REPLACE (CASE entity WHEN 'US' THEN 'USA' WHEN 'Korea' THEN 'South Korea'
                      ELSE entity END AS entity)
    FROM country_latest
),
clean_census AS (
    SELECT * REPLACE (CASE entity WHEN 'US' THEN 'USA' WHEN 'Korea' THEN 'South Korea'
                      ELSE entity END AS entity)
    FROM country_census
)"""

# Reference SQL for the county feed reduced to one row per (uid, date).
CLEAN_COUNTY_CTE = """
clean_county AS (
    SELECT * FROM county_daily
    QUALIFY row_number() OVER (
        PARTITION BY uid, date
        ORDER BY confirmed DESC NULLS LAST, deaths DESC NULLS LAST, state DESC NULLS LAST,
                 admin2 DESC NULLS LAST, iso2 DESC NULLS LAST, iso3 DESC NULLS LAST,
                 code3 DESC NULLS LAST, fips DESC NULLS LAST, country DESC NULLS LAST,
                 lat DESC NULLS LAST, lon DESC NULLS LAST, combined_key DESC NULLS LAST) = 1
)"""


def with_ctes(*ctes: str, body: str) -> str:
    """Join CTE definitions and a final SELECT into one statement."""
    return "WITH " + ",".join(ctes) + "\n" + body


NULL_AUDIT_SQL = """
SELECT entity, count(*) AS null_count FROM province_daily
WHERE province IS NULL GROUP BY entity"""

FILL_MISSING_SQL = """
SELECT * REPLACE (coalesce(province, 'Unknown') AS province) FROM province_daily"""

STANDARDIZE_NAMES_SQL = """
SELECT raw_entity,
       CASE raw_entity WHEN 'US' THEN 'USA' WHEN 'Korea' THEN 'South Korea'
       ELSE raw_entity END AS entity
FROM (SELECT entity AS raw_entity FROM country_daily
      UNION SELECT entity FROM country_latest
      UNION SELECT entity FROM country_census)"""

DEDUPE_BY_KEY_SQL = with_ctes(CLEAN_COUNTY_CTE, body="SELECT * FROM clean_county")

CLEAN_SOURCES_SQL = with_ctes(CLEAN_PANEL_CTE, body="SELECT * FROM clean_panel")

QUARANTINE_INVALID_ROWS_SQL = """
SELECT * FROM (
    SELECT *, CASE
        WHEN coalesce(confirmed < 0 OR deaths < 0 OR recovered < 0 OR active < 0
                      OR new_cases < 0 OR new_deaths < 0 OR new_recovered < 0, false)
            THEN 'negative_count'
        WHEN coalesce(deaths > confirmed, false) THEN 'deaths_exceed_confirmed'
        WHEN coalesce(active <> confirmed - deaths - recovered, false)
            THEN 'active_mismatch'
        END AS reason
    FROM country_daily)
WHERE reason IS NOT NULL"""


def null_audit(locations: DataFrame, column: str = "province", by: str = "entity") -> DataFrame:
    """Rows with NULL ``column`` counted per ``by``; groups without NULLs are absent.

    Run it on the raw table: after ``fill_missing`` there is nothing to count.
    """
    return (
        locations.where(F.col(column).isNull())
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("null_count"))
    )


def fill_missing(df: DataFrame, values: Mapping[str, object] | None = None) -> DataFrame:
    """Replace NULL in the named columns only (default: province -> 'Unknown')."""
    return df.fillna(dict(values or {"province": "Unknown"}))


def standardize_names(
    df: DataFrame, aliases: Mapping[str, str] = DEFAULT_ALIASES, column: str = "entity"
) -> DataFrame:
    """``df`` with whole-value aliases in ``column`` renamed."""
    return standardize(df, aliases, column)


def name_mapping(
    tables: Sequence[DataFrame], aliases: Mapping[str, str] = DEFAULT_ALIASES, column: str = "entity"
) -> DataFrame:
    """``(raw_entity, entity)`` for every distinct raw name in ``tables``."""
    names = reduce(DataFrame.unionByName, [t.select(F.col(column).alias("raw_entity")) for t in tables])
    return names.distinct().select("raw_entity", standard_name("raw_entity", aliases).alias("entity"))


def keep_preferred(
    df: DataFrame, keys: Sequence[str], prefer: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per ``keys``: the row greatest on ``prefer`` (NULL lowest).

    The remaining columns follow ``prefer`` in the comparison, so among
    copies equal on ``prefer`` the choice is still deterministic. With
    ``columns``, only the keys and these come back, with the same values:
    comparison columns after the last one needed are never read.
    """
    order = [*prefer, *[c for c in df.columns if c not in keys and c not in prefer]]
    if columns is None:
        wanted = df.columns
    else:
        wanted = [*keys, *[c for c in columns if c not in keys]]
        order = order[: 1 + max((order.index(c) for c in wanted if c not in keys), default=0)]
    if len(order) == 1:  # a plain value is aggregated by hash; a struct needs a sort
        return df.groupBy(*keys).agg(F.max(order[0]).alias(order[0])).select(*wanted)
    best = F.max(F.struct(*order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best.*").select(*wanted)


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str] = PANEL_KEYS, prefer: Sequence[str] | None = None
) -> DataFrame:
    """One row per ``keys``.

    With ``prefer`` the surviving row is the greatest on those columns
    (``keep_preferred``); without it any one copy survives
    (``dropDuplicates``), which is cheaper but not deterministic when
    copies differ.
    """
    if prefer:
        return keep_preferred(df, keys, prefer)
    return df.dropDuplicates(list(keys))


def clean_panel(
    panel: DataFrame, aliases: Mapping[str, str] = DEFAULT_ALIASES, columns: Sequence[str] | None = None
) -> DataFrame:
    """The cleaned daily panel: aliases renamed, one row per (entity, date).

    ``columns`` names what is needed besides the keys (default: everything).

    Renaming first means rows that differ only in alias spelling (``US`` and
    ``USA`` on the same day) merge into one.
    """
    return keep_preferred(standardize(panel, aliases), PANEL_KEYS, PANEL_PREFERENCE, columns)


def dedupe_counties(counties: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The county feed with one row per (uid, date), highest revised counts kept.

    ``columns`` names what is needed besides the keys (default: everything).
    """
    return keep_preferred(counties, COUNTY_KEYS, COUNTY_PREFERENCE, columns)


def quarantine_reason(counts: Sequence[str] = PANEL_COUNTS) -> Column:
    """The first failed consistency rule of a panel row, or NULL if it passes.

    NULL values fail no rule.
    """
    negative = reduce(lambda a, b: a | b, [F.coalesce(F.col(c) < 0, F.lit(False)) for c in counts])
    deaths_exceed = F.coalesce(F.col("deaths") > F.col("confirmed"), F.lit(False))
    expected_active = F.col("confirmed") - F.col("deaths") - F.col("recovered")
    active_mismatch = F.coalesce(F.col("active") != expected_active, F.lit(False))
    return (
        F.when(negative, "negative_count")
        .when(deaths_exceed, "deaths_exceed_confirmed")
        .when(active_mismatch, "active_mismatch")
    )


def split_valid(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantined)``; quarantined rows carry a ``reason`` column.

    Each row is judged on its own values; the two parts add up to the input.
    """
    judged = panel.withColumn("reason", quarantine_reason())
    valid = judged.where(F.col("reason").isNull()).drop("reason")
    quarantined = judged.where(F.col("reason").isNotNull())
    return valid, quarantined
