"""One identity for each place across sources that spell its name differently."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiwatch.functions.names import standard_name

# Whole keys that stand for another one.
KEY_ALIASES: Mapping[str, str] = {"us": "usa", "korea": "south korea"}

PLACE_DIRECTORY_SQL = r"""
WITH names AS (
    SELECT entity, 'panel' AS source FROM country_daily
    UNION ALL SELECT entity, 'province' FROM province_daily
    UNION ALL SELECT entity, 'snapshot' FROM country_latest
    UNION ALL SELECT entity, 'census' FROM country_census
),
keyed AS (
    SELECT *, regexp_replace(lower(trim(entity, chr(32) || chr(9) || chr(10) || chr(13))), '^rep\. of ', '') AS key FROM names
)
SELECT CASE key WHEN 'us' THEN 'usa' WHEN 'korea' THEN 'south korea' ELSE key END AS place_key,
       count(DISTINCT entity) AS spelling_count,
       count(*) FILTER (WHERE source = 'panel') AS panel_rows,
       count(*) FILTER (WHERE source = 'province') AS province_rows,
       count(*) FILTER (WHERE source = 'snapshot') AS snapshot_rows,
       count(*) FILTER (WHERE source = 'census') AS census_rows
FROM keyed GROUP BY 1"""


def place_key(name: str | Column, aliases: Mapping[str, str] = KEY_ALIASES) -> Column:
    """The identity behind a raw place name.

    White space at both ends, letter case and one leading ``rep. of`` do not
    matter; inner spaces and accents do. ``aliases`` then unites whole keys.
    """
    column = F.col(name) if isinstance(name, str) else name
    folded = F.lower(F.btrim(column, F.lit(" \t\n\r")))
    return standard_name(F.regexp_replace(folded, r"^rep\. of ", ""), aliases)


def place_crosswalk(tables: Mapping[str, DataFrame], aliases: Mapping[str, str] = KEY_ALIASES) -> DataFrame:
    """One row per distinct raw name: ``raw_entity``, ``place_key`` and its rows in each table.

    ``tables`` maps a label to a table with an ``entity`` column; the rows are
    counted as ``{label}_rows``. Each table is reduced to its names before
    they are brought together.
    """
    def counted(label: str) -> DataFrame:
        names = tables[label].groupBy(F.col("entity").alias("raw_entity")).agg(F.count(F.lit(1)).alias("n"))
        return names.select("raw_entity", *[(F.col("n") if t == label else F.lit(0)).cast("long").alias(f"{t}_rows") for t in tables])

    names = reduce(DataFrame.unionByName, [counted(label) for label in tables])
    rows = names.groupBy("raw_entity").agg(*[F.sum(f"{t}_rows").alias(f"{t}_rows") for t in tables])
    return rows.select("raw_entity", place_key("raw_entity", aliases).alias("place_key"), *[f"{t}_rows" for t in tables])


def place_directory(crosswalk: DataFrame) -> DataFrame:
    """One row per place of a crosswalk: its number of spellings and its rows in each table."""
    counts = [c for c in crosswalk.columns if c.endswith("_rows")]
    return crosswalk.groupBy("place_key").agg(
        F.count("raw_entity").alias("spelling_count"), *[F.sum(c).alias(c) for c in counts]
    )
