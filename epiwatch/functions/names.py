"""Place-name standardisation.

Feeds spell some places differently. The default aliases turn the reporting
names into the standard ones; matching is on the whole value, case- and
space-sensitive, so ``us``, ``US `` and ``USSR`` stay as they are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole-value renames of reporting names to standard place names.
DEFAULT_ALIASES: Mapping[str, str] = {"US": "USA", "Korea": "South Korea"}


def standard_name(column: str | Column, aliases: Mapping[str, str] = DEFAULT_ALIASES) -> Column:
    """``column`` with each alias replaced by its standard name (a CASE chain)."""
    col = F.col(column) if isinstance(column, str) else column
    if not aliases:
        return col
    expr = None
    for raw, standard in aliases.items():
        expr = (F.when if expr is None else expr.when)(col == F.lit(raw), F.lit(standard))
    return expr.otherwise(col)


def standardize(
    df: DataFrame, aliases: Mapping[str, str] = DEFAULT_ALIASES, column: str = "entity"
) -> DataFrame:
    """Rename aliases in ``column`` of ``df``, keeping column order."""
    return df.withColumn(column, standard_name(column, aliases))


def raw_names_for(name: str, aliases: Mapping[str, str] = DEFAULT_ALIASES) -> list[str]:
    """Every raw value that standardises to ``name``.

    Filtering raw rows on these lets the selection reach the Parquet scan,
    which a filter on the renamed column cannot.
    """
    raws = [raw for raw, standard in aliases.items() if standard == name]
    if name not in aliases:
        raws.append(name)
    return raws
