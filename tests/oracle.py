"""Comparing a Spark result with DuckDB running reference SQL on the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from epiwatch.sources.schemas import SOURCE_NAMES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each source registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return value
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def _sort_key(row):
    return tuple((v is None, type(v).__name__, str(v)) for v in row)


def normalise(rows, ordered: bool = False) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return out if ordered else sorted(out, key=_sort_key)


def spark_rows(df, ordered: bool = False) -> list[tuple]:
    return normalise([tuple(r) for r in df.collect()], ordered)


def duck_rows(con, sql: str, ordered: bool = False) -> list[tuple]:
    return normalise(con.execute(sql).fetchall(), ordered)


def assert_same(df, con, sql: str, ordered: bool = False) -> None:
    """Spark result equals the SQL result: same columns, same rows (and order if asked)."""
    expected_cols = [d[0] for d in con.execute(sql).description]
    assert df.columns == expected_cols
    got, want = spark_rows(df, ordered), duck_rows(con, sql, ordered)
    assert len(got) == len(want)
    assert got == want
