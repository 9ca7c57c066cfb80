"""Reading the surveillance sources from a folder of Parquet tables.

A source ``name`` lives at ``{folder}/{name}.parquet`` (a file or a folder of
part files). Reading checks the stored schema against the declared one from
the file footers only; no row is read until an action runs, so filters and
column selections downstream still reach the Parquet scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epiwatch.sources.schemas import SOURCE_NAMES, SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it under another type."""


def source_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_schema(actual: StructType, declared: StructType, name: str) -> None:
    """Raise SchemaMismatch unless every declared column exists with its type."""
    stored = {field.name: field.dataType for field in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"source {name}: " + "; ".join(problems))


def check_every_part(spark: SparkSession, path: str, schema: StructType, name: str) -> None:
    """Raise SchemaMismatch unless every part file of a table has the declared columns.

    Spark takes a folder's schema from one of its files, and would fill a column
    that another part lacks with NULLs. Only footers are read, many at a time.
    """
    parts = spark.read.schema(schema).parquet(path).inputFiles()
    if len(parts) < 2:
        return

    def check(part: str) -> None:
        check_schema(spark.read.option("basePath", path).parquet(unquote(part)).schema, schema, name)

    with ThreadPoolExecutor(max_workers=32) as pool:
        list(pool.map(check, parts))


def read_table(spark: SparkSession, path: str, schema: StructType, name: str) -> DataFrame:
    """Read one Parquet table, check its stored schema and return the declared columns in order."""
    df = spark.read.parquet(path)
    check_schema(df.schema, schema, name)
    return df.select(*schema.fieldNames())


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read source ``name`` from ``folder`` under its declared schema."""
    return read_table(spark, source_path(folder, name), SOURCE_SCHEMAS[name], name)


def read_sources(
    spark: SparkSession, folder: str, names: tuple[str, ...] = SOURCE_NAMES
) -> dict[str, DataFrame]:
    """Read several sources; the mapping keeps the order of ``names``."""
    return {name: read_source(spark, folder, name) for name in names}
