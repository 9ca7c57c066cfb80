"""Profiling a catalogue of tables: column listing and row counts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA_REPORT_DDL = "table_name string, column_name string, position int, data_type string"


def schema_report(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, position, data_type)`` for every column of every table.

    Built from the analysed schemas (file footers for Parquet); no row is read.
    """
    rows = [
        (name, field.name, position, field.dataType.simpleString())
        for name, df in tables.items()
        for position, field in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, SCHEMA_REPORT_DDL)


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, first and last day and summed confirmed cases per table, to compare with the sender's.

    Repeated rows all count. A table without days has NULL dates; the second
    source's cases are its ``total_cases``.
    """
    def totals(name: str, df: DataFrame) -> DataFrame:
        day = F.col("date") if "date" in df.columns else F.lit(None).cast("date")
        return df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            F.sum("confirmed" if "confirmed" in df.columns else "total_cases").alias("total_confirmed"),
        ).select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, [totals(name, df) for name, df in tables.items()])


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` per table; an empty table gives 0.

    One ungrouped count per table, unioned: each is a partial count per
    input split and a single final sum.
    """
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)
