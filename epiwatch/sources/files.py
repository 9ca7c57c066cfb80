"""CSV and Parquet scans and exports.

Exports are Spark part-file folders written by the executors, replacing any
earlier output; a failed write raises. CSV is written so that it reads back
unchanged: names keep their spaces, line breaks, quotes and backslashes,
timestamps their microseconds, NULL is an empty field, and +Infinity is
written as ``Infinity``.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StructType

# Keep every byte of text fields: by default Spark trims spaces and escapes
# quotes with backslashes instead of doubling them.
CSV_TEXT_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "encoding": "UTF-8",
}
CSV_WRITE_OPTIONS = CSV_TEXT_OPTIONS | {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = True,
    headers: Mapping[str, str] | None = None,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read a headed CSV.

    With ``schema``, columns bind by header name (not by position): every
    field is read as text and cast to the declared type, so a missing column
    raises (one named in ``optional`` is NULL instead), a malformed value
    fails the cast under ANSI mode, and a row with too few or too many fields
    fails the read. Dates may read 2023-03-01, 3/1/23 or 3/1/2023. ``inf`` and
    ``Infinity`` both parse as +Infinity, and an empty string stays apart
    from NULL. ``headers`` maps file headers to declared column names (see
    ``csv_headers`` for the published layouts); headers with dots, slashes
    or commas are fine. Without ``schema`` types are inferred, which costs
    an extra pass over the data.

    Values may hold line breaks. Only then is each file read by one task;
    otherwise Spark splits large files. Telling this apart takes a pass over
    the lines, which ``multiline=False`` saves where it is known that no value
    holds any.
    """
    multiline = multiline and _holds_open_lines(spark, path)
    reader = (
        spark.read.options(**CSV_TEXT_OPTIONS)
        .option("multiLine", str(multiline).lower())
        .option("mode", "FAILFAST")
        .option("columnPruning", "false")
        .option("enforceSchema", "false")
        .option("positiveInf", "inf")
    )
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    # An unquoted empty field is NULL and a quoted one ("") the empty string,
    # as the writer produces them; the default would read both as NULL.
    raw = reader.option("inferSchema", "false").option("nullValue", "\u0000").csv(path)
    source_of = {target: header for header, target in (headers or {}).items()}
    present = set(raw.columns)
    absent = {f.name for f in schema.fields if source_of.get(f.name, f.name) not in present}
    missing = sorted(absent - set(optional))
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return raw.select(
        *[
            (
                F.lit(None).cast(f.dataType)
                if f.name in absent
                else _parsed(F.col(_quoted(source_of.get(f.name, f.name))), f.dataType)
            ).alias(f.name)
            for f in schema.fields
        ]
    )


def _holds_open_lines(spark: SparkSession, path: str) -> bool:
    """Whether some value goes on after the end of its line.

    Quotes within values are doubled, so the first such line has an odd number of quotes.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def _parsed(text: Column, dtype: DataType) -> Column:
    if not isinstance(dtype, DateType):
        return text.cast(dtype)
    return (
        F.when(text.rlike("^[0-9]+/[0-9]+/[0-9]{2}$"), F.to_date(text, "M/d/yy"))
        .when(text.rlike("^[0-9]+/[0-9]+/[0-9]{4}$"), F.to_date(text, "M/d/yyyy"))
        .otherwise(text.cast(dtype))
    )


def _quoted(name: str) -> str:
    """A column reference that takes dots and other characters literally."""
    return "`" + name.replace("`", "``") + "`"


def write_parquet(df: DataFrame, path: str) -> str:
    """Write ``df`` as a Parquet folder at ``path``, replacing earlier output."""
    df.write.mode("overwrite").parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a headed CSV folder at ``path``, replacing earlier output.

    A sorted DataFrame keeps its order across the part files (part-00000
    holds the first rows), so the folder reads in order when its files are
    taken by name.
    """
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path
