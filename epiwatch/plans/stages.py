"""Jobs that store their results: ingestion, cleaning, exports, merges.

Output folders default to fresh folders under the shared storage root
(``spark.checkpoint.dir``); pass ``out_dir`` to write elsewhere. Every
write replaces earlier output at its path and raises on failure. Where a
job returns rows, it reads them back from what it wrote, so the result is
the stored table rather than a second computation of it.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from epiwatch.operators import cleaning, directory, metrics, profile, ranking, summaries, timeseries
from epiwatch.operators.cleaning import CLEAN_PANEL_CTE, CLEAN_SNAPSHOT_CTE, with_ctes
from epiwatch.plans import reports
from epiwatch.session import new_work_dir
from epiwatch.sources.batches import read_batches, write_batch
from epiwatch.sources.catalog import check_every_part, read_source, source_path
from epiwatch.sources.csv_headers import CSV_HEADERS, OPTIONAL_COLUMNS
from epiwatch.sources.files import scan_csv, write_csv, write_parquet
from epiwatch.sources.schemas import (
    COUNTRY_DAILY,
    COUNTRY_LATEST,
    SOURCE_NAMES,
    SOURCE_SCHEMAS,
)


def _with_field(schema: StructType, name: str, dtype) -> StructType:
    """A copy of ``schema`` with one more nullable column (the original is shared)."""
    return StructType([*schema.fields, StructField(name, dtype, True)])


REGION_SUMMARY_SCHEMA = StructType([
    StructField("region", StringType(), True),
    StructField("total_cases", LongType(), True),
    StructField("total_deaths", LongType(), True),
    StructField("total_recovered", LongType(), True),
])
MORTALITY_SCHEMA = StructType([
    StructField("entity", StringType(), True),
    StructField("confirmed", LongType(), True),
    StructField("deaths", LongType(), True),
    StructField("deaths_per_100_cases", DoubleType(), True),
])
SEVERITY_EXPORT_SCHEMA = _with_field(COUNTRY_LATEST, "severity", StringType())
QUARANTINE_SCHEMA = _with_field(COUNTRY_DAILY, "reason", StringType())


# Reference SQL (DuckDB) for the rows the stages return.
ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in SOURCE_NAMES
)

INGEST_SOURCES_SQL = ROW_COUNTS_SQL

CLEAN_SOURCES_SQL = with_ctes(CLEAN_PANEL_CTE, body="SELECT * FROM clean_panel")

SEVERITY_EXPORT_SQL = with_ctes(
    CLEAN_SNAPSHOT_CTE, body=f"SELECT *, {metrics.SEVERITY_CASE} AS severity FROM clean_snapshot"
)

FINAL_REPORT_SQL = with_ctes(
    CLEAN_PANEL_CTE,
    CLEAN_SNAPSHOT_CTE,
    body="""SELECT 'Highest Death Rate' AS insight,
       (SELECT entity FROM clean_snapshot ORDER BY deaths_per_100_cases DESC, entity LIMIT 1) AS answer
UNION ALL
SELECT 'Fastest Recovering Region',
       (SELECT region FROM (SELECT region, sum(recovered) AS r FROM clean_panel GROUP BY region)
        ORDER BY r DESC NULLS LAST, region ASC NULLS LAST LIMIT 1)
UNION ALL
SELECT 'Global Cases Peaked On',
       (SELECT strftime(date, '%Y-%m-%d') FROM world_daily WHERE new_cases IS NOT NULL
        ORDER BY new_cases DESC, date LIMIT 1)
UNION ALL
SELECT 'Global Deaths Peaked On',
       (SELECT strftime(date, '%Y-%m-%d') FROM world_daily WHERE new_deaths IS NOT NULL
        ORDER BY new_deaths DESC, date LIMIT 1)
UNION ALL
SELECT 'Best Recovery Handling Country',
       (SELECT entity FROM clean_snapshot WHERE confirmed > 1000
        ORDER BY recovered / confirmed * 100 DESC NULLS LAST, entity LIMIT 1)""",
)


def _out(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    return out_dir.rstrip("/") if out_dir else new_work_dir(spark, purpose)


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each raw source as stored; an empty source gives 0."""
    return profile.row_counts({n: read_source(spark, folder, n) for n in SOURCE_NAMES})


def schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of every source with its 1-based position and simple type name.

    Built from the Parquet footers only; no row data is read.
    """
    stored = {n: spark.read.parquet(f"{folder.rstrip('/')}/{n}.parquet") for n in SOURCE_NAMES}
    return profile.schema_report(spark, stored)


def ingest_sources(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load the six sources under their declared schemas and store each as a table.

    A missing or mistyped column, in any part file, fails the job before anything is written.
    Rows are stored unchanged (repeats, NULLs, +Infinity, spaces) as
    ``{out_dir}/{name}.parquet``, so the output is a source folder for every
    report. Returns ``(table_name, row_count)`` counted from the stored
    tables.
    """
    out = _out(spark, out_dir, "ingest")
    sources = {name: read_source(spark, folder, name) for name in SOURCE_NAMES}
    for name in SOURCE_NAMES:
        check_every_part(spark, source_path(folder, name), SOURCE_SCHEMAS[name], name)

    def store(name: str) -> DataFrame:
        path = write_parquet(sources[name], source_path(out, name))
        return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path)

    # The six writes are independent jobs; submitting them together lets
    # small tables share the cluster instead of queueing behind large ones.
    with ThreadPoolExecutor(max_workers=len(sources)) as pool:
        stored = dict(zip(sources, pool.map(store, sources)))
    return profile.row_counts(stored)


def ingest_csv_sources(
    spark: SparkSession,
    files: Mapping[str, str],
    out_dir: str,
    headers: Mapping[str, Mapping[str, str]] | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Convert CSV exports into a data folder the jobs read.

    ``files`` maps source names to CSV paths; ``headers`` maps a source name
    to its file-header -> column mapping (default: the published layouts of
    ``csv_headers``; sources without one must already use the column
    names). Each source is read by header name under its declared schema
    and written to ``{out_dir}/{name}.parquet``; a missing column fails the
    job before anything is written. Returns the row count of each stored
    source. With ``multiline=False``, for files without line breaks within
    values, Spark splits large files.
    """
    return profile.row_counts(_store_csv(spark, files, out_dir, CSV_HEADERS if headers is None else headers, multiline))


def import_csv_folder(spark: SparkSession, folder: str, out_dir: str | None = None, multiline: bool = True) -> DataFrame:
    """Store the six published CSV files of a folder as typed tables; returns control totals.

    Reads ``{folder}/{name}.csv`` for each source, as ``ingest_csv_sources``
    does, and writes a data folder that every report reads.
    """
    files = {name: f"{folder.rstrip('/')}/{name}.csv" for name in SOURCE_NAMES}
    return profile.control_totals(_store_csv(spark, files, _out(spark, out_dir, "import"), CSV_HEADERS, multiline))


def _store_csv(
    spark: SparkSession, files: Mapping[str, str], out_dir: str, layouts: Mapping[str, Mapping[str, str]], multiline: bool
) -> dict[str, DataFrame]:
    rows = {
        name: scan_csv(
            spark, path, SOURCE_SCHEMAS[name], multiline, headers=layouts.get(name), optional=OPTIONAL_COLUMNS.get(name, ())
        )
        for name, path in files.items()
    }
    return {
        name: spark.read.schema(SOURCE_SCHEMAS[name]).parquet(write_parquet(df, source_path(out_dir, name)))
        for name, df in rows.items()
    }


def clean_sources(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The cleaning stage; returns the stored cleaned panel.

    Writes, in order: the province null audit (before filling), the filled
    province feed, the renamed snapshot and second source, and the cleaned
    panel. The cleaned tables are stored under their source names
    (``{out_dir}/{name}.parquet``), so the output folder is itself a source
    folder; running the stage on it changes nothing.
    """
    out = _out(spark, out_dir, "clean")
    provinces = read_source(spark, folder, "province_daily")
    write_parquet(cleaning.null_audit(provinces), f"{out}/province_null_audit.parquet")
    write_parquet(cleaning.fill_missing(provinces), source_path(out, "province_daily"))
    write_parquet(reports.cleaned_snapshot(spark, folder), source_path(out, "country_latest"))
    write_parquet(reports.cleaned_census(spark, folder), source_path(out, "country_census"))
    path = write_parquet(reports.cleaned_panel(spark, folder), source_path(out, "country_daily"))
    return spark.read.schema(COUNTRY_DAILY).parquet(path)


def place_directory(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One directory of places over the four place tables, uniting different spellings.

    Writes ``{out_dir}/place_crosswalk``, one row per raw name with the key of
    its place, for joining any of the tables, and returns the directory read
    from it.
    """
    out = _out(spark, out_dir, "place_directory")
    tables = {"panel": "country_daily", "province": "province_daily", "snapshot": "country_latest", "census": "country_census"}
    names = directory.place_crosswalk({label: read_source(spark, folder, name) for label, name in tables.items()})
    path = write_parquet(names, f"{out}/place_crosswalk")
    return directory.place_directory(spark.read.schema(names.schema).parquet(path))


def severity_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Snapshot with severity classes, written as a Parquet folder and read back."""
    out = _out(spark, out_dir, "severity_export")
    rows = metrics.with_severity(reports.cleaned_snapshot(spark, folder))
    path = write_parquet(rows, f"{out}/severity")
    return spark.read.schema(SEVERITY_EXPORT_SCHEMA).parquet(path)


def region_summary_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Regional case-day totals, written as headed CSV and read back."""
    out = _out(spark, out_dir, "region_summary_export")
    path = write_csv(reports.region_summary(spark, folder), f"{out}/region_summary")
    return scan_csv(spark, path, REGION_SUMMARY_SCHEMA)


def mortality_report_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The mortality report, written in order as headed CSV and read back in order."""
    out = _out(spark, out_dir, "mortality_report_export")
    report = ranking.mortality_report(reports.cleaned_snapshot(spark, folder))
    path = write_csv(report, f"{out}/mortality_report")
    back = scan_csv(spark, path, MORTALITY_SCHEMA)
    return back.orderBy(F.col("deaths_per_100_cases").desc(), F.col("entity").asc())


def final_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The closing stage over a data folder; see ``run_report``."""
    out = _out(spark, out_dir, "final_report")
    return run_report(
        spark,
        reports.cleaned_snapshot(spark, folder),
        reports.cleaned_panel(spark, folder, columns=["region", "confirmed", "deaths", "recovered"]),
        reports.world(spark, folder),
        out,
    )


def run_report(
    spark: SparkSession, snapshot: DataFrame, panel: DataFrame, daily: DataFrame, out_dir: str
) -> DataFrame:
    """Export severity classes (Parquet) and regional totals (CSV), then five headline answers.

    Takes the cleaned snapshot and panel and the world series. Each answer
    is a scalar subquery, so the result always has exactly five
    ``(insight, answer)`` rows (an empty source gives a NULL answer).
    """
    write_parquet(metrics.with_severity(snapshot), f"{out_dir}/severity_export/severity")
    regions_path = write_csv(
        summaries.region_summary(panel), f"{out_dir}/region_summary_export/region_summary"
    )
    # The regional answer is read from the summary just written (one row per
    # region) instead of cleaning the panel a second time.
    regions = scan_csv(spark, regions_path, REGION_SUMMARY_SCHEMA)
    top_region = regions.orderBy(
        F.col("total_recovered").desc_nulls_last(), F.col("region").asc_nulls_last()
    ).limit(1)
    answers = [
        ("Highest Death Rate", ranking.highest_death_rate(snapshot).select("entity")),
        ("Fastest Recovering Region", top_region.select("region")),
        ("Global Cases Peaked On", timeseries.cases_peak_date(daily).select(F.date_format("date", "yyyy-MM-dd"))),
        ("Global Deaths Peaked On", timeseries.deaths_peak_date(daily).select(F.date_format("date", "yyyy-MM-dd"))),
        ("Best Recovery Handling Country", ranking.best_recovery_entity(snapshot).select("entity")),
    ]
    one = spark.range(1)
    rows = [
        one.select(F.lit(insight).alias("insight"), value.scalar().cast("string").alias("answer"))
        for insight, value in answers
    ]
    return reduce(DataFrame.unionByName, rows)


def quarantine_invalid_rows(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Split raw panel rows; store valid and quarantined rows; return the quarantined ones."""
    out = _out(spark, out_dir, "quarantine")
    judged = read_source(spark, folder, "country_daily").withColumn("reason", cleaning.quarantine_reason())
    write_parquet(judged.where(F.col("reason").isNull()).drop("reason"), f"{out}/valid")
    path = write_parquet(judged.where(F.col("reason").isNotNull()), f"{out}/quarantined")
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)


def merge_into_panel(rows: DataFrame, path: str, batch: int) -> None:
    """Merge raw panel rows into the stored cleaned panel at ``path`` by (place, day).

    The rows are cleaned and stored as batch ``batch``; ``stored_panel`` gives the
    merged panel. Rerunning a batch, splitting it, or resuming after an
    interrupted write gives the same panel, since the greatest row of a key stays.
    """
    write_batch(cleaning.clean_panel(rows.select(*COUNTRY_DAILY.fieldNames())), path, batch)


def stored_panel(spark: SparkSession, path: str) -> DataFrame:
    """The cleaned panel merged from all batches at ``path``."""
    return cleaning.clean_panel(read_batches(spark, path, COUNTRY_DAILY).drop("batch"))
