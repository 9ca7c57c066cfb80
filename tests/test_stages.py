"""Stored outputs: schema checks, CSV round trip, panel merges, stored versions.

Rows invented here, place names included, are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from epiwatch.operators.cleaning import CLEAN_PANEL_CTE, with_ctes
from epiwatch.plans import stages
from epiwatch.sources.catalog import SchemaMismatch, read_source
from epiwatch.sources.files import scan_csv, write_csv
from epiwatch.sources.schemas import COUNTRY_LATEST, SOURCE_NAMES
from tests.oracle import assert_same, duck, spark_rows

CLEAN_PANEL_SQL = with_ctes(CLEAN_PANEL_CTE, body="SELECT * FROM clean_panel")


def test_ingest_fails_on_a_mistyped_column(spark, sf001, scratch):
    for name in SOURCE_NAMES:
        df = read_source(spark, sf001, name)
        if name == "world_daily":
            df = df.withColumn("entity_count", F.col("entity_count").cast("string"))
        df.write.parquet(f"{scratch}/{name}.parquet")
    with pytest.raises(SchemaMismatch, match="entity_count"):
        stages.ingest_sources(spark, scratch, out_dir=f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_ingest_fails_on_a_missing_column(spark, sf001, scratch):
    for name in SOURCE_NAMES:
        df = read_source(spark, sf001, name)
        if name == "country_latest":
            df = df.drop("region")
        df.write.parquet(f"{scratch}/{name}.parquet")
    with pytest.raises(SchemaMismatch, match="missing column region"):
        stages.ingest_sources(spark, scratch, out_dir=f"{scratch}/out")


@pytest.mark.parametrize("fault", ["missing", "mistyped"])
def test_ingest_checks_every_part_file(spark, sf001, scratch, fault):
    for name in SOURCE_NAMES:
        df = read_source(spark, sf001, name)
        path = f"{scratch}/a folder/{name}.parquet"
        df.coalesce(1).write.parquet(path)
        if name == "world_daily":
            other = df.drop("entity_count") if fault == "missing" else df.withColumn("entity_count", F.lit("1"))
            other.coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="entity_count"):
        stages.ingest_sources(spark, f"{scratch}/a folder", out_dir=f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_ingested_tables_read_back_equal(spark, sf001, scratch):
    stages.ingest_sources(spark, sf001, out_dir=scratch).collect()
    for name in SOURCE_NAMES:
        stored = spark.read.parquet(f"{scratch}/{name}.parquet")
        assert spark_rows(stored) == spark_rows(read_source(spark, sf001, name))


def test_csv_round_trip_keeps_awkward_values(spark, scratch):
    awkward = [
        ("Trailing ", 5, float("inf")),
        (" Leading", 6, 0.0),
        ("Comma, and \"quote\"", 7, 1.5),
        ("Nüfégé", 8, None),
        ("", 9, 2.25),
        (None, 10, 3.0),
    ]
    base = spark.createDataFrame([("x", 1, 0.0)], "entity string, confirmed bigint, deaths_per_100_cases double")
    rows = spark.createDataFrame(awkward, base.schema)
    snap = rows.select(
        *[
            (F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in COUNTRY_LATEST.fields
        ]
    )
    path = write_csv(snap, f"{scratch}/csv")
    back = scan_csv(spark, path, COUNTRY_LATEST)
    assert spark_rows(back) == spark_rows(snap)


def test_scan_csv_binds_by_header_name(spark, scratch):
    path = f"{scratch}/by_name.csv"
    with open(path, "w") as handle:
        handle.write("region,entity,confirmed\nR1,Alpha,5\n")
    schema = COUNTRY_LATEST
    with pytest.raises(ValueError, match="lacks columns"):
        scan_csv(spark, path, schema)
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    small = StructType([StructField("entity", StringType()), StructField("confirmed", LongType())])
    assert scan_csv(spark, path, small).collect()[0].asDict() == {"entity": "Alpha", "confirmed": 5}


def test_panel_merge_is_idempotent_and_split_invariant(spark, sf001, scratch):
    raw = read_source(spark, sf001, "country_daily")
    panel = f"{scratch}/panel"
    stages.merge_into_panel(raw.where(F.col("date") < F.lit(dt.date(2023, 7, 1))), panel, 0)
    batch = raw.where(F.col("date") >= F.lit(dt.date(2023, 6, 24)))
    early = batch.where(F.col("date") < F.lit(dt.date(2023, 8, 1)))
    late = batch.where(F.col("date") >= F.lit(dt.date(2023, 8, 1)))
    stages.merge_into_panel(late, panel, 1)
    stages.merge_into_panel(early, panel, 2)
    assert_same(stages.stored_panel(spark, panel), duck(sf001), CLEAN_PANEL_SQL)
    stages.merge_into_panel(early, panel, 2)
    stages.merge_into_panel(batch, panel, 3)
    assert_same(stages.stored_panel(spark, panel), duck(sf001), CLEAN_PANEL_SQL)


def test_final_report_has_five_answers_and_writes_exports(spark, sf001, scratch):
    report = stages.final_report(spark, sf001, out_dir=scratch)
    assert [r["insight"] for r in report.collect()] == [
        "Highest Death Rate",
        "Fastest Recovering Region",
        "Global Cases Peaked On",
        "Global Deaths Peaked On",
        "Best Recovery Handling Country",
    ]
    assert os.path.exists(f"{scratch}/severity_export/severity/_SUCCESS")
    assert os.path.exists(f"{scratch}/region_summary_export/region_summary/_SUCCESS")


def test_mortality_export_is_written_in_order(spark, sf001, scratch):
    stages.mortality_report_export(spark, sf001, out_dir=scratch)
    folder = f"{scratch}/mortality_report"
    lines = []
    for part in sorted(p for p in os.listdir(folder) if p.startswith("part-")):
        with open(f"{folder}/{part}", encoding="utf-8") as handle:
            body = handle.read().splitlines()
        lines.extend(body[1:])
    ratios = [float(line.rsplit(",", 1)[1]) for line in lines]
    assert ratios == sorted(ratios, reverse=True)


def test_scan_csv_reads_the_published_layout(spark, scratch):
    from epiwatch.sources.csv_headers import COUNTRY_CENSUS_HEADERS, WORLD_DAILY_HEADERS
    from epiwatch.sources.schemas import COUNTRY_CENSUS, WORLD_DAILY

    # Rows made up for the test, in the published header layout.
    world = f"{scratch}/world.csv"
    with open(world, "w", encoding="utf-8") as handle:
        handle.write(",".join(WORLD_DAILY_HEADERS) + "\n")
        handle.write("2023-03-01,10,1,0,9,10,1,0,10.0,0.0,inf,3\n")
    rows = scan_csv(spark, world, WORLD_DAILY, headers=WORLD_DAILY_HEADERS).collect()
    assert rows[0]["entity_count"] == 3
    assert rows[0]["deaths_per_100_recovered"] == float("inf")
    assert rows[0]["date"] == dt.date(2023, 3, 1)

    census = f"{scratch}/census.csv"
    header = ",".join(f'"{h}"' if "," in h else h for h in COUNTRY_CENSUS_HEADERS)
    with open(census, "w", encoding="utf-8") as handle:
        handle.write(header + "\n")
        handle.write("Nüfégé ,Somewhere,1000,50,,2,,40,,8,,50000,2000.0,,,\n")
    row = scan_csv(spark, census, COUNTRY_CENSUS, headers=COUNTRY_CENSUS_HEADERS).first()
    assert row["entity"] == "Nüfégé "
    assert row["serious_critical"] is None
    assert row["new_cases"] is None
    assert row["cases_per_million"] == 50000
    assert row["region"] is None


def test_csv_exports_convert_to_a_data_folder(spark, sf001, scratch):
    from epiwatch.plans import reports
    from epiwatch.sources.csv_headers import CSV_HEADERS

    files = {}
    for name in SOURCE_NAMES:
        df = read_source(spark, sf001, name)
        layout = CSV_HEADERS.get(name, {})
        published = df.select(*[F.col(layout_col).alias(header) for header, layout_col in layout.items()]) if layout else df
        files[name] = write_csv(published, f"{scratch}/csv/{name}")
    counts = dict(stages.ingest_csv_sources(spark, files, f"{scratch}/data").collect())
    assert counts == {n: read_source(spark, sf001, n).count() for n in SOURCE_NAMES}
    converted = f"{scratch}/data"
    for job in (reports.region_summary, reports.top_per_region, reports.state_top_counties, reports.peak_dates):
        assert spark_rows(job(spark, converted)) == spark_rows(job(spark, sf001))


def test_cleaning_its_own_output_changes_nothing(spark, root, scratch):
    first = stages.clean_sources(spark, f"{root}/odd", out_dir=f"{scratch}/once")
    second = stages.clean_sources(spark, f"{scratch}/once", out_dir=f"{scratch}/twice")
    assert spark_rows(second) == spark_rows(first)
    for name in ("province_daily", "country_latest", "country_census"):
        assert spark_rows(read_source(spark, f"{scratch}/twice", name)) == spark_rows(
            read_source(spark, f"{scratch}/once", name)
        )
    audit = spark.read.parquet(f"{scratch}/once/province_null_audit.parquet")
    assert audit.count() > 0
    assert spark.read.parquet(f"{scratch}/twice/province_null_audit.parquet").count() == 0


def test_csv_keeps_every_character_and_microsecond(spark, scratch):
    """Made-up names with the characters that break careless CSV readers."""
    names = ["a\nb", "a\r\nb", "a\rb", 'say "x"', "back\\", '\\"', "a,b", " outer ", "", None, '"', "é\n\n"]
    at = dt.datetime(2023, 3, 1, 12, 30, 15, 123456)
    schema = StructType([StructField("name", StringType()), StructField("at", TimestampType()), StructField("n", LongType())])
    rows = [(name, at, i) for i, name in enumerate(names)]
    path = write_csv(spark.createDataFrame(rows, schema), f"{scratch}/odd_names")
    assert sorted((tuple(r) for r in scan_csv(spark, path, schema).collect()), key=lambda r: r[2]) == rows


@pytest.mark.parametrize("body", ["a,1\nb", "a,1\nb,2,3", "a,one"])
def test_malformed_csv_rows_fail(spark, tmp_path, body):
    (tmp_path / "bad.csv").write_text(f"name,n\n{body}\n")
    schema = StructType([StructField("name", StringType()), StructField("n", LongType())])
    with pytest.raises(Exception, match="(?i)malformed|cast"):
        scan_csv(spark, str(tmp_path / "bad.csv"), schema).collect()


def test_csv_dates_columns_in_any_order_and_optional_columns(spark, tmp_path):
    (tmp_path / "days.csv").write_text("n,Date\n1,2023-03-01\n2,3/1/23\n3,3/1/2023\n4,\n")
    schema = StructType([StructField("date", DateType()), StructField("n", LongType()), StructField("note", StringType())])
    path = str(tmp_path / "days.csv")
    day = dt.date(2023, 3, 1)
    rows = scan_csv(spark, path, schema, headers={"Date": "date"}, optional=["note"]).orderBy("n").collect()
    assert [tuple(r) for r in rows] == [(day, 1, None), (day, 2, None), (day, 3, None), (None, 4, None)]
    with pytest.raises(ValueError, match="note"):
        scan_csv(spark, path, schema, headers={"Date": "date"})


def test_large_csv_files_are_split_where_values_hold_no_line_breaks(spark, sf001, scratch):
    rows = spark.read.parquet(f"{sf001}/world_daily.parquet")
    rows.coalesce(1).write.option("header", True).csv(f"{scratch}/csv")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        stages.ingest_csv_sources(spark, {"world_daily": f"{scratch}/csv"}, f"{scratch}/out", headers={}, multiline=False)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    stored = spark.read.parquet(f"{scratch}/out/world_daily.parquet")
    assert len(stored.inputFiles()) > 1 and stored.count() == rows.count()


def test_large_csv_is_split_unless_values_hold_line_breaks(spark, tmp_path):
    schema = StructType([StructField("name", StringType()), StructField("n", LongType())])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        for name, tasks in (('Alpha, "the" first', 4), ("Alpha\nBeta", 1), ("Alpha\r\nBeta", 1)):
            path = write_csv(spark.range(200).select(F.lit(name).alias("name"), F.col("id").alias("n")).coalesce(1), f"{tmp_path}/{len(name)}.csv")
            back = scan_csv(spark, path, schema)
            assert sorted(tuple(r) for r in back.collect()) == [(name, n) for n in range(200)]
            assert (back.rdd.getNumPartitions() >= tasks) if tasks > 1 else (back.rdd.getNumPartitions() == 1)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
