"""Streaming jobs: split arrival, resume from a checkpoint, replay.

The feed is the sf0.01 country panel split into several files that arrive
in two waves; the final state must equal the reference SQL answer over the
whole table, whatever the split.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from epiwatch import streaming
from epiwatch.sources.batches import read_batches
from epiwatch.sources.catalog import read_source
from epiwatch.streaming import jobs as stream_jobs
from epiwatch.streaming import silence
from epiwatch.streaming.sources import stream_source
from tests.oracle import assert_same, duck


def _split_feed(spark, source_folder, name, target, parts, first_share, seed=3):
    """Write ``name`` as part files under ``target`` in two waves; returns a callable for the second wave."""
    rows = read_source(spark, source_folder, name).withColumn("_r", F.rand(seed))
    first = rows.where(F.col("_r") < first_share).drop("_r")
    second = rows.where(F.col("_r") >= first_share).drop("_r")
    path = f"{target}/{name}.parquet"
    first.repartition(parts).write.mode("overwrite").parquet(path)

    def arrive_rest():
        second.repartition(parts).write.mode("append").parquet(path)

    return arrive_rest


JOBS = {
    "country_daily": [
        (streaming.stream_panel_upsert, stream_jobs.STREAM_PANEL_UPSERT_SQL),
        (streaming.stream_region_totals, stream_jobs.STREAM_REGION_TOTALS_SQL),
        (streaming.stream_latest_per_place, stream_jobs.STREAM_LATEST_PER_PLACE_SQL),
        (streaming.stream_silent_places, silence.STREAM_SILENT_PLACES_SQL),
    ],
    "county_daily": [
        (streaming.stream_state_weekly_counts, stream_jobs.STREAM_STATE_WEEKLY_COUNTS_SQL),
    ],
}


@pytest.mark.parametrize(
    "name, job, sql",
    [(name, job, sql) for name, items in JOBS.items() for job, sql in items],
    ids=lambda v: getattr(v, "__name__", None) if callable(v) else (v if isinstance(v, str) and len(v) < 20 else None),
)
def test_stream_resumes_to_the_full_answer(spark, sf001, scratch, name, job, sql):
    feed = f"{scratch}/feed"
    work = f"{scratch}/work"
    arrive_rest = _split_feed(spark, sf001, name, feed, parts=3, first_share=0.6)

    def run():
        rows = stream_source(spark, feed, name, max_files_per_trigger=1)
        return job(spark, feed, work_dir=work, stream=rows)

    run()
    arrive_rest()
    result = run()
    assert_same(result, duck(sf001), sql)
    # Running again with nothing new (or replaying) changes nothing.
    assert_same(run(), duck(sf001), sql)


def test_region_totals_follow_revisions(spark, scratch):
    """Places, regions and counts are made up for the test."""
    schema = "entity string, date date, confirmed long, deaths long, recovered long, active long, new_cases long, new_deaths long, new_recovered long, region string"
    day = dt.date(2023, 3, 1)

    def arrive(*reports):
        rows = [(entity, date, cases, None, 0, 0, 0, 0, 0, region) for entity, date, cases, region in reports]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/feed/country_daily.parquet")
        stream = stream_source(spark, f"{scratch}/feed", "country_daily", max_files_per_trigger=1)
        out = streaming.stream_region_totals(spark, scratch, work_dir=f"{scratch}/work", stream=stream)
        return sorted((tuple(r)[:3] for r in out.collect()), key=str)

    assert arrive(("US", day, 5, "A"), ("Bostia", day, 3, None)) == [("A", 5, None), (None, 3, None)]
    # An alias of a stored place with more cases moves to another region; a smaller copy changes nothing.
    assert arrive(("USA", day, 9, "B"), ("Bostia", day, 2, "A")) == [("B", 9, None), (None, 3, None)]
    assert arrive(("Bostia", None, 4, "B"), ("Avaria", day, None, "C")) == [("B", 13, None), ("C", None, None), (None, 3, None)]
    # A late row for a day without a date, again greater.
    assert arrive(("Bostia", None, 6, "B")) == [("B", 15, None), ("C", None, None), (None, 3, None)]


def test_late_province_reports_in_publish_order(spark, sf001, scratch):
    feed = f"{scratch}/feed"
    path = f"{feed}/province_daily.parquet"
    rows = read_source(spark, sf001, "province_daily")
    ordered = rows.withColumn("_part", F.ntile(4).over(Window.orderBy("last_update")))
    # One file per quarter of the feed, written in publish order, so the
    # file source (which orders files by modification time) replays them
    # in that order.
    for part in range(1, 5):
        ordered.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(path)
    stream = stream_source(spark, feed, "province_daily", max_files_per_trigger=1)
    result = streaming.stream_late_province_reports(spark, feed, work_dir=f"{scratch}/work", stream=stream)
    assert_same(result, duck(sf001), stream_jobs.STREAM_LATE_PROVINCE_REPORTS_SQL)


def test_late_province_reports_resume_in_any_order(spark, sf001, scratch):
    feed = f"{scratch}/feed"
    arrive_rest = _split_feed(spark, sf001, "province_daily", feed, parts=3, first_share=0.5)
    work = f"{scratch}/work"

    def run():
        stream = stream_source(spark, feed, "province_daily", max_files_per_trigger=1)
        return streaming.stream_late_province_reports(spark, feed, work_dir=work, stream=stream)

    run()
    arrive_rest()
    assert_same(run(), duck(sf001), stream_jobs.STREAM_LATE_PROVINCE_REPORTS_SQL)


def test_weekly_windows_are_published_once_when_complete(spark, sf001, scratch):
    feed = f"{scratch}/feed"
    path = f"{feed}/county_daily.parquet"
    rows = read_source(spark, sf001, "county_daily")
    ordered = rows.withColumn("_part", F.ntile(5).over(Window.orderBy("date")))
    for part in range(1, 6):
        ordered.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(path)
    work = f"{scratch}/work"
    stream = stream_source(spark, feed, "county_daily", max_files_per_trigger=1)
    final = streaming.stream_state_weekly_counts(spark, feed, work_dir=work, stream=stream)
    published = read_batches(spark, f"{work}/complete_windows", final.schema).drop("batch")
    keys = published.groupBy("state", "window_start").count()
    assert keys.where(F.col("count") > 1).count() == 0
    published_rows = sorted(tuple(r) for r in published.collect())
    final_rows = {(r["state"], r["window_start"]): tuple(r) for r in final.collect()}
    assert published_rows
    for row in published_rows:
        assert final_rows[(row[0], row[1])] == row
    newest = max(r[1] for r in final_rows)
    unpublished = {k for k in final_rows if k not in {(r[0], r[1]) for r in published_rows}}
    assert all(k[1] > newest - dt.timedelta(days=21) for k in unpublished)


def test_late_province_reports_newest_first(spark, sf001, scratch):
    feed = f"{scratch}/feed"
    path = f"{feed}/province_daily.parquet"
    rows = read_source(spark, sf001, "province_daily")
    newest_first = rows.withColumn("_part", F.ntile(4).over(Window.orderBy(F.col("date").desc())))
    for part in range(1, 5):
        newest_first.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(path)
    stream = stream_source(spark, feed, "province_daily", max_files_per_trigger=1)
    result = streaming.stream_late_province_reports(spark, feed, work_dir=f"{scratch}/work", stream=stream)
    assert_same(result, duck(sf001), stream_jobs.STREAM_LATE_PROVINCE_REPORTS_SQL)


def test_silence_is_raised_changed_ended_and_withdrawn_once(spark, scratch):
    """Place names and counts are made up for the test."""
    first = dt.date(2023, 3, 1)
    path = f"{scratch}/feed/country_daily.parquet"

    def arrive(*reports):
        rows = [(entity, first + dt.timedelta(days=n - 1), 1) for entity, *days in reports for n in days]
        df = spark.createDataFrame(rows, "entity string, date date, confirmed long")
        df.coalesce(1).write.mode("append").parquet(path)
        stream = stream_source(spark, f"{scratch}/feed", "country_daily", max_files_per_trigger=1)
        out = streaming.stream_silent_places(spark, scratch, work_dir=f"{scratch}/work", stream=stream)
        return sorted(((r.entity, r.last_report.day, r.next_report and r.next_report.day, r.silent_days) for r in out.collect()), key=str)

    assert arrive(("Korea", 1, 2), ("Avaria", 1, 2, 3)) == []
    # The feed moves on without one place, and reaches the day on which another falls silent.
    assert arrive(("Avaria", 9, 10), ("Bostia", 2)) == [("Bostia", 2, None, 8), ("South Korea", 2, None, 8)]
    assert arrive(("Korea", 20)) == [
        ("Avaria", 10, None, 10), ("Bostia", 2, None, 18), ("South Korea", 2, 20, 17),
    ]
    # Late rows shorten one gap, fill another, and end a silence earlier than was known.
    assert arrive(("South Korea", 7, 12), ("Avaria", 15), ("Bostia", 11)) == [("Bostia", 11, None, 9), ("Bostia", 2, 11, 8), ("South Korea", 12, 20, 7)]
    log = spark.read.parquet(f"{scratch}/work/alerts").collect()
    assert sorted((r.batch, r.entity, r.last_report.day, r.event) for r in log) == [
        (1, "Bostia", 2, "raised"), (1, "South Korea", 2, "raised"),
        (2, "Avaria", 10, "raised"), (2, "South Korea", 2, "ended"),
        (3, "Avaria", 10, "withdrawn"), (3, "Bostia", 2, "ended"), (3, "Bostia", 11, "raised"),
        (3, "South Korea", 2, "withdrawn"), (3, "South Korea", 12, "raised"),
    ]
