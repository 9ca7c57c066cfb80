"""Alerts for places that have stopped reporting, raised while the panel streams in.

Spark's streaming state holds the days on which each place has reported, so a
micro-batch costs as much as the places it names and no row is ever too late.
Each batch writes its results into folders named by its number. A batch that
runs again after a failure replaces its own folders, so nothing is lost or
told twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiwatch.functions.names import standard_name
from epiwatch.session import new_work_dir
from epiwatch.sources.batches import read_batches, write_batch
from epiwatch.streaming.jobs import run_available
from epiwatch.streaming.sources import stream_source

STREAM_SILENT_PLACES_SQL = """
WITH days AS (
    SELECT DISTINCT CASE entity WHEN 'US' THEN 'USA' WHEN 'Korea' THEN 'South Korea' ELSE entity END AS entity, date
    FROM country_daily
),
steps AS (
    SELECT entity, date AS last_report, lead(date) OVER (PARTITION BY entity ORDER BY date) AS next_report FROM days
)
SELECT * FROM (
    SELECT entity, last_report, next_report,
           coalesce(next_report - 1, (SELECT max(date) FROM days)) - last_report AS silent_days
    FROM steps)
WHERE silent_days >= 7"""


def silences(places: DataFrame, days: int) -> DataFrame:
    """The silences of ``days`` days or more that follow from stored ``places``.

    The newest row of a place counts. Its last report opens a silence that
    lasts until the latest day of any place.
    """
    newest = places.groupBy("entity").agg(F.max_by("steps", "batch").alias("steps"))
    latest = places.select(F.max("last_day")).scalar()
    until = F.coalesce(F.date_sub("next_report", 1), latest)
    steps = newest.select("entity", F.inline("steps"))
    return steps.withColumn("silent_days", F.datediff(until, "last_report").cast("long")).where(F.col("silent_days") >= days)


def stream_silent_places(
    spark: SparkSession, folder: str, work_dir: str | None = None, stream: DataFrame | None = None, days: int = 7
) -> DataFrame:
    """Places without a report for ``days`` days or more, as the panel streams in.

    One row per silence: the last report before it, the next one after it
    (NULL while the place is still silent) and the days in between, or up to
    the feed's latest day. The result is the same for any order of arrival.

    ``{work_dir}/alerts`` is the log for those on duty. Each batch adds what it
    changed: a silence is ``raised`` once the feed has moved on without the
    place, ``ended`` by its next report, and ``withdrawn`` or ``changed`` if a
    late row fills the gap or a part of it.
    """
    work = work_dir or new_work_dir(spark, "stream_silent_places")
    rows = stream if stream is not None else stream_source(spark, folder, "country_daily")
    reported = rows.where("date is not null").groupBy(standard_name("entity").alias("entity")).agg(
        F.sort_array(F.collect_set("date")).alias("dates")
    )
    # Only steps long enough to matter are kept, and the last report, which has none after it yet.
    steps = F.expr(f"""filter(
        transform(dates, (d, i) -> struct(d AS last_report, get(dates, i + 1) AS next_report)),
        s -> s.next_report IS NULL OR datediff(s.next_report, s.last_report) > {days})""")
    places = reported.select("entity", F.element_at("dates", -1).alias("last_day"), steps.alias("steps"))

    def tell(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{work}/places", batch_id)
        known = read_batches(spark, f"{work}/places", batch.schema)
        now, before = (silences(known.where(seen), days) for seen in (F.col("batch") <= batch_id, F.col("batch") < batch_id))
        key = ["entity", "last_report"]
        both = now.select(*key, F.struct("next_report").alias("now")).join(
            before.select(*key, F.struct("next_report").alias("before")), key, "full"
        )
        event = (
            F.when(F.col("before").isNull(), "raised")
            .when(F.col("now").isNull(), "withdrawn")
            .when(F.col("before.next_report").isNull() & F.col("now.next_report").isNotNull(), "ended")
            .when(~F.col("now.next_report").eqNullSafe(F.col("before.next_report")), "changed")
        )
        told = both.select(*key, "now.next_report", event.alias("event")).where("event is not null")
        write_batch(told, f"{work}/alerts", batch_id)

    run_available(places.writeStream.outputMode("update").foreachBatch(tell), f"{work}/checkpoint")
    return silences(read_batches(spark, f"{work}/places", places.schema), days)
