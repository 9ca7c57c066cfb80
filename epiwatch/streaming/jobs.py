"""Structured Streaming jobs over the daily feeds.

Every job runs a streaming query with a checkpoint and stores what each
micro-batch brings in a folder named by the batch number (``sources.batches``).
A batch that is replayed after a failure replaces its own folder, and a restart
with the same ``work_dir`` resumes from the checkpoint. By default the query runs
with an ``availableNow`` trigger, processing everything present and stopping.

A micro-batch is reduced before it is stored: to the best row per key, the
distinct rows, or counts and maxima per county and week. These combine in any
order, so the returned table is the same however the feed was split and however
late a row came.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from epiwatch.functions.names import standard_name
from epiwatch.operators.cleaning import CLEAN_PANEL_CTE, PANEL_KEYS, PANEL_PREFERENCE, clean_panel, with_ctes
from epiwatch.operators.summaries import REGION_SUMMARY_SQL, WEEK_ORIGIN, week_start
from epiwatch.plans.stages import merge_into_panel, stored_panel
from epiwatch.session import new_work_dir
from epiwatch.sources.batches import read_batches, write_batch
from epiwatch.streaming.sources import stream_source

REGION_SUMS_SCHEMA = (
    "region string, n_rows bigint, sum_confirmed bigint, n_confirmed bigint, "
    "sum_deaths bigint, n_deaths bigint, sum_recovered bigint, n_recovered bigint"
)
LATEST_SCHEMA = "entity string, latest_date date, confirmed bigint, deaths bigint, recovered bigint"
COUNTY_WEEK_SCHEMA = (
    "state string, window_start date, uid bigint, row_count bigint, max_confirmed bigint, newest_day date"
)


# Reference SQL (DuckDB) for the final state of each stream after the whole
# feed has arrived.
STREAM_REGION_TOTALS_SQL = REGION_SUMMARY_SQL

STREAM_PANEL_UPSERT_SQL = with_ctes(CLEAN_PANEL_CTE, body="SELECT * FROM clean_panel")

STREAM_LATEST_PER_PLACE_SQL = """
SELECT entity, date AS latest_date, confirmed, deaths, recovered
FROM (SELECT CASE entity WHEN 'US' THEN 'USA' WHEN 'Korea' THEN 'South Korea' ELSE entity END AS entity,
             date, confirmed, deaths, recovered FROM country_daily)
QUALIFY row_number() OVER (PARTITION BY entity ORDER BY date DESC, confirmed DESC NULLS LAST,
                           deaths DESC NULLS LAST, recovered DESC NULLS LAST) = 1"""

STREAM_LATE_PROVINCE_REPORTS_SQL = """
SELECT region, date,
       coalesce(sum(confirmed) FILTER (WHERE on_time), 0) AS confirmed,
       coalesce(sum(deaths) FILTER (WHERE on_time), 0) AS deaths,
       count(*) FILTER (WHERE NOT on_time) AS late_rows
FROM (SELECT *, epoch(last_update) < ((date - DATE '1970-01-01') + 8) * 86400 AS on_time
      FROM (SELECT DISTINCT * FROM province_daily))
GROUP BY region, date"""

STREAM_STATE_WEEKLY_COUNTS_SQL = """
SELECT state, window_start, CAST(window_start + 6 AS DATE) AS window_end, count(*) AS row_count,
       count(DISTINCT uid) AS county_count, max(confirmed) AS max_confirmed
FROM (SELECT *, CAST(DATE '2023-03-01' + CAST(7 * floor((date - DATE '2023-03-01') / 7) AS INTEGER) AS DATE)
                AS window_start
      FROM county_daily)
GROUP BY state, window_start"""


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Run a streaming write over all data available now, then stop.

    Raises if the query fails; returns the finished query for its progress.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def stream_panel_upsert(
    spark: SparkSession, folder: str, work_dir: str | None = None, stream: DataFrame | None = None
) -> DataFrame:
    """Keep a cleaned panel current by merging arriving rows by (place, day).

    ``stream`` defaults to the ``country_daily`` feed of ``folder``. Each
    micro-batch is merged with the panel's preference rule, so the panel
    equals the cleaned panel of everything received.
    """
    work = work_dir or new_work_dir(spark, "stream_panel_upsert")
    rows = stream if stream is not None else stream_source(spark, folder, "country_daily")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_into_panel(batch, f"{work}/panel", batch_id)

    run_available(rows.writeStream.foreachBatch(upsert), f"{work}/checkpoint")
    return stored_panel(spark, f"{work}/panel")


def _region_changes(known: DataFrame, batch_id: int) -> DataFrame:
    """What batch ``batch_id`` adds to the sums of each region.

    ``known`` holds the stored panel rows of all keys in the batch. The best
    row of each key counts as plus, the one that was best before as minus;
    keys that the batch left alone cancel out.
    """
    best = F.struct(*PANEL_PREFERENCE[:4])  # confirmed, deaths, recovered and region decide in this order
    keyed = known.groupBy(*PANEL_KEYS).agg(
        F.max(best).alias("now"), F.max(F.when(F.col("batch") < batch_id, best)).alias("before")
    )
    signed = keyed.where(~F.col("now").eqNullSafe(F.col("before"))).select(
        F.inline(F.array(
            F.struct(F.lit(1).cast("long").alias("sign"), F.col("now").alias("row")),
            F.struct(F.lit(-1).cast("long").alias("sign"), F.col("before").alias("row")),
        ))
    ).where("row is not null").select("sign", "row.*")
    sums = [F.sum("sign").alias("n_rows")]
    for column in ("confirmed", "deaths", "recovered"):
        sums.append(F.coalesce(F.sum(F.col("sign") * F.col(column)), F.lit(0)).alias(f"sum_{column}"))
        sums.append(F.sum(F.col("sign") * F.col(column).isNotNull().cast("long")).alias(f"n_{column}"))
    return signed.groupBy("region").agg(*sums)


def stream_region_totals(
    spark: SparkSession, folder: str, work_dir: str | None = None, stream: DataFrame | None = None
) -> DataFrame:
    """Per-region summed counts of the cleaned panel, maintained as the panel streams in.

    A later copy of a key with greater counts replaces the earlier one's
    contribution; an equal or smaller one changes nothing. Each batch stores
    its panel rows and what it changes in every region's sums, for which it
    reads the stored rows of its own range of days. The totals are then sums
    over one small row per region and batch. Values that are not NULL are
    counted too, so a region whose values are all NULL reports NULL.
    """
    work = work_dir or new_work_dir(spark, "stream_region_totals")
    rows = stream if stream is not None else stream_source(spark, folder, "country_daily")

    def update(batch: DataFrame, batch_id: int) -> None:
        write_batch(clean_panel(batch), f"{work}/panel", batch_id)
        panel = read_batches(spark, f"{work}/panel", batch.schema).where(F.col("batch") <= batch_id)
        first, last = panel.where(F.col("batch") == batch_id).agg(F.min("date"), F.max("date")).first()
        known = panel.where(F.col("date").between(F.lit(first), F.lit(last)) | F.col("date").isNull())
        write_batch(_region_changes(known, batch_id), f"{work}/region_changes", batch_id)

    run_available(rows.writeStream.foreachBatch(update), f"{work}/checkpoint")
    changes = read_batches(spark, f"{work}/region_changes", REGION_SUMS_SCHEMA)
    totals = changes.groupBy("region").agg(*[F.sum(c).alias(c) for c in changes.columns if c not in ("region", "batch")])
    return totals.where("n_rows != 0").select(
        "region",
        *[
            F.when(F.col(f"n_{c}") > 0, F.col(f"sum_{c}")).alias(name)
            for c, name in (
                ("confirmed", "total_cases"), ("deaths", "total_deaths"), ("recovered", "total_recovered")
            )
        ],
    )


def stream_latest_per_place(
    spark: SparkSession, folder: str, work_dir: str | None = None, stream: DataFrame | None = None
) -> DataFrame:
    """Each place's most recent report, tracked as the panel streams in.

    A streaming aggregate keeps, per renamed place, the greatest
    ``(date, confirmed, deaths, recovered)``; a late row for an older date
    never wins. Each batch stores the places it updated, and the greatest
    stored report of a place is its latest.
    """
    work = work_dir or new_work_dir(spark, "stream_latest_per_place")
    rows = stream if stream is not None else stream_source(spark, folder, "country_daily")
    report = F.struct(F.col("date").alias("latest_date"), "confirmed", "deaths", "recovered")
    latest = rows.groupBy(standard_name("entity").alias("entity")).agg(F.max(report).alias("report"))

    def keep(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("entity", "report.*"), f"{work}/latest", batch_id)

    run_available(latest.writeStream.outputMode("update").foreachBatch(keep), f"{work}/checkpoint")
    stored = read_batches(spark, f"{work}/latest", LATEST_SCHEMA)
    newest = F.max(F.struct("latest_date", "confirmed", "deaths", "recovered")).alias("report")
    return stored.groupBy("entity").agg(newest).select("entity", "report.*")


def stream_late_province_reports(
    spark: SparkSession,
    folder: str,
    work_dir: str | None = None,
    stream: DataFrame | None = None,
    on_time_days: int = 8,
) -> DataFrame:
    """Province reports per region and day, on-time rows summed, late rows counted.

    A row is on time when published before midnight UTC ``on_time_days``
    after its day. Identical rows count once, also across batches. Each batch
    stores its distinct rows and nothing stays in memory between batches, so no
    row is ever too late to count: the result is exact for any arrival order.
    """
    work = work_dir or new_work_dir(spark, "stream_late_province_reports")
    rows = stream if stream is not None else stream_source(spark, folder, "province_daily")

    def add(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.distinct(), f"{work}/rows", batch_id)

    run_available(rows.writeStream.foreachBatch(add), f"{work}/checkpoint")
    reports = read_batches(spark, f"{work}/rows", rows.schema).drop("batch").distinct()
    deadline = F.timestamp_seconds((F.unix_date("date").cast("long") + on_time_days) * 86400)
    on_time = F.col("last_update") < deadline
    return reports.groupBy("region", "date").agg(
        F.sum(F.when(on_time, F.col("confirmed")).otherwise(F.lit(0))).alias("confirmed"),
        F.sum(F.when(on_time, F.col("deaths")).otherwise(F.lit(0))).alias("deaths"),
        F.count(F.when(~on_time, F.lit(1))).alias("late_rows"),
    )


def _weekly_windows(partials: DataFrame) -> DataFrame:
    """Windows from stored partials: rows summed, counties counted, maxima combined."""
    counties = partials.groupBy("state", "window_start", "uid").agg(
        F.sum("row_count").alias("row_count"), F.max("max_confirmed").alias("max_confirmed")
    )
    return (
        counties.groupBy("state", "window_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("uid").alias("county_count"),
            F.max("max_confirmed").alias("max_confirmed"),
        )
        .select(
            "state",
            "window_start",
            F.date_add("window_start", 6).alias("window_end"),
            "row_count",
            "county_count",
            "max_confirmed",
        )
    )


def stream_state_weekly_counts(
    spark: SparkSession,
    folder: str,
    work_dir: str | None = None,
    stream: DataFrame | None = None,
    origin: dt.date = WEEK_ORIGIN,
    complete_after_days: int = 7,
) -> DataFrame:
    """County reports per state in 7-day windows starting at ``origin``.

    Each micro-batch is reduced to one partial per (state, window, county):
    its rows and greatest confirmed count. The windows are derived from the
    partials of all batches, so a report arriving in any order, however late,
    still lands in its window, and no set of county ids is held per window.

    A window is complete once the newest report day seen is more than
    ``complete_after_days`` past its end. Each batch writes the windows it
    completed to ``{work_dir}/complete_windows``, so every window is emitted
    there exactly once; the returned table holds all windows, complete or
    not.
    """
    work = work_dir or new_work_dir(spark, "stream_state_weekly_counts")
    rows = stream if stream is not None else stream_source(spark, folder, "county_daily")

    def add(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("state", week_start("date", origin).alias("window_start"), "uid").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.max("confirmed").alias("max_confirmed"),
            F.max("date").alias("newest_day"),
        )
        write_batch(partial, f"{work}/county_weeks", batch_id)
        stored = read_batches(spark, f"{work}/county_weeks", COUNTY_WEEK_SCHEMA).where(F.col("batch") <= batch_id)
        newest, newest_before = stored.agg(
            F.max("newest_day"), F.max(F.when(F.col("batch") < batch_id, F.col("newest_day")))
        ).first()
        # A window is complete when its first day lies before the newest day less this many days.
        age = dt.timedelta(days=complete_after_days + 6)
        complete = F.lit(False) if newest is None else F.col("window_start") < F.lit(newest - age)
        if newest_before is not None:
            complete &= F.col("window_start") >= F.lit(newest_before - age)
        write_batch(_weekly_windows(stored.where(complete)), f"{work}/complete_windows", batch_id)

    run_available(rows.writeStream.foreachBatch(add), f"{work}/checkpoint")
    return _weekly_windows(read_batches(spark, f"{work}/county_weeks", COUNTY_WEEK_SCHEMA))
