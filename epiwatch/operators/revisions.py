"""What was known when: totals rebuilt as they stood on every publication day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REGION_TOTALS_AS_PUBLISHED_SQL = """
WITH published AS (
    SELECT *, CAST(floor(epoch(last_update) / 86400) AS INTEGER) + DATE '1970-01-01' AS day FROM province_daily
),
days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS published_on FROM published
),
known AS (
    SELECT d.published_on, p.region, p.confirmed
    FROM days d JOIN published p ON p.day <= d.published_on
    QUALIFY row_number() OVER (
        PARTITION BY d.published_on, p.entity, p.province
        ORDER BY p.date DESC, p.last_update DESC, p.confirmed DESC, p.region DESC NULLS LAST) = 1
)
SELECT region, published_on, count(*) AS series_count, CAST(sum(confirmed) AS BIGINT) AS confirmed
FROM known GROUP BY region, published_on"""


def region_totals_as_published(locations: DataFrame) -> DataFrame:
    """Each region's total cases as they were known on every publication day.

    On any day a series, one (entity, province) pair, counts with its newest
    report published so far: latest date, then latest publication, then
    greatest count, then region. So a late report for an older day never
    replaces a newer one. Days run without gaps from the first publication
    (UTC) to the last; a region appears once it has a report.

    A series contributes only where its newest report changes: the new one is
    added to its region's total and the replaced one taken away. Running sums
    of these changes give the totals, so no series is copied to every day.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("last_update") / 86400).cast("int"))
    series = Window.partitionBy("entity", "province").orderBy("published_on")
    report = F.max(F.struct("date", "last_update", "confirmed", "region"))
    newest = (
        locations.where("last_update is not null")
        .groupBy("entity", "province", day.alias("published_on")).agg(report.alias("report"))
        .withColumn("report", F.max("report").over(series))
        .withColumn("replaced", F.lag("report").over(series))
        .where(~F.col("report").eqNullSafe(F.col("replaced")))
    )
    change = lambda which, sign: F.struct(
        F.col(f"{which}.region").alias("region"), F.lit(sign).alias("series"), (sign * F.col(f"{which}.confirmed")).alias("cases")
    )
    added = F.array(change("report", 1))
    changes = F.when(F.col("replaced").isNull(), added).otherwise(F.concat(added, F.array(change("replaced", -1))))
    by_day = newest.select("published_on", F.explode(changes).alias("change")).groupBy("change.region", "published_on").agg(
        F.sum("change.series").alias("series"), F.sum("change.cases").alias("cases")
    )
    # From here on there is at most one row per region and day.
    region = Window.partitionBy("region").orderBy("published_on")
    until = F.coalesce(F.date_sub(F.lead("published_on").over(region), 1), F.max("published_on").over(Window.partitionBy()))
    totals = by_day.select(
        "region", F.sequence("published_on", until).alias("days"),
        F.sum("series").over(region).alias("series_count"), F.sum("cases").over(region).alias("confirmed"),
    )
    return totals.where("series_count > 0").select("region", F.explode("days").alias("published_on"), "series_count", "confirmed")
