"""Geographic clustering of located case points.

Points are clustered on the unit sphere (latitude/longitude turned into 3-D
unit vectors), so clusters do not break at the antimeridian and Euclidean
distance follows great-circle distance. Repeated points are merged first:
weighted k-means over distinct locations with their summed cases gives the
same clustering as k-means over every row, and the number of distinct
locations grows with the places reported, not with days or duplicates.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiwatch.operators.metrics import geo_points
from epiwatch.session import ensure_checkpoint_dir

# Mean Earth radius in kilometres.
_EARTH_RADIUS_KM = 6371.0088

CLUSTER_SCHEMA = (
    "cluster int, center_lat double, center_lon double, point_count bigint, "
    "location_count bigint, confirmed bigint, radius_km double"
)


def _unit_vector(lat: str = "lat", lon: str = "lon") -> list:
    phi, lam = F.radians(F.col(lat)), F.radians(F.col(lon))
    return [
        (F.cos(phi) * F.cos(lam)).alias("x"),
        (F.cos(phi) * F.sin(lam)).alias("y"),
        F.sin(phi).alias("z"),
    ]


def case_clusters(
    locations: DataFrame, k: int = 8, seed: int = 17, max_iter: int = 40
) -> DataFrame:
    """Weighted k-means clusters of located case points.

    One row per cluster: ``cluster`` id, its case-weighted centre
    (``center_lat``, ``center_lon``), ``point_count`` (located rows),
    ``location_count`` (distinct coordinates), ``confirmed`` (summed cases,
    the weight) and ``radius_km``, the case-weighted mean distance of its
    points from the centre.
    """
    ensure_checkpoint_dir(locations.sparkSession)
    points = geo_points(locations)
    located = points.groupBy("lat", "lon").agg(
        F.count(F.lit(1)).alias("point_count"), F.sum("confirmed").alias("confirmed")
    )
    # Distinct locations are few (one per reporting position, whatever the
    # number of days or copies); they are checkpointed once to the shared
    # checkpoint folder and reused by the fit and both summaries below.
    vectors = (
        located.select("*", *_unit_vector())
        .withColumn("weight", F.col("confirmed").cast("double"))
        .checkpoint()
    )
    if vectors.isEmpty():
        return located.sparkSession.createDataFrame([], CLUSTER_SCHEMA)
    features = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(vectors)
    model = KMeans(
        k=k, seed=seed, maxIter=max_iter, weightCol="weight", featuresCol="features",
        predictionCol="cluster",
    ).fit(features)
    assigned = model.transform(features).select(
        "cluster", "point_count", "confirmed", "x", "y", "z", "weight"
    ).checkpoint()
    w = F.col("weight")
    summary = assigned.groupBy("cluster").agg(
        F.sum("point_count").alias("point_count"),
        F.count(F.lit(1)).alias("location_count"),
        F.sum("confirmed").alias("confirmed"),
        F.sum(w * F.col("x")).alias("sx"),
        F.sum(w * F.col("y")).alias("sy"),
        F.sum(w * F.col("z")).alias("sz"),
    )
    norm = F.sqrt(F.col("sx") ** 2 + F.col("sy") ** 2 + F.col("sz") ** 2)
    centres = summary.select(
        "*",
        F.degrees(F.asin(F.col("sz") / norm)).alias("center_lat"),
        F.degrees(F.atan2(F.col("sy"), F.col("sx"))).alias("center_lon"),
        (F.col("sx") / norm).alias("cx"),
        (F.col("sy") / norm).alias("cy"),
        (F.col("sz") / norm).alias("cz"),
    )
    # Great-circle distance of every location to its cluster centre, weighted by cases.
    cos_angle = F.least(
        F.lit(1.0),
        F.greatest(
            F.lit(-1.0),
            F.col("x") * F.col("cx") + F.col("y") * F.col("cy") + F.col("z") * F.col("cz"),
        ),
    )
    spread = (
        assigned.select("cluster", "x", "y", "z", "weight")
        .join(centres.select("cluster", "cx", "cy", "cz"), "cluster")
        .groupBy("cluster")
        .agg(
            F.try_divide(
                F.sum(F.col("weight") * F.acos(cos_angle) * F.lit(_EARTH_RADIUS_KM)),
                F.sum("weight"),
            ).alias("radius_km")
        )
    )
    return centres.join(spread, "cluster").select(
        F.col("cluster").cast("int").alias("cluster"),
        "center_lat",
        "center_lon",
        "point_count",
        "location_count",
        "confirmed",
        "radius_km",
    )
