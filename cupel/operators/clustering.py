"""Weighted k-means clustering of geographic coordinates."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.sql import array_of, literal

Centre = tuple[float, float]


def cluster_positions(
    df: DataFrame, weight_col: str, k: int, tolerance: float = 0.02, seed: int = 1
) -> DataFrame:
    """Cluster rows by ``lat, lng`` and add ``zone, zone_lat, zone_lng``, treating degrees as planar coordinates.

    Each centroid is exactly the weighted mean of its zone, no row is more than ``tolerance`` closer to another
    centroid than to its own, and all ``k`` zones are used if there are that many distinct positions. MLlib's
    k-means guarantees none of this, so its result is refined until these conditions hold. ``df`` is scanned
    repeatedly, so pass a materialized table.
    """
    centroids = _fit_centres(df, weight_col, k, seed)
    while True:
        assigned_df = df.withColumn("_nearest", _nearest_centre(centroids))
        zone_stats = assigned_df.groupBy(F.col("_nearest.zone").alias("zone")).agg(
            (F.sum(F.col("lat") * F.col(weight_col)) / F.sum(weight_col)).alias("lat"),
            (F.sum(F.col("lng") * F.col(weight_col)) / F.sum(weight_col)).alias("lng"),
            F.max(F.struct("_nearest.distance", "lat", "lng")).alias("farthest"),
            (F.min(F.struct("lat", "lng")) != F.max(F.struct("lat", "lng"))).alias(
                "can_split"
            ),
        )
        zone_stats = sorted(zone_stats.collect())
        means = [(zone.lat, zone.lng) for zone in zone_stats]
        split_candidates = [zone.farthest for zone in zone_stats if zone.can_split]
        if len(means) < k and split_candidates:
            means += [
                (point.lat, point.lng)
                for point in sorted(split_candidates, reverse=True)[: k - len(means)]
            ]
        elif not means or (
            len(means) == len(centroids)
            and max(map(math.dist, centroids, means)) <= tolerance / 2
        ):
            break
        centroids = means

    zone = F.col("_nearest.zone")
    zone_lat, zone_lng = (
        F.lit([mean[axis] for mean in means]).cast("array<double>")[zone]
        for axis in (0, 1)
    )
    return assigned_df.withColumns(
        {"zone": zone, "zone_lat": zone_lat, "zone_lng": zone_lng}
    ).drop("_nearest")


def _fit_centres(df: DataFrame, weight_col: str, k: int, seed: int) -> list[Centre]:
    # MLlib fails if it ends up with a single centroid, and is not needed unless there are more positions than zones.
    distinct_points = df.select("lat", "lng").distinct().take(k + 1)
    if k == 1 or len(distinct_points) <= k:
        return sorted(map(tuple, distinct_points[:k])) or [(0.0, 0.0)]
    features_df = df.select(
        array_to_vector(F.array("lat", "lng")).alias("features"), weight_col
    )
    model = KMeans(
        k=k, weightCol=weight_col, seed=seed, initSteps=4, maxIter=100, tol=1e-3
    ).fit(features_df)
    return sorted((float(lat), float(lng)) for lat, lng in model.clusterCenters())


def _nearest_centre(centroids: list[Centre]) -> Column:
    distance_exprs = (
        f"struct(hypot(lat - {literal(lat)}, lng - {literal(lng)}) AS distance, {zone} AS zone)"
        for zone, (lat, lng) in enumerate(centroids)
    )
    return F.expr(f"array_min({array_of(distance_exprs)})")
