"""Outlier detection based on medians, which are robust to extreme values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.geo import great_circle_km, is_valid_coordinate
from cupel.functions.sql import array_of, literal
from cupel.operators.joins import salted_join
from cupel.operators.medians import group_medians

# In a normal distribution the 10th and 90th percentiles lie this many standard deviations apart.
_DECILE_SPAN = 2.563
_CLIP_SIGMAS = 4.0
_RIDGE = 0.1


def ratio_outliers(
    df: DataFrame, key: str, value: str, factor: float = 4.0, min_values: int = 5
) -> DataFrame:
    """Return rows more than ``factor`` times above or below their key's median, adding ``median, n_values, side``.

    Keys with fewer than ``min_values`` values or without a positive median are skipped.
    """
    medians = group_medians(
        df.select(key, value),
        [key],
        {"median": value},
        F.count(value).alias("n_values"),
    )
    eligible_keys = medians.filter(
        (F.col("n_values") >= min_values) & (F.col("median") > 0)
    )
    side = F.when(F.col(value) > F.col("median") * factor, "high").when(
        F.col(value) < F.col("median") / factor, "low"
    )
    return (
        salted_join(df, eligible_keys, [key], "inner")
        .withColumn("side", side)
        .filter(F.col("side").isNotNull())
    )


def geo_outliers(points: DataFrame, key: str, max_km: float = 50.0) -> DataFrame:
    """Return the ``key, lat, lng`` rows flagged as ``out_of_range`` or ``far``, adding ``reason, distance_km``.

    A point is ``far`` if it is over ``max_km`` from the median latitude and longitude of its key's valid points.
    """
    lat, lng = F.col("lat"), F.col("lng")
    is_valid = is_valid_coordinate(lat, lng)
    centres = group_medians(
        points.filter(is_valid), [key], {"centre_lat": "lat", "centre_lng": "lng"}
    )
    distance = F.when(
        is_valid, great_circle_km(lat, lng, F.col("centre_lat"), F.col("centre_lng"))
    )
    reason = F.when(~is_valid, "out_of_range").when(distance > max_km, "far")
    joined = salted_join(points.dropna(subset=[key, "lat", "lng"]), centres, [key])
    flagged = joined.select(
        *points.columns, reason.alias("reason"), distance.alias("distance_km")
    )
    return flagged.filter(F.col("reason").isNotNull())


def anomaly_scores(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add ``anomaly_score``, a robust Mahalanobis distance, and ``top_feature``, its largest contributor.

    A row scores high if a feature is extreme or if its features deviate from their usual correlation. Missing
    features do not increase the score. ``df`` is scanned three times, so materialize it first.
    """
    z_cols = [f"_z{index}" for index in range(len(features))]
    standardized = _robust_standardize(
        df.withColumns(dict(zip(z_cols, features.values()))), z_cols
    )
    covariance = _clipped_covariance(standardized, z_cols)

    # Impute by regression on the most correlated non-null feature, so missing values do not inflate the score.
    def impute_feature(i: int) -> Column:
        predictors = np.argsort(-np.abs(covariance[i]) / np.sqrt(np.diag(covariance)))
        predictions = [
            f"{z_cols[j]} * {literal(covariance[i, j] / covariance[j, j])}"
            for j in predictors
        ]
        return F.expr(f"coalesce({z_cols[i]}, {', '.join(predictions)}, 0)")

    def build_contribution_sql(name: str, weights: Sequence[float]) -> str:
        return f"{name} * ({' + '.join(f'{other} * {literal(weight)}' for other, weight in zip(z_cols, weights))})"

    imputed = standardized.withColumns(
        {name: impute_feature(index) for index, name in enumerate(z_cols)}
    )
    contributions = F.expr(
        array_of(map(build_contribution_sql, z_cols, np.linalg.inv(covariance)))
    )
    squared_distance = " + ".join(f"_shares[{index}]" for index in range(len(z_cols)))
    top_feature = f"{array_of(map(literal, features))}[array_position(_shares, array_max(_shares)) - 1]"
    scores = {
        "anomaly_score": F.expr(f"sqrt(greatest({squared_distance}, 0))"),
        "top_feature": F.expr(top_feature),
    }
    return (
        imputed.withColumn("_shares", contributions)
        .withColumns(scores)
        .drop("_shares", *z_cols)
    )


def _robust_standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert columns to robust z-scores using the median and interdecile range, or stddev if that range is zero."""
    stats = df.selectExpr(
        *(
            f"(percentile_approx({x}, array(0.1, 0.5, 0.9), 1000), stddev({x}))"
            for x in columns
        )
    )
    z_scores = {}
    for name, (deciles, stddev) in zip(columns, stats.first()):
        p10, median, p90 = deciles or (0.0, 0.0, 0.0)
        scale = (p90 - p10) / _DECILE_SPAN or stddev or 1.0
        z_scores[name] = F.expr(f"({name} - {literal(median)}) / {literal(scale)}")
    return df.withColumns(z_scores)


def _clipped_covariance(df: DataFrame, z_cols: Sequence[str]) -> np.ndarray:
    """Estimate covariance from second moments, clipping extreme values so outliers do not distort the estimate."""
    clipped = df.selectExpr(
        *(
            f"greatest(least(nvl({x}, 0), {_CLIP_SIGMAS}), -{_CLIP_SIGMAS}) AS {x}"
            for x in z_cols
        )
    )
    rows, columns = np.triu_indices(len(z_cols))
    moments = clipped.selectExpr(
        *(f"mean({z_cols[i]} * {z_cols[j]})" for i, j in zip(rows, columns))
    ).first()
    covariance = np.zeros((len(z_cols), len(z_cols)))
    covariance[rows, columns] = covariance[columns, rows] = [
        moment or 0.0 for moment in moments
    ]
    return covariance + _RIDGE * np.eye(len(z_cols))
