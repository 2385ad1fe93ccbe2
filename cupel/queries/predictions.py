"""Queries that train and persist a model, evaluate it on a holdout set and return predictions for all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.models import freight, late_delivery, product_category, review_score
from cupel.queries import inputs


def category_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its numeric attributes, with a confidence score."""
    return product_category.train(
        inputs.new_lakehouse(spark), inputs.extract(spark, data_dir)
    ).predictions


def late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability, as of purchase time, that each order misses its estimated delivery date."""
    return late_delivery.train(
        inputs.new_lakehouse(spark), inputs.extract(spark, data_dir)
    ).predictions


def freight_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each item's freight cost from its size and route."""
    return freight.train(
        inputs.new_lakehouse(spark), inputs.extract(spark, data_dir)
    ).predictions


def review_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a low score from the text of each review that has a message."""
    return review_score.train(
        inputs.new_lakehouse(spark), inputs.extract(spark, data_dir)
    ).predictions
