"""Approximate queries with stated error bounds, for cases where an exact result would shuffle entire tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.operators.sketches import (
    estimate_cardinality,
    estimate_heavy_hitters,
    estimate_quantiles,
)
from cupel.plans import summaries
from cupel.queries import inputs

MEASURES = {
    "order_items": ["price", "freight_value"],
    "order_payments": ["payment_value"],
    "products": ["product_weight_g"],
    "geolocation": ["geolocation_lat", "geolocation_lng"],
}
PERCENTS = (1, 5, 25, 50, 75, 95, 99)

JOIN_KEYS = {
    "geolocation": ["geolocation_zip_code_prefix"],
    "order_items": ["order_id", "product_id", "seller_id"],
    "customers": ["customer_unique_id", "customer_zip_code_prefix"],
}


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column, with a standard error below 1%."""
    return estimate_cardinality(inputs.extract(spark, data_dir).texts())


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of amounts, weights and coordinates, for setting plausible ranges."""
    tables = inputs.extract(spark, data_dir)
    measures = {
        name: tables.typed(name).select(columns) for name, columns in MEASURES.items()
    }
    return estimate_quantiles(measures, PERCENTS).drop("table_name")


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for about 1% or more of a column's rows and would skew joins and aggregations."""
    tables = inputs.extract(spark, data_dir)
    join_keys = {
        name: tables.text(name).select(columns) for name, columns in JOIN_KEYS.items()
    }
    return estimate_heavy_hitters(join_keys).drop("table_name")


def approx_orphan_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate orphan counts for all foreign keys from persisted Bloom filters; valid rows are never flagged."""
    lake = inputs.new_lakehouse(spark)
    tables = inputs.extract(spark, data_dir)
    summaries.store_key_filters(lake, tables)
    return summaries.screen_relations(lake, tables)


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders, products and sellers per month, year and overall from persisted monthly sketches."""
    lake = inputs.new_lakehouse(spark)
    summaries.store_monthly_sketches(lake, inputs.extract(spark, data_dir))
    return summaries.roll_up_sketches(lake)
