"""Persisted Bloom filters and HyperLogLog sketches that answer queries without rescanning large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.sketches import (
    build_bloom_filter,
    distinct_sketch,
    probe_bloom_filter,
)
from cupel.runtime import run_concurrently, union_all
from cupel.sources.tables import QUALITY, Lakehouse
from cupel.sources.text_tables import TextTables
from cupel.specs import ForeignKey

_MONTHLY_ITEMS = "monthly_item_sketches"
_COUNTED_IDS = {"orders": "order_id", "products": "product_id", "sellers": "seller_id"}


def _key_filter_name(parent_table: str, column: str) -> str:
    return f"{parent_table}_{column}_filter"


def store_key_filters(lake: Lakehouse, tables: TextTables) -> None:
    """Store a Bloom filter of the keys of every parent table."""

    def store_filter(parent_key: tuple[str, str]) -> None:
        table, column = parent_key
        lake.replace(
            QUALITY,
            _key_filter_name(table, column),
            build_bloom_filter(tables.text(table), column),
        )

    run_concurrently(
        lake.spark,
        store_filter,
        {(fk.parent, fk.parent_column) for fk in tables.dataset.relations},
    )


def screen_relations(lake: Lakehouse, tables: TextTables) -> DataFrame:
    """Check each child table for orphans using the stored Bloom filters, without reading its parent.

    Some orphans may be missed, but a valid key is never reported as an orphan.
    """

    def check_relation(relation: ForeignKey) -> DataFrame:
        bloom_filter = lake.read(
            QUALITY, _key_filter_name(relation.parent, relation.parent_column)
        )
        counts = probe_bloom_filter(
            tables.text(relation.child), relation.column, bloom_filter
        )
        labels = F.lit(relation.child).alias("child_table"), F.lit(
            relation.column
        ).alias("child_column")
        return counts.select(*labels, "*")

    return union_all(
        run_concurrently(lake.spark, check_relation, tables.dataset.relations)
    )


def store_monthly_sketches(lake: Lakehouse, tables: TextTables) -> None:
    """Store the item count and a mergeable HyperLogLog sketch of each id column, by shipping deadline month."""
    month = F.substring(
        F.col("shipping_limit_date").cast("date").cast("string"), 1, len("2024-03")
    ).alias("month")
    sketches = [
        distinct_sketch(F.col(column)).alias(name)
        for name, column in _COUNTED_IDS.items()
    ]
    monthly_df = (
        tables.typed("order_items")
        .groupBy(month)
        .agg(F.count("*").alias("n_rows"), *sketches)
    )
    lake.replace(QUALITY, _MONTHLY_ITEMS, monthly_df.filter(F.col("month").isNotNull()))


def roll_up_sketches(lake: Lakehouse) -> DataFrame:
    """Roll up the stored sketches into item counts and approximate distinct id counts by month, year and ``all``."""
    periods = F.explode(
        F.array("month", F.substring_index("month", "-", 1), F.lit("all"))
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in _COUNTED_IDS
    ]
    monthly_df = lake.read(QUALITY, _MONTHLY_ITEMS).withColumn("period", periods)
    return monthly_df.groupBy("period").agg(F.sum("n_rows").alias("n_rows"), *estimates)
