"""Consolidate source records into one row per business entity: buyers, product categories and linked orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.ordering import highest, latest, smallest
from cupel.marketplace import CATEGORY, ENGLISH_CATEGORY, PURCHASED_AT
from cupel.operators.collapse import min_by_columns
from cupel.operators.graph import connected_components, with_component
from cupel.operators.joins import salted_join, skew_safe_join
from cupel.plans.places import addresses
from cupel.runtime import Workspace, materialize
from cupel.sources.text_tables import TextTables


def product_categories(tables: TextTables) -> DataFrame:
    """Return ``product_id, category`` for every product, where ``category`` is the English name or null."""
    translated_df = skew_safe_join(
        tables.merged("products"), tables.merged("category_translation"), [CATEGORY]
    )
    return translated_df.select("product_id", F.col(ENGLISH_CATEGORY).alias("category"))


def latest_reviews(tables: TextTables) -> DataFrame:
    """Return the most recently answered review per order, so scores can be joined to orders without fan-out."""
    answered_at, review_id, score = map(
        F.col, ("review_answer_timestamp", "review_id", "review_score")
    )
    latest_review_aggs = min_by_columns(
        ["review_id", "review_score", "review_answer_timestamp"],
        latest(answered_at),
        smallest(review_id),
        highest(score),
    )
    reviews = tables.typed("order_reviews").filter(F.col("order_id").isNotNull())
    return reviews.groupBy("order_id").agg(
        *latest_review_aggs, F.count("*").alias("n_rows")
    )


def buyers(tables: TextTables) -> DataFrame:
    """Deduplicate per-order customer rows to one per buyer, preferring the most recently used address with a zip."""
    purchases = (
        tables.typed("orders")
        .groupBy("customer_id")
        .agg(F.max(PURCHASED_AT).alias("used_at"))
    )
    customers = addresses(tables, "customers").filter(
        F.col("customer_unique_id").isNotNull()
    )
    address_cols = ["zip", "city", "state"]
    tie_breakers = [smallest(F.col(name)) for name in address_cols]
    address_aggs = min_by_columns(
        address_cols, F.isnull("zip"), latest(F.col("used_at")), *tie_breakers
    )
    return (
        salted_join(customers, purchases, ["customer_id"])
        .groupBy("customer_unique_id")
        .agg(
            *address_aggs,
            F.max("used_at").alias("last_purchase"),
            F.count_distinct("customer_id").alias("n_customer_ids"),
            F.count_distinct("zip").alias("n_zips"),
        )
    )


def linked_orders(tables: TextTables) -> DataFrame:
    """Group orders transitively connected by shared reviews and return ``order_id, group_id, n_orders, n_reviews``.

    Each order is linked only to its review's minimum order ID (the anchor), which connects all orders of the
    review without generating every pair.
    """
    review_orders = (
        tables.text("order_reviews").select("review_id", "order_id").dropna().distinct()
    )
    anchors = review_orders.groupBy("review_id").agg(F.min("order_id").alias("anchor"))
    with Workspace(tables.spark) as workspace:
        edges = workspace.store(
            skew_safe_join(review_orders, anchors, ["review_id"]).select(
                "order_id", "anchor"
            )
        )
        # Count each review only on its anchor order so that it is counted once in its group.
        orders = edges.groupBy("order_id").agg(
            F.count_if(F.col("order_id") == F.col("anchor")).alias("n_anchored")
        )
        components = connected_components(edges, within=workspace)
        order_groups = materialize(
            with_component(orders, "order_id", components, "group_id")
        )
    group_sizes = order_groups.groupBy("group_id").agg(
        F.count("*").alias("n_orders"), F.sum("n_anchored").alias("n_reviews")
    )
    return skew_safe_join(order_groups.drop("n_anchored"), group_sizes, ["group_id"])
