"""Gold layer: reporting tables.

These are built from raw strings rather than Silver, because only the raw values distinguish a resent duplicate,
which must count once, from distinct rows that cast to the same values. Every table is reduced to one row per
join key before it is joined, so duplicate keys never inflate a metric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import total
from cupel.functions.times import days_between, month_start, is_later_day
from cupel.marketplace import (
    CATEGORY,
    DELIVERED_AT,
    ENGLISH_CATEGORY,
    ESTIMATED_DELIVERY,
    SHIPPED_AT,
    PURCHASED_AT,
    UNKNOWN_CATEGORY,
)
from cupel.operators.gates import require_unique
from cupel.operators.joins import fill_defaults, lookup_enrich, skew_safe_join
from cupel.operators.medians import group_medians
from cupel.operators.sequences import number_rows
from cupel.plans.entities import product_categories
from cupel.plans.places import with_shipping_distance
from cupel.runtime import materialize, run_concurrently
from cupel.sources.tables import GOLD, Lakehouse
from cupel.sources.text_tables import TextTables

DISTANCE_BAND_KM = 250


def build_gold(lake: Lakehouse, tables: TextTables) -> dict[str, int]:
    """Overwrite every reporting table and return the row count per table."""
    builders = {
        "order_facts": order_facts,
        "category_monthly_revenue": category_monthly_revenue,
        "category_sizes": category_sizes,
        "seller_scorecard": seller_scorecard,
        "delivery_by_state": delivery_by_state,
        "shipping_distance": shipping_distance,
    }

    def build(table_name: str) -> tuple[str, int]:
        return table_name, lake.replace(GOLD, table_name, builders[table_name](tables))

    return dict(run_concurrently(lake.spark, build, builders))


def orders_with_state(tables: TextTables) -> DataFrame:
    """Return one typed row per order, enriched with ``customer_state``."""
    states = tables.merged("customers").select("customer_id", "customer_state")
    return skew_safe_join(tables.merged("orders"), states, ["customer_id"])


def item_totals(tables: TextTables) -> DataFrame:
    items = tables.without_copies("order_items").groupBy("order_id")
    return items.agg(
        F.count("*").alias("n_items"),
        F.sum("price").alias("item_total"),
        F.sum("freight_value").alias("freight_total"),
    )


def payment_totals(tables: TextTables) -> DataFrame:
    payments = tables.without_copies("order_payments").groupBy("order_id")
    return payments.agg(
        F.count("*").alias("n_payments"), F.sum("payment_value").alias("paid_total")
    )


def order_facts(tables: TextTables) -> DataFrame:
    """Build order facts (state, delivery time, items, payments, reviews) and validate that ``order_id`` is unique."""
    reviews = tables.without_copies("order_reviews").groupBy("order_id")
    review_totals = reviews.agg(
        F.count("*").alias("n_reviews"), F.mean("review_score").alias("mean_score")
    )
    facts = orders_with_state(tables)
    for totals in (item_totals(tables), payment_totals(tables), review_totals):
        facts = facts.join(totals, "order_id", "left")
    facts = facts.select(
        "order_id",
        "order_status",
        F.col(PURCHASED_AT).alias("purchased_at"),
        "customer_state",
        days_between(F.col(PURCHASED_AT), F.col(DELIVERED_AT)).alias("delivery_days"),
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("n_items", "n_payments", "n_reviews")
        ),
        "item_total",
        "freight_total",
        "paid_total",
        "mean_score",
    )
    return require_unique(materialize(facts), ["order_id"])


def category_monthly_revenue(tables: TextTables) -> DataFrame:
    """Aggregate units, orders, revenue and freight by purchase month and English category, counting each item once."""
    order_months = tables.merged("orders").select(
        "order_id", month_start(F.col(PURCHASED_AT)).alias("month_start")
    )
    items = skew_safe_join(
        tables.without_copies("order_items"), order_months, ["order_id"]
    )
    items = skew_safe_join(items, product_categories(tables), ["product_id"])
    return (
        fill_defaults(items, {"category": UNKNOWN_CATEGORY})
        .groupBy("month_start", "category")
        .agg(
            F.count("*").alias("n_items"),
            F.count_distinct("order_id").alias("n_orders"),
            total("price").alias("revenue"),
            total("freight_value").alias("freight"),
        )
    )


def seller_scorecard(tables: TextTables) -> DataFrame:
    """Aggregate revenue, late shipments and review scores by seller. An order's score counts once per seller."""
    valid_score = F.when(F.col("review_score").between(1, 5), F.col("review_score"))
    scores = (
        tables.typed("order_reviews")
        .groupBy("order_id")
        .agg(F.mean(valid_score).alias("score"))
    )
    orders = (
        tables.merged("orders")
        .select("order_id", SHIPPED_AT)
        .join(scores, "order_id", "full")
    )
    items = tables.without_copies("order_items").filter(F.col("seller_id").isNotNull())
    sales = (
        skew_safe_join(items, orders, ["order_id"])
        .groupBy("seller_id", "order_id")
        .agg(
            F.count("*").alias("n_items"),
            F.sum("price").alias("revenue"),
            F.count_if(F.col(SHIPPED_AT) > F.col("shipping_limit_date")).alias(
                "n_late_items"
            ),
            F.max("score").alias("score"),
        )
    )
    return sales.groupBy("seller_id").agg(
        F.sum("n_items").alias("n_items"),
        F.count("order_id").alias("n_orders"),
        total("revenue").alias("revenue"),
        F.sum("n_late_items").alias("n_late_items"),
        F.count("score").alias("n_rated_orders"),
        F.mean("score").alias("mean_score"),
    )


def delivery_by_state(tables: TextTables) -> DataFrame:
    """Aggregate delivery times and late deliveries by customer state and purchase month."""
    deliveries = orders_with_state(tables).select(
        "customer_state",
        month_start(F.col(PURCHASED_AT)).alias("month_start"),
        days_between(F.col(PURCHASED_AT), F.col(DELIVERED_AT)).alias("days"),
        is_later_day(F.col(DELIVERED_AT), F.col(ESTIMATED_DELIVERY)).alias("is_late"),
    )
    report = group_medians(
        materialize(deliveries.filter(F.col("days") >= 0)),
        ["customer_state", "month_start"],
        {"median_days": "days"},
        F.count("*").alias("n_orders"),
        F.mean("days").alias("mean_days"),
        F.count_if("is_late").alias("n_late"),
    )
    return report.select(
        "customer_state",
        "month_start",
        "n_orders",
        "mean_days",
        "median_days",
        "n_late",
    )


def shipping_distance(tables: TextTables) -> DataFrame:
    """Compute mean freight and price per seller-to-customer distance band. Band -1 means the distance is unknown."""
    band = F.coalesce(
        F.floor(F.col("distance_km") / DISTANCE_BAND_KM) * DISTANCE_BAND_KM, F.lit(-1)
    )
    return (
        with_shipping_distance(tables.without_copies("order_items"), tables)
        .groupBy(band.cast("int").alias("band_km"))
        .agg(
            F.count("*").alias("n_items"),
            F.mean("freight_value").alias("mean_freight"),
            F.mean("price").alias("mean_price"),
        )
    )


def category_sizes(tables: TextTables) -> DataFrame:
    """Rank English categories by descending product count, with missing and untranslated counts for the default."""
    counts = tables.text("products").groupBy(CATEGORY).count()
    translated_df = lookup_enrich(
        counts, tables.text("category_translation"), [CATEGORY], [ENGLISH_CATEGORY]
    )
    source_category = F.col(CATEGORY)
    english_category = F.col(ENGLISH_CATEGORY)
    sizes = translated_df.groupBy(
        F.coalesce(english_category, F.lit(UNKNOWN_CATEGORY)).alias(ENGLISH_CATEGORY)
    ).agg(
        total("count").alias("n_products"),
        total(F.when(source_category.isNull(), F.col("count"))).alias("n_no_category"),
        total(
            F.when(
                source_category.isNotNull() & english_category.isNull(), F.col("count")
            )
        ).alias("n_untranslated"),
    )
    ranked_df = number_rows(
        sizes, [F.desc("n_products"), F.asc(ENGLISH_CATEGORY)], "position"
    )
    return ranked_df.withColumn("position", F.col("position").cast("int"))
