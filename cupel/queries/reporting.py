"""Gold reporting tables built from the cleaned data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.times import timestamp_ntz_lit
from cupel.plans import daily_orders, gold, star_schema
from cupel.queries import inputs
from cupel.queries.duckdb_views import distance_km, with_views
from cupel.sources.tables import GOLD

SECOND_LOAD_FROM = "2025-01-15"


def category_fallback_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products per translated category, breaking down ``unknown`` fallbacks by cause."""
    return gold.category_sizes(inputs.extract(spark, data_dir))


CATEGORY_FALLBACK_REPORT_SQL = with_views("""
    SELECT name AS product_category_name_english, count(*) AS n_products,
           count(*) FILTER (own IS NULL) AS n_no_category,
           count(own) FILTER (english IS NULL) AS n_untranslated,
           CAST(row_number() OVER (ORDER BY count(*) DESC, name) AS int) AS position
    FROM (SELECT product_category_name AS own, product_category_name_english AS english,
                 coalesce(english, 'unknown') AS name FROM translated_products)
    GROUP BY name
""")


def gold_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order fact table with customer state, delivery time, and item, payment and review aggregates."""
    return inputs.new_lakehouse(spark).publish(
        GOLD, "order_facts", gold.order_facts(inputs.extract(spark, data_dir))
    )


GOLD_ORDER_FACTS_SQL = with_views("""
    SELECT order_id, order_status, order_purchase_timestamp AS purchased_at, customer_state,
           epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS delivery_days,
           coalesce(i.n, 0) AS n_items, coalesce(p.n, 0) AS n_payments, coalesce(r.n, 0) AS n_reviews,
           item_total, freight_total, paid_total, mean_score
    FROM merged_orders LEFT JOIN merged_customers USING (customer_id)
    LEFT JOIN (SELECT order_id, count(*) AS n, sum(price) AS item_total, sum(freight_value) AS freight_total
               FROM distinct_order_items GROUP BY 1) i USING (order_id)
    LEFT JOIN (SELECT order_id, count(*) AS n, sum(payment_value) AS paid_total
               FROM distinct_order_payments GROUP BY 1) p USING (order_id)
    LEFT JOIN (SELECT order_id, count(*) AS n, avg(review_score) AS mean_score
               FROM distinct_order_reviews GROUP BY 1) r USING (order_id)
""")


def gold_category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, orders, revenue and freight by month and translated category."""
    return gold.category_monthly_revenue(inputs.extract(spark, data_dir))


GOLD_CATEGORY_MONTHLY_REVENUE_SQL = with_views("""
    SELECT CAST(date_trunc('month', order_purchase_timestamp) AS date) AS month_start,
           coalesce(product_category_name_english, 'unknown') AS category, count(*) AS n_items,
           count(DISTINCT order_id) AS n_orders, coalesce(sum(price), 0) AS revenue,
           coalesce(sum(freight_value), 0) AS freight
    FROM distinct_order_items LEFT JOIN merged_orders USING (order_id) LEFT JOIN merged_products USING (product_id)
    LEFT JOIN merged_category_translation USING (product_category_name) GROUP BY 1, 2
""")


def gold_seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue, late carrier handovers and review scores per seller."""
    return gold.seller_scorecard(inputs.extract(spark, data_dir))


GOLD_SELLER_SCORECARD_SQL = with_views("""
    SELECT * FROM (
        SELECT seller_id, count(*) AS n_items, count(DISTINCT order_id) AS n_orders,
               coalesce(sum(price), 0) AS revenue,
               count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS n_late_items
        FROM distinct_order_items LEFT JOIN merged_orders USING (order_id) GROUP BY seller_id
    ) JOIN (
        SELECT seller_id, count(score) AS n_rated_orders, avg(score) AS mean_score
        FROM (SELECT DISTINCT seller_id, order_id FROM raw_order_items)
        LEFT JOIN (SELECT order_id, avg(review_score) AS score FROM typed_order_reviews
                   WHERE review_score BETWEEN 1 AND 5 GROUP BY order_id) USING (order_id)
        GROUP BY seller_id
    ) USING (seller_id)
""")


def gold_delivery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery times and late deliveries by customer state and month."""
    return gold.delivery_by_state(inputs.extract(spark, data_dir))


GOLD_DELIVERY_BY_STATE_SQL = with_views("""
    SELECT customer_state, CAST(date_trunc('month', order_purchase_timestamp) AS date) AS month_start,
           count(*) AS n_orders, avg(duration) AS mean_days, median(duration) AS median_days,
           count(*) FILTER (order_delivered_customer_date::date > order_estimated_delivery_date::date) AS n_late
    FROM (SELECT *, epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS duration
          FROM merged_orders LEFT JOIN merged_customers USING (customer_id))
    WHERE duration >= 0 GROUP BY 1, 2
""")


def gold_shipping_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean freight and price by seller-to-customer distance, in 250 km bands."""
    return gold.shipping_distance(inputs.extract(spark, data_dir))


GOLD_SHIPPING_DISTANCE_SQL = with_views(f"""
    SELECT CAST(coalesce(floor({distance_km("a", "b")} / 250) * 250, -1) AS int) AS band_km, count(*) AS n_items,
           avg(freight_value) AS mean_freight, avg(price) AS mean_price
    FROM distinct_order_items LEFT JOIN merged_orders USING (order_id) LEFT JOIN merged_customers USING (customer_id)
    LEFT JOIN merged_sellers USING (seller_id) LEFT JOIN zip_positions a ON a.zip = seller_zip_code_prefix
    LEFT JOIN zip_positions b ON b.zip = customer_zip_code_prefix GROUP BY 1
""")


def gold_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return item facts joined to the date, customer, seller and product dimensions."""
    lake = inputs.new_lakehouse(spark)
    star_schema.build_star_schema(lake, inputs.extract(spark, data_dir))
    return star_schema.denormalized_items(lake)


def _dimension_sql(name: str) -> str:
    return f"(SELECT *, row_number() OVER (ORDER BY {name}_id) AS {name}_key FROM merged_{name}s)"


GOLD_STAR_SCHEMA_SQL = with_views(f"""
    SELECT i.order_id, order_item_id, price, freight_value,
           coalesce(CAST(strftime(order_purchase_timestamp, '%Y%m%d') AS int), -1) AS date_key,
           coalesce(c.customer_key, -1) AS customer_key, c.customer_id, customer_state,
           coalesce(s.seller_key, -1) AS seller_key, s.seller_id, seller_state,
           coalesce(p.product_key, -1) AS product_key, p.product_id,
           coalesce(product_category_name_english, 'unknown') AS category
    FROM distinct_order_items i LEFT JOIN merged_orders o ON i.order_id = o.order_id
    LEFT JOIN {_dimension_sql("customer")} c ON o.customer_id = c.customer_id
    LEFT JOIN {_dimension_sql("seller")} s ON i.seller_id = s.seller_id
    LEFT JOIN {_dimension_sql("product")} p ON i.product_id = p.product_id
    LEFT JOIN merged_category_translation USING (product_category_name)
""")


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply order updates in two incremental loads and return the stored daily order summary."""
    lake = inputs.new_lakehouse(spark)
    updates_df = inputs.order_updates(spark, data_dir)
    daily_orders.initialize_summary(lake, inputs.extract(spark, data_dir))
    is_first_load = F.col("received_at") < timestamp_ntz_lit(SECOND_LOAD_FROM)
    for load_no, load_filter in enumerate([is_first_load, ~is_first_load], start=1):
        daily_orders.apply_load(lake, updates_df.filter(load_filter), load_no)
    return lake.read(GOLD, daily_orders.SUMMARY)


GOLD_INCREMENTAL_REFRESH_SQL = with_views(f"""
    WITH states AS (
        SELECT * FROM (
            SELECT *, 0 AS first_load FROM merged_orders
            UNION ALL BY NAME
            SELECT u.*, if(received_at < TIMESTAMP '{SECOND_LOAD_FROM}', 1, 2) AS first_load
            FROM typed_updates u JOIN raw_order_updates USING (update_id) WHERE u.order_id IS NOT NULL
        ) JOIN (SELECT unnest([0, 1, 2]) AS load_no) ON first_load <= load_no
        QUALIFY row_number() OVER (
            PARTITION BY load_no, order_id ORDER BY extracted_at DESC NULLS LAST, update_id DESC) = 1
    ), rebuilt AS (
        SELECT load_no, CAST(order_purchase_timestamp AS date) AS purchase_date, order_status,
               [count(*), count(order_delivered_customer_date), count(*) FILTER (
                   CAST(order_delivered_customer_date AS date) > CAST(order_estimated_delivery_date AS date))] AS counts
        FROM states GROUP BY 1, 2, 3
    ), history AS (
        SELECT purchase_date, order_status, any_value(counts) FILTER (load_no = 0) AS at_0,
               any_value(counts) FILTER (load_no = 1) AS at_1, any_value(counts) FILTER (load_no = 2) AS at_2
        FROM rebuilt GROUP BY 1, 2
    )
    SELECT purchase_date, order_status, at_2[1] AS n_orders, at_2[2] AS n_delivered, at_2[3] AS n_late,
           CASE WHEN at_2 IS DISTINCT FROM at_1 THEN 2 WHEN at_1 IS DISTINCT FROM at_0 THEN 1 ELSE 0 END
               AS changed_in_load
    FROM history WHERE at_2 IS NOT NULL
""")
