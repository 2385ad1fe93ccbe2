"""Streaming queries. Each job replays a full table in three batches, restarting from its checkpoint in between."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.columns import total
from cupel.functions.json_lines import CORRUPT_RECORD
from cupel.marketplace import (
    GEOLOCATION,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
)
from cupel.operators.audit_columns import SOURCE_FILE
from cupel.queries import inputs
from cupel.queries.duckdb_views import unreadable, with_views
from cupel.runtime import scratch_path
from cupel.streaming.duplicates import Deduplicate, DuplicateMonitor
from cupel.streaming.inbox import Backlog, backfill
from cupel.streaming.ingestion import (
    BronzeIngest,
    IncrementalKeyAggregation,
    SilverItems,
)
from cupel.streaming.orders import CurrentOrders, QualityWindows, OrderReviewJoin


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the monthly NDJSON files as they land and return stored and quarantined record counts per file."""
    job = BronzeIngest(spark, scratch_path(spark, "stream"), ORDER_REVIEWS)
    backfill(job, Backlog.of_files(inputs.archived_json_lines(spark, data_dir)))
    records_df = job.bronze().unionByName(job.quarantine(), allowMissingColumns=True)
    return records_df.groupBy(F.col(SOURCE_FILE).alias("file_name")).agg(
        F.count_if(F.col(CORRUPT_RECORD).isNull()).alias("n_stored"),
        F.count(CORRUPT_RECORD).alias("n_quarantined"),
        F.count_distinct("review_id").alias("n_reviews"),
        total(F.length("review_comment_message")).alias("n_message_chars"),
    )


def stream_silver_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and enrich order items as they arrive, flagging unknown products and sellers."""
    tables = inputs.extract(spark, data_dir)
    job = SilverItems(spark, scratch_path(spark, "stream"), tables)
    backfill(job, Backlog.of_rows(tables.text(ORDER_ITEMS.name)))
    return job.silver.read().select(
        *ORDER_ITEMS.columns, "product_known", "seller_known", "category"
    )


STREAM_SILVER_ITEMS_SQL = with_views("""
    SELECT i.*, p.product_id IS NOT NULL AS product_known, s.seller_id IS NOT NULL AS seller_known,
           coalesce(product_category_name_english, 'unknown') AS category
    FROM typed_order_items i LEFT JOIN merged_products p ON i.product_id = p.product_id
    LEFT JOIN merged_sellers s ON i.seller_id = s.seller_id
    LEFT JOIN merged_category_translation USING (product_category_name)
""")


def stream_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest state of each order from a stream with duplicate, late and out-of-order updates."""
    job = CurrentOrders(spark, scratch_path(spark, "stream"))
    backfill(job, Backlog.of_rows(inputs.order_updates(spark, data_dir)))
    return job.orders.read()


STREAM_ORDERS_UPSERT_SQL = with_views("""
    SELECT u.*, n_updates FROM typed_updates u JOIN newest_updates USING (update_id)
""")


def stream_dedup_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered order updates, keeping rows that differ in ``extracted_at`` or any order column."""
    job = Deduplicate(
        spark, scratch_path(spark, "stream"), ["extracted_at", *ORDERS.columns]
    )
    backfill(job, Backlog.of_rows(inputs.order_updates(spark, data_dir)))
    return job.distinct.read()


STREAM_DEDUP_UPDATES_SQL = (
    "SELECT DISTINCT * EXCLUDE (update_id, received_at) FROM raw_order_updates"
)


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order updates per day that are late, have a null key, or have unparseable or inconsistent timestamps."""
    job = QualityWindows(spark, scratch_path(spark, "stream"))
    backfill(job, Backlog.of_rows(inputs.order_updates(spark, data_dir)))
    return job.metrics.read()


STREAM_QUALITY_WINDOWS_SQL = with_views(f"""
    SELECT CAST(date_trunc('day', extracted_at) AS timestamp) AS window_start, count(*) AS n_rows,
           count(*) FILTER (received_at > extracted_at + INTERVAL 24 HOUR) AS n_late,
           count(*) - count(order_id) AS n_null_key, count(*) FILTER (is_unreadable) AS n_unreadable,
           count(*) FILTER (order_delivered_customer_date < order_purchase_timestamp) AS n_impossible
    FROM typed_updates JOIN (
        SELECT update_id, received_at, {unreadable(ORDERS)} AS is_unreadable FROM raw_order_updates) USING (update_id)
    GROUP BY 1
""")


def stream_geolocation_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate incoming geolocation points to one row per zip."""
    job = IncrementalKeyAggregation(spark, scratch_path(spark, "stream"), GEOLOCATION)
    backfill(
        job, Backlog.of_rows(inputs.extract(spark, data_dir).text(GEOLOCATION.name))
    )
    return job.collapsed.read().withColumnRenamed("n_rows", "n_points")


STREAM_GEOLOCATION_COLLAPSE_SQL = with_views("""
    SELECT * FROM collapsed_zips WHERE geolocation_zip_code_prefix IS NOT NULL
""")


def stream_duplicate_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate payment keys as they arrive and classify them as exact duplicates or conflicts."""
    job = DuplicateMonitor(spark, scratch_path(spark, "stream"), ORDER_PAYMENTS.key)
    backfill(
        job, Backlog.of_rows(inputs.extract(spark, data_dir).text(ORDER_PAYMENTS.name))
    )
    return job.findings.read()


STREAM_DUPLICATE_MONITOR_SQL = with_views("SELECT * FROM repeated_order_payments")


def stream_order_review_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to reviews answered within 60 days of purchase, regardless of which side arrives first."""
    orders_df, reviews_df = (
        inputs.extract(spark, data_dir).texts(ORDERS.name, ORDER_REVIEWS.name).values()
    )
    job = OrderReviewJoin(spark, scratch_path(spark, "stream"))
    backfill(job, Backlog.of_rows(orders_df), Backlog.of_rows(reviews_df))
    return job.pairs.read()


STREAM_ORDER_REVIEW_MATCH_SQL = with_views("""
    SELECT order_id, order_status, order_purchase_timestamp, review_id, review_score, review_answer_timestamp
    FROM typed_orders JOIN typed_order_reviews USING (order_id)
    WHERE review_answer_timestamp BETWEEN order_purchase_timestamp AND order_purchase_timestamp + INTERVAL 60 DAY
""")
