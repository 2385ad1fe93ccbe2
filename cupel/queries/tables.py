"""Single-table queries that each apply one preparation step: audit columns, casts, defaults, enrichment or storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.marketplace import (
    CATEGORY,
    CUSTOMERS,
    ENGLISH_CATEGORY,
    ORDER_ITEMS,
    ORDERS,
    UNKNOWN_CATEGORY,
)
from cupel.operators.audit_columns import (
    drop_metadata,
    add_lineage_columns,
    add_processed_timestamp,
)
from cupel.operators.conversion import cast_columns
from cupel.operators.joins import fill_defaults, lookup_enrich
from cupel.operators.profiling import fallback_count
from cupel.queries import inputs
from cupel.queries.duckdb_views import with_views
from cupel.runtime import scratch_path
from cupel.sources.tables import BRONZE, overwrite_table, scan_table


def orders_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw orders with the Bronze lineage columns: source file, source format and ingestion timestamp."""
    orders = inputs.extract(spark, data_dir).text(ORDERS.name)
    return add_lineage_columns(
        orders, ORDERS.landing_file, ORDERS.landing_format, inputs.INGESTION_TIME
    )


ORDERS_WITH_LINEAGE_SQL = """
    SELECT *, 'orders.csv' AS _source_file, 'csv' AS _source_format,
           TIMESTAMP '2025-03-15 00:00:00' AS _ingestion_timestamp
    FROM raw_orders
"""


def typed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with their five timestamp columns cast from strings."""
    return cast_columns(inputs.extract(spark, data_dir).text(ORDERS.name), ORDERS.types)


TYPED_ORDERS_SQL = with_views("SELECT * FROM typed_orders")


def processed_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed sellers with the Silver processing timestamp."""
    return add_processed_timestamp(
        inputs.extract(spark, data_dir).typed("sellers"), inputs.PROCESSING_TIME
    )


PROCESSED_SELLERS_SQL = with_views("""
    SELECT *, TIMESTAMP '2025-03-15 01:00:00' AS _silver_processed_timestamp FROM typed_sellers
""")


def customers_without_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze customers without audit columns, which reproduces the source data."""
    return drop_metadata(
        inputs.bronze_lakehouse(spark, data_dir, CUSTOMERS).read(BRONZE, CUSTOMERS.name)
    )


CUSTOMERS_WITHOUT_AUDIT_COLUMNS_SQL = "SELECT * FROM raw_customers"


def products_with_default_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with null categories filled with ``unknown``."""
    return fill_defaults(
        inputs.extract(spark, data_dir).text("products"), {CATEGORY: UNKNOWN_CATEGORY}
    )


PRODUCTS_WITH_DEFAULT_CATEGORY_SQL = """
    SELECT * REPLACE (coalesce(product_category_name, 'unknown') AS product_category_name) FROM raw_products
"""


def translated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich products with their English category, or null if the lookup table has no match."""
    tables = inputs.extract(spark, data_dir)
    return lookup_enrich(
        tables.text("products"),
        tables.text("category_translation"),
        [CATEGORY],
        [ENGLISH_CATEGORY],
    )


TRANSLATED_PRODUCTS_SQL = """
    SELECT p.product_category_name, p.* EXCLUDE (product_category_name), product_category_name_english
    FROM raw_products p LEFT JOIN raw_category_translation USING (product_category_name)
"""


def untranslated_product_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products whose English category falls back to ``unknown``."""
    products = fill_defaults(
        translated_products(spark, data_dir), {ENGLISH_CATEGORY: UNKNOWN_CATEGORY}
    )
    return fallback_count(products, ENGLISH_CATEGORY, UNKNOWN_CATEGORY)


UNTRANSLATED_PRODUCT_COUNT_SQL = f"""
    SELECT count(*) AS n_fallback FROM ({TRANSLATED_PRODUCTS_SQL})
    WHERE coalesce(product_category_name_english, 'unknown') = 'unknown'
"""


def payments_rewritten_without_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stored payments table in place and return it. A plain overwrite cannot read its own target."""
    path = scratch_path(spark, "payments")
    overwrite_table(inputs.extract(spark, data_dir).text("order_payments"), path)
    overwrite_table(scan_table(spark, path).distinct(), path)
    return scan_table(spark, path)


PAYMENTS_REWRITTEN_WITHOUT_COPIES_SQL = "SELECT DISTINCT * FROM raw_order_payments"


def stored_item_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the key and price of each Bronze order item, pruning all other columns."""
    path = inputs.bronze_lakehouse(spark, data_dir, ORDER_ITEMS).path(
        BRONZE, ORDER_ITEMS.name
    )
    return scan_table(spark, path, columns=[*ORDER_ITEMS.key, "price"])


STORED_ITEM_PRICES_SQL = "SELECT order_id, order_item_id, price FROM raw_order_items"
