"""Queries over incremental order updates received after the full extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.marketplace import ORDERS
from cupel.plans.investigation import changes_since
from cupel.plans.order_updates import merge_updates, preview_updates, status_history
from cupel.plans.silver import convert_and_store
from cupel.queries import inputs
from cupel.queries.duckdb_views import union, with_views
from cupel.sources.tables import SILVER, Lakehouse


def _lakehouse_after_merge(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = inputs.new_lakehouse(spark)
    convert_and_store(
        lake,
        ORDERS,
        inputs.extract(spark, data_dir).text(ORDERS.name),
        inputs.PROCESSING_TIME,
    )
    merge_updates(lake, inputs.order_updates(spark, data_dir), inputs.PROCESSING_TIME)
    return lake


def orders_merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver orders after upserting the updates; ``update_id`` is null for rows that were not updated."""
    return (
        _lakehouse_after_merge(spark, data_dir)
        .read(SILVER, ORDERS.name)
        .select(*ORDERS.columns, "update_id")
    )


ORDERS_MERGE_UPDATES_SQL = with_views("""
    SELECT *, CAST(NULL AS bigint) AS update_id FROM typed_orders ANTI JOIN newest_updates USING (order_id)
    UNION ALL
    SELECT * EXCLUDE (extracted_at) FROM typed_updates SEMI JOIN newest_updates USING (update_id)
""")


def orders_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the Silver orders versions before and after the merge, returning the removed and added rows."""
    return changes_since(
        _lakehouse_after_merge(spark, data_dir), SILVER, ORDERS.name, version=1
    )


ORDERS_VERSION_DIFF_SQL = with_views(f"""
    SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new
    FROM (SELECT *, false AS is_new FROM typed_orders
          UNION ALL SELECT * EXCLUDE (update_id), true FROM ({ORDERS_MERGE_UPDATES_SQL}))
    GROUP BY ALL HAVING n_old <> n_new
""")


def orders_update_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the column-level changes that the updates would make to each order."""
    return preview_updates(
        inputs.extract(spark, data_dir).text(ORDERS.name),
        inputs.order_updates(spark, data_dir),
    )


ORDERS_UPDATE_DIFF_SQL = with_views(
    union(
        f"""SELECT u.order_id, '{name}' AS column_name, min(o.{name}) AS old_value, u.{name} AS new_value,
                   count(o.order_id) = 0 AS is_new_order
            FROM newest_updates u LEFT JOIN raw_orders o ON u.order_id = o.order_id
            GROUP BY u.order_id, u.{name} HAVING old_value IS DISTINCT FROM new_value"""
        for name in ORDERS.columns
        if name not in ORDERS.key
    )
)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 order status history, handling duplicate, late and out-of-order updates."""
    history = status_history(inputs.order_updates(spark, data_dir))
    return inputs.new_lakehouse(spark).publish(SILVER, "order_status_history", history)


ORDER_STATUS_HISTORY_SQL = """
    WITH settled AS (
        SELECT * FROM raw_order_updates WHERE order_id IS NOT NULL
        QUALIFY update_id = max(update_id) OVER (PARTITION BY order_id, extracted_at)
    ), changes AS (
        SELECT * FROM settled WINDOW w AS (PARTITION BY order_id ORDER BY extracted_at)
        QUALIFY row_number() OVER w = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER w
    )
    SELECT order_id, CAST(row_number() OVER v AS int) AS version, order_status, extracted_at AS valid_from,
           lead(extracted_at) OVER v AS valid_to, lead(extracted_at) OVER v IS NULL AS is_current
    FROM changes WINDOW v AS (PARTITION BY order_id ORDER BY extracted_at)
"""
