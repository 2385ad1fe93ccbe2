"""Data integrity checks: orphan rows, sequence gaps, out-of-order timestamps, amount mismatches and outliers."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.marketplace import (
    ADDRESS_COLUMNS,
    DELIVERED_AT,
    GEOLOCATION,
    MARKETPLACE,
    MILESTONES,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    PURCHASED_AT,
    REQUIRED_RELATIONS,
)
from cupel.operators import relations
from cupel.operators.conversion import cast_columns
from cupel.operators.outliers import ratio_outliers, geo_outliers
from cupel.operators.profiling import temporal_violations
from cupel.operators.sequences import find_out_of_order_timestamps, find_sequence_gaps
from cupel.operators.stacking import union_reports
from cupel.plans import order_checks, places, quarantine
from cupel.queries import inputs
from cupel.queries.duckdb_views import (
    distance_km,
    typed_columns,
    union,
    unreadable,
    with_views,
)
from cupel.runtime import materialize
from cupel.sources.tables import QUARANTINE, SILVER


def orphan_rows_per_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows for each of the seven foreign keys."""
    return relations.orphan_counts(
        inputs.extract(spark, data_dir).texts(), MARKETPLACE.relations
    )


ORPHAN_ROWS_PER_RELATION_SQL = with_views("""
    SELECT child_table, child_column, parent_table, CAST(sum(if(is_missing, n_rows, 0)) AS bigint) AS orphan_rows
    FROM foreign_keys GROUP BY ALL
""")


def missing_keys_per_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct child keys and those missing from the parent table, for each of the seven foreign keys."""
    return relations.key_coverage(
        inputs.extract(spark, data_dir).texts(), MARKETPLACE.relations
    )


MISSING_KEYS_PER_RELATION_SQL = with_views("""
    SELECT child_table, child_column, parent_table, count(*) FILTER (n_rows > 0) AS n_keys,
           count(*) FILTER (is_missing) AS missing_keys,
           CAST(sum(if(is_missing, n_rows, 0)) AS bigint) AS missing_rows
    FROM foreign_keys GROUP BY ALL
""")


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned foreign key values and flag those that would match after trimming and lowercasing."""
    return relations.orphaned_keys(
        inputs.extract(spark, data_dir).texts(), MARKETPLACE.relations
    )


ORPHAN_KEYS_SQL = with_views("""
    SELECT child_table, child_column, key_value, n_rows, repairable FROM foreign_keys WHERE is_missing
""")


def zip_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer and seller zip codes missing from the geolocation table."""
    tables = inputs.extract(spark, data_dir)
    typed_tables = {
        name: tables.typed(name) for name in (GEOLOCATION.name, *GEOLOCATION.depends_on)
    }
    coverage_df = relations.key_coverage(typed_tables, GEOLOCATION.coverage_relations)
    return coverage_df.select(
        F.col("child_table").alias("table_name"),
        "n_keys",
        "missing_keys",
        "missing_rows",
    )


ZIP_COVERAGE_SQL = with_views(
    union(
        f"""SELECT '{name}' AS table_name, count(DISTINCT row({column})) AS n_keys,
                   count(DISTINCT row({column})) FILTER (n_points IS NULL) AS missing_keys,
                   count(*) FILTER (n_points IS NULL) AS missing_rows
            FROM typed_{name} LEFT JOIN collapsed_zips ON {column} = geolocation_zip_code_prefix"""
        for name, column in GEOLOCATION.collapse.used_by.items()
    )
)


def deliveries_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders whose delivery timestamp precedes their purchase timestamp."""
    return temporal_violations(
        inputs.extract(spark, data_dir).typed("orders"), PURCHASED_AT, DELIVERED_AT
    )


DELIVERIES_BEFORE_PURCHASE_SQL = with_views("""
    SELECT count(*) AS n_violations FROM typed_orders WHERE order_delivered_customer_date < order_purchase_timestamp
""")


def order_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every pair of an order's milestones whose timestamps are out of sequence."""
    return find_out_of_order_timestamps(
        inputs.extract(spark, data_dir).typed("orders"), ["order_id"], MILESTONES
    )


ORDER_TIMELINE_VIOLATIONS_SQL = with_views(
    union(
        f"""SELECT order_id, '{earlier}' AS earlier_column, '{later}' AS later_column,
                   (epoch_us({earlier}) - epoch_us({later})) // 1000000 AS seconds_early
            FROM typed_orders WHERE {later} < {earlier}"""
        for earlier, later in combinations(MILESTONES, 2)
    )
)


def order_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by the presence of header, item, payment and review records."""
    return order_checks.completeness(inputs.extract(spark, data_dir))


ORDER_COMPLETENESS_SQL = """
    SELECT in_orders, in_items, in_payments, in_reviews, count(*) AS n_orders, min(order_id) AS example_order_id
    FROM (SELECT order_id, bool_or(source = 1) AS in_orders, bool_or(source = 2) AS in_items,
                 bool_or(source = 3) AS in_payments, bool_or(source = 4) AS in_reviews
          FROM (SELECT order_id, 1 AS source FROM raw_orders UNION SELECT order_id, 2 FROM raw_order_items
                UNION SELECT order_id, 3 FROM raw_order_payments UNION SELECT order_id, 4 FROM raw_order_reviews)
          WHERE order_id IS NOT NULL GROUP BY order_id)
    GROUP BY ALL
"""


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing item and payment rows from gaps in their sequence numbers within an order."""
    tables = inputs.extract(spark, data_dir)
    seq_columns = {spec.name: spec.key[-1] for spec in (ORDER_ITEMS, ORDER_PAYMENTS)}
    return union_reports(
        {
            name: find_sequence_gaps(tables.typed(name), ["order_id"], column)
            for name, column in seq_columns.items()
        }
    )


SEQUENCE_GAPS_SQL = with_views("""
    SELECT table_name, order_id, lag(n, 1, 0) OVER (PARTITION BY table_name, order_id ORDER BY n) + 1 AS gap_start,
           n - 1 AS gap_end
    FROM (SELECT 'order_items' AS table_name, order_id, order_item_id AS n FROM typed_order_items
          UNION SELECT 'order_payments', order_id, payment_sequential FROM typed_order_payments)
    WHERE order_id IS NOT NULL AND n >= 1 QUALIFY gap_start <= gap_end
""")


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's item total against its payments, in integer cents."""
    return order_checks.reconcile_payments(inputs.extract(spark, data_dir))


_CENTS = "coalesce(CAST(CAST({}::string AS decimal(30, 2)) * 100 AS bigint), 0)"

PAYMENT_RECONCILIATION_SQL = with_views(f"""
    SELECT order_id, due_cents, paid_cents, paid_cents - due_cents AS difference_cents,
           CASE WHEN due_cents IS NULL THEN 'no_items' WHEN paid_cents IS NULL THEN 'no_payment'
                WHEN abs(difference_cents) <= 1 THEN 'matched'
                WHEN difference_cents > 0 THEN 'overpaid' ELSE 'underpaid' END AS outcome
    FROM (SELECT order_id, sum({_CENTS.format("price")} + {_CENTS.format("freight_value")})::bigint AS due_cents
          FROM distinct_order_items GROUP BY order_id)
    FULL JOIN (SELECT order_id, sum({_CENTS.format("payment_value")})::bigint AS paid_cents
               FROM distinct_order_payments GROUP BY order_id) USING (order_id)
    WHERE order_id IS NOT NULL
""")


def order_items_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate order items and return each with its destination (Silver or quarantine) and any failed rules."""
    lake = inputs.new_lakehouse(spark)
    quarantine.validate_items(lake, inputs.extract(spark, data_dir))
    valid_df = lake.read(SILVER, quarantine.VALID_ITEMS).withColumn(
        "destination", F.lit(SILVER)
    )
    invalid_df = lake.read(QUARANTINE, quarantine.INVALID_ITEMS).withColumn(
        "destination", F.lit(QUARANTINE)
    )
    return valid_df.unionByName(
        cast_columns(invalid_df, ORDER_ITEMS.types), allowMissingColumns=True
    )


ORDER_ITEMS_QUARANTINE_SQL = f"""
    SELECT * EXCLUDE (is_unreadable, broken), if(broken = '', 'silver', 'quarantine') AS destination,
           nullif(broken, '') AS reasons
    FROM (SELECT *, concat_ws(',',
              CASE WHEN order_id IS NULL OR order_item_id IS NULL THEN 'null_key'
                   WHEN count(*) OVER (PARTITION BY order_id, order_item_id) > 1 THEN 'duplicate_key' END,
              if(is_unreadable, 'unreadable', NULL),
              if(price < 0 OR freight_value < 0, 'negative_amount', NULL),
              if(order_id IN (SELECT order_id FROM raw_orders), NULL, 'unknown_order'),
              if(product_id IN (SELECT product_id FROM raw_products), NULL, 'unknown_product'),
              if(seller_id IN (SELECT seller_id FROM raw_sellers), NULL, 'unknown_seller')) AS broken
          FROM (SELECT {typed_columns(ORDER_ITEMS)}, {unreadable(ORDER_ITEMS)} AS is_unreadable
                FROM raw_order_items))
"""


def referential_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the order tables without orphans and return counts of rows kept, removed directly and removed by cascade."""
    lake = inputs.new_lakehouse(spark)
    tables = inputs.extract(spark, data_dir)
    return quarantine.cleanup_frame(
        spark, quarantine.remove_orphans(lake, tables, REQUIRED_RELATIONS)
    )


REFERENTIAL_CLEANUP_SQL = """
    WITH headers AS (
        SELECT order_id, order_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM raw_customers) AS kept
        FROM raw_orders
    ), children(table_name, order_id, has_other_parents) AS (
        SELECT 'order_items', order_id, product_id IN (SELECT product_id FROM raw_products)
                                        AND seller_id IN (SELECT seller_id FROM raw_sellers)
        FROM raw_order_items
        UNION ALL SELECT 'order_payments', order_id, true FROM raw_order_payments
        UNION ALL SELECT 'order_reviews', order_id, true FROM raw_order_reviews
    ), judged(table_name, had_parents, kept, n) AS (
        SELECT 'orders', kept, kept, 1 FROM headers
        UNION ALL SELECT table_name, has_other_parents AND order_id IN (SELECT order_id FROM headers),
                         has_other_parents AND order_id IN (SELECT order_id FROM headers WHERE kept), 1
                  FROM children
        UNION ALL SELECT unnest(['orders', 'order_items', 'order_payments', 'order_reviews']), NULL, NULL, NULL
    )
    SELECT table_name, count(n) AS n_rows, count(n) FILTER (kept) AS n_kept,
           count(n) FILTER (had_parents IS NOT TRUE) AS n_direct, n_rows - n_kept - n_direct AS n_cascaded
    FROM judged GROUP BY table_name
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item prices above four times or below a quarter of the product median, e.g. from missing decimal points."""
    items_df = (
        inputs.extract(spark, data_dir)
        .typed(ORDER_ITEMS.name)
        .select(*ORDER_ITEMS.key, "product_id", "price")
    )
    outliers_df = ratio_outliers(materialize(items_df), "product_id", "price")
    renamed_df = outliers_df.withColumnsRenamed(
        {"median": "median_price", "n_values": "n_prices"}
    )
    return renamed_df.select(*items_df.columns, "median_price", "n_prices", "side")


PRICE_OUTLIERS_SQL = with_views("""
    SELECT order_id, order_item_id, product_id, price, median_price, n_prices,
           if(price > median_price, 'high', 'low') AS side
    FROM typed_order_items JOIN (
        SELECT product_id, median(price) AS median_price, count(price) AS n_prices FROM typed_order_items GROUP BY 1
    ) USING (product_id)
    WHERE n_prices >= 5 AND median_price > 0 AND price NOT BETWEEN median_price / 4 AND median_price * 4
""")


def geolocation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coordinates that are out of range or over 50 km from their zip code's median and would skew its mean."""
    return geo_outliers(
        materialize(places.points(inputs.extract(spark, data_dir))), "zip"
    )


GEOLOCATION_OUTLIERS_SQL = with_views(f"""
    SELECT zip, p.lat, p.lng, 'far' AS reason, {distance_km("p", "c")} AS distance_km
    FROM possible_points p
    JOIN (SELECT zip, median(lat) AS lat, median(lng) AS lng FROM possible_points GROUP BY zip) c USING (zip)
    WHERE distance_km > 50
    UNION ALL
    SELECT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng, 'out_of_range', NULL
    FROM typed_geolocation WHERE zip + lat + lng IS NOT NULL AND (abs(lat) > 90 OR abs(lng) > 180)
""")


def address_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare customer and seller addresses with the most frequent city and state for their zip code."""
    return places.address_agreement(inputs.extract(spark, data_dir))


_TIDY_ADDRESSES = union(
    f"""SELECT '{name}' AS table_name, {zip_code} AS zip, lower(trim({city}, ' ')) AS city,
               lower(trim({state}, ' ')) AS state FROM typed_{name}"""
    for name, (zip_code, city, state) in ADDRESS_COLUMNS.items()
)

ADDRESS_CONSISTENCY_SQL = with_views(f"""
    WITH addresses AS ({_TIDY_ADDRESSES}), usual AS (
        SELECT zip, city, state FROM addresses WHERE table_name = 'geolocation' AND city || state IS NOT NULL
        GROUP BY zip, city, state QUALIFY row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, city, state) = 1
    )
    SELECT table_name,
           CASE WHEN a.zip IS NULL THEN 'no_zip' WHEN u.zip IS NULL THEN 'unknown_zip'
                WHEN a.city || a.state IS NULL THEN 'incomplete' WHEN a.state <> u.state THEN 'other_state'
                WHEN a.city <> u.city THEN 'other_city' ELSE 'agrees' END AS outcome,
           count(*) AS n_rows, count(DISTINCT a.zip) AS n_zips
    FROM addresses a LEFT JOIN usual u ON a.zip = u.zip WHERE table_name <> 'geolocation' GROUP BY 1, 2
""")


def row_anomaly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank orders by a combined anomaly score over amounts, counts and timings, with the top contributing feature."""
    return order_checks.unusual_orders(inputs.extract(spark, data_dir))
