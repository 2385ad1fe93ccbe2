"""Bronze-to-Silver queries: audited casts, enrichment, aggregation by key, quality gates and the full refresh."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.marketplace import (
    ADDRESS_COLUMNS,
    CATEGORY_TRANSLATION,
    CUSTOMERS,
    GEOLOCATION,
    MARKETPLACE,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
    SELLERS,
)
from cupel.operators.audit_columns import drop_metadata
from cupel.operators.conversion import cast_columns
from cupel.operators.gates import (
    GateError,
    KeyCountError,
    DuplicateKeyError,
    CastFailureError,
    require_castable,
)
from cupel.operators.profiling import row_counts
from cupel.plans import silver
from cupel.plans.bronze import add_json_lines
from cupel.plans.places import store_zip_labels
from cupel.plans.refresh import reconcile_layers, refresh
from cupel.queries import inputs
from cupel.queries.duckdb_views import union, unreadable, with_views
from cupel.queries.inputs import INGESTION_TIME, PROCESSING_TIME
from cupel.runtime import create_literal_df, run_concurrently
from cupel.sources.tables import BRONZE, SILVER, Lakehouse
from cupel.specs import TableSpec

log = logging.getLogger(__name__)

GatedJob = Callable[[Lakehouse, TableSpec, datetime], silver.RefineReport]


def _try_run_job(
    job: GatedJob, lake: Lakehouse, spec: TableSpec
) -> silver.RefineReport | None:
    """Run a job and return its report, or log the error and return None if a quality gate fails."""
    try:
        return job(lake, spec, PROCESSING_TIME)
    except GateError as exc:
        log.error("silver_%s was refused: %s", spec.name, exc)
        return None


def _run_job_or_empty(job: GatedJob, lake: Lakehouse, spec: TableSpec) -> DataFrame:
    if _try_run_job(job, lake, spec):
        return drop_metadata(lake.read(SILVER, spec.name))
    return cast_columns(drop_metadata(lake.read(BRONZE, spec.name)), spec.types).filter(
        F.lit(False)
    )


def silver_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five tables that only need casting into Silver and report the nulls each cast introduced."""
    specs = [ORDERS, ORDER_ITEMS, ORDER_PAYMENTS, CUSTOMERS, SELLERS]
    reports = silver.refine_typed(
        inputs.bronze_lakehouse(spark, data_dir, *specs), specs, PROCESSING_TIME
    )
    return silver.audit_frame(spark, reports)


SILVER_TYPED_TABLES_SQL = with_views("""
    SELECT table_name, column_name, data_type, n_rows, n_rows - count(value) AS nulls_before,
           n_rows - count(*) FILTER (is_readable) AS nulls_after, nulls_after - nulls_before AS new_nulls
    FROM all_columns LEFT JOIN all_cells USING (table_name, column_name, data_type)
    WHERE data_type <> 'string' AND table_name IN ('orders', 'order_items', 'order_payments', 'customers', 'sellers')
    GROUP BY table_name, column_name, data_type, n_rows
""")


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all order items into Silver and return the typed rows with lineage and the processing timestamp."""
    lake = inputs.bronze_lakehouse(spark, data_dir, ORDER_ITEMS)
    silver.refine_typed(lake, [ORDER_ITEMS], PROCESSING_TIME)
    return lake.read(SILVER, ORDER_ITEMS.name)


_STAMPS = """TIMESTAMP '2025-03-15 00:00:00' AS _ingestion_timestamp,
             TIMESTAMP '2025-03-15 01:00:00' AS _silver_processed_timestamp"""

SILVER_ORDER_ITEMS_SQL = with_views(f"""
    SELECT *, 'order_items.csv' AS _source_file, 'csv' AS _source_format, {_STAMPS} FROM typed_order_items
""")


def _promote_to_silver(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    lake = inputs.bronze_lakehouse(spark, data_dir, spec)
    silver.refine_passthrough(lake, spec.name, PROCESSING_TIME)
    return lake.read(SILVER, spec.name)


def silver_category_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the category lookup to Silver, adding only the processing timestamp."""
    return _promote_to_silver(spark, data_dir, CATEGORY_TRANSLATION)


SILVER_CATEGORY_TRANSLATION_SQL = f"""
    SELECT *, 'category_translation.json' AS _source_file, 'json' AS _source_format, {_STAMPS}
    FROM raw_category_translation
"""


def silver_customers_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote customers to Silver without casting, for consumers that need leading zeros in zip codes."""
    return _promote_to_silver(spark, data_dir, CUSTOMERS)


SILVER_CUSTOMERS_AS_TEXT_SQL = f"""
    SELECT *, 'customers.csv' AS _source_file, 'csv' AS _source_format, {_STAMPS} FROM raw_customers
"""


def _refine_products(
    spark: SparkSession, data_dir: str
) -> tuple[Lakehouse, silver.RefineReport]:
    lake = inputs.bronze_lakehouse(spark, data_dir, PRODUCTS, CATEGORY_TRANSLATION)
    silver.refine_passthrough(lake, CATEGORY_TRANSLATION.name, PROCESSING_TIME)
    return lake, silver.refine_enriched(lake, PRODUCTS, PROCESSING_TIME)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed products into Silver with English category names, defaulting missing categories to ``unknown``."""
    lake, _ = _refine_products(spark, data_dir)
    return drop_metadata(lake.read(SILVER, PRODUCTS.name))


SILVER_PRODUCTS_SQL = with_views("""
    SELECT coalesce(product_category_name, 'unknown') AS product_category_name,
           * EXCLUDE (product_category_name, product_category_name_english),
           coalesce(product_category_name_english, 'unknown') AS product_category_name_english
    FROM translated_products
""")


def product_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows written, cast failures and rows with the fallback category for the Silver products load."""
    _, report = _refine_products(spark, data_dir)
    row = (report.rows_written, report.new_nulls, report.fallback_rows)
    return create_literal_df(
        spark, [row], "rows_written bigint, new_nulls bigint, fallback_rows bigint"
    )


_NEW_NULLS = "(SELECT count(value) FROM all_cells WHERE table_name = '{}' AND NOT is_readable) AS new_nulls"

PRODUCT_LOAD_REPORT_SQL = with_views(f"""
    SELECT count(*) AS rows_written, {_NEW_NULLS.format("products")},
           count(*) FILTER (coalesce(product_category_name_english, 'unknown') = 'unknown') AS fallback_rows
    FROM translated_products
""")


def silver_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the Silver reviews, or no rows if a duplicate (review_id, order_id) fails the load."""
    lake = inputs.bronze_lakehouse(spark, data_dir, ORDER_REVIEWS)
    return _run_job_or_empty(silver.refine_gated, lake, ORDER_REVIEWS)


SILVER_ORDER_REVIEWS_SQL = with_views("""
    SELECT * FROM typed_order_reviews
    WHERE NOT EXISTS (SELECT 1 FROM raw_order_reviews r GROUP BY r.review_id, r.order_id HAVING count(*) > 1)
""")


def review_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows written and cast failures for the Silver reviews load; empty if the load is rejected."""
    report = _try_run_job(
        silver.refine_gated,
        inputs.bronze_lakehouse(spark, data_dir, ORDER_REVIEWS),
        ORDER_REVIEWS,
    )
    rows = [(report.rows_written, report.new_nulls)] if report else []
    return create_literal_df(spark, rows, "rows_written bigint, new_nulls bigint")


REVIEW_LOAD_REPORT_SQL = with_views(f"""
    SELECT silver_rows AS rows_written, {_NEW_NULLS.format("order_reviews")}
    FROM silver_sizes WHERE table_name = 'order_reviews' AND silver_rows IS NOT NULL
""")


def _prepare_geolocation_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = inputs.bronze_lakehouse(spark, data_dir, GEOLOCATION, CUSTOMERS, SELLERS)
    silver.refine_typed(lake, [CUSTOMERS, SELLERS], PROCESSING_TIME)
    return lake


def silver_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one Silver row per zip with mean coordinates and the most frequent city; empty if a zip would be lost."""
    return _run_job_or_empty(
        silver.refine_collapsed,
        _prepare_geolocation_lakehouse(spark, data_dir),
        GEOLOCATION,
    )


SILVER_GEOLOCATION_SQL = with_views("""
    SELECT * EXCLUDE (n_points) FROM collapsed_zips
    WHERE NOT EXISTS (SELECT 1 FROM collapsed_zips z WHERE z.geolocation_zip_code_prefix IS NULL)
""")


def location_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Silver geolocation load metrics and unmatched customer and seller zip counts; empty if rejected."""
    report = _try_run_job(
        silver.refine_collapsed,
        _prepare_geolocation_lakehouse(spark, data_dir),
        GEOLOCATION,
    )
    schema = "rows_written bigint, new_nulls bigint, missing_customer_zips bigint, missing_seller_zips bigint"
    if report is None:
        return create_literal_df(spark, [], schema)
    missing_zip_counts = [
        report.uncovered_keys[name] for name in ("customers", "sellers")
    ]
    return create_literal_df(
        spark, [(report.rows_written, report.new_nulls, *missing_zip_counts)], schema
    )


LOCATION_LOAD_REPORT_SQL = with_views(f"""
    SELECT silver_rows AS rows_written, {_NEW_NULLS.format("geolocation")},
           (SELECT count(DISTINCT row(customer_zip_code_prefix)) FROM typed_customers
            ANTI JOIN collapsed_zips ON customer_zip_code_prefix = geolocation_zip_code_prefix
           ) AS missing_customer_zips,
           (SELECT count(DISTINCT row(seller_zip_code_prefix)) FROM typed_sellers
            ANTI JOIN collapsed_zips ON seller_zip_code_prefix = geolocation_zip_code_prefix
           ) AS missing_seller_zips
    FROM silver_sizes WHERE table_name = 'geolocation' AND silver_rows IS NOT NULL
""")


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from landed files to Silver, then reconcile Bronze and Silver row counts."""
    lake = inputs.new_lakehouse(spark)
    return reconcile_layers(
        lake, refresh(lake, MARKETPLACE, inputs.landed(spark, data_dir), INGESTION_TIME)
    )


FULL_REFRESH_SQL = with_views("""
    SELECT table_name, bronze_rows,
           count(value) FILTER (NOT is_readable AND (value <> '' OR table_name = 'order_reviews')) AS new_nulls,
           if(silver_rows IS NULL, 'refused', 'written') AS status, silver_rows
    FROM silver_sizes LEFT JOIN all_cells USING (table_name) GROUP BY table_name, bronze_rows, silver_rows
""")


def silver_reviews_rejected_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reviews, then reload with the monthly NDJSON files added; a load with duplicate keys is rejected."""
    spec = ORDER_REVIEWS
    lake = inputs.bronze_lakehouse(spark, data_dir, spec)

    def load_reviews(load_no: int) -> tuple[int, int, int, bool, int]:
        try:
            n_rows = n_keys = silver.refine_gated(
                lake, spec, PROCESSING_TIME
            ).rows_written
        except DuplicateKeyError as exc:
            log.error("load %d of silver_%s was refused: %s", load_no, spec.name, exc)
            n_rows, n_keys = exc.n_rows, exc.n_keys
        rows_stored = (
            lake.read(SILVER, spec.name).count() if lake.has(SILVER, spec.name) else 0
        )
        return load_no, n_rows, n_keys, n_rows == n_keys, rows_stored

    initial_result = load_reviews(1)
    add_json_lines(
        lake,
        spec,
        inputs.unpack_records(inputs.archived_json_lines(spark, data_dir)),
        INGESTION_TIME,
    )
    schema = "load_no int, n_rows bigint, n_keys bigint, accepted boolean, rows_stored bigint"
    return create_literal_df(spark, [initial_result, load_reviews(2)], schema)


def collapse_gate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each table with address columns can be aggregated to one row per zip without losing a zip."""
    lake = inputs.new_lakehouse(spark)
    tables = inputs.extract(spark, data_dir)

    def check_zip_aggregation(table_name: str) -> tuple[str, int, int, bool]:
        try:
            n_rows = store_zip_labels(lake, tables, table_name)
        except KeyCountError as exc:
            log.error("the collapse of %s was refused: %s", table_name, exc)
            return table_name, exc.expected_keys, exc.result_rows, False
        return table_name, n_rows, n_rows, True

    schema = (
        "table_name string, expected_keys bigint, result_rows bigint, passed boolean"
    )
    results_df = create_literal_df(
        spark, run_concurrently(spark, check_zip_aggregation, ADDRESS_COLUMNS), schema
    )
    return (
        row_counts(tables.texts(*ADDRESS_COLUMNS))
        .toDF("table_name", "source_rows")
        .join(results_df, "table_name")
    )


COLLAPSE_GATE_CHECK_SQL = with_views(
    union(
        f"""SELECT '{name}' AS table_name, count(*) AS source_rows, count(DISTINCT row({zip_code})) AS expected_keys,
                   count(DISTINCT {zip_code}) AS result_rows, expected_keys = result_rows AS passed
            FROM typed_{name}"""
        for name, (zip_code, _, _) in ADDRESS_COLUMNS.items()
    )
)


def strict_typing_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and write each table only if all casts succeed, and report the columns with cast failures."""
    lake = inputs.new_lakehouse(spark)
    tables = inputs.extract(spark, data_dir)

    def cast_and_write(spec: TableSpec) -> tuple[str, int, int, str | None, bool]:
        try:
            raw_df = require_castable(tables.text(spec.name), spec.types)
        except CastFailureError as exc:
            log.error("silver_%s was refused: %s", spec.name, exc)
            return spec.name, exc.n_rows, exc.n_bad_rows, ",".join(exc.columns), False
        return (
            spec.name,
            silver.convert_and_store(lake, spec, raw_df, PROCESSING_TIME).rows_written,
            0,
            None,
            True,
        )

    results = run_concurrently(
        spark, cast_and_write, [spec for spec in MARKETPLACE.tables if spec.types]
    )
    schema = "table_name string, n_rows bigint, n_bad_rows bigint, bad_columns string, written boolean"
    return create_literal_df(spark, results, schema)


STRICT_TYPING_GATE_SQL = with_views(
    union(
        f"""SELECT '{spec.name}' AS table_name, count(*) AS n_rows, count(*) FILTER ({unreadable(spec)}) AS n_bad_rows,
                   (SELECT string_agg(DISTINCT column_name, ',' ORDER BY column_name) FROM all_cells c
                    WHERE c.table_name = '{spec.name}' AND value IS NOT NULL AND NOT is_readable) AS bad_columns,
                   n_bad_rows = 0 AS written
            FROM raw_{spec.name}"""
        for spec in MARKETPLACE.tables
        if spec.types
    )
)
