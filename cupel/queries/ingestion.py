"""Bronze ingestion queries: read, convert and load CSV and NDJSON files while preserving source values."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cupel.functions.json_lines import CORRUPT_RECORD
from cupel.marketplace import (
    CATEGORY_TRANSLATION,
    GEOLOCATION,
    MARKETPLACE,
    ORDER_ITEMS,
    ORDER_REVIEWS,
    PRODUCTS,
)
from cupel.operators.audit_columns import SOURCE_FILE
from cupel.operators.conversion import infer_schema
from cupel.operators.profiling import json_fields
from cupel.plans import bronze
from cupel.plans.landing import export_csv
from cupel.queries import inputs
from cupel.queries.duckdb_views import typed, with_views
from cupel.runtime import create_literal_df, run_concurrently, scratch_path
from cupel.sources import files
from cupel.sources.text_tables import TextTables
from cupel.specs import TableSpec

log = logging.getLogger(__name__)


def _csv_folder(spark: SparkSession, data_dir: str, *specs: TableSpec) -> str:
    raw_dir = scratch_path(spark, "raw")
    export_csv(inputs.extract(spark, data_dir), raw_dir, specs)
    return raw_dir


def _convert_to_ndjson(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> DataFrame:
    """Convert tables from CSV to NDJSON and read the first one back."""
    raw_dir = _csv_folder(spark, data_dir, *specs)
    landing_dir = scratch_path(spark, "landing")

    def convert_table(spec: TableSpec) -> int:
        return files.csv_to_ndjson(
            spark, f"{raw_dir}/{spec.raw_file}", f"{landing_dir}/{spec.name}.json"
        )

    run_concurrently(spark, convert_table, specs)
    return files.scan_ndjson_raw(
        spark, f"{landing_dir}/{specs[0].name}.json", list(specs[0].columns)
    )


def _empty_as_null(spec: TableSpec) -> str:
    columns = ", ".join(f"nullif({name}, '') AS {name}" for name in spec.columns)
    return f"SELECT {columns} FROM raw_{spec.name}"


def landing_csv_to_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the review and category CSV files to splittable NDJSON and read the reviews back."""
    return _convert_to_ndjson(spark, data_dir, ORDER_REVIEWS, CATEGORY_TRANSLATION)


LANDING_CSV_TO_NDJSON_SQL = _empty_as_null(ORDER_REVIEWS)


def products_converted_to_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products converted from CSV to NDJSON, preserving malformed and padded numbers verbatim."""
    return _convert_to_ndjson(spark, data_dir, PRODUCTS)


PRODUCTS_CONVERTED_TO_NDJSON_SQL = _empty_as_null(PRODUCTS)


def locations_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the geolocation rows through CSV as strings; the only change is that empty strings become null."""
    return files.scan_csv_raw(
        spark, f"{_csv_folder(spark, data_dir, GEOLOCATION)}/{GEOLOCATION.raw_file}"
    )


LOCATIONS_THROUGH_CSV_SQL = _empty_as_null(GEOLOCATION)


def reviews_ndjson_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the reviews through NDJSON as strings, preserving all values, including empty strings."""
    landing_dir = scratch_path(spark, "landing")
    files.write_ndjson(
        inputs.extract(spark, data_dir).text(ORDER_REVIEWS.name), landing_dir
    )
    return files.scan_ndjson_raw(spark, landing_dir, list(ORDER_REVIEWS.columns))


REVIEWS_THROUGH_NDJSON_SQL = "SELECT * FROM raw_order_reviews"


def items_with_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order items from CSV, inferring the narrowest lossless type for each column."""
    return files.scan_csv_inferred(
        spark, f"{_csv_folder(spark, data_dir, ORDER_ITEMS)}/{ORDER_ITEMS.raw_file}"
    )


def csv_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the schema and row count of each raw CSV file, inferring types from all of its values."""
    return infer_schema(
        TextTables.from_csv(
            spark, _csv_folder(spark, data_dir, *MARKETPLACE.tables)
        ).texts()
    )


CSV_INFERRED_SCHEMA_SQL = with_views(f"""
    SELECT table_name, column_name, position, coalesce(inferred, 'string') AS data_type, n_rows
    FROM all_columns LEFT JOIN (
        SELECT table_name, column_name, CASE
            WHEN bool_and({typed("value", "int")} IS NOT NULL) THEN 'int'
            WHEN bool_and({typed("value", "bigint")} IS NOT NULL) THEN 'bigint'
            WHEN bool_and({typed("value", "double")} IS NOT NULL) THEN 'double'
            WHEN bool_and({typed("value", "timestamp")} IS NOT NULL) THEN 'timestamp' END AS inferred
        FROM all_cells WHERE value <> '' GROUP BY 1, 2) USING (table_name, column_name)
""")


def csv_raw_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ragged, quoted, multiline monthly CSV files as strings, tagging each record with its source file."""
    csv_dir = inputs.unpack_records(
        inputs.archived_csv_records(spark, data_dir),
        header=",".join(ORDER_REVIEWS.columns),
    )
    return files.scan_csv_raw(
        spark, csv_dir, list(ORDER_REVIEWS.columns), file_column=SOURCE_FILE
    )


def ndjson_raw_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the monthly NDJSON files as strings, keeping corrupt records and tagging each row with its source file."""
    fields = [*ORDER_REVIEWS.columns, "verified", "helpful_votes", CORRUPT_RECORD]
    ndjson_dir = inputs.unpack_records(inputs.archived_json_lines(spark, data_dir))
    return files.scan_ndjson_raw(
        spark, ndjson_dir, fields, file_column=SOURCE_FILE
    ).select(*fields, SOURCE_FILE)


def ndjson_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: each field and JSON type, with the first and last monthly file it appears in."""
    return json_fields(inputs.archived_json_lines(spark, data_dir), "text", "file_name")


def bronze_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all nine landed sources into Bronze and report the rows written for each."""
    lake = inputs.new_lakehouse(spark)
    landing_dir = inputs.landed(spark, data_dir)
    rows_written = bronze.ingest_sources(
        lake, MARKETPLACE.tables, landing_dir, inputs.INGESTION_TIME
    )
    return create_literal_df(
        spark, rows_written.items(), "table_name string, rows_written bigint"
    )


BRONZE_LOAD_REPORT_SQL = with_views(
    "SELECT DISTINCT table_name, n_rows AS rows_written FROM all_columns"
)


def bronze_ingest_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all nine landed sources into Bronze and return lineage and control totals per column."""
    lake = inputs.new_lakehouse(spark)
    landing_dir = inputs.landed(spark, data_dir)
    bronze.ingest_sources(lake, MARKETPLACE.tables, landing_dir, inputs.INGESTION_TIME)
    return bronze.control_totals(lake, MARKETPLACE.tables, inputs.INGESTION_TIME)


BRONZE_INGEST_ALL_SQL = with_views("""
    SELECT table_name, column_name, table_name || '.' || format AS _source_file, format AS _source_format,
           TIMESTAMP '2025-03-15 00:00:00' AS _ingestion_timestamp, n_rows,
           n_rows - count(value) FILTER (format = 'json' OR value <> '') AS n_null,
           CAST(coalesce(sum(length(value)), 0) AS bigint) AS n_chars
    FROM (SELECT *, if(table_name IN ('order_reviews', 'category_translation'), 'json', 'csv') AS format
          FROM all_columns)
    LEFT JOIN all_cells USING (table_name, column_name)
    GROUP BY table_name, column_name, format, n_rows
""")


def bronze_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all nine landed sources and verify by checksum that the Bronze rows match the source exactly."""
    lake = inputs.new_lakehouse(spark)
    landing_dir = inputs.landed(spark, data_dir)
    bronze.ingest_sources(lake, MARKETPLACE.tables, landing_dir, inputs.INGESTION_TIME)
    return bronze.compare_with_source(lake, inputs.extract(spark, data_dir))


def bronze_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every Bronze column with its data type, audit column flag and table row count."""
    lake = inputs.bronze_lakehouse(spark, data_dir, *MARKETPLACE.tables)
    log.info(
        "lineage of two reviews: %s",
        bronze.lineage_preview(lake, ORDER_REVIEWS.name).collect(),
    )
    return bronze.inventory(lake, MARKETPLACE.names)


BRONZE_INVENTORY_SQL = with_views("""
    SELECT table_name, column_name, position, 'string' AS data_type, false AS is_audit, n_rows FROM all_columns
    UNION ALL
    SELECT table_name, unnest(['_source_file', '_source_format', '_ingestion_timestamp']),
           width + unnest([1, 2, 3]), unnest(['string', 'string', 'timestamp']), true, n_rows
    FROM (SELECT table_name, n_rows, max(position) AS width FROM all_columns GROUP BY ALL)
""")
