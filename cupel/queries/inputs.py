"""Shared query inputs: extract readers, scratch lakehouse setup and run timestamps."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cupel.marketplace import UPDATE_SCHEMA
from cupel.plans.bronze import ingest_tables
from cupel.plans.landing import land_tables
from cupel.runtime import scratch_path
from cupel.sources.files import unpack_files
from cupel.sources.storage import StoragePath
from cupel.sources.tables import BRONZE, Lakehouse
from cupel.sources.text_tables import TextTables
from cupel.specs import TableSpec

# Fixed timestamps keep query results deterministic across runs.
INGESTION_TIME = datetime(2025, 3, 15, 0, tzinfo=UTC)
PROCESSING_TIME = datetime(2025, 3, 15, 1, tzinfo=UTC)


def extract(spark: SparkSession, data_dir: str) -> TextTables:
    """Return the source tables of an extract, or the Bronze tables if ``data_dir`` is a lakehouse root."""
    if StoragePath(spark, f"{data_dir}/{BRONZE}").exists():
        return TextTables.from_bronze(Lakehouse(spark, data_dir))
    return TextTables.from_extract(spark, data_dir)


def order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(UPDATE_SCHEMA).parquet(
        f"{data_dir}/raw_order_updates.parquet"
    )


def archived_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``position, file_name, text`` for each line of the monthly NDJSON review files."""
    reader = spark.read.schema("line_id bigint, file_name string, line_text string")
    return reader.parquet(f"{data_dir}/landing_json_lines.parquet").toDF(
        "position", "file_name", "text"
    )


def archived_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``position, file_name, text`` for each record of the monthly CSV review files."""
    reader = spark.read.schema("record_id bigint, file_name string, record_text string")
    return reader.parquet(f"{data_dir}/landing_csv_records.parquet").toDF(
        "position", "file_name", "text"
    )


def unpack_records(records_df: DataFrame, header: str | None = None) -> str:
    """Restore archived records as files in a new landing directory and return its path."""
    landing_dir = scratch_path(records_df.sparkSession, "landing")
    unpack_files(records_df, landing_dir, header)
    return landing_dir


def landed(spark: SparkSession, data_dir: str) -> str:
    """Write all nine tables as CSV or NDJSON to a new landing directory and return its path."""
    landing_dir = scratch_path(spark, "landing")
    land_tables(extract(spark, data_dir), landing_dir)
    return landing_dir


def new_lakehouse(spark: SparkSession) -> Lakehouse:
    return Lakehouse(spark, scratch_path(spark, "lakehouse"))


def bronze_lakehouse(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> Lakehouse:
    """Create a lakehouse and ingest the given extract tables into its Bronze layer."""
    lake = new_lakehouse(spark)
    ingest_tables(lake, specs, extract(spark, data_dir), INGESTION_TIME)
    return lake
