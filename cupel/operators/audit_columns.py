"""Audit columns that record each row's lineage and processing time. Their names start with ``_``."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.sql import identifier

AUDIT_PREFIX = "_"

# Bronze audit columns, plus the processing timestamp added in Silver.
SOURCE_FILE = "_source_file"
SOURCE_FORMAT = "_source_format"
INGESTED_AT = "_ingestion_timestamp"
PROCESSED_AT = "_silver_processed_timestamp"
LINEAGE = (SOURCE_FILE, SOURCE_FORMAT, INGESTED_AT)
LINEAGE_SCHEMA = (
    f"{SOURCE_FILE} string, {SOURCE_FORMAT} string, {INGESTED_AT} timestamp"
)


def as_utc(ts: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return ts.astimezone(UTC) if ts.tzinfo else ts.replace(tzinfo=UTC)


def _to_timestamp_column(ts: datetime | Column) -> Column:
    return F.lit(as_utc(ts)) if isinstance(ts, datetime) else ts


def add_lineage_columns(
    df: DataFrame, file: str | Column, fmt: str, run_ts: datetime | Column
) -> DataFrame:
    """Add the source file, source format and ingestion timestamp columns."""
    return df.withColumns(
        {
            SOURCE_FILE: F.lit(file),
            SOURCE_FORMAT: F.lit(fmt),
            INGESTED_AT: _to_timestamp_column(run_ts),
        }
    )


def add_processed_timestamp(df: DataFrame, run_ts: datetime | Column) -> DataFrame:
    """Add the Silver processing timestamp column."""
    return df.withColumn(PROCESSED_AT, _to_timestamp_column(run_ts))


def business_columns(df: DataFrame, prefix: str = AUDIT_PREFIX) -> list[str]:
    return [name for name in df.columns if not name.startswith(prefix)]


def drop_metadata(df: DataFrame, prefix: str = AUDIT_PREFIX) -> DataFrame:
    """Keep only the business columns."""
    return df.select(*map(identifier, business_columns(df, prefix)))
