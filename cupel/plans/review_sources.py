"""Consolidate reviews from the extract and the late-arriving CSV and NDJSON files into one Silver table.

A review may arrive more than once, from different sources and with a revised score. The standard Silver job
fails on duplicate grain keys; this job deduplicates them, keeping the latest revision.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.json_lines import CORRUPT_RECORD
from cupel.functions.ordering import highest, latest, smallest
from cupel.marketplace import ORDER_REVIEWS
from cupel.operators.audit_columns import (
    LINEAGE,
    SOURCE_FILE,
    add_lineage_columns,
    add_processed_timestamp,
)
from cupel.operators.collapse import min_by_columns
from cupel.operators.conversion import AuditedConversion
from cupel.operators.gates import require_unique
from cupel.plans.silver import warn_about_new_nulls
from cupel.runtime import Workspace, run_concurrently, union_all
from cupel.sources.files import scan_csv_raw, scan_ndjson_raw
from cupel.sources.tables import BRONZE, QUARANTINE, SILVER, Lakehouse

log = logging.getLogger(__name__)

# Maps each source to its Bronze table.
SOURCES = {
    "extract": ORDER_REVIEWS.name,
    "csv": f"{ORDER_REVIEWS.name}_csv",
    "json": f"{ORDER_REVIEWS.name}_json",
}
_TIE_BREAKS = (
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
    "source",
)


@dataclass(frozen=True)
class SourceReport:
    """Counts of the rows read from one source, and how many were kept, superseded or quarantined."""

    source: str
    read: int
    kept: int
    superseded: int
    quarantined: int


def ingest_review_files(
    lake: Lakehouse, csv_dir: str, json_dir: str, run_ts: datetime
) -> None:
    """Overwrite the CSV and NDJSON Bronze tables, preserving all fields, corrupt records and source file names."""
    columns = list(ORDER_REVIEWS.columns)
    readers = {
        "csv": lambda: scan_csv_raw(lake.spark, csv_dir, columns, SOURCE_FILE),
        "json": lambda: scan_ndjson_raw(lake.spark, json_dir, columns, SOURCE_FILE),
    }

    def ingest(fmt: str) -> int:
        return lake.replace(
            BRONZE,
            SOURCES[fmt],
            add_lineage_columns(readers[fmt](), F.col(SOURCE_FILE), fmt, run_ts),
        )

    run_concurrently(lake.spark, ingest, readers)


def consolidate_reviews(lake: Lakehouse, run_ts: datetime) -> list[SourceReport]:
    """Deduplicate reviews to one row per review and order, and overwrite the Silver table.

    Each row records its ``source`` and ``n_rows``, the number of input rows for its key. Revisions are ranked by
    latest answer timestamp, then highest score, then smallest title, message, creation date and source, with
    nulls last at each step. Corrupt records and rows missing either id are quarantined with a ``reason``.
    """
    bronze_df = _union_sources(lake)
    conversion = AuditedConversion(ORDER_REVIEWS.types)
    rejected_df = lake.publish(
        QUARANTINE, ORDER_REVIEWS.name, bronze_df.filter("reason IS NOT NULL")
    )
    rejected_counts = dict(rejected_df.groupBy("source").count().collect())

    value_columns = [
        name
        for name in (*ORDER_REVIEWS.columns, "source", *LINEAGE)
        if name not in ORDER_REVIEWS.grain
    ]
    sort_keys = [
        latest(F.col("review_answer_timestamp")),
        highest(F.col("review_score")),
    ]
    source_counts = [
        F.count_if(F.col("source") == source).alias(f"_from_{source}")
        for source in SOURCES
    ]
    revisions = conversion.apply(bronze_df.filter("reason IS NULL")).groupBy(
        *ORDER_REVIEWS.grain
    )
    with Workspace(lake.spark) as workspace:
        latest_values = min_by_columns(
            value_columns, *sort_keys, *(smallest(F.col(name)) for name in _TIE_BREAKS)
        )
        deduped_df, metrics = workspace.store_measured(
            revisions.agg(
                *latest_values,
                F.count("*").alias("n_rows"),
                *source_counts,
                *conversion.sums(),
            ),
            *conversion.sums(),
            *(
                F.expr(f"nvl(sum(_from_{source}), 0) AS offered_{source}")
                for source in SOURCES
            ),
            *(
                F.count_if(F.col("source") == source).alias(f"kept_{source}")
                for source in SOURCES
            ),
        )
        warn_about_new_nulls(ORDER_REVIEWS.name, conversion.report(metrics))
        reviews = require_unique(
            deduped_df.select(*ORDER_REVIEWS.grain, *value_columns, "n_rows"),
            ORDER_REVIEWS.grain,
        )
        lake.replace(
            SILVER, ORDER_REVIEWS.name, add_processed_timestamp(reviews, run_ts)
        )

    reports = []
    for source in SOURCES:
        n_valid = metrics[f"offered_{source}"]
        n_kept = metrics[f"kept_{source}"]
        n_rejected = rejected_counts.get(source, 0)
        reports.append(
            SourceReport(
                source, n_valid + n_rejected, n_kept, n_valid - n_kept, n_rejected
            )
        )
    log.info("%s: %s", ORDER_REVIEWS.name, reports)
    return reports


def _union_sources(lake: Lakehouse) -> DataFrame:
    """Union the Bronze review tables, adding each row's ``source`` and rejection ``reason`` (null if valid)."""

    def read_source(source: str) -> DataFrame:
        bronze_df = lake.read(BRONZE, SOURCES[source])
        corrupt_record = (
            F.col(CORRUPT_RECORD)
            if CORRUPT_RECORD in bronze_df.columns
            else F.lit(None).cast("string")
        )
        metadata_columns = corrupt_record.alias(CORRUPT_RECORD), F.lit(source).alias(
            "source"
        )
        return bronze_df.select(*ORDER_REVIEWS.columns, *LINEAGE, *metadata_columns)

    reason = (
        F.when(F.col(CORRUPT_RECORD).isNotNull(), "broken_line")
        .when(F.col("review_id").isNull(), "no_review_id")
        .when(F.col("order_id").isNull(), "no_order_id")
    )
    return union_all(map(read_source, SOURCES)).withColumn("reason", reason)
