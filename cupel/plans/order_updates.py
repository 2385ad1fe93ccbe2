"""Incremental order updates: preview changes, upsert them into Silver and build status history."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.marketplace import ORDERS, UPDATE_VERSION
from cupel.operators.audit_columns import add_lineage_columns, add_processed_timestamp
from cupel.operators.collapse import merge_duplicates, get_latest_per_key
from cupel.operators.conversion import cast_columns
from cupel.operators.joins import salted_join
from cupel.operators.sequences import value_periods
from cupel.operators.upsert import effective_changes, value_changes
from cupel.runtime import materialize_with_metrics
from cupel.sources.tables import QUARANTINE, SILVER, Lakehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeReport:
    """Merge counts. ``set_aside`` is the total number of updates with a null order ID in quarantine after the merge."""

    inserted: int
    replaced: int
    set_aside: int


def merge_updates(
    lake: Lakehouse,
    updates: DataFrame,
    run_ts: datetime,
    source_file: str = "order_updates.parquet",
) -> MergeReport:
    """Upsert updates into Silver orders, recording the ``update_id`` and ``extracted_at`` of each applied update.

    An order's latest update replaces all its existing rows. Only the keys and versions of existing orders are read,
    and only changed orders are written. Merges are idempotent and order-independent, and a no-op merge does not
    write a new table version.
    """
    existing_df = lake.read(SILVER, ORDERS.name)
    missing_fields = [
        field
        for field in updates.select(*UPDATE_VERSION).schema
        if field.name not in existing_df.columns
    ]
    existing_df = existing_df.select(
        "*",
        *(
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in missing_fields
        ),
    )
    incoming_df = cast_columns(
        updates.select(*ORDERS.columns, *UPDATE_VERSION), ORDERS.types
    )
    changes, counts = materialize_with_metrics(
        effective_changes(existing_df, incoming_df, ORDERS.key, UPDATE_VERSION),
        F.count_if("_is_insert").alias("inserted"),
        F.count_if(~F.col("_is_insert")).alias("replaced"),
    )
    report = MergeReport(
        **counts,
        set_aside=_quarantine_updates(lake, updates.filter(F.col("order_id").isNull())),
    )
    if missing_fields or report.inserted or report.replaced:
        upsert_df = add_lineage_columns(
            changes.drop("_is_insert"), source_file, "parquet", run_ts
        )
        lake.amend(
            SILVER, ORDERS.name, add_processed_timestamp(upsert_df, run_ts), ORDERS.key
        )
    log.info("orders: %s", report)
    return report


def _quarantine_updates(lake: Lakehouse, rejected_df: DataFrame) -> int:
    if not lake.has(QUARANTINE, "order_updates"):
        return lake.replace(QUARANTINE, "order_updates", rejected_df)
    quarantined_df = lake.read(QUARANTINE, "order_updates")
    new_df = rejected_df.join(quarantined_df, "update_id", "left_anti")
    if n_new := new_df.count():
        lake.amend(QUARANTINE, "order_updates", new_df, ["update_id"])
    return quarantined_df.count() + n_new


def preview_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each raw string value that an order's latest update would change, with a flag for new orders."""
    latest_updates = get_latest_per_key(
        updates.select(*ORDERS.columns, *UPDATE_VERSION), ORDERS.key, UPDATE_VERSION
    )
    affected_orders = salted_join(
        orders, updates.select(*ORDERS.key).distinct(), ORDERS.key, "left_semi"
    )
    value_cols = [name for name in ORDERS.columns if name not in ORDERS.key]
    changes = value_changes(
        merge_duplicates(affected_orders, ORDERS.key),
        latest_updates,
        ORDERS.key,
        value_cols,
    )
    return changes.withColumnRenamed("is_new", "is_new_order")


def status_history(updates: DataFrame) -> DataFrame:
    """Build each order's status periods by extraction time, breaking timestamp ties by the highest ``update_id``."""
    statuses = updates.select("order_id", "order_status", *UPDATE_VERSION)
    deduplicated_df = get_latest_per_key(
        statuses, ["order_id", "extracted_at"], ["update_id"]
    )
    return value_periods(deduplicated_df, ["order_id"], "extracted_at", "order_status")
