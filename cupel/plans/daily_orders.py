"""Incrementally maintained summary of orders by purchase date and status.

A companion table stores each order's current contribution to the summary. Each load subtracts the old contributions
of the changed orders and adds their new ones, so only those orders are aggregated and written.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import any_of, total
from cupel.functions.times import is_later_day
from cupel.marketplace import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY,
    ORDERS,
    PURCHASED_AT,
    UPDATE_VERSION,
)
from cupel.operators.conversion import cast_columns
from cupel.operators.gates import GateError
from cupel.operators.joins import skew_safe_join
from cupel.operators.upsert import effective_changes
from cupel.runtime import Workspace
from cupel.sources.tables import GOLD, Lakehouse
from cupel.sources.text_tables import TextTables

log = logging.getLogger(__name__)

SUMMARY = "daily_orders"
CONTRIBUTIONS = "daily_order_contributions"
_GROUP = ("purchase_date", "order_status")
_COUNTS = ("n_orders", "n_delivered", "n_late")


@dataclass(frozen=True)
class LoadReport:
    """Counts of summary rows added, changed and removed by a load."""

    load_no: int
    added: int = 0
    changed: int = 0
    removed: int = 0


def initialize_summary(lake: Lakehouse, tables: TextTables) -> LoadReport:
    """Write the summary of the full extract as load 0. Null dates and statuses are grouped like any other value."""
    null_version_cols = {
        "extracted_at": F.lit(None).cast("timestamp_ntz"),
        "update_id": F.lit(None).cast("long"),
    }
    orders = lake.publish(
        GOLD,
        CONTRIBUTIONS,
        _contributions(tables.merged(ORDERS.name).withColumns(null_version_cols), 0),
    )
    summary = orders.groupBy(*_GROUP).agg(
        *(F.sum(name).alias(name) for name in _COUNTS)
    )
    return _log_report(
        LoadReport(
            0,
            added=lake.replace(
                GOLD, SUMMARY, summary.withColumn("changed_in_load", F.lit(0))
            ),
        )
    )


def apply_load(lake: Lakehouse, updates: DataFrame, load_no: int) -> LoadReport:
    """Incrementally refresh the summary from the updates that are newer than the stored version of their order.

    Load numbers must increase, and rerunning a load is idempotent. The summary is written first and records the
    load number, so a load that fails between its two writes is safe to retry and must be retried before the next.
    """
    existing_df = lake.read(GOLD, CONTRIBUTIONS)
    summary = lake.read(GOLD, SUMMARY)
    incoming_df = _contributions(cast_columns(updates, ORDERS.types), load_no)
    with Workspace(lake.spark) as workspace:
        matched_df = workspace.store(
            skew_safe_join(
                existing_df,
                incoming_df.select("order_id").distinct(),
                ORDERS.key,
                "left_semi",
            )
        )
        new_df, metrics = workspace.store_measured(
            effective_changes(matched_df, incoming_df, ORDERS.key, UPDATE_VERSION).drop(
                "_is_insert"
            ),
            F.count("*").alias("n"),
        )
        report = LoadReport(load_no)
        if metrics["n"]:
            summary_load_no = summary.agg(F.max("changed_in_load")).first()[0] or 0
            committed_load_no = existing_df.agg(F.max("load_no")).first()[0] or 0
            if (
                load_no <= committed_load_no
                or committed_load_no < summary_load_no != load_no
            ):
                raise GateError(
                    f"load {load_no} is out of turn: the orders hold {committed_load_no}, the summary {summary_load_no}"
                )
            if summary_load_no < load_no:
                report = _apply_summary_delta(
                    lake,
                    summary,
                    matched_df.join(new_df, "order_id", "left_semi"),
                    new_df,
                    load_no,
                    workspace,
                )
            lake.amend(GOLD, CONTRIBUTIONS, new_df, ORDERS.key)
    return _log_report(report)


def _contributions(orders: DataFrame, load_no: int) -> DataFrame:
    flags = (
        F.lit(True),
        F.col(DELIVERED_AT).isNotNull(),
        is_later_day(F.col(DELIVERED_AT), F.col(ESTIMATED_DELIVERY)).eqNullSafe(True),
    )
    return orders.select(
        "order_id",
        *UPDATE_VERSION,
        F.lit(load_no).alias("load_no"),
        F.col(PURCHASED_AT).cast("date").alias("purchase_date"),
        "order_status",
        *(flag.cast("long").alias(name) for name, flag in zip(_COUNTS, flags)),
    )


def _apply_summary_delta(
    lake: Lakehouse,
    summary: DataFrame,
    old_df: DataFrame,
    new_df: DataFrame,
    load_no: int,
    workspace: Workspace,
) -> LoadReport:
    retractions = old_df.withColumns({name: -F.col(name) for name in _COUNTS})
    combined_df = summary.unionByName(
        new_df.unionByName(retractions).select(*_GROUP, *_COUNTS),
        allowMissingColumns=True,
    )
    is_delta_row = F.col("changed_in_load").isNull()
    groups = combined_df.groupBy(*_GROUP).agg(
        *(F.sum(name).alias(name) for name in _COUNTS),
        F.max("changed_in_load").alias("before"),
        any_of(total(F.when(is_delta_row, F.col(name))) != 0 for name in _COUNTS).alias(
            "differs"
        ),
    )
    groups, counts = workspace.store_measured(
        groups,
        F.expr("count_if(before IS NULL) AS added"),
        F.expr("count_if(before IS NOT NULL AND differs AND n_orders > 0) AS changed"),
        F.expr("count_if(n_orders = 0) AS removed"),
    )
    changed_in_load = (
        F.when(F.col("differs"), load_no)
        .otherwise(F.col("before"))
        .alias("changed_in_load")
    )
    lake.replace(
        GOLD,
        SUMMARY,
        groups.filter("n_orders > 0").select(*_GROUP, *_COUNTS, changed_in_load),
    )
    return LoadReport(load_no, **counts)


def _log_report(report: LoadReport) -> LoadReport:
    log.info("%s: %s", SUMMARY, report)
    return report
