"""Tests for the output tables, reports and validation of the star schema and daily summary jobs."""

from datetime import date, datetime

import pytest

from cupel.marketplace import MARKETPLACE, ORDERS, UPDATE_SCHEMA
from cupel.operators.gates import GateError
from cupel.plans.daily_orders import SUMMARY, LoadReport, apply_load, initialize_summary
from cupel.plans.star_schema import FACTS, StarReport, build_star_schema
from cupel.sources.tables import GOLD, Lakehouse
from cupel.sources.text_tables import TextTables
from tests.support import assert_same_rows, rows

DAY = date(2025, 1, 1)


def order(order_id, status, delivered_at=None, purchased_at="2025-01-01"):
    return order_id, "c", status, purchased_at, None, None, delivered_at, "2025-01-05"


def update(update_id, day, *fields):
    return update_id, datetime(2025, 2, 1), datetime(2025, 1, day), *order(*fields)


class FailingUpsertLakehouse(Lakehouse):
    def amend(self, *_):
        raise OSError("outage")


def test_star_schema_includes_members_without_sales_and_counts_unknown_references(
    spark, lake, extracts
):
    assert build_star_schema(
        lake, TextTables.from_extract(spark, extracts["worked"])
    ) == [
        StarReport("dim_date", 6, 2),
        StarReport("dim_customer", 6, 2),
        StarReport("dim_seller", 3, 1),
        StarReport("dim_product", 3, 0),
        StarReport(FACTS, 7, None),
    ]
    date_rows = rows(lake.read(GOLD, "dim_date").orderBy("date_key"))
    assert date_rows[:2] == [
        (-1, None, None, None, None),
        (20240101, date(2024, 1, 1), 2024, 1, 1),
    ]
    assert (-1, None, "unknown") in rows(lake.read(GOLD, "dim_product"))


def test_incremental_loads_update_summary_idempotently_and_recover_from_failure(
    spark, frame, lake
):
    extract = [
        order("a", "shipped"),
        order("b", "created"),
        order("c", None, None, "n/a"),
        order(None, "lost"),
    ]
    tables = TextTables(
        spark, MARKETPLACE, lambda _: frame(ORDERS.text_schema.toDDL(), extract)
    )
    load1_df = frame(
        UPDATE_SCHEMA,
        [update(1, 9, "a", "delivered", "2025-01-06"), update(2, 9, "b", "created")],
    )
    load2_df = frame(
        UPDATE_SCHEMA,
        [
            update(3, 2, "a", "stale"),
            update(4, 2, "d", None, "2025-01-05 23:00:00", None),
        ],
    )

    assert initialize_summary(lake, tables) == LoadReport(0, added=3)
    assert apply_load(lake, load1_df, 1) == LoadReport(1, added=1, changed=0, removed=1)
    with pytest.raises(OSError, match="outage"):
        apply_load(FailingUpsertLakehouse(spark, lake.root), load2_df, 2)
    with pytest.raises(GateError, match="out of turn"):
        apply_load(lake, load2_df, 3)
    for load_no, updates_df in [(2, load2_df), (2, load2_df), (1, load1_df)]:
        assert apply_load(lake, updates_df, load_no) == LoadReport(load_no)
    expected = [
        (DAY, "delivered", 1, 1, 1, 1),
        (DAY, "created", 1, 0, 0, 0),
        (None, None, 2, 1, 0, 2),
    ]
    assert_same_rows(lake.read(GOLD, SUMMARY), expected)
