"""Tests that merging order updates gives the same result regardless of arrival order."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cupel.marketplace import ORDERS, UPDATE_SCHEMA
from cupel.plans.order_updates import MergeReport, merge_updates
from cupel.plans.silver import convert_and_store
from cupel.sources.tables import QUARANTINE, SILVER
from cupel.sources.versions import list_committed_versions
from tests.shop import RUN_TIME
from tests.support import assert_same_rows, rows


def order(order_id, status):
    return order_id, "c", status, "2025-01-01", None, None, None, None


def update(update_id, day, order_id, status):
    return (
        update_id,
        datetime(2025, 2, 1),
        datetime(2025, 1, day),
        *order(order_id, status),
    )


NEWER_UPDATES = [
    update(1, 9, "o1", "rival"),
    update(2, 9, "o1", None),
    update(3, 5, "new", "created"),
]
OLDER_UPDATES = [update(4, 2, "o1", "stale"), update(5, 2, None, "keyless")]


@pytest.mark.parametrize(
    "deliveries", [(NEWER_UPDATES, OLDER_UPDATES), (OLDER_UPDATES, NEWER_UPDATES)]
)
def test_merges_are_commutative_and_replay_writes_nothing(lake, frame, deliveries):
    initial_rows = [
        order("o1", "old"),
        order("o1", "old"),
        order("o2", "kept"),
        order("o2", "kept"),
        order(None, "kept"),
    ]
    convert_and_store(
        lake, ORDERS, frame(ORDERS.text_schema.toDDL(), initial_rows), RUN_TIME
    )
    reports = [
        merge_updates(lake, frame(UPDATE_SCHEMA, batch), RUN_TIME)
        for batch in deliveries
    ]
    assert (
        reports[deliveries.index(NEWER_UPDATES)].inserted
        == reports[deliveries.index(NEWER_UPDATES)].replaced
        == 1
    )

    versions = list_committed_versions(lake.spark, lake.path(SILVER, "orders"))
    assert merge_updates(
        lake, frame(UPDATE_SCHEMA, NEWER_UPDATES + OLDER_UPDATES), RUN_TIME
    ) == MergeReport(0, 0, set_aside=1)
    assert list_committed_versions(lake.spark, lake.path(SILVER, "orders")) == versions
    assert_same_rows(
        lake.read(SILVER, "orders").select("order_id", "order_status", "update_id"),
        [
            ("o1", None, 2),
            ("new", "created", 3),
            ("o2", "kept", None),
            ("o2", "kept", None),
            (None, "kept", None),
        ],
    )
    assert rows(lake.read(QUARANTINE, "order_updates")) == OLDER_UPDATES[1:]


def test_merging_one_update_writes_one_row(lake, frame):
    initial_rows = [
        *(order(f"o{n}", "old") for n in [*range(50), 2]),
        order(None, "kept"),
    ]
    convert_and_store(
        lake, ORDERS, frame(ORDERS.text_schema.toDDL(), initial_rows), RUN_TIME
    )
    merge_updates(lake, frame(UPDATE_SCHEMA, OLDER_UPDATES), RUN_TIME)
    files_before = set(Path(lake.root).rglob("part-*"))
    report = merge_updates(
        lake,
        frame(UPDATE_SCHEMA, [NEWER_UPDATES[0], update(6, 3, None, "keyless")]),
        RUN_TIME,
    )

    new_files = set(Path(lake.root).rglob("part-*")) - files_before
    layers = [
        file.parts[-4]
        for file in new_files
        for _ in range(pq.read_metadata(file).num_rows)
    ]
    assert sorted(layers) == [QUARANTINE, SILVER]
    assert report == MergeReport(inserted=0, replaced=1, set_aside=2)
    expected = [
        (order_id, "rival" if order_id == "o1" else status)
        for order_id, _, status, *_ in initial_rows
    ]
    assert_same_rows(
        lake.read(SILVER, "orders").select("order_id", "order_status"), expected
    )
