"""Tests for streaming job behavior beyond the final table: recovery, side outputs and reporting."""

import logging

import pytest

from cupel.marketplace import (
    GEOLOCATION,
    MARKETPLACE,
    ORDER_ITEMS,
    ORDER_REVIEWS,
    ORDERS,
    UPDATE_SCHEMA,
)
from cupel.sources.text_tables import TextTables
from cupel.streaming.inbox import (
    Backlog,
    backfill,
    read_text_stream,
    read_parquet_stream,
)
from cupel.streaming.ingestion import (
    BronzeIngest,
    IncrementalKeyAggregation,
    SilverItems,
)
from cupel.streaming.orders import CurrentOrders, OrderReviewJoin
from cupel.streaming.sinks import UpsertTable
from tests.support import assert_same_rows, rows
from tests.test_updates import NEWER_UPDATES, OLDER_UPDATES, order


def test_batch_replayed_after_crash_is_counted_once(spark, frame, tmp_path):
    input_dir = str(tmp_path / "inbox")
    job_dir = tmp_path / "job"

    def run_job() -> CurrentOrders:
        job = CurrentOrders(spark, str(job_dir))
        job.run(read_parquet_stream(spark, input_dir, UPDATE_SCHEMA))
        return job

    frame(UPDATE_SCHEMA, NEWER_UPDATES).write.parquet(input_dir)
    run_job()
    # Simulate a crash after the batch is written to the sinks but before Spark commits it to the checkpoint.
    for commit_file in job_dir.glob("progress/*/commits/*"):
        commit_file.unlink()
    frame(UPDATE_SCHEMA, OLDER_UPDATES).write.parquet(input_dir, mode="append")
    job = run_job()
    assert_same_rows(
        job.orders.read().select("order_id", "update_id", "n_updates"),
        [("o1", 2, 3), ("new", 3, 1)],
    )
    assert rows(job.set_aside.read().select("update_id")) == [(5,)]


def test_upsert_table_skips_replayed_batch_and_rejects_older_batch_id(
    spark, frame, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), ["k"])
    for batch_id, value in [(0, "first"), (1, "second"), (1, "replayed")]:
        table.upsert(frame("k int, v string", [(1, value)]), batch_id)
    assert rows(table.read()) == [(1, "second")]
    with pytest.raises(RuntimeError, match="already holds batch 1"):
        table.upsert(frame("k int, v string", []), 0)


def test_upsert_table_reads_only_changes_after_its_snapshot(spark, frame, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["k"], snapshot_every=2)
    for batch_id, batch in enumerate(
        [[(1, "a"), (2, "a"), (None, "a")], [(1, "b")], [(None, None), (3, "c")]]
    ):
        table.upsert(frame("k int, v string", batch), batch_id)
    assert_same_rows(table.read(), [(1, "b"), (2, "a"), (3, "c"), (None, None)])
    assert not any("changes/v0000000000" in file for file in table.read().inputFiles())


def test_join_matches_across_batches_are_emitted_exactly_once(spark, frame, tmp_path):
    n_orders = {"left": 30, "right": 2, "both": 12, "cold": 1}
    n_reviews = {"left": 2, "right": 30, "both": 12, "cold": 1}
    orders = [order(key, str(n % 5)) for key in n_orders for n in range(n_orders[key])]
    reviews = [
        (str(n), key, "5", None, None, None, "2025-03-02")
        for key in n_reviews
        for n in range(n_reviews[key])
    ]
    late_review = ("late", "cold", "5", None, None, None, "2025-03-02 00:00:01")
    input_dfs = frame(ORDERS.text_schema.toDDL(), orders), frame(
        ORDER_REVIEWS.text_schema.toDDL(), [*reviews, late_review]
    )
    job = OrderReviewJoin(spark, str(tmp_path))
    backlogs = list(map(Backlog.of_rows, input_dfs))
    backfill(job, *backlogs, deliveries=2)
    # Simulate a crash after the last batch's pairs are written but before Spark commits it to the checkpoint.
    (tmp_path / "progress/pairs/commits/1").unlink()
    job.run(*(backlog.stream for backlog in backlogs))
    expected = [(o[0], o[2], r[0]) for o in orders for r in reviews if o[0] == r[1]]
    assert_same_rows(
        job.pairs.read().select("order_id", "order_status", "review_id"), expected
    )


@pytest.mark.parametrize("first", [ORDERS, ORDER_REVIEWS], ids=lambda spec: spec.name)
def test_join_window_spans_sixty_days_whichever_side_arrives_first(
    spark, frame, tmp_path, first
):
    row_by_table = {
        ORDERS.name: (
            "o",
            "c",
            "shipped",
            "2025-01-01 23:59:59",
            None,
            None,
            None,
            None,
        ),
        ORDER_REVIEWS.name: ("r", "o", "5", None, None, None, "2025-03-02 23:59:59"),
    }
    job = OrderReviewJoin(spark, str(tmp_path / "job"))
    specs = [ORDERS, ORDER_REVIEWS]
    for is_first in (True, False):
        for spec in specs:
            batch_df = frame(
                spec.text_schema.toDDL(),
                [row_by_table[spec.name]] if (spec is first) == is_first else [],
            )
            batch_df.write.parquet(f"{tmp_path}/{spec.name}", mode="append")
        job.run(
            *(
                read_parquet_stream(spark, f"{tmp_path}/{spec.name}", spec.text_schema)
                for spec in specs
            )
        )
    assert rows(job.pairs.read().select("order_id", "review_id")) == [("o", "r")]


def test_restart_ingests_only_new_files_and_quarantines_malformed_lines_unchanged(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    # The truncated line is synthetic test data.
    file_contents = {
        "a.json": '{"review_id":"r1","review_score":4.50}\r\n\r\n',
        "b.json": ' {"review_id":\n',
    }
    for name, text in file_contents.items():
        (input_dir / name).write_bytes(text.encode())
        job = BronzeIngest(spark, str(tmp_path / "job"), ORDER_REVIEWS)
        job.run(read_text_stream(spark, str(input_dir)))
    (bronze_row,), (quarantined_row,) = rows(job.bronze()), rows(job.quarantine())
    assert bronze_row[:-1] == (
        "r1",
        None,
        "4.50",
        None,
        None,
        None,
        None,
        "a.json",
        "json",
    )
    assert (
        quarantined_row[:-1] == (' {"review_id":', "b.json", "json")
        and bronze_row[-1] < quarantined_row[-1]
    )


def test_silver_items_reports_cast_failures_per_batch(spark, frame, tmp_path, caplog):
    empty_parents = TextTables(
        spark, MARKETPLACE, lambda spec: frame(spec.text_schema.toDDL(), [])
    )
    job = SilverItems(spark, str(tmp_path), empty_parents)
    input_dir = str(tmp_path / "in")
    schema = ORDER_ITEMS.text_schema
    for n_rows in (7, 3):
        frame(
            schema.toDDL(), [("o", "1", "p", "s", None, "1", "free")] * n_rows
        ).write.parquet(input_dir, mode="append")
        job.run(read_parquet_stream(spark, input_dir, schema))
    main_thread_records = [
        record for record in caplog.records if record.threadName == "MainThread"
    ]
    warning_args = [
        record.args
        for record in main_thread_records
        if record.levelno == logging.WARNING
    ]
    assert [
        (batch_id, null_counts["freight_value"])
        for _, batch_id, null_counts in warning_args
    ] == [(0, 7), (1, 3)]


def test_later_batch_updates_aggregate_and_rewrites_only_affected_zip(
    spark, frame, tmp_path
):
    job = IncrementalKeyAggregation(spark, str(tmp_path), GEOLOCATION)
    input_dir = str(tmp_path / "in")
    schema = GEOLOCATION.text_schema
    first_batch = [
        ("01", "1", "1", "a", "X"),
        ("2", "5", None, "c", "X"),
        ("n/a", "0", "0", "d", "X"),
    ]
    for batch in (first_batch, [("1", "4", "n/a", "b", "X")] * 2):
        frame(schema.toDDL(), batch).write.parquet(input_dir, mode="append")
        job.run(read_parquet_stream(spark, input_dir, schema))
    assert_same_rows(
        job.collapsed.read(), [(1, 3.0, 1.0, "b", "X", 3), (2, 5.0, None, "c", "X", 1)]
    )
    assert [row[0] for row in rows(job.collapsed.changed_by(1))] == [1]
    assert [row[:5] for row in rows(job.set_aside.read())] == first_batch[2:]
