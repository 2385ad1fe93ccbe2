"""Tests for the files-to-Bronze-to-Silver refresh, including rejected tables and restarts."""

import json
from dataclasses import asdict
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark import TaskContext

from cupel.operators.audit_columns import (
    LINEAGE,
    PROCESSED_AT,
    drop_metadata,
    add_processed_timestamp,
)
from cupel.operators.gates import GateError
from cupel.plans import silver
from cupel.plans.bronze import lineage_preview
from cupel.plans.profile import profile_folder
from cupel.plans.refresh import reconcile_layers, refresh, silver_stages
from cupel.sources.tables import BRONZE, SILVER, Lakehouse
from cupel.specs import KeyAggregation, Dataset, ForeignKey, TableSpec
from tests.shop import RUN_TIME, SHOP, write_files
from tests.support import assert_same_rows, rows

NAIVE_RUN_TIME = RUN_TIME.replace(tzinfo=None)


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("shop")
    lake = Lakehouse(spark, str(folder / "lakehouse"))
    return lake, refresh(lake, SHOP, write_files(folder / "landing"), RUN_TIME)


def test_bronze_stores_raw_text_with_lineage_and_keeps_undeclared_columns(refreshed):
    lake, _ = refreshed
    assert ("g1", "casa", "350 g", "red", "goods.csv", "csv", NAIVE_RUN_TIME) in rows(
        lake.read(BRONZE, "goods")
    )
    assert rows(lineage_preview(lake, "kinds")) == [
        ("kinds.json", "json", NAIVE_RUN_TIME)
    ]


def test_enrichment_joins_before_filling_defaults(refreshed):
    lake, outcomes = refreshed
    goods_df = lake.read(SILVER, "goods")
    assert goods_df.columns == [
        "kind",
        "id",
        "grams",
        "colour",
        *LINEAGE,
        "label",
        PROCESSED_AT,
    ]
    expected = [
        ("casa", None, "home"),
        ("jogos", 20, "unknown"),
        ("unknown", None, "unknown"),
    ]
    assert_same_rows(goods_df.select("kind", "grams", "label"), expected)
    assert [outcome.fallback_rows for outcome in outcomes if outcome.fallback_rows] == [
        2
    ]


def test_key_aggregation_drops_lineage_and_reports_uncovered_keys(refreshed):
    lake, outcomes = refreshed
    assert_same_rows(
        lake.read(SILVER, "sightings"),
        [(1, 2.0, "a", NAIVE_RUN_TIME), (2, None, "c", NAIVE_RUN_TIME)],
    )
    assert [
        outcome.uncovered_keys for outcome in outcomes if outcome.uncovered_keys
    ] == [{"sales": 2}]


def test_layers_reconcile(refreshed):
    counts = [
        ("sightings", 3, 1, 2),
        ("goods", 3, 1, 3),
        ("kinds", 1, 0, 1),
        ("sales", 3, 0, 3),
    ]
    assert_same_rows(
        reconcile_layers(*refreshed), [(*row[:3], "written", row[3]) for row in counts]
    )


def test_missing_lookup_raises_but_cast_failures_and_join_fanout_only_warn(
    lake, frame, caplog
):
    lake.replace(
        BRONZE,
        "goods",
        frame("id string, kind string, grams string", [("g1", "casa", "350 g")]),
    )
    with pytest.raises(GateError, match="goods needs the Silver table kinds"):
        silver.refine(lake, SHOP["goods"], RUN_TIME)
    lake.replace(
        SILVER,
        "kinds",
        frame("kind string, label string", [("casa", "home"), ("casa", "house")]),
    )
    report = silver.refine(lake, SHOP["goods"], RUN_TIME)
    assert (report.rows_written, report.new_nulls) == (2, 1)
    assert "goods.grams: 1 values are unreadable as int" in caplog.text
    assert "goods: repeated keys in kinds added 1 rows" in caplog.text


def test_retried_task_rows_are_stored_and_counted_once(spark, lake):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    raw_df = spark.range(0, 400, numPartitions=2).selectExpr(
        "if(id % 4 = 0, 'n/a', string(id)) AS n"
    )
    flaky_df = raw_df.mapInArrow(fail_first_attempt, raw_df.schema)
    report = silver.convert_and_store(
        lake, TableSpec("t", {"n": "int"}), flaky_df, RUN_TIME
    )
    assert (report.rows_written, report.new_nulls) == (400, 100)
    assert_same_rows(
        lake.read(SILVER, "t").select("n"),
        [(n if n % 4 else None,) for n in range(400)],
    )


def test_key_aggregation_supports_string_only_tables(lake, frame):
    spec = TableSpec(
        "t", {"k": "string", "v": "string"}, collapse=KeyAggregation("k", [], ["v"])
    )
    lake.replace(
        BRONZE, "t", frame("k string, v string", [("a", "y"), ("a", "y"), ("a", "x")])
    )
    assert silver.refine(lake, spec, RUN_TIME).rows_written == 1
    assert rows(lake.read(SILVER, "t")) == [("a", "y", NAIVE_RUN_TIME)]


def test_rejected_tables_keep_previous_version_and_do_not_block_others(lake, tmp_path):
    refresh(lake, SHOP, write_files(tmp_path / "monday"), RUN_TIME)
    duplicate_key_csv = "id,zip,sold,sent\ns,1,,\ns,01,,\n"
    invalid_key_csv = "zip,lat,town\nx,1,a\n"
    invalid_landing_dir = write_files(
        tmp_path / "tuesday", sales=duplicate_key_csv, sightings=invalid_key_csv
    )
    outcomes = refresh(lake, SHOP, invalid_landing_dir, RUN_TIME + timedelta(days=1))
    assert {outcome.table for outcome in outcomes if outcome.status == "refused"} == {
        "sales",
        "sightings",
    }
    processed_days = {
        name: rows(lake.read(SILVER, name).select(PROCESSED_AT))[0][0].day
        for name in SHOP.names
    }
    assert processed_days == {"sales": 9, "sightings": 9, "goods": 10, "kinds": 10}


def test_strict_mode_rejects_tables_with_cast_failures(lake, tmp_path):
    outcomes = refresh(
        lake, SHOP, write_files(tmp_path / "landing"), RUN_TIME, strict=True
    )
    failed_columns = {
        outcome.table: outcome.refusal.split()[-1]
        for outcome in outcomes
        if outcome.refusal
    }
    assert failed_columns == {"goods": "grams", "sightings": "lat"}
    assert [name for name in SHOP.names if lake.has(SILVER, name)] == ["kinds", "sales"]


def test_resumed_refresh_builds_only_missing_tables(refreshed, lake, tmp_path):
    class DiskFullLakehouse(Lakehouse):
        def replace(self, layer, table, df):
            if (layer, table) == (SILVER, "goods"):
                df = df.filter("raise_error('disk full') IS NULL")
            return super().replace(layer, table, df)

    landing_dir = write_files(tmp_path / "landing")
    with pytest.raises(Exception, match="disk full"):
        refresh(DiskFullLakehouse(lake.spark, lake.root), SHOP, landing_dir, RUN_TIME)
    assert not lake.has(SILVER, "goods")
    old_markers = set(Path(lake.root).glob("*/*/v*/_SUCCESS"))

    outcomes = refresh(lake, SHOP, landing_dir, RUN_TIME)
    # The failed table, plus the table in the stage that the first run never reached.
    missing = ["silver_goods", "silver_sightings"]
    assert [
        f"{outcome.layer}_{outcome.table}"
        for outcome in outcomes
        if outcome.run_no == 2
    ] == missing
    assert (
        sorted(
            marker.parts[-3]
            for marker in set(Path(lake.root).glob("*/*/v*/_SUCCESS")) ^ old_markers
        )
        == missing
    )
    assert_same_rows(
        lake.read(SILVER, "goods"), rows(refreshed[0].read(SILVER, "goods"))
    )


def test_silver_stages_follow_dependency_order():
    stages = [[spec.name for spec in stage] for stage in silver_stages(SHOP)]
    assert stages == [["kinds"], ["goods", "sales"], ["sightings"]]


def test_naive_run_time_is_utc_regardless_of_session_time_zone(spark):
    timestamped_df = add_processed_timestamp(spark.range(1), NAIVE_RUN_TIME)
    assert rows(timestamped_df) == [(0, NAIVE_RUN_TIME)]
    assert drop_metadata(timestamped_df).columns == ["id"]


def test_profiles_raw_files(spark, tmp_path):
    findings = rows(profile_folder(spark, write_files(tmp_path), SHOP))
    assert {
        ("sales", "rows", "*", 3, None, None),
        ("sales", "duplicates", "*", 1, None, None),
        ("kinds", "duplicates", "*", 0, None, None),
        ("goods", "nulls", "grams", 2, 66.67, None),
        ("goods", "orphans", "kind", 2, None, None),
        ("goods", "kind", None, 1, None, None),
        (
            "sales",
            "latest",
            "sent",
            None,
            None,
            datetime(2025, 1, 1, 10, 0, 0, 500_000),
        ),
        ("sales", "sent_before_sold", "*", 1, None, None),
    } < set(findings)
    assert not any(finding[:2] == ("kinds", "nulls") for finding in findings)


def test_dataset_round_trips_through_json():
    serialized = json.dumps(asdict(SHOP))
    assert json.dumps(asdict(Dataset.from_dict(json.loads(serialized)))) == serialized


def test_invalid_specs_are_rejected():
    with pytest.raises(ValueError, match="undeclared key columns"):
        TableSpec("t", {"a": "int"}, key=["b"])
    with pytest.raises(ValueError, match="landing_format"):
        TableSpec("t", {"a": "int"}, landing_format="xml")
    with pytest.raises(ValueError, match="undeclared tables"):
        Dataset([TableSpec("t", {"a": "int"})], [ForeignKey("t", "a", "u", "a")])
