"""End-to-end CLI tests, from raw files to reports."""

import json
import shutil
from dataclasses import asdict
from datetime import datetime

import pytest

from cupel.cli import EXIT_REJECTED, main
from cupel.commands import STREAM_SOURCES
from cupel.marketplace import MARKETPLACE
from cupel.plans.bronze import ingest_tables
from cupel.queries import inputs
from cupel.queries.integrity import ORPHAN_KEYS_SQL, REFERENTIAL_CLEANUP_SQL
from cupel.queries.reporting import GOLD_SELLER_SCORECARD_SQL
from cupel.queries.streams import (
    STREAM_ORDER_REVIEW_MATCH_SQL,
    STREAM_QUALITY_WINDOWS_SQL,
    STREAM_SILVER_ITEMS_SQL,
)
from cupel.sources.tables import (
    BRONZE,
    CONSISTENT,
    GOLD,
    QUARANTINE,
    SILVER,
    Lakehouse,
    scan_table,
)
from cupel.specs import Dataset
from cupel.streaming.orders import QualityWindows
from tests.shop import RUN_TIME, SHOP, write_files
from tests.support import (
    QueryResult,
    assert_matches_sql,
    assert_same_rows,
    rows,
    run_sql,
    read_extract_rows,
)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command and returns its report."""

    def run_command(*args: object, exit_code: int = 0) -> QueryResult:
        output = str(tmp_path / "report")
        assert main([*map(str, args), "--output", output]) == exit_code
        return QueryResult.of(scan_table(spark, output))

    return run_command


@pytest.fixture
def shop(tmp_path):
    (tmp_path / "shop.json").write_text(json.dumps(asdict(SHOP)))
    return "--dataset", str(tmp_path / "shop.json")


@pytest.fixture(scope="module")
def market(spark, extracts, tmp_path_factory):
    lake = Lakehouse(spark, str(tmp_path_factory.mktemp("market")))
    ingest_tables(
        lake, MARKETPLACE.tables, inputs.extract(spark, extracts["small"]), RUN_TIME
    )
    return lake


def test_pipeline_steps_from_raw_files_to_silver(run, shop, lake, tmp_path):
    raw = write_files(tmp_path / "raw")
    landing = tmp_path / "landing"
    root_args = ("--root", lake.root)
    row_counts = {"sightings": 3, "goods": 3, "kinds": 1, "sales": 3}
    assert ("sales", "sold", 3, "timestamp", 3) in run(
        "schema", "--raw", raw, *shop
    ).rows
    assert ("sales", "duplicates", "*", 1, None, None) in run(
        "profile", "--raw", raw, *shop
    ).rows
    assert (
        dict(run("land", "--raw", raw, "--landing", landing, *shop).rows) == row_counts
    )
    assert (
        dict(
            run(
                "ingest",
                "--landing",
                landing,
                *root_args,
                *shop,
                "--run-time",
                "2025-03-15T02:00+02:00",
            ).rows
        )
        == row_counts
    )
    assert rows(lake.read(BRONZE, "kinds"))[0][-1] == datetime(2025, 3, 15)
    assert [row.is_audit for row in run("inventory", "kinds", *root_args, *shop)].count(
        True
    ) == 3
    assert sorted(run("keys", "sales", *root_args, *shop).rows) == [
        ("id", 3, 2, 1),
        ("id,zip", 3, 3, 0),
    ]
    assert [row.id for row in run("duplicates", "sales", *root_args, *shop)] == [
        "s1",
        "s1",
    ]
    assert run("refine", "goods", "kinds", *root_args, *shop).rows == [
        ("goods", "grams", "int", 3, 1, 2, 1)
    ]
    assert not lake.has(SILVER, "sales")
    assert main(["refine", "sightings", "--strict", *root_args, *shop]) == EXIT_REJECTED


def test_refresh_with_rejected_table_reports_all_tables_and_returns_rejected_exit_code(
    run, shop, lake, tmp_path
):
    landing = write_files(tmp_path / "landing", sightings="zip,lat,town\n,1,a\n")
    report = run(
        "refresh",
        "--landing",
        landing,
        "--root",
        lake.root,
        *shop,
        exit_code=EXIT_REJECTED,
    )
    silver_counts = {row.table_name: row.silver_rows for row in report}
    assert silver_counts == {"sightings": None, "goods": 3, "kinds": 1, "sales": 3}


def test_queries_and_gold_run_on_bronze(run, market, extracts):
    assert_matches_sql(
        run("query", "orphan_keys", "--data", market.root),
        extracts["small"],
        ORPHAN_KEYS_SQL,
    )
    assert all(row.rows_written for row in run("gold", "--root", market.root))
    assert_matches_sql(
        QueryResult.of(market.read(GOLD, "seller_scorecard")),
        extracts["small"],
        GOLD_SELLER_SCORECARD_SQL,
    )


def test_valid_and_quarantined_counts_sum_to_input_count(run, market, extracts):
    n_items = len(read_extract_rows(extracts["small"], "raw_order_items"))
    counts = dict(run("validate", "--root", market.root).rows)
    assert counts["passed"] + counts["quarantined"] == n_items
    assert_matches_sql(
        run("remove-orphans", "--root", market.root),
        extracts["small"],
        REFERENTIAL_CLEANUP_SQL,
    )
    valid_df = market.read(CONSISTENT, "order_items")
    orphaned_df = market.read(QUARANTINE, "orphaned_order_items")
    assert valid_df.count() + orphaned_df.count() == n_items


def test_applies_saved_rules(run, shop, lake, tmp_path):
    run(
        "ingest",
        "--landing",
        write_files(tmp_path / "landing"),
        "--root",
        lake.root,
        *shop,
    )
    learned_rules = run("learn-rules", "--root", lake.root, *shop)
    assert (
        {row[:4] for row in run("apply-rules", "--root", lake.root, *shop).rows}
        == set(learned_rules.rows)
        != set()
    )


def test_saved_model_reproduces_reported_test_accuracy(run, market):
    ((_, accuracy),) = run("train", "product_category", "--root", market.root).rows
    test_rows = [
        row
        for row in run("predict", "product_category", "--root", market.root)
        if row.split == "test"
    ]
    assert sum(
        row.predicted_category == row.product_category_name for row in test_rows
    ) == round(accuracy * len(test_rows))


def test_updates_are_merged_and_streamed(spark, run, market, extracts, tmp_path):
    inputs.order_updates(spark, extracts["small"]).write.parquet(
        str(tmp_path / "inbox" / "order_updates")
    )
    run("refine", "orders", "--root", market.root)
    (merge_stats,) = run(
        "merge",
        "--root",
        market.root,
        "--updates",
        tmp_path / "inbox" / "order_updates",
    )
    assert (
        merge_stats.inserted + merge_stats.replaced
        == market.read(SILVER, "orders").filter("update_id IS NOT NULL").count()
        > 0
    )

    assert (
        main(
            [
                "stream",
                "update_quality",
                "--root",
                market.root,
                "--inbox",
                str(tmp_path / "inbox"),
            ]
        )
        == 0
    )
    metrics_df = QualityWindows(
        spark, f"{market.root}/streams/update_quality"
    ).metrics.read()
    assert_matches_sql(
        QueryResult.of(metrics_df), extracts["small"], STREAM_QUALITY_WINDOWS_SQL
    )


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        ("silver_items", "silver", STREAM_SILVER_ITEMS_SQL),
        ("reviewed_orders", "pairs", STREAM_ORDER_REVIEW_MATCH_SQL),
    ],
    ids=["silver_items", "reviewed_orders"],
)
def test_stream_rerun_is_idempotent_and_writes_plain_parquet(
    spark, market, extracts, tmp_path, job, table, sql
):
    for source in STREAM_SOURCES[job]:
        (tmp_path / source).mkdir()
        shutil.copy(f"{extracts['small']}/raw_{source}.parquet", tmp_path / source)
    for _ in range(2):
        assert (
            main(["stream", job, "--root", market.root, "--inbox", str(tmp_path)]) == 0
        )
    columns, expected = run_sql(extracts["small"], sql)
    assert_same_rows(
        spark.read.parquet(f"{market.root}/streams/{job}/{table}").select(columns),
        expected,
    )


def test_star_schema_and_summary_are_registered_in_catalog(
    spark, run, market, extracts
):
    publish_args = "--root", market.root, "--database", "market"
    row_counts = {
        row.table_name: row.rows_written for row in run("star", *publish_args)
    }
    assert (
        row_counts
        == {name: spark.table(f"market.gold_{name}").count() for name in row_counts}
        and len(row_counts) == 5
    )

    (first_run,) = run("summarize", *publish_args)
    (second_run,) = run(
        "summarize",
        *publish_args,
        "--load",
        1,
        f"{extracts['small']}/raw_order_updates.parquet",
    )
    assert (
        spark.table("market.gold_daily_orders").count()
        == first_run.added + second_run.added - second_run.removed
    )


def test_list_and_describe(capsys):
    assert main(["describe"]) == 0
    assert (
        Dataset.from_dict(json.loads(capsys.readouterr().out)).names
        == MARKETPLACE.names
    )
    assert main(["list"]) == 0
    assert "\nfull_refresh: Run everything" in capsys.readouterr().out
