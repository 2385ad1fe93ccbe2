"""Tests that inferred quality rules and anomaly scores detect defects injected into synthetic rows."""

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from cupel.marketplace import ORDERS, UPDATE_SCHEMA
from cupel.operators.outliers import anomaly_scores
from cupel.operators.rules import check_rules, suggest_rules
from cupel.queries.profiling import quality_rule_check
from tests.support import assert_same_rows, read_extract_rows
from tests.test_updates import order, update

LOAD_DDL = "id string, status string, price string, note string"
RULES_DDL = "table_name string, column_name string, rule string, argument string"


def test_rules_inferred_from_one_load_flag_only_defects_in_the_next(frame):
    rng = random.Random(9)

    def make_valid_rows(n_rows: int) -> list[tuple]:
        prices = [
            "10.25",
            "12.5",
            *(f"{cents / 100}" for cents in range(1100, 1200)),
            "19.99",
        ]
        return [
            (f"{rng.getrandbits(64):016x}", rng.choice("AB"), rng.choice(prices), None)
            for _ in range(n_rows)
        ]

    rules_df = suggest_rules(
        {
            "t": frame(
                LOAD_DDL,
                [
                    *make_valid_rows(2000),
                    ("?", "typo", "n/a", None),
                    (None, "A", "99999", None),
                ],
            )
        }
    )
    rule_args = {
        (rule.column_name, rule.rule): rule.argument for rule in rules_df.collect()
    }
    assert json.loads(rule_args["status", "one_of"]) == ["A", "B"]
    assert json.loads(rule_args["price", "between"]) == [10.2, 20.0]
    assert (rule_args["price", "readable_as"], rule_args["id", "length_between"]) == (
        "double",
        "[16,16]",
    )
    assert not any(column == "note" for column, _ in rule_args)

    next_load = make_valid_rows(200)
    next_load += [
        next_load[0],
        ("X", "C", "12,50", "new"),
        ("f" * 16, None, "-3", None),
    ]
    results = check_rules({"t": frame(LOAD_DDL, next_load)}, rules_df).collect()
    assert {
        (row.column_name, row.rule, row.n_violations)
        for row in results
        if row.n_violations
    } == {
        *(("id", rule, 1) for rule in ("unique", "matches", "length_between")),
        *(("status", rule, 1) for rule in ("one_of", "not_null")),
        *(("price", rule, 1) for rule in ("readable_as", "between")),
    }


@pytest.mark.parametrize("rule", [("sorted", None), ("readable_as", "colour")])
def test_unknown_rule_is_rejected(frame, rule):
    with pytest.raises(ValueError, match="unknown rule"):
        check_rules({"t": frame(LOAD_DDL, [])}, frame(RULES_DDL, [("t", "id", *rule)]))


def assert_simple_rule_counts_match(answer, data_dir, table=None):
    for row in answer:
        values = [
            value
            for (value,) in read_extract_rows(
                data_dir, table or f"raw_{row.table_name}", row.column_name
            )
        ]
        non_null_values = [value for value in values if value is not None]
        assert row.n_rows == len(values)
        if row.rule == "not_null":
            assert row.n_violations == len(values) - len(non_null_values)
        if row.rule == "unique":
            assert row.n_violations == len(non_null_values) - len(set(non_null_values))
        if row.rule == "one_of":
            allowed = json.loads(row.argument)
            assert row.n_violations == sum(
                value not in allowed for value in non_null_values
            )


@pytest.mark.query("quality_rule_suggestion")
def test_suggested_rules_hold_for_nearly_all_rows(answer, data_dir):
    assert bool(answer.rows) == bool(read_extract_rows(data_dir, "raw_orders"))
    assert all(row.support >= 0.97 for row in answer)
    assert_simple_rule_counts_match(answer, data_dir)


@pytest.mark.query("quality_rule_check")
def test_updates_are_checked_against_rules_inferred_from_extract(answer, data_dir):
    assert bool(answer.rows) == bool(read_extract_rows(data_dir, "raw_orders"))
    assert_simple_rule_counts_match(answer, data_dir, "raw_order_updates")


def test_detects_defects_injected_into_updates(spark, frame, tmp_path):
    frame(
        ORDERS.text_schema.toDDL(), [order(f"a{n:03x}", "shipped") for n in range(100)]
    ).write.parquet(f"{tmp_path}/raw_orders.parquet")
    updates = [
        update(1, 1, "a100", "shipped"),
        update(2, 1, "a101", "teleported"),
        update(3, 1, None, "shipped"),
    ]
    frame(UPDATE_SCHEMA, updates).write.parquet(f"{tmp_path}/raw_order_updates.parquet")
    violations_df = quality_rule_check(spark, str(tmp_path)).filter("n_violations > 0")
    expected = [("order_status", "one_of", 1), ("order_id", "not_null", 1)]
    assert_same_rows(
        violations_df.select("column_name", "rule", "n_violations"), expected
    )


def test_all_frequent_categories_are_allowed_regardless_of_cardinality(spark):
    df = spark.range(11_000).selectExpr(
        "concat('k', id % 55) AS few", "concat('k', id % 200) AS many"
    )
    one_of_results = (
        check_rules({"t": df}, suggest_rules({"t": df}))
        .filter("rule = 'one_of'")
        .collect()
    )
    assert {
        (len(json.loads(row.argument)), row.n_violations) for row in one_of_results
    } == {(55, 0), (200, 0)}


def test_correlation_outlier_outranks_normal_and_incomplete_rows(frame):
    rng = random.Random(10)
    amounts = [rng.gauss(0, 1) for _ in range(1000)]
    normal_rows = [
        ("usual", due, due + rng.gauss(0, 0.05), rng.gauss(0, 1)) for due in amounts
    ]
    injected_rows = [
        ("mismatch", 1.8, -1.8, 0.0),
        ("extreme", 0.0, 0.0, 30.0),
        ("gap", 2.0, None, None),
    ]
    df = frame(
        "kind string, due double, paid double, days double", normal_rows + injected_rows
    )
    scored_df = anomaly_scores(
        df, {name: F.col(name) for name in ("due", "paid", "days")}
    )
    ranked = scored_df.orderBy(F.desc("anomaly_score")).collect()
    assert [(row.kind, row.top_feature == "days") for row in ranked[:2]] == [
        ("extreme", True),
        ("mismatch", False),
    ]
    assert "gap" not in {row.kind for row in ranked[:50]}


@pytest.mark.query("row_anomaly_scoring")
def test_every_order_is_ranked_by_a_finite_score(answer, data_dir):
    ranked = sorted(answer, key=lambda row: (-row.anomaly_score, row.order_id))
    order_ids = {
        order_id
        for (order_id,) in read_extract_rows(data_dir, "raw_orders", "order_id")
    } - {None}
    assert sorted(row.order_id for row in ranked) == sorted(order_ids)
    assert [row.anomaly_rank for row in ranked] == list(range(1, len(ranked) + 1))
    assert all(math.isfinite(row.anomaly_score) for row in ranked)
