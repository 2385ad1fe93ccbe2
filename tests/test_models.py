"""Tests that models score every row, including edge cases, and meet holdout quality thresholds given enough data."""

import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from cupel.functions.parsing import parse
from cupel.marketplace import MILESTONES, PURCHASED_AT
from cupel.models import freight, late_delivery, product_category, training
from cupel.operators.gates import GateError
from cupel.queries import inputs
from cupel.queries.duckdb_views import with_views
from cupel.runtime import run_concurrently
from cupel.sources.text_tables import TextTables
from tests.support import assert_same_rows, rows, run_sql


def auc(label_scores: list[tuple[bool, float]]) -> float:
    positive, negative = (
        np.array([p for label, p in label_scores if label is target])
        for target in (True, False)
    )
    return float(np.mean((np.sign(positive[:, None] - negative) + 1) / 2))


def split_sql(label: str, is_test: str) -> str:
    return f"CASE WHEN {label} IS NULL THEN 'unlabelled' WHEN {is_test} THEN 'test' ELSE 'train' END"


def assert_leading_columns_match_sql(answer, data_dir, sql):
    columns, expected = run_sql(data_dir, with_views(sql))
    assert_same_rows([row[: len(columns)] for row in answer.rows], expected)


def split_train_test(answer):
    return (
        [row for row in answer if row.split == split] for split in ("train", "test")
    )


@pytest.mark.query("category_imputation_model")
def test_product_category(answer, data_dir):
    split = split_sql(
        "product_category_name", "right(product_id, 1) IN ('0', '1', '2')"
    )
    assert_leading_columns_match_sql(
        answer,
        data_dir,
        f"SELECT product_id, product_category_name, {split} FROM merged_products",
    )
    train, test = split_train_test(answer)
    train_categories = {row.product_category_name for row in train}
    assert all(
        row.predicted_category in train_categories and 0 <= row.confidence <= 1
        for row in answer
    )
    if len(train) >= 500:
        assert (
            statistics.mean(
                row.predicted_category == row.product_category_name for row in test
            )
            >= 0.4
        )


@pytest.mark.query("late_delivery_model")
def test_late_delivery(answer, data_dir):
    is_late = (
        "(order_delivered_customer_date::date > order_estimated_delivery_date::date)"
    )
    orders_sql = f"""
        SELECT order_id, {split_sql(is_late, "order_purchase_timestamp >= '2024-07-01'")}, {is_late} FROM merged_orders
        WHERE order_purchase_timestamp IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
    """
    assert_leading_columns_match_sql(answer, data_dir, orders_sql)
    assert all(0 <= row.late_probability <= 1 for row in answer)
    train, test = split_train_test(answer)
    if len(train) >= 1000:
        assert auc([(row.is_late, row.late_probability) for row in test]) >= 0.72


@pytest.mark.query("freight_model")
def test_freight(answer, data_dir):
    split = split_sql("freight_value", "shipping_limit_date >= '2024-07-01'")
    items_sql = (
        f"SELECT order_id, order_item_id, freight_value, {split} FROM typed_order_items"
    )
    assert_leading_columns_match_sql(answer, data_dir, items_sql)
    assert all(0 <= row.predicted_freight < math.inf for row in answer)
    train, test = split_train_test(answer)
    if len(train) >= 1000:
        median = statistics.median(row.freight_value for row in train)
        total_abs_error = sum(
            abs(row.freight_value - row.predicted_freight) for row in test
        )
        assert total_abs_error <= 0.7 * sum(
            abs(row.freight_value - median) for row in test
        )


@pytest.mark.query("review_score_model")
def test_review_score(answer, data_dir):
    is_low = "if(review_score BETWEEN 1 AND 5, review_score <= 2, NULL)"
    reviews_sql = f"""
        SELECT review_id, {split_sql(is_low, "review_creation_date >= '2024-07-01'")}, {is_low}
        FROM merged_order_reviews WHERE review_comment_message <> ''
    """
    assert_leading_columns_match_sql(answer, data_dir, reviews_sql)
    assert all(0 <= row.low_probability <= 1 for row in answer)
    train, test = split_train_test(answer)
    if len(train) >= 500:
        assert auc([(row.is_low, row.low_probability) for row in test]) >= 0.8


@pytest.mark.parametrize(
    ("model", "table", "dated_by", "outcomes"),
    [
        (freight, "order_items", "shipping_limit_date", {"freight_value": "999"}),
        (
            late_delivery,
            "orders",
            PURCHASED_AT,
            {"order_status": "lost", **dict.fromkeys(MILESTONES[1:], "2030-01-01")},
        ),
    ],
    ids=["freight", "late_delivery"],
)
def test_held_out_outcomes_do_not_leak_into_predictions(
    spark, extracts, model, table, dated_by, outcomes
):
    original = inputs.extract(spark, extracts["small"])
    is_held_out = F.expr(parse(dated_by, "timestamp")) >= training.DEFAULT_TEST_FROM
    overrides = {
        name: F.when(is_held_out, value).otherwise(F.col(name))
        for name, value in outcomes.items()
    }
    raw_tables = original.texts() | {table: original.text(table).withColumns(overrides)}
    altered = TextTables(spark, original.dataset, lambda spec: raw_tables[spec.name])

    def train_and_predict(tables: TextTables) -> list[tuple]:
        return [
            (row[0], row[-1])
            for row in rows(
                model.train(inputs.new_lakehouse(spark), tables).predictions
            )
        ]

    assert_same_rows(*run_concurrently(spark, train_and_predict, [altered, original]))


def test_binned_auc_approximates_exact_auc_and_uses_only_test_rows(frame):
    rng = np.random.default_rng(11)
    label_scores = [
        (bool(rng.random() < p), float(p))
        for p in [0.0, 1.0, *rng.random(500).round(2)]
    ]
    predictions = [
        *(("test", *row) for row in label_scores),
        *[("train", True, 0.0)] * 100,
    ]
    df = frame("split string, label boolean, p double", predictions)
    assert training.held_out_auc(df, "label", "p") == pytest.approx(
        auc(label_scores), abs=1e-3
    )
    assert training.held_out_auc(df.filter("label"), "label", "p") is None


def test_fit_rejects_too_many_categories(spark):
    products_df = spark.range(product_category.MAX_CATEGORIES + 1).selectExpr(
        "string(id) AS product_category_name"
    )
    with pytest.raises(GateError, match="categories"):
        product_category.fit(products_df)
