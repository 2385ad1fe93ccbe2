"""Tests that approximate query results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from cupel.marketplace import MARKETPLACE
from cupel.operators.sketches import build_bloom_filter, probe_bloom_filter
from cupel.queries.duckdb_views import with_views
from cupel.queries.estimates import JOIN_KEYS, MEASURES, PERCENTS
from tests.support import run_sql, read_extract_rows


def read_non_null_values(data_dir: str, table: str, column: str) -> list[str]:
    return [
        value
        for (value,) in read_extract_rows(data_dir, f"raw_{table}", column)
        if value is not None
    ]


def is_close_count(estimate: int, values) -> bool:
    exact_count = len(set(values) - {None})
    return abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


@pytest.mark.query("approx_column_cardinality")
def test_cardinality(answer, data_dir):
    assert len(answer.rows) == sum(len(spec.columns) for spec in MARKETPLACE.tables)
    for row in answer:
        values = read_non_null_values(data_dir, row.table_name, row.column_name)
        assert row.n_values == len(values) >= row.approx_distinct >= bool(values)
        assert is_close_count(row.approx_distinct, values)


@pytest.mark.query("approx_numeric_quantiles")
def test_quantiles(answer, data_dir):
    for table, column in [
        (table, column) for table, columns in MEASURES.items() for column in columns
    ]:
        sql = with_views(
            f"SELECT {column} FROM typed_{table} WHERE {column} IS NOT NULL"
        )
        values = sorted(value for (value,) in run_sql(data_dir, sql)[1])
        column_rows = [row for row in answer if row.column_name == column]
        assert [(row.percent, row.n_values) for row in column_rows] == [
            (percent, len(values)) for percent in PERCENTS
        ]
        for row in column_rows:
            if not values:
                assert row.approx_value is None
                continue
            min_rank = bisect_left(values, row.approx_value) + 1
            max_rank = bisect_right(values, row.approx_value)
            tolerance = 0.001 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= row.percent / 100 * len(values)
                <= max_rank + tolerance
            )


@pytest.mark.query("approx_heavy_keys")
def test_heavy_hitters(answer, data_dir):
    for table, column in [
        (table, column) for table, columns in JOIN_KEYS.items() for column in columns
    ]:
        counts = Counter(read_non_null_values(data_dir, table, column))
        column_rows, n_values = [
            row for row in answer if row.column_name == column
        ], counts.total()
        assert {row.key_value for row in column_rows} >= {
            key for key, n in counts.items() if 100 * n >= n_values
        }
        for row in column_rows:
            assert row.n_values == n_values
            assert (
                abs(row.approx_rows - counts[row.key_value])
                <= 0.005 * n_values
                <= counts[row.key_value]
            )


@pytest.mark.query("approx_orphan_screen")
def test_orphan_key_counts(answer, data_dir):
    rows_by_foreign_key = {(row.child_table, row.child_column): row for row in answer}
    assert len(answer.rows) == len(MARKETPLACE.relations)
    for relation in MARKETPLACE.relations:
        row, keys = rows_by_foreign_key[
            relation.child, relation.column
        ], read_non_null_values(data_dir, relation.child, relation.column)
        missing_keys = set(keys) - set(
            read_non_null_values(data_dir, relation.parent, relation.parent_column)
        )
        assert (
            row.n_rows
            == len(keys) + row.n_null_keys
            == len(read_extract_rows(data_dir, f"raw_{relation.child}"))
        )
        assert (
            0.95 * len(missing_keys) - 2 <= row.approx_missing_keys <= len(missing_keys)
        )


def test_bloom_filter_results_match_with_and_without_broadcast(spark):
    bloom_filter = build_bloom_filter(spark.range(20_000), "id")
    child_df = spark.range(60_000).selectExpr("nullif(id % 30000, 7) AS id")
    broadcast_row, join_row = (
        probe_bloom_filter(child_df, "id", bloom_filter, limit).first()
        for limit in (10**6, 0)
    )
    assert broadcast_row == join_row
    assert (join_row.n_rows, join_row.n_null_keys) == (
        60_000,
        2,
    ) and 9_900 <= join_row.approx_missing_keys <= 10_000


@pytest.mark.query("approx_distinct_rollup")
def test_rollup(answer, data_dir):
    sql = with_views(
        "SELECT shipping_limit_date, order_id, product_id, seller_id FROM typed_order_items"
    )
    ids_by_period = defaultdict(list)
    for timestamp, *ids in run_sql(data_dir, sql)[1]:
        for period in (
            (f"{timestamp:%Y-%m}", f"{timestamp:%Y}", "all") if timestamp else ()
        ):
            ids_by_period[period].append(ids)
    assert sorted(row[:2] for row in answer.rows) == sorted(
        (period, len(ids)) for period, ids in ids_by_period.items()
    )
    for period, _, *estimates in answer.rows:
        assert all(map(is_close_count, estimates, zip(*ids_by_period[period])))
