"""Duplicate key analysis: uniqueness checks, exact versus conflicting duplicates, and candidate key discovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.marketplace import MARKETPLACE, ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS
from cupel.operators import duplicates
from cupel.operators.gates import (
    KeyCountError,
    DuplicateKeyError,
    require_key_count,
    require_unique,
)
from cupel.operators.keys import key_uniqueness, near_keys
from cupel.operators.stacking import union_reports
from cupel.plans.investigation import investigate_duplicates
from cupel.queries import inputs
from cupel.queries.duckdb_views import union, with_views
from cupel.runtime import create_literal_df, run_concurrently
from cupel.sources.tables import BRONZE
from cupel.specs import TableSpec

_KEYED = [spec for spec in MARKETPLACE.tables if spec.key]


def review_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the uniqueness of the declared key and the actual grain of the Bronze reviews."""
    reviews_df = inputs.bronze_lakehouse(spark, data_dir, ORDER_REVIEWS).read(
        BRONZE, ORDER_REVIEWS.name
    )
    return key_uniqueness(reviews_df, [ORDER_REVIEWS.key, ORDER_REVIEWS.grain])


_KEY_COUNTS = """'{0}' AS key_columns, count(*) AS n_rows, count(DISTINCT row({0})) AS n_distinct,
                 n_rows - n_distinct AS n_excess"""

REVIEW_KEY_CHECK_SQL = union(
    f"SELECT {_KEY_COUNTS.format(key)} FROM raw_order_reviews"
    for key in ("review_id", "review_id,order_id")
)


def declared_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct keys and excess rows for each table's declared key."""
    tables = inputs.extract(spark, data_dir)
    return union_reports(
        {
            spec.name: key_uniqueness(tables.text(spec.name), [spec.key])
            for spec in _KEYED
        }
    )


DECLARED_KEY_COUNTS_SQL = union(
    f"SELECT '{spec.name}' AS table_name, {_KEY_COUNTS.format(','.join(spec.key))} FROM raw_{spec.name}"
    for spec in _KEYED
)


def declared_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row and key counts for typed tables that fail the uniqueness check on their declared key."""
    tables = inputs.extract(spark, data_dir)

    def find_violation(spec: TableSpec) -> tuple[str, int, int] | None:
        try:
            require_unique(tables.typed(spec.name), spec.key)
        except DuplicateKeyError as error:
            return spec.name, error.n_rows, error.n_keys
        return None

    violations = filter(None, run_concurrently(spark, find_violation, _KEYED))
    return create_literal_df(
        spark, violations, "table_name string, n_rows bigint, n_keys bigint"
    )


DECLARED_KEY_REFUSALS_SQL = with_views(
    union(f"""SELECT '{spec.name}' AS table_name, count(*) AS n_rows,
                   count(DISTINCT row({",".join(spec.key)})) AS n_keys
            FROM typed_{spec.name} HAVING n_rows <> n_keys""" for spec in _KEYED)
)


def merge_key_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report expected and actual counts for tables that would lose keys if merged to one row per declared key."""
    tables = inputs.extract(spark, data_dir)

    def find_key_count_mismatch(spec: TableSpec) -> tuple[str, int, int] | None:
        try:
            require_key_count(
                tables.typed(spec.name), tables.merged(spec.name), spec.key
            )
        except KeyCountError as error:
            return spec.name, error.expected_keys, error.result_rows
        return None

    mismatches = filter(None, run_concurrently(spark, find_key_count_mismatch, _KEYED))
    return create_literal_df(
        spark, mismatches, "table_name string, expected_keys bigint, result_rows bigint"
    )


MERGE_KEY_LOSSES_SQL = with_views(
    union(
        f"""SELECT '{spec.name}' AS table_name, count(DISTINCT row({",".join(spec.key)})) AS expected_keys,
                   (SELECT count(*) FROM merged_{spec.name}) AS result_rows
            FROM typed_{spec.name} HAVING expected_keys <> (SELECT count(*) FROM merged_{spec.name})"""
        for spec in _KEYED
    )
)


def review_duplicate_investigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each duplicate review ID as exact or conflicting, and flag whether its answer timestamps all match."""
    lake = inputs.bronze_lakehouse(spark, data_dir, ORDER_REVIEWS)
    timestamps_equal = duplicates.all_values_equal("review_answer_timestamp").alias(
        "answer_times_tie"
    )
    return investigate_duplicates(
        lake, ORDER_REVIEWS.name, ORDER_REVIEWS.key, timestamps_equal
    ).groups


REVIEW_DUPLICATE_INVESTIGATION_SQL = """
    SELECT review_id, count(*) AS n_rows, count(DISTINCT r) AS n_variants,
           if(n_variants = 1, 'exact', 'conflicting') AS kind,
           count(DISTINCT row(review_answer_timestamp)) = 1 AS answer_times_tie
    FROM raw_order_reviews r WHERE review_id IS NOT NULL GROUP BY review_id HAVING n_rows > 1
"""


def repeated_item_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each duplicate order item key as exact or conflicting."""
    return duplicates.classify_duplicates(
        inputs.extract(spark, data_dir).text(ORDER_ITEMS.name), ORDER_ITEMS.key
    )


REPEATED_ITEM_KEYS_SQL = with_views("SELECT * FROM repeated_order_items")


def classify_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact and conflicting duplicate keys in each table with a declared key."""
    tables = inputs.extract(spark, data_dir)
    classified = {
        spec.name: duplicates.classify_duplicates(tables.text(spec.name), spec.key)
        for spec in _KEYED
    }
    return duplicates.duplicate_totals(classified)


CLASSIFY_DUPLICATE_KEYS_SQL = with_views(
    union(
        f"""SELECT '{spec.name}' AS table_name, '{kind}' AS kind, count(*) AS n_keys,
                   CAST(coalesce(sum(r.n_rows), 0) AS bigint) AS n_rows
            FROM repeated_{spec.name} r WHERE r.kind = '{kind}'"""
        for spec in _KEYED
        for kind in ("exact", "conflicting")
    )
)


def duplicate_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order item rows with a duplicate declared key."""
    return duplicates.duplicate_rows(
        inputs.extract(spark, data_dir).text(ORDER_ITEMS.name), ORDER_ITEMS.key
    )


DUPLICATE_KEY_ROWS_SQL = """
    SELECT *, count(*) OVER (PARTITION BY order_id, order_item_id) AS n_key_rows FROM raw_order_items
    WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL QUALIFY n_key_rows > 1
"""


def duplicate_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all review rows with a duplicate review ID."""
    return duplicates.duplicate_rows(
        inputs.extract(spark, data_dir).text(ORDER_REVIEWS.name), ORDER_REVIEWS.key
    )


REPEATED_REVIEW_ROWS_SQL = """
    SELECT *, count(*) OVER (PARTITION BY review_id) AS n_key_rows FROM raw_order_reviews
    WHERE review_id IS NOT NULL QUALIFY n_key_rows > 1
"""


def conflict_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the smallest review ID with conflicting duplicates, for manual inspection."""
    return duplicates.conflict_examples(
        inputs.extract(spark, data_dir).text(ORDER_REVIEWS.name), ORDER_REVIEWS.key
    )


CONFLICT_EXAMPLES_SQL = with_views("""
    SELECT * FROM raw_order_reviews
    WHERE review_id = (SELECT min(review_id) FROM repeated_order_reviews WHERE kind = 'conflicting')
""")


def _read_with_signatures(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    df = inputs.extract(spark, data_dir).text(spec.name)
    return duplicates.row_signature(
        df, sorted(duplicates.payload_columns(df, spec.key))
    )


def review_row_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a readable signature and a collision-resistant fingerprint per review row, excluding the review ID."""
    return _read_with_signatures(spark, data_dir, ORDER_REVIEWS).select(
        *ORDER_REVIEWS.grain, "row_signature", "fingerprint"
    )


_SIGNATURES = """array_to_string([coalesce(x, '<<NULL>>') FOR x IN payload], '||') AS row_signature,
    sha256(array_to_string([coalesce(strlen(x) || ':' || x, '-') FOR x IN payload], '')) AS fingerprint"""

REVIEW_ROW_SIGNATURE_SQL = f"""
    SELECT review_id, order_id, {_SIGNATURES}
    FROM (SELECT *, [order_id, review_answer_timestamp, review_comment_message, review_comment_title,
                     review_creation_date, review_score] AS payload FROM raw_order_reviews)
"""


def payment_row_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's key with its payload signature and fingerprint, for change detection between loads."""
    return _read_with_signatures(spark, data_dir, ORDER_PAYMENTS).select(
        *ORDER_PAYMENTS.key, "row_signature", "fingerprint"
    )


PAYMENT_ROW_SIGNATURE_SQL = f"""
    SELECT order_id, payment_sequential, {_SIGNATURES}
    FROM (SELECT *, [payment_installments, payment_type, payment_value] AS payload FROM raw_order_payments)
"""


def candidate_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimal column sets that identify at least 99% of the distinct item, payment and review rows."""
    tables = inputs.extract(spark, data_dir).texts(
        "order_items", "order_payments", "order_reviews"
    )
    return union_reports(
        dict(zip(tables, run_concurrently(spark, near_keys, tables.values())))
    )
