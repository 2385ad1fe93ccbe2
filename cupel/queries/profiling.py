"""Data profiling queries: row counts, nulls, value distributions, formats, dependencies and drift."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.marketplace import ADDRESS_COLUMNS, MARKETPLACE, ORDERS, PURCHASED_AT
from cupel.operators import profiling
from cupel.operators.conversion import audit_casts, find_unparseable_values
from cupel.operators.dependencies import functional_dependencies, inclusion_dependencies
from cupel.operators.monitoring import volume_anomalies
from cupel.operators.rules import check_rules, suggest_rules
from cupel.operators.stacking import union_reports
from cupel.plans.landing import export_csv
from cupel.plans.order_checks import monthly_drift
from cupel.plans.profile import profile_folder
from cupel.queries import inputs
from cupel.queries.duckdb_views import union, with_views
from cupel.runtime import scratch_path
from cupel.sources.tables import QUALITY

_TYPED = [spec for spec in MARKETPLACE.tables if spec.types]


def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nine raw CSV files: row counts, duplicates, nulls, orphans, distributions and time ranges."""
    raw_dir = scratch_path(spark, "raw")
    export_csv(inputs.extract(spark, data_dir), raw_dir)
    return profile_folder(spark, raw_dir, MARKETPLACE)


_EXCESS_ROWS = union(f"""SELECT '{spec.name}', 'duplicates', '*',
               count(*) - count(DISTINCT [nullif(part, '') FOR part IN [{"::string, ".join(spec.key)}::string]])
        FROM typed_{spec.name}""" for spec in MARKETPLACE.tables if spec.key)
_ORDER_TIME_RANGES = union(
    f"SELECT '{name}' AS column_name, min({name}) AS min_value, max({name}) AS max_value FROM typed_orders"
    for name in ORDERS.types
)

PROFILE_DATASET_SQL = with_views(f"""
    SELECT table_name, 'nulls' AS check_name, column_name AS subject,
           count(*) FILTER (NOT is_readable OR value = '') AS n,
           (20000 * n + count(*)) // (2 * count(*)) / 100 AS pct, CAST(NULL AS timestamp) AS ts
    FROM all_cells GROUP BY table_name, column_name HAVING n > 0
    UNION ALL
    SELECT 'orders', unnest(['earliest', 'latest']), column_name, NULL, NULL, unnest([min_value, max_value])
    FROM ({_ORDER_TIME_RANGES})
    UNION ALL
    SELECT *, NULL, NULL FROM (
        SELECT DISTINCT table_name, 'rows', '*', n_rows FROM all_columns
        UNION ALL {_EXCESS_ROWS}
        UNION ALL SELECT child_table, 'orphans', child_column,
                         CAST(sum(if(is_missing OR key_value = '', n_rows, 0)) AS bigint)
                  FROM foreign_keys GROUP BY child_table, child_column
        UNION ALL SELECT 'orders', 'status', nullif(order_status, ''), count(*) FROM raw_orders GROUP BY 3
        UNION ALL SELECT 'order_reviews', 'score', review_score::string, count(*) FROM typed_order_reviews GROUP BY 3
        UNION ALL SELECT 'orders', 'delivered_before_purchase', '*', count(*) FROM typed_orders
                  WHERE order_delivered_customer_date < order_purchase_timestamp)
""")


def typed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema and row count of every table after casting."""
    tables = inputs.extract(spark, data_dir)
    return profiling.table_summary(
        {name: tables.typed(name) for name in MARKETPLACE.names}
    )


TYPED_SCHEMAS_SQL = with_views("SELECT * FROM all_columns")


def source_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage for each source column that contains nulls before casting."""
    tables = inputs.extract(spark, data_dir).texts()
    return union_reports(
        {name: profiling.null_profile(df) for name, df in tables.items()}
    )


SOURCE_NULLS_SQL = with_views("""
    SELECT table_name, column_name, count(*) - count(value) AS n_null,
           (20000 * n_null + count(*)) // (2 * count(*)) / 100 AS null_pct
    FROM all_cells GROUP BY table_name, column_name HAVING n_null > 0
""")


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per order status, most frequent first."""
    return profiling.value_distribution(
        inputs.extract(spark, data_dir).text(ORDERS.name), "order_status", "count"
    )


ORDER_STATUS_COUNTS_SQL = (
    "SELECT order_status AS value, count(*) AS n FROM raw_orders GROUP BY 1"
)


def order_time_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum of each order timestamp column."""
    return profiling.column_ranges(
        inputs.extract(spark, data_dir).typed(ORDERS.name), list(ORDERS.types)
    )


ORDER_TIME_RANGES_SQL = with_views(_ORDER_TIME_RANGES)


def conversion_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls that casting would introduce in each typed column, without writing any data."""
    tables = inputs.extract(spark, data_dir)
    return union_reports(
        {spec.name: audit_casts(tables.text(spec.name), spec.types) for spec in _TYPED}
    )


CONVERSION_DRY_RUN_SQL = with_views("""
    SELECT table_name, column_name, data_type, n_rows - count(value) AS nulls_before,
           n_rows - count(*) FILTER (is_readable) AS nulls_after, nulls_after - nulls_before AS new_nulls
    FROM all_columns LEFT JOIN all_cells USING (table_name, column_name, data_type)
    WHERE data_type <> 'string' GROUP BY table_name, column_name, data_type, n_rows
""")


def cast_failure_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw values that fail to cast, so the source data or the casting rules can be fixed."""
    tables = inputs.extract(spark, data_dir)
    return union_reports(
        {
            spec.name: find_unparseable_values(tables.text(spec.name), spec.types)
            for spec in _TYPED
        }
    )


CAST_FAILURE_VALUES_SQL = with_views("""
    SELECT table_name, column_name, value AS raw_value, data_type, count(*) AS n_rows
    FROM all_cells WHERE value IS NOT NULL AND NOT is_readable GROUP BY ALL
""")


def numeric_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, min, max, mean, standard deviation and exact median for every numeric column."""
    tables = inputs.extract(spark, data_dir)
    numeric_columns = {
        spec.name: spec.columns_of_type("int", "double") for spec in MARKETPLACE.tables
    }
    numeric_dfs = {
        table: tables.typed(table).select(columns)
        for table, columns in numeric_columns.items()
        if columns
    }
    return profiling.numeric_stats(numeric_dfs)


NUMERIC_COLUMN_STATS_SQL = with_views("""
    SELECT table_name, column_name, count(number) AS n_values, count(*) FILTER (number = 0) AS n_zero,
           count(*) FILTER (number < 0) AS n_negative, min(number) AS min_value, max(number) AS max_value,
           avg(number) AS mean_value, stddev_samp(number) AS stddev_value, median(number) AS median_value
    FROM all_columns LEFT JOIN all_cells USING (table_name, column_name, data_type)
    WHERE data_type IN ('int', 'double') GROUP BY table_name, column_name
""")


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent values per column to expose hot keys, placeholders and dominant labels."""
    return profiling.top_values(inputs.extract(spark, data_dir).texts())


FREQUENT_VALUES_SQL = with_views("""
    SELECT table_name, column_name,
           CAST(row_number() OVER (per_column ORDER BY n_rows DESC, value NULLS FIRST) AS int) AS position,
           value, n_rows, n_rows / sum(n_rows) OVER per_column AS share
    FROM (SELECT table_name, column_name, value, count(*) AS n_rows FROM all_cells GROUP BY ALL)
    WINDOW per_column AS (PARTITION BY table_name, column_name) QUALIFY position <= 5
""")


def value_pattern_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string formats in each column that will be cast."""
    tables = inputs.extract(spark, data_dir)
    return profiling.value_patterns(
        {spec.name: tables.text(spec.name).select(*spec.types) for spec in _TYPED}
    )


VALUE_PATTERN_PROFILE_SQL = with_views("""
    SELECT table_name, column_name,
           regexp_replace(regexp_replace(value, '[0-9]+', '9', 'g'), '[A-Za-z]+', 'A', 'g') AS pattern,
           count(*) AS n_rows, CAST(min(length(value)) AS int) AS min_length,
           CAST(max(length(value)) AS int) AS max_length, min(value) AS example
    FROM all_cells WHERE data_type <> 'string' AND value IS NOT NULL GROUP BY 1, 2, 3
""")


def null_patterns_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null patterns across order timestamps by status, to distinguish expected nulls from suspicious ones."""
    orders_df = inputs.extract(spark, data_dir).typed(ORDERS.name)
    return profiling.null_patterns(orders_df, "order_status", list(ORDERS.types))


NULL_PATTERNS_BY_STATUS_SQL = with_views(f"""
    SELECT order_status, {" || ".join(f"if({name} IS NULL, '0', '1')" for name in ORDERS.types)} AS pattern,
           count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY order_status) AS share
    FROM typed_orders GROUP BY 1, 2
""")


def dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check functional dependencies among zip, city and state to show how much aggregating by key would overwrite."""
    tables = inputs.extract(spark, data_dir)
    return union_reports(
        {
            name: functional_dependencies(tables.typed(name), columns)
            for name, columns in ADDRESS_COLUMNS.items()
        }
    )


DEPENDENCY_VIOLATIONS_SQL = with_views(
    union(
        f"""SELECT '{name}' AS table_name, '{a}' AS determinant, '{b}' AS dependent,
                   CAST(coalesce(sum(size), 0) AS bigint) AS n_rows, count(*) AS n_keys,
                   count(*) FILTER (n_values > 1) AS n_ambiguous_keys,
                   CAST(coalesce(sum(size - largest), 0) AS bigint) AS n_minority_rows
            FROM (SELECT sum(n) AS size, max(n) AS largest, count(*) AS n_values
                  FROM (SELECT {a}, {b}, count(*) AS n FROM typed_{name} WHERE {a} IS NOT NULL GROUP BY ALL)
                  GROUP BY {a})"""
        for name, columns in ADDRESS_COLUMNS.items()
        for a, b in permutations(columns, 2)
    )
)


def foreign_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate foreign keys: columns with at least half their distinct values in another table's column."""
    return inclusion_dependencies(inputs.extract(spark, data_dir).texts())


FOREIGN_KEY_DISCOVERY_SQL = with_views("""
    WITH value_sets AS (
        SELECT table_name, column_name, value, count(*) OVER per_column AS size,
               sum(count(*)) OVER per_column AS filled
        FROM all_cells WHERE value IS NOT NULL GROUP BY 1, 2, 3
        WINDOW per_column AS (PARTITION BY table_name, column_name)
    )
    SELECT c.table_name AS child_table, c.column_name AS child_column, p.table_name AS parent_table,
           p.column_name AS parent_column, c.size AS n_child, p.size AS n_parent, count(*) AS n_shared,
           count(*) / c.size AS containment, p.size / p.filled AS parent_uniqueness
    FROM value_sets c JOIN value_sets p ON c.value = p.value AND c.table_name <> p.table_name
    GROUP BY 1, 2, 3, 4, 5, 6, p.filled HAVING containment >= 0.5
""")


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the distributions of order status, review score and payment type."""
    return monthly_drift(inputs.extract(spark, data_dir))


MONTHLY_DISTRIBUTION_DRIFT_SQL = with_views("""
    WITH dated(column_name, happened, value) AS (
        SELECT 'order_status', order_purchase_timestamp, order_status FROM typed_orders
        UNION ALL SELECT 'review_score', review_creation_date, review_score::string FROM typed_order_reviews
        UNION ALL SELECT 'payment_type', order_purchase_timestamp, payment_type
                  FROM raw_order_payments JOIN merged_orders USING (order_id)
    ), shares AS (
        SELECT *, n / sum(n) OVER (PARTITION BY column_name, month_start) AS share,
               dense_rank() OVER (PARTITION BY column_name ORDER BY month_start) AS step
        FROM (SELECT column_name, CAST(date_trunc('month', happened) AS date) AS month_start, value, count(*) AS n
              FROM dated WHERE happened IS NOT NULL GROUP BY ALL)
    )
    SELECT a.column_name, a.month_start, CAST(sum(a.n) AS bigint) AS n_rows,
           lag(a.month_start) OVER (PARTITION BY a.column_name ORDER BY a.step) AS previous_month,
           if(a.step > 1, 1 - sum(least(a.share, coalesce(b.share, 0))), NULL) AS distance
    FROM shares a LEFT JOIN shares b
      ON a.column_name = b.column_name AND a.step = b.step + 1 AND a.value IS NOT DISTINCT FROM b.value
    GROUP BY a.column_name, a.month_start, a.step
""")


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily order counts with a trailing 28-day baseline to detect missing or duplicate loads."""
    orders_df = inputs.extract(spark, data_dir).typed(ORDERS.name)
    return volume_anomalies(
        orders_df, F.col(PURCHASED_AT).cast("date")
    ).withColumnRenamed("day", "purchase_date")


DAILY_VOLUME_ANOMALIES_SQL = with_views("""
    WITH counts AS (
        SELECT CAST(order_purchase_timestamp AS date) AS purchase_date, count(*) AS n FROM typed_orders GROUP BY 1
    ), calendar AS (
        SELECT CAST(unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY)) AS date)
               AS purchase_date
        FROM counts
    ), days AS (
        SELECT purchase_date, coalesce(n, 0) AS n_rows,
               if(count(*) OVER w = 28, avg(coalesce(n, 0)) OVER w, NULL) AS baseline_mean,
               if(count(*) OVER w = 28, stddev_samp(coalesce(n, 0)) OVER w, NULL) AS baseline_stddev
        FROM calendar LEFT JOIN counts USING (purchase_date)
        WINDOW w AS (ORDER BY purchase_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
    )
    SELECT *, CASE WHEN n_rows > baseline_mean + 3 * baseline_stddev THEN 'high'
                   WHEN n_rows < baseline_mean - 3 * baseline_stddev THEN 'low'
                   WHEN baseline_mean IS NOT NULL THEN 'normal' END AS flag
    FROM days
""")


def quality_rule_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and publish validation rules for all nine tables, and count the current rows that violate each."""
    tables = inputs.extract(spark, data_dir).texts()
    return check_rules(
        tables,
        inputs.new_lakehouse(spark).publish(QUALITY, "rules", suggest_rules(tables)),
    )


def quality_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate subsequent order updates against the rules inferred from the full orders extract."""
    rules = suggest_rules(inputs.extract(spark, data_dir).texts(ORDERS.name))
    return check_rules({ORDERS.name: inputs.order_updates(spark, data_dir)}, rules)
