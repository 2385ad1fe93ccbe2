"""Exact data profiling: row counts, nulls, ranges, distributions and formats."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import explode_rows, quoted_col
from cupel.functions.json_lines import json_kind, top_level_fields
from cupel.functions.sql import array_of, identifier, literal
from cupel.functions.text import shape
from cupel.operators.medians import group_medians
from cupel.operators.stacking import StackedColumns
from cupel.runtime import create_literal_df, union_all


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name, n_rows`` for each table, counting all tables in one stage."""
    rows = union_all(
        df.selectExpr(f"{index} AS table_id", "1 AS n")
        for index, df in enumerate(tables.values())
    )
    zero_counts = rows.sparkSession.range(0, len(tables), numPartitions=1).selectExpr(
        "int(id)", "0"
    )
    table_name = F.expr(f"{array_of(map(literal, tables))}[table_id] AS table_name")
    return (
        rows.union(zero_counts)
        .groupBy("table_id")
        .agg(table_name, F.sum("n").alias("n_rows"))
        .drop("table_id")
    )


def table_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name, column_name, position, data_type, n_rows`` for every column, including in empty tables."""
    table_counts = row_counts(tables)
    column_metadata = [
        (table, name, position, data_type.removesuffix("_ntz"))
        for table, df in tables.items()
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    schema = "table_name string, column_name string, position int, data_type string"
    return create_literal_df(table_counts.sparkSession, column_metadata, schema).join(
        table_counts, "table_name"
    )


def percentage(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio of counts as a percentage, rounded half up to two decimals using integer arithmetic."""
    return f"(20000 * {numerator} + {denominator}) DIV greatest(2 * {denominator}, 1) / 100"


def null_profile(df: DataFrame) -> DataFrame:
    """Return ``column_name, n_null, null_pct`` for columns with at least one null, by descending null count."""
    counts = explode_rows(
        {
            "column_name": literal(name),
            "n_null": f"count_if({identifier(name)} IS NULL)",
            "n_rows": "count(*)",
        }
        for name in df.columns
    )
    profile = (
        df.select(counts)
        .filter("n_null > 0")
        .withColumn("null_pct", F.expr(percentage("n_null", "n_rows")))
    )
    return profile.drop("n_rows").orderBy(F.desc("n_null"), "column_name")


def value_distribution(
    df: DataFrame, column: str, order: Literal["count", "value"] | None = None
) -> DataFrame:
    """Return value counts as ``value, n``, including null, optionally sorted by descending count or by value."""
    counts = df.groupBy(quoted_col(column).alias("value")).agg(F.count("*").alias("n"))
    return (
        counts.orderBy({"count": [F.desc("n"), "value"], "value": ["value"]}[order])
        if order
        else counts
    )


def column_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name, min_value, max_value`` for columns of the same type, ignoring nulls."""
    ranges = explode_rows(
        {
            "column_name": literal(name),
            "min_value": f"min({identifier(name)})",
            "max_value": f"max({identifier(name)})",
        }
        for name in columns
    )
    return df.select(ranges)


def count_violations(start_col: str, end_col: str) -> Column:
    """Build the ``n_violations`` aggregate, counting rows where ``end_col < start_col``. Nulls are ignored."""
    return F.count_if(F.col(end_col) < F.col(start_col)).alias("n_violations")


def temporal_violations(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Return ``count_violations`` as a single-row DataFrame."""
    return df.agg(count_violations(start_col, end_col))


def count_fallbacks(column: str, default: object) -> Column:
    """Build the ``n_fallback`` aggregate, counting rows where ``column`` equals ``default``."""
    return F.count_if(F.col(column) == F.lit(default)).alias("n_fallback")


def fallback_count(df: DataFrame, column: str, default: object) -> DataFrame:
    """Return ``count_fallbacks`` as a single-row DataFrame."""
    return df.agg(count_fallbacks(column, default))


def null_patterns(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Return ``group_col, pattern, n_rows, share`` for each combination of null columns within each group.

    A pattern has a ``1`` for each non-null column and a ``0`` for each null column.
    """
    pattern = F.concat(
        *(F.when(F.col(name).isNull(), "0").otherwise("1") for name in columns)
    )
    counts = df.groupBy(group_col, pattern.alias("pattern")).agg(
        F.count("*").alias("n_rows")
    )
    return counts.withColumn(
        "share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(group_col))
    )


def top_values(tables: Mapping[str, DataFrame], k: int = 5) -> DataFrame:
    """Return ``table_name, column_name, position, value, n_rows, share`` for each column's ``k`` most frequent values.

    Null counts as a value, and ties resolve to the smaller value. Spark applies the rank limit within each partition
    before the window shuffle, so no single task has to process all distinct values of a column.
    """
    stack = StackedColumns(tables)
    counts = stack.cells.groupBy("column_id", "value").agg(F.count("*").alias("n_rows"))
    rank = F.row_number().over(
        Window.partitionBy("column_id").orderBy(F.desc("n_rows"), "value")
    )
    top_k = stack.named(
        counts.withColumn("position", rank).filter(F.col("position") <= k)
    )
    totals = row_counts(tables).withColumnRenamed("n_rows", "table_rows")
    share = (F.col("n_rows") / F.col("table_rows")).alias("share")
    return top_k.join(totals, "table_name").select(
        "table_name", "column_name", "position", "value", "n_rows", share
    )


def value_patterns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name, column_name, pattern, n_rows, min_length, max_length, example`` for each string format."""
    stack = StackedColumns(tables)
    value = F.col("value")
    patterns = stack.cells.filter(value.isNotNull()).groupBy(
        "column_id", shape(value).alias("pattern")
    )
    return stack.named(
        patterns.agg(
            F.count("*").alias("n_rows"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            F.min(value).alias("example"),
        )
    )


def json_fields(lines: DataFrame, text_col: str, file_col: str) -> DataFrame:
    """Profile the top-level fields of the lines that are JSON objects.

    Returns ``field_name, json_kind, n_lines, n_files, first_file, last_file``.
    """
    fields = lines.select(
        file_col,
        F.explode_outer(top_level_fields(F.col(text_col))).alias("field_name", "value"),
    )
    counts_by_file = fields.groupBy(
        "field_name", json_kind(F.col("value")).alias("json_kind"), file_col
    ).count()
    field_groups = counts_by_file.filter(F.col("field_name").isNotNull()).groupBy(
        "field_name", "json_kind"
    )
    return field_groups.agg(
        F.sum("count").alias("n_lines"),
        F.count("*").alias("n_files"),
        F.min(file_col).alias("first_file"),
        F.max(file_col).alias("last_file"),
    )


def numeric_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute counts, range, mean, sample standard deviation and exact median for each column of numeric tables."""
    stack = StackedColumns(tables, "double")
    value = F.col("value")
    stats = group_medians(
        stack.with_every_column(stack.cells),
        ["column_id"],
        {"median_value": "value"},
        F.count(value).alias("n_values"),
        F.count_if(value == 0).alias("n_zero"),
        F.count_if(value < 0).alias("n_negative"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.mean(value).alias("mean_value"),
        F.stddev_samp(value).alias("stddev_value"),
        few_groups=True,
    )
    return stack.named(stats)
