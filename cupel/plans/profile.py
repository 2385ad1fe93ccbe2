"""Data profiling for related tables: row counts, duplicate keys, nulls, orphans, distributions and timestamps."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.sql import array_of, identifier, literal
from cupel.operators.keys import excess_rows
from cupel.operators.profiling import percentage, value_distribution
from cupel.operators.relations import orphan_counts
from cupel.runtime import (
    create_literal_df,
    materialize_with_metrics,
    run_concurrently,
    union_all,
)
from cupel.sources.text_tables import TextTables
from cupel.specs import Dataset, TableSpec

log = logging.getLogger(__name__)

_FINDING_TYPE = "struct<table_name string, check_name string, subject string, n bigint, pct double, ts string>"


def profile_folder(spark: SparkSession, raw_dir: str, dataset: Dataset) -> DataFrame:
    """Run ``profile_tables`` on a folder of raw CSV files, treating empty and unparseable values as null."""
    return profile_tables(
        spark, TextTables.from_csv(spark, raw_dir, dataset).typed, dataset
    )


def profile_tables(
    spark: SparkSession, read_table: Callable[[str], DataFrame], dataset: Dataset
) -> DataFrame:
    """Profile the typed tables from ``read_table``, returning ``table_name, check_name, subject, n, pct, ts`` per finding.

    The checks are ``rows``; ``duplicates`` (rows in excess of one per declared key); ``nulls`` per column that
    has any; ``orphans`` per relation; ``earliest`` and ``latest`` per timestamp column of the tables in
    ``time_ranges``; and the dataset's distribution and ordering checks under their configured names.

    Each table is scanned once. That pass computes every check that needs no shuffle and materializes the few
    columns that the remaining checks group by.
    """

    def scan(spec: TableSpec) -> tuple[str, DataFrame | None]:
        df = read_table(spec.name)
        log.info("%s: %s", spec.name, df.schema.simpleString())
        findings = F.expr(
            f"to_json({array_of(_scan_checks(df, spec, dataset))}) AS findings"
        )
        if group_cols := _grouped_columns(spec, dataset):
            materialized_df, metrics = materialize_with_metrics(
                df, findings, keep=group_cols
            )
            return metrics["findings"], materialized_df
        return df.select(findings).first().findings, None

    findings_json, materialized_dfs = zip(
        *run_concurrently(spark, scan, dataset.tables)
    )
    json_df = create_literal_df(spark, zip(findings_json), "findings string")
    findings = json_df.select(
        F.explode(F.from_json("findings", f"array<{_FINDING_TYPE}>")).alias("finding")
    )
    findings = union_all(
        [
            findings.dropna(),
            *_grouping_checks(dict(zip(dataset.names, materialized_dfs)), dataset),
        ]
    )
    return findings.select("finding.*").withColumn(
        "ts", F.col("ts").cast("timestamp_ntz")
    )


def _grouped_columns(spec: TableSpec, dataset: Dataset) -> list[str]:
    referenced_cols = {
        *((relation.child, relation.column) for relation in dataset.relations),
        *((relation.parent, relation.parent_column) for relation in dataset.relations),
        *((check.table, check.column) for check in dataset.distributions),
    }
    return sorted(
        {
            *spec.key,
            *(column for table, column in referenced_cols if table == spec.name),
        }
    )


def _scan_checks(df: DataFrame, spec: TableSpec, dataset: Dataset) -> Iterator[str]:
    """Yield SQL aggregates for the checks that need no shuffle. The ``nulls`` finding is null if a column has none."""
    table = literal(spec.name)
    yield _finding(table, "rows", n="count(*)")
    for name in df.columns:
        n_null = f"count_if({identifier(name)} IS NULL)"
        null_finding = _finding(
            table, "nulls", literal(name), n=n_null, pct=percentage(n_null, "count(*)")
        )
        yield f"if({n_null} > 0, {null_finding}, NULL)"
    if spec.name in dataset.time_ranges:
        for name in spec.columns_of_type("timestamp"):
            yield _finding(
                table, "earliest", literal(name), ts=f"min({identifier(name)})"
            )
            yield _finding(
                table, "latest", literal(name), ts=f"max({identifier(name)})"
            )
    for check in dataset.orderings:
        if check.table == spec.name:
            is_out_of_order = f"{identifier(check.later)} < {identifier(check.earlier)}"
            yield _finding(table, check.check_name, n=f"count_if({is_out_of_order})")


def _grouping_checks(
    tables: Mapping[str, DataFrame], dataset: Dataset
) -> Iterator[DataFrame]:
    def select_finding(df: DataFrame, finding_expr: str) -> DataFrame:
        return df.selectExpr(f"{finding_expr} AS finding")

    if key_dfs := {
        spec.name: tables[spec.name].select(*spec.key)
        for spec in dataset.tables
        if spec.key
    }:
        yield select_finding(
            excess_rows(key_dfs), _finding("table_name", "duplicates", n="n_excess")
        )
    for check in dataset.distributions:
        counts = value_distribution(tables[check.table], check.column)
        yield select_finding(
            counts, _finding(literal(check.table), check.check_name, "value", n="n")
        )
    if dataset.relations:
        counts = orphan_counts(tables, dataset.relations)
        yield select_finding(
            counts, _finding("child_table", "orphans", "child_column", n="orphan_rows")
        )


def _finding(
    table: str,
    check_name: str,
    subject: str = "'*'",
    n: str = "NULL",
    pct: str = "NULL",
    ts: str = "NULL",
) -> str:
    """Build the SQL struct expression for one finding.

    All arguments except ``check_name`` are SQL expressions. The default subject is the whole table.
    """
    return f"CAST(struct({table}, {literal(check_name)}, {subject}, {n}, {pct}, {ts}) AS {_FINDING_TYPE})"
