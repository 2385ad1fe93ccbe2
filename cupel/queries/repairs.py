"""Queries that repair unparseable values and broken foreign key references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.marketplace import MARKETPLACE, ORDER_ITEMS, FORMAT_REPAIRS
from cupel.operators.repair import propose_repairs
from cupel.operators.stacking import union_reports
from cupel.plans.quarantine import repair_rows
from cupel.queries import inputs
from cupel.queries.duckdb_views import typed, typed_columns, union


def unreadable_value_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unparseable values and propose repairs for formatting issues such as decimal commas or units."""
    tables = inputs.extract(spark, data_dir)
    types = {spec.name: spec.types for spec in MARKETPLACE.tables if spec.types}
    return union_reports(
        {
            name: propose_repairs(tables.text(name), types[name], FORMAT_REPAIRS)
            for name in types
        }
    )


def _respelled(column: str) -> str:
    branches = []
    for rule in FORMAT_REPAIRS[column]:
        replacement = rule.replacement.replace("$", "\\")
        expr = f"regexp_replace({column}, '^(?:{rule.pattern})$', '{replacement}')"
        branches.append(
            f"WHEN {column} SIMILAR TO '{rule.pattern}' THEN {{'text': {expr}, 'method': '{rule.name}'}}"
        )
    return f"(CASE {' '.join(branches)} END)"


UNREADABLE_VALUE_REPAIR_SQL = union(
    f"""SELECT '{spec.name}' AS table_name, '{name}' AS column_name, {name} AS raw_value, '{data_type}' AS data_type,
               n_rows, if({typed("repair.text", data_type)} IS NULL, NULL, repair.text) AS repaired_value,
               if(repaired_value IS NULL, NULL, repair.method) AS method
        FROM (SELECT {name}, count(*) AS n_rows, {_respelled(name)} AS repair FROM raw_{spec.name}
              WHERE {name} IS NOT NULL AND {typed(name, data_type)} IS NULL GROUP BY 1)"""
    for spec in MARKETPLACE.tables
    for name, data_type in spec.types.items()
)


def order_items_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order items, typed, with malformed amounts and padded or uppercase foreign keys repaired."""
    return repair_rows(inputs.extract(spark, data_dir), ORDER_ITEMS.name)


_REPAIRED_ITEM_TEXT = {
    **{
        name: f"if({typed(f'{_respelled(name)}.text', data_type)} IS NULL, NULL, {_respelled(name)}.text)"
        for name, data_type in ORDER_ITEMS.types.items()
    },
    **{
        f"{parent}_id": f"""(
            SELECT min(p.{parent}_id) FROM raw_{parent}s p
            WHERE lower(trim(p.{parent}_id, ' ')) = lower(trim(i.{parent}_id, ' '))
            HAVING count(DISTINCT p.{parent}_id) = 1)"""
        for parent in ("order", "product", "seller")
    },
}

ORDER_ITEMS_REPAIR_SQL = f"""
    SELECT {typed_columns(ORDER_ITEMS)}, nullif(concat_ws(',',
        {", ".join(f"if(r.{name} <> original.{name}, '{name}', NULL)" for name in ORDER_ITEMS.columns)}
    ), '') AS repaired_columns
    FROM (SELECT {", ".join(f"coalesce({expr}, i.{name}) AS {name}" for name, expr in _REPAIRED_ITEM_TEXT.items())},
                 i AS original
          FROM raw_order_items i) r
"""
