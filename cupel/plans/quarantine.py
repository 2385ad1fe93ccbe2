"""Validate rows against data quality rules and quarantine invalid rows instead of dropping them."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.columns import all_not_null, any_of
from cupel.marketplace import ORDER_ITEMS, FORMAT_REPAIRS
from cupel.operators.conversion import cast_columns
from cupel.operators.duplicates import find_duplicate_keys
from cupel.operators.gates import GateError
from cupel.operators.joins import mark_known, salted_join
from cupel.operators.relations import orphan_counts
from cupel.operators.repair import repair_foreign_keys, repair_values
from cupel.runtime import create_literal_df, materialize_with_metrics, run_concurrently
from cupel.sources.tables import CONSISTENT, QUARANTINE, SILVER, Lakehouse
from cupel.sources.text_tables import TextTables
from cupel.specs import ForeignKey

log = logging.getLogger(__name__)

VALID_ITEMS = "valid_order_items"
INVALID_ITEMS = "invalid_order_items"


@dataclass(frozen=True)
class ValidationReport:
    rows_passed: int
    rows_quarantined: int
    rows_per_rule: Mapping[str, int]


def validate_items(lake: Lakehouse, tables: TextTables) -> ValidationReport:
    """Validate order items against all rules at once.

    Valid rows are cast and written to Silver. Invalid rows are quarantined with their raw strings and a
    comma-separated ``reasons`` column, so they can be corrected and reloaded.
    """
    spec = ORDER_ITEMS
    raw_df = tables.text(spec.name)
    items = cast_columns(
        raw_df.withColumn("_text", F.struct(*spec.columns)), spec.types
    )
    items = salted_join(items, find_duplicate_keys(items, spec.key), spec.key)
    rules = {
        "null_key": ~all_not_null(spec.key),
        "duplicate_key": F.col("n_key_rows").isNotNull(),
        "unreadable": any_of(
            F.col(name).isNull() & F.col("_text")[name].isNotNull()
            for name in spec.types
        ),
        "negative_amount": F.least("price", "freight_value") < 0,
    }
    for parent in ("order", "product", "seller"):
        items = mark_known(
            items,
            tables.text(f"{parent}s"),
            f"{parent}_id",
            f"_{parent}_known",
            source=raw_df,
        )
        rules[f"unknown_{parent}"] = ~F.col(f"_{parent}_known")

    failed_rules = F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    flagged_df, violation_counts = materialize_with_metrics(
        items.select("_text.*", failed_rules.alias("reasons")),
        *(
            F.expr(f"count_if(find_in_set('{name}', reasons) > 0) AS {name}")
            for name in rules
        ),
    )
    valid_df = cast_columns(
        flagged_df.filter("reasons = ''").drop("reasons"), spec.types
    )
    invalid_df = flagged_df.filter("reasons <> ''")
    report = ValidationReport(
        lake.replace(SILVER, VALID_ITEMS, valid_df),
        lake.replace(QUARANTINE, INVALID_ITEMS, invalid_df),
        violation_counts,
    )
    log.info("order_items: %s", report)
    return report


def repair_rows(tables: TextTables, table_name: str) -> DataFrame:
    """Repair known alternate formats and foreign key typos, then cast the table, so fewer rows are quarantined.

    ``repaired_columns`` is a comma-separated list of the columns changed in each row, or null if none changed.
    """
    spec = tables.dataset[table_name]
    raw_df = tables.text(table_name)
    df = raw_df.withColumn("_before", F.struct(*spec.columns))
    df = repair_values(df, spec.types, FORMAT_REPAIRS)
    for relation in tables.dataset.relations:
        if relation.child == table_name:
            df = repair_foreign_keys(
                df,
                relation.column,
                tables.text(relation.parent),
                relation.parent_column,
                source=raw_df,
            )
    change_exprs = [
        f"if({column} <> _before.{column}, '{column}', NULL)" for column in spec.columns
    ]
    repaired_df = df.selectExpr(
        *spec.columns,
        f"nullif(concat_ws(',', {', '.join(change_exprs)}), '') AS repaired_columns",
    )
    return cast_columns(repaired_df, spec.types)


@dataclass(frozen=True)
class CleanupReport:
    """Orphan removal counts: ``n_direct`` rows never had a parent; ``n_cascaded`` rows had their parent removed."""

    table: str
    n_rows: int
    n_kept: int
    n_direct: int
    n_cascaded: int


def cleanup_frame(spark: SparkSession, reports: Sequence[CleanupReport]) -> DataFrame:
    schema = "table_name string, n_rows bigint, n_kept bigint, n_direct bigint, n_cascaded bigint"
    return create_literal_df(spark, map(astuple, reports), schema)


def remove_orphans(
    lake: Lakehouse, tables: TextTables, relations: Sequence[ForeignKey]
) -> list[CleanupReport]:
    """Write a referentially consistent copy of each child table and quarantine the removed rows.

    Parents are cleaned before their children, so removals cascade. Rows in a referenced table are also removed
    if the referenced key is null. Referential integrity of the written tables is verified at the end.
    """
    current_dfs = tables.texts(
        *{name for relation in relations for name in (relation.child, relation.parent)}
    )
    flagged_dfs = {
        name: df.withColumn("_removal", F.lit(None).cast("string"))
        for name, df in current_dfs.items()
    }

    def clean_table(name: str) -> CleanupReport:
        reason = F.col("_removal")
        flagged_dfs[name], counts = materialize_with_metrics(
            _mark_removals(current_dfs[name], name, flagged_dfs, relations),
            F.count("*").alias("n_rows"),
            F.count_if(reason.isNull()).alias("n_kept"),
            *(
                F.count_if(reason == cause).alias(f"n_{cause}")
                for cause in ("direct", "cascaded")
            ),
        )
        current_dfs[name] = lake.publish(
            CONSISTENT, name, flagged_dfs[name].filter(reason.isNull()).drop("_removal")
        )
        lake.replace(
            QUARANTINE, f"orphaned_{name}", flagged_dfs[name].filter(reason.isNotNull())
        )
        return CleanupReport(name, **counts)

    reports = []
    for level in _topological_levels(relations):
        reports += run_concurrently(lake.spark, clean_table, level)
    if (
        remaining_orphans := orphan_counts(current_dfs, relations)
        .filter(F.col("orphan_rows") > 0)
        .collect()
    ):
        raise GateError(f"orphans remain after the cleanup: {remaining_orphans}")
    return reports


def _mark_removals(
    df: DataFrame,
    table_name: str,
    flagged_dfs: Mapping[str, DataFrame],
    relations: Sequence[ForeignKey],
) -> DataFrame:
    """Add a ``_removal`` column: ``direct`` or ``cascaded`` for rows to remove, otherwise null."""
    joined_df, parent_kept_flags = df, []
    for index, relation in enumerate(
        relation for relation in relations if relation.child == table_name
    ):
        parents = flagged_dfs[relation.parent].groupBy(
            F.col(relation.parent_column).alias(relation.column)
        )
        parents = parents.agg(
            F.bool_or(F.col("_removal").isNull()).alias(f"_survives_{index}")
        )
        joined_df = salted_join(joined_df, parents, [relation.column], source=df)
        parent_kept_flags.append(F.col(f"_survives_{index}"))
    has_null_key = ~all_not_null(
        relation.parent_column
        for relation in relations
        if relation.parent == table_name
    )
    reason = F.when(
        has_null_key | any_of(is_kept.isNull() for is_kept in parent_kept_flags),
        "direct",
    )
    reason = reason.when(any_of(~is_kept for is_kept in parent_kept_flags), "cascaded")
    return joined_df.select(*df.columns, reason.alias("_removal"))


def _topological_levels(relations: Sequence[ForeignKey]) -> list[list[str]]:
    """Group child tables into topological levels, each depending only on earlier levels."""
    children = {relation.child for relation in relations}
    sorter = TopologicalSorter(
        {
            name: {r.parent for r in relations if r.child == name} & children
            for name in children
        }
    )
    sorter.prepare()
    levels = []
    while sorter.is_active():
        levels.append(sorted(sorter.get_ready()))
        sorter.done(*levels[-1])
    return levels
