"""Referential integrity metrics for foreign keys.

Child and parent keys are unioned and grouped by key instead of joined. Partial aggregation reduces a hot key
to one row per task, and all relations share a single shuffle. A null child key is always an orphan, even if
the parent contains a null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import explode_rows
from cupel.functions.sql import identifier, literal
from cupel.functions.text import lower_trim
from cupel.operators.joins import skew_safe_join
from cupel.runtime import union_all
from cupel.specs import ForeignKey


def _parent_ids(relations: Sequence[ForeignKey]) -> dict[tuple[str, str], int]:
    parents = dict.fromkeys(
        (relation.parent, relation.parent_column) for relation in relations
    )
    return {parent: index for index, parent in enumerate(parents)}


def _stack_keys(
    df: DataFrame, column: str, parent_id: int, relation_id: int
) -> DataFrame:
    key_expr = f"string({identifier(column)}) AS key_value"
    return df.selectExpr(
        f"{parent_id} AS parent_id", key_expr, f"{relation_id} AS relation_id"
    )


def _parent_keys(
    tables: Mapping[str, DataFrame], relations: Sequence[ForeignKey]
) -> DataFrame:
    """Union the keys of all parent tables, tagged with a ``relation_id`` of -1."""
    parents = _parent_ids(relations).items()
    return union_all(
        _stack_keys(tables[name], column, index, -1)
        for (name, column), index in parents
    )


def _key_usage(
    tables: Mapping[str, DataFrame], relations: Sequence[ForeignKey]
) -> DataFrame:
    """Return ``parent_id, key_value, is_missing`` per key, plus a child row count ``rows_<i>`` for each relation."""
    parent_ids = _parent_ids(relations)
    child_key_dfs = [
        _stack_keys(
            tables[relation.child],
            relation.column,
            parent_ids[relation.parent, relation.parent_column],
            i,
        )
        for i, relation in enumerate(relations)
    ]
    grouped_keys = union_all([_parent_keys(tables, relations), *child_key_dfs]).groupBy(
        "parent_id", "key_value"
    )
    return grouped_keys.agg(
        F.expr("key_value IS NULL OR min(relation_id) >= 0 AS is_missing"),
        *(
            F.expr(f"count_if(relation_id = {index}) AS rows_{index}")
            for index in range(len(relations))
        ),
    )


def _per_relation(relations: Sequence[ForeignKey], **templates: str) -> Column:
    """Generate one row per relation.

    ``templates`` are SQL expressions over ``_key_usage``, where ``{rows}`` is the relation's row count column.
    """
    return explode_rows(
        {
            "child_table": literal(relation.child),
            "child_column": literal(relation.column),
            "parent_table": literal(relation.parent),
            **{
                name: template.format(rows=f"rows_{index}")
                for name, template in templates.items()
            },
        }
        for index, relation in enumerate(relations)
    )


def key_coverage(
    tables: Mapping[str, DataFrame], relations: Sequence[ForeignKey]
) -> DataFrame:
    """Return ``child_table, child_column, parent_table, n_keys, missing_keys, missing_rows`` for each relation.

    Keys are the child's distinct values, with null counted once. Child and parent columns must have the same type.
    """
    metrics = _per_relation(
        relations,
        n_keys="count_if({rows} > 0)",
        missing_keys="count_if(is_missing AND {rows} > 0)",
        missing_rows="coalesce(sum({rows}) FILTER (WHERE is_missing), 0)",
    )
    return _key_usage(tables, relations).select(metrics)


def orphan_counts(
    tables: Mapping[str, DataFrame], relations: Sequence[ForeignKey]
) -> DataFrame:
    """Count child rows without a parent, returning ``child_table, child_column, parent_table, orphan_rows``."""
    orphan_rows = F.col("missing_rows").alias("orphan_rows")
    return key_coverage(tables, relations).select(
        "child_table", "child_column", "parent_table", orphan_rows
    )


def orphaned_keys(
    tables: Mapping[str, DataFrame], relations: Sequence[ForeignKey]
) -> DataFrame:
    """Return ``child_table, child_column, key_value, n_rows, repairable`` for each key without a parent.

    A key is repairable if it matches a parent key after both are trimmed and lowercased.
    """
    missing_df = _key_usage(tables, relations).filter("is_missing")
    clean_key = lower_trim(F.col("key_value")).alias("tidy_key")
    orphans_df = missing_df.select(
        "parent_id", "key_value", clean_key, _per_relation(relations, n_rows="{rows}")
    )
    lookup_df = (
        _parent_keys(tables, relations)
        .select("parent_id", clean_key)
        .distinct()
        .withColumn("found", F.lit(True))
    )
    return skew_safe_join(
        orphans_df.filter(F.col("n_rows") > 0), lookup_df, ["parent_id", "tidy_key"]
    ).select(
        "child_table",
        "child_column",
        "key_value",
        "n_rows",
        F.col("found").isNotNull().alias("repairable"),
    )


def key_membership(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return each distinct non-null ``key`` with one boolean membership column per table, named as in ``tables``."""
    keys_df = union_all(
        df.select(key, F.lit(index).alias("source"))
        for index, df in enumerate(tables.values())
    )
    flags = [
        F.bool_or(F.col("source") == index).alias(name)
        for index, name in enumerate(tables)
    ]
    return keys_df.filter(F.col(key).isNotNull()).groupBy(key).agg(*flags)
