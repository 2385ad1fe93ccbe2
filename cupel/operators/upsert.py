"""Upsert versioned changes into a table, and preview the resulting differences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import explode_rows
from cupel.functions.sql import identifier, literal
from cupel.operators.collapse import get_latest_per_key
from cupel.operators.joins import salted_join


def effective_changes(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return the latest change per key, unless ``target_df`` already has the same or a newer version.

    ``_is_insert`` flags new keys. Both tables must have ``version_cols``, and a target row with a null version is
    older than any change. Only versions are compared, so applying changes is idempotent and order-independent.
    """
    latest_df = get_latest_per_key(changes_df, keys, version_cols)
    matched_df = salted_join(
        target_df.select(*keys, *version_cols),
        changes_df.select(*keys).distinct(),
        keys,
        "left_semi",
    )
    versions_df = matched_df.groupBy(*keys).agg(
        F.max(F.struct(*version_cols)).alias("_held")
    )
    joined_df = latest_df.join(versions_df, list(keys), "left").withColumn(
        "_is_insert", F.col("_held").isNull()
    )
    return joined_df.filter(
        F.col("_is_insert") | (F.struct(*version_cols) > F.col("_held"))
    ).drop("_held")


def replace_by_key(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df``, replacing all rows of each matching key and inserting new keys."""
    unchanged_df = salted_join(target_df, updates_df.select(*keys), keys, "left_anti")
    return unchanged_df.unionByName(updates_df, allowMissingColumns=True)


def value_changes(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``*keys, column_name, old_value, new_value, is_new`` for each changed value, using null-safe equality.

    Both tables must have one row per key, and ``columns`` must share a type. Keys only in ``old_df`` are ignored.
    """
    old_values_df = old_df.select(*keys, F.struct(*columns).alias("_old"))
    cells = explode_rows(
        {
            "column_name": literal(name),
            "old_value": f"_old.{identifier(name)}",
            "new_value": identifier(name),
        }
        for name in columns
    )
    joined_df = new_df.join(old_values_df, list(keys), "left").select(
        *keys, cells, F.col("_old").isNull().alias("is_new")
    )
    return joined_df.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
