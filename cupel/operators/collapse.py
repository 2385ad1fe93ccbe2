"""Aggregate or deduplicate to one row per key. All functions pre-aggregate before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import all_not_null, pushdown_barrier


def group_mean(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Return the mean of each column per key. Duplicate rows are included; nulls are ignored per column."""
    return df.groupBy(*keys).agg(*(F.mean(name).alias(name) for name in columns))


def group_mode(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Return the most frequent tuple of ``columns`` per key, breaking ties in ascending order with nulls first."""
    return merge_partial_aggregates(
        partial_aggregate(df, keys, [], columns), keys, [], columns
    )


def collapse_to_key(
    df: DataFrame,
    keys: Sequence[str],
    mean_cols: Sequence[str],
    mode_cols: Sequence[str],
) -> DataFrame:
    """Compute ``group_mean`` and ``group_mode`` for each non-null key in one scan, without a join."""
    agg_df = merge_partial_aggregates(
        partial_aggregate(df, keys, mean_cols, mode_cols), keys, mean_cols, mode_cols
    )
    return agg_df.select(pushdown_barrier(agg_df.columns)).filter(all_not_null(keys))


def partial_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    mean_cols: Sequence[str],
    mode_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute ``n_rows`` and the sums and counts of ``mean_cols`` for each key and ``mode_cols`` tuple.

    This is the first stage of ``collapse_to_key``. The aggregates are additive, so it also supports streaming.
    """
    sums = [F.sum(name).alias(f"_sum_{name}") for name in mean_cols]
    counts = [F.count(name).alias(f"_count_{name}") for name in mean_cols]
    return df.groupBy(*keys, *mode_cols).agg(
        F.count("*").alias("n_rows"), *sums, *counts, *extra_aggs
    )


def merge_partial_aggregates(
    partial_df: DataFrame,
    keys: Sequence[str],
    mean_cols: Sequence[str],
    mode_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Merge partial aggregates into one row per key, including null keys. ``extra_aggs`` apply to ``partial_df``."""
    means = [
        F.try_divide(F.sum(f"_sum_{name}"), F.sum(f"_count_{name}")).alias(name)
        for name in mean_cols
    ]
    mode = F.min(F.struct(-F.col("n_rows"), *mode_cols))
    return partial_df.groupBy(*keys).agg(
        *means, *(mode[name].alias(name) for name in mode_cols), *extra_aggs
    )


def merge_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate to one row per non-null key, taking the minimum non-null value of each other column."""
    min_aggs = [F.min(name).alias(name) for name in df.columns if name not in keys]
    valid_df = df.filter(all_not_null(keys))
    return valid_df.groupBy(*keys).agg(*min_aggs) if min_aggs else valid_df.distinct()


def min_by_columns(columns: Sequence[str], *sort_keys: Column) -> list[Column]:
    """Return aggregates that take all ``columns`` from the row with the smallest ``sort_keys`` in each group."""
    min_row = F.min(F.struct(F.struct(*sort_keys).alias("_preference"), *columns))
    return [min_row[name].alias(name) for name in columns]


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each non-null key. Supports streaming."""
    cols = [name for name in df.columns if name not in keys]
    latest = F.max(
        F.struct(*order_by, *(name for name in cols if name not in order_by))
    )
    return (
        df.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(*(latest[name].alias(name) for name in cols), *extra_aggs)
    )
