"""Prefix sums and ranks over groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.operators.joins import skew_safe_join
from cupel.runtime import Workspace


def with_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    order: Sequence[str],
    workspace: Workspace,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``value`` within each ``by`` group, including the current row.

    Rows are range-partitioned evenly. Each partition is summed independently and then offset by the total of the
    preceding partitions, so even a skewed group is spread across tasks. Nulls form their own group and sort
    first. Rows that tie on ``order`` are summed in arbitrary order.
    """
    ranged_df = workspace.store(
        df.repartitionByRange(*by, *order).withColumn(
            "_stretch", F.spark_partition_id()
        )
    )
    partition_keys = [*by, "_stretch"]
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = ranged_df.groupBy(*partition_keys).agg(F.sum(value).alias("_total"))
    offsets_df = totals_df.select(
        *partition_keys, F.sum("_total").over(preceding_window).alias("_shift")
    )

    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums_df = ranged_df.withColumn(output_col, F.sum(value).over(running_window))
    joined_df = skew_safe_join(
        local_sums_df, offsets_df, partition_keys, match_nulls=True
    )
    running_total = F.coalesce(
        F.col(output_col) + F.col("_shift"), output_col, "_shift"
    )
    return joined_df.withColumn(output_col, running_total).drop("_stretch", "_shift")


def with_rank(
    df: DataFrame, output_col: str, order: Sequence[str], workspace: Workspace
) -> DataFrame:
    """Add ``output_col``, the 1-based row number when sorted by ``order``."""
    return with_running_total(df, output_col, F.lit(1), order, workspace)
