"""Operators on ordered data: sequence gaps, validity periods, out-of-order timestamps and global row numbers.

A window partitioned only by key would sort a hot key in one task. Each key is therefore split into slices that
are processed in parallel, and only one summary row per slice is sorted across the key.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import all_not_null, pushdown_barrier, explode_rows
from cupel.functions.sql import identifier, literal
from cupel.functions.times import SECONDS_PER_DAY, epoch_seconds, seconds_between
from cupel.operators.joins import skew_safe_join
from cupel.runtime import create_literal_df, materialize


def find_sequence_gaps(
    df: DataFrame, keys: Sequence[str], sequence_col: str, slice_size: int = 2**16
) -> DataFrame:
    """Return ``*keys, gap_start, gap_end`` for each range of numbers missing between 1 and the key's maximum.

    With 32-bit numbers, a slice has at most 65,536 distinct values and a key has at most 32,768 slices.
    """
    valid_df = df.select(pushdown_barrier([*keys, sequence_col])).filter(
        all_not_null(keys) & (F.col(sequence_col) >= 1)
    )
    slices_df = valid_df.groupBy(
        *keys, F.floor(F.col(sequence_col) / slice_size).alias("_slice")
    ).agg(F.sort_array(F.collect_set(sequence_col)).alias("_present"))
    numbers = F.col("_present")
    prev_max = F.lag(F.array_max(numbers), 1, 0).over(
        Window.partitionBy(*keys).orderBy("_slice")
    )

    def build_gap(value: Column, index: Column) -> Column:
        previous = F.coalesce(F.get(numbers, index - 1), F.col("_last_before"))
        return F.struct((previous + 1).alias("gap_start"), (value - 1).alias("gap_end"))

    gaps_df = slices_df.withColumn("_last_before", prev_max).select(
        *keys, F.inline(F.transform(numbers, build_gap))
    )
    return gaps_df.filter(F.col("gap_start") <= F.col("gap_end"))


def value_periods(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    slice_seconds: int = 7 * SECONDS_PER_DAY,
) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive equal values.

    Returns ``*keys, version, <value_col>, valid_from, valid_to, is_current``. ``df`` must have at most one row per
    key and timestamp. Comparisons are null-safe. Periods are contiguous and do not overlap.
    """
    slice_keys = [*keys, "_slice"]
    slice_window = Window.partitionBy(*slice_keys).orderBy("valid_from")
    observations_df = df.select(
        *keys,
        F.floor(epoch_seconds(F.col(time_col)) / slice_seconds)
        .cast("long")
        .alias("_slice"),
        F.col(time_col).alias("valid_from"),
        F.struct(value_col).alias("_state"),
    )
    flagged_df = observations_df.withColumn(
        "_same", F.lag("_state").over(slice_window).eqNullSafe(F.col("_state"))
    )
    runs_df = flagged_df.filter(~F.col("_same")).withColumns(
        {
            "_step": F.row_number().over(slice_window),
            "_ends": F.lead("valid_from").over(slice_window),
        }
    )

    # The first run in a slice may be a continuation of the last run in the previous slice.
    slices_df = runs_df.groupBy(*slice_keys).agg(
        F.count("*").alias("n_runs"),
        F.min_by(F.struct("_state", "valid_from", "_ends"), "_step").alias("opening"),
        F.max_by("_state", "_step").alias("closing"),
    )
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = preceding_window.orderBy(F.desc("_slice"))
    is_continuation = (
        F.lag("closing")
        .over(key_window)
        .eqNullSafe(F.col("opening._state"))
        .cast("int")
    )
    first_change = F.when(F.col("_continued") == 1, F.col("opening._ends")).otherwise(
        F.col("opening.valid_from")
    )
    boundaries_df = slices_df.withColumn("_continued", is_continuation).select(
        *slice_keys,
        "_continued",
        F.sum(F.col("n_runs") - F.col("_continued"))
        .over(preceding_window)
        .alias("_runs_before"),
        F.min(first_change).over(following_window).alias("_next_change"),
    )

    version = (
        F.coalesce("_runs_before", F.lit(0)) + F.col("_step") - F.col("_continued")
    )
    valid_to = F.coalesce("_ends", "_next_change")
    periods_df = skew_safe_join(
        runs_df, boundaries_df, slice_keys, match_nulls=True
    ).filter(F.col("_step") > F.col("_continued"))
    return periods_df.select(
        *keys,
        version.cast("int").alias("version"),
        F.col("_state")[value_col].alias(value_col),
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def find_out_of_order_timestamps(
    df: DataFrame, keep_cols: Sequence[str], timestamp_cols: Sequence[str]
) -> DataFrame:
    """Find pairs of timestamps within a row that violate the order given by ``timestamp_cols``.

    Returns ``*keep_cols, earlier_column, later_column, seconds_early`` for each pair.
    """
    pairs = explode_rows(
        {
            "earlier_column": literal(a),
            "later_column": literal(b),
            "_earlier": identifier(a),
            "_later": identifier(b),
        }
        for a, b in combinations(timestamp_cols, 2)
    )
    seconds_early = (
        F.floor(seconds_between(F.col("_later"), F.col("_earlier")))
        .cast("long")
        .alias("seconds_early")
    )
    violations_df = df.select(*keep_cols, pairs).filter("_later < _earlier")
    return violations_df.select(
        *keep_cols, "earlier_column", "later_column", seconds_early
    )


def number_rows(df: DataFrame, order: Sequence[Column], output_col: str) -> DataFrame:
    """Add a 1-based row number following the total ordering ``order``, without a single-partition sort.

    Rows are range-partitioned and numbered within each partition. Only each partition's size and first ID are
    collected to the driver.
    """
    ranged_df = df.orderBy(*order).withColumns(
        {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    )
    ranged_df = materialize(ranged_df)
    partition_stats = sorted(
        ranged_df.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )
    start_numbers = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = [
        (index, start - first_id)
        for (index, first_id, _), start in zip(partition_stats, start_numbers)
    ]
    joined_df = ranged_df.join(
        create_literal_df(df.sparkSession, offsets, "_range int, _shift bigint"),
        "_range",
    )
    return joined_df.select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias(output_col)
    )
