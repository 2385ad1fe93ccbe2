"""Exact medians for groups of any size.

Spark's ``median`` holds all distinct values of a group in one task's memory. This module instead uses a quantile
sketch to find a *bracket* for each large group: lower and upper bounds on its median. Values outside the
bracket are only counted, and the few strictly inside it are collected and sorted. Each sketch pass reduces the
values in the bracket by a factor of 100, so a trillion-row group takes four passes and small groups need none.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cupel.functions.sql import identifier
from cupel.operators.joins import skew_safe_join
from cupel.runtime import materialize, materialize_with_metrics

MAX_SORTED_VALUES = 50_000
_MAX_BROADCAST_GROUPS = 200_000

# Number of evenly spaced quantile steps read from the sketch. A bracket spans at most four steps, and the rank
# error is at most a fifth of a step at either end, so less than 1% of the values remain in the bracket.
_GRID_STEPS = 500
_GRID_SHARES = ",".join(str(step / _GRID_STEPS) for step in range(_GRID_STEPS + 1))
_SKETCH_ACCURACY = 5 * _GRID_STEPS
_SHRINK_PER_PASS = 100


class _Bracket:
    """Aggregate expressions for the median of ``column``, with each group's bounds stored in the column ``name``."""

    def __init__(self, column: str, name: str) -> None:
        self.name = name
        value = f"nanvl(double({identifier(column)}), NULL)"
        low = f"coalesce({name}[0], double('-inf'))"
        high = f"coalesce({name}[1], double('inf'))"
        inside = f"if({value} > {low} AND {value} < {high}, {value}, NULL)"
        # Project these first, because percentile_approx and collect_list evaluate their arguments without codegen.
        self.columns = {
            f"{name}_value": value,
            f"{name}_low": low,
            f"{name}_high": high,
            f"{name}_inside": inside,
        }
        self.value, self.low, self.high, self.inside = self.columns
        # 1-based ranks of the two middle values, in the group and in the bracket. They coincide for an odd count.
        self.middle_ranks = [
            f"((count({self.value}) + {offset}) DIV 2)" for offset in (1, 2)
        ]
        self.ranks_inside = [
            f"({rank} - count_if({self.value} <= {self.low}))"
            for rank in self.middle_ranks
        ]

    def narrowed(self) -> Column:
        probabilities = f"CAST(split('{_GRID_SHARES}', ',') AS array<double>)"
        quantiles = (
            f"percentile_approx({self.inside}, {probabilities}, {_SKETCH_ACCURACY})"
        )
        n_inside = f"count({self.inside})"
        lower_rank, upper_rank = self.ranks_inside

        def get_quantile(rank: str, offset: int) -> str:
            step = f"floor(try_divide({rank}, {n_inside}) * {_GRID_STEPS}) + {offset}"
            return f"{quantiles}[greatest(0, least({_GRID_STEPS}, {step}))]"

        low = f"coalesce(if({lower_rank} >= 1, {get_quantile(lower_rank, -1)}, NULL), max({self.low}))"
        high = f"coalesce(if({upper_rank} <= {n_inside}, {get_quantile(upper_rank, 2)}, NULL), max({self.high}))"
        return F.expr(f"array({low}, {high}) AS {self.name}")

    def median(self) -> Column:
        lower_median, upper_median = (
            f"""CASE WHEN {rank} < 1 THEN max({self.low})
                     WHEN {rank} > count({self.inside}) THEN max({self.high})
                     ELSE sort_array(collect_list({self.inside}))[{rank} - 1] END"""
            for rank in self.ranks_inside
        )
        lower_rank, upper_rank = self.middle_ranks
        return F.expr(f"""
            CASE WHEN count({self.value}) = 0 THEN NULL
                 WHEN count_if({self.value} < {self.low}) >= {lower_rank}
                   OR count_if({self.value} <= {self.high}) < {upper_rank}
                 THEN raise_error('the input changed while its median was being computed')
                 ELSE {lower_median} / 2 + {upper_median} / 2 END
        """)


def group_medians(
    df: DataFrame,
    keys: Sequence[str],
    median_cols: Mapping[str, str],
    *extra_aggs: Column,
    few_groups: bool = False,
    max_sorted: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Group by ``keys`` and compute ``extra_aggs`` and an exact median for each ``{alias: column}`` in ``median_cols``.

    Null and NaN values are ignored, and an even count gives the mean of the two middle values. Null is a valid
    grouping key. No task holds more than about ``max_sorted`` values per group. With ``few_groups``, the scan
    that detects large groups also sketches every group, which saves a pass.
    """
    brackets = {
        alias: _Bracket(median_cols[alias], f"_bracket_{index}")
        for index, alias in enumerate(median_cols)
    }
    null_bounds = [
        F.expr(f"CAST(NULL AS array<double>) AS {bracket.name}")
        for bracket in brackets.values()
    ]
    narrowed_bounds = [bracket.narrowed() for bracket in brackets.values()]

    def group_rows(rows: DataFrame) -> GroupedData:
        projections = [
            f"{sql} AS {name}"
            for bracket in brackets.values()
            for name, sql in bracket.columns.items()
        ]
        return rows.selectExpr("*", *projections).groupBy(*keys)

    rows = df.select("*", *null_bounds)
    group_sizes = group_rows(rows).agg(
        F.count("*").alias("_size"), *(narrowed_bounds if few_groups else null_bounds)
    )
    large_groups, metrics = materialize_with_metrics(
        group_sizes.filter(F.col("_size") > max_sorted),
        F.max("_size").alias("largest"),
        F.count("*").alias("n_large"),
    )

    def with_bounds(bounds: DataFrame, how: str) -> DataFrame:
        lookup = (
            F.broadcast(bounds)
            if metrics["n_large"] <= _MAX_BROADCAST_GROUPS
            else bounds
        )
        return skew_safe_join(df, lookup, keys, how, match_nulls=True)

    if max_size := metrics["largest"]:
        bounds, max_bracket_size = large_groups.drop("_size"), (
            max_size // _SHRINK_PER_PASS if few_groups else max_size
        )
        while max_bracket_size > max_sorted:
            bounds = materialize(
                group_rows(with_bounds(bounds, "inner")).agg(*narrowed_bounds)
            )
            max_bracket_size //= _SHRINK_PER_PASS
        rows = with_bounds(bounds, "left")
    return group_rows(rows).agg(
        *extra_aggs,
        *(bracket.median().alias(name) for name, bracket in brackets.items()),
    )
