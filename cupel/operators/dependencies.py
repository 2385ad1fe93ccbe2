"""Discover undeclared inclusion dependencies and functional dependencies between columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import explode_rows, total
from cupel.functions.sql import array_of, identifier, literal
from cupel.operators.stacking import StackedColumns
from cupel.runtime import create_literal_df, materialize

_WORD_BITS = 64


def _column_bitset_agg(n_columns: int) -> Column:
    """Aggregate the group's ``column_id`` values into a bitset, which merges faster than ``collect_set``."""
    word = f"column_id DIV {_WORD_BITS}"
    bit = f"shiftleft(1L, column_id % {_WORD_BITS})"
    return F.expr(
        array_of(
            f"bit_or(if({word} = {i}, {bit}, 0))"
            for i in range(n_columns // _WORD_BITS + 1)
        )
    )


def _decode_bitset(bitset: Column, n_columns: int) -> Column:
    column_ids = F.sequence(F.lit(0), F.lit(n_columns - 1))
    return F.filter(
        column_ids,
        lambda i: F.getbit(bitset[F.floor(i / _WORD_BITS)], i % _WORD_BITS) == 1,
    )


def inclusion_dependencies(
    tables: Mapping[str, DataFrame], min_containment: float = 0.5
) -> DataFrame:
    """Find cross-table column pairs where the parent has at least ``min_containment`` of the child's distinct values.

    To avoid pairwise joins, one shuffle finds the set of columns containing each distinct value. Overlaps are
    then derived from the number of values per set. ``parent_uniqueness`` is the parent's ratio of distinct
    values to non-null rows, which is close to 1 for a true key.
    """
    stack = StackedColumns(tables)
    n_columns = len(stack.labels)
    cells = stack.cells.filter(F.col("value").isNotNull())
    set_counts = (
        cells.groupBy("value")
        .agg(_column_bitset_agg(n_columns).alias("holders"))
        .groupBy("holders")
        .count()
    )
    column_sets = set_counts.select(
        _decode_bitset(F.col("holders"), n_columns).alias("ids"), "count"
    )
    # Sets are never empty, but with plain explode Spark would add a non-empty filter and run it per value, not per set.
    column_pairs = column_sets.withColumn("child", F.explode_outer("ids")).withColumn(
        "parent", F.explode_outer("ids")
    )
    overlaps = materialize(
        column_pairs.groupBy("child", "parent").agg(F.sum("count").alias("n_shared"))
    )

    distinct_counts = overlaps.filter(F.col("child") == F.col("parent"))
    non_null_counts = stack.stacked(lambda column: f"count({column})").toDF(
        "parent", "parent_rows"
    )
    pair_stats = (
        overlaps.join(
            distinct_counts.select("child", F.col("n_shared").alias("n_child")), "child"
        )
        .join(
            distinct_counts.select("parent", F.col("n_shared").alias("n_parent")),
            "parent",
        )
        .join(non_null_counts, "parent")
    )
    return pair_stats.select(
        stack.table_name("child").alias("child_table"),
        stack.column_name("child").alias("child_column"),
        stack.table_name("parent").alias("parent_table"),
        stack.column_name("parent").alias("parent_column"),
        "n_child",
        "n_parent",
        "n_shared",
        (F.col("n_shared") / F.col("n_child")).alias("containment"),
        (F.col("n_parent") / F.col("parent_rows")).alias("parent_uniqueness"),
    ).filter(
        (F.col("child_table") != F.col("parent_table"))
        & (F.col("containment") >= min_containment)
    )


def functional_dependencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure how well a functional dependency holds for each ordered pair of ``columns``.

    Returns ``determinant, dependent, n_rows, n_keys, n_ambiguous_keys, n_minority_rows``. Minority rows are
    those whose dependent value differs from the mode for their key. Rows with a null determinant are ignored,
    while a null dependent counts as a distinct value.
    """
    pairs = list(permutations(columns, 2))
    combinations = df.groupBy(*columns).agg(F.count("*").alias("n"))
    casts = {name: f"string({identifier(name)})" for name in columns}
    unpivot_expr = explode_rows(
        {
            "determinant": literal(a),
            "dependent": literal(b),
            "key": casts[a],
            "value": casts[b],
        }
        for a, b in pairs
    )
    cells = combinations.select(unpivot_expr, "n").filter(F.col("key").isNotNull())
    value_counts = cells.groupBy("determinant", "dependent", "key", "value").agg(
        F.sum("n").alias("n")
    )
    key_stats = value_counts.groupBy("determinant", "dependent", "key").agg(
        F.sum("n").alias("rows"), (F.sum("n") - F.max("n")).alias("minority")
    )
    all_pairs_df = create_literal_df(
        df.sparkSession, pairs, "determinant string, dependent string"
    )
    return (
        key_stats.unionByName(all_pairs_df, allowMissingColumns=True)
        .groupBy("determinant", "dependent")
        .agg(
            total("rows").alias("n_rows"),
            F.count("rows").alias("n_keys"),
            F.count_if(F.col("minority") > 0).alias("n_ambiguous_keys"),
            total("minority").alias("n_minority_rows"),
        )
    )
