"""Compare tables by checksum or row-level diff. Neither requires a key or depends on row order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.sql import identifier
from cupel.operators.stacking import union_reports


def compute_checksums(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name, n_rows, checksum``, scanning each table once without shuffling its rows.

    The checksum is the sum of a 64-bit hash of every row, with columns sorted by name. Unlike XOR, a sum also
    detects duplicated rows. It catches accidental changes but is not tamper-proof.
    """

    def compute_table_checksum(df: DataFrame) -> DataFrame:
        # xxhash64 skips nulls, so null flags are needed to detect a value shifting to an adjacent column.
        hash_inputs = ", ".join(
            f"{name} IS NULL, {name}" for name in map(identifier, sorted(df.columns))
        )
        checksum = f"coalesce(sum(CAST(xxhash64({hash_inputs}) AS decimal(28, 0))), 0)"
        return df.selectExpr("count(*) AS n_rows", f"string({checksum}) AS checksum")

    return union_reports(
        {name: compute_table_checksum(df) for name, df in tables.items()}
    )


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each distinct row whose count differs between the two tables, with the counts ``n_old, n_new``."""
    combined_df = old_df.withColumn("_is_new", F.lit(False)).unionByName(
        new_df.withColumn("_is_new", F.lit(True))
    )
    counts = F.expr("count_if(NOT _is_new) AS n_old"), F.expr(
        "count_if(_is_new) AS n_new"
    )
    return (
        combined_df.groupBy(*map(identifier, old_df.columns))
        .agg(*counts)
        .filter("n_old <> n_new")
    )
