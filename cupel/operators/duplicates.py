"""Find duplicate keys and classify them as exact or conflicting duplicates.

The *payload* of a row is its non-key business columns. Rows with a null in any key column are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import all_not_null, quoted_col, total
from cupel.functions.sql import identifier
from cupel.functions.text import fingerprint, signature
from cupel.operators.audit_columns import business_columns
from cupel.operators.joins import salted_join
from cupel.operators.stacking import union_reports
from cupel.runtime import create_literal_df

EXACT, CONFLICTING = "exact", "conflicting"


def payload_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in business_columns(df) if name not in keys]


def duplicate_kind(n_variants: Column) -> Column:
    return F.when(n_variants == 1, EXACT).otherwise(CONFLICTING)


def all_values_equal(column: str) -> Column:
    """Return a null-safe aggregate that checks whether all values of ``column`` in the group are equal."""
    return F.min(F.struct(column)) == F.max(F.struct(column))


def row_signature(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a human-readable ``row_signature`` of the columns and a ``fingerprint`` that is safe to compare."""
    values = [quoted_col(name) for name in columns]
    return df.withColumns(
        {"row_signature": signature(values), "fingerprint": fingerprint(values)}
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``*keys, n_key_rows`` for keys that occur in more than one row."""
    key_counts = (
        df.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("n_key_rows"))
    )
    return key_counts.filter(F.col("n_key_rows") > 1)


def duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, adding ``n_key_rows``."""
    return salted_join(df, find_duplicate_keys(df, keys), keys, "inner")


def classify_duplicates(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return ``*keys, n_rows, n_variants, kind`` per duplicate key; ``n_variants`` counts its distinct payloads.

    ``extra_aggs`` are evaluated over one row per distinct payload of the key.
    """
    payload_cols = map(identifier, payload_columns(df, keys))
    variants = (
        df.filter(all_not_null(keys))
        .groupBy(*keys, *payload_cols)
        .agg(F.count("*").alias("_copies"))
    )
    key_stats = variants.groupBy(*keys).agg(
        F.sum("_copies").alias("n_rows"),
        F.count("*").alias("n_variants"),
        duplicate_kind(F.count("*")).alias("kind"),
        *extra_aggs,
    )
    return key_stats.filter(F.col("n_rows") > 1)


def duplicate_totals(classified: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize ``classify_duplicates`` results as ``table_name, kind, n_keys, n_rows``, including zero counts."""
    duplicate_keys = union_reports(
        {name: df.select("kind", "n_rows") for name, df in classified.items()}
    )
    table_kind_pairs = product(classified, [EXACT, CONFLICTING])
    all_kinds_df = create_literal_df(
        duplicate_keys.sparkSession, table_kind_pairs, "table_name string, kind string"
    )
    groups = duplicate_keys.unionByName(all_kinds_df, allowMissingColumns=True).groupBy(
        "table_name", "kind"
    )
    return groups.agg(
        F.count("n_rows").alias("n_keys"), total("n_rows").alias("n_rows")
    )


def conflict_examples(
    df: DataFrame, keys: Sequence[str], n: int = 1, classified: DataFrame | None = None
) -> DataFrame:
    """Return all rows for the ``n`` smallest conflicting keys. Pass ``classified`` to avoid recomputing it."""
    if classified is None:
        classified = classify_duplicates(df, keys)
    example_keys = (
        classified.filter(F.col("kind") == CONFLICTING)
        .select(*keys)
        .orderBy(*keys)
        .limit(n)
    )
    return salted_join(df, example_keys, keys, "left_semi")
