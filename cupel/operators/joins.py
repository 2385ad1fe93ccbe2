"""Lookup joins that keep partitions balanced under heavy key skew.

``skew_safe_join`` is sufficient for distinct rows. Use ``salted_join`` if the input may contain duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import all_not_null
from cupel.functions.sql import identifier
from cupel.runtime import fits_broadcast, create_literal_df, shuffle_partitions

# Hot keys are detected from a sample. Sampling only affects partitioning, never the join result.
_SAMPLE_SHARE = 0.01
_MIN_SAMPLED_ROWS = 50
# Salt buckets can hash to the same partition, so each is limited to a fraction of the average partition size.
_SALTS_PER_PARTITION = 4


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Perform an equi-join that lets adaptive query execution (AQE) split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream operator
    relies on the join's partitioning. A plain join to a lookup grouped by the join key meets neither condition,
    so a single task processes the hot key. Null-safe equality partitions on different expressions than grouping
    does, which forces a separate shuffle on each side. No join hints are used: Spark broadcasts the lookup only
    if it is below the session's broadcast threshold.

    Null keys do not match unless ``match_nulls`` is set. The column order of ``df`` is preserved.
    """
    aliases = {key: f"_lookup_key_{index}" for index, key in enumerate(on)}
    candidates = lookup if match_nulls else lookup.filter(all_not_null(on))
    join_condition = F.expr(
        " AND ".join(f"{identifier(key)} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(candidates.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    source: DataFrame | None = None,
) -> DataFrame:
    """Perform a ``skew_safe_join``, salting hot keys to handle skew caused by duplicate rows.

    AQE detects skew by compressed partition size, so it misses duplicates, which compress very well. Unless the
    lookup is small enough to broadcast, an extra scan detects the hot keys first. Their rows are distributed across
    salt buckets, and their lookup rows are replicated to each bucket. If ``df`` is expensive to compute, pass the
    table its keys come from as ``source`` to scan that instead.
    """
    key_hash = _key_hash(df, lookup, on)
    salt_counts = (
        {} if fits_broadcast(lookup) else _hot_key_salt_counts(source or df, key_hash)
    )
    if not salt_counts:
        return skew_safe_join(df, lookup, on, how)
    return skew_safe_join(
        *_add_salt(df, lookup, key_hash, salt_counts, "_lane"), [*on, "_lane"], how
    ).drop("_lane")


def two_sided_salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Perform an inner ``salted_join`` where both sides may be skewed, possibly on the same keys."""
    key_hash = _key_hash(left, right, on)
    salt_cols = []
    left_salt_counts, right_salt_counts = (
        _hot_key_salt_counts(side, key_hash) for side in (left, right)
    )
    if left_salt_counts:
        left, right = _add_salt(left, right, key_hash, left_salt_counts, "_left_lane")
        salt_cols.append("_left_lane")
    if right_salt_counts:
        right, left = _add_salt(right, left, key_hash, right_salt_counts, "_right_lane")
        salt_cols.append("_right_lane")
    return skew_safe_join(left, right, [*on, *salt_cols], "inner").drop(*salt_cols)


def _key_hash(left: DataFrame, right: DataFrame, on: Sequence[str]) -> str:
    """Build SQL that hashes the join key after casting to common types, so equal int and bigint values match."""
    common_types = (
        left.select(*map(identifier, on))
        .union(right.select(*map(identifier, on)))
        .dtypes
    )
    return f"xxhash64({', '.join(f'CAST({identifier(key)} AS {dtype})' for key, dtype in common_types)})"


def _add_salt(
    skewed_df: DataFrame,
    lookup: DataFrame,
    key_hash: str,
    salt_counts: Mapping[int, int],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_col`` to both sides, salting hot keys round-robin and replicating their lookup rows per salt."""
    # Safe to broadcast: there are fewer hot keys than shuffle partitions.
    hot_df = F.broadcast(
        create_literal_df(
            skewed_df.sparkSession, salt_counts.items(), "_hot_key bigint, _n_lanes int"
        )
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = df.join(hot_df, F.expr(f"{key_hash} = _hot_key"), "left")
        return joined.withColumn(salt_col, F.expr(salt_expr)).drop(
            "_hot_key", "_n_lanes"
        )

    return (
        with_salt(
            _with_partition_row_index(skewed_df), "int(_turn % nvl(_n_lanes, 1))"
        ).drop("_turn"),
        with_salt(lookup, "explode(sequence(0, nvl(_n_lanes, 1) - 1))"),
    )


def _with_partition_row_index(df: DataFrame) -> DataFrame:
    """Add ``_turn``, a sequential row index within each partition.

    Rows are first sorted by a hash of their values, so the index is deterministic across task retries.
    """
    col_exprs = [
        f"to_json({identifier(name)})" if "map<" in dtype else identifier(name)
        for name, dtype in df.dtypes
    ]
    sorted_df = df.sortWithinPartitions(
        F.expr(f"xxhash64({', '.join(f'{c}, isnull({c})' for c in col_exprs)})")
    )
    return sorted_df.withColumn(
        "_turn", F.monotonically_increasing_id() % (1 << 33) + F.spark_partition_id()
    )


def _hot_key_salt_counts(df: DataFrame, key_hash: str) -> dict[int, int]:
    """Return the number of salt buckets, by key hash, for keys with more rows than an average partition."""
    n_partitions = shuffle_partitions(df.sparkSession)
    sample = df.selectExpr(f"{key_hash} AS key").sample(fraction=_SAMPLE_SHARE, seed=1)
    top_key_counts = dict(
        sample.rollup("key").count().orderBy(F.desc("count")).take(1 + n_partitions)
    )
    avg_rows = top_key_counts.pop(None, 0) / n_partitions
    hot_key_counts = {
        key: n_rows
        for key, n_rows in top_key_counts.items()
        if n_rows > max(avg_rows, _MIN_SAMPLED_ROWS)
    }
    return {
        key: math.ceil(_SALTS_PER_PARTITION * n_rows / avg_rows)
        for key, n_rows in hot_key_counts.items()
    }


def lookup_enrich(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Left join ``columns`` from ``lookup``, placing the join keys first.

    A row appears once per matching lookup row, or once with nulls if its key is null or unmatched.
    """
    joined = salted_join(df, lookup.select(*on, *columns), on)
    return joined.select(*map(identifier, dict.fromkeys([*on, *joined.columns])))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls with a default value per column. Empty strings are left unchanged."""
    return df.fillna(dict(defaults))


def mark_known(
    df: DataFrame,
    parent: DataFrame,
    key: str,
    flag_col: str,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag_col`` for whether the key exists in ``parent``. Duplicate parent keys cause no fan-out."""
    parent_keys = parent.select(key).distinct().withColumn(flag_col, F.lit(True))
    return fill_defaults(
        salted_join(df, parent_keys, [key], source=source), {flag_col: False}
    )


def nearest_key(df: DataFrame, lookup: DataFrame, key: str, reach: int) -> DataFrame:
    """Return ``key, nearest``, matching each distinct integer key in ``df`` to the closest key in ``lookup``.

    Ties resolve to the lower key, and keys with no match within a distance of ``reach`` are omitted. Keys are
    binned into buckets of width ``reach`` and each lookup key is replicated to both adjacent buckets. This limits
    each window partition to ``4 * reach`` rows and avoids a pairwise join.
    """
    key_value = F.col(key).cast("long")
    bucket = F.floor(key_value / max(reach, 1))
    query_keys = df.select(key).dropna().distinct().select(key, bucket.alias("stretch"))
    nearby_buckets = F.explode(F.sequence(bucket - 1, bucket + 1)).alias("stretch")
    lookup_keys = (
        lookup.select(key)
        .dropna()
        .distinct()
        .select(key, nearby_buckets, F.col(key).alias("known"))
    )

    def get_last_lookup_key(sort_order: Column) -> Column:
        window = Window.partitionBy("stretch").orderBy(
            sort_order, F.asc_nulls_last("known")
        )
        return F.last("known", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    neighbours = query_keys.unionByName(
        lookup_keys, allowMissingColumns=True
    ).withColumns(
        {
            "below": get_last_lookup_key(F.asc(key)),
            "above": get_last_lookup_key(F.desc(key)),
        }
    )
    below, above = F.col("below"), F.col("above")
    nearest = F.when(
        below.isNull() | (above - key_value < key_value - below), above
    ).otherwise(below)
    matched = neighbours.filter(F.col("known").isNull()).select(
        key, nearest.alias("nearest")
    )
    return matched.filter(F.abs(F.col("nearest") - key_value) <= reach)
