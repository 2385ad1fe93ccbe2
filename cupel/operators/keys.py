"""Uniqueness checks and candidate key discovery."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from fractions import Fraction
from itertools import combinations, starmap, zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import explode_rows
from cupel.functions.sql import array_of, identifier, literal
from cupel.runtime import create_literal_df, union_all

Key = tuple[str, ...]

# 2**18 HyperLogLog registers have a standard error of 0.2%. A candidate is pruned only if its estimate is eight
# standard errors plus two rows below the threshold, giving a false negative rate of about 1 in 10**15.
_SCREEN_PRECISION = 18
_SCREEN_MARGIN = 0.016
_SCREEN_SLACK_ROWS = 2

# Each sketch takes 256 KB, so this caps sketch memory at 64 MB per task regardless of table width.
_SKETCHES_PER_SCAN = 256
_PARTITIONS_PER_MERGE = 128


def key_uniqueness(df: DataFrame, candidates: Sequence[Sequence[str]]) -> DataFrame:
    """Return ``key_columns, n_rows, n_distinct, n_excess`` for each candidate key, with exact counts from one scan.

    Null is treated as a regular key value.
    """
    key_cols = list(dict.fromkeys(name for key in candidates for name in key))

    def project_key(key: Sequence[str]) -> dict[str, str]:
        return {
            f"part_{i}": identifier(name) if name in key else "NULL"
            for i, name in enumerate(key_cols)
        }

    keys = df.select(
        explode_rows(
            {"candidate": index, **project_key(key)}
            for index, key in enumerate(candidates)
        )
    )
    report = explode_rows(
        {
            "key_columns": literal(",".join(key)),
            "n_rows": "coalesce(sum(count) FILTER (WHERE candidate = 0), 0)",
            "n_distinct": f"count_if(candidate = {index})",
        }
        for index, key in enumerate(candidates)
    )
    return (
        keys.groupBy(*keys.columns)
        .count()
        .select(report)
        .selectExpr("*", "n_rows - n_distinct AS n_excess")
    )


def excess_rows(keys_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name, n_excess`` (see ``key_uniqueness``) for each table's key columns in a single shuffle."""
    max_width = max(len(df.columns) for df in keys_by_table.values())

    def pad_key_columns(table_id: int, df: DataFrame) -> DataFrame:
        parts = zip_longest(
            range(max_width), map(identifier, df.columns), fillvalue="NULL"
        )
        return df.selectExpr(
            f"{table_id} AS table_id",
            *(f"string({part}) AS part_{i}" for i, part in parts),
        )

    all_keys = union_all(starmap(pad_key_columns, enumerate(keys_by_table.values())))
    report = explode_rows(
        {
            "table_name": literal(name),
            "n_excess": f"coalesce(sum(count - 1) FILTER (WHERE table_id = {table_id}), 0)",
        }
        for table_id, name in enumerate(keys_by_table)
    )
    return all_keys.groupBy(*all_keys.columns).count().select(report)


def near_keys(
    df: DataFrame, max_width: int = 3, min_share: Fraction = Fraction(99, 100)
) -> DataFrame:
    """Return ``key_columns, n_rows, n_distinct, is_unique`` for each minimal unique or nearly unique column set.

    Duplicate rows are counted once. Exact counts for every column set would shuffle the table dozens of times
    over, so HyperLogLog sketches first prune the low-cardinality sets. The remaining candidates are counted
    exactly, each only after all of its proper subsets have been rejected.
    """
    n_rows = df.distinct().count()
    min_distinct = max(min_share * n_rows, 1)
    keys = [
        key
        for width in range(1, max_width + 1)
        for key in combinations(sorted(df.columns), width)
    ]
    cutoff = (1 - _SCREEN_MARGIN) * min_distinct - _SCREEN_SLACK_ROWS
    batches = [
        keys[start : start + _SKETCHES_PER_SCAN]
        for start in range(0, len(keys), _SKETCHES_PER_SCAN)
    ]
    candidates = [
        key
        for batch in batches
        for key, ndv in zip(batch, _estimate_distinct(df, batch))
        if ndv >= cutoff
    ]

    accepted: dict[Key, int] = {}
    while candidates:
        minimal = [
            key for key in candidates if not _is_proper_superset_of_any(key, candidates)
        ]
        counts = dict(
            key_uniqueness(df, minimal).select("key_columns", "n_distinct").collect()
        )
        accepted |= {
            key: counts[",".join(key)]
            for key in minimal
            if counts[",".join(key)] >= min_distinct
        }
        candidates = [
            key
            for key in candidates
            if key not in minimal and not _is_proper_superset_of_any(key, accepted)
        ]

    return create_literal_df(
        df.sparkSession,
        [
            (",".join(key), n_rows, n_distinct, n_distinct == n_rows)
            for key, n_distinct in accepted.items()
        ],
        "key_columns string, n_rows bigint, n_distinct bigint, is_unique boolean",
    )


def _is_proper_superset_of_any(key: Key, others: Collection[Key]) -> bool:
    return any(set(other) < set(key) for other in others)


def _estimate_distinct(df: DataFrame, keys: Sequence[Key]) -> list[int]:
    """Estimate the number of distinct values of each key with HyperLogLog.

    Each column is hashed once, so long strings are not rehashed for every key that includes them. The sketches
    are large, so they are merged in two stages: first across adjacent partitions, then separately per key.
    """
    hashes = df.selectExpr(
        *(f"xxhash64({name}) AS {name}" for name in map(identifier, df.columns))
    )
    sketches = [
        f"hll_sketch_agg(xxhash64({', '.join(map(identifier, key))}), {_SCREEN_PRECISION})"
        for key in keys
    ]
    partition_groups = hashes.groupBy(
        F.expr(f"spark_partition_id() DIV {_PARTITIONS_PER_MERGE}")
    )
    merged = partition_groups.agg(F.expr(array_of(sketches)).alias("sketches")).select(
        F.posexplode("sketches")
    )
    estimates = merged.groupBy("pos").agg(F.hll_sketch_estimate(F.hll_union_agg("col")))
    return [estimate for _, estimate in sorted(estimates.collect())]
