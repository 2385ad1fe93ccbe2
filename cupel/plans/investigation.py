"""Diagnostics for stored tables: duplicate key analysis and diffs between table versions."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cupel.functions.sql import identifier
from cupel.operators.audit_columns import business_columns, drop_metadata
from cupel.operators.comparison import diff_rows
from cupel.operators.duplicates import (
    CONFLICTING,
    EXACT,
    classify_duplicates,
    conflict_examples,
)
from cupel.sources.tables import BRONZE, QUALITY, Lakehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Investigation:
    """``groups`` has one row per duplicate key; ``example`` has all rows for one conflicting key, if any."""

    groups: DataFrame
    n_exact: int
    n_conflicting: int
    example: DataFrame


def investigate_duplicates(
    lake: Lakehouse, table_name: str, keys: Sequence[str], *extra_aggs: Column
) -> Investigation:
    """Classify the duplicate keys of a Bronze table and write the results and an example conflict for inspection.

    ``extra_aggs`` adds aggregates to each group, as in ``classify_duplicates``.
    """
    bronze_df = drop_metadata(lake.read(BRONZE, table_name))
    observation = Observation()
    kind_counts = [
        F.count_if(F.col("kind") == kind).alias(kind) for kind in (EXACT, CONFLICTING)
    ]
    classified_df = classify_duplicates(bronze_df, keys, *extra_aggs).observe(
        observation, *kind_counts
    )
    groups = lake.publish(QUALITY, f"{table_name}_repeated_keys", classified_df)
    example = lake.publish(
        QUALITY,
        f"{table_name}_conflict_example",
        conflict_examples(bronze_df, keys, classified=groups),
    )
    n_exact = observation.get[EXACT]
    n_conflicting = observation.get[CONFLICTING]
    log.info(
        "%s: %d repeated keys are exact copies and %d conflict",
        table_name,
        n_exact,
        n_conflicting,
    )
    return Investigation(groups, n_exact, n_conflicting, example)


def changes_since(
    lake: Lakehouse, layer: str, table_name: str, version: int
) -> DataFrame:
    """Compare an earlier table version with the current one using ``diff_rows`` on their common business columns."""
    old_df = lake.read(layer, table_name, version)
    new_df = lake.read(layer, table_name)
    common_cols = [
        identifier(name) for name in business_columns(old_df) if name in new_df.columns
    ]
    return diff_rows(old_df.select(*common_cols), new_df.select(*common_cols))
