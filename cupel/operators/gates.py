"""Pre-write data quality checks that raise to prevent invalid data from overwriting a valid table.

Each check returns its input unchanged, so it can be chained with other transformations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.parsing import is_unreadable
from cupel.operators.keys import key_uniqueness


class GateError(ValueError):
    """Raised when a data quality check fails, before any data is written."""


class DuplicateKeyError(GateError):
    def __init__(self, keys: Sequence[str], n_rows: int, n_keys: int) -> None:
        super().__init__(
            f"({', '.join(keys)}) is not unique: {n_rows} rows share {n_keys} keys"
        )
        self.n_rows, self.n_keys = n_rows, n_keys


class KeyCountError(GateError):
    def __init__(
        self, keys: Sequence[str], expected_keys: int, result_rows: int
    ) -> None:
        super().__init__(
            f"the source has {expected_keys} distinct ({', '.join(keys)}), the result {result_rows} rows"
        )
        self.expected_keys = expected_keys
        self.result_rows = result_rows


class CastFailureError(GateError):
    def __init__(self, columns: Sequence[str], n_rows: int, n_bad_rows: int) -> None:
        super().__init__(
            f"{n_bad_rows} of {n_rows} rows have unreadable values in {', '.join(columns)}"
        )
        self.columns = columns
        self.n_rows = n_rows
        self.n_bad_rows = n_bad_rows


def require_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Raise ``DuplicateKeyError`` if two rows share a key, using null-safe equality."""
    counts = key_uniqueness(df, [keys]).first()
    if counts.n_excess:
        raise DuplicateKeyError(keys, counts.n_rows, counts.n_distinct)
    return df


def require_key_count(
    source: DataFrame, result: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Raise ``KeyCountError`` unless ``result`` has as many rows as ``source`` has distinct keys, including null."""
    combined_df = (
        source.select(*keys)
        .distinct()
        .select(F.lit(True).alias("is_key"))
        .union(result.select(F.lit(False)))
    )
    expected_keys, result_rows = combined_df.agg(
        F.count_if("is_key"), F.count_if(~F.col("is_key"))
    ).first()
    if expected_keys != result_rows:
        raise KeyCountError(keys, expected_keys, result_rows)
    return result


def require_castable(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Raise ``CastFailureError`` if any value in the string columns cannot be cast to its type in ``types``."""
    flags = {
        f"lost_{index}": is_unreadable(name, types[name])
        for index, name in enumerate(types)
    }
    flags_df = df.selectExpr(*(f"{expr} AS {flag}" for flag, expr in flags.items()))
    predicates = ["true", " OR ".join(flags) or "false", *flags]
    n_rows, n_bad_rows, *failure_counts = flags_df.selectExpr(
        *(f"count_if({expr})" for expr in predicates)
    ).first()
    if n_bad_rows:
        raise CastFailureError(
            sorted(name for name, n in zip(types, failure_counts) if n),
            n_rows,
            n_bad_rows,
        )
    return df
