"""Helpers for building multi-column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupel.functions.sql import array_of, identifier


def quoted_col(name: str) -> Column:
    return F.expr(identifier(name))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(columns: Iterable[str]) -> Column:
    return F.expr(
        " AND ".join(f"{identifier(name)} IS NOT NULL" for name in columns) or "true"
    )


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def explode_rows(rows: Iterable[Mapping[str, str | int]]) -> Column:
    """Return a generator that explodes each input row into ``rows``, which map column names to SQL expressions.

    If the expressions are aggregates, the whole table is aggregated into ``rows`` in a single scan.
    """
    struct_fields = [
        ", ".join(f"{value} AS {identifier(name)}" for name, value in row.items())
        for row in rows
    ]
    return F.expr(f"inline({array_of(f'struct({row})' for row in struct_fields)})")


def pushdown_barrier(columns: Iterable[str]) -> Column:
    """Select ``columns`` and block predicate pushdown, so that downstream filters do not recompute them.

    Spark pushes a filter below a projection by inlining the projected expressions, but not below a generator.
    """
    return explode_rows([{name: identifier(name) for name in columns}])
