"""Cast string columns to their target types and audit cast failures."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import explode_rows
from cupel.functions.parsing import exceeds_double, is_unreadable, narrowest_type, parse
from cupel.functions.sql import identifier, literal
from cupel.operators.stacking import StackedColumns


@dataclass(frozen=True)
class ColumnAudit:
    """Null counts for one column before and after casting."""

    column_name: str
    data_type: str
    nulls_before: int
    nulls_after: int

    @property
    def new_nulls(self) -> int:
        return self.nulls_after - self.nulls_before


def cast_columns(
    df: DataFrame, types: Mapping[str, str], on_error: Literal["null", "raise"] = "null"
) -> DataFrame:
    """Cast the listed string columns. Unparseable values become null or fail the job, depending on ``on_error``."""
    if on_error not in ("null", "raise"):
        raise ValueError(f"on_error must be 'null' or 'raise', not {on_error!r}")

    def build_cast_expr(name: str, data_type: str) -> str:
        if on_error == "null":
            return parse(name, data_type)
        column = identifier(name)
        message = literal(f"{name}: cannot read as {data_type}: ")
        return f"coalesce({parse(name, data_type)}, if({column} IS NULL, NULL, raise_error({message} || {column})))"

    return df.withColumns(
        {
            name: F.expr(build_cast_expr(name, data_type))
            for name, data_type in types.items()
        }
    )


def has_unparseable(types: Mapping[str, str]) -> Column:
    """Return a predicate that is true if any value in the row would fail to cast."""
    return F.expr(
        " OR ".join(is_unreadable(name, data_type) for name, data_type in types.items())
        or "false"
    )


class AuditedConversion:
    """Cast columns and collect audit metrics without an extra table scan.

    ``apply`` casts and adds 0/1 counters for the row count and for each column's nulls before and after casting.
    The caller includes ``sums`` in an existing aggregation or observation and passes the result to ``report``.
    """

    ROWS = "_converted_rows"

    def __init__(self, types: Mapping[str, str]) -> None:
        self.types = types
        self.counter_names = {
            name: (f"_null_before_{i}", f"_null_after_{i}")
            for i, name in enumerate(types)
        }
        self.counters = [
            self.ROWS,
            *(counter for pair in self.counter_names.values() for counter in pair),
        ]

    def apply(self, df: DataFrame) -> DataFrame:
        def null_flags(index: int) -> list[str]:
            return [
                f"int({identifier(name)} IS NULL) AS {pair[index]}"
                for name, pair in self.counter_names.items()
            ]

        return cast_columns(df.selectExpr("*", *null_flags(0)), self.types).selectExpr(
            "*", *null_flags(1), f"1 AS {self.ROWS}"
        )

    def sums(self) -> list[Column]:
        return [
            F.expr(f"coalesce(sum({counter}), 0) AS {counter}")
            for counter in self.counters
        ]

    def report(self, sums: Mapping[str, int]) -> list[ColumnAudit]:
        return [
            ColumnAudit(name, self.types[name], sums[before], sums[after])
            for name, (before, after) in self.counter_names.items()
        ]


def audit_casts(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Return ``column_name, data_type, nulls_before, nulls_after, new_nulls`` per listed column, in one scan."""

    def build_audit_exprs(name: str, data_type: str) -> dict[str, str]:
        n_raw = f"count({identifier(name)})"
        n_parsed = f"count({parse(name, data_type)})"
        return {
            "column_name": literal(name),
            "data_type": literal(data_type),
            "nulls_before": f"count(*) - {n_raw}",
            "nulls_after": f"count(*) - {n_parsed}",
            "new_nulls": f"{n_raw} - {n_parsed}",
        }

    return df.select(
        explode_rows(
            build_audit_exprs(name, data_type) for name, data_type in types.items()
        )
    )


def find_unparseable_values(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Return ``column_name, raw_value, data_type, n_rows`` for each distinct value that would fail to cast."""
    unparseable_df = df.selectExpr(
        *(
            f"if({parse(name, types[name])} IS NULL, {identifier(name)}, NULL) AS {identifier(name)}"
            for name in types
        )
    )
    unpivot_expr = explode_rows(
        {
            "column_name": literal(name),
            "raw_value": identifier(name),
            "data_type": literal(data_type),
        }
        for name, data_type in types.items()
    )
    failures = unparseable_df.select(unpivot_expr).filter("raw_value IS NOT NULL")
    return failures.groupBy(*failures.columns).agg(F.count("*").alias("n_rows"))


def infer_schema(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Infer the narrowest type that fits all values of each column.

    Returns ``table_name, column_name, position, data_type, n_rows``. Unlike the CSV reader's schema inference,
    the result is independent of row order. It uses the formats that ``cast_columns`` accepts, so casting to the
    inferred types is lossless. Empty strings are ignored, and integers too long for a double, such as IDs,
    remain strings unless every value in the column fits a bigint.
    """
    stack = StackedColumns(tables)
    value_types = stack.cells.selectExpr(
        "column_id",
        f"if(value <> '', {narrowest_type('value')}, NULL) AS kind",
        f"{exceeds_double('value')} AS exceeds_double",
        "1 AS n",
    )
    common_type_expr = """CASE
        WHEN every(kind = 'int') THEN 'int'
        WHEN every(kind IN ('int', 'bigint')) THEN 'bigint'
        WHEN every(kind IN ('int', 'bigint', 'double')) AND NOT any(exceeds_double) THEN 'double'
        WHEN every(kind = 'timestamp') THEN 'timestamp'
        ELSE 'string' END"""
    column_types = (
        stack.with_every_column(value_types)
        .groupBy("column_id")
        .agg(
            stack.position("column_id").alias("position"),
            F.expr(common_type_expr).alias("data_type"),
            F.count("n").alias("n_rows"),
        )
    )
    return stack.named(column_types)


def infer_types(df: DataFrame) -> dict[str, str]:
    """Map column names to their ``infer_schema`` types, omitting columns inferred as ``string``."""
    non_string_types = infer_schema({"": df}).filter("data_type <> 'string'")
    return dict(non_string_types.select("column_name", "data_type").collect())
