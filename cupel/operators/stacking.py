"""Unpivot the columns of multiple tables into one long-format table, so a single aggregation can profile them all."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.sql import array_of, identifier, literal
from cupel.runtime import union_all


class StackedColumns:
    """Unpivoted view of ``tables``: ``cells`` has one ``column_id, value`` row per cell, cast to ``data_type``.

    An integer ID replaces the table and column names during shuffles; ``named`` restores them. Columns in
    ``keep`` are not unpivoted and are repeated on each output row.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        data_type: str = "string",
        keep: Sequence[str] = (),
    ) -> None:
        self._tables, self._keep = tables, keep
        self._names = {
            table: [name for name in df.columns if name not in keep]
            for table, df in tables.items()
        }
        self.labels = [
            (table, name, n)
            for table in tables
            for n, name in enumerate(self._names[table], start=1)
        ]
        self.cells = self.stacked(lambda column: f"CAST({column} AS {data_type})")

    def stacked(self, expr_fn: Callable[[str], str]) -> DataFrame:
        """Unpivot to ``column_id, value``, using the SQL expression that ``expr_fn`` builds for each column.

        An aggregate expression produces one row per column.
        """
        stacked_dfs, first_id = [], 0
        for df, names in zip(self._tables.values(), self._names.values()):
            long_df = df.selectExpr(
                f"posexplode({array_of(expr_fn(identifier(name)) for name in names)})",
                *self._keep,
            )
            stacked_dfs.append(
                long_df.selectExpr(
                    f"pos + {first_id} AS column_id", "col AS value", *self._keep
                )
            )
            first_id += len(names)
        return union_all(stacked_dfs)

    def with_every_column(self, df: DataFrame) -> DataFrame:
        """Append a null placeholder row per ``column_id``, so that empty tables still appear in grouped results."""
        ids_df = df.sparkSession.range(0, len(self.labels), numPartitions=1)
        return df.unionByName(
            ids_df.selectExpr("int(id) AS column_id"), allowMissingColumns=True
        )

    def per_column(self, *aggregates: Column) -> DataFrame:
        """Aggregate to one row per table and column name. The aggregates must ignore nulls in ``value``."""
        return self.named(
            self.with_every_column(self.cells).groupBy("column_id").agg(*aggregates)
        )

    def table_name(self, column_id: str) -> Column:
        return F.expr(
            f"{array_of(literal(table) for table, _, _ in self.labels)}[{column_id}]"
        )

    def column_name(self, column_id: str) -> Column:
        return F.expr(
            f"{array_of(literal(name) for _, name, _ in self.labels)}[{column_id}]"
        )

    def position(self, column_id: str) -> Column:
        return F.expr(
            f"{array_of(str(position) for _, _, position in self.labels)}[{column_id}]"
        )

    def named(self, df: DataFrame) -> DataFrame:
        """Replace ``column_id`` with leading ``table_name`` and ``column_name`` columns."""
        names = self.table_name("column_id").alias("table_name"), self.column_name(
            "column_id"
        ).alias("column_name")
        return df.select(*names, "*").drop("column_id")


def union_reports(
    reports: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union reports that share a schema, prepending each report's name as ``label_col``."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in reports.items()
    )
