"""Shared test helpers for creating a Spark session, comparing rows and querying an extract with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import redirect_stdout
from dataclasses import dataclass
from io import StringIO
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.runtime import SESSION_SETTINGS

# Disable the optimizing JIT compiler: its overhead outweighs the benefit for thousands of tiny jobs.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
)


def create_local_session(checkpoint_dir: str) -> SparkSession:
    """Create a local session in a time zone with daylight saving time to expose time-zone-dependent behavior.

    Failed tasks are retried, as they would be on a cluster.
    """
    builder = SparkSession.builder.master("local[*,2]").appName("cupel-tests")
    settings = {
        **SESSION_SETTINGS,
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = builder.config(map=settings).getOrCreate()
    spark.sparkContext.setLogLevel("OFF")
    return spark


def rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting ``timestamp`` columns to naive UTC datetimes."""
    session_tz = F.lit(df.sparkSession.conf.get("spark.sql.session.timeZone"))
    timestamp_cols = [name for name, data_type in df.dtypes if data_type == "timestamp"]
    utc_cols = {
        name: F.convert_timezone(
            session_tz, F.lit("UTC"), F.col(name).cast("timestamp_ntz")
        )
        for name in timestamp_cols
    }
    return [tuple(row) for row in df.withColumns(utc_cols).collect()]


@dataclass(frozen=True)
class QueryResult:
    """A collected query result. Iteration yields records that expose columns as attributes."""

    types: dict[str, str]
    rows: list[tuple]

    @classmethod
    def of(cls, df: DataFrame) -> QueryResult:
        return cls(dict(df.dtypes), rows(df))

    def __iter__(self) -> Iterator[SimpleNamespace]:
        return (SimpleNamespace(**dict(zip(self.types, row))) for row in self.rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a tolerance for summation error."""

    def sort_key(row: Sequence) -> tuple:
        exact_key = [
            "float" if isinstance(value, float) else repr(value) for value in row
        ]
        return exact_key, [
            float(f"{value:.9g}") for value in row if isinstance(value, float)
        ]

    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return type(a) is type(b) and a == b

    actual_rows = sorted(
        rows(actual) if isinstance(actual, DataFrame) else actual, key=sort_key
    )
    expected_rows = sorted(expected, key=sort_key)
    for a, b in zip(actual_rows, expected_rows):
        assert len(a) == len(b) and all(
            map(values_match, a, b)
        ), f"got {a}, expected {b}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def read_extract_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the rows of an extract table without Spark."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns) or None
    )
    return list(zip(*arrow_table.to_pydict().values()))


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against an extract's tables and return the column names and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for file in (
            *Path(data_dir).glob("raw_*.parquet"),
            *Path(data_dir).glob("landing_*.parquet"),
        ):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(result: QueryResult, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert list(result.types) == columns
    assert_same_rows(result.rows, expected)
