"""Bronze layer: raw source data stored as strings with lineage columns. No trimming, casting or deduplication."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.json_lines import CORRUPT_RECORD
from cupel.operators.audit_columns import (
    AUDIT_PREFIX,
    LINEAGE,
    LINEAGE_SCHEMA,
    SOURCE_FILE,
    as_utc,
    add_lineage_columns,
)
from cupel.operators.comparison import compute_checksums
from cupel.operators.profiling import table_summary
from cupel.operators.stacking import StackedColumns
from cupel.runtime import create_literal_df, run_concurrently
from cupel.sources.files import (
    parse_json_lines,
    scan_csv_raw,
    scan_lines,
    scan_ndjson_raw,
)
from cupel.sources.tables import BRONZE, Lakehouse, scan_table
from cupel.sources.text_tables import TextTables
from cupel.specs import TableSpec


def read_landed(spark: SparkSession, landing_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table's landing file or folder as strings, including any columns not declared in the spec."""
    path = f"{landing_dir}/{spec.landing_file}"
    if spec.landing_format == "json":
        return scan_ndjson_raw(spark, path, expected=list(spec.columns))
    return scan_csv_raw(
        spark,
        path,
        list(spec.columns),
        multi_line=spec.multi_line,
        line_ending=spec.line_ending,
    )


def ingest_sources(
    lake: Lakehouse, specs: Sequence[TableSpec], landing_dir: str, run_ts: datetime
) -> dict[str, int]:
    """Overwrite each Bronze table from its landing file with a shared run timestamp and return the row counts."""

    def ingest(spec: TableSpec) -> tuple[str, int]:
        return spec.name, _write_bronze(
            lake, spec, read_landed(lake.spark, landing_dir, spec), run_ts
        )

    return dict(run_concurrently(lake.spark, ingest, specs))


def ingest_tables(
    lake: Lakehouse, specs: Sequence[TableSpec], tables: TextTables, run_ts: datetime
) -> dict[str, int]:
    """Like ``ingest_sources``, but for sources that have already been read, such as a Parquet extract."""

    def ingest(spec: TableSpec) -> tuple[str, int]:
        return spec.name, _write_bronze(lake, spec, tables.text(spec.name), run_ts)

    return dict(run_concurrently(lake.spark, ingest, specs))


def add_json_lines(
    lake: Lakehouse, spec: TableSpec, folder: str, run_ts: datetime
) -> int:
    """Rewrite a Bronze table with the well-formed records of an NDJSON folder added and return its new row count."""
    parsed_df = parse_json_lines(
        scan_lines(lake.spark, folder, SOURCE_FILE), spec.text_schema
    )
    valid_df = parsed_df.filter(F.col(CORRUPT_RECORD).isNull()).drop(CORRUPT_RECORD)
    new_df = add_lineage_columns(valid_df, F.col(SOURCE_FILE), "json", run_ts)
    return lake.replace(
        BRONZE,
        spec.name,
        lake.read(BRONZE, spec.name).unionByName(new_df, allowMissingColumns=True),
    )


def _write_bronze(
    lake: Lakehouse, spec: TableSpec, raw_df: DataFrame, run_ts: datetime
) -> int:
    return lake.replace(
        BRONZE,
        spec.name,
        add_lineage_columns(raw_df, spec.landing_file, spec.landing_format, run_ts),
    )


def inventory(lake: Lakehouse, table_names: Sequence[str]) -> DataFrame:
    """Return ``table_name, column_name, position, data_type, is_audit, n_rows`` for the given Bronze tables."""
    is_audit = F.col("column_name").startswith(AUDIT_PREFIX).alias("is_audit")
    summary = table_summary(lake.read_all(BRONZE, table_names))
    return summary.select(
        "table_name", "column_name", "position", "data_type", is_audit, "n_rows"
    )


def lineage_preview(lake: Lakehouse, table_name: str, n_rows: int = 2) -> DataFrame:
    """Return the lineage columns of a few Bronze rows for manual inspection."""
    return scan_table(
        lake.spark,
        lake.path(BRONZE, table_name),
        lake.fmt,
        columns=LINEAGE,
        limit=n_rows,
    )


def compare_with_source(lake: Lakehouse, source: TextTables) -> DataFrame:
    """Reconcile each Bronze table with its source and return ``table_name, n_rows, checksum, matches_source``.

    CSV cannot distinguish an empty string from null, so the two are treated as equal for tables that land as CSV.
    """
    source_dfs = {
        name: (
            df.replace("", None) if source.dataset[name].landing_format == "csv" else df
        )
        for name, df in source.texts().items()
    }
    expected_df = compute_checksums(source_dfs).withColumn(
        "matches_source", F.lit(True)
    )
    actual_df = compute_checksums(TextTables.from_bronze(lake, source.dataset).texts())
    return actual_df.join(expected_df, actual_df.columns, "left").fillna(
        {"matches_source": False}
    )


def control_totals(
    lake: Lakehouse, specs: Sequence[TableSpec], run_ts: datetime
) -> DataFrame:
    """Return ``table_name, column_name``, lineage and ``n_rows, n_null, n_chars`` for each source column in Bronze.

    Compare these with the source system's control totals to detect rows, nulls or characters lost during ingestion.
    The expected lineage for the run at ``run_ts`` is always included, with zero counts if no row has it.
    """
    stack = StackedColumns(
        lake.read_all(BRONZE, [spec.name for spec in specs]), keep=LINEAGE
    )
    lineage_by_table = {
        spec.name: (spec.landing_file, spec.landing_format, as_utc(run_ts))
        for spec in specs
    }
    expected_rows = [
        (column_id, *lineage_by_table[table])
        for column_id, (table, _, _) in enumerate(stack.labels)
    ]
    cells = stack.cells.withColumn("n", F.lit(1)).unionByName(
        create_literal_df(
            lake.spark, expected_rows, f"column_id int, {LINEAGE_SCHEMA}"
        ),
        allowMissingColumns=True,
    )
    agg_exprs = (
        "count(n) AS n_rows",
        "count(n) - count(value) AS n_null",
        "coalesce(sum(length(value)), 0) AS n_chars",
    )
    return stack.named(
        cells.groupBy("column_id", *LINEAGE).agg(*map(F.expr, agg_exprs))
    )
