"""Write the landing files used as input for ingestion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from cupel.runtime import run_concurrently
from cupel.sources.files import write_csv, write_ndjson
from cupel.sources.text_tables import TextTables
from cupel.specs import Dataset, TableSpec


def export_csv(
    tables: TextTables, folder: str, specs: Sequence[TableSpec] | None = None
) -> dict[str, int]:
    """Write tables (all by default) as CSV with a header and return the row count per table."""

    def export(spec: TableSpec) -> tuple[str, int]:
        return spec.name, write_csv(tables.text(spec.name), f"{folder}/{spec.raw_file}")

    return dict(run_concurrently(tables.spark, export, specs or tables.dataset.tables))


def land_tables(tables: TextTables, landing_dir: str) -> dict[str, int]:
    """Write every table in its landing format and return the row count per table."""

    def write_landing_file(spec: TableSpec) -> tuple[str, int]:
        write = write_ndjson if spec.landing_format == "json" else write_csv
        return spec.name, write(
            tables.text(spec.name), f"{landing_dir}/{spec.landing_file}"
        )

    return dict(
        run_concurrently(tables.spark, write_landing_file, tables.dataset.tables)
    )


def land_raw_files(
    spark: SparkSession, raw_dir: str, landing_dir: str, dataset: Dataset
) -> dict[str, int]:
    """Populate a landing folder from raw CSV files, converting the tables whose landing format is NDJSON."""
    return land_tables(TextTables.from_csv(spark, raw_dir, dataset), landing_dir)
