"""Read and write path-based tables, optionally registering them as catalog views."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.sql import identifier, literal
from cupel.operators.collapse import get_latest_per_key
from cupel.operators.upsert import replace_by_key
from cupel.runtime import run_concurrently
from cupel.sources.storage import StoragePath
from cupel.sources.versions import (
    read_upsert_keys,
    resolve_read_path,
    find_version,
    get_latest_version,
    list_required_versions,
    write_version,
)

log = logging.getLogger(__name__)

# Formats with native atomic overwrites, which need no version folders.
TRANSACTIONAL_FORMATS = ("delta",)

# Maximum number of incremental versions merged on read. The next upsert compacts the table into a full snapshot.
MAX_INCREMENTAL_VERSIONS = 8

# Medallion layers (raw, typed, reporting), then layers for rejected rows, quality results and data without orphans.
BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
QUARANTINE = "quarantine"
QUALITY = "quality"
CONSISTENT = "consistent"


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Overwrite the table at ``path`` and return its row count. A failed write leaves the existing table intact."""
    if fmt not in TRANSACTIONAL_FORMATS:
        return write_version(df, path, fmt)
    df.write.save(path, format=fmt, mode="overwrite")
    return scan_table(df.sparkSession, path, fmt).count()


def upsert_table(
    updates: DataFrame, path: str, keys: Sequence[str], fmt: str = "parquet"
) -> None:
    """Upsert ``updates``, replacing all existing rows with a matching key. Update keys must be unique and non-null.

    Usually only ``updates`` is written, as an incremental version. Columns missing from either side are null-filled.
    """
    spark = updates.sparkSession
    if fmt not in TRANSACTIONAL_FORMATS:
        folders = list_required_versions(spark, resolve_read_path(spark, path))
        if (
            folders != [path]
            and len(folders) <= MAX_INCREMENTAL_VERSIONS
            and read_upsert_keys(spark, folders[-1]) in ([], [*keys])
        ):
            write_version(updates, path, fmt, amends=keys)
            return
    overwrite_table(
        replace_by_key(scan_table(spark, path, fmt), updates, keys), path, fmt
    )


def scan_table(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    columns: Sequence[str] | None = None,
    limit: int | None = None,
    version: int | None = None,
) -> DataFrame:
    """Read a table, optionally selecting ``columns``, applying a row ``limit`` or time traveling to a ``version``."""
    if version is None:
        df = _scan_table_version(spark, resolve_read_path(spark, path), fmt)
    elif fmt in TRANSACTIONAL_FORMATS:
        df = spark.read.load(path, format=fmt, versionAsOf=version)
    elif folder := find_version(spark, path, version):
        df = _scan_table_version(spark, folder, fmt)
    else:
        raise FileNotFoundError(f"{path} has no finished version {version}")
    if columns is not None:
        df = df.select(*columns)
    return df if limit is None else df.limit(limit)


def _scan_table_version(spark: SparkSession, folder: str, fmt: str) -> DataFrame:
    snapshot, *increments = (
        spark.read.load(path, format=fmt)
        for path in list_required_versions(spark, folder)
    )
    if not increments:
        return snapshot
    keys = read_upsert_keys(spark, folder)
    indexed_dfs = (
        df.withColumn("_amendment", F.lit(i)) for i, df in enumerate(increments)
    )
    changes = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), indexed_dfs
    )
    latest_changes = (
        get_latest_per_key(changes, keys, ["_amendment"])
        if len(increments) > 1
        else changes
    )
    return replace_by_key(snapshot, latest_changes.drop("_amendment"), keys)


def register_table_view(
    spark: SparkSession, path: str, view: str, fmt: str = "parquet"
) -> None:
    """Create or update a catalog view over the current version, so it can be queried with plain Spark or SQL."""
    folders = list_required_versions(spark, resolve_read_path(spark, path))
    sources = [
        f"{fmt}.{identifier(unquote(StoragePath(spark, folder).uri()))}"
        for folder in folders
    ]
    source_columns = [
        list(map(identifier, spark.read.load(folder, format=fmt).columns))
        for folder in folders
    ]
    keys = ", ".join(map(identifier, read_upsert_keys(spark, folders[-1])))
    selects = []
    for i, source in enumerate(sources):
        columns = (
            name if name in source_columns[i] else f"NULL AS {name}"
            for name in dict.fromkeys(sum(source_columns, []))
        )
        anti_joins = (
            f"ANTI JOIN {newer_source} USING ({keys})"
            for newer_source in sources[i + 1 :]
        )
        selects.append(
            f"SELECT {', '.join(columns)} FROM {source} {' '.join(anti_joins)}"
        )
    ddl_command = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
    spark.sql(f"{ddl_command} VIEW {view} AS {' UNION ALL '.join(selects)}")


@dataclass(frozen=True)
class Lakehouse:
    """A collection of tables, each stored at ``<root>/<layer>/<layer>_<table>``.

    If ``database`` is set, each committed write is also registered as the view ``<database>.<layer>_<table>``.
    """

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    database: str | None = None

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{layer}_{table}"

    def has(self, layer: str, table: str) -> bool:
        if self.fmt in TRANSACTIONAL_FORMATS:
            return StoragePath(self.spark, self.path(layer, table)).exists()
        return get_latest_version(self.spark, self.path(layer, table)) is not None

    def read(self, layer: str, table: str, version: int | None = None) -> DataFrame:
        return scan_table(
            self.spark, self.path(layer, table), self.fmt, version=version
        )

    def read_all(self, layer: str, tables: Sequence[str]) -> dict[str, DataFrame]:
        """Read multiple tables into a dict keyed by name, listing their files concurrently."""
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, lambda table: self.read(layer, table), tables
                ),
            )
        )

    def replace(self, layer: str, table: str, df: DataFrame) -> int:
        row_count = overwrite_table(df, self.path(layer, table), self.fmt)
        log.info("%s_%s: wrote %d rows", layer, table, row_count)
        self._expose(layer, table)
        return row_count

    def amend(
        self, layer: str, table: str, updates: DataFrame, keys: Sequence[str]
    ) -> None:
        upsert_table(updates, self.path(layer, table), keys, self.fmt)
        self._expose(layer, table)

    def publish(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        self.replace(layer, table, df)
        return self.read(layer, table)

    def _expose(self, layer: str, table: str) -> None:
        if self.database:
            # Use a separate location for the database, so that dropping it cannot delete the table data.
            location = unquote(StoragePath(self.spark, f"{self.root}/_views").uri())
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {identifier(self.database)} LOCATION {literal(location)}"
            )
            view = f"{identifier(self.database)}.{identifier(f'{layer}_{table}')}"
            register_table_view(self.spark, self.path(layer, table), view, self.fmt)
