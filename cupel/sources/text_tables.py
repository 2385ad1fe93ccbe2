"""A common interface for reading a dataset's raw string tables from Bronze, CSV files or a Parquet extract."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from cupel.marketplace import MARKETPLACE
from cupel.operators.audit_columns import drop_metadata
from cupel.operators.collapse import merge_duplicates
from cupel.operators.conversion import cast_columns
from cupel.runtime import run_concurrently
from cupel.sources.files import scan_csv_raw
from cupel.sources.tables import BRONZE, Lakehouse
from cupel.specs import Dataset, TableSpec


class TextTables:
    """Lazy views of each table: raw strings, typed, deduplicated, or merged to one row per key."""

    def __init__(
        self,
        spark: SparkSession,
        dataset: Dataset,
        read: Callable[[TableSpec], DataFrame],
    ) -> None:
        self.spark = spark
        self.dataset = dataset
        self._read = cache(lambda name: read(dataset[name]))

    @classmethod
    def from_bronze(cls, lake: Lakehouse, dataset: Dataset = MARKETPLACE) -> TextTables:
        return cls(
            lake.spark,
            dataset,
            lambda spec: drop_metadata(lake.read(BRONZE, spec.name)),
        )

    @classmethod
    def from_csv(
        cls, spark: SparkSession, folder: str, dataset: Dataset = MARKETPLACE
    ) -> TextTables:
        def read(spec: TableSpec) -> DataFrame:
            path = f"{folder}/{spec.raw_file}"
            columns = list(spec.columns)
            return scan_csv_raw(
                spark,
                path,
                columns,
                multi_line=spec.multi_line,
                line_ending=spec.line_ending,
            )

        return cls(spark, dataset, read)

    @classmethod
    def from_extract(
        cls, spark: SparkSession, folder: str, dataset: Dataset = MARKETPLACE
    ) -> TextTables:
        """Read from an extract folder containing one all-string ``raw_<table>.parquet`` per table."""

        def read(spec: TableSpec) -> DataFrame:
            return spark.read.schema(spec.text_schema).parquet(
                f"{folder}/raw_{spec.name}.parquet"
            )

        return cls(spark, dataset, read)

    def text(self, name: str) -> DataFrame:
        return self._read(name)

    def texts(self, *names: str) -> dict[str, DataFrame]:
        """Read the named raw tables (all by default), listing their files concurrently."""
        table_names = names or self.dataset.names
        return dict(
            zip(table_names, run_concurrently(self.spark, self.text, table_names))
        )

    def typed(self, name: str) -> DataFrame:
        return cast_columns(self.text(name), self.dataset[name].types)

    def without_copies(self, name: str) -> DataFrame:
        """Drop exact duplicates from the raw rows, then cast to the declared types."""
        return cast_columns(self.text(name).distinct(), self.dataset[name].types)

    def merged(self, name: str) -> DataFrame:
        """Return one typed row per declared key, taking the minimum non-null value of each column."""
        return merge_duplicates(self.typed(name), self.dataset[name].key)
