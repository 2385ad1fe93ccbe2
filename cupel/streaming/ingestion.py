"""Streaming ingestion into the Bronze and Silver layers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.listener import StreamingQueryProgress

from cupel.functions.json_lines import CORRUPT_RECORD
from cupel.marketplace import ORDER_ITEMS, UNKNOWN_CATEGORY
from cupel.operators.audit_columns import (
    LINEAGE_SCHEMA,
    SOURCE_FILE,
    add_lineage_columns,
    add_processed_timestamp,
)
from cupel.operators.collapse import merge_partial_aggregates, partial_aggregate
from cupel.operators.conversion import AuditedConversion, ColumnAudit, cast_columns
from cupel.operators.joins import fill_defaults, salted_join
from cupel.plans.entities import product_categories
from cupel.runtime import materialize
from cupel.sources.files import parse_json_lines
from cupel.sources.tables import BRONZE, QUARANTINE
from cupel.sources.text_tables import TextTables
from cupel.specs import TableSpec
from cupel.streaming.job import StreamJob
from cupel.streaming.sinks import AppendTable, BatchTable, UpsertTable

log = logging.getLogger(__name__)


class BronzeIngest(StreamJob):
    """Append NDJSON records from ``read_text_stream`` to ``bronze`` as strings, and malformed ones to ``quarantine``.

    Both are partitions of one table, so each line is parsed once and a batch is committed to both atomically.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec) -> None:
        super().__init__(spark, folder)
        self._spec = spec
        self._lines = AppendTable(spark, f"{folder}/lines")

    def writers(self, lines: DataFrame) -> dict[str, DataStreamWriter]:
        parsed = parse_json_lines(lines, self._spec.text_schema)
        with_lineage = add_lineage_columns(
            parsed, F.col(SOURCE_FILE), "json", F.current_timestamp()
        )
        layer = F.when(F.isnull(CORRUPT_RECORD), BRONZE).otherwise(QUARANTINE)
        return {
            "lines": self._lines.sink(
                with_lineage.withColumn("_layer", layer)
            ).partitionBy("_layer")
        }

    def bronze(self) -> DataFrame:
        return self._stored(BRONZE, self._spec.text_schema.toDDL())

    def quarantine(self) -> DataFrame:
        return self._stored(QUARANTINE, f"{CORRUPT_RECORD} string")

    def _stored(self, layer: str, columns_ddl: str) -> DataFrame:
        lines = self._lines.read(f"{columns_ddl}, {LINEAGE_SCHEMA}, _layer string")
        return lines.filter(F.col("_layer") == layer).drop("_layer")


class SilverItems(StreamJob):
    """Append typed order items to ``silver``, enriched with their category and flags for known products and sellers.

    Products, translations and sellers are snapshotted when the job is created. The joins are salted per batch, based
    on that batch's hot product and seller keys.
    """

    def __init__(self, spark: SparkSession, folder: str, tables: TextTables) -> None:
        super().__init__(spark, folder)
        self._products = materialize(
            product_categories(tables).withColumn("product_known", F.lit(True))
        )
        self._sellers = materialize(
            tables.merged("sellers").select(
                "seller_id", F.lit(True).alias("seller_known")
            )
        )
        self._conversion = AuditedConversion(ORDER_ITEMS.types)
        self._audits: dict[int, list[ColumnAudit]] = {}
        self.silver = BatchTable(spark, f"{folder}/silver")

    def writers(self, items: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "items": add_processed_timestamp(
                items, F.current_timestamp()
            ).writeStream.foreachBatch(self._refine)
        }

    def _refine(self, batch_df: DataFrame, batch_id: int) -> None:
        items = salted_join(
            self._conversion.apply(batch_df),
            self._products,
            ["product_id"],
            source=batch_df,
        )
        items = salted_join(items, self._sellers, ["seller_id"], source=batch_df)
        items = fill_defaults(
            items,
            {
                "product_known": False,
                "seller_known": False,
                "category": UNKNOWN_CATEGORY,
            },
        )
        observation = Observation()
        self.silver.append(
            items.observe(observation, *self._conversion.sums()).drop(
                *self._conversion.counters
            ),
            batch_id,
        )
        self._audits[batch_id] = self._conversion.report(observation.get)

    def report(self, name: str, progress: StreamingQueryProgress) -> None:
        super().report(name, progress)
        column_audits = self._audits.pop(progress.batchId)
        new_nulls = {audit.column_name: audit.new_nulls for audit in column_audits}
        level = logging.WARNING if any(new_nulls.values()) else logging.INFO
        log.log(level, "%s batch %d: new nulls %s", name, progress.batchId, new_nulls)


class IncrementalKeyAggregation(StreamJob):
    """Maintain one aggregated row per key in ``collapsed``; rows with a null or unparseable key go to ``set_aside``.

    The state holds a partial aggregate per key and ``modes`` tuple. Each batch merges the partial aggregates of only
    the keys that it changed, so earlier input rows are never reread.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec) -> None:
        super().__init__(spark, folder)
        self._spec = spec
        self._key = spec.collapse.key
        self._shape = [self._key], spec.collapse.means, spec.collapse.modes
        self._tallies = UpsertTable(
            spark, f"{folder}/tallies", [self._key, *spec.collapse.modes]
        )
        self.collapsed = UpsertTable(spark, f"{folder}/collapsed", [self._key])
        self.set_aside = AppendTable(spark, f"{folder}/set_aside")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        typed = cast_columns(
            stream.withColumn("_text", F.struct("*")), self._spec.types
        )
        has_key = F.col(self._key).isNotNull()
        partial_aggs = partial_aggregate(typed.filter(has_key), *self._shape)
        return {
            "tallies": partial_aggs.writeStream.outputMode("update").foreachBatch(
                self._collapse_changed
            ),
            "set_aside": self.set_aside.sink(typed.filter(~has_key).select("_text.*")),
        }

    def _collapse_changed(self, batch_df: DataFrame, batch_id: int) -> None:
        self._tallies.upsert(batch_df, batch_id)
        affected = self._tallies.read(
            matching=self._tallies.changed_by(batch_id).select(self._key)
        )
        self.collapsed.upsert(
            merge_partial_aggregates(
                affected, *self._shape, F.sum("n_rows").alias("n_rows")
            ),
            batch_id,
        )
