"""Silver jobs: cast raw Bronze strings, enrich or aggregate according to the table spec, and validate.

Every job overwrites its entire table and returns a ``RefineReport``. Values that fail to cast log a warning;
a failed data quality check raises ``GateError`` before anything is written.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession

from cupel.functions.columns import all_not_null
from cupel.operators.audit_columns import add_processed_timestamp
from cupel.operators.collapse import merge_partial_aggregates, partial_aggregate
from cupel.operators.conversion import AuditedConversion, ColumnAudit, cast_columns
from cupel.operators.gates import (
    GateError,
    require_key_count,
    require_castable,
    require_unique,
)
from cupel.operators.joins import fill_defaults, lookup_enrich
from cupel.operators.profiling import count_fallbacks
from cupel.operators.relations import key_coverage
from cupel.runtime import create_literal_df, materialize_with_metrics, run_concurrently
from cupel.sources.tables import BRONZE, SILVER, Lakehouse
from cupel.specs import TableSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefineReport:
    """Metrics from one Silver job.

    ``fallback_rows`` counts the rows of an enriched table that received the default value. ``uncovered_keys``
    maps each table that references an aggregated table to its number of distinct unmatched keys.
    """

    table: str
    rows_written: int
    audit: Sequence[ColumnAudit] = ()
    fallback_rows: int | None = None
    uncovered_keys: Mapping[str, int] = field(default_factory=dict)

    @property
    def new_nulls(self) -> int:
        return sum(column.new_nulls for column in self.audit)


def audit_frame(spark: SparkSession, reports: Sequence[RefineReport]) -> DataFrame:
    """Combine the cast audits of several jobs into a DataFrame with one row per cast column."""
    rows = [
        (
            report.table,
            c.column_name,
            c.data_type,
            report.rows_written,
            c.nulls_before,
            c.nulls_after,
            c.new_nulls,
        )
        for report in reports
        for c in report.audit
    ]
    fields = "table_name string, column_name string, data_type string"
    return create_literal_df(
        spark,
        rows,
        f"{fields}, n_rows long, nulls_before long, nulls_after long, new_nulls long",
    )


def refine(
    lake: Lakehouse, spec: TableSpec, run_ts: datetime, strict: bool = False
) -> RefineReport:
    """Run the Silver job that matches the spec. In ``strict`` mode, any cast failure rejects the table."""
    if strict:
        require_castable(lake.read(BRONZE, spec.name), spec.types)
    if spec.lookup:
        return refine_enriched(lake, spec, run_ts)
    if spec.collapse:
        return refine_collapsed(lake, spec, run_ts)
    if spec.grain:
        return refine_gated(lake, spec, run_ts)
    if not spec.types:
        return refine_passthrough(lake, spec.name, run_ts)
    return convert_and_store(lake, spec, lake.read(BRONZE, spec.name), run_ts)


def refine_passthrough(lake: Lakehouse, table: str, run_ts: datetime) -> RefineReport:
    """Promote a table to Silver, adding only the processing timestamp."""
    return RefineReport(table, _write(lake, table, lake.read(BRONZE, table), run_ts))


def refine_typed(
    lake: Lakehouse, specs: Sequence[TableSpec], run_ts: datetime
) -> list[RefineReport]:
    """Cast several tables concurrently and write them to Silver, keeping every row."""

    def cast_table(spec: TableSpec) -> RefineReport:
        return convert_and_store(lake, spec, lake.read(BRONZE, spec.name), run_ts)

    return run_concurrently(lake.spark, cast_table, specs)


def refine_gated(lake: Lakehouse, spec: TableSpec, run_ts: datetime) -> RefineReport:
    """Cast and write a table only if it is unique on its grain. Rows are never deduplicated to pass the check."""
    bronze_df = lake.read(BRONZE, spec.name)
    require_unique(cast_columns(bronze_df, spec.types), spec.grain)
    return convert_and_store(lake, spec, bronze_df, run_ts)


def refine_enriched(lake: Lakehouse, spec: TableSpec, run_ts: datetime) -> RefineReport:
    """Cast a table and enrich it with a column from a Silver lookup table.

    Nulls are filled after the join, so an unmatched key keeps its value and only a null key gets the default.
    """
    lookup = spec.lookup
    if not lake.has(SILVER, lookup.table):
        raise GateError(
            f"{spec.name} needs the Silver table {lookup.table}, which has never been written"
        )
    conversion = AuditedConversion(spec.types)
    typed_df = conversion.apply(lake.read(BRONZE, spec.name))
    metrics = typed_df.agg(*conversion.sums()).first()
    audit = warn_about_new_nulls(spec.name, conversion.report(metrics))

    lookup_df = lake.read(SILVER, lookup.table)
    enriched_df = lookup_enrich(
        typed_df.drop(*conversion.counters), lookup_df, [lookup.on], [lookup.column]
    )
    filled_df = fill_defaults(
        enriched_df, dict.fromkeys([lookup.on, lookup.column], lookup.default)
    )
    observation = Observation()
    n_rows = _write(
        lake,
        spec.name,
        filled_df.observe(observation, count_fallbacks(lookup.column, lookup.default)),
        run_ts,
    )

    n_fallback = observation.get["n_fallback"]
    log.info(
        "%s: %d rows have %s = %r", spec.name, n_fallback, lookup.column, lookup.default
    )
    if n_added := n_rows - metrics[conversion.ROWS]:
        log.warning(
            "%s: repeated keys in %s added %d rows", spec.name, lookup.table, n_added
        )
    return RefineReport(spec.name, n_rows, audit, fallback_rows=n_fallback)


def refine_collapsed(
    lake: Lakehouse, spec: TableSpec, run_ts: datetime
) -> RefineReport:
    """Aggregate a table to one row per key, and write it only if no key was dropped. A null key fails this check.

    Bronze is read once: the cast audit is computed in the same aggregation, and the key count check takes the
    source keys from the resulting groups. Lineage columns are dropped, since an aggregated row has many sources.
    """
    keys = [spec.collapse.key]
    means = spec.collapse.means
    modes = spec.collapse.modes
    conversion = AuditedConversion(spec.types)
    typed_df = conversion.apply(lake.read(BRONZE, spec.name))
    aggs = conversion.sums()
    partial_df = partial_aggregate(typed_df, keys, means, modes, *aggs)
    groups, metrics = materialize_with_metrics(
        merge_partial_aggregates(partial_df, keys, means, modes, *aggs), *aggs
    )
    audit = warn_about_new_nulls(spec.name, conversion.report(metrics))

    aggregated_df = require_key_count(
        groups, groups.filter(all_not_null(keys)).drop(*conversion.counters), keys
    )
    n_rows = _write(lake, spec.name, aggregated_df, run_ts)
    return RefineReport(
        spec.name, n_rows, audit, uncovered_keys=_uncovered_keys(lake, spec)
    )


def _uncovered_keys(lake: Lakehouse, spec: TableSpec) -> dict[str, int]:
    relations = [
        relation
        for relation in spec.coverage_relations
        if lake.has(SILVER, relation.child)
    ]
    if not relations:
        return {}
    tables = lake.read_all(
        SILVER, [spec.name, *(relation.child for relation in relations)]
    )
    missing_key_counts = dict(
        key_coverage(tables, relations).select("child_table", "missing_keys").collect()
    )
    log.info("distinct keys that %s does not cover: %s", spec.name, missing_key_counts)
    return missing_key_counts


def convert_and_store(
    lake: Lakehouse, spec: TableSpec, bronze_df: DataFrame, run_ts: datetime
) -> RefineReport:
    """Cast raw rows and overwrite the Silver table, collecting the cast audit and row count in the same pass."""
    # There is no shuffle between the observation and the write, so retried tasks are not double-counted.
    conversion = AuditedConversion(spec.types)
    observation = Observation()
    typed_df = (
        conversion.apply(bronze_df)
        .observe(observation, *conversion.sums())
        .drop(*conversion.counters)
    )
    n_rows = _write(lake, spec.name, typed_df, run_ts)
    return RefineReport(
        spec.name,
        n_rows,
        warn_about_new_nulls(spec.name, conversion.report(observation.get)),
    )


def _write(lake: Lakehouse, table: str, df: DataFrame, run_ts: datetime) -> int:
    return lake.replace(SILVER, table, add_processed_timestamp(df, run_ts))


def warn_about_new_nulls(table: str, audit: list[ColumnAudit]) -> list[ColumnAudit]:
    for column in audit:
        if n_failed := column.new_nulls:
            log.warning(
                "%s.%s: %d values are unreadable as %s",
                table,
                column.column_name,
                n_failed,
                column.data_type,
            )
    return audit
