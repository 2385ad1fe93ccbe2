"""Resumable full refresh from the landing zone through Bronze to Silver."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.operators.audit_columns import as_utc
from cupel.operators.conversion import audit_casts
from cupel.operators.gates import GateError
from cupel.operators.profiling import row_counts
from cupel.operators.stacking import union_reports
from cupel.plans.bronze import ingest_sources
from cupel.plans.silver import refine
from cupel.runtime import create_literal_df, run_concurrently
from cupel.sources.storage import StoragePath
from cupel.sources.tables import BRONZE, SILVER, Lakehouse
from cupel.specs import Dataset, TableSpec

log = logging.getLogger(__name__)

WRITTEN, REFUSED = "written", "refused"


@dataclass(frozen=True)
class Outcome:
    """The result of processing one table, with the 1-based number of the run that produced it."""

    layer: str
    table: str
    run_no: int
    status: str = WRITTEN
    new_nulls: int = 0
    refusal: str | None = None
    fallback_rows: int | None = None
    uncovered_keys: dict[str, int] = field(default_factory=dict)


class Journal:
    """Checkpoint log for one refresh, stored as one small file per started run and per processed table."""

    def __init__(self, lake: Lakehouse, run_ts: datetime) -> None:
        self._folder = StoragePath(
            lake.spark, f"{lake.root}/journal/{as_utc(run_ts):%Y%m%dT%H%M%S.%fZ}"
        )

    def start_run(self) -> int:
        run_no = len(self._folder.names("run-*.started")) + 1
        (self._folder / f"run-{run_no}.started").write_text("")
        return run_no

    def once(
        self, layer: str, build_table: Callable[[TableSpec], Outcome], spec: TableSpec
    ) -> Outcome:
        """Build a table, or return its checkpointed outcome if an earlier run already processed it.

        The checkpoint is written after the table, so a partial write is never marked complete.
        """
        checkpoint_path = self._folder / f"{layer}_{spec.name}.json"
        if checkpoint_path.exists():
            return Outcome(**json.loads(checkpoint_path.read_text()))
        outcome = build_table(spec)
        checkpoint_path.write_text(json.dumps(asdict(outcome)))
        return outcome


def refresh(
    lake: Lakehouse,
    dataset: Dataset,
    landing: str,
    run_ts: datetime,
    strict: bool = False,
) -> list[Outcome]:
    """Build all Bronze tables, then all Silver tables in dependency order.

    A table that fails a data quality check keeps its previous version and does not block other tables. Any other
    failure aborts the run. ``run_ts`` identifies the refresh: rerunning with the same value skips tables that
    were already processed.
    """
    journal = Journal(lake, run_ts)
    run_no = journal.start_run()
    log.info(
        "run %d of the refresh with run time %s", run_no, as_utc(run_ts).isoformat()
    )

    def build_bronze(spec: TableSpec) -> Outcome:
        ingest_sources(lake, [spec], landing, run_ts)
        return Outcome(BRONZE, spec.name, run_no)

    def build_silver(spec: TableSpec) -> Outcome:
        make_outcome = partial(Outcome, SILVER, spec.name, run_no)
        try:
            report = refine(lake, spec, run_ts, strict)
        except GateError as error:
            log.error("silver_%s was refused: %s", spec.name, error)
            return make_outcome(
                REFUSED, _count_unreadable(lake, spec), refusal=str(error)
            )
        return make_outcome(
            WRITTEN,
            report.new_nulls,
            None,
            report.fallback_rows,
            dict(report.uncovered_keys),
        )

    outcomes = run_concurrently(
        lake.spark, partial(journal.once, BRONZE, build_bronze), dataset.tables
    )
    for stage in silver_stages(dataset):
        outcomes += run_concurrently(
            lake.spark, partial(journal.once, SILVER, build_silver), stage
        )
    return outcomes


def silver_stages(dataset: Dataset) -> list[list[TableSpec]]:
    """Group tables into stages that depend only on earlier stages. Tables that only need casting come first."""

    def get_stage_number(spec: TableSpec) -> int:
        if not (spec.lookup or spec.collapse or spec.grain):
            return 0
        return 1 + max(
            (get_stage_number(dataset[name]) for name in spec.depends_on), default=0
        )

    stage_numbers = sorted(set(map(get_stage_number, dataset.tables)))
    return [
        [spec for spec in dataset.tables if get_stage_number(spec) == number]
        for number in stage_numbers
    ]


def _count_unreadable(lake: Lakehouse, spec: TableSpec) -> int:
    if not spec.types:
        return 0
    return (
        audit_casts(lake.read(BRONZE, spec.name), spec.types)
        .agg(F.sum("new_nulls"))
        .first()[0]
    )


def stored_outcomes(lake: Lakehouse, outcomes: Sequence[Outcome]) -> DataFrame:
    """Return ``layer, table_name, run_no, status, new_nulls, n_rows`` for each outcome.

    ``n_rows`` is counted from the stored table, and is null if the table failed a data quality check.
    """
    outcomes_df = create_literal_df(
        lake.spark,
        [
            (
                outcome.layer,
                outcome.table,
                outcome.run_no,
                outcome.status,
                outcome.new_nulls,
            )
            for outcome in outcomes
        ],
        "layer string, table_name string, run_no int, status string, new_nulls bigint",
    )
    counts_by_layer = {}
    for layer in (BRONZE, SILVER):
        if written := [
            outcome.table
            for outcome in outcomes
            if (outcome.layer, outcome.status) == (layer, WRITTEN)
        ]:
            counts_by_layer[layer] = row_counts(lake.read_all(layer, written))
    return outcomes_df.join(
        union_reports(counts_by_layer, "layer"), ["layer", "table_name"], "left"
    )


def reconcile_layers(lake: Lakehouse, outcomes: Sequence[Outcome]) -> DataFrame:
    """Compare Bronze and Silver per table, returning ``table_name, bronze_rows, new_nulls, status, silver_rows``."""

    def get_layer_value(layer: str, column: str) -> Column:
        return F.max(F.when(F.col("layer") == layer, F.col(column)))

    return (
        stored_outcomes(lake, outcomes)
        .groupBy("table_name")
        .agg(
            get_layer_value(BRONZE, "n_rows").alias("bronze_rows"),
            get_layer_value(SILVER, "new_nulls").alias("new_nulls"),
            get_layer_value(SILVER, "status").alias("status"),
            get_layer_value(SILVER, "n_rows").alias("silver_rows"),
        )
    )
