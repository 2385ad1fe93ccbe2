"""CLI command handlers. Each returns a report to print or save, or None if it has no report."""

from __future__ import annotations

import logging
from argparse import Namespace
from collections.abc import Mapping
from dataclasses import astuple
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from cupel.marketplace import (
    GEOLOCATION,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
    REQUIRED_RELATIONS,
    UPDATE_SCHEMA,
)
from cupel.models import (
    freight,
    late_delivery,
    product_category,
    review_score,
    training,
)
from cupel.operators.conversion import infer_schema
from cupel.operators.keys import key_uniqueness
from cupel.operators.rules import check_rules, suggest_rules
from cupel.plans import bronze, daily_orders, quarantine, review_sources, silver
from cupel.plans.gold import build_gold
from cupel.plans.investigation import changes_since, investigate_duplicates
from cupel.plans.landing import land_raw_files
from cupel.plans.order_updates import merge_updates
from cupel.plans.profile import profile_folder
from cupel.plans.refresh import reconcile_layers, silver_stages
from cupel.plans.refresh import refresh as run_refresh
from cupel.plans.star_schema import build_star_schema
from cupel.queries import catalog
from cupel.runtime import create_literal_df, run_concurrently
from cupel.sources.tables import BRONZE, QUALITY, SILVER, Lakehouse
from cupel.sources.text_tables import TextTables
from cupel.specs import TableSpec
from cupel.streaming.duplicates import Deduplicate, DuplicateMonitor
from cupel.streaming.inbox import read_text_stream, read_parquet_stream
from cupel.streaming.ingestion import (
    BronzeIngest,
    IncrementalKeyAggregation,
    SilverItems,
)
from cupel.streaming.orders import CurrentOrders, QualityWindows, OrderReviewJoin

log = logging.getLogger(__name__)

MODELS = {
    model.NAME: model
    for model in (freight, late_delivery, product_category, review_score)
}

# Maps each streaming job to the inbox subfolders it reads.
STREAM_SOURCES = {
    "bronze_reviews": ["review_lines"],
    "silver_items": ["order_items"],
    "current_orders": ["order_updates"],
    "distinct_updates": ["order_updates"],
    "update_quality": ["order_updates"],
    "locations": ["geolocation"],
    "payment_duplicates": ["order_payments"],
    "reviewed_orders": ["orders", "order_reviews"],
}


class TablesRefused(Exception):
    """Raised when a refresh completes but some tables fail data quality checks. ``report`` covers all tables."""

    def __init__(self, rejection_reasons: Mapping[str, str], report: DataFrame) -> None:
        super().__init__(
            "; ".join(
                f"{table}: {reason}" for table, reason in rejection_reasons.items()
            )
        )
        self.report = report


def land(spark: SparkSession, args: Namespace) -> DataFrame:
    """Populate a landing folder from raw CSV files, converting tables to NDJSON where configured."""
    return _build_row_count_report(
        spark, land_raw_files(spark, args.raw, args.landing, args.dataset)
    )


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest landed files into string-typed Bronze tables with lineage metadata."""
    return _build_row_count_report(
        spark,
        bronze.ingest_sources(
            _open_lakehouse(spark, args),
            _get_table_specs(args),
            args.landing,
            args.run_time,
        ),
    )


def refine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild Silver tables from Bronze, and report values that failed type conversion."""
    lake = _open_lakehouse(spark, args)
    selected_specs = _get_table_specs(args)

    def refine_table(spec: TableSpec) -> silver.RefineReport:
        return silver.refine(lake, spec, args.run_time, args.strict)

    reports = []
    for stage in silver_stages(args.dataset):
        reports += run_concurrently(
            spark, refine_table, [spec for spec in stage if spec in selected_specs]
        )
    return silver.audit_frame(spark, reports)


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest and refine all tables. Rerun with the same --run-time to resume after a failure."""
    lake = _open_lakehouse(spark, args)
    outcomes = run_refresh(lake, args.dataset, args.landing, args.run_time, args.strict)
    report = reconcile_layers(lake, outcomes)
    if rejection_reasons := {
        outcome.table: outcome.refusal for outcome in outcomes if outcome.refusal
    }:
        raise TablesRefused(rejection_reasons, report)
    return report


def profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report sizes, duplicate keys, nulls, orphans, distributions and time ranges of raw CSV files."""
    return profile_folder(spark, args.raw, args.dataset).orderBy(
        "table_name", "check_name", "subject"
    )


def schema(spark: SparkSession, args: Namespace) -> DataFrame:
    """Infer the column types of raw CSV files from all their values."""
    return infer_schema(
        TextTables.from_csv(spark, args.raw, args.dataset).texts()
    ).orderBy("table_name", "position")


def inventory(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the columns and row counts of stored Bronze tables."""
    lake = _open_lakehouse(spark, args)
    table_names = [spec.name for spec in _get_table_specs(args)]
    for name in table_names:
        log.info(
            "lineage of two rows of %s: %s",
            name,
            bronze.lineage_preview(lake, name).collect(),
        )
    return bronze.inventory(lake, table_names).orderBy("table_name", "position")


def keys(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare the uniqueness of a Bronze table's candidate keys, by default its declared key and grain."""
    spec = args.dataset[args.table]
    candidate_keys = (
        args.key
        or [key for key in (spec.key, spec.grain) if key]
        or [list(spec.columns)]
    )
    return key_uniqueness(
        _open_lakehouse(spark, args).read(BRONZE, spec.name), candidate_keys
    )


def duplicates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Classify the duplicate keys in a Bronze table, save the results, and show an example conflict."""
    spec = args.dataset[args.table]
    return investigate_duplicates(
        _open_lakehouse(spark, args), spec.name, spec.key or list(spec.columns)
    ).example


def changes(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the rows added to and removed from a Silver table since an earlier version."""
    return changes_since(_open_lakehouse(spark, args), SILVER, args.table, args.since)


def learn_rules(spark: SparkSession, args: Namespace) -> DataFrame:
    """Infer validation rules from the Bronze tables and save them."""
    return _open_lakehouse(spark, args).publish(
        QUALITY, "rules", suggest_rules(_load_bronze_tables(spark, args).texts())
    )


def apply_rules(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate the Bronze tables against the saved rules, listing those with the lowest support first."""
    return check_rules(
        _load_bronze_tables(spark, args).texts(),
        _open_lakehouse(spark, args).read(QUALITY, "rules"),
    ).orderBy("support")


def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split the Bronze order items into a valid table and a quarantine table."""
    report = quarantine.validate_items(
        _open_lakehouse(spark, args), _load_bronze_tables(spark, args)
    )
    counts = {
        "passed": report.rows_passed,
        "quarantined": report.rows_quarantined,
        **report.rows_per_rule,
    }
    return create_literal_df(spark, counts.items(), "outcome string, n_rows bigint")


def repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a typed copy of a Bronze table with misspelled values and keys repaired, and count the repairs."""
    repaired_df = quarantine.repair_rows(_load_bronze_tables(spark, args), args.table)
    return (
        _open_lakehouse(spark, args)
        .publish(SILVER, f"repaired_{args.table}", repaired_df)
        .groupBy("repaired_columns")
        .count()
    )


def remove_orphans(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a copy of the Bronze order tables with orphan rows removed."""
    reports = quarantine.remove_orphans(
        _open_lakehouse(spark, args),
        _load_bronze_tables(spark, args),
        REQUIRED_RELATIONS,
    )
    return quarantine.cleanup_frame(spark, reports)


def merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert a batch of order updates into the Silver orders table."""
    updates_df = spark.read.schema(UPDATE_SCHEMA).parquet(args.updates)
    report = merge_updates(
        _open_lakehouse(spark, args),
        updates_df,
        args.run_time,
        PurePosixPath(args.updates).name,
    )
    return create_literal_df(
        spark, [astuple(report)], "inserted bigint, replaced bigint, set_aside bigint"
    )


def gold(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the Gold reporting tables."""
    return _build_row_count_report(
        spark,
        build_gold(_open_lakehouse(spark, args), _load_bronze_tables(spark, args)),
    )


def star(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the star schema: four dimension tables and the order item fact table."""
    reports = build_star_schema(
        _open_lakehouse(spark, args), _load_bronze_tables(spark, args)
    )
    return create_literal_df(
        spark,
        map(astuple, reports),
        "table_name string, rows_written long, unknown_references long",
    )


def summarize(spark: SparkSession, args: Namespace) -> DataFrame:
    """Initialize the daily order summary from Bronze, or apply a numbered incremental load of order updates."""
    if args.load is None:
        report = daily_orders.initialize_summary(
            _open_lakehouse(spark, args), _load_bronze_tables(spark, args)
        )
    else:
        load_number, path = args.load
        updates_df = spark.read.schema(UPDATE_SCHEMA).parquet(path)
        report = daily_orders.apply_load(
            _open_lakehouse(spark, args), updates_df, int(load_number)
        )
    return create_literal_df(
        spark, [astuple(report)], "load_no int, added long, changed long, removed long"
    )


def consolidate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest additional review files and rebuild Silver reviews from all sources, keeping each latest revision."""
    review_sources.ingest_review_files(
        _open_lakehouse(spark, args), args.csv, args.json, args.run_time
    )
    reports = review_sources.consolidate_reviews(
        _open_lakehouse(spark, args), args.run_time
    )
    report_schema = (
        "source string, read long, kept long, superseded long, quarantined long"
    )
    return create_literal_df(spark, map(astuple, reports), report_schema)


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save a model, and report its evaluation metric on the holdout set."""
    result = MODELS[args.model].train(
        _open_lakehouse(spark, args), _load_bronze_tables(spark, args)
    )
    return create_literal_df(
        spark, [(result.metric, result.quality)], "metric string, quality double"
    )


def predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply a saved model to the current Bronze tables."""
    model = MODELS[args.model]
    return model.predict(
        training.load_model(_open_lakehouse(spark, args), args.model),
        model.examples(_load_bronze_tables(spark, args)),
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job from its checkpoint until all available data is processed, or at each --every interval."""
    job_dir = f"{args.root}/streams/{args.job}"
    sources = STREAM_SOURCES[args.job]

    def read_source_stream(source: str) -> DataFrame:
        source_dir = f"{args.inbox}/{source}"
        if source == "review_lines":
            return read_text_stream(spark, source_dir)
        source_schema = (
            UPDATE_SCHEMA
            if source == "order_updates"
            else args.dataset[source].text_schema
        )
        return read_parquet_stream(spark, source_dir, source_schema)

    job_factories = {
        "bronze_reviews": lambda: BronzeIngest(spark, job_dir, ORDER_REVIEWS),
        "silver_items": lambda: SilverItems(
            spark, job_dir, _load_bronze_tables(spark, args)
        ),
        "current_orders": lambda: CurrentOrders(spark, job_dir),
        "distinct_updates": lambda: Deduplicate(
            spark, job_dir, ["extracted_at", *ORDERS.columns]
        ),
        "update_quality": lambda: QualityWindows(spark, job_dir),
        "locations": lambda: IncrementalKeyAggregation(spark, job_dir, GEOLOCATION),
        "payment_duplicates": lambda: DuplicateMonitor(
            spark, job_dir, ORDER_PAYMENTS.key
        ),
        "reviewed_orders": lambda: OrderReviewJoin(spark, job_dir),
    }
    job_factories[args.job]().run(*map(read_source_stream, sources), every=args.every)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query over an extract, or over the Bronze tables of a Parquet lakehouse."""
    return catalog()[args.name](spark, args.data)


def _open_lakehouse(spark: SparkSession, args: Namespace) -> Lakehouse:
    return Lakehouse(spark, args.root, args.format, args.database)


def _load_bronze_tables(spark: SparkSession, args: Namespace) -> TextTables:
    return TextTables.from_bronze(_open_lakehouse(spark, args), args.dataset)


def _get_table_specs(args: Namespace) -> list[TableSpec]:
    return [args.dataset[name] for name in args.tables or args.dataset.names]


def _build_row_count_report(
    spark: SparkSession, row_counts: Mapping[str, int]
) -> DataFrame:
    return create_literal_df(
        spark, row_counts.items(), "table_name string, rows_written bigint"
    )
