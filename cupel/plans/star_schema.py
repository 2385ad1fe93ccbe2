"""A star schema of order items, for tools that expect facts to reference dimensions by surrogate key.

Every dimension has an unknown member that all null and unmatched references map to, so inner joins from the
fact table drop no rows. Surrogate keys are assigned in natural key order, which makes them deterministic.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.marketplace import PURCHASED_AT, UNKNOWN_CATEGORY
from cupel.operators.gates import GateError, require_unique
from cupel.operators.joins import fill_defaults, skew_safe_join
from cupel.operators.relations import key_coverage
from cupel.operators.running_totals import with_rank
from cupel.plans.entities import product_categories
from cupel.runtime import Workspace, create_literal_df, run_concurrently
from cupel.sources.tables import GOLD, Lakehouse
from cupel.sources.text_tables import TextTables
from cupel.specs import ForeignKey

log = logging.getLogger(__name__)

UNKNOWN_KEY = -1
FACTS = "fact_order_items"
# Maps each dimension table to its surrogate key column.
DIMENSIONS = {
    f"dim_{name}": f"{name}_key" for name in ("date", "customer", "seller", "product")
}
_MEASURES = ("order_id", "order_item_id", "price", "freight_value")


@dataclass(frozen=True)
class StarReport:
    """Metrics for one table. ``unknown_references`` counts the facts that reference a dimension's unknown member."""

    table: str
    rows_written: int
    unknown_references: int | None


def build_star_schema(lake: Lakehouse, tables: TextTables) -> list[StarReport]:
    """Overwrite the dimension and fact tables, with one fact per order item after dropping exact duplicates.

    Nothing is written unless dimension keys are unique, every foreign key resolves, and the fact count matches
    the item count.
    """
    with Workspace(lake.spark) as workspace:

        def stage_dimension(name: str) -> DataFrame:
            with Workspace(lake.spark, workspace) as staging:
                return require_unique(
                    staging.keep(
                        staging.store(_build_dimension(name, tables, staging))
                    ),
                    [DIMENSIONS[name]],
                )

        dimensions = dict(
            zip(DIMENSIONS, run_concurrently(lake.spark, stage_dimension, DIMENSIONS))
        )
        unknown_counts = [
            F.count_if(F.col(key) == UNKNOWN_KEY).alias(name)
            for name, key in DIMENSIONS.items()
        ]
        facts, counts = workspace.store_measured(
            _build_facts(tables, dimensions),
            F.count("*").alias("facts"),
            *unknown_counts,
        )
        star_tables = {**dimensions, FACTS: facts}
        _validate_star_schema(
            star_tables, counts["facts"], tables.text("order_items").distinct().count()
        )

        def write_table(name: str) -> StarReport:
            return StarReport(
                name, lake.replace(GOLD, name, star_tables[name]), counts.get(name)
            )

        reports = run_concurrently(lake.spark, write_table, star_tables)
    log.info("star schema: %s", reports)
    return reports


def denormalized_items(lake: Lakehouse) -> DataFrame:
    """Join the stored facts to their dimensions, adding each member's natural key and main attribute."""
    star_tables = lake.read_all(GOLD, [FACTS, *DIMENSIONS])
    items = star_tables[FACTS]
    for name, key in DIMENSIONS.items():
        items = skew_safe_join(items, star_tables[name], [key], "inner")
    attributes = {
        "customer": "customer_state",
        "seller": "seller_state",
        "product": "category",
    }
    dim_columns = (
        column
        for name, attr in attributes.items()
        for column in (f"{name}_key", f"{name}_id", attr)
    )
    return items.select(*_MEASURES, "date_key", *dim_columns)


def _date_key(timestamp: Column) -> Column:
    return (
        F.year(timestamp) * 10_000 + F.month(timestamp) * 100 + F.day(timestamp)
    ).alias("date_key")


def _build_dimension(name: str, tables: TextTables, workspace: Workspace) -> DataFrame:
    entity = name.removeprefix("dim_")
    key = DIMENSIONS[name]
    if entity == "date":
        dates = (
            tables.merged("orders")
            .select(F.col(PURCHASED_AT).cast("date").alias("date"))
            .dropna()
            .distinct()
        )
        date_parts = {
            "year": F.year("date"),
            "month": F.month("date"),
            "weekday": F.weekday("date") + 1,
        }
        members = dates.select(_date_key(F.col("date")), "date").withColumns(date_parts)
    else:
        source_df = (
            product_categories(tables)
            if entity == "product"
            else tables.merged(f"{entity}s")
        )
        members = with_rank(source_df, key, [f"{entity}_id"], workspace)
    unknown_member = create_literal_df(tables.spark, [(UNKNOWN_KEY,)], f"{key} int")
    dimension = unknown_member.unionByName(members, allowMissingColumns=True)
    return (
        fill_defaults(dimension, {"category": UNKNOWN_CATEGORY})
        if entity == "product"
        else dimension
    )


def _build_facts(tables: TextTables, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    orders = tables.merged("orders").select(
        "order_id", "customer_id", _date_key(F.col(PURCHASED_AT))
    )
    items = skew_safe_join(tables.without_copies("order_items"), orders, ["order_id"])
    for entity in ("customer", "seller", "product"):
        key_lookup = dimensions[f"dim_{entity}"].select(f"{entity}_id", f"{entity}_key")
        items = skew_safe_join(items, key_lookup, [f"{entity}_id"])
    key_defaults = dict.fromkeys(DIMENSIONS.values(), UNKNOWN_KEY)
    return fill_defaults(items.select(*_MEASURES, *key_defaults), key_defaults)


def _validate_star_schema(
    star_tables: Mapping[str, DataFrame], n_facts: int, n_items: int
) -> None:
    if n_facts != n_items:
        raise GateError(f"{n_items} items became {n_facts} facts")
    coverage = key_coverage(
        star_tables,
        [ForeignKey(FACTS, key, name, key) for name, key in DIMENSIONS.items()],
    )
    if incomplete_dimensions := [
        row.parent_table for row in coverage.collect() if row.missing_keys
    ]:
        raise GateError(
            f"facts point at members that {', '.join(incomplete_dimensions)} lack"
        )
