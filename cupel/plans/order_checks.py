"""Cross-table data quality checks on order headers, items, payments and reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import total
from cupel.functions.times import days_between, month_start
from cupel.marketplace import (
    APPROVED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY,
    SHIPPED_AT,
    PURCHASED_AT,
)
from cupel.operators.joins import skew_safe_join
from cupel.operators.monitoring import distribution_drift
from cupel.operators.outliers import anomaly_scores
from cupel.operators.relations import key_membership
from cupel.operators.sequences import number_rows
from cupel.operators.stacking import union_reports
from cupel.plans.gold import item_totals, payment_totals
from cupel.runtime import materialize
from cupel.sources.text_tables import TextTables


def completeness(tables: TextTables) -> DataFrame:
    """Count the order IDs present in each combination of the four order tables, with an example ID for each."""
    table_by_flag = {
        "in_orders": "orders",
        "in_items": "order_items",
        "in_payments": "order_payments",
        "in_reviews": "order_reviews",
    }
    orders = key_membership(
        {flag: tables.text(name) for flag, name in table_by_flag.items()}, "order_id"
    )
    return orders.groupBy(*table_by_flag).agg(
        F.count("*").alias("n_orders"), F.min("order_id").alias("example_order_id")
    )


def reconcile_payments(tables: TextTables, tolerance_cents: int = 1) -> DataFrame:
    """Reconcile each order's item and freight total with its payments, in whole cents, and assign an ``outcome``.

    The outcome is computed from the full sums. A sum that exceeds 64 bits is reported as null, so a null with an
    outcome other than ``no_items`` or ``no_payment`` indicates overflow.
    """

    def sum_cents_per_order(
        table_name: str, output_col: str, *amount_cols: str
    ) -> DataFrame:
        """Sum cents per order. Amounts that do not fit the decimal type are summed separately as doubles in ``huge``."""
        cents = {name: _to_cents(F.col(name)) for name in amount_cols}
        exact_sum = sum(map(total, cents.values())).cast("decimal(37,0)")
        overflow_sum = sum(
            total(F.when(cents[name].isNull(), F.col(name))) for name in amount_cols
        )
        df = tables.without_copies(table_name).filter(F.col("order_id").isNotNull())
        return df.groupBy("order_id").agg(
            F.struct(exact_sum.alias("exact"), overflow_sum.alias("huge")).alias(
                output_col
            )
        )

    def try_cast_cents(name: str) -> Column:
        return F.when(F.col(name)["huge"] == 0, F.col(name)["exact"].try_cast("long"))

    due_df = sum_cents_per_order("order_items", "due", "price", "freight_value")
    paid_df = sum_cents_per_order("order_payments", "paid", "payment_value")
    difference = F.expr("double(paid.exact - due.exact) + 100 * (paid.huge - due.huge)")
    outcome = (
        F.when(F.col("due").isNull(), "no_items")
        .when(F.col("paid").isNull(), "no_payment")
        .when(difference > tolerance_cents, "overpaid")
        .when(difference < -tolerance_cents, "underpaid")
        .otherwise("matched")
    )
    return due_df.join(paid_df, "order_id", "full").select(
        "order_id",
        try_cast_cents("due").alias("due_cents"),
        try_cast_cents("paid").alias("paid_cents"),
        F.try_subtract(try_cast_cents("paid"), try_cast_cents("due")).alias(
            "difference_cents"
        ),
        outcome.alias("outcome"),
    )


def _to_cents(amount: Column) -> Column:
    """Convert an amount to whole cents, rounding half away from zero. Returns a decimal so that sums are exact."""
    return (amount.try_cast("decimal(24,2)") * 100).cast("decimal(26,0)")


def monthly_drift(tables: TextTables) -> DataFrame:
    """Measure month-over-month distribution drift in order status, review score and payment type."""
    purchases = tables.merged("orders").select("order_id", PURCHASED_AT)
    payments = (
        tables.text("order_payments")
        .groupBy("order_id", "payment_type")
        .agg(F.count("*").alias("n"))
    )
    sources = {
        "order_status": (
            tables.typed("orders").withColumn("n", F.lit(1)),
            PURCHASED_AT,
        ),
        "review_score": (
            tables.typed("order_reviews").withColumn("n", F.lit(1)),
            "review_creation_date",
        ),
        "payment_type": (
            skew_safe_join(payments, purchases, ["order_id"]),
            PURCHASED_AT,
        ),
    }
    series = {
        name: df.select(
            month_start(F.col(ts_col)).alias("month_start"),
            F.col(name).cast("string").alias("value"),
            "n",
        )
        for name, (df, ts_col) in sources.items()
    }
    drift = distribution_drift(
        union_reports(series, "column_name"), "column_name", "month_start", "value", "n"
    )
    return drift.withColumnRenamed("previous", "previous_month")


def unusual_orders(tables: TextTables) -> DataFrame:
    """Return every order with its features, ``anomaly_score``, ``anomaly_rank`` and main driver (``top_feature``)."""
    orders = tables.merged("orders").join(item_totals(tables), "order_id", "left")
    orders = orders.join(payment_totals(tables), "order_id", "left")
    features = {
        "n_items": F.coalesce("n_items", F.lit(0)),
        "n_payments": F.coalesce("n_payments", F.lit(0)),
        "item_total": F.col("item_total"),
        "freight_total": F.col("freight_total"),
        "paid_total": F.col("paid_total"),
        "approval_days": days_between(F.col(PURCHASED_AT), F.col(APPROVED_AT)),
        "handover_days": days_between(F.col(APPROVED_AT), F.col(SHIPPED_AT)),
        "transit_days": days_between(F.col(SHIPPED_AT), F.col(DELIVERED_AT)),
        "promised_days": days_between(F.col(PURCHASED_AT), F.col(ESTIMATED_DELIVERY)),
    }
    features_df = materialize(
        orders.select(
            "order_id", *(value.alias(name) for name, value in features.items())
        )
    )
    scored_df = anomaly_scores(
        features_df, {name: _signed_log(F.col(name)) for name in features}
    )
    ranked_df = number_rows(
        scored_df, [F.desc("anomaly_score"), F.asc("order_id")], "anomaly_rank"
    )
    return ranked_df.select(
        "order_id", "anomaly_rank", "anomaly_score", "top_feature", *features
    )


def _signed_log(value: Column) -> Column:
    """Log-scale long-tailed amounts and durations, keeping the sign, so tenfold errors compare across magnitudes."""
    return F.signum(value) * F.log1p(F.abs(value))
