"""Streaming jobs for orders: current state, daily data quality metrics, and the join with reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cupel.functions.times import SECONDS_PER_DAY, seconds_between
from cupel.marketplace import (
    DELIVERED_AT,
    ORDER_REVIEWS,
    ORDERS,
    PURCHASED_AT,
    UPDATE_VERSION,
)
from cupel.operators.collapse import get_latest_per_key
from cupel.operators.conversion import cast_columns, has_unparseable
from cupel.operators.joins import two_sided_salted_join
from cupel.operators.profiling import count_violations
from cupel.streaming.job import StreamJob
from cupel.streaming.sinks import AppendTable, BatchTable, UpsertTable

LATE_AFTER_SECONDS = SECONDS_PER_DAY
REVIEW_WINDOW_DAYS = 60
REVIEW_WINDOW_SECONDS = REVIEW_WINDOW_DAYS * SECONDS_PER_DAY

_ANSWER_TIMESTAMP_COLUMN = "review_answer_timestamp"
_ORDER_COLUMNS = ("order_id", "order_status", PURCHASED_AT)
_REVIEW_COLUMNS = ("order_id", "review_id", "review_score", _ANSWER_TIMESTAMP_COLUMN)


class CurrentOrders(StreamJob):
    """Upsert each order's latest update into ``orders``; updates with a null order ID go to ``set_aside``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.orders = UpsertTable(spark, f"{folder}/orders", ORDERS.key)
        self.set_aside = AppendTable(spark, f"{folder}/set_aside")

    def writers(self, updates: DataFrame) -> dict[str, DataStreamWriter]:
        typed = cast_columns(
            updates.select(*ORDERS.columns, "update_id", "extracted_at"), ORDERS.types
        )
        latest = get_latest_per_key(
            typed, ORDERS.key, UPDATE_VERSION, F.count("*").alias("n_updates")
        )
        return {
            "orders": self.orders.sink(latest),
            "set_aside": self.set_aside.sink(updates.filter("order_id IS NULL")),
        }


class QualityWindows(StreamJob):
    """Maintain data quality counts per extraction date in ``metrics``. Late rows update the date they were extracted on."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.metrics = UpsertTable(spark, f"{folder}/metrics", ["window_start"])

    def writers(self, updates: DataFrame) -> dict[str, DataStreamWriter]:
        typed = cast_columns(
            updates.withColumn("_unreadable", has_unparseable(ORDERS.types)),
            ORDERS.types,
        )
        window_start = F.col("extracted_at").cast("date").cast("timestamp_ntz")
        delay = seconds_between(F.col("extracted_at"), F.col("received_at"))
        daily_metrics = typed.groupBy(window_start.alias("window_start")).agg(
            F.count("*").alias("n_rows"),
            F.count_if(delay > LATE_AFTER_SECONDS).alias("n_late"),
            F.count_if(F.col("order_id").isNull()).alias("n_null_key"),
            F.count_if("_unreadable").alias("n_unreadable"),
            count_violations(PURCHASED_AT, DELIVERED_AT).alias("n_impossible"),
        )
        return {"metrics": self.metrics.sink(daily_metrics)}


class OrderReviewJoin(StreamJob):
    """Join each order row to its reviews answered within 60 days of purchase, and append the matches to ``pairs``.

    A stream-stream join would keep all rows of an order in one partition indefinitely. Instead, both sides are stored
    and each batch is joined with the rows received so far, salting the order keys that are currently hot. A pair is
    emitted by the batch in which its second row arrives. Only stored days within the review window of a batch are read,
    so the cost of processing roughly on-time rows does not grow with the history.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.pairs = BatchTable(spark, f"{folder}/pairs")

    def writers(
        self, orders: DataFrame, reviews: DataFrame
    ) -> dict[str, DataStreamWriter]:
        events = (
            cast_columns(orders, ORDERS.types)
            .select(*_ORDER_COLUMNS)
            .unionByName(
                cast_columns(reviews, ORDER_REVIEWS.types).select(*_REVIEW_COLUMNS),
                allowMissingColumns=True,
            )
        )
        with_day = events.withColumn(
            "day",
            F.unix_date(
                F.coalesce(PURCHASED_AT, _ANSWER_TIMESTAMP_COLUMN).cast("date")
            ),
        )
        return {
            "pairs": with_day.dropna(
                subset=["order_id", "day"]
            ).writeStream.foreachBatch(self._match)
        }

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        def join_events(order_events: DataFrame, review_events: DataFrame) -> DataFrame:
            orders = order_events.select(*_ORDER_COLUMNS).filter(
                F.col(PURCHASED_AT).isNotNull()
            )
            reviews = review_events.select(*_REVIEW_COLUMNS).filter(
                F.col(_ANSWER_TIMESTAMP_COLUMN).isNotNull()
            )
            delay = seconds_between(
                F.col(PURCHASED_AT), F.col(_ANSWER_TIMESTAMP_COLUMN)
            )
            return two_sided_salted_join(orders, reviews, ["order_id"]).filter(
                delay.between(0, REVIEW_WINDOW_SECONDS)
            )

        history = BatchTable(batch_df.sparkSession, f"{self.folder}/arrived")
        history.append(batch_df, batch_id)
        new_events = history.read([batch_id])
        min_day, max_day = new_events.agg(
            F.min("day") - REVIEW_WINDOW_DAYS, F.max("day") + REVIEW_WINDOW_DAYS
        ).first()

        def read_window(n_batches: int) -> DataFrame:
            return history.read(range(n_batches)).filter(
                F.col("day").between(min_day, max_day)
            )

        matches = join_events(new_events, read_window(batch_id + 1))
        self.pairs.append(
            (
                matches.union(join_events(read_window(batch_id), new_events))
                if batch_id
                else matches
            ),
            batch_id,
        )
