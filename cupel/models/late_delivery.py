"""Predict, at purchase time, the probability that an order will miss its estimated delivery date.

Late orders are rare, so the model is a ridge regression of log delivery duration, trained on all delivered
orders. The probability of being late is the tail probability, beyond the deadline, of a logistic
distribution centred on that prediction.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.times import days_between, is_later_day
from cupel.marketplace import DELIVERED_AT, ESTIMATED_DELIVERY, PURCHASED_AT
from cupel.models import training
from cupel.models.training import TRAIN, TrainingResult
from cupel.plans.gold import orders_with_state
from cupel.plans.places import with_shipping_distance
from cupel.runtime import materialize
from cupel.sources.tables import Lakehouse
from cupel.sources.text_tables import TextTables

NAME = "late_delivery"
_NUMBERS = ["megametres", "root_megametres", "log_allowed_days", "n_items"]
_LABELS = ["customer_state", "seller_id"]

# States and sellers are hashed into a fixed number of features, so the model does not grow with the data.
_N_WEIGHTS = 2**15
# Regularization halves the observed effect of a state or seller with about this many orders.
_PRIOR_ORDERS = 10.0


def examples(
    tables: TextTables, test_from: str = training.DEFAULT_TEST_FROM
) -> DataFrame:
    """Build one example per order that has a purchase time and an estimated delivery date.

    Seller and distance come from the order's farthest item. Purchases on or after ``test_from`` form the
    test set. ``is_late`` and ``log_days`` are targets and must not be used as features.
    """
    farthest_item = F.max(F.struct("distance_km", "seller_id"))
    routes = with_shipping_distance(tables.text("order_items"), tables).groupBy(
        "order_id"
    )
    routes = routes.agg(
        F.count("*").alias("n_items"),
        farthest_item["seller_id"].alias("seller_id"),
        (farthest_item["distance_km"] / 1000).alias("megametres"),
    )
    orders = (
        orders_with_state(tables)
        .dropna(subset=[PURCHASED_AT, ESTIMATED_DELIVERY])
        .join(routes, "order_id", "left")
    )

    is_late = is_later_day(F.col(DELIVERED_AT), F.col(ESTIMATED_DELIVERY))
    delivery_days = days_between(F.col(PURCHASED_AT), F.col(DELIVERED_AT))
    allowed_days = (
        days_between(
            F.col(PURCHASED_AT),
            F.col(ESTIMATED_DELIVERY).cast("date").cast("timestamp_ntz"),
        )
        + 1
    )
    return orders.select(
        "order_id",
        training.split_by_time(is_late, F.col(PURCHASED_AT), test_from),
        is_late.alias("is_late"),
        F.when(delivery_days >= 0, F.log1p(delivery_days)).alias("log_days"),
        F.log1p(F.greatest(allowed_days, F.lit(0.0))).alias("log_allowed_days"),
        "megametres",
        F.sqrt("megametres").alias("root_megametres"),
        "n_items",
        *_LABELS,
    )


def fit(train_df: DataFrame) -> PipelineModel:
    delivered_df = train_df.filter(F.col("log_days").isNotNull())
    n_orders, label_stddev = delivered_df.agg(
        F.count("*"), F.stddev_pop("log_days")
    ).first()
    if not label_stddev:
        late_rate = train_df.agg(F.mean(F.col("is_late").cast("double"))).first()[0]
        return training.constant_model(late_probability=f"{late_rate or 0.0!r}D")

    feature_cols = [*(f"clean_{name}" for name in _NUMBERS), *_LABELS]
    reg_param = _PRIOR_ORDERS * label_stddev / n_orders
    stages = [
        training.fit_preprocessor(delivered_df, _NUMBERS),
        FeatureHasher(
            inputCols=feature_cols, outputCol="features", numFeatures=_N_WEIGHTS
        ),
        LinearRegression(
            labelCol="log_days",
            regParam=reg_param,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        ),
    ]
    duration_model = Pipeline(stages=stages).fit(delivered_df)
    scale = (
        max(duration_model.stages[-1].summary.rootMeanSquaredError, 1e-3)
        * math.sqrt(3)
        / math.pi
    )
    query = f"SELECT *, 1 / (1 + exp((log_allowed_days - prediction) / {scale!r}D)) AS late_probability FROM __THIS__"
    return PipelineModel([*duration_model.stages, SQLTransformer(statement=query)])


def predict(model: PipelineModel, orders: DataFrame) -> DataFrame:
    return model.transform(orders).select(
        "order_id", "split", "is_late", "late_probability"
    )


def train(
    lake: Lakehouse, tables: TextTables, test_from: str = training.DEFAULT_TEST_FROM
) -> TrainingResult:
    """Fit and save the model, then evaluate its ROC AUC on the test set."""
    orders = materialize(examples(tables, test_from))
    model = fit(training.filter_split(orders, TRAIN))
    training.save_model(lake, NAME, model)
    predictions = predict(model, orders)
    auc = training.held_out_auc(predictions, "is_late", "late_probability")
    return training.log_training_result(NAME, TrainingResult(predictions, "AUC", auc))
