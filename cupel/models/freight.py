"""Predict the expected freight cost of an item, to impute missing charges and detect outliers.

Carriers charge a base fee plus rates by weight, volume and distance, so the model is a linear regression on
those features and their interaction terms. The normal equation solver needs only a single pass.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.marketplace import PRODUCT_SIZES
from cupel.models import training
from cupel.models.training import TEST, TRAIN, TrainingResult
from cupel.operators.joins import salted_join
from cupel.plans.places import with_shipping_distance
from cupel.runtime import materialize
from cupel.sources.tables import Lakehouse
from cupel.sources.text_tables import TextTables

NAME = "freight"
_INPUTS = ["kg", "litres", "distance_km", "price"]
_PRODUCTS = {
    "kg_km": "clean_kg * clean_distance_km",
    "litre_km": "clean_litres * clean_distance_km",
}


def examples(
    tables: TextTables, test_from: str = training.DEFAULT_TEST_FROM
) -> DataFrame:
    """Build one example per order item row. Items due to ship on or after ``test_from`` form the test set."""
    grams, length, height, width = (
        F.when(F.col(name) > 0, F.col(name).cast("double")) for name in PRODUCT_SIZES
    )
    kg = grams / 1000
    litres = length * height * width / 1000
    product_sizes = tables.merged("products").select(
        "product_id", kg.alias("kg"), litres.alias("litres")
    )
    typed_items = tables.typed("order_items")
    items = salted_join(
        with_shipping_distance(typed_items, tables),
        product_sizes,
        ["product_id"],
        source=typed_items,
    )
    split = training.split_by_time(
        F.col("freight_value"), F.col("shipping_limit_date"), test_from
    )
    return items.select("order_id", "order_item_id", "freight_value", split, *_INPUTS)


def fit(train_df: DataFrame) -> PipelineModel:
    if train_df.isEmpty():
        return training.constant_model(prediction="0D")
    stages = [
        training.fit_preprocessor(train_df, _INPUTS, **_PRODUCTS),
        VectorAssembler(
            inputCols=[*(f"clean_{name}" for name in _INPUTS), *_PRODUCTS],
            outputCol="features",
        ),
        LinearRegression(labelCol="clean_freight_value", solver="normal"),
    ]
    return Pipeline(stages=stages).fit(
        training.fit_preprocessor(train_df, ["freight_value"]).transform(train_df)
    )


def predict(model: PipelineModel, items: DataFrame) -> DataFrame:
    predicted = F.greatest("prediction", F.lit(0.0)).alias("predicted_freight")
    return model.transform(items).select(
        "order_id", "order_item_id", "freight_value", "split", predicted
    )


def train(
    lake: Lakehouse, tables: TextTables, test_from: str = training.DEFAULT_TEST_FROM
) -> TrainingResult:
    """Fit and save the model, then evaluate its mean absolute error on the test set."""
    items = materialize(examples(tables, test_from))
    model = fit(training.filter_split(items, TRAIN))
    training.save_model(lake, NAME, model)
    predictions = predict(model, items)
    mae_df = training.filter_split(predictions, TEST).agg(
        F.mean(F.abs(F.col("predicted_freight") - F.col("freight_value")))
    )
    return training.log_training_result(
        NAME, TrainingResult(predictions, "mean absolute error", mae_df.first()[0])
    )
