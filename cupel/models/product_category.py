"""Predict missing product categories from numeric product attributes.

The attributes are roughly log-normal within a category, so Gaussian naive Bayes on the log-transformed values
fits well and needs a single pass over the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.marketplace import CATEGORY, PRODUCTS
from cupel.models import training
from cupel.models.training import TEST, TRAIN, TrainingResult
from cupel.operators.gates import GateError
from cupel.runtime import materialize
from cupel.sources.tables import Lakehouse
from cupel.sources.text_tables import TextTables

NAME = "product_category"
# The model holds every category in memory.
MAX_CATEGORIES = 10_000
_MEASURES = list(PRODUCTS.types)


def examples(tables: TextTables) -> DataFrame:
    """Build one example per product. Products whose ID ends in 0, 1 or 2 form the test set."""
    is_test = F.right("product_id", F.lit(1)).isin("0", "1", "2")
    log_cols = [F.when(F.col(name) > 0, F.log(name)).alias(name) for name in _MEASURES]
    return tables.merged("products").select(
        "product_id", CATEGORY, training.split(F.col(CATEGORY), is_test), *log_cols
    )


def fit(train_df: DataFrame) -> PipelineModel:
    n_categories = train_df.select(CATEGORY).distinct().count()
    if n_categories > MAX_CATEGORIES:
        raise GateError(
            f"{n_categories} categories are more than the {MAX_CATEGORIES} that the model can hold"
        )
    if not n_categories:
        return training.constant_model(predicted_category="CAST(NULL AS string)")
    label_indexer = StringIndexer(inputCol=CATEGORY, outputCol="label").fit(train_df)
    stages = [
        training.fit_preprocessor(train_df, _MEASURES),
        VectorAssembler(
            inputCols=[f"clean_{name}" for name in _MEASURES], outputCol="features"
        ),
        NaiveBayes(modelType="gaussian"),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(train_df))


def predict(model: PipelineModel, products: DataFrame) -> DataFrame:
    scored_df = model.transform(products)
    confidence = F.lit(None).cast("double")
    if "probability" in scored_df.columns:
        # Zero-variance features produce NaN probabilities; report these as zero confidence.
        confidence = F.nanvl(F.array_max(vector_to_array("probability")), F.lit(0.0))
    return scored_df.select(
        "product_id",
        CATEGORY,
        "split",
        "predicted_category",
        confidence.alias("confidence"),
    )


def train(lake: Lakehouse, tables: TextTables) -> TrainingResult:
    """Fit and save the model, then evaluate its accuracy on the test set."""
    products = materialize(examples(tables))
    model = fit(training.filter_split(products, TRAIN))
    training.save_model(lake, NAME, model)
    predictions = predict(model, products)
    is_correct = (F.col("predicted_category") == F.col(CATEGORY)).cast("double")
    accuracy = (
        training.filter_split(predictions, TEST).agg(F.mean(is_correct)).first()[0]
    )
    return training.log_training_result(
        NAME, TrainingResult(predictions, "accuracy", accuracy)
    )
