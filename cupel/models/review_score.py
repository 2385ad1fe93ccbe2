"""Predict from a review's text whether its score is low, for reviews with a missing or unparseable score.

The model is naive Bayes on binary term features from the full title and message. Feature hashing avoids
collecting a vocabulary, so training is a single pass. Class weights are balanced, since smoothing would
otherwise bias every rare term towards the minority class; the true class priors are restored at prediction time.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.models import training
from cupel.models.training import TRAIN, TrainingResult
from cupel.runtime import materialize
from cupel.sources.tables import Lakehouse
from cupel.sources.text_tables import TextTables

NAME = "review_score"
_N_WORD_HASHES = 2**16
_SMOOTHING = 10.0


def examples(
    tables: TextTables, test_from: str = training.DEFAULT_TEST_FROM
) -> DataFrame:
    """Build one example per review with a message. Reviews created on or after ``test_from`` form the test set."""
    score = F.col("review_score")
    is_low = F.when(score.between(1, 5), score <= 2)
    reviews = tables.merged("order_reviews").filter(
        F.col("review_comment_message") != ""
    )
    return reviews.select(
        "review_id",
        training.split_by_time(is_low, F.col("review_creation_date"), test_from),
        is_low.alias("is_low"),
        F.concat_ws(" ", "review_comment_title", "review_comment_message").alias(
            "text"
        ),
    )


def fit(train_df: DataFrame) -> PipelineModel:
    labelled_df = train_df.withColumn("label", F.col("is_low").cast("double"))
    low_prior = labelled_df.agg(F.mean("label")).first()[0]
    if low_prior in (None, 0, 1):
        return training.constant_model(
            low_probability=f"{0.5 if low_prior is None else low_prior}D"
        )
    stages = [
        RegexTokenizer(
            inputCol="text",
            outputCol="words",
            pattern=r"[\p{L}\p{M}\p{N}]+|\p{So}",
            gaps=False,
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_N_WORD_HASHES,
            binary=True,
        ),
        NaiveBayes(smoothing=_SMOOTHING, weightCol="weight"),
        SQLTransformer(
            statement=f"SELECT *, {low_prior!r}D AS share_low FROM __THIS__"
        ),
    ]
    class_weight = F.when(F.col("is_low"), 0.5 / low_prior).otherwise(
        0.5 / (1 - low_prior)
    )
    return Pipeline(stages=stages).fit(labelled_df.withColumn("weight", class_weight))


def predict(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    scored_df = model.transform(reviews)
    if "probability" in scored_df.columns:
        balanced_probs = vector_to_array("probability")
        low_prior = F.col("share_low")
        weighted_low = balanced_probs[1] * low_prior
        weighted_high = balanced_probs[0] * (1 - low_prior)
        scored_df = scored_df.withColumn(
            "low_probability", weighted_low / (weighted_low + weighted_high)
        )
    return scored_df.select("review_id", "split", "is_low", "low_probability")


def train(
    lake: Lakehouse, tables: TextTables, test_from: str = training.DEFAULT_TEST_FROM
) -> TrainingResult:
    """Fit and save the model, then evaluate its ROC AUC on the test set."""
    reviews = materialize(examples(tables, test_from))
    model = fit(training.filter_split(reviews, TRAIN))
    training.save_model(lake, NAME, model)
    predictions = predict(model, reviews)
    auc = training.held_out_auc(predictions, "is_low", "low_probability")
    return training.log_training_result(NAME, TrainingResult(predictions, "AUC", auc))
