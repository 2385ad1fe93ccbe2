"""Shared model utilities: train/test splitting, numeric preprocessing, persistence and evaluation."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.times import timestamp_ntz_lit
from cupel.sources.tables import Lakehouse
from cupel.sources.versions import resolve_read_path, new_version

log = logging.getLogger(__name__)

MODELS_DIR = "models"
TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
DEFAULT_TEST_FROM = "2024-07-01"

_CLIP_QUANTILE = 0.001


@dataclass(frozen=True)
class TrainingResult:
    """Predictions for all rows, with the test set metric value in ``quality`` (None if it cannot be computed)."""

    predictions: DataFrame
    metric: str
    quality: float | None


def split(label: Column, is_test: Column) -> Column:
    return (
        F.when(label.isNull(), UNLABELLED)
        .when(is_test, TEST)
        .otherwise(TRAIN)
        .alias("split")
    )


def split_by_time(label: Column, event_time: Column, test_from: str) -> Column:
    return split(label, event_time >= timestamp_ntz_lit(test_from))


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    return df.filter(F.col("split") == split_name)


def fit_preprocessor(
    train_df: DataFrame, columns: Sequence[str], **derived_features: str
) -> SQLTransformer:
    """Fit a stage that adds ``clean_<column>``, with outliers clipped and nulls imputed with the median.

    Values are clipped to the 0.1% and 99.9% training quantiles, so outliers cannot dominate a least-squares fit.
    ``derived_features`` defines additional columns as SQL expressions over the cleaned ones.
    """
    probs = [_CLIP_QUANTILE, 0.5, 1 - _CLIP_QUANTILE]
    quantiles = train_df.agg(
        *(F.percentile_approx(F.col(name).cast("double"), probs) for name in columns)
    ).first()
    clean_exprs = [
        f"least(greatest(coalesce({name}, {median!r}D), {low!r}D), {high!r}D) AS clean_{name}"
        for name, (low, median, high) in zip(
            columns, (values or (0.0, 0.0, 0.0) for values in quantiles)
        )
    ]
    outer_select = ", ".join(
        [
            "*",
            *(
                f"{expression} AS {name}"
                for name, expression in derived_features.items()
            ),
        ]
    )
    return SQLTransformer(
        statement=f"SELECT {outer_select} FROM (SELECT *, {', '.join(clean_exprs)} FROM __THIS__)"
    )


def constant_model(**outputs: str) -> PipelineModel:
    """Return a fallback model that adds the given SQL constants, for use when training data is insufficient."""
    columns = ", ".join(f"{value} AS {name}" for name, value in outputs.items())
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__")]
    )


def save_model(lake: Lakehouse, name: str, model: PipelineModel) -> None:
    with new_version(lake.spark, lake.path(MODELS_DIR, name)) as version_path:
        model.save(version_path)


def load_model(lake: Lakehouse, name: str) -> PipelineModel:
    return PipelineModel.load(
        resolve_read_path(lake.spark, lake.path(MODELS_DIR, name))
    )


def held_out_auc(
    predictions: DataFrame, label_col: str, probability_col: str
) -> float | None:
    """Return the ROC AUC on the test set, or None unless both classes are present.

    The AUC is computed from a histogram of the log-odds with at most 12,001 bins, which avoids sorting the rows.
    """
    p = F.greatest(F.least(F.col(probability_col), F.lit(1 - 1e-13)), F.lit(1e-13))
    bins = filter_split(predictions, TEST).groupBy(F.floor(200 * F.log(p / (1 - p))))
    concordant_pairs = positives = negatives = 0
    for _, n_true, n_false in sorted(
        bins.agg(F.count_if(label_col), F.count_if(~F.col(label_col))).collect()
    ):
        concordant_pairs += n_true * (negatives + n_false / 2)
        positives = positives + n_true
        negatives = negatives + n_false
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )


def log_training_result(name: str, result: TrainingResult) -> TrainingResult:
    log.info("%s: %s on the test rows is %s", name, result.metric, result.quality)
    return result
