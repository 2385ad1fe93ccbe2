"""Quality classifier based on perplexity under an n-gram model of trusted text, with per-language thresholds.

The model is interpolated modified Kneser-Ney (Chen and Goodman, 1998), estimated with aggregations and joins.
It is stored so that the log probability of a text is a plain sum over its n-grams of all orders. An n-gram's weight
is its log probability gain over backing off, plus its log backoff weight as a context for the next word. Unseen
n-grams have zero weight. Scoring therefore needs a single join and no cross-shard lookups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.arrays import lengths_to_parent_indices, concat_ranges
from cupel.llm.corpus import (
    bounded_sample,
    corpus_workspace,
    deduplicate_by_doc_id,
    select_texts,
)
from cupel.llm.key_weights import MAX_BROADCAST_KEYS, sum_key_weights
from cupel.llm.ngram_counts import EMPTY_CONTEXT, NgramLevel, count_ngrams, ngrams
from cupel.llm.screens import split_by_ids
from cupel.operators.joins import skew_safe_join
from cupel.operators.running_totals import with_running_total
from cupel.runtime import Workspace, materialize, union_all

# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Per-document overhead added to the text size when sampling, which bounds the number of documents in a sample.
_DOCUMENT_BYTES = 64
# Quantiles are computed from a log-scale perplexity histogram whose bins are 0.23% wide.
_BANDS_PER_DECADE = 1000


@dataclass(frozen=True)
class NgramModel:
    """``weights`` is a materialized table of ``key, frequency, weight``. Each token also adds ``log10_unknown``."""

    order: int
    weights: DataFrame
    log10_unknown: float


def classify_quality(
    docs: DataFrame,
    trusted: DataFrame,
    order: int = 3,
    keep_quantile: float = 0.9,
    max_training_bytes: int | None = None,
    fence: float | None = None,
    n_passes: int = 3,
) -> DataFrame:
    """Score each document that has a ``doc_id`` and classify it against its language's perplexity thresholds.

    Returns ``doc_id, lang, n_tokens, log10_probability, perplexity, threshold, bucket, kept``.

    Trains on all documents whose ``doc_id`` is in ``trusted``, or on a random sample of them if ``max_training_bytes``
    is set. Scores and thresholds cover all documents: see ``score_perplexity`` and ``with_language_thresholds``.
    Increasing ``n_passes`` uses less disk and takes longer, without changing the result.

    A model gives its own training texts much lower perplexity than unseen texts of equal quality, which would bias
    the quantiles. Texts are therefore split into two folds by hash, and each fold is scored by a model trained on the
    other fold's trusted texts. It falls back to its own trusted texts only if the other fold has none.
    """
    with corpus_workspace(docs.sparkSession) as workspace:
        docs = deduplicate_by_doc_id(docs)
        texts, train_ids = select_texts(docs), trusted.select("doc_id")
        if max_training_bytes is not None:
            sizes = texts.select(
                "doc_id", (F.length("text") + _DOCUMENT_BYTES).alias("cost")
            )
            eligible = workspace.store(sizes.join(train_ids, "doc_id", "left_semi"))
            train_ids = bounded_sample(
                eligible,
                F.col("cost") > 0,
                F.col("cost"),
                max_training_bytes,
                within=workspace,
            )
        train_df = split_by_ids(texts, train_ids)[0].join(
            train_ids.hint("merge"), "doc_id", "left_semi"
        )

        in_first_fold = F.xxhash64("text") < 0
        fold_scores = []
        for in_fold in (in_first_fold, ~in_first_fold):
            fit_df, eval_df = workspace.store(train_df.filter(~in_fold)), texts.filter(
                in_fold
            )
            model = train_kneser_ney(
                train_df if fit_df.isEmpty() else fit_df,
                order,
                workspace,
                eval_df,
                n_passes,
            )
            workspace.release(fit_df)
            fold_scores.append(workspace.store(_score_texts(eval_df, model)))
            workspace.release(model.weights)
        scored = workspace.store(
            docs.select("doc_id", "lang").join(
                union_all(fold_scores).hint("merge"), "doc_id"
            )
        )
        return with_language_thresholds(scored, keep_quantile, fence)


def train_kneser_ney(
    docs: DataFrame,
    order: int = 3,
    within: Workspace | None = None,
    only_for: DataFrame | None = None,
    n_passes: int = 1,
) -> NgramModel:
    """Train a model on all rows of ``docs``. If ``within`` is given, the model's lifetime is tied to that workspace.

    Tokens are whitespace-separated words with ASCII letters lowercased, plus an end marker. N-grams are compared by
    hash. All out-of-vocabulary words share one extra vocabulary entry, which has probability 1 if ``docs`` is empty.

    With ``only_for``, weights that those documents never look up are pruned. The pruned model scores them exactly as
    the full model would, and must not be used on other documents. See ``count_ngrams`` for ``n_passes``.
    """
    if order < 1 or n_passes < 1:
        raise ValueError(
            "order must be at least 1" if order < 1 else "n_passes must be at least 1"
        )
    with corpus_workspace(docs.sparkSession, within) as workspace:
        with corpus_workspace(docs.sparkSession) as count_workspace:
            query_texts = None if only_for is None else select_texts(only_for)
            levels = count_ngrams(
                select_texts(docs), query_texts, order, n_passes, count_workspace
            )
            uniform_prob = 1 / (levels[0].grams.count() + 1)
            discounted_levels = [_apply_discounts(level, workspace) for level in levels]

        weight_dfs, lower_order = [], None
        for n, (grams, contexts) in enumerate(discounted_levels, start=1):
            if n == 1:
                joined = grams.join(F.broadcast(contexts), "context").withColumn(
                    "lower", F.lit(uniform_prob)
                )
            else:
                joined = skew_safe_join(grams, contexts.hint("merge"), ["context"])
                # Only an n-gram retained by a fingerprint collision can lack its suffix, and it is never looked up.
                joined = skew_safe_join(
                    joined, lower_order.hint("merge"), ["suffix"], "inner"
                )
            prob_expr = "(discounted / total + backoff * lower)"
            estimates = workspace.store(
                joined.selectExpr(
                    "key",
                    "frequency",
                    f"{prob_expr} AS p",
                    f"log10({prob_expr} / backoff / lower) AS weight",
                )
            )
            workspace.release(grams)
            lower_order = estimates.selectExpr("key AS suffix", "p AS lower")
            backoffs = contexts.selectExpr(
                "context AS key", "1L AS frequency", "log10(backoff) AS weight"
            )
            weight_dfs += [estimates.drop("p"), backoffs]

        summed = (
            union_all(weight_dfs)
            .groupBy("key")
            .agg(F.max("frequency").alias("frequency"), F.sum("weight"))
        )
        root_backoff = F.max(
            F.when(F.col("key") == EMPTY_CONTEXT, F.col("weight"))
        ).alias("backoff")
        weights, metrics = workspace.store_measured(
            summed.toDF("key", "frequency", "weight"), root_backoff
        )
        return NgramModel(
            order,
            workspace.keep(weights),
            math.log10(uniform_prob) + (metrics["backoff"] or 0.0),
        )


def score_perplexity(
    docs: DataFrame, model: NgramModel, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return ``doc_id, n_tokens, log10_probability, perplexity`` for each document that has a ``doc_id``.

    A null or empty text is scored as the end marker alone.
    """
    return _score_texts(
        select_texts(deduplicate_by_doc_id(docs)), model, max_broadcast_keys
    )


def with_language_thresholds(
    scored: DataFrame, keep_quantile: float = 0.9, fence: float | None = None
) -> DataFrame:
    """Add ``threshold``, ``bucket`` and ``kept`` to a DataFrame with ``lang`` and ``perplexity`` columns.

    The threshold is the ``keep_quantile`` of perplexity within the row's language, rounded up by at most 0.23%.
    Rows at or below it are kept. The bucket is the tercile within the language: ``head``, ``middle`` or ``tail``.
    Tied rows get the same result, and a null language forms its own group.

    A quantile alone rejects the same fraction of every language, however clean. With ``fence``, only outliers are
    rejected: the threshold is at least that many interquartile ranges above the upper quartile, on a log scale.
    """
    band = F.ceil(F.round(F.log10("perplexity") * _BANDS_PER_DECADE, 6))

    def quantile(fraction: float) -> Column:
        return F.min(
            F.when(F.col("so_far") / F.col("total") >= fraction, F.col("band"))
        )

    max_band = quantile(keep_quantile)
    if fence is not None:
        max_band = F.greatest(
            max_band, quantile(0.75) + F.ceil(fence * (quantile(0.75) - quantile(0.25)))
        )
    head_cutoff, middle_cutoff, keep_cutoff = (
        F.col("_cuts")[index] for index in range(3)
    )
    cols = {
        "threshold": F.pow(10.0, keep_cutoff / _BANDS_PER_DECADE),
        "bucket": F.when(band <= head_cutoff, "head")
        .when(band <= middle_cutoff, "middle")
        .otherwise("tail"),
        "kept": band <= keep_cutoff,
    }
    with corpus_workspace(scored.sparkSession) as workspace:
        histogram = workspace.store(scored.groupBy("lang", band.alias("band")).count())
        totals = histogram.groupBy("lang").agg(F.sum("count").alias("total"))
        cumulative = with_running_total(
            histogram, "so_far", F.col("count"), ["band"], workspace, by=["lang"]
        )
        by_language = skew_safe_join(
            cumulative, totals, ["lang"], match_nulls=True
        ).groupBy("lang")
        cutoffs = by_language.agg(
            F.array(quantile(1 / 3), quantile(2 / 3), max_band).alias("_cuts")
        )
        return materialize(
            skew_safe_join(scored, cutoffs, ["lang"], match_nulls=True)
            .withColumns(cols)
            .drop("_cuts")
        )


def _score_texts(
    texts: DataFrame, model: NgramModel, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    extract_keys = partial(_iter_scoring_ngrams, order=model.order)
    weight_sums = sum_key_weights(
        texts, extract_keys, model.weights, max_broadcast_keys, screen=True
    )
    n_tokens = F.expr(f"(n_keys - {model.order - 1}) DIV {model.order}")
    log10_probability = F.col("total") + n_tokens * model.log10_unknown
    return weight_sums.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        log10_probability.alias("log10_probability"),
        F.pow(10.0, -log10_probability / n_tokens).alias("perplexity"),
    )


def _apply_discounts(
    level: NgramLevel, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Materialize the level's n-grams with their ``discounted`` counts, and a ``context, total, backoff`` table."""
    count = F.col("count")
    discount = F.element_at(
        F.lit(list(_estimate_discounts(level.tallies))),
        F.least(count, F.lit(3)).cast("int"),
    )
    total, total_discount = (
        F.sum(F.col("n_grams") * column) for column in (count, discount)
    )
    by_context = level.tallies.filter("context IS NOT NULL").groupBy("context")
    return (
        workspace.store(
            level.grams.withColumn("discounted", count - discount).drop("count")
        ),
        workspace.store(
            by_context.agg(
                total.alias("total"), (total_discount / total).alias("backoff")
            )
        ),
    )


def _estimate_discounts(count_histogram: DataFrame) -> Sequence[float]:
    """Estimate Chen and Goodman's discounts from the number of n-grams with counts of 1, 2, 3 and 4."""
    n_grams = count_histogram.agg(
        *(F.sum(F.when(F.col("count") == k, F.col("n_grams"))) for k in range(1, 5))
    ).first()
    if not all(n_grams):
        return _FALLBACK_DISCOUNTS
    ratio = n_grams[0] / (n_grams[0] + 2 * n_grams[1])
    discounts = [k - (k + 1) * ratio * n_grams[k] / n_grams[k - 1] for k in (1, 2, 3)]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _iter_scoring_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashes and text indices for the n-grams ending at each token, then for the context-only start markers."""
    grams_by_order, starts, n_tokens = ngrams(texts, order)
    positions = concat_ranges(starts, n_tokens)
    text_indices = lengths_to_parent_indices(n_tokens)
    for grams in grams_by_order:
        yield grams[positions], text_indices
    for grams in grams_by_order[:-1]:
        yield grams[starts - 1], np.arange(len(texts))
