"""A unigram model with add-one (Laplace) smoothing, used as a baseline for other language models."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import total
from cupel.llm.corpus import corpus_workspace, deduplicate_by_doc_id, select_texts
from cupel.llm.key_weights import MAX_BROADCAST_KEYS, count_keys, sum_key_weights
from cupel.llm.words import TEXT_END, split_words
from cupel.runtime import materialize


def unigram_scores(
    docs: DataFrame, is_train: Column, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, train_tokens, log10_probability`` for each document, deduplicated by ID.

    Texts are split on whitespace, ASCII-lowercased and terminated with an end marker; a null or empty text has only
    that marker. Tokens are compared by hash. The training set is the documents for which ``is_train`` is true. If it
    has ``N`` tokens and a vocabulary size of ``V``, a token seen ``c`` times has probability ``(c + 1) / (N + V + 1)``.
    """
    with corpus_workspace(docs.sparkSession) as workspace:
        texts = select_texts(
            deduplicate_by_doc_id(docs), is_train.eqNullSafe(True).alias("trains")
        )
        vocab = (
            count_keys(texts, _iter_tokens)
            .filter("n_train > 0")
            .withColumn("weight", F.expr("log10(n_train + 1)"))
        )
        weights, stats = workspace.store_measured(
            vocab, total("n_train").alias("all"), F.count("*").alias("distinct")
        )
        log_denominator = math.log10(stats["all"] + stats["distinct"] + 1)
        return materialize(
            sum_key_weights(texts, _iter_tokens, weights, max_broadcast_keys).select(
                "doc_id",
                F.col("n_keys").alias("n_tokens"),
                F.col("n_found").alias("n_known"),
                F.lit(stats["all"]).cast("long").alias("train_tokens"),
                (F.col("total") - F.col("n_keys") * log_denominator).alias(
                    "log10_probability"
                ),
            )
        )


def _iter_tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    words = split_words(texts)
    yield words.hashes(), words.owners()
    yield np.full(len(texts), TEXT_END), np.arange(len(texts))
