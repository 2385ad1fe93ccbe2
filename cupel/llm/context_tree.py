"""Score texts by their code length under context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. Each decision has a context tree in which a node at depth ``d``
represents the preceding ``d`` bytes. Every node predicts the next bit from its counts with the Krichevsky-Trofimov
estimator, weighted equally against the product of its children. This mixes all prunings of the tree, so long
contexts only carry weight where they improve the prediction.

The weights depend only on counts, so the tree is built level by level with aggregations. The model is then frozen,
and a byte's code length depends only on its n-gram: the byte and its full context, packed into one integer with the
most recent bytes least significant. Nodes use the same encoding, except that the lowest byte holds a leading 1
followed by the bits decided so far.

All joins use a sort-merge hint. Otherwise Spark would estimate table sizes from the Parquet files, where an n-gram
takes a few bytes, and broadcast millions of decisions that need 100x as much memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.arrays import (
    CHUNK_BYTES,
    lengths_to_offsets,
    sliding_uint64_view,
    lengths_to_parent_indices,
)
from cupel.llm.corpus import corpus_workspace, deduplicate_by_doc_id, select_texts
from cupel.llm.key_weights import MAX_BROADCAST_KEYS, count_keys, sum_key_weights
from cupel.runtime import Workspace, materialize

# End-of-text marker, also used to pad the initial context. Never occurs in a text after whitespace normalization.
_BOUNDARY = b"\n"


def context_tree_scores(
    docs: DataFrame,
    is_train: Column,
    depth: int = 4,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return ``doc_id, n_bytes, code_bits, bits_per_byte, log10_probability`` for each non-null ``doc_id``.

    The model is trained on documents where ``is_train`` is true, with contexts of up to ``depth`` bytes. Each text is
    encoded as its ASCII-lowercased words, joined by single spaces and followed by an end-of-text byte. A null or
    empty text is encoded as just that byte. With no training documents, every byte costs 8 bits.
    """
    if not 0 <= depth <= 7:
        raise ValueError("depth must be between 0 and 7")
    extract_ngrams = partial(_iter_byte_ngrams, depth=depth)
    with corpus_workspace(docs.sparkSession) as workspace:
        texts = select_texts(
            deduplicate_by_doc_id(docs), is_train.eqNullSafe(True).alias("trains")
        )
        ngram_counts = workspace.store(count_keys(texts, extract_ngrams))
        weights = workspace.store(_code_lengths(ngram_counts, depth, workspace))
        return materialize(
            sum_key_weights(texts, extract_ngrams, weights, max_broadcast_keys).select(
                "doc_id",
                F.col("n_keys").alias("n_bytes"),
                F.col("total").alias("code_bits"),
                (F.col("total") / F.col("n_keys")).alias("bits_per_byte"),
                (F.col("total") * -math.log10(2)).alias("log10_probability"),
            )
        )


def _iter_byte_ngrams(
    texts: pa.Array, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    normalized = [
        b" ".join(text.lower().split()) + _BOUNDARY for text in texts.to_pylist()
    ]
    offsets = lengths_to_offsets(np.fromiter(map(len, normalized), np.int64))
    windows = sliding_uint64_view(b"".join(7 * _BOUNDARY + text for text in normalized))
    for start in range(0, offsets[-1], CHUNK_BYTES):
        text_indices = lengths_to_parent_indices(
            np.diff(offsets.clip(start, start + CHUNK_BYTES))
        )
        positions = np.arange(start, start + len(text_indices)) + 7 * text_indices
        yield windows[positions].astype(np.uint64) & _low_bytes_mask(
            depth + 1
        ), text_indices


def _low_bytes_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


def _code_lengths(
    ngram_counts: DataFrame, depth: int, workspace: Workspace
) -> DataFrame:
    """Return ``key, frequency, weight``, where ``weight`` is the code length in bits of the n-gram's last byte."""
    decisions = ngram_counts.selectExpr(
        "*", "explode(sequence(0, 7)) AS place"
    ).selectExpr(
        "key",
        "frequency",
        "n_train",
        "(key & -256) | shiftright(256 + (key & 255), place + 1) AS node",
        "shiftright(key, place) & 1 AS bit",
    )
    leaves = _predictions(_weighted_levels(decisions, depth, workspace))
    by_ngram = decisions.join(leaves.hint("merge"), "node").groupBy("key", "frequency")
    return by_ngram.agg(
        F.expr("-sum(log2(if(bit = 1, p_one, p_zero)))").alias("weight")
    )


def _weighted_levels(
    decisions: DataFrame, depth: int, workspace: Workspace
) -> list[DataFrame]:
    """Return one DataFrame per tree level, root first, with each node's bit counts and weighted probability.

    ``share`` is the fraction of that probability contributed by the node's own estimate rather than its children.
    """
    bit_counts = decisions.groupBy("node").agg(
        F.expr("sum(n_train * (1 - bit)) AS zeros"),
        F.expr("sum(n_train * bit) AS ones"),
    )
    levels = [
        workspace.store(
            bit_counts.withColumns(
                {"log_weighted": _log_kt_estimate(), "share": F.lit(1.0)}
            )
        )
    ]
    for n_bytes in range(depth, 0, -1):
        children = levels[0].groupBy(
            F.expr(f"node & {_low_bytes_mask(n_bytes)}L").alias("node")
        )
        bit_counts = children.agg(
            F.sum("zeros").alias("zeros"),
            F.sum("ones").alias("ones"),
            F.sum("log_weighted").alias("split"),
        )
        level = bit_counts.withColumn("own", _log_kt_estimate()).selectExpr(
            "node",
            "zeros",
            "ones",
            "greatest(own, split) + log1p(exp(-abs(own - split))) - ln(2) AS log_weighted",
            "1 / (1 + exp(split - own)) AS share",
        )
        levels.insert(0, workspace.store(level))
    return levels


def _predictions(levels: list[DataFrame]) -> DataFrame:
    """Return ``node, p_zero, p_one`` for each leaf, mixing the estimates along its root-to-leaf path by ``share``."""

    def accumulate_estimates(nodes: DataFrame) -> DataFrame:
        return nodes.selectExpr(
            "node",
            "p_zero + undecided * share * (zeros + 0.5D) / (zeros + ones + 1) AS p_zero",
            "p_one + undecided * share * (ones + 0.5D) / (zeros + ones + 1) AS p_one",
            "undecided * (1 - share) AS undecided",
        )

    mixture = accumulate_estimates(
        levels[0].selectExpr("*", "0D AS p_zero", "0D AS p_one", "1D AS undecided")
    )
    for n_bytes, level in enumerate(levels[1:], start=1):
        children = level.withColumn(
            "parent", F.expr(f"node & {_low_bytes_mask(n_bytes)}L")
        )
        mixture = accumulate_estimates(
            children.join(
                mixture.withColumnRenamed("node", "parent").hint("merge"), "parent"
            )
        )
    return mixture.drop("undecided")


def _log_kt_estimate() -> Column:
    """Return the natural log of the Krichevsky-Trofimov probability for the bit counts ``zeros`` and ``ones``."""
    numerator = f"{_log_gamma('zeros + 0.5D')} + {_log_gamma('ones + 0.5D')}"
    return F.expr(
        f"if(zeros + ones = 0, 0D, {numerator} - {_log_gamma('zeros + ones + 1D')} - ln(pi()))"
    )


def _log_gamma(x: str) -> str:
    """Build a log-gamma SQL expression using Stirling's series at ``x + 10``, where it is accurate to 1e-12."""
    z = f"({x} + 10)"
    rising_factorial = " * ".join(f"({x} + {step})" for step in range(10))
    series = f"(1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / {z} / {z}) / {z} / {z}) / {z} / {z}) / {z}"
    return f"(({z} - 0.5D) * ln({z}) - {z} + ln(2 * pi()) / 2 + {series} - ln({rising_factorial}))"
