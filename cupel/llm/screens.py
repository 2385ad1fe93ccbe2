"""Fixed-size Bloom filters that prefilter join inputs to avoid shuffling rows with no match.

A filter can return false positives but never false negatives, and the downstream join is exact. Above roughly ten
million keys the filter saturates and no longer prunes rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.runtime import Workspace

# Filter size in 64-bit words. Each key sets three bits within a single word.
_N_WORDS = 1 << 19


def split_by_ids(docs: DataFrame, lookup_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs``, without shuffling it, into rows whose ``doc_id`` might be in ``lookup_ids`` and all others."""
    bloom_filter = _aggregate_bloom_words(
        lookup_ids.selectExpr("xxhash64(bigint(doc_id)) AS key")
    )
    word_index, bitmask = map(F.expr, _bloom_position_sql("xxhash64(bigint(doc_id))"))
    might_match = (word_index == bloom_filter["word"]) & (
        bitmask.bitwiseAND(bloom_filter["bits"]) == bitmask
    )
    return docs.join(F.broadcast(bloom_filter), might_match, "left_semi"), docs.join(
        F.broadcast(bloom_filter), might_match, "left_anti"
    )


def build_bloom_filter(keys: DataFrame) -> np.ndarray:
    """Build a Bloom filter from the hashes in the ``key`` column, for use with ``might_contain`` inside tasks."""
    # Spark cleans up the shuffle files of a write, but not those of ``toArrow``.
    with Workspace(keys.sparkSession) as workspace:
        nonzero_words = workspace.store(_aggregate_bloom_words(keys)).toArrow()
    bloom_filter = np.zeros(_N_WORDS, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def might_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    word = bloom_filter[keys >> 18 & _N_WORDS - 1]
    return (
        word >> (keys & 63) & word >> (keys >> 6 & 63) & word >> (keys >> 12 & 63) & 1
    ).astype(bool)


def _bloom_position_sql(key: str) -> tuple[str, str]:
    """Return SQL expressions for a key's word index and bitmask."""
    bitmask = " | ".join(
        f"shiftleft(1L, int({key} >> {shift} & 63))" for shift in (0, 6, 12)
    )
    return f"int({key} >> 18 & {_N_WORDS - 1})", bitmask


def _aggregate_bloom_words(keys: DataFrame) -> DataFrame:
    word_index, bitmask = map(F.expr, _bloom_position_sql("key"))
    return keys.groupBy(word_index.alias("word")).agg(F.bit_or(bitmask).alias("bits"))
