"""Approximate metrics from small mergeable sketches, for cases where an exact result would shuffle the whole table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import explode_rows, total
from cupel.functions.sql import identifier
from cupel.operators.joins import skew_safe_join
from cupel.operators.stacking import StackedColumns

# 2**14 HyperLogLog registers give a standard error below 1% in at most 16 KB.
HLL_PRECISION = 14

# Each key sets six bits of one 64-bit word. At four keys per word, the false positive rate is about 0.4%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6

# A Bloom filter of up to four million keys (16 MB of word indexes and bits) is small enough to broadcast.
_BROADCAST_WORDS = 1_000_000


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch, hashing them first so that empty strings are counted."""
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), HLL_PRECISION)


def estimate_cardinality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name, column_name, n_values, approx_distinct`` for every column."""
    n_values = F.count("value")
    estimate = F.least(F.hll_sketch_estimate(distinct_sketch(F.col("value"))), n_values)
    return StackedColumns(tables).per_column(
        n_values.alias("n_values"), estimate.alias("approx_distinct")
    )


def estimate_quantiles(
    tables: Mapping[str, DataFrame], percents: Sequence[int], accuracy: int = 4000
) -> DataFrame:
    """Return ``table_name, column_name, percent, n_values, approx_value`` for every column of numeric tables.

    Each estimate is an actual column value, with a rank error of at most ``n_values / accuracy``.
    """
    quantiles = F.percentile_approx(
        "value", [percent / 100 for percent in percents], accuracy
    )
    sketches_df = StackedColumns(tables, "double").per_column(
        F.count("value").alias("n"), quantiles.alias("quantiles")
    )
    percentile_rows = explode_rows(
        {"percent": percent, "n_values": "n", "approx_value": f"quantiles[{index}]"}
        for index, percent in enumerate(percents)
    )
    return sketches_df.select("table_name", "column_name", percentile_rows)


def estimate_heavy_hitters(
    tables: Mapping[str, DataFrame], min_share: float = 0.01
) -> DataFrame:
    """Return ``table_name, column_name, key_value, n_values, approx_rows`` for each column's most frequent values.

    Includes every value that makes up at least ``min_share`` of the non-null rows, and none below half that share.
    This is guaranteed because the frequent-items sketch is sized to keep its error under a tenth of ``min_share``.
    """
    stack = StackedColumns(tables)
    top_k = F.call_function(
        "approx_top_k",
        F.col("value"),
        F.lit(int(2 / min_share)),
        F.lit(int(40 / min_share)),
    )
    non_null_df = stack.cells.filter(F.col("value").isNotNull())
    sketches_df = non_null_df.groupBy("column_id").agg(
        F.count("*").alias("n_values"), top_k.alias("top")
    )
    items_df = sketches_df.select(
        "column_id", "n_values", F.inline("top").alias("key_value", "approx_rows")
    )
    heavy_hitters_df = items_df.filter(
        F.col("approx_rows") >= 0.75 * min_share * F.col("n_values")
    )
    return stack.named(
        heavy_hitters_df.select("column_id", "key_value", "n_values", "approx_rows")
    )


def _bloom_address(key: str, n_words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a key."""
    positions = [
        f"int(shiftright(xxhash64({identifier(key)}, 'bits'), {6 * i}) & 63)"
        for i in range(_BITS_PER_KEY)
    ]
    mask = " | ".join(f"shiftleft(1L, {position})" for position in positions)
    return F.expr(f"pmod(xxhash64({identifier(key)}), {n_words})"), F.expr(mask)


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter of the keys as a ``word, bits, n_words`` table, sized at 16 bits per row of ``df``.

    As a table, the filter is built in parallel, can be persisted, and need not fit in one machine's memory.
    """
    n_words = df.count() // _KEYS_PER_WORD + 1
    word_index, mask = _bloom_address(key, n_words)
    words_df = (
        df.filter(F.col(key).isNotNull())
        .groupBy(word_index.alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
    )
    return words_df.withColumn("n_words", F.lit(n_words).cast("long"))


def probe_bloom_filter(
    df: DataFrame,
    key: str,
    bloom_df: DataFrame,
    max_broadcast_words: int = _BROADCAST_WORDS,
) -> DataFrame:
    """Test keys against a Bloom filter from ``build_bloom_filter``.

    Returns one row of ``n_rows, n_null_keys, approx_missing_keys``. A key counted as missing is definitely absent
    from the filter's source table. A small filter is broadcast, so only the missing keys are shuffled. A large
    filter is joined to the deduplicated keys, so hot keys do not cause skew.
    """
    first_row = bloom_df.first()
    n_words = first_row.n_words if first_row else 1
    words_df = bloom_df.select("word", "bits")
    keys_df = df.selectExpr(f"{identifier(key)} AS key", "1 AS n")
    if n_words <= max_broadcast_words:
        words_df = F.broadcast(words_df)
    else:
        keys_df = keys_df.groupBy("key").agg(F.sum("n").alias("n"))

    word_index, mask = _bloom_address("key", n_words)
    is_absent = F.bitwise_not(F.coalesce("bits", F.lit(0))).bitwiseAND(mask) != 0
    return skew_safe_join(
        keys_df.withColumn("word", word_index), words_df, ["word"]
    ).agg(
        total("n").alias("n_rows"),
        total(F.when(F.isnull("key"), F.col("n"))).alias("n_null_keys"),
        F.count_distinct(F.when(is_absent, F.col("key"))).alias("approx_missing_keys"),
    )
