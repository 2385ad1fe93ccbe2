"""Count keys in texts, and score texts against a key weight table that does not need to fit on one machine.

One example is a language model whose log probability is a sum over n-grams. Only the most frequent (hot) keys are
broadcast, since they would skew a join and account for most lookups. The remaining keys are joined to the table
shard by shard. Each text's keys are spread across shards, so lookup results are packed just like the requests.
Otherwise the row count would scale with the number of texts times the number of shards.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.arrays import (
    CHUNK_BYTES,
    Columns,
    iter_chunks,
    map_partitions,
    map_shards,
    pack_by_shard,
    splitmix64,
    unpack_column,
)
from cupel.llm.screens import build_bloom_filter, might_contain
from cupel.runtime import shuffle_partitions

# Maps a chunk of texts to blocks of 64-bit keys, along with the index of the text each key came from.
KeyExtractor = Callable[[pa.Array], Iterable[tuple[np.ndarray, np.ndarray]]]
_BlockGenerator = Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]]

MAX_BROADCAST_KEYS = 1 << 19
_MAX_BUFFERED_KEYS = 1 << 20
_MAX_SUMMED_TEXTS = 1 << 19
_WEIGHTS_PER_SHARD = 1 << 19
_PACK_BATCH_SIZE = 1 << 19

_PACKED_DDL = "shard int, key binary, weight binary, doc_id binary, n_keys binary, n_found binary, total binary"
_SUMS_DDL = "doc_id long, n_keys long, n_found long, total double"
_SUM_TYPES = {
    "doc_id": np.int64,
    "n_keys": np.int64,
    "n_found": np.int64,
    "total": np.float64,
}


def count_keys(texts: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return ``key, frequency, n_train``: each key's count in all ``texts`` and in those where ``trains`` is true."""

    def merge_counts(partial_counts: list[np.ndarray]) -> np.ndarray:
        keys, *counts = np.concatenate(partial_counts, axis=1)
        codes, unique_keys = pd.factorize(keys)
        return np.stack(
            [
                unique_keys,
                *(np.bincount(codes, count).astype(np.int64) for count in counts),
            ]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        names, partial_counts = ("key", "frequency", "n_train"), []
        for chunk in iter_chunks(batches, CHUNK_BYTES // 2):
            is_train = chunk["trains"].to_numpy(zero_copy_only=False)
            for keys, text_indices in extract_keys(chunk["text"]):
                codes, unique_keys = pd.factorize(keys.view(np.int64))
                n_train = np.bincount(
                    codes[is_train[text_indices]], minlength=len(unique_keys)
                )
                partial_counts.append(
                    np.stack([unique_keys, np.bincount(codes), n_train])
                )
                if (
                    sum(counts.shape[1] for counts in partial_counts)
                    > _MAX_BUFFERED_KEYS
                ):
                    partial_counts = [merge_counts(partial_counts)]
                    if partial_counts[0].shape[1] > _MAX_BUFFERED_KEYS // 2:
                        yield dict(zip(names, partial_counts.pop()))
        if partial_counts:
            yield dict(zip(names, merge_counts(partial_counts)))

    key_counts = map_partitions(
        texts.select("text", "trains"),
        "key long, frequency long, n_train long",
        count_partition,
    )
    return key_counts.groupBy("key").agg(
        F.sum("frequency").alias("frequency"), F.sum("n_train").alias("n_train")
    )


def sum_key_weights(
    texts: DataFrame,
    extract_keys: KeyExtractor,
    weights: DataFrame,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
    screen: bool = False,
) -> DataFrame:
    """Return ``doc_id, n_keys, n_found, total``: each text's key count, matches in ``weights`` and total weight.

    ``weights`` is a stored table of ``key, frequency, weight``. Set ``screen`` if the keys are hashes and most are
    absent from the table, so that a 4 MB Bloom filter drops those before the shuffle. Neither ``screen`` nor
    ``max_broadcast_keys`` affects the result.
    """
    sc = texts.sparkSession.sparkContext
    hot_entries = sc.broadcast(_collect_most_frequent(weights, max_broadcast_keys))
    bloom = sc.broadcast(build_bloom_filter(weights) if screen else None)

    def look_up_hot_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        hot_keys = pd.Index(hot_entries.value[0])
        hot_weights = np.append(hot_entries.value[1], 0.0)
        for chunk in iter_chunks(batches, CHUNK_BYTES // 2):
            doc_ids = chunk["doc_id"].to_numpy()
            n_keys, n_missed = np.zeros((2, len(doc_ids)), np.int64)
            total = np.zeros(len(doc_ids))
            for keys, text_indices in extract_keys(chunk["text"]):
                positions = hot_keys.get_indexer(keys.view(np.int64))
                missed = np.flatnonzero(positions < 0)
                n_keys += np.bincount(text_indices, minlength=len(doc_ids))
                n_missed += np.bincount(text_indices[missed], minlength=len(doc_ids))
                total += np.bincount(text_indices, hot_weights[positions], len(doc_ids))
                request_indices = (
                    missed[might_contain(bloom.value, keys[missed])]
                    if screen
                    else missed
                )
                yield {
                    "key": keys[request_indices],
                    "doc_id": doc_ids[text_indices[request_indices]],
                }
            # Subtotals pass through the join sharded by doc_id, which distributes those rows evenly.
            yield {
                "doc_id": doc_ids,
                "n_keys": n_keys,
                "n_found": n_keys - n_missed,
                "total": total,
            }

    def iter_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            {name: batch[name].to_numpy() for name in ("key", "weight")}
            for batch in batches
        )

    n_text_shards = shuffle_partitions(texts.sparkSession)
    n_shards = max(n_text_shards, math.ceil(weights.count() / _WEIGHTS_PER_SHARD))
    table = map_partitions(
        weights.select("key", "weight"),
        _PACKED_DDL,
        _make_shard_packer(iter_weights, n_shards),
    )
    requests = map_partitions(
        texts.select("doc_id", "text"),
        _PACKED_DDL,
        _make_shard_packer(look_up_hot_keys, n_shards),
    )
    join_shard = _make_shard_packer(_compute_partial_sums, n_text_shards)
    partial_sums = map_shards(
        requests.union(table),
        _PACKED_DDL,
        join_shard,
        n_shards,
        order=[F.isnull("weight")],
    )
    merge_sums = partial(_merge_partial_sums, max_texts=_MAX_SUMMED_TEXTS)
    sums = map_shards(
        partial_sums.select("shard", *_SUM_TYPES), _SUMS_DDL, merge_sums, n_text_shards
    )
    return sums.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in sums.columns[1:])
    )


def _make_shard_packer(
    generate_blocks: _BlockGenerator, n_shards: int
) -> _BlockGenerator:
    """Wrap ``generate_blocks`` to buffer its blocks by schema and pack them, sharded by a hash of the first column."""

    def pack_blocks(blocks: list[Columns]) -> Columns:
        columns = _concat_blocks(blocks)
        return pack_by_shard(
            splitmix64(next(iter(columns.values()))) % n_shards, **columns
        )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending, n_rows = defaultdict(list), 0
        for block in generate_blocks(batches):
            pending[tuple(block)].append(block)
            n_rows += len(next(iter(block.values())))
            if n_rows >= _PACK_BATCH_SIZE:
                yield from map(pack_blocks, pending.values())
                pending, n_rows = defaultdict(list), 0
        yield from map(pack_blocks, pending.values())

    return pack_batches


def _compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Compute a shard's partial sums per text. Weights must arrive first and are the only state kept across batches."""
    keys = pd.Index([], np.int64)
    weights = np.empty(0)
    for batch in batches:
        if entries := batch.select(["key", "weight"]).drop_null():
            keys = pd.Index(np.append(keys, unpack_column(entries["key"], np.int64)))
            weights = np.append(weights, unpack_column(entries["weight"], np.float64))
        if requests := batch.select(["key", "doc_id"]).drop_null():
            positions = keys.get_indexer(unpack_column(requests["key"], np.int64))
            codes, doc_ids = pd.factorize(
                unpack_column(requests["doc_id"], np.int64)[positions >= 0]
            )
            total = np.bincount(codes, weights[positions[positions >= 0]])
            yield {
                "doc_id": doc_ids,
                "n_keys": np.zeros_like(doc_ids),
                "n_found": np.bincount(codes),
                "total": total,
            }
        if subtotals := batch.select(list(_SUM_TYPES)).drop_null():
            yield _unpack_sums(subtotals)


def _merge_partial_sums(
    batches: Iterator[pa.RecordBatch], max_texts: int
) -> Iterator[Columns]:
    """Merge a shard's partial sums into one row per text, or possibly several if it has over ``max_texts`` texts."""
    pending = []
    for batch in batches:
        partial_sums = _concat_blocks([*pending, _unpack_sums(batch)])
        codes, doc_ids = pd.factorize(partial_sums.pop("doc_id"))
        sums = {
            name: np.bincount(codes, values).astype(values.dtype)
            for name, values in partial_sums.items()
        }
        pending = [{"doc_id": doc_ids, **sums}]
        if len(doc_ids) > max_texts:
            yield pending.pop()
    yield from pending


def _unpack_sums(batch: pa.RecordBatch) -> Columns:
    return {
        name: unpack_column(batch[name], dtype) for name, dtype in _SUM_TYPES.items()
    }


def _concat_blocks(blocks: list[Columns]) -> dict[str, np.ndarray]:
    return {
        name: np.concatenate([block[name] for block in blocks]) for name in blocks[0]
    }


def _collect_most_frequent(
    weights: DataFrame, max_keys: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect up to ``max_keys`` keys and their weights, taking whole frequency buckets in descending order."""
    bucket = F.floor(4 * F.log2("frequency"))
    min_bucket, remaining = float("inf"), max_keys
    for bucket_id, n_keys in sorted(
        weights.groupBy(bucket).count().collect(), reverse=True
    ):
        remaining -= n_keys
        if remaining >= 0:
            min_bucket = bucket_id
    hot_entries = weights.where(bucket >= min_bucket).select("key", "weight").toArrow()
    return hot_entries["key"].to_numpy(), hot_entries["weight"].to_numpy()
