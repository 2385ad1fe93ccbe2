"""Count all n-grams in a corpus for Kneser-Ney without materializing a row per n-gram.

Most n-grams occur once, and never in the query texts (the texts to be scored). They only affect the discounts and
their contexts' totals, so they are aggregated within the task that counts them.

Each bigram occurrence is shuffled once, in a *window* that includes the preceding words and the next word. Its shard
therefore sees all n-grams that end in the bigram, and all whose context ends in it. Fingerprints of the query texts'
n-grams are sent to the same shards; a collision only retains an extra row. To avoid skew, the windows of a hot
(``crowded``) bigram are partitioned by trigram instead, and their partial counts are merged afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import total
from cupel.llm.arrays import (
    CHUNK_BYTES,
    Columns,
    lengths_to_offsets,
    chain,
    map_chunks,
    map_shards,
    pack_by_shard,
    concat_ranges,
    run_offsets,
)
from cupel.llm.words import TEXT_END, TEXT_START, split_and_hash_words
from cupel.runtime import Workspace, union_all

EMPTY_CONTEXT = 0
_OTHER_CONTEXTS = 1

_WINDOWS_PER_SHARD = 1 << 19
_WANTED_BYTES_PER_SHARD = 1 << 24
_CROWDED_FROM = _WINDOWS_PER_SHARD // 32
_MAX_HOT_PAIRS = 1 << 19
_COUNTS_DDL = "n int, key long, context long, suffix long, frequency long, count long, n_grams long, crowded boolean"


class NgramLevel(NamedTuple):
    """N-gram counts for a single order.

    ``grams`` holds ``key, context, suffix, frequency, count`` for the requested n-grams. ``count`` is the frequency at
    the highest order, and the continuation count (number of distinct preceding words) at lower orders. ``tallies`` is
    a count histogram over all n-grams, requested or not, as additive rows of ``context, count, n_grams``. Its
    ``context`` is null for contexts that were not requested.
    """

    grams: DataFrame
    tallies: DataFrame


def ngrams(
    texts: pa.Array, order: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hash the n-gram ending at each position of the padded texts.

    Returns one array of hashes per order, the position of each text's first token, and each text's token count.
    """
    word_hashes, n_words = split_and_hash_words(texts)
    offsets = lengths_to_offsets(n_words + order)
    starts = offsets[:-1] + order - 1
    tokens = np.full(offsets[-1], TEXT_START)
    tokens[concat_ranges(starts, n_words)] = word_hashes
    tokens[offsets[1:] - 1] = TEXT_END
    grams = [tokens]
    for _ in range(1, order):
        grams.append(chain(np.roll(grams[-1], 1), tokens))
    return grams, starts, n_words + 1


def count_ngrams(
    texts: DataFrame,
    queries: DataFrame | None,
    order: int,
    n_passes: int,
    workspace: Workspace,
) -> list[NgramLevel]:
    """Count the n-grams of ``texts`` for orders 1 to ``order``. If ``queries`` is None, every n-gram is requested.

    Each pass scans the texts and shuffles a subset of the bigrams. The counts do not depend on ``n_passes``.
    """
    sc = texts.sparkSession.sparkContext
    n_windows, hot_bigrams = _find_hot_pairs(texts, workspace)
    n_bytes = (
        0
        if queries is None
        else queries.select(F.length("text").alias("n")).agg(total("n")).first()[0]
    )
    n_shards = math.ceil(
        max(n_windows / _WINDOWS_PER_SHARD, n_bytes / _WANTED_BYTES_PER_SHARD, 1)
        / n_passes
    )
    make_pass = partial(
        _CountingPass, order, sc.broadcast(hot_bigrams), n_shards, n_passes
    )
    counts = union_all(
        workspace.store(make_pass(index).counts(texts, queries))
        for index in range(n_passes)
    )

    columns = ["key", "context", "suffix", "frequency", "count"]
    sums = [F.sum(name).alias(name) for name in columns[3:]]
    hot_counts = workspace.store(
        counts.where("crowded").groupBy("n", *columns[:3]).agg(*sums)
    )
    hot_suffixes = hot_counts.selectExpr(
        "suffix", "frequency", "frequency" if order == 1 else "1L"
    )
    unigrams = (
        counts.where("n = 1")
        .select("key", *columns[3:])
        .union(hot_suffixes)
        .groupBy("key")
        .agg(*sums)
    )
    unigrams = workspace.store(unigrams).selectExpr(
        "*", "1 AS n", f"{EMPTY_CONTEXT}L AS context", "key AS suffix"
    )
    merged_counts = hot_counts.unionByName(unigrams).withColumn("n_grams", F.lit(1))
    all_counts = (
        counts.where("n > 1 AND crowded IS NULL")
        .drop("crowded")
        .unionByName(merged_counts)
    )
    histogram_exprs = [
        f"nullif(context, {_OTHER_CONTEXTS}) AS context",
        "count",
        "n_grams",
    ]
    return [
        NgramLevel(
            all_counts.where(f"n = {n} AND key IS NOT NULL").select(columns),
            all_counts.where(f"n = {n} AND n_grams IS NOT NULL").selectExpr(
                *histogram_exprs
            ),
        )
        for n in range(1, order + 1)
    ]


def _find_hot_pairs(texts: DataFrame, workspace: Workspace) -> tuple[int, pd.Index]:
    """Return the window count and the bigrams frequent enough to skew a shard. Both only affect partitioning."""

    def count_bigrams(chunk: pa.RecordBatch) -> Iterator[Columns]:
        (tokens, bigrams, _), _, _ = ngrams(chunk["text"], 3)
        bigrams = np.sort(bigrams[np.roll(tokens, 1) != TEXT_END])
        offsets = run_offsets(bigrams)
        is_frequent = np.diff(offsets) > 2
        yield {
            "pair": bigrams[offsets[:-1][is_frequent]],
            "n": np.diff(offsets)[is_frequent],
        }
        yield {"n": np.diff(offsets)[~is_frequent].sum(keepdims=True)}

    counts = (
        map_chunks(texts, "pair long, n long", count_bigrams)
        .groupBy("pair")
        .agg(F.sum("n").alias("n"))
    )
    counts, metrics = workspace.store_measured(counts, total("n").alias("n"))
    hot_counts = (
        counts.where(f"pair IS NOT NULL AND n >= {_CROWDED_FROM}")
        .orderBy(F.desc("n"))
        .limit(_MAX_HOT_PAIRS)
    )
    hot_bigrams = hot_counts.toArrow()["pair"].to_numpy().view(np.uint64)
    workspace.release(counts)
    return metrics["n"], pd.Index(hot_bigrams)


@dataclass(frozen=True)
class _CountingPass:
    """One of ``n_passes`` counting passes over the texts, each with its own ``n_shards`` shards."""

    order: int
    crowded: Broadcast
    n_shards: int
    n_passes: int
    number: int

    @property
    def _words(self) -> list[str]:
        """Column names for a window, which spans at least one word on each side of the bigram, regardless of order."""
        return [f"word_{position}" for position in range(max(self.order, 3) + 1)]

    def counts(self, texts: DataFrame, queries: DataFrame | None) -> DataFrame:
        ddl = ", ".join(
            [
                "shard int",
                *(f"{name} binary" for name in [*self._words, "copies", "wanted"]),
            ]
        )
        packed = map_chunks(texts.select("text"), ddl, self._windows, CHUNK_BYTES // 2)
        if queries is not None:
            packed = packed.union(
                map_chunks(
                    queries.select("text"), ddl, self._requests, CHUNK_BYTES // 2
                )
            )
        return map_shards(
            packed,
            _COUNTS_DDL,
            partial(self._count, want_all=queries is None),
            self.n_shards,
        )

    def _is_crowded(self, bigrams: np.ndarray) -> np.ndarray:
        return self.crowded.value.get_indexer(bigrams) >= 0

    def _dealt(self, partition_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the partition keys assigned to this pass, and their shard ids."""
        shards = (
            partition_keys.astype(np.uint32).astype(np.int64)
            * (self.n_passes * self.n_shards)
            >> 32
        )
        shards -= self.number * self.n_shards
        indices = np.flatnonzero((shards >= 0) & (shards < self.n_shards))
        return indices, shards[indices]

    def _windows(self, chunk: pa.RecordBatch) -> Iterator[Columns]:
        """Yield the chunk's distinct windows and their counts, packed by shard.

        A leading end marker excludes a window from the counts of n-grams that end in its bigram. A trailing start
        marker excludes it from the counts of n-grams whose context ends in its bigram.
        """
        (tokens, bigrams, trigrams, *_), text_starts, n_tokens = ngrams(
            chunk["text"], len(self._words) - 1
        )

        def pack(
            positions: np.ndarray,
            partition_keys: np.ndarray,
            markers: dict[str, np.uint64],
        ) -> Columns:
            indices, shards = self._dealt(partition_keys[positions])
            starts = positions[indices] + 2 - len(self._words)
            window = {
                name: tokens.take(starts + shift, mode="wrap")
                for shift, name in enumerate(self._words)
            }
            window |= {
                name: np.full(len(indices), marker) for name, marker in markers.items()
            }
            codes, unique_idx = _factorize(reduce(chain, window.values()))
            distinct = {name: words[unique_idx] for name, words in window.items()}
            return pack_by_shard(
                shards[unique_idx],
                **distinct,
                copies=np.bincount(codes).astype(np.uint32),
            )

        positions = concat_ranges(text_starts - 1, n_tokens + 1)
        hot = self._is_crowded(bigrams[positions])
        yield pack(positions[~hot], bigrams, {})
        yield pack(
            positions[hot & (tokens[positions] != TEXT_START)],
            trigrams,
            {self._words[-1]: TEXT_START},
        )
        yield pack(
            positions[hot & (tokens[positions] != TEXT_END)],
            np.roll(trigrams, -1),
            {self._words[0]: TEXT_END},
        )

    def _requests(self, chunk: pa.RecordBatch) -> Iterator[Columns]:
        grams, _, _ = ngrams(chunk["text"], len(self._words) - 1)
        bigrams = grams[1]
        previous_bigrams = np.roll(grams[1], 1)
        context_keys = np.where(
            self._is_crowded(previous_bigrams), grams[2], previous_bigrams
        )
        requests = []
        for partition_keys, requested_grams in (
            (bigrams, grams[1:-1]),
            (context_keys, grams[2 : self.order]),
        ):
            indices, shards = self._dealt(partition_keys)
            requests += [
                shards << 32 | _fingerprints(keys[indices]) for keys in requested_grams
            ]
        requests = np.sort(np.concatenate(requests))
        distinct = requests[run_offsets(requests)[:-1]]
        yield pack_by_shard(distinct >> 32, wanted=distinct.astype(np.uint32))

    def _count(
        self, batches: Iterator[pa.RecordBatch], want_all: bool
    ) -> Iterator[Columns]:
        buffers = {name: bytearray() for name in [*self._words, "copies", "wanted"]}
        for batch in batches:
            for name, buffer in buffers.items():
                buffer += b"".join(batch[name].drop_null().to_pylist())
        requests = np.sort(np.frombuffer(buffers.pop("wanted"), np.uint32))
        windows = np.stack(
            [np.frombuffer(buffers.pop(name), np.uint64) for name in self._words]
        )
        counts = np.frombuffer(buffers.pop("copies"), np.uint32)

        def is_requested(keys: np.ndarray) -> np.ndarray:
            return _isin_sorted(_fingerprints(keys), requests) | want_all

        trigrams = (
            _ShardNgrams(windows[-4:-1], counts, counts)
            .only(windows[0] != TEXT_END)
            .endings(3, self.order)
        )
        bigrams = trigrams.endings(2, self.order)
        hot = self._is_crowded(bigrams.keys())
        yield {**bigrams.only(hot).rows(), "crowded": hot[hot]}
        bigrams = bigrams.only(~hot)
        yield bigrams.only(is_requested(bigrams.keys())).rows()
        yield bigrams.tallies(bigrams.words[0])
        yield bigrams.endings(1, self.order).rows()

        grams = _ShardNgrams(windows[1:], counts, counts).only(
            windows[-1] != TEXT_START
        )
        for n in range(self.order, 2, -1):
            grams = grams.endings(n, self.order)
            contexts = reduce(chain, grams.words[:-1])
            keep_context = is_requested(contexts) | self._is_crowded(
                chain(*grams.words[-3:-1])
            )
            candidates = grams.only(keep_context)
            yield candidates.only(is_requested(candidates.keys())).rows()
            yield grams.tallies(np.where(keep_context, contexts, _OTHER_CONTEXTS))


class _ShardNgrams(NamedTuple):
    """The n-grams in one shard. ``words`` has one column of word hashes per n-gram."""

    words: np.ndarray
    frequency: np.ndarray
    counts: np.ndarray

    def keys(self) -> np.ndarray:
        return reduce(chain, self.words)

    def only(self, mask: np.ndarray) -> _ShardNgrams:
        return _ShardNgrams(*(values.compress(mask, axis=-1) for values in self))

    def endings(self, n: int, order: int) -> _ShardNgrams:
        """Return the distinct ``n``-word suffixes, with their Kneser-Ney counts for a model of the given ``order``."""
        words = self.words[-n:]
        codes, unique_idx = _factorize(reduce(chain, words))
        frequency = np.bincount(codes, self.frequency).astype(np.int64)
        return _ShardNgrams(
            words.take(unique_idx, axis=1),
            frequency,
            frequency if n == order else np.bincount(codes),
        )

    def rows(self) -> Columns:
        n = len(self.words)
        parts = (
            {
                "context": reduce(chain, self.words[:-1]),
                "suffix": reduce(chain, self.words[1:]),
            }
            if n > 1
            else {}
        )
        counts = {"frequency": self.frequency, "count": self.counts}
        return {
            "n": np.full(len(self.counts), n),
            "key": self.keys(),
            **parts,
            **counts,
        }

    def tallies(self, contexts: np.ndarray) -> Columns:
        codes, unique_idx = _factorize(chain(contexts, self.counts))
        histogram = {
            "context": contexts[unique_idx],
            "count": self.counts[unique_idx],
            "n_grams": np.bincount(codes),
        }
        return {"n": np.full(len(unique_idx), len(self.words)), **histogram}


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each key, and the index of one occurrence of each distinct key."""
    codes, distinct = pd.factorize(keys)
    unique_idx = np.empty(len(distinct), np.int64)
    unique_idx[codes] = np.arange(len(codes))
    return codes, unique_idx


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (keys >> 32).astype(np.uint32)


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
