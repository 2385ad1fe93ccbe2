"""Exact substring deduplication of a corpus, as in Lee et al., "Deduplicating Training Data" (2022).

A ``SuffixIndex`` provides *seeds*, the candidate positions for repeats. The windows around each seed are extracted
and compared by 64-bit fingerprint with those of other seeds with the same key. Hot keys are salted into buckets of
bounded size, called *lanes*; each such lane forwards its distinct windows to a second, cross-lane comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import total
from cupel.llm.arrays import (
    CHUNK_BYTES,
    Columns,
    chain,
    iter_chunks,
    flatten_binary,
    sliding_uint64_view,
    map_partitions,
    map_shards,
    lengths_to_parent_indices,
    pack_by_shard,
    concat_ranges,
    run_offsets,
    splitmix64,
    unpack_column,
)
from cupel.llm.corpus import (
    corpus_workspace,
    deduplicate_by_doc_id,
    select_texts,
    unique_column_name,
    utf8_bytes,
)
from cupel.llm.screens import split_by_ids
from cupel.llm.suffix_index import SuffixIndex
from cupel.operators.joins import skew_safe_join
from cupel.runtime import materialize

_SEEDS_PER_LANE = 256
_WINDOWS_PER_SHARD = 1 << 20
_FINGERPRINTS_PER_BATCH = 1 << 16
_PIECES_PER_BATCH = 4096

_SEED_FIELDS = ("lane", "crowded", "start", "n_windows", "n_periods")
_PIECE_DDL = "doc_id long, lane long, crowded boolean, start int, n_windows int, n_periods int, text binary"
_SPAN_DDL = "doc_id long, start long, end long"
# Sentinel start offset for a window that has already been reported as a duplicate.
_REPORTED = -1


def remove_repeats(
    docs: DataFrame, min_length: int = 400, n_batches: int = 3
) -> DataFrame:
    """Remove repeated spans, returning ``doc_id, n_bytes, spans, kept`` for each document with a non-null ID.

    A byte is removed if it is in a substring of ``min_length`` bytes that also occurs at another position, in the
    same or another document; ``kept`` holds the remaining bytes. All occurrences are removed, so exact duplicates
    become empty. Texts shorter than ``min_length``, including null and empty ones, have nothing removed.
    Documents are indexed in ``n_batches`` batches, which does not affect the result.
    """
    return _with_spans(
        select_texts(deduplicate_by_doc_id(docs)), "spans", min_length, n_batches
    ).select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        _remove_spans(F.col("text"), F.col("spans")).alias("kept"),
    )


def strip_repeats(
    docs: DataFrame, min_length: int = 400, n_batches: int = 3
) -> DataFrame:
    """Return all columns of the documents with a non-null ID, with ``text`` deduplicated as in ``remove_repeats``.

    A character split by a span boundary is removed entirely. Texts without repeats, including nulls, are unchanged.
    """
    spans_col = unique_column_name(docs, "spans")
    docs_with_spans = _with_spans(
        deduplicate_by_doc_id(docs), spans_col, min_length, n_batches
    )
    stripped_text = _remove_spans(
        utf8_bytes(), F.col(spans_col), whole_characters=True
    ).cast("string")
    return docs_with_spans.withColumn(
        "text",
        F.when(F.col(spans_col).isNull(), F.col("text")).otherwise(stripped_text),
    ).drop(spans_col)


def repeated_spans(index: SuffixIndex, docs: DataFrame) -> DataFrame:
    """Return ``doc_id, spans`` for documents with repeats. Spans are sorted, maximal byte ranges ``[start, end)``.

    ``docs`` must contain every document that was added to ``index``.
    """
    with corpus_workspace(index.spark) as workspace:
        seeds = index.seeds()
        key_sizes = seeds.groupBy("key").agg(
            F.ceil(F.count("*") / _SEEDS_PER_LANE).alias("n_lanes"), F.sum("n_windows")
        )
        hot_keys, metrics = workspace.store_measured(
            key_sizes.toDF("key", "n_lanes", "windows").where("n_lanes > 1"),
            total("windows").alias("windows"),
        )
        salt = F.pmod(F.xxhash64("doc_id", "start"), "n_lanes")
        salted_seeds = skew_safe_join(seeds, hot_keys, ["key"]).withColumns(
            {"lane": F.xxhash64("key", salt), "crowded": salt.isNotNull()}
        )
        seeds_by_doc = salted_seeds.groupBy("doc_id").agg(
            F.collect_set(F.struct(*_SEED_FIELDS)).alias("seeds")
        )
        extract_pieces = partial(_extract_pieces, min_length=index.min_length)
        candidate_docs, _ = split_by_ids(select_texts(docs), seeds)
        pieces = map_partitions(
            candidate_docs.join(seeds_by_doc, "doc_id"), _PIECE_DDL, extract_pieces
        )

        parallelism = index.spark.sparkContext.defaultParallelism
        n_shards = max(parallelism, math.ceil(metrics["windows"] / _WINDOWS_PER_SHARD))
        lane_results = workspace.store(
            map_partitions(
                pieces.repartition("lane").sortWithinPartitions("lane"),
                f"{_SPAN_DDL}, shard int, fingerprints binary, doc_ids binary, starts binary",
                partial(
                    _compare_in_lanes, min_length=index.min_length, n_shards=n_shards
                ),
            )
        )
        hot_key_windows = lane_results.where("shard IS NOT NULL").drop(
            "doc_id", "start", "end"
        )
        compare_across_lanes = partial(
            _compare_across_lanes, min_length=index.min_length
        )
        spans = map_shards(hot_key_windows, _SPAN_DDL, compare_across_lanes, n_shards)
        return materialize(
            _merge_spans(
                spans.union(lane_results.where("shard IS NULL").select(spans.columns))
            )
        )


def _with_spans(
    docs: DataFrame, spans_col: str, min_length: int, n_batches: int
) -> DataFrame:
    """Add the repeated spans as column ``spans_col``, which is null for documents without repeats."""
    with corpus_workspace(docs.sparkSession) as workspace:
        index = SuffixIndex(
            docs.sparkSession, workspace.new_folder("suffix-index"), min_length
        )
        for batch in range(n_batches):
            index.add(
                docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(n_batches)) == batch)
            )
        spans = repeated_spans(index, docs).toDF("doc_id", spans_col)
    candidate_docs, unmatched_docs = split_by_ids(docs, spans)
    return unmatched_docs.unionByName(
        candidate_docs.join(spans, "doc_id", "left"), allowMissingColumns=True
    )


def _extract_pieces(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[Columns]:
    """Emit one row per seed with the substring that covers all of its windows."""
    for batch in batches:
        data, doc_offsets = flatten_binary(batch["text"])
        all_doc_indices = batch["seeds"].value_parent_indices().to_numpy()
        all_seeds = batch["seeds"].flatten()
        for offset in range(0, len(all_seeds), _PIECES_PER_BATCH):
            doc_indices = all_doc_indices[offset : offset + _PIECES_PER_BATCH]
            seeds = all_seeds.slice(offset, _PIECES_PER_BATCH)
            starts = doc_offsets[doc_indices] + seeds.field("start").to_numpy()
            ends = starts + seeds.field("n_windows").to_numpy() + min_length - 1
            yield {
                "doc_id": batch["doc_id"].to_numpy()[doc_indices],
                **dict(zip(_SEED_FIELDS, seeds.flatten())),
                "text": [
                    data[start:end]
                    for start, end in zip(starts.tolist(), ends.tolist())
                ],
            }


def _iter_lane_aligned_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rechunk the batches so that no lane is split across chunks. The input must be sorted by lane."""
    pending = []
    for chunk in iter_chunks(batches, CHUNK_BYTES // 2):
        rows = pa.concat_batches([*pending, chunk])
        last_lane_start = run_offsets(rows["lane"].to_numpy())[-2]
        pending = [rows.slice(last_lane_start)]
        if last_lane_start:
            yield rows.slice(0, last_lane_start)
    yield from pending


def _compare_in_lanes(
    batches: Iterator[pa.RecordBatch], min_length: int, n_shards: int
) -> Iterator[Columns]:
    for pieces in _iter_lane_aligned_chunks(batches):
        doc_ids, is_hot_key, starts, n_windows, n_periods = (
            pieces[name].to_numpy(zero_copy_only=False)
            for name in ("doc_id", *_SEED_FIELDS[1:])
        )
        is_periodic = n_periods > 1
        ends = starts + n_periods.astype(np.int64) * n_windows + min_length - 1
        yield {
            "doc_id": doc_ids[is_periodic],
            "start": starts[is_periodic],
            "end": ends[is_periodic],
        }

        data, piece_offsets = flatten_binary(pieces["text"])
        buffer_offsets = concat_ranges(piece_offsets[:-1], n_windows)
        piece_indices = lengths_to_parent_indices(n_windows)
        window_starts = concat_ranges(starts, n_windows)
        fingerprints = _window_fingerprints(data, min_length)[buffer_offsets]
        is_duplicate, distinct_indices = _find_duplicates(fingerprints)
        duplicate_indices = np.flatnonzero(is_duplicate)
        runs = run_offsets(
            buffer_offsets[duplicate_indices] - np.arange(len(duplicate_indices))
        )
        first_in_run = duplicate_indices[runs[:-1]]
        last_in_run = duplicate_indices[runs[1:] - 1]
        yield {
            "doc_id": doc_ids[piece_indices[first_in_run]],
            "start": window_starts[first_in_run],
            "end": window_starts[last_in_run] + min_length,
        }

        hot_key_indices = distinct_indices[is_hot_key[piece_indices[distinct_indices]]]
        yield pack_by_shard(
            fingerprints[hot_key_indices] % n_shards,
            fingerprints=fingerprints[hot_key_indices],
            doc_ids=doc_ids[piece_indices[hot_key_indices]],
            starts=np.where(
                is_duplicate[hot_key_indices], _REPORTED, window_starts[hot_key_indices]
            ).astype(np.int32),
        )


def _compare_across_lanes(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[Columns]:
    """Find duplicate windows across lanes, keeping only one window per fingerprint in memory between batches."""
    seen_windows = np.empty((3, 0), np.int64)
    for batch in batches:
        batch_columns = [
            unpack_column(batch[name], np.int64) for name in ("fingerprints", "doc_ids")
        ]
        seen_windows = np.concatenate(
            [seen_windows, [*batch_columns, unpack_column(batch["starts"], np.int32)]],
            axis=1,
        )
        fingerprints, doc_ids, starts = seen_windows
        is_duplicate, distinct_indices = _find_duplicates(fingerprints)
        should_report = is_duplicate & (starts != _REPORTED)
        yield {
            "doc_id": doc_ids[should_report],
            "start": starts[should_report],
            "end": starts[should_report] + min_length,
        }
        starts[is_duplicate] = _REPORTED
        seen_windows = seen_windows[:, distinct_indices]


def _window_fingerprints(data: bytes, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` bytes using prefix doubling."""
    prefixes, blocks = sliding_uint64_view(data), []
    for start in range(0, len(data) - length + 1, _FINGERPRINTS_PER_BATCH):
        hashes = splitmix64(
            prefixes[start : start + _FINGERPRINTS_PER_BATCH + length - 8]
        )
        prefix_length = 8
        while step := min(prefix_length, length - prefix_length):
            hashes = chain(hashes[:-step], hashes[step:])
            prefix_length = prefix_length + step
        blocks.append(hashes)
    return np.concatenate(blocks)


def _find_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the values that occur more than once, and one index for each distinct value."""
    codes, distinct_values = pd.factorize(values)
    distinct_indices = np.empty(len(distinct_values), np.int64)
    distinct_indices[codes] = np.arange(len(codes))
    return np.bincount(codes)[codes] > 1, distinct_indices


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return ``doc_id, spans``."""
    preceding_window = "PARTITION BY doc_id ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    with_run_starts = spans.selectExpr(
        "*", f"nvl(start > max(end) OVER ({preceding_window}), true) AS opens"
    )
    with_run_ids = with_run_starts.selectExpr(
        "*", "sum(int(opens)) OVER (PARTITION BY doc_id ORDER BY start, end) AS run"
    )
    merged = with_run_ids.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _remove_spans(
    text: Column, spans: Column, whole_characters: bool = False
) -> Column:
    def remove_from_text(data: bytes, doc_spans: list[dict[str, int]]) -> bytes:
        bounds = [
            0,
            *(bound for span in doc_spans for bound in (span["start"], span["end"])),
            len(data),
        ]
        parts = (data[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        return b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )

    def remove_from_batch(texts: pa.Array, all_spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), all_spans.to_pylist())
        return pa.array(
            (
                remove_from_text(data, doc_spans) if doc_spans else data
                for data, doc_spans in pairs
            ),
            pa.binary(),
        )

    return F.arrow_udf(remove_from_batch, "binary")(text, spans)
