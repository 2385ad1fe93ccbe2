"""Word n-gram (shingle) sets of a corpus, compressed in a way that preserves exact overlaps between documents.

An n-gram unique to one document only contributes to that document's set size. N-grams that occur in exactly the
same documents are equivalent, and are collapsed into one *bundle* weighted by their count. Two near-duplicates
therefore share a single bundle instead of hundreds of n-grams.

Bundles are computed in one shuffle of about ten bytes per n-gram. A map-side aggregation first reduces each n-gram's
occurrences in a chunk to a *team*, the set of documents in that chunk that contain it. Even a very frequent n-gram
is therefore shuffled only once per chunk. N-grams, teams and bundles are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import total
from cupel.llm.arrays import (
    Columns,
    lengths_to_offsets,
    chain,
    list_array,
    map_chunks,
    map_shards,
    lengths_to_parent_indices,
    pack_by_shard,
    concat_ranges,
    run_offsets,
    splitmix64,
    unpack_column,
    window_hashes,
)
from cupel.llm.words import TEXT_END, split_words
from cupel.runtime import Workspace

# Bytes of input text per shard. All n-grams of a shard are counted in memory at once.
_TEXT_BYTES_PER_SHARD = 8 << 20

_SET_COLUMNS = ("doc_id", "n_shingles", "digest", "teams")
_SET_DDL = "doc_id long, n_shingles long, digest long, teams array<long>"


class ShingleSets(NamedTuple):
    """``sets`` has ``doc_id, n_shingles, digest, teams``; ``bundles`` has ``team, bundle, frequency, weight``.

    Identical sets have the same ``digest``. A bundle's ``frequency`` is the number of documents that contain it.
    """

    sets: DataFrame
    bundles: DataFrame


def build_shingle_sets(
    texts: DataFrame, width: int, workspace: Workspace
) -> ShingleSets:
    """Build each text's set of ``width``-word shingles, lowercasing A to Z. A shorter non-empty text is one shingle."""
    n_bytes = texts.agg(total(F.length("text"))).first()[0]
    n_shards = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_bytes / _TEXT_BYTES_PER_SHARD),
    )
    # Sort so that a retried task produces the same teams.
    map_output = map_chunks(
        texts.sortWithinPartitions("doc_id"),
        f"shard int, {_SET_DDL}, chunk long, shingles binary, team_numbers binary, team_sizes binary",
        partial(_emit_shingles, width=width, n_shards=n_shards),
    )
    ddl = f"{_SET_DDL}, team long, bundle long, frequency long, weight long"
    shard_results = workspace.store(
        map_shards(map_output, ddl, _bundle_shared_shingles, n_shards)
    )
    bundles = shard_results.where("team IS NOT NULL").groupBy(
        "team", "bundle", "frequency"
    )
    return ShingleSets(
        shard_results.where("doc_id IS NOT NULL").select(*_SET_COLUMNS),
        bundles.agg(F.sum("weight").alias("weight")),
    )


def _extract_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all n-gram hashes, including duplicates, and the index of the text each one came from."""
    words = split_words(texts)
    n_words = words.counts()
    offsets = lengths_to_offsets(n_words + width - 1)
    padded = np.full(offsets[-1], TEXT_END)
    padded[concat_ranges(offsets[:-1], n_words)] = words.hashes()
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    return window_hashes(padded, width)[
        concat_ranges(offsets[:-1], n_shingles)
    ], lengths_to_parent_indices(n_shingles)


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(first << 32 | second)
    pairs = pairs[run_offsets(pairs)[:-1]]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _set_hashes(
    set_indices: np.ndarray, members: np.ndarray, n_sets: int
) -> np.ndarray:
    """Compute an order-independent hash of each set's members."""
    sums = np.zeros(n_sets, np.uint64)
    np.add.at(sums, set_indices, splitmix64(members))
    return sums


def _emit_shingles(
    chunk: pa.RecordBatch, width: int, n_shards: int
) -> Iterator[Columns]:
    """Emit a chunk's distinct n-grams and their teams, packed by shard, plus one passthrough row per document."""
    doc_ids = chunk["doc_id"].to_numpy()
    shingles, doc_indices = _extract_shingles(chunk["text"], width)
    codes, shingles = pd.factorize(shingles)
    codes, doc_indices = _distinct_pairs(codes, doc_indices)
    team_numbers, _ = pd.factorize(_set_hashes(codes, doc_indices, len(shingles)))
    packed = pack_by_shard(
        shingles % n_shards,
        shingles=shingles,
        team_numbers=team_numbers.astype(np.int32),
        team_sizes=np.bincount(codes).astype(np.int32),
    )
    yield {**packed, "chunk": np.full(len(packed["shard"]), doc_ids[0])}

    member_indices, member_teams = _distinct_pairs(doc_indices, team_numbers[codes])
    yield {
        "shard": (splitmix64(doc_ids) % n_shards).astype(np.int32),
        "doc_id": doc_ids,
        "n_shingles": np.bincount(doc_indices, minlength=len(doc_ids)),
        "digest": _set_hashes(doc_indices, shingles[codes], len(doc_ids)),
        "teams": list_array(
            chain(doc_ids[:1], member_teams).view(np.int64),
            lengths_to_offsets(np.bincount(member_indices, minlength=len(doc_ids))),
        ),
    }


def _bundle_shared_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Compute the weight of each (team, bundle) pair from a shard's n-grams that occur in multiple documents."""
    parts = []
    for batch in batches:
        passthrough_rows = batch.filter(batch["doc_id"].is_valid())
        yield {name: passthrough_rows[name] for name in _SET_COLUMNS}
        packed = batch.filter(batch["doc_id"].is_null())
        if packed.num_rows:
            chunk_ids = np.repeat(
                packed["chunk"].to_numpy(),
                [len(row.as_buffer()) // 8 for row in packed["shingles"]],
            )
            teams = chain(chunk_ids, unpack_column(packed["team_numbers"], np.int32))
            parts.append(
                (
                    unpack_column(packed["shingles"], np.uint64),
                    teams,
                    unpack_column(packed["team_sizes"], np.int32),
                )
            )
    if not parts:
        return
    shingles, teams, team_sizes = map(np.concatenate, zip(*parts))
    parts.clear()
    codes, shingles = pd.factorize(shingles)
    doc_frequencies = np.bincount(codes, team_sizes).astype(np.int64)
    is_shared = doc_frequencies[codes] > 1
    codes, teams = codes[is_shared], teams[is_shared]
    bundles = _set_hashes(codes, teams, len(shingles))[codes]
    _, first_indices, weights = np.unique(
        chain(teams, bundles), return_index=True, return_counts=True
    )
    yield {
        "team": teams[first_indices],
        "bundle": bundles[first_indices],
        "frequency": doc_frequencies[codes[first_indices]],
        "weight": weights,
    }
